"""Selecting records acquired through referral."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrowth.config import OpportunityReferralRules, ReferralRules


def referral_signal(rules: ReferralRules = ReferralRules(), *, with_codes: bool = True) -> Column:
    """Any referral signal of a CRM row: source, origin tag, coupon or (optionally) a listed code."""
    signal = (
        F.col("lead_source").isin(*rules.referral_sources)
        | F.col("origin_name").isin(*rules.origin_tags)
        | F.col("coupon").isin(*rules.coupons)
    )
    if with_codes:
        signal = signal | F.col("billing_code").isin(*rules.listed_billing_codes)
    return F.coalesce(signal, F.lit(False))


def referred_billing_rows(billing_codes: DataFrame, rules: ReferralRules = ReferralRules()) -> DataFrame:
    """Billing-code extract rows that count as referred.

    A row needs ``created_at`` on or after ``rules.since``, a known account tax
    id that is not excluded (a NULL account drops the row) and any signal.
    """
    tax_id = F.col("account.tax_id")
    return billing_codes.where(
        (F.col("created_at") >= F.lit(rules.since))
        & tax_id.isNotNull()
        & ~tax_id.isin(*rules.excluded_tax_ids)
        & referral_signal(rules)
    )


def referred_billing_codes(billing_codes: DataFrame, rules: ReferralRules = ReferralRules()) -> DataFrame:
    """The distinct billing codes of referred rows, the cohort the usage reports follow."""
    return referred_billing_rows(billing_codes, rules).select("billing_code").distinct()


def referred_leads(leads: DataFrame, rules: ReferralRules = ReferralRules()) -> DataFrame:
    """CRM leads created since ``rules.since`` with a referral source or origin tag."""
    signal = F.col("lead_source").isin(*rules.referral_sources) | F.col("origin_name").isin(*rules.origin_tags)
    return leads.where((F.col("created_at") >= F.lit(rules.since)) & F.coalesce(signal, F.lit(False)))


def referred_opportunities(
    opportunities: DataFrame, rules: OpportunityReferralRules = OpportunityReferralRules()
) -> DataFrame:
    """CRM opportunities with a referral signal; by default the date bounds only the source signal."""
    since = F.col("created_at") >= F.lit(rules.since)
    by_source = F.col("lead_source").isin(*rules.referral_sources)
    by_origin = F.lit(False)
    for needle in rules.origin_substrings:
        by_origin = by_origin | F.col("origin_name").contains(needle)
    others = (
        by_origin
        | F.col("coupon").isin(*rules.coupons)
        | F.col("opportunity_id").isin(*rules.listed_opportunity_ids)
    )
    if rules.date_applies_to_all:
        keep = since & (by_source | others)
    else:
        keep = (since & by_source) | others
    return opportunities.where(F.coalesce(keep, F.lit(False)))
