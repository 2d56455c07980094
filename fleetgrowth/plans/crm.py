"""CRM reports: referral attribution, company register data and contract profiles.

The company register is a national table and by far the largest lookup, so
it is never broadcast: it is first reduced to the tax ids a report actually
needs by a semi join whose key side is counted and broadcast within a checked
bound, so the register is filtered where it is read, and register rows with
no tax id are dropped before any join so they cannot pile up on one NULL key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrowth.config import (
    ChannelRules,
    CompanySizeRules,
    OnlineSalesRules,
    OpportunityReferralRules,
    ReferralRules,
)
from fleetgrowth.functions.dates import month_start, timestamp_text
from fleetgrowth.functions.rules import (
    acquisition_campaign,
    acquisition_channel,
    fill_blank,
    final_size,
    online_sales_flag,
    sole_trader_flag,
)
from fleetgrowth.functions.tax_ids import digits_only, strip_punctuation
from fleetgrowth.operators.latest import latest_per_key
from fleetgrowth.operators.sizing import checked_broadcast
from fleetgrowth.operators.referral import (
    referred_billing_codes,
    referred_billing_rows,
    referred_leads,
    referred_opportunities,
)


def register_for(keys: DataFrame, company_register: DataFrame, key: str = "tax_id") -> DataFrame:
    """Register rows whose tax id is one of the distinct, non-NULL ``keys[key]`` values.

    The wanted ids are counted first and, within the checked bound, broadcast,
    so the register is filtered where it is read instead of being shuffled
    whole; past the bound the semi join shuffles both sides.
    """
    wanted = keys.select(F.col(key).alias("tax_id")).where(F.col("tax_id").isNotNull()).distinct()
    wanted, _ = checked_broadcast(wanted)
    return company_register.where(F.col("tax_id").isNotNull()).join(wanted, "tax_id", "left_semi")


def with_size_class(df: DataFrame, size: Column, name: Column, rules: CompanySizeRules = CompanySizeRules()) -> DataFrame:
    """Add ``sole_trader_flag`` and ``final_size`` from a size code and a company name."""
    flag = sole_trader_flag(size, name, rules)
    return df.withColumn("sole_trader_flag", flag).withColumn("final_size", final_size(size, F.col("sole_trader_flag"), rules))


def fill_blank_profile(billing_codes: DataFrame) -> DataFrame:
    """Each billing code's product profile, or its product record type when the profile is blank."""
    return billing_codes.select(
        "billing_id",
        "modified_at",
        F.col("product_profile").alias("raw_profile"),
        "product_record_type",
        fill_blank("product_profile", "product_record_type").alias("product_profile"),
    )


def classify_company_size(company_register: DataFrame, rules: CompanySizeRules = CompanySizeRules()) -> DataFrame:
    """Each register row with its sole-trader flag and final size class."""
    out = company_register.select("tax_id", "legal_name", "size_code")
    return with_size_class(out, F.col("size_code"), F.col("legal_name"), rules)


def attribute_channel(billing_codes: DataFrame, rules: ChannelRules = ChannelRules()) -> DataFrame:
    """Each billing code with its acquisition channel."""
    return billing_codes.select(
        "billing_id",
        "modified_at",
        "lead_source",
        "origin_name",
        acquisition_channel("lead_source", "origin_name", rules).alias("channel"),
    )


def attribute_campaign(billing_codes: DataFrame, rules: ChannelRules = ChannelRules()) -> DataFrame:
    """Each billing code with the campaign behind it."""
    return billing_codes.select(
        "billing_id",
        "modified_at",
        "lead_source",
        "origin_name",
        "utm_campaign",
        acquisition_campaign("lead_source", "origin_name", "utm_campaign", rules).alias("campaign"),
    )


def flag_online_sales(billing_codes: DataFrame, rules: OnlineSalesRules = OnlineSalesRules()) -> DataFrame:
    """Each billing code with its online-sales flag."""
    return billing_codes.select(
        "billing_id", "modified_at", "lead_source", online_sales_flag("lead_source", rules).alias("online_flag")
    )


def referral_cohort_billing_codes(billing_codes: DataFrame, rules: ReferralRules = ReferralRules()) -> DataFrame:
    """The distinct billing codes that count as referred."""
    return referred_billing_codes(billing_codes, rules)


REFERRAL_BILLING_COLUMNS = [
    "billing_id", "created_at", "activated_on", "last_transaction_on", "channel", "campaign", "billing_code",
    "product_profile", "tax_id", "legal_name", "status", "activity_code", "size_code", "sole_trader_flag",
    "final_size", "lead_source", "origin_name", "coupon", "cards_embossed", "cards_active", "cards_active_month",
    "utm_campaign", "utm_content", "utm_medium",
]


def referral_billing_codes(
    billing_codes: DataFrame,
    company_register: DataFrame,
    rules: ReferralRules = ReferralRules(),
    channels: ChannelRules = ChannelRules(),
    sizes: CompanySizeRules = CompanySizeRules(),
) -> DataFrame:
    """Referred billing codes with account, register data, channel, campaign, size and card counts.

    Every extract row that qualifies is kept, paired with every register row of
    its account's tax id (register columns NULL when there is none).
    """
    rows = referred_billing_rows(billing_codes, rules).where(~F.col("billing_id").isin(*rules.excluded_billing_ids))
    rows = rows.withColumn("tax_id", F.col("account.tax_id")).withColumn("legal_name", F.col("account.legal_name"))
    register = register_for(rows, company_register).select(
        "tax_id", F.col("activity_code"), F.col("size_code")
    )
    joined = rows.join(register, "tax_id", "left")
    joined = with_size_class(joined, F.col("size_code"), F.col("legal_name"), sizes)
    return joined.select(
        "billing_id",
        "created_at",
        "activated_on",
        "last_transaction_on",
        acquisition_channel("lead_source", "origin_name", channels).alias("channel"),
        acquisition_campaign("lead_source", "origin_name", "utm_campaign", channels).alias("campaign"),
        "billing_code",
        fill_blank("product_profile", "product_record_type").alias("product_profile"),
        "tax_id",
        "legal_name",
        "status",
        "activity_code",
        "size_code",
        "sole_trader_flag",
        "final_size",
        "lead_source",
        "origin_name",
        "coupon",
        F.coalesce(F.col("cards_embossed"), F.col("cards_generated")).alias("cards_embossed"),
        "cards_active",
        "cards_active_month",
        "utm_campaign",
        "utm_content",
        "utm_medium",
    )


def channel_monthly_acquisitions(referred: DataFrame) -> DataFrame:
    """Referred billing codes, companies and active cards per channel and creation month.

    ``referred`` is the output of :func:`referral_billing_codes`.  Active cards
    take, per billing id, its largest count, and sum those; that needs one
    reduction per billing id before the monthly one.
    """
    rows = referred.withColumn("month", month_start("created_at"))
    keys = ["channel", "month"]
    counts = rows.groupBy(*keys).agg(
        F.countDistinct("billing_id").alias("billing_codes"),
        F.countDistinct("tax_id").alias("companies"),
    )
    cards = (
        rows.groupBy(*keys, "billing_id")
        .agg(F.max("cards_active").alias("cards_active"))
        .groupBy(*keys)
        .agg(F.sum("cards_active").alias("active_cards"))
    )
    cond = [counts[k].eqNullSafe(cards[k]) for k in keys]
    return counts.join(cards, cond).select(
        counts["channel"], counts["month"], "billing_codes", "companies", F.col("active_cards").cast(T.LongType())
    )


def active_companies_by_activity(company_register: DataFrame, active: str = "Active") -> DataFrame:
    """Number of active register companies (rows with a tax id) per economic activity code."""
    return (
        company_register.where(F.col("status") == F.lit(active))
        .groupBy("activity_code")
        .agg(F.count("tax_id").alias("company_count"))
    )


def active_companies_by_state_size(
    company_register: DataFrame, active: str = "Active", sizes: CompanySizeRules = CompanySizeRules()
) -> DataFrame:
    """Active register companies, sole traders and share capital per state and final size."""
    rows = company_register.where(F.col("status") == F.lit(active))
    rows = with_size_class(rows, F.col("size_code"), F.col("legal_name"), sizes)
    return rows.groupBy("state", "final_size").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("sole_trader_flag") == F.lit(sizes.sole_trader)).alias("sole_traders"),
        F.sum("share_capital").alias("share_capital"),
    )


def _replace_created(columns: list[str]) -> list[Column]:
    return [
        timestamp_text("created_at").alias("created_text") if c == "created_at" else F.col(c) for c in columns
    ]


def referral_leads(
    leads: DataFrame,
    company_registry: DataFrame,
    rules: ReferralRules = ReferralRules(),
    sizes: CompanySizeRules = CompanySizeRules(),
) -> DataFrame:
    """Referred leads with creation time as text, register activity and size, and size class."""
    kept = referred_leads(leads, rules)
    register = register_for(kept, company_registry).select(
        F.col("tax_id").alias("_register_tax_id"), "activity_code", "size_code"
    )
    joined = kept.join(register, kept["tax_id"] == register["_register_tax_id"], "left")
    joined = with_size_class(joined, F.col("size_code"), F.col("legal_name"), sizes)
    return joined.select(
        *_replace_created(leads.columns), "activity_code", "size_code", "sole_trader_flag", "final_size"
    )


def referral_opportunities(
    opportunities: DataFrame,
    company_registry: DataFrame,
    rules: OpportunityReferralRules = OpportunityReferralRules(),
    sizes: CompanySizeRules = CompanySizeRules(),
) -> DataFrame:
    """Referred opportunities with their digits-only tax id, register activity and size class.

    The register is matched on the masked tax id with punctuation removed and no
    padding, as the CRM stores it.
    """
    kept = referred_opportunities(opportunities, rules).withColumn("_join_tax_id", strip_punctuation("tax_id_masked"))
    register = register_for(kept, company_registry, "_join_tax_id").select(
        F.col("tax_id").alias("_register_tax_id"), "activity_code", "size_code"
    )
    joined = kept.join(register, kept["_join_tax_id"] == register["_register_tax_id"], "left")
    joined = with_size_class(joined, F.col("size_code"), F.col("legal_name"), sizes)
    columns: list[Column] = []
    for c in opportunities.columns:
        columns.extend(_replace_created([c]))
        if c == "tax_id_masked":
            columns.append(digits_only("tax_id_masked").alias("tax_id_digits"))
    return joined.select(*columns, "activity_code", "size_code", "sole_trader_flag", "final_size")


def latest_contract_profile(
    billing_codes: DataFrame,
    card_contracts: DataFrame,
    company_register: DataFrame,
    online: OnlineSalesRules = OnlineSalesRules(),
    sizes: CompanySizeRules = CompanySizeRules(),
) -> DataFrame:
    """Profile of each card contract from its newest billing code, sorted by contract.

    The newest billing row per contract is chosen first (latest creation,
    greatest id, latest extract), then paired with the latest register row of
    its account's tax id.  Choosing before joining keeps the national register
    out of the per-contract ranking, and gives the same row as ranking every
    pairing because the billing ordering decides before the register's.
    """
    contracts = card_contracts.select("contract_no")
    codes = billing_codes.join(contracts, "contract_no", "left_semi")
    newest = latest_per_key(
        codes,
        ["contract_no"],
        [F.col("created_at").desc(), F.col("billing_id").desc(), F.col("modified_at").desc()],
        row_number_column="row_num",
    ).withColumn("_tax_id", F.col("account.tax_id"))
    register = register_for(newest, company_register, "_tax_id")
    register = latest_per_key(
        register,
        ["tax_id"],
        [
            F.col("updated_at").desc(),
            F.col("legal_name").asc(),
            F.col("status").asc(),
            F.col("share_capital").asc(),
            F.col("size_code").asc(),
            F.col("activity_code").asc(),
            F.col("state").asc(),
            F.col("activity_start_date").asc(),
        ],
    ).select(
        F.col("tax_id").alias("_register_tax_id"),
        "share_capital",
        F.col("size_code"),
        "activity_code",
        "state",
        "activity_start_date",
    )
    joined = newest.join(register, newest["_tax_id"] == register["_register_tax_id"], "left")
    legal_name = F.col("account.legal_name")
    flag = sole_trader_flag(F.col("size_code"), legal_name, sizes)
    out = joined.select(
        "billing_id",
        "billing_code",
        "contract_no",
        F.col("account.tax_id_masked").alias("tax_id_masked"),
        F.col("account.tax_id").alias("tax_id"),
        legal_name.alias("legal_name"),
        "business_unit",
        timestamp_text("created_at").alias("created_text"),
        "lead_source",
        "origin_name",
        online_sales_flag("lead_source", online).alias("online_flag"),
        "sales_structure",
        "relationship_structure",
        "activated_on",
        "migrated_on",
        "status",
        "cards_embossed",
        "cards_active",
        "product_profile",
        "days_idle",
        F.col("consultant.user_id").alias("consultant_id"),
        "share_capital",
        "size_code",
        flag.alias("sole_trader_flag"),
        final_size(F.col("size_code"), flag, sizes).alias("final_size"),
        "activity_code",
        "state",
        "activity_start_date",
        F.col("consultant.name").alias("consultant_name"),
        "row_num",
    )
    return out.orderBy("contract_no")


def crm_user_sample(billing_codes: DataFrame, n: int = 1000) -> DataFrame:
    """At most ``n`` distinct CRM users who act as consultants, for inspection."""
    users = (
        billing_codes.where(F.col("consultant").isNotNull())
        .select(F.col("consultant.user_id").alias("user_id"), F.col("consultant.name").alias("name"))
        .distinct()
    )
    return users.limit(n)
