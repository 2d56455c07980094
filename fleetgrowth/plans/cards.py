"""Card revenue reports built on the monthly card ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrowth.config import CardLedgerRules, ChannelRules, CompanySizeRules
from fleetgrowth.functions.dates import month_start
from fleetgrowth.functions.rules import acquisition_channel, final_size, sole_trader_flag
from fleetgrowth.operators.latest import latest_per_key
from fleetgrowth.operators.nested import contract_cards
from fleetgrowth.operators.ledger import (
    cobrand_commissions,
    merge_card_ledgers,
    merge_card_ledgers_all_keys,
    net_authorizations,
    paid_topups,
)
from fleetgrowth.plans.crm import register_for


def card_ledger(
    card_authorizations: DataFrame,
    topup_invoices: DataFrame,
    cobrand_transactions: DataFrame,
    card_contracts: DataFrame,
    rules: CardLedgerRules = CardLedgerRules(),
    *,
    all_keys: bool = False,
) -> DataFrame:
    """The merged monthly ledger from the raw card tables.

    ``all_keys`` keeps partner commission with its contract in months without
    authorisations instead of leaving it on a row with no contract.
    """
    t = net_authorizations(card_authorizations, rules)
    f = paid_topups(topup_invoices)
    c = cobrand_commissions(cobrand_transactions, card_contracts, rules)
    merge = merge_card_ledgers_all_keys if all_keys else merge_card_ledgers
    return merge(t, f, c)


def card_revenue_report(ledger: DataFrame, card_contracts: DataFrame, billing_codes: DataFrame) -> DataFrame:
    """The ledger of each existing card contract, repeated on each of its billing-code rows.

    A contract's figures repeat on every billing code (every extract row), so
    they are not additive across codes.
    """
    existing = ledger.join(card_contracts.select("contract_no"), "contract_no", "left_semi")
    codes = billing_codes.select("billing_id", "contract_no", "billing_code", "billing_type").where(
        F.col("contract_no").isNotNull()
    )
    return existing.join(codes, "contract_no").select(
        "billing_id",
        "contract_no",
        "billing_code",
        "billing_type",
        "year",
        "month",
        "authorized",
        "topup",
        "client_revenue",
        "network_revenue",
    )


def card_revenue_monthly_totals(ledger: DataFrame) -> DataFrame:
    """Company-wide monthly totals of the ledger, rows without a contract included."""
    return ledger.groupBy("year", "month").agg(
        F.countDistinct("contract_no").alias("contracts"),
        F.sum("authorized").alias("authorized"),
        F.sum("topup").alias("topup"),
        F.sum("client_revenue").cast(T.DecimalType(38, 2)).alias("client_revenue"),
        F.sum("network_fee").alias("network_fee"),
        F.sum("cobrand_commission").alias("cobrand_commission"),
        F.sum("network_revenue").alias("network_revenue"),
    )


def contract_channels(billing_codes: DataFrame, rules: ChannelRules = ChannelRules()) -> DataFrame:
    """The acquisition channel of each contract, from its newest billing code."""
    newest = latest_per_key(
        billing_codes.where(F.col("contract_no").isNotNull()),
        ["contract_no"],
        [F.col("created_at").desc(), F.col("billing_id").desc(), F.col("modified_at").desc()],
    )
    return newest.select("contract_no", acquisition_channel("lead_source", "origin_name", rules).alias("channel"))


def referral_card_revenue(
    ledger: DataFrame,
    card_contracts: DataFrame,
    billing_codes: DataFrame,
    rules: ChannelRules = ChannelRules(),
) -> DataFrame:
    """Monthly card revenue of existing contracts grouped by each contract's channel."""
    existing = ledger.join(card_contracts.select("contract_no"), "contract_no", "left_semi")
    with_channel = existing.join(contract_channels(billing_codes, rules), "contract_no", "left")
    return with_channel.groupBy("channel", "year", "month").agg(
        F.countDistinct("contract_no").alias("contracts"),
        F.sum("authorized").alias("authorized"),
        F.sum("topup").alias("topup"),
        F.sum("client_revenue").cast(T.DecimalType(38, 2)).alias("client_revenue"),
        F.sum("network_revenue").alias("network_revenue"),
    )


def contract_size_classes(
    billing_codes: DataFrame,
    card_contracts: DataFrame,
    company_register: DataFrame,
    sizes: CompanySizeRules = CompanySizeRules(),
) -> DataFrame:
    """The size class of each existing contract's company.

    The company is the account of the contract's newest billing code; its
    register row is the latest update for that tax id (the smallest size code
    breaks ties).  Micro companies split into sole traders and small firms by
    the account name, as in the contract profile.  No account or no register
    row gives a NULL class.
    """
    codes = billing_codes.join(card_contracts.select("contract_no"), "contract_no", "left_semi")
    newest = latest_per_key(
        codes,
        ["contract_no"],
        [F.col("created_at").desc(), F.col("billing_id").desc(), F.col("modified_at").desc()],
    ).select("contract_no", F.col("account.tax_id").alias("_tax_id"), F.col("account.legal_name").alias("_name"))
    register = latest_per_key(
        register_for(newest, company_register, "_tax_id"),
        ["tax_id"],
        [F.col("updated_at").desc(), F.col("size_code").asc_nulls_last()],
    ).select(F.col("tax_id").alias("_register_tax_id"), "size_code")
    joined = newest.join(register, newest["_tax_id"] == register["_register_tax_id"], "left")
    flag = sole_trader_flag(F.col("size_code"), F.col("_name"), sizes)
    return joined.select("contract_no", final_size(F.col("size_code"), flag, sizes).alias("size_class"))


def card_revenue_by_size_class(
    ledger: DataFrame,
    card_contracts: DataFrame,
    billing_codes: DataFrame,
    company_register: DataFrame,
    sizes: CompanySizeRules = CompanySizeRules(),
) -> DataFrame:
    """Monthly card revenue of existing contracts per size class of the contract's company.

    The ledger is already one row per contract and month, and the class is
    one row per contract, so the join multiplies nothing and the register is
    only read for the tax ids the newest billing codes carry.
    """
    existing = ledger.join(card_contracts.select("contract_no"), "contract_no", "left_semi")
    classes = contract_size_classes(billing_codes, card_contracts, company_register, sizes)
    with_class = existing.join(classes, "contract_no", "left")
    return with_class.groupBy("size_class", "year", "month").agg(
        F.countDistinct("contract_no").alias("contracts"),
        F.sum("authorized").alias("authorized"),
        F.sum("topup").alias("topup"),
        F.sum("client_revenue").cast(T.DecimalType(38, 2)).alias("client_revenue"),
        F.sum("network_revenue").alias("network_revenue"),
    )


def card_utilization(
    card_contracts: DataFrame, card_authorizations: DataFrame, rules: CardLedgerRules = CardLedgerRules()
) -> DataFrame:
    """Per card contract: distinct cards it holds, how many are blocked, how many made a purchase on
    that contract, and the share used.

    Purchases are first reduced to distinct (contract, card) pairs, so a
    contract holding a large share of the authorisations is combined on the
    map side, spread by card.  Contracts with an empty list hold no cards and
    have no share.
    """
    held = contract_cards(card_contracts).where(F.col("card_no").isNotNull())
    per_card = held.groupBy("contract_no", "card_no").agg(F.bool_or(F.coalesce("blocked", F.lit(False))).alias("blocked"))
    used = purchases(card_authorizations, rules).select("contract_no", "card_no").distinct()
    flagged = per_card.join(used.withColumn("used", F.lit(True)), ["contract_no", "card_no"], "left")
    counts = flagged.groupBy("contract_no").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("blocked")).alias("blocked_cards"),
        F.count_if(F.coalesce(F.col("used"), F.lit(False))).alias("used_cards"),
    )
    contracts = card_contracts.select("contract_no")
    out = contracts.join(counts, "contract_no", "left")
    cards = F.coalesce(F.col("cards"), F.lit(0))
    used_cards = F.coalesce(F.col("used_cards"), F.lit(0))
    return out.select(
        "contract_no",
        cards.alias("cards"),
        F.coalesce(F.col("blocked_cards"), F.lit(0)).alias("blocked_cards"),
        used_cards.alias("used_cards"),
        F.try_divide(used_cards.cast(T.DoubleType()), cards.cast(T.DoubleType())).alias("usage_rate"),
    )


def contract_last_purchase_monthly(
    card_authorizations: DataFrame, rules: CardLedgerRules = CardLedgerRules()
) -> DataFrame:
    """Card contracts per month of their last purchase, to follow card churn.

    Each contract's last purchase is found with one grouped maximum, combined
    on the map side, so a contract holding a large share of the rows never
    lands whole in one task.
    """
    last = purchases(card_authorizations, rules).groupBy("contract_no").agg(
        F.max("authorized_at").alias("last_purchase_at")
    )
    return last.groupBy(month_start("last_purchase_at").alias("month")).agg(
        F.count(F.lit(1)).alias("contracts")
    )


def topup_payment_monthly(topup_invoices: DataFrame) -> DataFrame:
    """Per issue month: invoices issued, how many and how much got paid, what is still open, and
    the average whole days from issue to payment of the paid ones.

    One reduction over the invoices, combined on the map side.
    """
    paid = F.col("paid_at").isNotNull()
    days = F.date_diff(F.col("paid_at").cast(T.DateType()), F.col("issued_at").cast(T.DateType()))
    return topup_invoices.groupBy(month_start("issued_at").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(paid).alias("paid_invoices"),
        F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0)).alias("paid_amount"),
        F.coalesce(F.sum(F.when(~paid, F.col("amount"))), F.lit(0)).alias("open_amount"),
        F.avg(F.when(paid, days)).alias("avg_days_to_pay"),
    )


def purchases(card_authorizations: DataFrame, rules: CardLedgerRules = CardLedgerRules()) -> DataFrame:
    """Purchase authorisations of known contracts, with their month as a date."""
    return card_authorizations.where(
        (F.col("txn_type") == F.lit(rules.purchase)) & F.col("contract_no").isNotNull()
    ).withColumn("month", month_start("authorized_at"))


def active_cards_by_contract_month(
    card_authorizations: DataFrame, rules: CardLedgerRules = CardLedgerRules()
) -> DataFrame:
    """Distinct purchasing cards and distinct purchases per contract and month."""
    return (
        purchases(card_authorizations, rules)
        .groupBy("contract_no", "month")
        .agg(F.countDistinct("card_no").alias("active_cards"), F.countDistinct("auth_id").alias("purchases"))
    )


def approx_active_cards_by_contract_month(
    card_authorizations: DataFrame,
    rules: CardLedgerRules = CardLedgerRules(),
    relative_sd: float = 0.02,
) -> DataFrame:
    """Estimated distinct purchasing cards per contract and month (HyperLogLog++).

    Sketches merge on the map side, so the largest contracts never need their
    card sets in one place, and each group's buffer has a fixed size (4096
    registers, about 3 KB, at the default 2 % relative standard deviation)
    however many cards it holds.  A 10 % error bound is then five standard
    deviations away; small groups fall in the sketch's linear-counting range,
    which is close to exact.  Repeated rows never change a sketch.
    """
    return (
        purchases(card_authorizations, rules)
        .groupBy("contract_no", "month")
        .agg(F.approx_count_distinct("card_no", relative_sd).alias("active_cards_est"))
    )
