"""Fuel, freight and toll usage reports.

The reports read the monthly usage facts of billing registrations, follow a
hand-typed list of customers or the referral cohort, and report per month.
Filters on dates are typed literals so they reach the Parquet scan.  The
customers and registrations of a hand-typed list, and the codes and
registrations of the referral cohort, are counted first; within a row bound
they are broadcast, so registrations and facts are joined where they are
read, and past it Spark plans a shuffle join.  Where the defined result multiplies rows across a many-to-many
join, the sides are reduced per join key first and the multiplicities are
applied arithmetically, which gives the same sums without materialising
the product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrowth.config import ChannelRules, ReferralRules, UsageRules
from fleetgrowth.functions.dates import month_start, month_text, trailing_start
from fleetgrowth.functions.rules import acquisition_channel
from fleetgrowth.functions.tax_ids import padded_tax_id
from fleetgrowth.operators.customers import cleaned_list, listed_customers
from fleetgrowth.operators.latest import current_registrations, latest_per_key, register_latest_per_tax_id
from fleetgrowth.operators.referral import referred_billing_codes, referred_billing_rows
from fleetgrowth.operators.sizing import checked_broadcast, maybe_broadcast

VOLUME = T.DecimalType(28, 2)
LITERS_SUM = T.DecimalType(28, 3)
FUEL_REPORT_KEYS = ["tax_id", "activation_date", "last_transaction_date", "status", "reference_date", "product_type"]


def kept_fuel(fuel_volume: DataFrame, rules: UsageRules = UsageRules()) -> DataFrame:
    """Volume rows with a known fuel type that is not excluded (NULL fuel types drop too)."""
    fuel = F.col("fuel_type")
    return fuel_volume.where(fuel.isNotNull() & ~fuel.isin(*rules.excluded_fuel_types))


def fuel_volume_history(fuel_volume: DataFrame) -> DataFrame:
    """Every volume row, newest reference month first."""
    return fuel_volume.orderBy(F.col("reference_date").desc())


def recent_fuel_volume(
    fuel_volume: DataFrame, as_of: dt.date | None = None, rules: UsageRules = UsageRules()
) -> DataFrame:
    """Volume rows of the trailing calendar months without excluded fuel types, newest first."""
    start = trailing_start(as_of, rules.trailing_months)
    recent = kept_fuel(fuel_volume, rules).where(F.col("reference_date") >= start)
    return recent.orderBy(F.col("reference_date").desc())


def trailing_months_revenue(fuel_revenue: DataFrame, as_of: dt.date | None = None, months: int = 3) -> DataFrame:
    """Revenue rows from the first day of the month ``months - 1`` before ``as_of`` onward."""
    return fuel_revenue.where(F.col("reference_date") >= trailing_start(as_of, months))


def rows_for_registrations(df: DataFrame, keys: Sequence[int]) -> DataFrame:
    """Rows whose ``registration_sk`` is one of ``keys``, compared as exact 64-bit integers."""
    literals = [F.lit(int(k)).cast(T.LongType()) for k in keys]
    return df.where(F.col("registration_sk").isin(*literals))


def customer_by_tax_id(customers: DataFrame, tax_id: str) -> DataFrame:
    """Customers whose stored tax id equals ``tax_id`` exactly."""
    return customers.where(F.col("tax_id") == F.lit(tax_id))


def registration_by_billing_code(registrations: DataFrame, billing_code: str) -> DataFrame:
    """Every version of the registrations carrying ``billing_code`` (compared as text)."""
    return registrations.where(F.col("billing_code") == F.lit(str(billing_code)))


def registration_listing(registrations: DataFrame) -> DataFrame:
    """All registration rows, every version."""
    return registrations


def _listed_registrations(
    tax_id_list: DataFrame,
    customers: DataFrame,
    registrations: DataFrame,
    list_column: str,
    dedupe: bool,
    latest_version: bool,
) -> tuple[DataFrame, bool]:
    """The registrations of listed customers, counted and broadcast when within the checked bound.

    The fuel, revenue, freight and toll facts are then filtered and joined
    where they are read, without a shuffle of the fact side.
    """
    regs = current_registrations(registrations) if latest_version else registrations
    regs = regs.select("customer_sk", "registration_sk", "activation_date", "last_transaction_date", "status")
    listed, _ = checked_broadcast(listed_customers(tax_id_list, customers, list_column, dedupe))
    return checked_broadcast(listed.join(regs, "customer_sk"))


def customer_fuel_report(
    tax_id_list: DataFrame,
    customers: DataFrame,
    registrations: DataFrame,
    fuel_volume: DataFrame,
    fuel_revenue: DataFrame,
    as_of: dt.date | None = None,
    rules: UsageRules = UsageRules(),
    *,
    list_column: str = "tax_id",
    dedupe: bool = False,
    latest_version: bool = False,
) -> DataFrame:
    """Trailing months of fuel volume for listed customers, with that month's revenue.

    Grouped by tax id, registration attributes, month and product.  Volume and
    litres sum over every pairing of list row, customer and registration
    version.  Revenue is the month's summed revenue of a registration, taken
    as the largest over the group's registrations, so it repeats on each
    product row and is not additive.  ``dedupe`` counts each listed customer
    once; ``latest_version`` uses only each registration's newest version.
    """
    start = trailing_start(as_of, rules.trailing_months)
    regs, small = _listed_registrations(tax_id_list, customers, registrations, list_column, dedupe, latest_version)
    volume = kept_fuel(fuel_volume, rules).where(F.col("reference_date") >= start)
    volume = volume.select("registration_sk", "reference_date", "product_type", "volume", "liters")
    reg_keys = maybe_broadcast(regs.select("registration_sk").distinct(), small)
    revenue = (
        fuel_revenue.where(F.col("reference_date") >= start)
        .join(reg_keys, "registration_sk", "left_semi")
        .groupBy("registration_sk", "reference_date")
        .agg(F.sum("revenue_total").alias("revenue"))
    )
    joined = regs.join(volume, "registration_sk").join(revenue, ["registration_sk", "reference_date"], "left")
    return joined.groupBy(*FUEL_REPORT_KEYS).agg(
        F.sum("volume").cast(VOLUME).alias("volume"),
        F.sum("liters").cast(LITERS_SUM).alias("liters"),
        F.max("revenue").cast(VOLUME).alias("revenue"),
    )


def customer_fuel_report_distinct(
    tax_id_list: DataFrame,
    customers: DataFrame,
    registrations: DataFrame,
    fuel_volume: DataFrame,
    fuel_revenue: DataFrame,
    as_of: dt.date | None = None,
    rules: UsageRules = UsageRules(),
) -> DataFrame:
    """The fuel report with each listed customer counted once and only current registrations."""
    return customer_fuel_report(
        tax_id_list,
        customers,
        registrations,
        fuel_volume,
        fuel_revenue,
        as_of,
        rules,
        dedupe=True,
        latest_version=True,
    )


def customer_fuel_matched(
    tax_id_list: DataFrame,
    customers: DataFrame,
    registrations: DataFrame,
    fuel_volume: DataFrame,
    fuel_revenue: DataFrame,
    as_of: dt.date | None = None,
    rules: UsageRules = UsageRules(),
) -> DataFrame:
    """The fuel report inner-joined to raw revenue rows, summing both sides.

    Each volume row counts once per revenue row of its registration-month and
    each revenue row once per volume row; months without revenue drop.  The
    revenue rows are reduced to (count, sum) per registration-month first, so
    the over-count is computed without building the cross product.
    """
    start = trailing_start(as_of, rules.trailing_months)
    regs, small = _listed_registrations(tax_id_list, customers, registrations, "tax_id", False, False)
    volume = kept_fuel(fuel_volume, rules).where(F.col("reference_date") >= start)
    volume = volume.select("registration_sk", "reference_date", "product_type", "volume", "liters")
    reg_keys = maybe_broadcast(regs.select("registration_sk").distinct(), small)
    revenue = (
        fuel_revenue.join(reg_keys, "registration_sk", "left_semi")
        .groupBy("registration_sk", "reference_date")
        .agg(F.count(F.lit(1)).alias("revenue_rows"), F.sum("revenue_total").alias("revenue_sum"))
    )
    joined = regs.join(volume, "registration_sk").join(revenue, ["registration_sk", "reference_date"])
    return joined.groupBy(*FUEL_REPORT_KEYS).agg(
        F.sum(F.col("volume") * F.col("revenue_rows")).cast(VOLUME).alias("volume"),
        F.sum(F.col("liters") * F.col("revenue_rows")).cast(LITERS_SUM).alias("liters"),
        F.sum("revenue_sum").cast(VOLUME).alias("revenue"),
    )


def volume_revenue_check(
    fuel_volume: DataFrame,
    fuel_revenue: DataFrame,
    registrations: DataFrame,
    billing_code: str,
    rules: UsageRules = UsageRules(),
) -> DataFrame:
    """Volume, litres and revenue per registration and month for one billing code, all dates.

    Defined as the sums over the three-way join of volume rows, revenue rows
    and registration versions, so each value counts once per matching row on
    the other sides.  Each side is reduced to (count, sum) per key and the
    products of counts are applied, which is the same number.
    """
    versions = (
        registrations.where(F.col("billing_code") == F.lit(str(billing_code)))
        .groupBy("registration_sk", "billing_code")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    keys = versions.select("registration_sk")
    volume = (
        kept_fuel(fuel_volume, rules)
        .join(keys, "registration_sk", "left_semi")
        .groupBy("registration_sk", "reference_date")
        .agg(
            F.count(F.lit(1)).alias("volume_rows"),
            F.sum("volume").alias("volume_sum"),
            F.sum("liters").alias("liters_sum"),
        )
    )
    revenue = (
        fuel_revenue.join(keys, "registration_sk", "left_semi")
        .groupBy("registration_sk", "reference_date")
        .agg(F.count(F.lit(1)).alias("revenue_rows"), F.sum("revenue_total").alias("revenue_sum"))
    )
    joined = volume.join(revenue, ["registration_sk", "reference_date"]).join(versions, "registration_sk")
    other_volume = F.col("revenue_rows") * F.col("versions")
    return joined.select(
        "registration_sk",
        "billing_code",
        "reference_date",
        (F.col("volume_sum") * other_volume).cast(VOLUME).alias("volume"),
        (F.col("liters_sum") * other_volume).cast(LITERS_SUM).alias("liters"),
        (F.col("revenue_sum") * F.col("volume_rows") * F.col("versions")).cast(VOLUME).alias("revenue"),
    )


def volume_revenue_reconciliation(
    fuel_volume: DataFrame, fuel_revenue: DataFrame, rules: UsageRules = UsageRules()
) -> DataFrame:
    """Volume beside revenue per registration and month, each side summed once.

    One union and one grouped sum, so a single shuffle and no join; a side
    without rows for a key leaves its columns NULL.
    """
    keys = ["registration_sk", "reference_date"]
    volume = kept_fuel(fuel_volume, rules).select(
        *keys, "volume", "liters", F.lit(None).cast(T.DecimalType(18, 2)).alias("revenue_total")
    )
    revenue = fuel_revenue.select(
        *keys,
        F.lit(None).cast(T.DecimalType(18, 2)).alias("volume"),
        F.lit(None).cast(T.DecimalType(18, 3)).alias("liters"),
        "revenue_total",
    )
    return (
        volume.unionByName(revenue)
        .groupBy(*keys)
        .agg(
            F.sum("volume").alias("volume"),
            F.sum("liters").alias("liters"),
            F.sum("revenue_total").alias("revenue"),
        )
    )


def _usage_by_month(
    tax_id_list: DataFrame,
    customers: DataFrame,
    registrations: DataFrame,
    facts: DataFrame,
    date_column: str,
    as_of: dt.date | None,
    months: int,
    list_column: str,
    measures: list[Column],
) -> DataFrame:
    start = trailing_start(as_of, months)
    regs, _ = _listed_registrations(tax_id_list, customers, registrations, list_column, False, False)
    recent = facts.where(F.col(date_column) >= start)
    joined = regs.join(recent, "registration_sk")
    return joined.groupBy(
        "tax_id", "activation_date", "status", month_text(date_column).alias("month")
    ).agg(*measures)


def customer_freight_report(
    tax_id_list: DataFrame,
    customers: DataFrame,
    registrations: DataFrame,
    freight_daily: DataFrame,
    as_of: dt.date | None = None,
    rules: UsageRules = UsageRules(),
    *,
    list_column: str = "tax_id",
) -> DataFrame:
    """Monthly freight value (rounded half up to cents after summing) and emissions of listed customers."""
    measures = [
        F.round(F.sum("freight_value"), 2).cast(T.DecimalType(28, 2)).alias("freight_value"),
        F.sum("emission_amount").cast(T.LongType()).alias("emission_amount"),
    ]
    return _usage_by_month(
        tax_id_list, customers, registrations, freight_daily, "issue_date", as_of,
        rules.trailing_months, list_column, measures,
    )


def customer_toll_report(
    tax_id_list: DataFrame,
    customers: DataFrame,
    registrations: DataFrame,
    toll_passages: DataFrame,
    as_of: dt.date | None = None,
    rules: UsageRules = UsageRules(),
    *,
    list_column: str = "tax_id",
) -> DataFrame:
    """Monthly toll amount (the absolute amount of each passage) of listed customers."""
    measures = [F.sum("absolute_amount").cast(T.DecimalType(28, 2)).alias("toll_amount")]
    return _usage_by_month(
        tax_id_list, customers, registrations, toll_passages, "reference_date", as_of,
        rules.trailing_months, list_column, measures,
    )


def fuel_revenue_detail(
    fuel_revenue: DataFrame,
    registrations: DataFrame,
    rules: UsageRules = UsageRules(),
) -> DataFrame:
    """Fuelling revenue rows since the start date, each with its registration's billing code.

    A revenue row appears once per version of its registration, or once with a
    NULL code when no registration matches.
    """
    revenue = fuel_revenue.where(
        (F.col("product_name") == F.lit(rules.fuelling_product))
        & (F.col("reference_date") >= F.lit(rules.revenue_since))
    )
    codes = registrations.select("registration_sk", "billing_code")
    return revenue.join(codes, "registration_sk", "left").select(
        "billing_code", "reference_date", "product_name", "revenue_total", "revenue_merchant", "revenue_client"
    )


def _referred_registrations(registrations: DataFrame, billing_codes: DataFrame, rules: ReferralRules) -> DataFrame:
    """Registration versions of referred billing codes.

    The cohort's codes, and then its registrations, are counted and broadcast
    within the checked bound, so neither the registrations nor the facts are
    shuffled to meet a small cohort.
    """
    codes, _ = checked_broadcast(referred_billing_codes(billing_codes, rules))
    regs = registrations.select("registration_sk", "billing_code").join(codes, "billing_code", "left_semi")
    return checked_broadcast(regs)[0]


def referral_fuel_volume(
    fuel_volume: DataFrame,
    registrations: DataFrame,
    billing_codes: DataFrame,
    rules: ReferralRules = ReferralRules(),
    usage: UsageRules = UsageRules(),
) -> DataFrame:
    """Volume rows since the referral start of registrations whose billing code is referred.

    A row repeats once per registration version carrying a referred code.
    """
    volume = kept_fuel(fuel_volume, usage).where(F.col("reference_date") >= F.lit(rules.since))
    regs = _referred_registrations(registrations, billing_codes, rules)
    return volume.join(regs, "registration_sk").select(*fuel_volume.columns, "billing_code")


def referral_fuel_revenue(
    fuel_revenue: DataFrame,
    registrations: DataFrame,
    billing_codes: DataFrame,
    rules: ReferralRules = ReferralRules(),
    usage: UsageRules = UsageRules(),
) -> DataFrame:
    """The fuelling revenue detail restricted to referred billing codes."""
    revenue = fuel_revenue.where(
        (F.col("product_name") == F.lit(usage.fuelling_product))
        & (F.col("reference_date") >= F.lit(usage.revenue_since))
    )
    regs = _referred_registrations(registrations, billing_codes, rules)
    return revenue.join(regs, "registration_sk").select(
        "billing_code", "reference_date", "product_name", "revenue_total", "revenue_merchant", "revenue_client"
    )


def referral_volume_monthly(
    fuel_volume: DataFrame,
    registrations: DataFrame,
    billing_codes: DataFrame,
    rules: ReferralRules = ReferralRules(),
    usage: UsageRules = UsageRules(),
) -> DataFrame:
    """Monthly volume, litres and row count per referred billing code."""
    rows = referral_fuel_volume(fuel_volume, registrations, billing_codes, rules, usage)
    return rows.groupBy("billing_code", "reference_date").agg(
        F.sum("volume").alias("volume"),
        F.sum("liters").alias("liters"),
        F.count(F.lit(1)).alias("rows"),
    )


def referred_code_channels(
    billing_codes: DataFrame, rules: ReferralRules = ReferralRules(), channels: ChannelRules = ChannelRules()
) -> DataFrame:
    """Each referred billing code with the acquisition channel of its newest referred extract row."""
    rows = referred_billing_rows(billing_codes, rules)
    newest = latest_per_key(
        rows,
        ["billing_code"],
        [F.col("modified_at").desc(), F.col("billing_id").desc(), F.col("created_at").desc()],
    )
    return newest.select("billing_code", acquisition_channel("lead_source", "origin_name", channels).alias("channel"))


def referral_volume_by_channel(
    fuel_volume: DataFrame,
    registrations: DataFrame,
    billing_codes: DataFrame,
    rules: ReferralRules = ReferralRules(),
    usage: UsageRules = UsageRules(),
    channels: ChannelRules = ChannelRules(),
) -> DataFrame:
    """Monthly fuel volume of referred customers per acquisition channel, for the growth dashboard.

    Each current registration whose billing code is referred counts once,
    under the channel of that code's newest referred extract row, so volume
    is additive across channels.  Volume is reduced per registration and
    month before it meets the registrations, so a registration with many
    rows never multiplies work in the join.
    """
    codes, _ = checked_broadcast(referred_code_channels(billing_codes, rules, channels))
    regs = current_registrations(registrations).select("registration_sk", "billing_code").join(codes, "billing_code")
    regs, _ = checked_broadcast(regs)
    volume = (
        kept_fuel(fuel_volume, usage)
        .where(F.col("reference_date") >= F.lit(rules.since))
        .groupBy("registration_sk", "reference_date")
        .agg(F.sum("volume").alias("volume"), F.sum("liters").alias("liters"))
    )
    return (
        volume.join(regs, "registration_sk")
        .groupBy("channel", "reference_date")
        .agg(
            F.countDistinct("billing_code").alias("billing_codes"),
            F.sum("volume").alias("volume"),
            F.sum("liters").alias("liters"),
        )
    )


def registration_activity_monthly(registrations: DataFrame) -> DataFrame:
    """Current registrations per month of their last transaction and status, to follow churn.

    Only each registration's newest version counts.  ``customers`` is the
    number of distinct customers behind them.  Registrations that never
    transacted form the group with a NULL month.
    """
    current = current_registrations(registrations)
    return current.groupBy(month_start("last_transaction_date").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.countDistinct("customer_sk").alias("customers"),
    )


def late_load_cutoff(reference_date: Column) -> Column:
    """The load time from which a row of a reference month counts as late: the start of the second
    month after it, when the following month's reports have closed."""
    return F.add_months(F.trunc(reference_date, "month"), 2).cast(T.TimestampNTZType())


def fuel_volume_late_loads(fuel_volume: DataFrame) -> DataFrame:
    """Per reference month, how much volume arrived late, so reports can show how far a closed
    month may still move.

    Every row counts as stored.  ``late_share`` is late volume over all volume
    (NULL when the month's volume is zero or unknown); ``latest_load`` is the
    month's newest load time.
    """
    late = F.col("loaded_at") >= late_load_cutoff(F.col("reference_date"))
    monthly = fuel_volume.groupBy("reference_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("volume").alias("volume"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("volume"))), F.lit(0)).alias("late_volume"),
        F.max("loaded_at").alias("latest_load"),
    )
    share = F.try_divide(F.col("late_volume").cast(T.DoubleType()), F.col("volume").cast(T.DoubleType()))
    return monthly.select(
        "reference_date", "rows", "volume", "late_rows", "late_volume", share.alias("late_share"), "latest_load"
    )


def fuel_volume_quality(fuel_volume: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per reference month, counts of volume rows that break what the usage reports assume.

    Rows are first reduced to distinct rows with their multiplicity (NULLs
    compare equal), so repeats are counted without a second pass and the
    lookup of registration keys joins distinct rows only.
    """
    columns = fuel_volume.columns
    distinct_rows = fuel_volume.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    known = registrations.select("registration_sk").distinct().withColumn("known", F.lit(True))
    flagged = distinct_rows.join(known, "registration_sk", "left")
    n = F.col("copies")

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast(T.LongType())

    late_from = late_load_cutoff(F.col("reference_date"))
    return flagged.groupBy("reference_date").agg(
        F.sum(n).cast(T.LongType()).alias("rows"),
        F.sum(n - 1).cast(T.LongType()).alias("repeated_rows"),
        rows_where(F.col("fuel_type").isNull()).alias("null_fuel_type"),
        rows_where(F.col("known").isNull()).alias("unmatched_registration"),
        rows_where(F.col("volume") < 0).alias("negative_volume"),
        rows_where(F.col("volume").isNull() | F.col("liters").isNull()).alias("missing_amount"),
        rows_where(F.col("loaded_at") >= late_from).alias("late_loads"),
    )


def tax_id_list_enrichment(
    tax_id_list: DataFrame,
    customers: DataFrame,
    registrations: DataFrame,
    company_register: DataFrame,
    list_column: str = "tax_id",
) -> DataFrame:
    """Each researched id with its customer count, registration count and register status.

    Lookups are computed once per distinct cleaned id and joined back to the
    list rows, so repeated list rows cost nothing extra.
    """
    raw = F.col(list_column)
    listed = tax_id_list.select(raw.alias("raw_tax_id"), padded_tax_id(raw).alias("tax_id"))
    ids = cleaned_list(tax_id_list, list_column, dedupe=True)
    cust, _ = checked_broadcast(customers.select("customer_sk", "tax_id").join(ids, "tax_id", "left_semi"))
    cust_counts = cust.groupBy("tax_id").agg(F.count(F.lit(1)).alias("customers"))
    reg_counts = (
        cust.join(registrations.select("customer_sk", "registration_sk"), "customer_sk")
        .groupBy("tax_id")
        .agg(F.countDistinct("registration_sk").alias("registrations"))
    )
    register = register_latest_per_tax_id(company_register.join(ids, "tax_id", "left_semi")).select(
        "tax_id", F.col("status").alias("register_status"), F.lit(True).alias("in_register")
    )
    out = listed.join(cust_counts, "tax_id", "left").join(reg_counts, "tax_id", "left").join(register, "tax_id", "left")
    return out.select(
        "raw_tax_id",
        "tax_id",
        F.coalesce(F.col("customers"), F.lit(0)).cast(T.LongType()).alias("customers"),
        F.coalesce(F.col("registrations"), F.lit(0)).cast(T.LongType()).alias("registrations"),
        F.coalesce(F.col("in_register"), F.lit(False)).alias("in_register"),
        "register_status",
    )
