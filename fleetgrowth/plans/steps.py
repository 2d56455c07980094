"""Single-step queries: one DataFrame operation applied to a whole input table.

The reports are compositions of a small set of steps: scans, projections,
filters, joins, grouped aggregates and column functions.  Each function here
runs one of those steps on its own, over a whole table of the snapshot in
``root``, with the same columns and parameters the reports use it with.
They are building blocks for ad-hoc analysis and let every step be checked
in isolation.  All take ``(spark, root)`` and return a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrowth.config import STANDARD_RUN as RUN
from fleetgrowth.functions.dates import month_start, month_text, timestamp_text
from fleetgrowth.functions.tax_ids import digits_only, padded_tax_id, strip_punctuation
from fleetgrowth.operators import ledger
from fleetgrowth.operators.nested import card_owners
from fleetgrowth.plans.crm import register_for
from fleetgrowth.plans.usage import kept_fuel
from fleetgrowth.sources.tables import TableSet

# Scans and projections -----------------------------------------------------


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole fuel volume table, read with its declared schema."""
    return TableSet(spark, root).fuel_volume


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Registration columns picked and renamed as the usage reports expose them."""
    r = TableSet(spark, root).registrations
    return r.select(
        "registration_sk",
        "customer_sk",
        "billing_code",
        F.col("activation_date").alias("activated_on"),
        F.col("last_transaction_date").alias("last_transaction_on"),
        F.col("status").alias("registration_status"),
    )


def project_extend(spark: SparkSession, root: str) -> DataFrame:
    """Every fuel volume column plus the billing code of each matching registration version."""
    t = TableSet(spark, root)
    volume = t.fuel_volume
    codes = t.registrations.select("registration_sk", "billing_code")
    joined = volume.join(codes, volume["registration_sk"] == codes["registration_sk"])
    return joined.select(volume["*"], codes["billing_code"])


def project_chained(spark: SparkSession, root: str) -> DataFrame:
    """Per contract and month: purchases, the fee derived from them, and purchases net of that fee."""
    a = TableSet(spark, root).card_authorizations
    purchase = F.col("txn_type") == F.lit(RUN.cards.purchase)
    totals = a.groupBy("contract_no", F.year("authorized_at").alias("year"), F.month("authorized_at").alias("month"))
    return (
        totals.agg(F.sum(F.when(purchase, F.col("amount")).otherwise(F.lit(0))).alias("purchases"))
        .withColumn("network_fee", F.col("purchases") * ledger.fee_rate_literal(RUN.cards))
        .withColumn("purchases_after_fee", F.col("purchases") - F.col("network_fee"))
    )


def compose_stages(spark: SparkSession, root: str) -> DataFrame:
    """Fuel volume through three stages: kept fuel types, since the revenue start, monthly sums."""

    def since(df: DataFrame) -> DataFrame:
        return df.where(F.col("reference_date") >= F.lit(RUN.usage.revenue_since))

    def monthly(df: DataFrame) -> DataFrame:
        return df.groupBy("registration_sk", "reference_date").agg(
            F.sum("volume").alias("volume"), F.sum("liters").alias("liters")
        )

    return TableSet(spark, root).fuel_volume.transform(kept_fuel).transform(since).transform(monthly)


# Filters ---------------------------------------------------------------------


def filter_compare(spark: SparkSession, root: str) -> DataFrame:
    """Partner-network transactions with the validated status and the partner issuer."""
    t = TableSet(spark, root).cobrand_transactions
    return t.where(
        (F.col("status_code") == F.lit(RUN.cards.cobrand_status)) & (F.col("issuer_code") == F.lit(RUN.cards.cobrand_issuer))
    )


def filter_since(spark: SparkSession, root: str) -> DataFrame:
    """Revenue rows from the revenue start date on (inclusive, no upper bound)."""
    r = TableSet(spark, root).fuel_revenue
    return r.where(F.col("reference_date") >= F.lit(RUN.usage.revenue_since))


def filter_in(spark: SparkSession, root: str) -> DataFrame:
    """Revenue rows of the fuelling and toll products."""
    r = TableSet(spark, root).fuel_revenue
    return r.where(F.col("product_name").isin(RUN.usage.fuelling_product, "Tolls"))


def filter_not_in(spark: SparkSession, root: str) -> DataFrame:
    """Fuel volume rows whose fuel type is not excluded; an unknown fuel type is dropped too."""
    v = TableSet(spark, root).fuel_volume
    return v.where(~F.col("fuel_type").isin(*RUN.usage.excluded_fuel_types))


def filter_null(spark: SparkSession, root: str) -> DataFrame:
    """Paid top-up invoices (a payment time is present) whose commission is missing."""
    t = TableSet(spark, root).topup_invoices
    return t.where(F.col("paid_at").isNotNull() & F.col("commission").isNull())


def filter_like(spark: SparkSession, root: str) -> DataFrame:
    """Billing codes whose lead source mentions online sales or a store, case-sensitively."""
    b = TableSet(spark, root).billing_codes
    source = F.col("lead_source")
    hit = F.lit(False)
    for needle in RUN.online.needles:
        hit = hit | source.contains(needle)
    return b.where(hit).select("billing_id", "billing_code", "lead_source", "modified_at")


def filter_regex(spark: SparkSession, root: str) -> DataFrame:
    """Send records of communications addressed to users, by a regex on the lower-cased name."""
    m = TableSet(spark, root).message_sends
    pattern = RUN.messages.rules[0][2][0]
    return m.where(F.lower("communication_name").rlike(pattern))


def filter_boolean(spark: SparkSession, root: str) -> DataFrame:
    """Billing codes passing a nested AND/OR referral test in which the date bounds only the source."""
    b = TableSet(spark, root).billing_codes
    r = RUN.opportunities
    by_source = (F.col("created_at") >= F.lit(r.since)) & F.col("lead_source").isin(*r.referral_sources)
    by_origin = F.lit(False)
    for needle in r.origin_substrings:
        by_origin = by_origin | F.col("origin_name").contains(needle)
    keep = by_source | by_origin | F.col("coupon").isin(*r.coupons)
    return b.where(keep).select("billing_id", "billing_code", "lead_source", "origin_name", "coupon", "created_at")


def case_when(spark: SparkSession, root: str) -> DataFrame:
    """Each authorisation's signed amount: purchases and bill payments add, bill reversals subtract,
    other types have none (NULL)."""
    a = TableSet(spark, root).card_authorizations
    c = RUN.cards
    txn = F.col("txn_type")
    signed = F.when(txn.isin(c.purchase, c.bill_payment), F.col("amount")).when(
        txn == F.lit(c.bill_reversal), -F.col("amount")
    )
    return a.select("auth_id", "contract_no", "txn_type", "amount", signed.alias("signed_amount"))


def coalesce_columns(spark: SparkSession, root: str) -> DataFrame:
    """Card counts of each billing-code row with fallbacks: embossed else generated; active this
    month else active else zero."""
    b = TableSet(spark, root).billing_codes
    return b.select(
        "billing_id",
        "modified_at",
        F.coalesce("cards_embossed", "cards_generated").alias("cards_embossed"),
        F.coalesce("cards_active_month", "cards_active", F.lit(0)).alias("cards_active_month"),
    )


# Joins -----------------------------------------------------------------------


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Partner-network transactions with the contract holding their card; unheld cards drop."""
    t = TableSet(spark, root)
    txns = t.cobrand_transactions.select("txn_id", "card_no", "transacted_at", "amount")
    return txns.join(card_owners(t.card_contracts), "card_no").select(
        "txn_id", "card_no", "contract_no", "transacted_at", "amount"
    )


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """Every billing-code row with the register rows of its account's tax id, or NULLs."""
    t = TableSet(spark, root)
    codes = t.billing_codes.select("billing_id", "modified_at", F.col("account.tax_id").alias("tax_id"))
    register = register_for(codes, t.company_register).select(
        F.col("tax_id").alias("_register_tax_id"), "legal_name", "activity_code", "size_code"
    )
    joined = codes.join(register, codes["tax_id"] == register["_register_tax_id"], "left")
    return joined.select("billing_id", "modified_at", "tax_id", "legal_name", "activity_code", "size_code")


def join_left_preaggregated(spark: SparkSession, root: str) -> DataFrame:
    """Every fuel volume row with its registration-month's summed revenue, or NULL.

    Revenue is reduced to one row per join key first, so volume rows never multiply.
    """
    t = TableSet(spark, root)
    revenue = t.fuel_revenue.groupBy("registration_sk", "reference_date").agg(
        F.sum("revenue_total").alias("revenue")
    )
    return t.fuel_volume.join(revenue, ["registration_sk", "reference_date"], "left")


def join_full_outer(spark: SparkSession, root: str) -> DataFrame:
    """Net authorisations and paid top-ups aligned on contract, year and month, zero when absent.

    A NULL contract never matches; its rows stay apart.
    """
    t = TableSet(spark, root)
    a = ledger.net_authorizations(t.card_authorizations, RUN.cards).alias("a")
    p = ledger.paid_topups(t.topup_invoices).alias("p")
    same = (
        (F.col("a.contract_no") == F.col("p.contract_no"))
        & (F.col("a.year") == F.col("p.year"))
        & (F.col("a.month") == F.col("p.month"))
    )
    return a.join(p, same, "full_outer").select(
        F.coalesce("a.contract_no", "p.contract_no").alias("contract_no"),
        F.coalesce("a.year", "p.year").alias("year"),
        F.coalesce("a.month", "p.month").alias("month"),
        F.coalesce("a.authorized", F.lit(0)).alias("authorized"),
        F.coalesce("p.topup", F.lit(0)).alias("topup"),
    )


def join_on_expression(spark: SparkSession, root: str) -> DataFrame:
    """Billing codes matched to the register on the masked tax id with punctuation removed."""
    t = TableSet(spark, root)
    codes = t.billing_codes.select(
        "billing_id", "modified_at", strip_punctuation("account.tax_id_masked").alias("stripped_tax_id")
    )
    register = register_for(codes, t.company_register, "stripped_tax_id").select(
        F.col("tax_id").alias("_register_tax_id"), "legal_name", "size_code"
    )
    joined = codes.join(register, codes["stripped_tax_id"] == register["_register_tax_id"], "left")
    return joined.select("billing_id", "modified_at", "stripped_tax_id", "legal_name", "size_code")


def join_semi(spark: SparkSession, root: str) -> DataFrame:
    """Authorisations of contracts that exist in the contract table."""
    t = TableSet(spark, root)
    auths = t.card_authorizations
    existing = auths.join(t.card_contracts.select("contract_no"), "contract_no", "left_semi")
    return existing.select(*auths.columns)


def join_multiway(spark: SparkSession, root: str) -> DataFrame:
    """Billing codes of existing contracts with contract, account register data and consultant.

    A chain of one inner and one left join; the register is first reduced to
    the tax ids the codes carry.
    """
    t = TableSet(spark, root)
    codes = t.billing_codes.select(
        "billing_id",
        "billing_code",
        "contract_no",
        "modified_at",
        F.col("account.tax_id").alias("tax_id"),
        F.col("consultant.user_id").alias("consultant_id"),
        F.col("consultant.name").alias("consultant_name"),
    )
    contracts = t.card_contracts.select(
        "contract_no", "opened_on", F.col("status").alias("contract_status")
    )
    with_contract = codes.join(contracts, "contract_no")
    register = register_for(with_contract, t.company_register).select(
        F.col("tax_id").alias("_register_tax_id"), "legal_name", "size_code", "state"
    )
    joined = with_contract.join(register, with_contract["tax_id"] == register["_register_tax_id"], "left")
    return joined.select(
        "billing_id",
        "billing_code",
        "contract_no",
        "opened_on",
        "contract_status",
        "tax_id",
        "legal_name",
        "size_code",
        "state",
        "consultant_id",
        "consultant_name",
        "modified_at",
    )


# Aggregations ----------------------------------------------------------------


def agg_sum(spark: SparkSession, root: str) -> DataFrame:
    """Total volume and litres per registration."""
    v = TableSet(spark, root).fuel_volume
    return v.groupBy("registration_sk").agg(F.sum("volume").alias("volume"), F.sum("liters").alias("liters"))


def agg_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest revenue row per registration and month."""
    r = TableSet(spark, root).fuel_revenue
    return r.groupBy("registration_sk", "reference_date").agg(F.max("revenue_total").alias("max_revenue"))


def agg_count(spark: SparkSession, root: str) -> DataFrame:
    """Register rows with a known tax id per state; repeated tax ids count each time."""
    c = TableSet(spark, root).company_register
    return c.groupBy("state").agg(F.count("tax_id").alias("companies"))


def agg_sum_if(spark: SparkSession, root: str) -> DataFrame:
    """Per contract and month, one sum per transaction category, zero when none match."""
    a = TableSet(spark, root).card_authorizations
    c = RUN.cards
    txn = F.col("txn_type")

    def sum_if(kind: str) -> F.Column:
        return F.sum(F.when(txn == F.lit(kind), F.col("amount")).otherwise(F.lit(0)))

    return a.groupBy(
        "contract_no", F.year("authorized_at").alias("year"), F.month("authorized_at").alias("month")
    ).agg(
        sum_if(c.purchase).alias("purchases"),
        sum_if(c.bill_payment).alias("bill_payments"),
        sum_if(c.bill_reversal).alias("bill_reversals"),
    )


def agg_count_if(spark: SparkSession, root: str) -> DataFrame:
    """Per send service: rows, delivered rows and rejected rows."""
    m = TableSet(spark, root).message_sends
    status = F.col("status")
    return m.groupBy("service").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_if(F.coalesce(status == F.lit("Delivered"), F.lit(False))).alias("delivered"),
        F.count_if(F.coalesce(status == F.lit("Rejected"), F.lit(False))).alias("rejected"),
    )


def agg_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """Per contract, summed commission and fees with zero for contracts that have none."""
    t = TableSet(spark, root).topup_invoices
    return t.groupBy("contract_no").agg(
        F.coalesce(F.sum("commission"), F.lit(0)).alias("commission"),
        F.coalesce(F.sum("fees"), F.lit(0)).alias("fees"),
        F.sum(F.coalesce("fees", F.lit(0))).alias("fees_zero_filled"),
    )


def agg_by_expression(spark: SparkSession, root: str) -> DataFrame:
    """Send records per communication and the year and month of its start."""
    m = TableSet(spark, root).message_sends
    return m.groupBy(
        "communication_name", F.year("started_at").alias("year"), F.month("started_at").alias("month")
    ).agg(F.count(F.lit(1)).alias("sends"))


def agg_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Opens per message sent for each communication: a NULL message total counts as 1, zero gives NULL."""
    m = TableSet(spark, root).message_sends
    sums = m.groupBy("communication_name").agg(
        F.sum("opens").alias("opens"), F.sum("message_count").alias("messages")
    )
    ratio = F.try_divide(
        F.coalesce("opens", F.lit(0)).cast(T.DoubleType()), F.coalesce("messages", F.lit(1)).cast(T.DoubleType())
    )
    return sums.select("communication_name", ratio.alias("open_ratio"))


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """The distinct (contract, billing code) pairs of the CRM extract."""
    return TableSet(spark, root).billing_codes.select("contract_no", "billing_code").distinct()


# Column functions --------------------------------------------------------------


def str_regexp_replace(spark: SparkSession, root: str) -> DataFrame:
    """Each listed tax id with every non-digit removed."""
    t = TableSet(spark, root).tax_id_list
    return t.select("tax_id", digits_only("tax_id").alias("digits"))


def str_replace(spark: SparkSession, root: str) -> DataFrame:
    """Each communication name with its ordinary spaces removed."""
    m = TableSet(spark, root).message_sends
    return m.select("send_id", F.replace("communication_name", F.lit(" "), F.lit("")).alias("name_without_spaces"))


def str_lpad(spark: SparkSession, root: str) -> DataFrame:
    """Each listed tax id's digits padded on the left to 14 (longer ones cut)."""
    t = TableSet(spark, root).tax_id_list
    return t.select("tax_id", padded_tax_id("tax_id").alias("padded"))


def str_length(spark: SparkSession, root: str) -> DataFrame:
    """Character count of each register name."""
    c = TableSet(spark, root).company_register
    return c.select("tax_id", "legal_name", F.length("legal_name").alias("name_length"))


def str_lower(spark: SparkSession, root: str) -> DataFrame:
    """Each communication name in lower case, accents kept."""
    m = TableSet(spark, root).message_sends
    return m.select("send_id", F.lower("communication_name").alias("name_lower"))


def str_substring(spark: SparkSession, root: str) -> DataFrame:
    """The first two and the last two characters of each register name."""
    c = TableSet(spark, root).company_register
    name = F.col("legal_name")
    return c.select(
        "tax_id",
        "legal_name",
        F.substring(name, 1, 2).alias("head"),
        F.substring(name, -2, 2).alias("tail"),
    )


def str_concat(spark: SparkSession, root: str) -> DataFrame:
    """Billing code and type joined by a dash; NULL when either is NULL."""
    b = TableSet(spark, root).billing_codes
    return b.select(
        "billing_id", "modified_at", F.concat("billing_code", F.lit("-"), "billing_type").alias("code_and_type")
    )


def date_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Days from each registration's last transaction to the run's as-of date (today when unset)."""
    r = TableSet(spark, root).registrations
    anchor = F.current_date() if RUN.as_of is None else F.lit(RUN.as_of)
    return r.select(
        "registration_sk", "version_start", F.date_diff(anchor, "last_transaction_date").alias("days_since_last")
    )


def date_add_months(spark: SparkSession, root: str) -> DataFrame:
    """Each registration's activation date moved forward by three calendar months."""
    r = TableSet(spark, root).registrations
    return r.select(
        "registration_sk", "version_start", F.add_months("activation_date", 3).alias("review_date")
    )


def date_trunc_month(spark: SparkSession, root: str) -> DataFrame:
    """The first day of each authorisation's month, as a date."""
    a = TableSet(spark, root).card_authorizations
    return a.select("auth_id", month_start("authorized_at").alias("auth_month"))


def date_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Billing-code dates written as text: creation to the second, activation day, creation month."""
    b = TableSet(spark, root).billing_codes
    return b.select(
        "billing_id",
        "modified_at",
        timestamp_text("created_at").alias("created_text"),
        F.date_format("activated_on", "yyyy-MM-dd").alias("activated_text"),
        month_text("created_at").alias("month_text"),
    )


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year and month numbers of each invoice's payment time."""
    t = TableSet(spark, root).topup_invoices
    return t.select("invoice_id", F.year("paid_at").alias("year"), F.month("paid_at").alias("month"))


def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    """Billing-code fields converted: the code as a number (NULL when not one), contract and days as text."""
    b = TableSet(spark, root).billing_codes
    return b.select(
        "billing_id",
        "modified_at",
        F.col("billing_code").try_cast(T.LongType()).alias("code_number"),
        F.col("contract_no").cast(T.StringType()).alias("contract_text"),
        F.col("days_idle").cast(T.StringType()).alias("days_idle_text"),
    )


def math_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: amount less commission and fees, the fee at the card rate, and half the amount."""
    t = TableSet(spark, root).topup_invoices
    return t.select(
        "invoice_id",
        (F.col("amount") - F.coalesce("commission", F.lit(0)) - F.coalesce("fees", F.lit(0))).alias("net_amount"),
        (F.col("amount") * ledger.fee_rate_literal(RUN.cards)).alias("fee_at_rate"),
        (F.col("amount") / F.lit(2)).alias("half_amount"),
    )


def math_round(spark: SparkSession, root: str) -> DataFrame:
    """Litres per registration and month, summed and then rounded half up to two places."""
    v = TableSet(spark, root).fuel_volume
    return v.groupBy("registration_sk", "reference_date").agg(F.round(F.sum("liters"), 2).alias("liters"))


def _seconds_to_view(m: DataFrame) -> DataFrame:
    """Seconds from send to view, exact to the microsecond and free of any time zone."""
    elapsed = (F.col("seen_at") - F.col("sent_at")).cast("interval second").cast(T.DecimalType(18, 6))
    return m.where(F.col("seen_at").isNotNull()).select("send_id", elapsed.cast(T.DoubleType()).alias("seconds"))


def math_floor(spark: SparkSession, root: str) -> DataFrame:
    """Whole minutes from send to view of each seen message."""
    m = _seconds_to_view(TableSet(spark, root).message_sends)
    return m.select("send_id", "seconds", F.floor(F.col("seconds") / F.lit(60.0)).alias("minutes"))


def math_mod(spark: SparkSession, root: str) -> DataFrame:
    """Seconds past the whole minute from send to view of each seen message."""
    m = _seconds_to_view(TableSet(spark, root).message_sends)
    return m.select("send_id", "seconds", (F.col("seconds") % F.lit(60.0)).alias("remainder"))
