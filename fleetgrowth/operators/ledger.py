"""The monthly card revenue ledger.

Three sources are reduced to (contract, year, month) before anything is
joined: net authorisations, paid top-ups and partner-network commission.
Each reduction is a two-phase hash aggregate, so a contract holding a large
share of the transactions is combined on the map side and never lands whole
in one task.  The merge then joins tables of one row per contract-month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrowth.config import CardLedgerRules
from fleetgrowth.operators.nested import card_owners

LEDGER_KEYS = ["contract_no", "year", "month"]
LEDGER_COLUMNS = [
    "contract_no",
    "year",
    "month",
    "authorized",
    "topup",
    "client_revenue",
    "network_fee",
    "cobrand_commission",
    "network_revenue",
]
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("contract_no", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("authorized", T.DecimalType(30, 2)),
        T.StructField("topup", T.DecimalType(28, 2)),
        T.StructField("client_revenue", T.DecimalType(29, 2)),
        T.StructField("network_fee", T.DecimalType(33, 6)),
        T.StructField("cobrand_commission", T.DecimalType(28, 2)),
        T.StructField("network_revenue", T.DecimalType(34, 6)),
    ]
)


def _sum_when(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def fee_rate_literal(rules: CardLedgerRules) -> Column:
    """The fee rate as an exact decimal literal with no more digits than it needs."""
    digits = len(rules.fee_rate.as_tuple().digits)
    scale = -rules.fee_rate.as_tuple().exponent
    return F.lit(rules.fee_rate).cast(T.DecimalType(max(digits, scale), scale))


def net_authorizations(card_authorizations: DataFrame, rules: CardLedgerRules = CardLedgerRules()) -> DataFrame:
    """Per contract and month: purchases + bill payments - bill reversals, and the network fee.

    Every row counts as stored; the fee is the fee network's purchases times
    the rate, exact and unrounded.  A NULL contract forms its own group.
    """
    a = card_authorizations
    txn = F.col("txn_type")
    amount = F.col("amount")
    purchases = _sum_when(txn == F.lit(rules.purchase), amount)
    bills = _sum_when(txn == F.lit(rules.bill_payment), amount)
    reversals = _sum_when(txn == F.lit(rules.bill_reversal), amount)
    fee_base = _sum_when((txn == F.lit(rules.purchase)) & (F.col("network") == F.lit(rules.fee_network)), amount)
    return (
        a.groupBy(
            "contract_no",
            F.year("authorized_at").alias("year"),
            F.month("authorized_at").alias("month"),
        )
        .agg(
            (purchases + bills - reversals).alias("authorized"),
            (fee_base * fee_rate_literal(rules)).alias("network_fee"),
        )
    )


def paid_topups(topup_invoices: DataFrame) -> DataFrame:
    """Per contract and payment month: paid top-up value and commission plus fees."""
    paid = topup_invoices.where(F.col("paid_at").isNotNull())
    return paid.groupBy(
        "contract_no",
        F.year("paid_at").alias("year"),
        F.month("paid_at").alias("month"),
    ).agg(
        F.sum("amount").alias("topup"),
        (F.coalesce(F.sum("commission"), F.lit(0)) + F.coalesce(F.sum("fees"), F.lit(0))).alias("client_revenue"),
    )


def cobrand_commissions(
    cobrand_transactions: DataFrame,
    card_contracts: DataFrame,
    rules: CardLedgerRules = CardLedgerRules(),
) -> DataFrame:
    """Per contract and month: validated partner-network value and instalment commission.

    A transaction counts once per instalment (an empty list counts once), and
    once for every contract whose card list holds its card.  Transactions are
    first reduced per card and month, so the join to contracts carries one
    row per card-month rather than one per transaction.
    """
    t = cobrand_transactions.where(
        (F.col("status_code") == F.lit(rules.cobrand_status))
        & (F.col("issuer_code") == F.lit(rules.cobrand_issuer))
        & (F.col("transacted_at") >= F.lit(rules.cobrand_since))
    )
    lines = t.select(
        "card_no",
        F.year("transacted_at").alias("year"),
        F.month("transacted_at").alias("month"),
        "amount",
        F.explode_outer("installments.commission").alias("commission"),
    )
    per_card = lines.groupBy("card_no", "year", "month").agg(
        F.sum("amount").alias("amount"), F.sum("commission").alias("commission")
    )
    owned = per_card.join(card_owners(card_contracts), "card_no")
    return owned.groupBy(*LEDGER_KEYS).agg(
        F.sum("amount").cast(T.DecimalType(28, 2)).alias("cobrand_amount"),
        F.sum("commission").cast(T.DecimalType(28, 2)).alias("cobrand_commission"),
    )


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def merge_card_ledgers(auth: DataFrame, topups: DataFrame, cobrand: DataFrame) -> DataFrame:
    """Align the three sources by contract and month with zero defaults.

    Authorisations and top-ups are matched on all three keys; partner
    commission matches authorisation keys only, so commission in a month
    without authorisations becomes its own row with no contract.  NULL keys
    never match.  Commission is matched before the top-ups, so the many
    top-ups without authorisations never meet in a join on their missing keys.
    """
    t = auth.alias("t")
    f = topups.alias("f")
    c = cobrand.alias("c")

    def same(a: str, b: str) -> Column:
        return (
            (F.col(f"{a}.contract_no") == F.col(f"{b}.contract_no"))
            & (F.col(f"{a}.year") == F.col(f"{b}.year"))
            & (F.col(f"{a}.month") == F.col(f"{b}.month"))
        )

    matched = t.join(c, same("t", "c"), "left").join(f, same("t", "f"), "full_outer")
    unmatched = c.join(t, same("c", "t"), "left_anti")
    fee = _zero(F.col("t.network_fee"))
    commission = _zero(F.col("c.cobrand_commission"))
    ledger = matched.select(
        F.coalesce(F.col("t.contract_no"), F.col("f.contract_no")).alias("contract_no"),
        F.coalesce(F.col("t.year"), F.col("f.year")).alias("year"),
        F.coalesce(F.col("t.month"), F.col("f.month")).alias("month"),
        _zero(F.col("t.authorized")).alias("authorized"),
        _zero(F.col("f.topup")).alias("topup"),
        _zero(F.col("f.client_revenue")).alias("client_revenue"),
        fee.alias("network_fee"),
        commission.alias("cobrand_commission"),
        (fee + commission).alias("network_revenue"),
    )
    alone = {"year": F.col("year"), "month": F.col("month"), "cobrand_commission": commission, "network_revenue": commission}
    kinds = {field.name: field.dataType for field in ledger.schema}
    nothing = lambda name: F.lit(None if name == "contract_no" else 0)
    return ledger.unionByName(unmatched.select(*[alone.get(n, nothing(n)).cast(k).alias(n) for n, k in kinds.items()]))


def merge_card_ledgers_all_keys(auth: DataFrame, topups: DataFrame, cobrand: DataFrame) -> DataFrame:
    """Align the three sources on every (contract, year, month) any of them has.

    Written as one union and one grouped sum rather than chained outer joins:
    a single shuffle, combined on the map side.
    """
    zero = {
        "authorized": T.DecimalType(30, 2),
        "network_fee": T.DecimalType(33, 6),
        "topup": T.DecimalType(28, 2),
        "client_revenue": T.DecimalType(29, 2),
        "cobrand_commission": T.DecimalType(28, 2),
    }

    def side(df: DataFrame, measures: list[str]) -> DataFrame:
        cols = [F.col(k) for k in LEDGER_KEYS]
        for name, dtype in zero.items():
            value = F.coalesce(F.col(name), F.lit(0)) if name in measures else F.lit(0)
            cols.append(value.cast(dtype).alias(name))
        return df.select(*cols)

    stacked = (
        side(auth, ["authorized", "network_fee"])
        .unionByName(side(topups, ["topup", "client_revenue"]))
        .unionByName(side(cobrand, ["cobrand_commission"]))
    )
    summed = stacked.groupBy(*LEDGER_KEYS).agg(*[F.sum(n).cast(t).alias(n) for n, t in zero.items()])
    return summed.select(
        *LEDGER_KEYS,
        "authorized",
        "topup",
        "client_revenue",
        "network_fee",
        "cobrand_commission",
        (F.col("network_fee") + F.col("cobrand_commission")).alias("network_revenue"),
    )
