"""How well the source tables fit together, before reports join them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Child keys and the parent keys that the reports match them with.
LINKS: tuple[tuple[str, str], ...] = (
    ("fuel_volume.registration_sk", "registrations.registration_sk"),
    ("fuel_revenue.registration_sk", "registrations.registration_sk"),
    ("freight_daily.registration_sk", "registrations.registration_sk"),
    ("registrations.customer_sk", "fleet_customers.customer_sk"),
    ("registrations.billing_code", "billing_codes.billing_code"),
    ("card_authorizations.contract_no", "card_contracts.contract_no"),
    ("topup_invoices.contract_no", "card_contracts.contract_no"),
    ("billing_codes.contract_no", "card_contracts.contract_no"),
    ("cobrand_transactions.card_no", "card_contracts.cards.card_no"),
    ("billing_codes.account.tax_id", "company_register.tax_id"),
    ("leads.tax_id", "company_register.tax_id"),
)
LISTS = {"card_contracts.cards"}


def linked_tables() -> list[str]:
    """The tables that ``LINKS`` names."""
    return sorted({end.split(".")[0] for link in LINKS for end in link})


def _key_counts(tables: dict[str, DataFrame], path: str, count: str) -> DataFrame:
    """How many rows (or list elements) have each value of the column at ``path``."""
    table, column = path.split(".", 1)
    rows = tables[table]
    outer = column.split(".")[0]
    if f"{table}.{outer}" in LISTS:
        rows = rows.select(F.explode(outer).alias(outer))
    return rows.groupBy(F.col(column).alias("key")).agg(F.count("*").alias(count))


def source_link_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per link: child rows, rows without a key, rows and keys without a parent, and rows that a join would multiply.

    Both sides are counted by key before they meet, so the join has one row a
    key however often a key is repeated.
    """

    def audited(child: str, parent: str) -> DataFrame:
        parents = _key_counts(tables, parent, "parents").where("key is not null")
        met = _key_counts(tables, child, "rows").join(parents, "key", "left")
        lost = F.col("key").isNotNull() & F.col("parents").isNull()
        rows = lambda test: F.coalesce(F.sum(F.when(test, F.col("rows"))), F.lit(0))
        return met.agg(
            rows(F.lit(True)).alias("child_rows"),
            rows(F.col("key").isNull()).alias("null_rows"),
            rows(lost).alias("unmatched_rows"),
            F.count_if(lost).alias("unmatched_keys"),
            rows(F.col("parents") > 1).alias("multiplied_rows"),
        ).select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*")

    return reduce(DataFrame.unionByName, (audited(*link) for link in LINKS))
