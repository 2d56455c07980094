"""Matching hand-typed tax ids to customers and their registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrowth.functions.tax_ids import digits_only, padded_tax_id, strip_punctuation
from fleetgrowth.operators.sizing import checked_broadcast


def normalize_tax_ids(df: DataFrame, column: str = "tax_id") -> DataFrame:
    """Each raw id beside its three cleanings: padded digits, digits only, punctuation stripped."""
    raw = F.col(column)
    return df.select(
        raw.alias("raw_tax_id"),
        padded_tax_id(raw).alias("padded"),
        digits_only(raw).alias("digits"),
        strip_punctuation(raw).alias("stripped"),
    )


def tax_id_list_cleanup(df: DataFrame, column: str = "tax_id") -> DataFrame:
    """Each listed id beside its digits, its 14-character padded form and that form's length."""
    raw = F.col(column)
    padded = padded_tax_id(raw)
    return df.select(
        raw.alias("raw_tax_id"),
        digits_only(raw).alias("digits"),
        padded.alias("tax_id"),
        F.length(padded).alias("tax_id_length"),
    )


def cleaned_list(df: DataFrame, column: str = "tax_id", dedupe: bool = False) -> DataFrame:
    """The listed ids as ``raw_tax_id`` and padded ``tax_id``; NULL ids dropped.

    With ``dedupe`` each cleaned id appears once, however many list rows or
    spellings carry it.
    """
    out = df.select(F.col(column).alias("raw_tax_id"), padded_tax_id(column).alias("tax_id")).where(
        F.col("tax_id").isNotNull()
    )
    if dedupe:
        out = out.select("tax_id").distinct()
    return out


def listed_customers(
    tax_id_list: DataFrame,
    customers: DataFrame,
    column: str = "tax_id",
    dedupe: bool = False,
) -> DataFrame:
    """Customers whose tax id equals a cleaned list value.

    By default every list row pairs with every matching customer, so a
    customer listed twice appears twice; ``dedupe`` keeps each customer once.
    """
    ids = cleaned_list(tax_id_list, column, dedupe)
    cust = customers.select("customer_sk", "tax_id").where(F.col("tax_id").isNotNull())
    if dedupe:
        return cust.join(ids, "tax_id", "left_semi")
    return ids.join(cust, "tax_id")


def match_customer_list(
    tax_id_list: DataFrame,
    customers: DataFrame,
    registrations: DataFrame,
    column: str = "tax_id",
) -> DataFrame:
    """Resolve listed ids to customers and then to every version of their registrations.

    The matched customers are counted and, within the checked bound,
    broadcast, so the registrations are joined where they are read.
    """
    matched, _ = checked_broadcast(listed_customers(tax_id_list, customers, column))
    regs = registrations.select("customer_sk", "registration_sk", "version_start", "billing_code")
    return matched.join(regs, "customer_sk").select(
        "raw_tax_id", "tax_id", "customer_sk", "registration_sk", "version_start", "billing_code"
    )
