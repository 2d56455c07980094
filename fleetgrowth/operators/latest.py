"""Keeping the newest row per key.

``latest_per_key`` numbers the rows of each key newest first and keeps the
first.  Catalyst turns the ``row_number() == 1`` filter into a group limit that
also runs before the shuffle, so a key holding a large share of the rows
sends at most one row per input partition across the network instead of all
of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[Column],
    row_number_column: str | None = None,
) -> DataFrame:
    """One row per key: the first by ``newest_first``.

    The ordering must make rows unique within a key, or tie only on identical
    rows.  With ``row_number_column`` the kept rank (always 1) is returned in
    that column.
    """
    name = row_number_column or "_row_num"
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*newest_first)))
    kept = ranked.where(F.col(name) == 1)
    return kept if row_number_column else kept.drop(name)


def current_registrations(registrations: DataFrame) -> DataFrame:
    """The newest version (greatest ``version_start``) of each registration."""
    return latest_per_key(registrations, ["registration_sk"], [F.col("version_start").desc()])


def current_billing_codes(billing_codes: DataFrame) -> DataFrame:
    """One current row per billing record: the extract row with the greatest ``modified_at``."""
    return latest_per_key(billing_codes, ["billing_id"], [F.col("modified_at").desc()])


def register_latest_per_tax_id(company_register: DataFrame) -> DataFrame:
    """One register row per known tax id: latest update, then smallest name, then status."""
    return latest_per_key(
        company_register.where(F.col("tax_id").isNotNull()),
        ["tax_id"],
        [F.col("updated_at").desc(), F.col("legal_name").asc(), F.col("status").asc()],
    )


def latest_billing_code_per_contract(billing_codes: DataFrame) -> DataFrame:
    """The newest billing code of each contract: latest creation, greatest id, latest extract."""
    newest = latest_per_key(
        billing_codes.where(F.col("contract_no").isNotNull()),
        ["contract_no"],
        [F.col("created_at").desc(), F.col("billing_id").desc(), F.col("modified_at").desc()],
    )
    return newest.select("contract_no", "billing_id", "billing_code", "created_at", "modified_at")
