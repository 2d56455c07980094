"""Batch loads into curated tables and the current-state tables kept from CRM extracts.

Every load is an upsert into a partitioned Parquet table: only the
partitions the load touches are rewritten, rows already stored there are
merged with the new ones, and a rerun or a restart after a stop rewrites the
same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrowth.config import CardLedgerRules
from fleetgrowth.functions.dates import month_start
from fleetgrowth.sources import schemas
from fleetgrowth.sources.sinks import key_bucket, read_table, upsert_partitions

KEY_BUCKETS = 64


def _with(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in fields])


CLEAN_AUTHORIZATIONS = _with(schemas.CARD_AUTHORIZATIONS, ("auth_month", T.DateType()))


def ingest_card_authorizations(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    quarantine_path: str,
    rules: CardLedgerRules = CardLedgerRules(),
) -> None:
    """Load raw authorisation files once each into a clean table and a quarantine table.

    A row is valid when it has a contract and one of the known transaction
    types (exact text).  Re-delivered copies share an ``auth_id`` and collapse
    to one row.  Clean rows are partitioned by the month of ``authorized_at``,
    quarantined rows likewise, so a late file rewrites only its months.
    """
    raw = spark.read.schema(schemas.CARD_AUTHORIZATIONS).parquet(raw_path)
    valid = F.col("contract_no").isNotNull() & F.col("txn_type").isin(*rules.valid_txn_types)
    rows = raw.withColumn("auth_month", month_start("authorized_at")).withColumn(
        "_valid", F.coalesce(valid, F.lit(False))
    )
    clean = rows.where(F.col("_valid")).drop("_valid")
    quarantined = rows.where(~F.col("_valid")).drop("_valid")
    upsert_partitions(spark, clean, clean_path, ["auth_id"], ["auth_month"])
    upsert_partitions(spark, quarantined, quarantine_path, ["auth_id"], ["auth_month"])


def read_card_authorizations(spark: SparkSession, path: str) -> DataFrame:
    """The clean (or quarantined) authorisations table, with the raw columns only."""
    return read_table(spark, path, CLEAN_AUTHORIZATIONS).select(*schemas.CARD_AUTHORIZATIONS.fieldNames())


def ingest_fuel_volume(spark: SparkSession, raw_path: str, table_path: str) -> None:
    """Load delivered volume files into the curated table, one row per distinct row.

    Rows that differ in any column (the load time included) are both kept.
    The table is partitioned by ``reference_date``; a late load rewrites only
    the months it touches, merging with the rows stored there.
    """
    raw = spark.read.schema(schemas.FUEL_VOLUME).parquet(raw_path)
    upsert_partitions(spark, raw, table_path, None, ["reference_date"])


def read_fuel_volume(spark: SparkSession, path: str) -> DataFrame:
    """The curated volume table with its declared columns."""
    return read_table(spark, path, schemas.FUEL_VOLUME)


def _merge_current(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys: list[str],
    newest_first: list,
) -> None:
    bucketed = rows.withColumn("key_bucket", key_bucket(keys, KEY_BUCKETS))
    upsert_partitions(spark, bucketed, path, keys, ["key_bucket"], newest_first)


def _read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_table(spark, path, _with(schema, ("key_bucket", T.IntegerType()))).drop("key_bucket")


def merge_current_registrations(spark: SparkSession, registrations: DataFrame, path: str) -> None:
    """Merge registration versions into the current table: newest ``version_start`` per key wins."""
    _merge_current(spark, registrations, path, ["registration_sk"], [F.col("version_start").desc()])


def read_current_registrations(spark: SparkSession, path: str) -> DataFrame:
    return _read_current(spark, path, schemas.REGISTRATIONS)


def merge_current_billing_codes(spark: SparkSession, extract: DataFrame, path: str) -> None:
    """Merge a CRM extract into the current billing-code table: newer ``modified_at`` wins."""
    _merge_current(spark, extract, path, ["billing_id"], [F.col("modified_at").desc()])


def read_current_billing_codes(spark: SparkSession, path: str) -> DataFrame:
    return _read_current(spark, path, schemas.BILLING_CODES)


def merge_register(spark: SparkSession, refresh: DataFrame, path: str) -> None:
    """Merge a register refresh into the one-row-per-tax-id table.

    Latest ``updated_at`` wins, then the smallest legal name and status; rows
    without a tax id are not kept.
    """
    _merge_current(
        spark,
        refresh.where(F.col("tax_id").isNotNull()),
        path,
        ["tax_id"],
        [F.col("updated_at").desc(), F.col("legal_name").asc(), F.col("status").asc()],
    )


def read_register(spark: SparkSession, path: str) -> DataFrame:
    return _read_current(spark, path, schemas.COMPANY_REGISTER)
