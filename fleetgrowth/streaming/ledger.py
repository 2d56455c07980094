"""Net authorisations kept current while authorisations arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetgrowth.config import CardLedgerRules
from fleetgrowth.functions.dates import month_start
from fleetgrowth.operators.ledger import net_authorizations
from fleetgrowth.sources import schemas
from fleetgrowth.sources.sinks import read_table
from fleetgrowth.streaming.upsert import read_file_stream, refresh_batches, run_update_stream

NET_AUTHORIZATIONS_SCHEMA = T.StructType(
    [
        T.StructField("contract_no", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("authorized", T.DecimalType(30, 2)),
        T.StructField("network_fee", T.DecimalType(33, 6)),
    ]
)


def stream_net_authorizations(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    rules: CardLedgerRules = CardLedgerRules(),
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain net authorisations per contract and month in ``table`` from files landing in ``source``.

    Every authorisation is stored once by its ``auth_id`` in a table beside the
    ledger, in whatever order files arrive.  The months that a batch touches
    are worked out again from all their stored rows, so a copy that is
    delivered again changes nothing and a row that arrives months late counts.
    """
    rows = read_file_stream(spark, source, schemas.CARD_AUTHORIZATIONS, max_files_per_trigger)
    rows = rows.withColumn("auth_month", month_start("authorized_at"))
    writer = refresh_batches(
        spark, f"{table}_rows", table, "auth_id", "auth_month", lambda stored: net_authorizations(stored, rules), ["year", "month"]
    )
    return run_update_stream(rows, writer, checkpoint, available_now=available_now, mode="append")


def read_net_authorizations(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table, NET_AUTHORIZATIONS_SCHEMA)
