"""The messaging funnel kept current while send records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetgrowth.config import MessageRules
from fleetgrowth.functions.dates import month_start
from fleetgrowth.plans.messaging import FUNNEL_KEYS, FUNNEL_SCHEMA, funnel_counts, funnel_from_counts
from fleetgrowth.sources import schemas
from fleetgrowth.sources.sinks import read_table
from fleetgrowth.streaming.upsert import read_file_stream, refresh_batches, run_update_stream


def stream_messaging_funnel(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    rules: MessageRules = MessageRules(),
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the funnel per communication in ``table`` from send records landing in ``source``.

    Every record is stored once by its ``send_id``, in whatever order files
    arrive.  The start months that a batch touches are worked out again from
    all their stored records.
    """
    rows = read_file_stream(spark, source, schemas.MESSAGE_SENDS, max_files_per_trigger)
    rows = rows.withColumn("start_month", month_start("started_at"))

    def summarise(stored: DataFrame) -> DataFrame:
        funnel = funnel_from_counts(funnel_counts(stored, FUNNEL_KEYS, rules), rules)
        return funnel.withColumn("start_month", month_start("started_at"))

    writer = refresh_batches(spark, f"{table}_rows", table, "send_id", "start_month", summarise, ["start_month"])
    return run_update_stream(rows, writer, checkpoint, available_now=available_now, mode="append")


def read_messaging_funnel(spark: SparkSession, table: str) -> DataFrame:
    schema = T.StructType(list(FUNNEL_SCHEMA.fields) + [T.StructField("start_month", T.DateType())])
    return read_table(spark, table, schema).select(*[F.col(c) for c in FUNNEL_SCHEMA.fieldNames()])
