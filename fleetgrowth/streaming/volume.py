"""Monthly fuel volume per registration kept current as volume rows load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetgrowth.sources import schemas
from fleetgrowth.sources.sinks import read_table
from fleetgrowth.streaming.upsert import read_file_stream, run_update_stream, upsert_batches

MONTHLY_VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("registration_sk", T.LongType()),
        T.StructField("reference_date", T.DateType()),
        T.StructField("volume", T.DecimalType(28, 2)),
        T.StructField("liters", T.DecimalType(28, 3)),
        T.StructField("load_rows", T.LongType()),
    ]
)


def monthly_volume(rows: DataFrame) -> DataFrame:
    """Volume, litres and row count per registration and reference month, every row as stored."""
    return rows.groupBy("registration_sk", "reference_date").agg(
        F.sum("volume").alias("volume"),
        F.sum("liters").alias("liters"),
        F.count(F.lit(1)).alias("load_rows"),
    )


def stream_monthly_volume(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain monthly volume per registration in ``table`` from volume files landing in ``source``.

    Repeats and corrections are all counted, as stored.  A row loaded months
    late updates its reference month; no watermark drops it.  The table is
    partitioned by reference month, so a batch rewrites only the months it
    changed.
    """
    totals = monthly_volume(read_file_stream(spark, source, schemas.FUEL_VOLUME, max_files_per_trigger))
    writer = upsert_batches(spark, table, ["registration_sk", "reference_date"], ["reference_date"])
    return run_update_stream(totals, writer, checkpoint, available_now=available_now)


def read_monthly_volume(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table, MONTHLY_VOLUME_SCHEMA)
