"""Running a streaming aggregate into a maintained Parquet table.

The aggregate runs in ``update`` mode: each micro-batch carries the complete
new values of the groups it changed, and the state store under the query's
checkpoint keeps the running totals.  ``foreachBatch`` merges those rows
into the output table by key, replacing only the partitions they fall in.
Because the rows are totals, not increments, replaying a batch after a
failure writes the same values again, so a restart never double counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetgrowth.sources.sinks import read_table, replace_partitions, table_exists, upsert_partitions


def read_file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``source`` as a stream with a declared schema.

    ``source`` is a landing folder, or a single file, which streams as a
    folder filtered to that file's name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def upsert_batches(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch of changed groups into ``path``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = finish(batch) if finish is not None else batch
        upsert_partitions(spark, rows, path, list(keys), list(partition_by))

    return write


def refresh_batches(
    spark: SparkSession,
    rows_path: str,
    path: str,
    key: str,
    part: str,
    summarise: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str],
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each row once and works out the touched months again.

    Rows go into the table at ``rows_path`` by ``key``, so a row that arrives
    twice counts once and one that arrives very late still counts.  The months
    (``part``) that the batch touches are then summarised from all their stored
    rows into ``path``.  No state is kept between batches.  A stopped batch runs
    again when the stream restarts, so what it writes is staged only where it
    replaces stored rows.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        if table_exists(spark, rows_path):
            batch = batch.persist()  # read for its months, and then to be merged; a first load reads it once
        touched = upsert_partitions(spark, batch, rows_path, [key], [part], repeated=True)
        rows = read_table(spark, rows_path, batch.schema).where(touched)
        replace_partitions(summarise(rows), path, list(partition_by), repeated=True)
        batch.unpersist()

    return write


def run_update_stream(
    aggregated: DataFrame,
    writer: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    available_now: bool = True,
    name: str | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Start the aggregate with its checkpoint; with ``available_now`` process what has arrived and stop."""
    stream = aggregated.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if name:
        stream = stream.queryName(name)
    if available_now:
        stream = stream.trigger(availableNow=True)
    else:
        stream = stream.trigger(processingTime="1 minute")
    return stream.start()
