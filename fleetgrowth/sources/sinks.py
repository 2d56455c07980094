"""Writing and maintaining the curated Parquet tables.

A table is a folder of Parquet files partitioned by column, which any reader
of Parquet reads as it is.  A write replaces only the partitions it holds, by
Spark's dynamic partition overwrite.  The new partitions are first staged beside
the table: the old ones may then be read to make the new, and if a job
stops while it replaces partitions, the next write to the table repeats it from
the staged copy.  A job that makes the same rows again after a stop can do without
the copy.  One job at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

APPLIED = "_APPLIED"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path class and the file system that holds ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path, hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when something was written to ``path``."""
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path(path))


def _replace(staged: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def finish_stopped_write(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Replace the partitions that a job staged for the table at ``path`` but may not have replaced before it stopped."""
    hadoop_path, fs = _file_system(spark, path)
    for success in fs.globStatus(hadoop_path(f"{path}_staged/*/_SUCCESS")) or []:
        folder = success.getPath().getParent()
        if not fs.exists(hadoop_path(folder, APPLIED)):
            _replace(spark.read.schema(schema).parquet(folder.toString()), path, partition_by)
            fs.create(hadoop_path(folder, APPLIED)).close()


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], *, repeated: bool = False) -> None:
    """Write ``df`` into the table at ``path``, replacing only the partitions it holds.

    Rows are gathered by partition before the write; Spark splits large
    partitions over as many tasks as their size needs.  ``repeated`` says that
    the caller makes the same rows again after a stop, without the partitions
    replaced here.  They are then written once, with no staged copy.
    """
    spark = df.sparkSession
    finish_stopped_write(spark, path, df.schema, partition_by)
    gathered = df.hint("rebalance", *partition_by)
    if repeated:
        _replace(gathered, path, partition_by)
        return
    folder = f"{path}_staged/{uuid.uuid4().hex}"
    gathered.write.partitionBy(*partition_by).parquet(folder)
    _replace(spark.read.schema(df.schema).parquet(folder), path, partition_by)
    hadoop_path, fs = _file_system(spark, path)
    fs.delete(hadoop_path(folder), True)  # made above, and no longer needed


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a maintained table with its declared schema, partition columns included."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """A stable hash bucket of the key columns, for tables without a natural partition."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def in_partitions_of(rows: DataFrame, partition_by: Sequence[str]) -> Column:
    """A filter for the partitions that ``rows`` fall in, a NULL value being one of its own.

    The few partition values are collected, so a read with this filter opens
    only their folders; a join would read the whole table.
    """
    partition = F.to_json(F.struct(*partition_by))
    return partition.isin([r[0] for r in rows.select(partition).distinct().collect()])


def upsert_partitions(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str] | None,
    partition_by: Sequence[str],
    newest_first: Sequence[Column] = (),
    *,
    repeated: bool = False,
) -> Column:
    """Merge ``updates`` into the table at ``path``.

    With ``keys`` one row per key is kept: the first by ``newest_first``, and
    among rows equal on it an update beats the stored row.  Without ``keys``
    rows are kept once each, all columns compared and NULL equal to NULL.
    Only partitions that receive an update are read and rewritten; repeated
    rows within the updates collapse too.  Repeating the same upsert gives the
    same table.  A caller that repeats a stopped upsert says so with
    ``repeated``; the first load, which replaces no rows, then needs no staged
    copy.  Returns a filter for the partitions written.
    """
    columns = updates.columns
    finish_stopped_write(spark, path, updates.schema, partition_by)
    both = updates.withColumn("_update", F.lit(1))
    exists = table_exists(spark, path)
    touched = F.lit(True)
    if exists:
        touched = in_partitions_of(updates, partition_by)
        stored = read_table(spark, path, updates.schema).where(touched)
        both = both.unionByName(stored.select(*columns).withColumn("_update", F.lit(0)))
    if keys is None:
        merged = both.drop("_update").distinct()
    elif not exists and not newest_first:
        # A first load with no ordering keeps any one row per key; a hash
        # aggregate drops repeats on the map side without sorting.
        merged = updates.dropDuplicates(list(keys))
    else:
        order = [*newest_first, F.col("_update").desc()]
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        merged = both.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank", "_update")
    replace_partitions(merged, path, partition_by, repeated=repeated and not exists)
    return touched
