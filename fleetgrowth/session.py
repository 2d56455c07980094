"""Where jobs keep checkpoints and the tables they maintain."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; jobs keep stream
    checkpoints, lineage cuts and maintained tables below it.  Only a local
    session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="fleetgrowth-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder below the checkpoint root that no earlier run has used."""
    return os.path.join(checkpoint_root(spark), "fleetgrowth", job, uuid.uuid4().hex)


def staged(df: DataFrame, job: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The copy ends the lineage: a lost executor costs a reread, not the steps
    that made the table, and every later use sees the same rows.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, job)
    df.write.parquet(folder, compression=codec)
    return spark.read.schema(df.schema).parquet(folder)


# Target bytes per scan split and per shuffle partition: large enough to keep
# task overhead low, small enough to sort and aggregate within executor memory.
PARTITION_BYTES = 256 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 200_000


def snapshot_bytes(spark: SparkSession, root: str) -> int:
    """Total size of the files below ``root``, from the file system's listing (no data is read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Session settings sized for reading ``input_bytes`` on ``cores`` executor cores.

    Shuffles start with one partition per ``partition_bytes`` of input (at
    least two per core, at most ``MAX_SHUFFLE_PARTITIONS``); adaptive execution
    then merges small partitions to the same advisory size and splits skewed
    ones, so a key holding a large share of a join's rows is spread over
    several tasks.
    """
    by_size = -(-input_bytes // partition_bytes)
    partitions = min(max(2 * cores, by_size), MAX_SHUFFLE_PARTITIONS)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def apply_scale_settings(spark: SparkSession, root: str, cores: int | None = None) -> dict[str, str]:
    """Size the session for the snapshot below ``root`` and return the settings applied."""
    settings = scale_settings(snapshot_bytes(spark, root), cores or spark.sparkContext.defaultParallelism)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
