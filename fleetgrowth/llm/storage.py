"""Tables of the corpus operators: inputs, intermediate copies, and the library on the workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

import fleetgrowth
from fleetgrowth.session import staged

__all__ = ["corpus_table", "share_library", "staged"]

_shared_with: set[str] = set()


def share_library(spark: SparkSession) -> None:
    """Send this package to the workers, so that a session started without it runs its Python steps."""
    package = os.path.dirname(os.path.abspath(fleetgrowth.__file__))
    context = spark.sparkContext
    if context.applicationId in _shared_with or not os.path.isdir(package):
        return
    folder = tempfile.mkdtemp(prefix="fleetgrowth-library-")
    context.addPyFile(shutil.make_archive(os.path.join(folder, "fleetgrowth"), "zip", os.path.dirname(package), "fleetgrowth"))
    _shared_with.add(context.applicationId)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the snapshot in ``folder``."""
    share_library(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")
