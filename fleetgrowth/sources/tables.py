"""Scanning the input tables.

A table is addressed by its logical name.  ``scan_table`` resolves the name
against a Parquet root folder (``<root>/<name>.parquet``, a file or a folder
of part files) or, when no root is given, against the session catalog.  Parquet
reads use the declared schema from :mod:`fleetgrowth.sources.schemas`, so
column pruning and filter pushdown reach the scan and types never depend on
what a writer inferred.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetgrowth.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Path of a logical table below a Parquet root folder."""
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """Read a whole table by logical name.

    With ``root`` the table is the Parquet data at ``<root>/<name>.parquet``;
    without it, the catalog table ``name``.  Known tables are read with their
    declared schema; others keep the schema stored with the data.
    """
    if root is None:
        return spark.table(name)
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def _missing_fields(stored: T.StructType, needed: T.StructType, path: str) -> list[str]:
    found = {f.name: f.dataType for f in stored}
    out = []
    for field in needed:
        name = f"{path}.{field.name}"
        if field.name not in found:
            out.append(name)
            continue
        kinds = [found[field.name], field.dataType]
        if all(isinstance(k, T.ArrayType) for k in kinds):
            kinds = [k.elementType for k in kinds]
        if all(isinstance(k, T.StructType) for k in kinds):
            out += _missing_fields(*kinds, name)
    return out


def require_columns(spark: SparkSession, names: Sequence[str], root: str | None = None) -> None:
    """Stop with an error that names every declared column, nested ones too, that the stored tables lack.

    Reading with a declared schema gives NULL for a column that a file lacks,
    so a renamed column would otherwise only show as an empty report.
    """
    missing = []
    for name in names:
        stored = spark.table(name) if root is None else spark.read.parquet(table_path(root, name))
        missing += _missing_fields(stored.schema, TABLES[name], name)
    if missing:
        raise ValueError("missing columns: " + ", ".join(missing))


class TableSet:
    """The input tables of one snapshot, loaded lazily by name."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_table(self.spark, name, self.root)

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, name, self.root)
