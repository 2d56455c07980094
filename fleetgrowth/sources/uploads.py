"""Reading hand-typed lists uploaded as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_tax_id_upload(
    spark: SparkSession,
    path: str,
    column: str = " CNPJ ",
    *,
    sep: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read an uploaded list of tax ids and return it as one text column ``tax_id``.

    Every column is read as text, never inferred, so ids keep their leading
    zeros.  ``column`` is the header exactly as typed, spaces around it
    included; outer spaces of the values are kept too, and cleaning them is
    the job of :func:`fleetgrowth.functions.tax_ids.padded_tax_id`.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if column not in raw.columns:
        raise ValueError(f"column {column!r} not in upload header {raw.columns!r}")
    others = [F.col(f"`{c}`") for c in raw.columns if c != column]
    return raw.select(raw[f"`{column}`"].cast(T.StringType()).alias("tax_id"), *others)
