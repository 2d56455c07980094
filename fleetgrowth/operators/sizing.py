"""Deciding a broadcast from a measured size.

A join side derived from a hand-typed list is small in practice, but Spark
only learns its size at run time, after the large side of the join may
already have been shuffled.  ``checked_broadcast`` counts such a side first
and marks it for broadcast only when the count is within a bound; past the
bound the side is returned unmarked and Spark plans a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrowth.session import checkpoint_root

# Rows a checked side may have and still be broadcast: about 100 MB at the
# width of the listed-registration rows, well inside executor memory.
BROADCAST_MAX_ROWS = 1_000_000


def checked_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, *, materialize: bool = False
) -> tuple[DataFrame, bool]:
    """``df`` marked for broadcast when a distributed count finds at most ``max_rows`` rows.

    Returns the side and whether it was marked.  By default the side is
    computed twice, once for the count and once in the query, which is cheap
    when it comes from dimension tables.  With ``materialize`` it is first
    checkpointed below ``spark.checkpoint.dir`` and both uses read the
    checkpoint, which also cuts its lineage; that suits a costly side.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    small = df.count() <= max_rows
    return (F.broadcast(df) if small else df), small


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """``df`` with a broadcast mark when ``small`` says a checked bound holds for it."""
    return F.broadcast(df) if small else df
