"""Joins that keep frequent keys out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1000


def join_facts(rows: DataFrame, facts: DataFrame, on: list[str], weight: str, how: str = "inner", shares: int = SHARES) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row for each key.

    ``weight`` is a column of ``facts`` that says how many of ``rows`` have its
    key.  Keys that hold more than one in ``shares`` of all rows are looked up
    where the rows are; there are fewer than ``shares`` of them, so their facts
    can be broadcast.  Only the other rows are shuffled, and no task meets a
    large part of them.  Both tables are read twice, so they should be stored.
    With ``how`` a semi join, only ``rows`` that have facts are returned, without them.
    """
    total = facts.agg(F.sum(weight)).first()[0] or 0
    heavy = F.col(weight) * shares > total
    frequent = F.broadcast(facts.where(heavy))
    rare = rows.join(frequent.select(*on), on, "left_anti").join(facts.where(~heavy), on, how)
    return rows.join(frequent, on, "left_semi" if how == "left_semi" else "inner").unionByName(rare)
