"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrowth.session import staged


def components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for every linked node.

    Links turn into stars around the smallest node they know: each round first
    hangs all larger neighbours of a node on its smallest neighbour, and then
    the smaller ones.  That takes a number of rounds in the order of the
    logarithm of the component's size, and no round holds a node's links in
    one place.  Each round is written, so a lost executor costs one round.
    """
    a, b = F.col(first), F.col(second)
    stars = staged(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "components")
    before = None
    while True:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = staged(small.union(least).distinct(), "components")
        size = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before:
            break
        before = size
    roots = stars.select("v").distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("v", "v"))
