"""Exact deduplication in two passes over a filter of repeated digests.

The first pass sets bits for the digests of all rows in a counting sense: a bit
of the filter is kept only if two rows hit it.  A digest with a bit missing is
therefore unique, and its row passes straight through the second pass; only
rows whose bits are all set can have a copy, and only those are shuffled and
compared.  The filter has a fixed number of bits, whatever the corpus holds; a
fuller filter sends more rows to the comparison and never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrowth.llm.joins import join_facts
from fleetgrowth.llm.storage import staged

LEAST_BITS, MOST_BITS = 1 << 20, 1 << 27
BITS_A_ROW = 16
HASHES = 2


def filter_bits(rows: int) -> int:
    """Bits for a filter over so many rows: enough to tell almost all unique rows, up to what every worker can hold.

    The largest filter is broadcast as four million numbers.  From some hundred
    million rows on it marks more and more unique rows as possible copies; these
    are then shuffled too, and the result stays the same.
    """
    return min(max(1 << (BITS_A_ROW * rows).bit_length(), LEAST_BITS), MOST_BITS)


def case_folded(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def text_digest(text: Column) -> Column:
    """SHA-256 of the case-folded text in UTF-8, in lower-case hex."""
    return F.sha2(case_folded(text), 256)


def _bit(digest: Column, k: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(k)), F.lit(bits)) + k * bits


def repeated_filter(digests: DataFrame, column: str, bits: int) -> DataFrame:
    """The bits that two rows or more hit, as 64-bit masks: at most ``HASHES * bits / 64`` rows."""
    hits = digests.select(F.explode(F.array(*[_bit(F.col(column), k, bits) for k in range(HASHES)])).alias("bit"))
    twice = hits.groupBy("bit").count().where("count > 1")
    mask = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    return twice.groupBy(F.expr("bit div 64").alias("word")).agg(F.bit_or(mask).alias("mask"))


def split_repeated(rows: DataFrame, column: str, found: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose digest is certainly unique, and those that may have a copy."""
    names = rows.columns
    for k in range(HASHES):
        rows = rows.withColumn(f"bit {k}", _bit(F.col(column), k, bits))
        side = found.select(F.col("word").alias(f"word {k}"), F.col("mask").alias(f"mask {k}"))
        rows = rows.join(F.broadcast(side), F.expr(f"`bit {k}` div 64 = `word {k}`"), "left")
    hit = " and ".join(f"coalesce(getbit(`mask {k}`, cast(`bit {k}` % 64 as int)) = 1, false)" for k in range(HASHES))
    return rows.where(f"not ({hit})").select(*names), rows.where(hit).select(*names)


def exact_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", bits: int | None = None) -> DataFrame:
    """One row per row of ``docs``: which row of its equal texts stays.

    Texts are equal if they are identical after lower-casing A-Z; null counts
    as empty.  Returns ``key``, ``keep_id`` (the largest key of the group),
    ``group_size``, ``kept`` and ``text_sha256``.  Of rows that repeat the
    largest key with the same text, one is kept.  Null keys are smaller than
    any other; further columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), text_digest(F.col(text)).alias("digest"))
    rows = staged(rows, "exact-copies")
    bits = bits or filter_bits(rows.count())
    found = staged(repeated_filter(rows, "digest", bits), "repeated-digests")
    once, again = split_repeated(rows, "digest", found, bits)
    once = once.select("key", F.col("key").alias("keep"), F.lit(1).cast("long").alias("size"), F.lit(True).alias("kept"), "digest")
    members = staged(again.groupBy("digest", "key").agg(F.count("*").alias("n")), "exact-copies")
    groups = members.groupBy("digest").agg(F.max("key").alias("keep"), F.sum("n").alias("size"), F.count("*").alias("members"))
    copies = join_facts(members, groups, ["digest"], "members").select(
        "key", "keep", "size", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("turn"), "digest"
    )
    copies = copies.select("key", "keep", "size", (F.col("key").eqNullSafe(F.col("keep")) & (F.col("turn") == 1)).alias("kept"), "digest")
    return once.unionByName(copies).toDF(key, "keep_id", "group_size", "kept", "text_sha256")


def without_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", bits: int | None = None) -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the largest key.

    All columns stay as they are.  Unique rows are neither shuffled nor sorted.
    """
    digest = text_digest(F.col(text))
    bits = bits or filter_bits(docs.count())
    found = staged(repeated_filter(docs.select(digest.alias("digest")), "digest", bits), "repeated-digests")
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(columns.alias("row"), F.col(key).alias("key"), digest.alias("digest"))
    once, again = split_repeated(rows, "digest", found, bits)
    order = F.struct("key", F.xxhash64("row"))
    best = again.groupBy("digest").agg(F.max_by("row", order).alias("row"))
    return once.select("row.*").unionByName(best.select("row.*"))
