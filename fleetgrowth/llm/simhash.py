"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in few bits agree on some whole groups of bits:
with one group more than the distance plus one, on two groups at least.  Each
pair of groups with its bits names a shard, so all links lie within shards.  A
shard's distinct fingerprints form a BK-tree, whose children hang on their
distance to the parent, and a search follows only the edges within the radius.
All fingerprints of a shard go down its tree together.  The shard reports each
fingerprint with one that it is linked to, not all pairs, which is enough to
join the shards' groups into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrowth.llm.components import components, smallest_of
from fleetgrowth.llm.joins import join_facts
from fleetgrowth.llm.storage import staged

SEED = 42
HASHES_AT_ONCE = 8192
ROWS_AT_ONCE = 1024


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's runs of ``words`` words, as a signed number.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A bit is set if more than half of the runs' XXH64 hashes have it.
    A shorter text is one run; a text without words has the fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts, stops = np.concatenate([[0], ends[:-1]]), ends - 1
    if len(parts) > words:
        starts, stops = starts[: 1 - words or None], stops[words - 1 :]
    else:
        starts, stops = starts[:1], stops[-1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        runs = zip(starts[at : at + HASHES_AT_ONCE].tolist(), stops[at : at + HASHES_AT_ONCE].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in runs], "<u8")
        votes += set_bits(hashes)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


def set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, the lowest bit first."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    whole = len(bits) // 128 * 128  # sums of 128 fit a byte
    sums = np.add.reduce(bits[:whole].reshape(-1, 128, 64), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return sums + bits[whole:].sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, words: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and the ``fingerprint`` of every row's whole text as a signed 64-bit number."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                found = [fingerprint(t, words) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(of, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long").withColumnRenamed("key", key)


class BKTree:
    """Distinct 64-bit values, each below the value at whose distance it hangs."""

    def __init__(self, values: np.ndarray):
        """``values`` are unsigned; the first is the root."""
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        todo = [(0, np.arange(1, len(values)))]
        while todo:  # those that hang on one edge go down together, the first of them as the node
            node, below = todo.pop()
            apart = np.bitwise_count(values[below] ^ values[node])
            for distance in np.unique(apart).tolist():
                own = below[apart == distance]
                self.children[node][distance] = int(own[0])
                if len(own) > 1:
                    todo.append((int(own[0]), own[1:]))

    def within(self, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each value's place, with the places of all values within the radius of it."""
        todo = [(0, np.arange(len(self.values)))] if len(self.values) else []
        while todo:
            node, asking = todo.pop()
            apart = np.bitwise_count(self.values[asking] ^ self.values[node]).astype(np.int64)
            yield node, asking[apart <= radius]
            for distance, child in self.children[node].items():
                near = asking[np.abs(apart - distance) <= radius]
                if len(near):
                    todo.append((child, near))


def shard_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """For the distinct values of a shard, links that join all that the radius joins."""
    if len(values) == 2:
        return [(0, 1)] if np.bitwise_count(values[0] ^ values[1]) <= radius else []
    pairs = ((node, other) for node, near in BKTree(values).within(radius) for other in near.tolist() if other > node)
    return [(i, r) for i, r in enumerate(smallest_of(len(values), pairs)) if r != i]


def fingerprint_links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints, enough to join all that differ in ``bits`` bits or fewer."""
    groups = bits + 2
    edges = np.linspace(0, 64, groups + 1).astype(int).tolist()
    masks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    pairs = [a | b for a, b in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    shard = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    spread = distinct.select("fingerprint", F.explode(shard).alias("shard"))
    ordered = spread.repartition("shard").sortWithinPartitions("shard", "fingerprint")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((2, 0), np.int64)
        for batch in batches:
            new = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 0)])
            rest = np.concatenate([rest, new], axis=1)
            last = np.searchsorted(rest[0], rest[0][-1]) if rest.size else 0  # the last shard may go on
            yield found(rest[:, :last])
            rest = rest[:, last:]
        yield found(rest)

    def found(rows: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], rows[0][1:] != rows[0][:-1]])) if rows.size else np.zeros(0, int)
        stops = np.concatenate([starts[1:], [rows.shape[1]]]).astype(int) if len(starts) else starts
        several = stops - starts > 1
        out: list[tuple[int, int]] = []
        for start, stop in zip(starts[several].tolist(), stops[several].tolist()):
            own = rows[1, start:stop]
            out += [(own[i], own[j]) for i, j in shard_links(own.view(np.uint64), bits)]
        a, b = np.array(out, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return ordered.mapInArrow(links, "a long, b long")


def near_copies(docs: DataFrame, words: int = 4, bits: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in ``bits`` bits or fewer;
    ``component_id`` is the smallest key that links reach.  Null and empty
    texts have the fingerprint 0 and are linked like any other.  Repeated keys
    keep a row each; a null key counts as none when the smallest is chosen.
    """
    rows = staged(fingerprints(docs, words, text, key).withColumnRenamed(key, "key"), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("key").alias("first"))
    joined = components(fingerprint_links(distinct.select("fingerprint"), bits))
    known = distinct.join(joined, distinct["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    known = staged(known, "fingerprints")
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("members"))
    ids = join_facts(known, smallest, ["component"], "members").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return rows.join(ids, "fingerprint").select(F.col("key").alias(key), digits.alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, words: int = 4, bits: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest key.

    All columns stay as they are.  Null keys come last, and rows that repeat a
    key are told apart by their texts; of rows that repeat both, one stays.
    """
    own = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest"))
    members = near_copies(docs.select(own.alias("own"), F.col(text).alias("text")), words, bits, key="own")
    kept = members.select(F.col("component_id.digest").alias("digest"), F.col("component_id.key").alias("key")).distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), own.alias("own"))
    same = (F.col("own.digest") == kept["digest"]) & F.col("own.key").eqNullSafe(kept["key"])
    stays = rows.join(kept, same, "left_semi")
    return stays.groupBy("own").agg(F.min_by("row", F.xxhash64("row")).alias("row")).select("row.*")
