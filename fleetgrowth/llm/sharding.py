"""A uniform shuffle of a table into shards of exact sizes.

How many rows of each partition go to each shard is drawn first: the matrix of
these counts follows the multivariate hypergeometric law with the partition and
shard sizes as its sums.  Each partition deals its rows out by its own line of
the matrix in random order, the rows are exchanged once, and each shard is put
in random order again.  Every order of the table is equally likely, and shard
sizes are exact.

No process holds the matrix.  The partitions form a binary tree, and the counts
of a node are split between its halves with a seed that the node's range gives,
so each task works out its own line from the partition sizes alone.  A row's
partition and place are stored with it, so it does not matter how later reads
are split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrowth.llm.storage import staged

BLOCK_ROWS = 1_000_000
LARGEST_DRAW = 1_000_000_000
PLACE_BITS = 33  # of monotonically_increasing_id, below the partition


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items are good; numpy's own sampler takes up to a billion items."""
    if good + bad < LARGEST_DRAW:
        return int(rng.hypergeometric(good, bad, drawn)) if good + bad else 0
    total = good + bad
    middle = drawn * (good / total)
    spread = 9 * np.sqrt(max(middle * (bad / total) * ((total - drawn) / total), 1)) + 9
    k = np.arange(max(0, drawn - bad, int(middle - spread)), min(good, drawn, int(middle + spread)) + 1, dtype=np.float64)
    steps = np.log(good - k[:-1]) + np.log(drawn - k[:-1]) - np.log(k[1:]) - np.log(bad - drawn + k[1:])
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    heights = np.cumsum(np.exp(weights - weights.max()))
    return int(k[np.searchsorted(heights, rng.random() * heights[-1], "right")])


def counts_of(part: int, part_ends: np.ndarray, targets: np.ndarray, seed: int) -> np.ndarray:
    """The line of the matrix for one partition: its rows for each target.

    ``part_ends`` has the running number of rows from 0 on, ``targets`` the target sizes.
    """
    low, high, counts = 0, len(part_ends) - 1, targets.copy()
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        wanted, rest = int(part_ends[middle] - part_ends[low]), int(part_ends[high] - part_ends[low])
        left = np.zeros_like(counts)
        for k, size in enumerate(counts.tolist()):
            left[k] = hypergeometric(rng, size, rest - size, wanted)
            rest -= size
            wanted -= int(left[k])
        if part < middle:
            counts, high = left, middle
        else:
            counts, low = counts - left, middle
    return counts


def shuffled_shards(rows: DataFrame, shards: int = 16, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with the columns ``shard`` (from 0) and ``slot`` (its place there, gapless from 0).

    Shard sizes differ by one row at most, and which rows go where, and in what
    order, is uniformly random for a seed.  Long shards are filled in blocks of
    about ``block_rows`` slots, so no task holds a whole shard.  Null values and
    repeated rows are rows like any other; an empty table stays empty; columns
    already named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    names = rows.columns
    row = F.struct(*[F.col(f"`{c}`") for c in names])
    rows = staged(rows.select(row.alias("row"), F.monotonically_increasing_id().alias("number")), "sharding")
    sizes = {r[0]: r[1] for r in rows.groupBy(F.shiftright("number", PLACE_BITS)).count().collect()}
    parts = max(sizes, default=-1) + 1
    part_ends = np.cumsum([0, *(sizes.get(p, 0) for p in range(parts))])
    total = int(part_ends[-1])
    blocks = max(1, -(-total // (shards * block_rows)))
    shard_sizes = [total // shards + (s < total % shards) for s in range(shards)]
    targets = np.array([n // blocks + (b < n % blocks) for n in shard_sizes for b in range(blocks)], np.int64)
    ends = np.cumsum(targets.reshape(shards, blocks), axis=1)
    starts = (ends - targets.reshape(shards, blocks)).ravel()

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = labels = lots = None
        for batch in batches:
            numbers = batch.column(1).to_numpy()
            target, lot = np.zeros(len(numbers), np.int32), np.zeros(len(numbers), np.int64)
            for part in np.unique(numbers >> PLACE_BITS).tolist():
                if part != known:
                    rng = np.random.default_rng([seed, part, parts, 1])
                    labels = np.repeat(np.arange(len(targets), dtype=np.int32), counts_of(part, part_ends, targets, seed))
                    rng.shuffle(labels)
                    known, lots = part, rng.integers(1 << 62, size=len(labels))
                own = numbers >> PLACE_BITS == part
                places = numbers[own] & ((1 << PLACE_BITS) - 1)
                target[own], lot[own] = labels[places], lots[places]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(target), pa.array(lot)], ["row", "target", "lot"])

    schema = T.StructType([rows.schema["row"], T.StructField("target", T.IntegerType()), T.StructField("lot", T.LongType())])
    moved = rows.select("row", "number").mapInArrow(dealt, schema)
    first = F.array(*[F.lit(int(s)) for s in starts]) if blocks > 1 else F.array_repeat(F.lit(0), len(targets))
    order = F.row_number().over(Window.partitionBy("target").orderBy("lot"))
    return moved.select("row", "target", order.alias("order")).select(
        "row.*",
        F.expr(f"cast(target div {blocks} as int)").alias("shard"),
        (F.get(first, F.col("target")) + F.col("order") - 1).cast("long").alias("slot"),
    )
