"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the space again and again by a random direction at the median
of a sample.  Vectors close to a split go to both sides, so neighbours seldom
part, and in several trees hardly ever.  Only vectors of one leaf and label are
compared, and every pair found is checked by its exact cosine.

A pair that meets in several leaves counts in the first of them alone, so links
are counted without listing pairs.  A leaf with very many vectors is compared
in blocks by many tasks, and equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrowth.llm.components import components, smallest_of
from fleetgrowth.llm.joins import join_facts
from fleetgrowth.llm.storage import staged

TREES = 8
SPILL = 0.02
LEAF_ROWS = 400
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 2_000
LEAF_BITS = 24


class Forest:
    """Random splits at the medians of a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, spill: float = SPILL, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((trees, depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, 1 << depth))
        self.spill = spill
        for tree in range(trees):
            node = np.ones(len(sample), np.int64)
            for direction in self.directions[tree]:
                height = sample @ direction
                medians = pd.Series(height).groupby(node).median()
                self.cuts[tree, medians.index] = medians.values
                node = 2 * node + (height >= self.cuts[tree, node])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they are in, by row and leaf; a leaf's number has its tree in front."""
        rows, codes = [], []
        for tree, directions in enumerate(self.directions):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for direction in directions:
                above = (vectors @ direction)[row] - self.cuts[tree, node]
                near = np.abs(above) < self.spill
                side = 2 * node + (above >= 0)
                row, node = np.concatenate([row, row[near]]), np.concatenate([side, side[near] ^ 1])
            rows.append(row)
            codes.append((tree << LEAF_BITS) + node)
        row, code = np.concatenate(rows), np.concatenate(codes)
        order = np.lexsort((code, row))
        return row[order], code[order]


def unit_vectors(column: pa.Array | list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and which rows have one."""
    lists = pa.array(column, pa.list_(pa.float64())) if isinstance(column, list) else column
    good = pc.fill_null(pc.equal(pc.list_value_length(lists), width), False).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    values = lists.filter(pa.array(good)).flatten().to_numpy(zero_copy_only=False)
    out[good] = values.astype(float).reshape(good.sum(), width)  # a null component becomes NaN
    with np.errstate(all="ignore"):
        largest = np.abs(out).max(axis=1, initial=0)
        good &= np.isfinite(largest) & (largest > 0)
        out[~good] = 0
        out[good] /= largest[good, None]
        out[good] /= np.linalg.norm(out[good], axis=1, keepdims=True)
    return out, good


def cell_links(one: int, two: int, rows: pa.Table, width: int, least: float) -> pa.Table:
    """For two blocks of a leaf: each vector's links that no earlier leaf has seen, and the first vector they join it to."""
    vectors, _ = unit_vectors(rows["vector"].combine_chunks(), width)
    size, block, item = (rows[c].to_numpy() for c in ("size", "block", "item"))
    leaves = rows["earlier"].combine_chunks()
    places = pc.list_value_length(leaves).to_numpy()
    earlier = np.full((len(rows), places.max(initial=0)), -1, np.int64)
    earlier[np.arange(earlier.shape[1]) < places[:, None]] = leaves.flatten().to_numpy()
    left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
    counts, roots = np.zeros(len(rows), np.int64), np.arange(len(rows))
    heads, tails = vectors[left], vectors[right].T
    for at in range(0, len(left), 128):
        after = at if one == two else 0  # within a block, each pair is compared once
        a, b = np.nonzero(heads[at : at + 128] @ tails[:, after:] >= least)
        a, b = left[at + a], right[after + b]
        if one == two:
            a, b = a[a < b], b[a < b]
        for leaf in earlier.T:
            if len(a):
                first = ~((leaf[a, None] == earlier[b]) & (leaf[a, None] > 0)).any(axis=1)
                a, b = a[first], b[first]
        if len(a):
            np.add.at(counts, a, size[b])
            np.add.at(counts, b, size[a])
            pairs = np.unique(roots[a] * len(rows) + roots[b])
            ends, pairs = np.unique(np.divmod(pairs, len(rows)), return_inverse=True)
            smallest = np.arange(len(rows))
            smallest[ends] = ends[smallest_of(len(ends), pairs.reshape(2, -1).T.tolist())]
            roots = smallest[roots]
    linked = counts > 0
    return pa.table({"item": item[linked], "links": counts[linked], "other": item[roots[linked]]})


def near_vectors(
    vectors: DataFrame,
    least: float = 0.93,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    trees: int = TREES,
    leaf_rows: int = LEAF_ROWS,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two rows are linked if their labels are equal and not null and the cosine of
    their vectors is ``least`` or more.  ``component_id`` is the smallest key
    that links reach, and the row with that key is kept.  A vector that is null,
    zero, of another length than most, or has a null or non-finite component
    links with nothing.  Repeated keys keep a row each; a null key counts as
    none when the smallest is chosen.  The trees are fitted on a sample of at
    most about ``sample_rows`` rows; every row goes through them.
    """
    rows = staged(vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label")), "vectors")
    usable = rows.where("vector is not null and label is not null")
    copies = usable.groupBy("label", "vector").agg(F.min("key").alias("first"), F.count("*").alias("size"))
    copies = staged(copies.withColumn("item", F.monotonically_increasing_id()), "vectors")  # numbered once, for all reads
    widths = copies.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 0
    most = copies.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    depth = max(0, int(np.ceil(np.log2(max(most, 1) / leaf_rows))))
    depth = min(depth, int(np.log2(sample_rows / 16)))
    total = widths["count"] if widths else 0
    part = min(1.0, sample_rows / max(total, 1))
    sample = copies.select("vector").sample(part, seed=1).toArrow()["vector"].combine_chunks() if depth else []
    fitted, good = unit_vectors(sample, width)
    forest = Forest(fitted[good], depth, trees)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, good = unit_vectors(batch["vector"], width)
            row, code = forest.leaves(units[good])
            starts = np.searchsorted(row, np.arange(good.sum() + 1))
            routes = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(code, pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.filter(pa.array(good)).columns, routes], [*batch.schema.names, "routes"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in copies.schema)
    routes = staged(copies.mapInArrow(routed, f"{kinds}, routes array<long>"), "vectors")
    placed = routes.select("item", "size", "label", "vector", "routes", F.posexplode("routes").alias("place", "code"))
    placed = placed.withColumn("earlier", F.slice("routes", 1, F.col("place"))).drop("routes", "place")
    blocks = placed.groupBy("label", "code").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")).where("blocks > 1")
    placed = placed.join(blocks, ["label", "code"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    cells = placed.withColumn("beside", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("*", F.least("block", "beside").alias("one"), F.greatest("block", "beside").alias("two")).drop("blocks", "beside")

    def compared(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return cell_links(group[2].as_py(), group[3].as_py(), rows, width, least)

    links = cells.groupBy("label", "code", "one", "two").applyInArrow(compared, "item long, links long, other long")
    links = staged(links, "vectors")
    counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    joined = components(links.where("item <> other").select("item", "other"), "item", "other")
    known = (
        routes.select("item", "size", "first")
        .join(counts, "item", "left")
        .join(joined, F.col("item") == F.col("node"), "left")
        .select("item", "first", F.expr("coalesce(links, 0) + size - 1").alias("links"), F.coalesce("component", "item").alias("component"))
    )
    known = staged(known, "vectors")
    smallest = known.groupBy("component").agg(F.min("first").alias("smallest"), F.count("*").alias("members"))
    known = join_facts(known, smallest, ["component"], "members").select("item", "links", "smallest", F.lit(True).alias("known"))
    known = routes.select("item", "label", "vector").join(known, "item").drop("item")
    # The hash comes first, so that sorting for the join seldom compares whole vectors.
    digest = F.xxhash64("vector")
    out = rows.withColumn("digest", digest).join(known.withColumn("digest", digest), ["digest", "label", "vector"], "left")
    component = F.when(F.col("known"), F.col("smallest")).otherwise(F.col("key"))
    return out.select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept")
    )
