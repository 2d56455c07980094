"""Near-duplicate vectors: how a leaf is compared, and which vectors count.

All vectors are made up for the tests.
"""

from __future__ import annotations

import contextlib
import io

import numpy as np
import pyarrow as pa
import pytest

from fleetgrowth.llm import embeddings


def leaf(vectors, earlier, block=None, size=None):
    """The rows of a leaf, with the leaves that each was in before."""
    count = len(vectors)
    columns = {"vector": pa.array(vectors, pa.list_(pa.float32())), "earlier": pa.array(earlier, pa.list_(pa.int64()))}
    return pa.table(columns | {"item": range(10, 10 + count), "size": size or [1] * count, "block": block or [0] * count})


def test_a_pair_counts_in_the_first_leaf_where_it_meets():
    east, north = [1.0, 0.0], [0.0, 2.0]
    rows = leaf([east, east, north, east], earlier=[[5], [5, 7], [5], [8]], size=[1, 2, 1, 3])
    found = embeddings.cell_links(0, 0, rows, 2, 0.9).to_pydict()
    assert found == {"item": [10, 11, 13], "links": [3, 3, 3], "other": [10, 10, 10]}


def test_blocks_of_a_leaf_give_the_links_of_the_whole():
    vectors = np.random.default_rng(3).standard_normal((300, 3))
    block = [i % 2 for i in range(300)]
    whole = embeddings.cell_links(0, 0, leaf(vectors.tolist(), [[]] * 300), 3, 0.9).to_pydict()
    counts = np.zeros(310, int)
    for one, two in ((0, 0), (0, 1), (1, 1)):
        part = leaf(vectors.tolist(), [[]] * 300, block).filter(pa.array([b in (one, two) for b in block]))
        found = embeddings.cell_links(one, two, part, 3, 0.9)
        np.add.at(counts, found["item"].to_numpy(), found["links"].to_numpy())
    units, _ = embeddings.unit_vectors(vectors.tolist(), 3)
    assert counts[10:].tolist() == ((units @ units.T >= 0.9).sum(1) - 1).tolist()
    assert dict(zip(whole["item"], whole["links"])) == {i: n for i, n in enumerate(counts.tolist()) if n}


@pytest.mark.parametrize("kind", ["float", "double", "int", "decimal(9,2)"])
def test_vectors_may_hold_any_numbers(spark, kind):
    rows = [(1, [3, 4], 1), (2, [6, 8], 1), (3, [4, -3], 1), (4, [3, None], 1), (5, [3], 1), (6, None, 1), (7, [0, 0], 1), (None, [3, 4], 1), (8, [3, 4], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<int>, label int")
    found = embeddings.near_vectors(table.withColumn("embedding", table.embedding.cast(f"array<{kind}>"))).collect()
    alone = {(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8)}
    assert {tuple(r) for r in found} == alone | {(1, 2, 1, True), (2, 2, 1, False), (None, 2, 1, False)} and len(found) == 9


def test_rows_find_their_vector_by_its_hash_first(spark):
    rows = [(1, [0.0, 1.0], 1), (2, [-0.0, 1.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, -0.0], 2), (5, [float("nan"), 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = embeddings.near_vectors(table)
        assert {tuple(r) for r in found.collect()} == {(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True)}
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Sort [digest#" in plan.getvalue()
