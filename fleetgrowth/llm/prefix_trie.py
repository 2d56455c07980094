"""The trie of shared conversation beginnings, summed up along an Euler tour.

Conversations that start with the same turns share a path from the root.  The
tour walks around the trie and passes an arc into each node and one out of it.
How far each arc is from the tour's end, counted in leaves and in tokens, is found
by list ranking over all workers.  What a subtree holds is the difference between
the arcs into and out of its top, however deep or wide the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgrowth.llm.joins import join_facts
from fleetgrowth.llm.storage import staged

NODE = ["depth", "h1", "h2"]
PARENT = ["above", "p1", "p2"]
BUCKET = 1024
FEW_ARCS = 1 << 16
BASES = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)
TURNS = "part int, row long, conv long, depth long, h1 long, h2 long, t1 long, t2 long, words long"
PREFIXES = "conv long, depth long, h1 long, h2 long, above long, p1 long, p2 long, words long"


def _powers(count: int) -> np.ndarray:
    """Both bases to the powers from 0 up to below ``count``."""
    return np.cumprod(np.vstack([np.ones((1, 2), np.uint64), np.broadcast_to(BASES, (max(count, 1) - 1, 2))]), axis=0, dtype=np.uint64)


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth and running hash of each turn, as far as the conversation lies in this partition.

    The hash is a polynomial of the turns' digests in two unsigned words, so the
    part before this partition can be added later.
    """
    part, row = TaskContext.get().partitionId(), 0
    last, depth, before = None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column(0).to_numpy()
        digest = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, 2)
        starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        sizes = np.diff(np.append(starts, len(conv)))
        place = np.arange(len(conv)) - np.repeat(starts, sizes)
        place[: sizes[0]] += depth if conv[0] == last else 0
        terms = digest * _powers(int(place.max()) + 1)[place]
        total = np.cumsum(terms, axis=0, dtype=np.uint64)
        total -= np.repeat(total[starts] - terms[starts], sizes, axis=0)
        if conv[0] == last:
            total[: sizes[0]] += before
        last, depth, before = conv[-1], int(place[-1]) + 1, total[-1].copy()
        columns = [np.full(len(conv), part, np.int32), row + np.arange(len(conv)), conv, place + 1, *total.T, *terms.T]
        row += len(conv)
        arrays = [pa.array(np.ascontiguousarray(c).view(np.int64) if c.dtype == np.uint64 else c) for c in columns]
        yield pa.RecordBatch.from_arrays([*arrays, batch.column(2)], ["part", "row", "conv", "depth", "h1", "h2", "t1", "t2", "words"])


def prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's beginnings: ``depth``, the hash of the turns up to there and of those before the last.

    ``turns`` has ``conv``, ``turn``, ``digest`` of 16 bytes and ``words``.  Turns are
    sorted over all partitions, so one long conversation may span several.
    """
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("digest")]
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "digest", "words")
    placed = staged(placed.mapInArrow(_running, TURNS), "trie")
    edge = lambda pick: pick(F.struct("row", "conv", "depth", "h1", "h2"))
    edges = placed.groupBy("part").agg(edge(F.min).alias("first"), edge(F.max).alias("last")).orderBy("part").collect()  # a row a partition
    carried: dict[int, tuple[int, int, np.ndarray]] = {}
    conv, depth, before = None, 0, np.zeros(2, np.uint64)
    for part, first, last in edges:
        own = np.array([last["h1"], last["h2"]], np.int64).view(np.uint64)
        if first["conv"] == conv:
            carried[part] = (conv, depth, before)
        if first["conv"] == conv == last["conv"]:
            before, depth = before + own * _power(depth), depth + last["depth"]
        else:
            conv, depth, before = last["conv"], last["depth"], own

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, _, conv, depth, *words = (c.to_numpy() for c in batch.columns)
            depth = depth.copy()
            total, term = (np.stack(words[k : k + 2], axis=1).view(np.uint64) for k in (0, 2))
            for number in np.unique(part).tolist():
                if number in carried:
                    known, deep, before = carried[number]
                    own = (part == number) & (conv == known)
                    depth[own] += deep
                    term[own] *= _power(deep)
                    total[own] = total[own] * _power(deep) + before
            columns = [conv, depth, *total.T, depth - 1, *(total - term).T, words[4]]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns], ["conv", *NODE, *PARENT, "words"])

    return placed.mapInArrow(joined, PREFIXES)


def _power(exponent: int) -> np.ndarray:
    return np.array([pow(int(b), exponent, 1 << 64) for b in BASES], np.uint64)


def list_ranks(arcs: DataFrame, values: list[str], few: int = FEW_ARCS) -> DataFrame:
    """``arc`` and, for each of ``values``, its sum from the arc to the end of the list.

    ``arcs`` has ``arc`` and ``next``, which is null at the end.  Each round tosses
    a coin for every arc and joins those with heads to a next one with tails,
    which leaves about three quarters.  The last ``few`` are walked in one task.
    Arcs taken out are given their sums in reverse order.  Every round is written.
    """
    removed: list[DataFrame] = []
    left = staged(arcs.select("arc", "next", *values), "tour")
    while left.count() > few:
        tails = F.pmod(F.xxhash64("arc", F.lit(len(removed))), F.lit(2)) == 1
        after = left.where(tails).select(*[F.col(c).alias(f"_{c}") for c in left.columns])
        pairs = staged(left.where(~tails).join(after, F.col("next") == F.col("_arc"), "full"), "tour")
        both = F.col("arc").isNotNull() & F.col("_arc").isNotNull()
        removed.append(pairs.where(both).select(*[F.col(f"_{c}").alias(c) for c in left.columns]))
        added = [F.when(both, F.col(v) + F.col(f"_{v}")).otherwise(F.coalesce(v, f"_{v}")).alias(v) for v in values]
        following = F.when(F.col("_arc").isNotNull(), F.col("_next")).otherwise(F.col("next"))
        left = pairs.select(F.coalesce("arc", "_arc").alias("arc"), following.alias("next"), *added)

    left_arrow = pa.schema([(c, pa.int64()) for c in left.columns])

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), left_arrow)
        if not len(table):
            return
        arc, sums = table.column("arc").to_numpy(), np.stack([table.column(v).to_numpy() for v in values], axis=1)
        order = np.argsort(arc)
        end = table.column("next").is_null().to_numpy()
        goal = table.column("next").fill_null(0).to_numpy()
        step = np.where(end, len(arc), order[np.minimum(np.searchsorted(arc, goal, sorter=order), len(arc) - 1)])
        step, sums = np.append(step, len(arc)), np.vstack([sums, np.zeros((1, len(values)), sums.dtype)])
        while (step < len(arc)).any():
            sums, step = sums + sums[step], step[step]
        yield pa.RecordBatch.from_arrays([pa.array(arc), *map(pa.array, sums[:-1].T.copy())], ["arc", *values])

    known = left.coalesce(1).mapInArrow(walked, ", ".join(f"{c} long" for c in ["arc", *values]))
    for gone in reversed(removed):
        known = staged(known, "tour")
        after = known.select(F.col("arc").alias("next"), *[F.col(v).alias(f"_{v}") for v in values])
        sums = [(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]
        known = known.unionByName(gone.join(after, "next", "left").select("arc", *sums))
    return known


def tour(nodes: DataFrame, families: DataFrame) -> DataFrame:
    """The arcs of the trie and the next one of each; arc ``2n`` leads into node ``n`` and ``2n + 1`` out of it.

    Children are visited by conversation.  Those of one parent are linked within
    buckets of their numbers, and then bucket to bucket, so a parent of very many
    children is no single group.
    """
    into, out = F.col("number") * 2, F.col("number") * 2 + 1
    down = nodes.join(families, (F.col("depth") == F.col("of depth")) & (F.col("h1") == F.col("of h1")) & (F.col("h2") == F.col("of h2")), "left")
    enter = down.select(into.alias("arc"), F.coalesce(F.col("first.number") * 2, out).alias("next"))
    rise = down.select((F.col("last.number") * 2 + 1).alias("arc"), out.alias("next")).where("arc is not null")
    bucket = F.floor(F.col("conv") / BUCKET).alias("bucket")
    own = Window.partitionBy(*PARENT, "bucket").orderBy("conv")
    beside = nodes.where("depth > 0").select(*PARENT, bucket, "conv", "number").withColumn("beside", F.lead("number").over(own))
    near = beside.where("beside is not null").select(out.alias("arc"), (F.col("beside") * 2).alias("next"))
    ends = beside.groupBy(*PARENT, "bucket").agg(F.min_by("number", "conv").alias("head"), F.max_by("number", "conv").alias("number"))
    ends = ends.withColumn("beside", F.lead("head").over(Window.partitionBy(*PARENT).orderBy("bucket")))
    far = ends.where("beside is not null").select(out.alias("arc"), (F.col("beside") * 2).alias("next"))
    root = nodes.where("depth = 0").select(out.alias("arc"), F.lit(None).cast("long").alias("next"))
    return enter.unionByName(rise).unionByName(near).unionByName(far).unionByName(root)


def ends_digests(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their numbers, ascending and joined by commas.

    Numbers are first joined in buckets, and the buckets of a node are digested
    as a stream, so no task holds all numbers of a node.
    """
    lists = ends.groupBy(*NODE, F.floor(F.col("conv") / BUCKET).alias("bucket")).agg(F.sort_array(F.collect_list("conv")).alias("convs"))
    parts = lists.select(*NODE, "bucket", F.array_join(F.transform("convs", lambda c: c.cast("string")), ",").alias("part"))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, out = None, None, []
        for batch in batches:
            for depth, h1, h2, part in zip(*(c.to_pylist() for c in batch.columns)):
                if last == (depth, h1, h2):
                    digest.update(b"," + part.encode())
                    continue
                if last:
                    out.append((*last, digest.hexdigest()))
                last, digest = (depth, h1, h2), hashlib.sha256(part.encode())
            if out:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), [*NODE, "ends_sha256"])
                out = []
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*last, digest.hexdigest())], [*NODE, "ends_sha256"])

    placed = parts.repartition(*NODE).sortWithinPartitions(*NODE, "bucket").select(*NODE, "part")
    return placed.mapInArrow(digested, "depth long, h1 long, h2 long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", few: int = FEW_ARCS) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``conv_id`` is the smallest conversation that starts with it, and with
    ``depth``, its number of turns, it names the node.  ``parent_conv_id`` is
    that of the beginning one turn shorter, null for the root.  ``n_convs``
    conversations start with it, ``n_children`` beginnings are a turn longer, and
    ``n_leaves`` of those in its subtree are extended by none.  ``saved_tokens``
    sums up over the subtree how many words need no second encoding if every
    beginning is stored once.  ``ends_sha256`` digests the conversations that
    consist of just these turns.

    Turns are ordered by number, null first, and equal numbers by a digest of
    role and text; repeated rows are turns of their own.  A null role or text is
    empty.  A row in which all three are null stands for a conversation without
    turns.  Rows without a conversation are left out; an empty table gives no rows.
    """
    some = F.coalesce(F.col(turn).cast("string"), F.col(role), F.col(text)).isNotNull()
    said, by = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(by).cast("string"), F.lit(":"), by, said)))
    words = F.regexp_count(said, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.col(turn).alias("turn"), digest.alias("digest"), words.alias("words"), some.alias("some")
    )
    rows = staged(rows, "trie")
    begun = staged(prefixes(rows.where("some").drop("some")), "trie")
    root = {c: F.lit(0).cast("long") for c in NODE}
    last = begun.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end"))
    silent = rows.where("not some").select("conv").distinct().join(last, "conv", "left_anti")
    ends = staged(last.select("conv", "end.*").unionByName(silent.withColumns(root)), "trie")

    top = ends.groupBy().agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top = top.select(*[v.alias(c) for c, v in root.items()], *[F.lit(None).cast("long").alias(c) for c in PARENT], "conv", "n_convs", F.lit(0).cast("long").alias("words"))
    nodes = begun.groupBy(*NODE).agg(*[F.first(c).alias(c) for c in PARENT], F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.first("words").alias("words"))
    nodes = staged(nodes.unionByName(top).withColumn("number", F.monotonically_increasing_id()), "trie")

    child = F.struct("conv", "number")
    families = nodes.where("depth > 0").groupBy(*PARENT).agg(F.min(child).alias("first"), F.max(child).alias("last"), F.count("*").alias("n_children"))
    families = staged(families.withColumnsRenamed({p: f"of {n}" for p, n in zip(PARENT, NODE)}), "trie")
    arcs = tour(nodes, families)
    of = [F.col(f"of {n}").alias(n) for n in NODE]
    children = families.select(*of, "n_children")
    nodes_full = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes_full = staged(nodes_full.join(ends_digests(ends), NODE, "left"), "trie")
    worth = nodes_full.select(
        (F.col("number") * 2).alias("arc"), (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    arcs = arcs.join(worth, "arc", "left").select("arc", "next", *[F.coalesce(v, F.lit(0)).alias(v) for v in ("leaves", "saved")])
    ranks = list_ranks(arcs, ["leaves", "saved"], few)
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    held = ranks.groupBy(F.floor(F.col("arc") / 2).alias("number")).agg(*[F.sum(F.col(v) * sign).alias(v) for v in ("leaves", "saved")])

    parents = nodes_full.where("n_children > 0").select(*[F.col(n).alias(p) for n, p in zip(NODE, PARENT)], F.col("conv").alias("parent_conv_id"), F.col("n_children").alias("times"))
    named = join_facts(nodes_full.where("depth > 0"), parents, PARENT, "times").drop("times")
    named = named.unionByName(nodes_full.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    nothing = hashlib.sha256(b"").hexdigest()
    return named.join(held, "number").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
