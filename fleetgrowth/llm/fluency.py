"""A quality filter by the perplexity of an n-gram model of trusted text.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing
over the bytes of UTF-8, five in a row, so all letters of all scripts are told
apart and the table of counts grows with the trusted text.  No process holds it:
counts and documents meet in shards by the last two bytes of the context, which
a run shares with the shorter ones that it is smoothed by, down to three bytes.
Pairs and single bytes are counted over all shards; there are 256 times 256 pairs
at most, so every shard gets that table.  To reach the shards, documents are cut
into slices, and a slice sends each shard its distinct runs with the documents
they occur in.

Texts fall into folds by their hash, and a text is judged by the trusted texts
of the other folds.  So trusted documents are as new to the model as any other,
and limits drawn from them hold for all.

Text that repeats ordinary words is no surprise to the model.  What gives it away
is ``novelty``: how many different runs it has for its length.  That is counted
in windows of equal size, since long texts repeat more runs than short ones.  A
document is kept if its perplexity is below a high quantile of the trusted
documents of its language, and its novelty above a low one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrowth.llm.storage import staged
from fleetgrowth.operators.sizing import checked_broadcast

ORDER = 5
FOLDS = 4
SHARD_BITS = 9
SLICE_BYTES = 1 << 23
SLICE_ROWS = 1 << 16
WINDOW_BITS = 63 - 8 * ORDER
MERGED_AT = 1 << 20
PACKING_LEVEL = 6
WINDOW = 4096
TAIL = 0.005
COMMON_WEIGHT = 200
EVEN = np.full((256, 256), 1 / 256)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, or floating ones, in few bytes."""
    if numbers.dtype.kind != "f":
        numbers = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    width = numbers.dtype.itemsize
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, width).T.tobytes()
    return bytes([width]) + len(planes).to_bytes(8, "little") + pa.Codec("zstd", PACKING_LEVEL).compress(planes, asbytes=True)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    """What ``packed`` was given."""
    width, size = data[0], int.from_bytes(data[1:9], "little")
    planes = np.frombuffer(pa.decompress(data[9:], size, "zstd", asbytes=True), np.uint8).reshape(width, -1)
    numbers = np.ascontiguousarray(planes.T).ravel()
    return numbers.view(f"<{'f' if kind is np.float64 else 'u'}{width}").astype(kind)


def changes(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1]]))


def grams_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``ORDER`` bytes with the number of its window, and the windows of each text.

    Each text is led in and out by line ends, and its last window may be shorter.
    """
    parts = [b"\n" * (ORDER - 1) + t + b"\n" for t in texts]
    data, sizes = np.frombuffer(b"".join(parts), np.uint8), np.array([*map(len, parts)])
    count = len(data) - ORDER + 1
    grams = np.zeros(count, np.int64)
    for k in range(ORDER):
        grams <<= 8
        grams |= data[k : k + count]
    inside = np.ones(count, bool)
    for k in range(1, ORDER):  # runs across two texts do not count
        inside[np.cumsum(sizes)[:-1] - k] = False
    symbols = sizes - ORDER + 1
    windows = -(-symbols // WINDOW)
    lengths = np.full(windows.sum(), WINDOW)
    lengths[np.cumsum(windows) - 1] = symbols - (windows - 1) * WINDOW
    return grams[inside], np.repeat(np.arange(len(lengths)), lengths), windows


def frequency_classes(each: np.ndarray) -> np.ndarray:
    """For each window of each run, the class of the run by how many windows it is in.

    Steps between windows are short for frequent runs and long for rare ones, so classes are packed by themselves.
    """
    return np.repeat((np.log2(each) / 2).astype(np.int8), each)


def shard_rows(texts: list[bytes], folds: np.ndarray, trusted: np.ndarray) -> Iterator[tuple[int, list[bytes], list[bytes] | None]]:
    """For each shard: a slice's runs with the windows they are in, and the counts of the trusted texts by fold.

    The texts must be in the order of their folds.
    """
    grams, window, windows = grams_of(texts)
    folds, trusted = np.repeat(folds, windows), np.repeat(trusted, windows)
    pairs = grams
    pairs <<= WINDOW_BITS
    pairs |= window
    pairs.sort()
    starts = changes(pairs)
    times = np.diff(np.append(starts, len(pairs)))
    grams, window = pairs[starts] >> WINDOW_BITS, pairs[starts] & ((1 << WINDOW_BITS) - 1)
    shards = (((grams >> 8 & 0xFFFF) * 40503 & 0xFFFF) >> (16 - SHARD_BITS)).astype(np.uint16)
    by = np.argsort(shards, kind="stable")
    grams, window, times, shards = grams[by], window[by], times[by], shards[by]
    sizes = packed(np.bincount(folds, minlength=FOLDS))
    edges = changes(shards).tolist()
    for a, b in zip(edges, [*edges[1:], len(shards)]):
        own, places, n = grams[a:b], window[a:b], times[a:b]
        first = changes(own)
        each = np.diff(np.append(first, len(own)))
        steps = np.diff(places, prepend=0)
        steps[first] = places[first]
        distinct = own[first]
        classes = frequency_classes(each)
        by_class = [packed(steps[classes == k]) for k in range(classes.max() + 1)]
        body = [sizes, packed(np.diff(distinct, prepend=0)), packed(each), packed(n), *by_class]
        good = trusted[places]
        cells = np.repeat(np.arange(len(first)), each)[good] * FOLDS + folds[places[good]]
        counts = np.bincount(cells, n[good], len(first) * FOLDS).astype(np.int64).reshape(-1, FOLDS)
        some = counts.any(axis=1)
        yield int(shards[a]), body, [packed(np.diff(distinct[some], prepend=0)), packed(counts[some].ravel())] if some.any() else None


class Counts:
    """Sums of how often each run occurs in the trusted texts of each fold."""

    def __init__(self):
        self.grams, self.counts = np.zeros(0, np.int64), np.zeros((0, FOLDS), np.int64)
        self.new: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.new.append((grams, counts))
        self.waiting += len(grams)
        if self.waiting > max(MERGED_AT, len(self.grams)):
            self.merge()

    def merge(self) -> None:
        grams = np.concatenate([self.grams, *(g for g, _ in self.new)])
        counts = np.concatenate([self.counts, *(c for _, c in self.new)])
        order = np.argsort(grams, kind="stable")
        starts = changes(grams[order])
        self.grams = grams[order][starts]
        self.counts = np.add.reduceat(counts[order], starts) if len(starts) else counts
        self.new, self.waiting = [], 0

    def models(self, after_one: np.ndarray) -> list[Model]:
        """For each fold, the model of the trusted texts of all others."""
        self.merge()
        others = self.counts.sum(axis=1, keepdims=True) - self.counts
        return [Model(self.grams[n > 0], n[n > 0], pairs) for n, pairs in zip(others.T, after_one)]


def discounts(seen: np.ndarray, group: np.ndarray) -> np.ndarray:
    """What runs seen once, twice, and three times or more give up in each group."""
    n1, n2, n3, n4 = (np.bincount(group[seen == k], minlength=group.max(initial=0) + 1) for k in (1, 2, 3, 4))
    share = np.where((n1 > 0) & (n2 > 0), n1 / np.maximum(n1 + 2 * n2, 1), 0.5)
    steps = [1 - 2 * share * n2 / np.maximum(n1, 1), 2 - 3 * share * n3 / np.maximum(n2, 1), 3 - 4 * share * n4 / np.maximum(n3, 1)]
    return np.clip(np.stack(steps), 0.1, [[1], [2], [3]])


def smoothed(seen: np.ndarray, shorter: np.ndarray | float) -> np.ndarray:
    """Chances along the last axis of a whole table of counts, smoothed by those of the ``shorter`` runs."""
    some = seen[seen > 0]
    taken = np.zeros(seen.shape)
    taken[seen > 0] = discounts(some, np.zeros(len(some), np.int64))[np.minimum(some, 3) - 1, 0]
    total = seen.sum(axis=-1, keepdims=True)
    return np.where(total > 0, (seen - taken + taken.sum(axis=-1, keepdims=True) * shorter) / np.maximum(total, 1), shorter)


def pair_chances(before: np.ndarray) -> np.ndarray:
    """Chance of each byte after each other, from how many different bytes come before the pair."""
    return smoothed(before, smoothed((before > 0).sum(axis=0), 1 / 256))


class Model:
    """Chances of a byte after those before it, from the counts of the runs that share their last context bytes.

    Shorter runs are counted by the different bytes before them.  Each order
    takes three discounts from how many runs occur once, twice, three and four
    times after the same two bytes.
    """

    def __init__(self, grams: np.ndarray, seen: np.ndarray, after_one: np.ndarray = EVEN):
        """``grams`` are distinct and in order; ``after_one`` has the chance of each byte after each other."""
        self.levels, self.after_one = [], after_one.ravel()
        for size in range(ORDER, 2, -1):
            starts = changes(grams >> 8)
            context = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(grams))))
            _, group = np.unique(grams >> 8 & 0xFFFF, return_inverse=True)
            taken = discounts(seen, group)[np.minimum(seen, 3) - 1, group]
            total = np.bincount(context, seen, len(starts))
            self.levels.append((grams, (seen - taken) / total[context], grams[starts] >> 8, np.bincount(context, taken, len(starts)) / total))
            grams, seen = np.unique(grams & ((1 << 8 * (size - 1)) - 1), return_counts=True)

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each run after the others."""
        chance = self.after_one[grams & 0xFFFF]
        for size, (known, share, contexts, left) in enumerate(reversed(self.levels), 3):
            own = grams & ((1 << 8 * size) - 1)
            chance = found(known, share, own, 0.0) + found(contexts, left, own >> 8, 1.0) * chance
        return np.log(chance)


def found(keys: np.ndarray, values: np.ndarray, asked: np.ndarray, other: float) -> np.ndarray:
    """The values of the keys asked for, and ``other`` for those that are not among ``keys``."""
    if not len(keys):
        return np.full(len(asked), other)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, values[at], other)


def window_sums(body: list[bytes], models: list[Model]) -> np.ndarray:
    """For each window of a slice, what a shard's runs add to its negative log probability and to its different runs."""
    sizes, distinct, each, times, *by_class = map(unpacked, body)
    classes = frequency_classes(each)
    steps = np.empty(len(classes), np.int64)
    for k, own in enumerate(by_class):
        steps[classes == k] = own
    grams = np.cumsum(distinct)
    first = np.cumsum(each) - each
    window = np.cumsum(steps)
    window -= np.repeat(window[first] - steps[first], each)
    fold = np.repeat(np.arange(FOLDS), sizes)[window]
    logs = np.stack([m.log_chances(grams) if n else np.zeros(len(grams)) for m, n in zip(models, sizes)])
    surprise = -logs[fold, np.repeat(np.arange(len(grams)), each)] * times
    count = int(sizes.sum())
    return np.stack([np.bincount(window, surprise, count), np.bincount(window, minlength=count)])


def packed_sums(sums: np.ndarray) -> list[bytes]:
    """What ``window_sums`` gave, the first half in single precision and the second as whole numbers."""
    return [packed(sums[0].astype(np.float32)), packed(sums[1].astype(np.int64))]


def bytes_before_pairs(rows: DataFrame) -> np.ndarray:
    """For each fold and pair of bytes, how many different bytes come before the pair in the trusted texts of the other folds.

    ``rows`` has ``text``, ``trusted`` and ``fold``.
    """

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folds = np.zeros(1 << 24, np.uint8)
        for batch in batches:
            for text, fold in zip(batch.column(0), batch.column(1).to_pylist()):
                data = np.frombuffer(b"\n\n" + text.as_py().encode() + b"\n", np.uint8).astype(np.int32)
                folds[data[:-2] << 16 | data[1:-1] << 8 | data[2:]] |= 1 << fold
        found = np.flatnonzero(folds)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(folds[found].astype(np.int32))], ["triple", "folds"])

    found = rows.where("trusted").select("text", "fold").mapInArrow(triples, "triple int, folds int")
    found = found.groupBy("triple").agg(F.bit_or("folds").alias("folds"))
    others = [F.count_if(F.col("folds").bitwiseAND(~(1 << fold)) != 0) for fold in range(FOLDS)]
    pairs = found.groupBy(F.col("triple").bitwiseAND(0xFFFF).alias("pair")).agg(*others).collect()  # at most 256 times 256 rows
    counts = np.zeros((FOLDS, 1 << 16), np.int32)
    for pair, *n in pairs:
        counts[:, pair] = n
    return counts.reshape(FOLDS, 256, 256)


def perplexities(docs: DataFrame, text: str = "text", alike: str | None = None) -> DataFrame:
    """The columns of ``docs`` but the text, with ``symbols``, ``log_perplexity`` and ``novelty``, means over the whole text.

    ``docs`` has a column ``trusted``, which says whose texts the model is made of.
    Texts with equal values in the column ``alike`` lie together in a slice; if they share runs, it takes less space.
    """
    names = [c for c in docs.columns if c != text]
    row = F.struct(*[F.col(f"`{c}`") for c in names], (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long").alias("symbols"))
    fold = F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(FOLDS)).cast("int")
    rows = docs.select(row.alias("row"), F.coalesce(text, F.lit("")).alias("text"), "trusted", fold.alias("fold"), F.hash(alike or F.lit(0)).alias("alike"))
    kind = rows.schema["row"].dataType.simpleString()
    before = bytes_before_pairs(rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(batch.column(0).field("symbols").to_numpy())
            start = 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = min(max(int(np.searchsorted(ends, before + SLICE_BYTES)), start + 1), start + SLICE_ROWS, batch.num_rows)
                own = batch.slice(start, stop - start)
                own = own.take(pa.array(np.lexsort((own.column(4).to_numpy(), own.column(3).to_numpy()))))
                start, number = stop, number + 1
                texts = [t.encode() for t in own.column(1).to_pylist()]
                shards, slices, bodies = [number % (1 << SHARD_BITS)], [number], [None]
                for shard, body, counts in shard_rows(texts, own.column(3).to_numpy(), own.column(2).to_numpy(zero_copy_only=False)):
                    for at, parts in ((number, body), (-1, counts)):
                        if parts:
                            shards.append(shard)
                            slices.append(at)
                            bodies.append(parts)
                lists = pa.ListArray.from_arrays(pa.array([0] + [own.num_rows] * len(shards), pa.int32()), own.column(0))
                columns = [pa.array(shards, pa.int32()), pa.array(slices, pa.int64()), pa.array(bodies, pa.list_(pa.binary())), lists]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "slice", "body", "rows"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counts] = {}
        models: dict[int, list[Model]] = {}
        after_one = np.stack([pair_chances(n) for n in before])
        last, sums = -1, None
        for batch in batches:
            slices, out = [], []
            for shard, at, body in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if body is None:
                    continue
                if at < 0:
                    grams, n = map(unpacked, body)
                    counts.setdefault(shard, Counts()).add(np.cumsum(grams), n.reshape(-1, FOLDS))
                    continue
                if shard not in models:
                    models[shard] = counts.pop(shard, Counts()).models(after_one)
                if at != last and sums is not None:
                    slices.append(last)
                    out.append(packed_sums(sums))
                    sums = None
                more = window_sums(body, models[shard])
                last, sums = at, more if sums is None else sums + more
            yield sums_of(slices, out, batch)
        if sums is not None:
            yield sums_of([last], [packed_sums(sums)], batch.slice(0, 0))

    def sums_of(slices: list[int], out: list[list[bytes]], batch: pa.RecordBatch) -> pa.RecordBatch:
        """The sums of slices, and the rows that came with ``batch``."""
        with_rows = batch.filter(batch.column(2).is_null())
        lists = with_rows.column(3)
        nothing = pa.nulls(len(out), lists.type)
        columns = [
            pa.concat_arrays([with_rows.column(1), pa.array(slices, pa.int64())]),
            pa.concat_arrays([pa.nulls(len(lists), pa.list_(pa.binary())), pa.array(out, pa.list_(pa.binary()))]),
            pa.concat_arrays([lists, nothing]),
        ]
        return pa.RecordBatch.from_arrays(columns, ["slice", "sums", "rows"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sums, own = None, 0.0, None
        for batch in batches:
            for k, (at, part) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if at != last and own is not None:
                    yield means(own, sums)
                if at != last:
                    last, sums, own = at, 0.0, None
                if part is None:
                    own = batch.column(2)[k].values
                else:
                    sums = sums + np.stack([unpacked(part[0], np.float64), unpacked(part[1])])
        if own is not None:
            yield means(own, sums)

    def means(own: pa.StructArray, sums: np.ndarray) -> pa.RecordBatch:
        columns = own.flatten()
        symbols = columns[-1].to_numpy()
        windows = -(-symbols // WINDOW)
        found = np.add.reduceat(sums, np.cumsum(windows) - windows, axis=1) / symbols
        return pa.RecordBatch.from_arrays([*columns, *map(pa.array, found)], [*names, "symbols", "log_perplexity", "novelty"])

    pieces = rows.mapInArrow(cut, f"shard int, slice long, body array<binary>, rows array<{kind}>")
    pieces = pieces.repartition("shard").sortWithinPartitions("slice", "shard")
    sums = pieces.mapInArrow(scored, f"slice long, sums array<binary>, rows array<{kind}>")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text]
    return sums.repartition("slice").sortWithinPartitions("slice", "sums").mapInArrow(joined, ", ".join([*fields, "symbols long, log_perplexity double, novelty double"]))


def thresholds(scores: DataFrame) -> DataFrame:
    """``of lang``, its ``threshold`` for the log perplexity and its ``least_novelty``: quantiles of the trusted documents.

    A language's own quantiles weigh as much as it has trusted documents, and those of all languages
    together as much as ``COMMON_WEIGHT`` documents.  Null has the latter alone.
    """
    known = scores.where("trusted")
    high, low = F.percentile_approx("log_perplexity", 1 - TAIL, 10_000), F.percentile_approx("novelty", TAIL, 10_000)
    common = known.agg(high.alias("common high"), low.alias("common low"))
    own = known.groupBy(F.col("lang").alias("own lang")).agg(high.alias("high"), low.alias("low"), F.count("*").alias("n"))
    weight = F.col("n") / (F.col("n") + COMMON_WEIGHT)
    drawn = lambda kind: F.coalesce(weight * F.col(kind) + (1 - weight) * F.col(f"common {kind}"), f"common {kind}")
    return (
        scores.select("lang").distinct().join(own, F.col("lang") == F.col("own lang"), "left")
        .join(F.broadcast(common))  # one row
        .select(F.col("lang").alias("of lang"), drawn("high").alias("threshold"), drawn("low").alias("least_novelty"))
    )


def _judged(docs: DataFrame, labels: DataFrame, own: Column, text: str, key: str, lang: str) -> DataFrame:
    """``own``, ``lang``, the scores with their limits, and ``kept`` of every row."""
    good = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select(F.col("doc_id").alias("good")).distinct()
    rows = docs.select(own.alias("own"), F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key"))
    good, small = checked_broadcast(good)
    rows = rows.join(good, F.col("key") == F.col("good"), "left")
    if not small:  # a repeated task must see shuffled rows in the same order, since it numbers its slices
        rows = rows.sortWithinPartitions("key", F.xxhash64("text", "lang"))
    scores = staged(perplexities(rows.select("own", "lang", "text", F.col("good").isNotNull().alias("trusted")), alike="lang"), "quality")
    judged = scores.join(F.broadcast(thresholds(scores)), F.col("lang").eqNullSafe(F.col("of lang")), "left")
    fluent = (F.col("log_perplexity") <= F.col("threshold")) & (F.col("novelty") >= F.col("least_novelty"))
    return judged.withColumn("kept", F.coalesce(fluent, F.lit(True)))


def quality_scores(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", lang: str = "lang") -> DataFrame:
    """``key``, ``lang``, the two scores, each before its limit, and ``kept`` of every row of ``docs``.

    Trusted are the documents whose label has ``quality`` 1 and ``toxic`` 0.
    Null texts count as empty.  Without trusted documents everything is kept.
    Null and repeated keys keep a row each.
    """
    judged = _judged(docs, labels, F.col(key), text, key, lang)
    return judged.select(F.col("own").alias(key), F.col("lang").alias(lang), "log_perplexity", "threshold", "novelty", "least_novelty", "kept")


def fluent_documents(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``quality_scores`` keeps, with all their columns.

    Rows with the same text and language are judged alike, so the digest of the text finds those to drop.
    """
    digest = F.sha2(F.coalesce(text, F.lit("")), 256)
    dropped = _judged(docs, labels, digest, text, key, lang).where("not kept").select("own", "lang").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), digest.alias("digest"), F.col(lang).alias("in lang"))
    same = (F.col("digest") == F.col("own")) & F.col("in lang").eqNullSafe(F.col("lang"))
    return rows.join(dropped, same, "left_anti").select("row.*")
