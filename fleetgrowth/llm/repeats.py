"""Removal of long passages that occur more than once in a corpus, byte by byte.

A run-length index finds them.  Sorted suffixes of repetitive text have long
runs of equal characters before them, and within a run the longest match of a
position follows from that of the position before it.  So the index keeps the
matches at the ends of runs alone, and matching statistics, the longest match
of every position with any other, are streamed from these samples.

One index cannot hold a corpus.  Each text is first cut at anchors, the places
where a hash of the next ``GRAM`` bytes is the smallest in reach of a passage.
Equal passages have equal anchors, so an index is built over the distinct
surroundings of a set of anchors, and no match is lost between indexes.  Most
anchors occur once, or always in the same surroundings, and need no index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrowth.llm.joins import join_facts
from fleetgrowth.llm.storage import staged

PASSAGE = 400
GRAM = 128
CUT_BYTES = 1 << 20
INDEX_BYTES = 1 << 18
WIDE = 2_500
FIRST_BYTES = 5
SPANS_AT_ONCE = 10_000
PLACE_BITS = 28
BASE = 0x9E3779B97F4A7C15


def slices(column: pa.Array, limit: int) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``limit`` bytes together, each with its first row; null is empty."""
    start, size, parts = 0, 0, []
    for row, text in enumerate(column):
        part = (text.as_py() or "").encode()
        if parts and size + len(part) > limit:
            yield start, parts
            start, size, parts = row, 0, []
        parts.append(part)
        size += len(part)
    if parts:
        yield start, parts


class Cutter:
    """Cuts texts into runs of passage starts that share an anchor."""

    def __init__(self, passage: int = PASSAGE, gram: int = GRAM):
        self.passage, self.gram = passage, min(gram, passage)
        self.up = self.down = np.ones(1, np.uint64)

    def powers(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b)]), dtype=np.uint64)
                for b in (np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64)))
            )
        return self.up[:size], self.down[:size]

    def cut(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First starts, last starts and anchor hashes; ``ends`` are the running ends of the texts in ``data``."""
        none = np.zeros(0, np.int64)
        if len(data) < self.passage:
            return none, none, none
        if len(data) >= 1 << PLACE_BITS:
            raise ValueError(f"a text has {len(data)} bytes; split texts of {1 << PLACE_BITS} bytes or more first")
        up, down = self.powers(len(data) + 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], dtype=np.uint64)])
        grams = (sums[self.gram :] - sums[: -self.gram]) * down[: len(data) - self.gram + 1]
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0xD6E8FEB86659FD93)
        grams ^= grams >> np.uint64(32)
        low = np.uint64((1 << PLACE_BITS) - 1)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # of equal hashes the leftmost
        reach, done = self.passage - self.gram + 1, 1
        while done < reach:
            step = min(done, reach - done)
            least = np.minimum(least[:-step], least[step:])
            done += step
        place = (least & low).astype(np.int64)
        change = place[1:] != place[:-1]
        whole = np.zeros(len(place) + 1, np.int8)  # starts whose passage lies in one text
        long = np.diff(ends) >= self.passage
        whole[ends[:-1][long]] += 1
        whole[ends[1:][long] - self.passage + 1] -= 1
        whole = np.cumsum(whole[:-1], dtype=np.int8).astype(bool)
        change |= whole[1:] != whole[:-1]
        starts = np.concatenate([[0], np.flatnonzero(change) + 1, ends[:-1][long]])
        starts = np.unique(starts)
        lasts = np.concatenate([starts[1:], [len(place)]]) - 1
        starts, lasts = starts[whole[starts]], lasts[whole[starts]]
        return starts, lasts, grams[place[starts]].view(np.int64)


def first_and_later(own: np.ndarray, digests: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows are the first of their text, digest and anchor, the later ones by their first, and how many each first has."""
    order = np.lexsort((anchors, digests, own))
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(c[order]) != 0 for c in (own, digests, anchors)], axis=0)
    first = np.empty(len(order), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    again = first != np.arange(len(first))
    firsts, later = np.flatnonzero(~again), np.flatnonzero(again)
    later = later[np.argsort(first[later], kind="stable")]
    return firsts, later, np.bincount(np.searchsorted(firsts, first[later]), minlength=len(firsts))


def sort_with_places(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys in order, and the place that each had; far faster where a key and its place fit one number."""
    place_bits = len(keys).bit_length()
    if key_bits + place_bits > 63:
        places = np.argsort(keys, kind="stable")
        return keys[places], places
    both = np.sort((keys << place_bits) | np.arange(len(keys)))
    return both >> place_bits, both & ((1 << place_bits) - 1)


def repeated_starts(texts: list[bytes], passage: int = PASSAGE) -> list[np.ndarray]:
    """For each text, which starts have a passage that starts somewhere else too, in any of the texts.

    Builds the run-compressed Burrows-Wheeler transform of the texts with the
    longest matches at the ends of its runs, and streams the matching
    statistics of every position from them.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes) - 1
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)  # no text in UTF-8 has this byte; it becomes 0
    count, place = len(data), np.arange(len(data))
    room = np.repeat(ends, sizes) - place
    width, bits = FIRST_BYTES, count.bit_length()
    words = data.astype(np.int64)
    for k in range(1, width):
        ahead = np.concatenate([data[k:], np.zeros(min(k, count), np.uint8)])
        words = (words << 8) | np.where(room >= k, ahead, 0)
    keys, order = sort_with_places(words, 8 * width)
    rank = np.empty(count, np.int64)
    rank[order] = np.maximum.accumulate(np.where(np.concatenate([[True], keys[1:] != keys[:-1]]), place, 0))
    levels = [(width, rank.astype(np.int32))]
    while width < sizes.max():
        open_ = np.flatnonzero(np.bincount(rank, minlength=count)[rank] > 1)
        if not len(open_):
            break
        ahead = np.where(room[open_] >= width, rank[np.minimum(open_ + width, count - 1)] + 1, 0)
        keys, by = sort_with_places((rank[open_] << bits) | ahead, 2 * bits)
        old, spot = keys >> bits, np.arange(len(by))
        group = np.maximum.accumulate(np.where(np.concatenate([[True], old[1:] != old[:-1]]), spot, 0))
        part = np.maximum.accumulate(np.where(np.concatenate([[True], keys[1:] != keys[:-1]]), spot, 0))
        rank[open_[by]] = old + part - group
        width *= 2
        levels.append((width, rank.astype(np.int32)))
    _, suffixes = sort_with_places(rank, bits)  # equal ends of texts stay in the order of the texts

    before = np.where(suffixes > 0, data[suffixes - 1], 0)
    runs = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
    one, two = suffixes[runs - 1], suffixes[runs]
    most = np.minimum(room[one], room[two])
    common = np.zeros(len(runs), np.int64)
    for width, ranks in reversed(levels):
        equal = ranks[np.minimum(one + common, count - 1)] == ranks[np.minimum(two + common, count - 1)]
        common += np.where(equal & (common < most), width, 0)
    for _ in range(FIRST_BYTES - 1):
        at = np.minimum(common, most)
        common = at + ((at < most) & (data[one + at] == data[two + at]))
    common = np.minimum(common, most)
    longest = np.zeros(count, np.int64)
    for sampled, first in ((two, suffixes[0]), (one, suffixes[-1])):
        value, last = np.zeros(count, np.int64), np.zeros(count, np.int64)
        value[sampled], last[sampled], last[first] = common, sampled, first
        last = np.maximum.accumulate(last)
        longest = np.maximum(longest, value[last] - (place - last))
    long = longest >= passage
    return [long[end + 1 - size : max(end + 1 - passage, end + 1 - size)] for end, size in zip(ends.tolist(), sizes.tolist())]


def ranges(marks: np.ndarray) -> list[tuple[int, int]]:
    """First and last places of the runs of true marks."""
    steps = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return list(zip(steps[::2].tolist(), (steps[1::2] - 1).tolist()))


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", passage: int = PASSAGE, wide: int = WIDE) -> DataFrame:
    """``number``, ``row`` (the other columns of ``docs``), ``text`` and ``spans`` of every row.

    ``spans`` are the bytes, from one place up to before another, that a string
    of ``passage`` bytes covers which also starts elsewhere in the texts; null
    if there are none.  Strings do not cross texts, and null is an empty text.
    An anchor with more than ``wide`` different surroundings is not indexed in
    one piece: its passages are compared one by one through their digests.
    Surroundings that a text has several times are one row with all their
    places, so a text that repeats itself does not meet the others each time.
    Rows are numbered once and stored with their numbers, so ``docs`` may give
    them in another order when read again.
    """
    row = F.struct(F.lit(0).alias(" "), *[F.col(f"`{c}`") for c in docs.columns if c != text])
    texts = docs.select(F.monotonically_increasing_id().alias("number"), row.alias("row"), F.col(text).alias("text"))
    texts = staged(texts, "repeats", "zstd")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        cutter = Cutter(passage)
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for first, parts in slices(batch.column(1), CUT_BYTES):
                joined, ends = b"".join(parts), np.cumsum([0, *map(len, parts)])
                starts, lasts, anchors = cutter.cut(np.frombuffer(joined, np.uint8), ends)
                view = memoryview(joined)
                digests = [xxh3_64_intdigest(view[a : b + passage]) for a, b in zip(starts.tolist(), lasts.tolist())]
                digests = np.array(digests, np.uint64).view(np.int64)
                own = np.searchsorted(ends, starts, "right") - 1
                places, sizes = (starts - ends[own]).astype(np.int32), (lasts - starts + 1).astype(np.int32)
                one, later, counts = first_and_later(own, digests, anchors)
                bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                again = pa.ListArray.from_arrays(bounds, pa.array(places[later]), mask=pa.array(counts == 0))
                columns = numbers[first + own[one]], places[one], again, sizes[one], anchors[one], digests[one]
                yield pa.RecordBatch.from_arrays([c if c is again else pa.array(c) for c in columns], ["number", "start", "again", "n", "anchor", "digest"])

    runs = texts.select("number", "text").mapInArrow(cut, "number long, start int, again array<int>, n int, anchor long, digest long")
    runs = staged(runs, "repeats")
    mixed = F.min("digest") != F.max("digest")
    copied = (F.count("*") > 1) | F.max(F.col("again").isNotNull())
    shared = runs.groupBy("anchor").agg(F.count("*").alias("times"), mixed.alias("mixed"), copied.alias("copied"))
    shared = staged(shared.where("copied").drop("copied"), "repeats")
    met = staged(join_facts(runs, shared, ["anchor"], "times").drop("times"), "repeats")
    forms = met.where("mixed").groupBy("anchor", "digest")
    forms = forms.agg(F.count("*").alias("times"), copied.alias("copied"), F.min(F.struct("number", "start", "n")).alias("at"))
    forms = staged(forms, "repeats")
    kinds = forms.groupBy("anchor").agg(F.count("*").alias("forms"))
    known = F.col("copied")  # copied as a whole, so it only serves to find parts of others
    wanted = join_facts(forms, kinds, ["anchor"], "forms").select("at.*", "anchor", known.alias("known"), (F.col("forms") > wide).alias("wide"))
    wanted = wanted.groupBy("number").agg(F.collect_list(F.struct("start", "n", "anchor", "known", "wide")).alias("wanted"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest, xxh3_64_intdigest

        names = ["shard", "number", "start", "at", "body"]
        for batch in batches:
            out: list[tuple] = []
            held = 0
            for text_number, body, wanted in zip(*batch.columns):
                data = body.as_py().encode()
                for w in wanted.as_py():
                    first, n, number = w["start"], w["n"], -1 if w["known"] else text_number.as_py()
                    if w["wide"]:
                        windows = [data[first + i : first + i + passage] for i in range(n)]
                        out += [(_signed(xxh3_64_intdigest(x)), number, first, i, xxh3_128_digest(x)) for i, x in enumerate(windows)]
                    else:
                        out.append((w["anchor"], number, first, -1, data[first : first + n - 1 + passage]))
                        held += n + passage
                if held > CUT_BYTES or len(out) > 10_000:
                    yield _rows(out, names)
                    out, held = [], 0
            if out:
                yield _rows(out, names)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, found = 0, []
        alone: tuple | None = None  # a passage whose digest has come once so far
        digest_before = None
        for batch in batches:
            for item in zip(*(c.to_pylist() for c in batch.columns)):
                shard, number, start, at, body = item
                if at >= 0:
                    if body != digest_before:
                        alone, digest_before = item, body
                        continue
                    if alone:
                        found.append((*alone[1:4], alone[3]))
                        alone = None
                    found.append((number, start, at, at))
                else:
                    if held and held[-1][0] != shard and size > INDEX_BYTES:
                        found += _indexed(held, passage)
                        held, size = [], 0
                    held.append(item)
                    size += len(body)
                if len(found) > SPANS_AT_ONCE:
                    yield _spans(found, passage)
                    found = []
        if held:
            found += _indexed(held, passage)
        yield _spans(found, passage)

    bodies = texts.select("number", "text").join(wanted, "number").select("number", "text", "wanted")
    pieces = bodies.mapInArrow(surroundings, "shard long, number long, start int, at int, body binary")
    sorted_pieces = pieces.repartition("shard").sortWithinPartitions("shard", "body")
    somewhere = sorted_pieces.mapInArrow(matched, "number long, low int, high int").select("number", F.array(F.struct("low", "high")).alias("spans"))
    copies = join_facts(met.where("mixed"), forms.where("copied").select("anchor", "digest", "times"), ["anchor", "digest"], "times", "left_semi")
    everywhere = met.where("not mixed").select("number", "start", "again", "n").unionByName(copies.select("number", "start", "again", "n"))
    starts = F.concat(F.array("start"), F.coalesce("again", F.array().cast("array<int>")))
    whole = F.transform(starts, lambda start: F.struct(start.alias("low"), (start + F.col("n") - 1 + passage).alias("high")))
    spans = everywhere.select("number", whole.alias("spans")).unionByName(somewhere)
    spans = spans.groupBy("number").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return texts.join(spans, "number", "left")


def _signed(n: int) -> int:
    return n - (1 << 64) if n >> 63 else n


def _rows(out: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def _spans(found: list[tuple[int, int, int, int]], passage: int) -> pa.RecordBatch:
    """Spans of the texts from matches: text, start of its surroundings, and the first and last place of passages there."""
    spans = [(number, start + low, start + high + passage) for number, start, low, high in found if number >= 0]
    columns = list(zip(*spans)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.int32(), pa.int32()])], ["number", "low", "high"])


def _indexed(held: list[tuple], passage: int) -> list[tuple[int, int, int, int]]:
    marks = repeated_starts([h[4] for h in held], passage)
    return [(h[1], h[2], low, high) for h, own in zip(held, marks) for low, high in ranges(own)]


def kept_bytes(data: bytes, spans: list | None) -> tuple[bytes, int]:
    """The text without its spans, and how many separate runs they make."""
    out, done, count = [], 0, 0
    last = -1
    for low, high in sorted((s["low"], s["high"]) for s in spans or []):
        if low > last:
            count += 1
        if low > done:
            out.append(data[done:low])
        done = last = max(done, high)
    return b"".join([*out, data[done:]]), count


def removal_report(docs: DataFrame, text: str = "text", key: str = "doc_id", passage: int = PASSAGE, wide: int = WIDE) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every row of ``docs``.

    Counts the bytes of ``repeated_passages``, the separate runs they make, and
    digests what is left.  Null and repeated keys keep a row each.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, spans in zip(batch.column(1), batch.column(2)):
                data = (body.as_py() or "").encode()
                kept, count = kept_bytes(data, spans.as_py())
                out.append((len(data), len(data) - len(kept), count, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out)) or [(), (), (), ()]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            )

    found = repeated_passages(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), passage=passage, wide=wide, key="key")
    kind = docs.schema[key].dataType.simpleString()
    out = found.select("row.key", "text", "spans").mapInArrow(report, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return out.withColumnRenamed("key", key)


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", passage: int = PASSAGE) -> DataFrame:
    """``docs`` with every repeated passage cut out of the texts; a character cut in half goes as a whole.

    Other columns stay as they are, and a null text stays null.
    """

    @F.pandas_udf("string")
    def shortened(bodies, spans):
        return _kept_texts(bodies, spans)

    found = repeated_passages(docs, text, key, passage)
    body = F.when(F.col("spans").isNull(), F.col("text")).otherwise(shortened("text", "spans"))
    return found.select(*[body.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def _kept_texts(bodies, spans):
    import pandas as pd

    out = []
    for body, own in zip(bodies, spans):
        out.append(body if own is None else kept_bytes(body.encode(), list(own))[0].decode("utf-8", "ignore"))
    return pd.Series(out, dtype=object)
