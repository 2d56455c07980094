"""Packing tokenised documents into sequences of fixed length, best fit first.

Best-fit decreasing takes the documents from the longest to the shortest and
puts each into the fullest sequence that still has room for it.  Which document
of a length goes where makes no difference, so the plan is worked out on the
number of documents of each length: a segment tree over the free space finds
the tightest open sequences in logarithmic time, and a run of equal documents
fills a run of equal sequences at once.  The plan is that of packing the whole
corpus in one go, and its size depends on the sequence length alone.  The
documents then look up their places in parallel.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrowth.llm.storage import staged
from fleetgrowth.llm.token_counts import CACHED_WORDS, LONGEST_CACHED, PLAIN, PLAIN_PIECES, byte_signs

BLOCK_ROWS = 500_000
ROWS_AT_ONCE = 512


class WordIds(dict):
    """Little-endian 32-bit ids of the words met lately, for a tokenizer that drops white space."""

    def __init__(self, path: str):
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.special_in = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.pieces: dict[str, bytes] = {}
        self.by_word = self.ids("a b") == self.ids("a") + self.ids("b") and self.ids("ab  ab\n") == 2 * self.ids("ab")
        self.by_piece = self.by_word and all(
            self.ids(w) == b"".join(map(self.piece, PLAIN_PIECES.findall(w.lower()))) for w in ("Don't", "a1b22!?c", "x'S-'tis.", "Élan'tÀß")
        )

    def ids(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def piece(self, piece: str) -> bytes:
        known = self.pieces.get(piece)
        if known is None:
            known = np.array([t.id for t in self.library.model.tokenize(byte_signs(piece))], "<u4").tobytes()
            if len(piece) <= LONGEST_CACHED:
                if len(self.pieces) > CACHED_WORDS:
                    self.pieces.clear()
                self.pieces[piece] = known
        return known

    def __missing__(self, word: str) -> bytes:
        if self.by_piece and PLAIN.fullmatch(word) and not self.special_in.search(word):
            found = b"".join(map(self.piece, PLAIN_PIECES.findall(word.lower())))
        else:
            found = self.ids(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) > CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def text_ids(self, text: str) -> bytes:
        """The ids of a whole text as the library gives them, without added special tokens."""
        if not self.by_word:
            return self.ids(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_word_ids: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``length`` tokens.

    Returns ``key``, ``piece`` (from 0), ``start`` (tokens before it), ``length``
    and ``ids_crc32`` (of the ids as little-endian 32-bit numbers).  A null text
    counts as empty and gives one piece with the end id alone; null and repeated
    keys and further columns are fine.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _word_ids.get(tokenizer) or _word_ids.setdefault(tokenizer, WordIds(tokenizer))
        ending, step = np.array([end_id], "<u4").tobytes(), 4 * length
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                rows, out = [], []
                for row, value in enumerate(batch.column(1).to_pylist()):
                    ids = (coder.text_ids(value) if value else b"") + ending
                    for k, at in enumerate(range(0, len(ids), step)):
                        part = ids[at : at + step]
                        rows.append(row)
                        out.append((k, at // 4, len(part) // 4, zlib.crc32(part)))
                columns = np.array(out, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                    ["key", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(pieces, f"key {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("key", key)


class OpenBins:
    """Runs of sequences with equal free space, under a segment tree that finds the tightest."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def add(self, free: int, first: int, count: int) -> None:
        """``count`` sequences from number ``first`` on have ``free`` tokens left."""
        if count and free:
            self.runs[free].append((first, count))
            node = free + self.leaves
            while node and not self.filled[node]:
                self.filled[node] = 1
                node >>= 1

    def tightest(self, need: int) -> int:
        """The least free space of at least ``need`` that an open sequence has, or 0."""
        node = need + self.leaves
        if self.filled[node]:
            return need
        while node > 1 and (node & 1 or not self.filled[node + 1]):
            node >>= 1
        if node <= 1:
            return 0
        node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.leaves

    def take(self, free: int) -> tuple[int, int]:
        """Remove and return one run of sequences with this free space."""
        run = self.runs[free].pop()
        if not self.runs[free]:
            node = free + self.leaves
            self.filled[node] = 0
            while node > 1 and not (self.filled[node] or self.filled[node ^ 1]):
                node >>= 1
                self.filled[node] = 0
        return run


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``counts[length]`` documents of each length.

    Rows are (length, first rank, sequences' first number, documents a sequence,
    offset): the documents of a length are ranked from 0, and those from the
    first rank on, up to the next row's, fill sequence after sequence.
    """
    bins, plan, opened = OpenBins(capacity), [], 0
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            free = bins.tightest(size)
            each = (free or capacity) // size
            if free:
                first, count = bins.take(free)
            else:
                free, first, count = capacity, opened, -(-left // each)
                opened += count
            full = min(count, left // each)
            plan.append((size, rank, first, each, capacity - free))
            bins.add(free - each * size, first, full)
            rest = 0
            if full < count and full * each < left:
                rest = left - full * each
                bins.add(free - rest * size, first + full, 1)
            bins.add(free, first + full + (rest > 0), count - full - (rest > 0))
            rank += full * each + rest
            left -= full * each + rest
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_sequences(pieces: DataFrame, capacity: int = 2048, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and the ``offset`` of each piece there.

    ``pieces`` needs a column ``length`` of 1 to ``capacity``.  Sequences are
    gapless from offset 0, and their number is that of best-fit decreasing over
    the whole table.  Equal rows are separate pieces; other columns pass
    through, except those named like the new ones; an empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns])
    number = F.monotonically_increasing_id().alias("number")  # stored, so that all later reads agree on it
    rows = staged(pieces.select(row.alias("row"), F.col("length").cast("long").alias("size"), number), "packing")
    counts = {r[0]: r[1] for r in rows.groupBy("size").count().collect()}  # one row a length at most
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"lengths must be 1 to {capacity}")
    plan = best_fit_plan(counts, capacity)
    shift = max(counts.values(), default=1).bit_length()
    keys = (plan[:, 0] << shift) + plan[:, 1]
    order = np.argsort(keys)
    keys, plan = keys[order], plan[order]

    blocks = F.create_map(*[F.lit(x) for n, c in counts.items() if c > block_rows for x in (n, -(-c // block_rows))]) if max(counts.values(), default=0) > block_rows else None
    block = F.lit(0) if blocks is None else F.pmod(F.xxhash64("number"), F.coalesce(blocks[F.col("size")], F.lit(1)))
    rows = rows.select("row", "size", "number", block.cast("long").alias("block"))
    before = Window.partitionBy("size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("size", "block").count().select("size", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("size", "block").orderBy("number")) - 1
    ranked = rows.withColumn("own", own).join(starts, ["size", "block"]).select("row", "size", (F.col("own") + F.col("before")).alias("rank"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2))
            at = np.searchsorted(keys, (size << shift) + rank, "right") - 1
            _, first_rank, first, each, offset = plan[at].T
            turn = rank - first_rank
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(first + turn // each), pa.array(offset + turn % each * size)], ["row", "sequence_id", "offset"]
            )

    schema = T.StructType([ranked.schema["row"], *(T.StructField(n, T.LongType()) for n in ("sequence_id", "offset"))])
    return ranked.mapInArrow(placed, schema).select("row.*", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenise, cut and pack whole documents; see ``token_pieces`` and ``pack_sequences``."""
    return pack_sequences(token_pieces(docs, tokenizer, capacity, end_id, text, key), capacity)
