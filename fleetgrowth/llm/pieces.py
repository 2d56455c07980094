"""Encoding and decoding with a merge-type SentencePiece model, by backtracking.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass.
The encoder takes the longest piece at its place, keeps it if it and the piece
before it stay apart when both are merged again on their own, and else tries
the next shorter one.  Where none fits it goes back one piece and marks the
place as failed, so that no place is tried twice.  The result is the encoding
that merging the best pair first gives.

No piece has a word mark behind another character, so words are encoded on
their own, and each distinct word once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrowth.llm.recent import Recent

MARK = "▁"
CACHED_WORDS = 400_000
CACHED_PAIRS = 500_000
ROWS_AT_ONCE = 512
WORDS = re.compile(" *[^ ]+| +")


class PieceCoder:
    """Encoder and decoder for one model file."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(len(self.pieces)) if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.hidden = {i for i in range(len(self.pieces)) if model.is_control(i)}
        self.unknown = model.unk_id()
        self.ids, self.rank = {}, {}
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
                self.rank[piece] = -model.get_score(i)
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        if MARK not in self.ids or any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("the model must have a piece for the word mark, and none that runs across words")
        self.widest = max(map(len, self.ids))
        self.starts: dict[str, str] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.edges: tuple[dict[str, list | None], dict[str, list | None]] = ({}, {})
        self.words = _Words(self)

    def merged(self, symbols: list[str]) -> list[str]:
        """The symbols after all merges, best score first and leftmost among equals."""
        symbols = list(symbols)
        while len(symbols) > 1:
            rank, at = min((self.rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if rank == NEVER:
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def edge(self, piece: str, side: int) -> list[tuple[str, float]] | None:
        """What stood at one end of the piece while it was merged, each with the rank of the merge that took it up.

        None if merging does not give the piece, or not in the order of the ranks.
        """
        if piece not in self.edges[side]:
            parts, symbols, highest = [], list(piece), -1.0
            while len(symbols) > 1:
                rank, at = min((self.rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
                if rank == NEVER or rank < highest:
                    break
                highest = rank
                if at == (len(symbols) - 2) * side:
                    parts.append((symbols[-side], rank))
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            self.edges[side][piece] = [*parts, (piece, NEVER)] if len(symbols) == 1 else None
        return self.edges[side][piece]

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces side by side stay as they are when their characters are merged again."""
        ours, theirs = self.edge(left, 1) if left else [], self.edge(right, 0)
        if ours is None or theirs is None:
            fit = self.merged([*left, *right]) == ([left, right] if left else [right])
        else:
            fit = True
            for a, a_taken in ours:
                for b, b_taken in theirs:
                    across = self.rank.get(a + b, NEVER)
                    if across < a_taken and across <= b_taken and across != NEVER:
                        if across < max(self.rank.get(a, -1.0), self.rank.get(b, -1.0)):  # it waited for its parts
                            fit = self.merged([*left, *right]) == ([left, right] if left else [right])
                            break
                        fit = False
                        break
                else:
                    continue
                break
        if len(self.fits) > CACHED_PAIRS:
            self.fits.clear()
        self.fits[left, right] = fit
        return fit

    def shorter(self, piece: str) -> str:
        """The longest piece that the given one starts with, itself left out; empty if there is none."""
        known = self.starts.get(piece)
        if known is None:
            known = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), "")
            self.starts[piece] = known
        return known

    def longest(self, word: str, place: int) -> str:
        """The longest piece at a place of the word; a character that no piece has stands alone."""
        piece = word[place : place + self.automaton.longest_prefix(word[place : place + self.widest])]
        return piece if piece in self.ids else self.shorter(piece) or word[place : place + 1]

    def split(self, word: str) -> list[str]:
        """The pieces of a word: its longest matches while these fit, and from there on by backtracking."""
        fits, out, before, place = self.fits, [], "", 0
        for last, size in self.automaton.iter_long(word):
            piece = word[place : last + 1]
            fit = len(piece) == size and fits.get((before, piece))
            if not (fit or fit is None and self.compatible(before, piece)):
                break
            out.append(piece)
            before, place = piece, last + 1
        if place == len(word):
            return out
        failed, piece = bytearray(len(word) + 1), self.longest(word, place)
        while place < len(word):
            while piece:
                if not failed[place + len(piece)]:
                    fit = fits.get((before, piece))
                    if fit or fit is None and self.compatible(before, piece):
                        break
                piece = self.shorter(piece)
            if piece:
                out.append(piece)
                before = piece
                place += len(piece)
                piece = self.longest(word, place)
            elif out:
                failed[place] = 1
                place -= len(before)
                piece = self.shorter(out.pop())
                before = out[-1] if out else ""
            else:
                raise ValueError(f"no encoding of {word[:40]!r}")
        return out

    def encode_word(self, word: str) -> list[int]:
        ids = []
        for piece in self.split(word):
            known = self.ids.get(piece)
            if known is not None:
                ids.append(known)
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode()]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return ids

    def decode_word(self, ids: list[int]) -> str:
        """The text of the ids, byte pieces put together into characters."""
        out, raw = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                raw.append(self.byte_of[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            if i not in self.hidden:
                out.append(self.pieces[i].replace(MARK, " "))
        return "".join(out) + raw.decode("utf-8", "replace")

    def split_words(self, text: str) -> list[str]:
        """The words of a text without the space before each; of several spaces, all but one stay with the word."""
        text = text.replace(MARK, " ")
        if text[0] != " " and text[-1] != " " and "  " not in text:
            return text.split(" ")
        return [word[1:] for word in WORDS.findall(" " + text)]

    def encode(self, text: str) -> list[int]:
        return [int(i) for word in self.split_words(text) for i in self.words[word][0].split(",")] if text else []

    def decode(self, ids: list[int]) -> str:
        """The text of ids that ``encode`` gave; the mark that it set before the text goes."""
        return self.decode_word(ids).removeprefix(" ")


NEVER = float("inf")


class _Words(Recent):
    """Ids, joined by commas, and decoded text of words, both without the space before the word."""

    def __init__(self, coder: PieceCoder):
        super().__init__(CACHED_WORDS)
        self.coder = coder

    def work_out(self, word: str) -> tuple[str, str]:
        ids = self.coder.encode_word(MARK + word.replace(" ", MARK))
        decoded = self.coder.decode_word(ids)[1:]
        return ",".join(map(str, ids)), word if decoded == word else decoded


_coders: dict[str, PieceCoder] = {}


def coder_for(path: str) -> PieceCoder:
    """The worker's coder for a model file, made once."""
    return _coders.get(path) or _coders.setdefault(path, PieceCoder(path))


def encode_pieces(docs: DataFrame, model: str, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the ids of every text in the column ``out``.

    Begin and end ids are not added.  A null or empty text has no ids.  Other
    columns pass through as they are, except one named ``out``, which is
    replaced.  ``model`` is the path of the model file on every worker.
    """

    @F.pandas_udf("array<int>")
    def ids(texts):
        coder = coder_for(model)
        return texts.map(lambda t: coder.encode(t or ""))

    return docs.withColumn(out, ids(F.col(text)))


def decode_pieces(docs: DataFrame, model: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the text of every list of ids in the column ``out``; null ids give an empty text."""

    @F.pandas_udf("string")
    def texts(rows):
        coder = coder_for(model)
        return rows.map(lambda r: coder.decode(list(r)) if r is not None else "")

    return docs.withColumn(out, texts(F.col(ids)))


def piece_digests(docs: DataFrame, model: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every row of ``docs``.

    Encodes and decodes whole texts without storing them: the digests are those
    of the ids in decimal, joined by commas, and of the decoded text in UTF-8.
    They tell whether two corpora, or two encoders, agree.  A null text counts
    as empty; null and repeated keys and further columns are fine.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_for(model)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                counts, ids, decoded = [], [], []
                for value in batch.column(1).to_pylist():
                    words = list(map(coder.words.__getitem__, coder.split_words(value))) if value else []
                    joined = ",".join([w[0] for w in words]).encode()
                    counts.append(joined.count(b",") + 1 if words else 0)
                    ids.append(hashlib.sha256(joined).hexdigest())
                    decoded.append(hashlib.sha256(" ".join([w[1] for w in words]).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                    ["key", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(digests, schema).withColumnRenamed("key", key)
