"""Exact token counts at every prefix of a text, by dynamic programming.

Byte-pair encodings have a local test for validity: a run of tokens is the
encoding of its text exactly when every two neighbours, merged again on their
own, give the same two tokens.  So the encoding of a prefix ends in the one
token that fits the encoding of the shorter prefix before it, and the count at
a prefix is the count there plus one.  Each distinct word is worked out once,
Western ones side by side with the other new words of their batch;
a document's table is the chain of its words' tables, and how many tokens a cut
text would have, or how much text fits a budget, is then a lookup.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrowth.llm.recent import Recent

CACHED_WORDS = 400_000
CACHED_PAIRS = 500_000
CACHED_PREFIXES = 700_000
LONGEST_CACHED = 64
ROWS_AT_ONCE = 256
WORDS_AT_ONCE = 50_000
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
NEVER = 1 << 60
#: Words of ASCII signs and Western letters, which the tokenizer's normal form only puts in lower case.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: Those without an apostrophe, whose pieces follow from the kinds of their characters.
SIMPLE = re.compile(rf"[!-&(-~À-ÖØ-öø-ÿ]{{1,{LONGEST_CACHED}}}")
#: Byte-level tokenizers write visible bytes as themselves and number the others from 256 on.
BYTE_SIGNS = {b: 256 + n for n, b in enumerate(b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or b > 173))}
SIGN_OF_BYTE = np.array([BYTE_SIGNS.get(b, b) for b in range(256)])
SIGNS = 512  # more than there are
#: 1 for lower-case Western letters, which stand together in a piece, 2 for digits, which stand alone, 3 for other signs.
KINDS = np.array([0, *(2 if chr(b).isdigit() and b < 128 else 1 if re.match("[a-zß-öø-ÿ]", chr(b)) else 3 for b in range(1, 256))], np.int8)
PAIR_BITS = 21  # of the number of token pairs whose fit is kept in arrays


def byte_signs(piece: str) -> str:
    """The piece as byte-level tokenizers write it, a sign for each byte of UTF-8."""
    return piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_SIGNS)


def split_words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


class _Words(Recent):
    """Tables of words."""

    def __init__(self, counter: PrefixCounter):
        super().__init__(CACHED_WORDS)
        self.counter = counter

    def work_out(self, word: str) -> bytes:
        return self.counter.learned.get(word) or self.counter.word_table(word)


class TokenTree:
    """Finds every token at every place of a long row of signs."""

    def __init__(self, places: dict[str, int]):
        numbers, edges = {"": 0}, {}
        for token in places:
            node = 0
            for k, sign in enumerate(token, 1):
                after = numbers.setdefault(token[:k], len(numbers))
                edges[node * SIGNS + ord(sign)] = after
                node = after
        self.names = list(numbers)
        self.places = np.array([places.get(name, 0) for name in self.names], np.int8)
        keys, after = np.array(list(edges)), np.array(list(edges.values()))
        order = np.argsort(keys)
        self.keys, self.after = keys[order], after[order]

    def tokens(self, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First place, last place and node of the tokens; ``signs`` ends with a zero, and no token goes across one."""
        first = np.flatnonzero(signs)
        node, length, found = np.zeros(len(first), np.int64), 0, []
        while len(first):
            wanted = node * SIGNS + signs[first + length]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            more = self.keys[at] == wanted
            first, node = first[more], self.after[at[more]]
            stands = self.places[node] > 0
            found.append((first[stands], first[stands] + length, node[stands]))
            length += 1
        return tuple(map(np.concatenate, zip(*found)))


class PrefixCounter:
    """Token counts of a word-level byte-pair tokenizer (one that drops white space) at every prefix."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(p): i for i, p in enumerate(pairs)}
        #: Signs that are a token inside a word (1), at its end (2), or both.
        self.places: dict[str, int] = {}
        for token in model["vocab"]:
            ends = bool(self.end) and token.endswith(self.end)
            signs = token.removesuffix(self.end) if ends else token
            self.places[signs] = self.places.get(signs, 0) | (2 if ends else 1 if self.end else 3)
        self.longest = max(map(len, self.places))
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.special_in = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        if len(self.library.encode("a b", add_special_tokens=False)) != 2 or self.count_pieces("ab ab") != 2 * self.count_pieces("ab"):
            raise ValueError("the tokenizer must drop white space between words")
        self.fits: dict[tuple[str, str], bool] = {}
        self.states: dict[str, tuple[str | None, int, int]] = {}
        self.edges: tuple[dict[str, list], dict[str, list]] = ({}, {})
        self.words = _Words(self)
        self.learned: dict[str, bytes] = {}
        self.tree = TokenTree(self.places)
        self.pairs, self.pair_fits = np.full(1 << PAIR_BITS, -1), np.zeros(1 << PAIR_BITS, bool)

    def count_pieces(self, text: str) -> int:
        return len(self.library.encode(text, add_special_tokens=False))

    def symbols(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end) and len(token) > len(self.end):
            body = token[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stood at one end of the token while it was merged, each with the rank of the merge that took it up."""
        known = self.edges[side].get(token)
        if known is None:
            parts = {}
            symbols = self.symbols(token)
            while len(symbols) > 1:
                rank, at = min((self.ranks.get(p, NEVER), i) for i, p in enumerate(zip(symbols, symbols[1:])))
                if rank == NEVER:
                    break
                if at == (len(symbols) - 2) * side:
                    parts[symbols[-side]] = rank
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            known = [*parts.items(), (symbols[-side], NEVER)] if len(symbols) == 1 else []
            self.edges[side][token] = known
        return known

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two tokens stay as they are when their text is merged again.

        They do unless a merge across the border comes before the merges that
        take up the two parts beside it; of equal merges the leftmost is first.
        """
        ours, theirs, rank = self.edge(left, 1) if left else [], self.edge(right, 0), self.ranks.get
        fit = bool(theirs and (ours or not left))
        for a, a_taken in ours:
            for b, b_taken in theirs:
                across = rank((a, b), NEVER)
                if across < a_taken and across <= b_taken and across != NEVER:
                    fit = False
        if len(self.fits) > CACHED_PAIRS:
            self.fits.clear()
        self.fits[left, right] = fit
        return fit

    def piece_table(self, piece: str) -> list[int]:
        """Token counts of every prefix of one pre-token, each ending as a word does.

        The state of a prefix is its last token and count while the word goes
        on, and its count if the word ends there.  Words that begin alike share
        the states of what they share.
        """
        states, stand, fits, end = self.states, self.places.get, self.fits, self.end
        if len(states) > CACHED_PREFIXES:
            states.clear()
        shared = len(piece) <= LONGEST_CACHED
        last, counts, closed = [""], [0], []
        for i in range(1, len(piece) + 1):
            state = states.get(piece[:i]) if shared else None
            if state is None:
                token = ended = None
                total = count = 0
                for j in range(max(0, i - self.longest), i):
                    before = last[j]
                    if before is None:
                        continue
                    part = piece[j:i]
                    stands = stand(part)
                    if stands is None:
                        continue
                    if token is None and stands & 1:
                        fit = fits.get((before, part))
                        if fit or fit is None and self.compatible(before, part):
                            token, count = part, counts[j] + 1
                            if ended is not None:
                                break
                    if ended is None and stands & 2:
                        part += end
                        fit = fits.get((before, part))
                        if fit or fit is None and self.compatible(before, part):
                            ended, total = part, counts[j] + 1
                            if token is not None:
                                break
                if ended is None:
                    raise ValueError(f"no encoding of {piece[:i]!r}")
                state = token, count, total
                if shared:
                    states[piece[:i]] = state
            last.append(state[0])
            counts.append(state[1])
            closed.append(state[2])
        return closed

    def plain_table(self, word: str) -> list[int]:
        """Counts of a word without special strings, one for each character of its normal form."""
        if PLAIN.fullmatch(word):
            split = [(byte_signs(p), p) for p in PLAIN_PIECES.findall(word.lower())]
        else:
            normal = self.library.normalizer.normalize_str(word)
            split, done = [], 0
            for piece, (start, stop) in self.library.pre_tokenizer.pre_tokenize_str(normal):
                if start > done:
                    split.append((None, start - done))
                split.append((piece, normal[start:stop]))
                done = stop
            if len(normal) > done:
                split.append((None, len(normal) - done))
        out, before = [], 0
        for piece, chars in split:
            if piece is None:  # white space inside
                out += [before] * chars
                continue
            if piece in CONTRACTIONS:  # cut short, it is an apostrophe and then letters
                apostrophe = self.piece_table("'")[0]
                table = [apostrophe, *(apostrophe + n for n in self.piece_table(piece[1:]))]
                table[-1] = self.piece_table(piece)[-1]
            else:
                table = self.piece_table(piece)
                if len(chars) != len(table):  # several bytes a character
                    table = [table[k - 1] for k in accumulate(len(c.encode()) for c in chars)]
            out += [before + n for n in table]
            before = out[-1]
        return out

    def word_table(self, word: str) -> bytes:
        """32-bit counts for each character of the word and once more for the separator behind it."""
        out: list[int] = []
        before = done = 0
        for m in self.special_in.finditer(word) if self.special_in else ():
            out += [before + n for n in self.plain_table(word[done : m.start()])]
            out += [before + self.count_pieces(word[done:i]) for i in range(m.start() + 1, m.end())]
            before += self.count_pieces(word[done : m.end()])
            out.append(before)
            done = m.end()
        out += [before + n for n in self.plain_table(word[done:])]
        return array("i", [*out, out[-1] if out else 0]).tobytes()

    def fitting(self, before: np.ndarray, nodes: np.ndarray, end: str) -> np.ndarray:
        """Which tokens are compatible with those before them, both given by their nodes; ``end`` is put behind the later ones."""
        pairs = (before * len(self.tree.names) + nodes) * 2 + bool(end)
        slots = ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        fit, names = self.pair_fits[slots], self.tree.names
        new = np.flatnonzero(self.pairs[slots] != pairs)
        if len(new):
            asked, first, which = np.unique(pairs[new], return_index=True, return_inverse=True)
            first = new[first]
            known = np.array([self.compatible(names[a], names[b] + end) for a, b in zip(before[first].tolist(), nodes[first].tolist())])
            fit[new] = known[which]
            slots, one = np.unique(slots[first], return_index=True)  # of pairs with the same slot one stays
            self.pairs[slots], self.pair_fits[slots] = asked[one], known[one]
        return fit

    def closed_counts(self, signs: np.ndarray) -> np.ndarray:
        """What ``piece_table`` gives for many pieces at once, each behind a zero, with one more zero at the end."""
        first, last, nodes = self.tree.tokens(signs)
        before = first - 1
        start = np.maximum.accumulate(np.where(signs == 0, np.arange(len(signs)), 0))
        token, count, closed = np.where(signs == 0, 0, -1), np.zeros(len(signs), np.int64), np.zeros(len(signs), np.int64)
        going = np.flatnonzero(self.tree.places[nodes] & 1)
        depth = (last - start[last])[going]
        going = going[np.argsort(depth, kind="stable")]
        for now in np.split(going, np.cumsum(np.bincount(depth))[:-1]):
            now = now[token[before[now]] >= 0]
            now = now[self.fitting(token[before[now]], nodes[now], "")]
            token[last[now]], count[last[now]] = nodes[now], count[before[now]] + 1
        ending = np.flatnonzero((self.tree.places[nodes] & 2 > 0) & (token[before] >= 0))
        ending = ending[self.fitting(token[before[ending]], nodes[ending], self.end)]
        closed[last[ending]] = count[before[ending]] + 1
        if not closed[signs > 0].all():
            raise ValueError("a piece has no encoding")
        return closed

    def learn(self, texts: list[str]) -> None:
        """Work out the new simple words of the texts, so that ``table`` finds them ready."""
        known, older = self.words, self.words.older
        words = [w for w in set().union(*map(split_words, texts)) if w not in known and w not in older and SIMPLE.fullmatch(w)]
        if self.special_in:
            words = [w for w in words if not self.special_in.search(w)]
        self.learned = {}
        for at in range(0, len(words), WORDS_AT_ONCE):
            self.learned |= self.word_tables(words[at : at + WORDS_AT_ONCE])

    def word_tables(self, words: list[str]) -> dict[str, bytes]:
        """What ``word_table`` gives for each of the words, which are all simple, worked out side by side."""
        chars = np.frombuffer("\0".join([*words, ""]).lower().encode("latin-1"), np.uint8).astype(np.int64)
        kinds = KINDS[chars]
        opens = (kinds > 0) & ((kinds == 2) | (kinds != np.concatenate([[0], kinds[:-1]])))
        wide = chars >= 128  # two bytes of UTF-8
        places = np.cumsum(1 + wide + opens) - 1
        signs = np.zeros(places[-1] + 1, np.int64)
        signs[places] = np.where(kinds > 0, SIGN_OF_BYTE[np.where(wide, 128 | chars & 63, chars)], 0)
        signs[places[wide] - 1] = SIGN_OF_BYTE[192 | chars[wide] >> 6]
        counts = self.closed_counts(signs)[places]
        closes = (kinds > 0) & np.concatenate([opens[1:] | (kinds[1:] == 0), [True]])
        done = np.cumsum(np.where(closes, counts, 0))
        earlier = done - np.where(closes, counts, 0)
        ends = np.flatnonzero(kinds == 0) + 1
        starts = np.concatenate([[0], ends[:-1]])
        tables = (counts + earlier - np.repeat(earlier[starts], ends - starts)).astype(np.int32).tobytes()
        return {w: tables[a:b] for w, a, b in zip(words, (4 * starts).tolist(), (4 * ends).tolist())}

    def table(self, text: str) -> np.ndarray:
        """Token counts of the prefixes of 1, 2, ... characters of the text."""
        tables = list(map(self.words.__getitem__, split_words(text)))
        counts = np.frombuffer(b"".join(tables), np.int32)
        sizes = np.fromiter(map(len, tables), np.int64, len(tables)) >> 2
        totals = counts[np.cumsum(sizes) - 1]
        return (counts + np.repeat(np.cumsum(totals) - totals, sizes))[:-1].astype(np.int32)


_counters: dict[str, PrefixCounter] = {}


def prefix_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes`` and ``prefix_tokens`` of every row of ``docs``.

    ``prefix_tokens[i]`` is the exact token count of the text's first ``i + 1``
    characters, without special tokens added and with special strings inside a
    text read as the tokenizer reads them.  Characters are those of the
    tokenizer's normal form, which differ in number from the text's only where
    a letter and its accent are written apart.  A null text counts as empty and
    has an empty table; null and repeated keys and further columns are fine.
    ``tokenizer`` is the path of the vocabulary file on every worker.
    """

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(tokenizer) or _counters.setdefault(tokenizer, PrefixCounter(tokenizer))
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts = batch.column(1).to_pylist()
                counter.learn([t for t in texts if t])
                found = [counter.table(t) if t else np.zeros(0, np.int32) for t in texts]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.ListArray.from_arrays(ends, np.concatenate(found))],
                    ["key", "n_bytes", "prefix_tokens"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), octets(F.col(text)).alias("n_bytes"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(tables, f"key {kind}, n_bytes long, prefix_tokens array<int>").withColumnRenamed("key", key)


def octets(text: Column) -> Column:
    """UTF-8 bytes of a text; none for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def tokens_up_to(prefix_tokens: Column, characters: Column | int) -> Column:
    """Tokens of a text cut to so many characters."""
    n = F.least(F.lit(characters) if isinstance(characters, int) else characters, F.size(prefix_tokens))
    return F.when(n < 1, F.lit(0)).otherwise(F.get(prefix_tokens, n - 1)).cast("long")


def text_within(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest start of the text that has at most ``budget`` tokens."""
    over = F.filter(F.sequence(F.size(prefix_tokens), F.lit(1), F.lit(-1)), lambda n: F.get(prefix_tokens, n - 1) <= budget)
    whole = F.coalesce(F.get(prefix_tokens, F.size(prefix_tokens) - 1), F.lit(0)) <= budget
    return F.when(whole, F.size(prefix_tokens)).otherwise(F.coalesce(F.get(over, F.lit(0)), F.lit(0))).cast("long")


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.get(prefix_tokens, F.size(prefix_tokens) - 1), F.lit(0)).cast("long")
