"""The corpus operators against brute force, libraries and round trips, over small rows with odd ones among them.

All texts are made up for the tests.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgrowth.llm import embeddings, exact_copies, fluency, packing, pieces, repeats, sharding, simhash, warc
from fleetgrowth.llm.components import components, smallest_of
from fleetgrowth.llm.token_counts import PrefixCounter, prefix_token_counts, text_within, tokens_up_to, total_tokens
from snapshot_rows import data_root

#: Column names that the operators might use themselves.
EXTRA = ["row", "key", "digest", "number", "spans", "size", "shard", "slot", "own", "label", "offset", "fingerprint"]
SCHEMA = "doc_id long, text string, lang string, " + ", ".join(f"`{c}` int" for c in EXTRA)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(3)
    passage = " ".join(rng.choice(["river", "stone", "Éclair", "don't", "42"]) + str(k) for k in range(90))
    plain = [" ".join(rng.choice("amber birch cedar daisy elder fern grove hazel".split()) for _ in range(rng.randint(1, 80))) for _ in range(20)]
    found = [None, "", " ", "x", "A!", "a!", "É", "é", "x" * 900, "<|endoftext|> end", passage, passage.upper(), f"Before {passage} after", f"{passage}{passage}"]
    rows = [(i, t, "en") for i, t in enumerate(found + plain + plain[:5] + ["word " * 5000])]
    return [*rows, rows[10], rows[10], (None, "no key", None), (None, "no key either", None), (None, None, "fr")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*t, *range(len(EXTRA))) for t in texts], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, 1, 0) for i in range(10, 34)] + [(8, 0, 0)], "doc_id long, quality int, toxic int")


def test_repeated_passages_are_those_of_brute_force(docs, texts):
    bodies = [(t or "").encode() for _, t, _ in texts]
    seen = Counter(b[i : i + 400] for b in bodies for i in range(len(b) - 399))
    want = Counter()
    for (key, _, _), body in zip(texts, bodies):
        marks = np.zeros(len(body) + 2, np.int8)
        for i in range(len(body) - 399):
            if seen[body[i : i + 400]] > 1:
                marks[i + 1 : i + 401] = 1
        kept = bytes(np.frombuffer(body, np.uint8)[marks[1:-1] == 0])
        want[key, len(body), int(marks.sum()), int((np.diff(marks) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    for wide in (repeats.WIDE, 1):
        assert Counter(map(tuple, repeats.removal_report(docs, wide=wide).collect())) == want
    left = repeats.without_repeats(docs)
    assert left.columns == docs.columns and left.count() == docs.count()


def test_a_text_that_repeats_a_passage_meets_others_once(spark, monkeypatch):
    rng, join, met = random.Random(6), repeats.join_facts, []
    word = lambda: "".join(rng.choices("abcdefghij", k=12))
    line, ends = " ".join(word() for _ in range(40)), [(word() * 9, word() * 9) for _ in range(20)]

    def counted(*args, **kwargs):
        rows = join(*args, **kwargs)
        met.append(rows.count())
        return rows

    monkeypatch.setattr(repeats, "join_facts", counted)
    for times in (4, 12):
        docs = spark.createDataFrame([(i, a + line * times + b) for i, (a, b) in enumerate(ends)], "doc_id long, text string")
        found = repeats.removal_report(docs).collect()
        assert len(found) == 20 and all(len(line) * times <= r.n_removed < len(line) * times + 20 and r.n_spans == 1 for r in found)
    alone = spark.createDataFrame([(1, ends[0][0] + line * 4 + ends[0][1])], "doc_id long, text string")
    assert len(line) * 4 <= repeats.removal_report(alone).first().n_removed < len(line) * 4 + 20
    assert len(met) == 9 and met[:3] == met[3:6]


def test_index_marks_what_occurs_twice():
    rng = random.Random(4)
    for _ in range(100):
        size, parts = rng.choice([3, 5, 12]), [bytes(rng.choices(b"abc", k=rng.randint(1, 40))) for _ in range(4)]
        own = [b"".join(rng.choices(parts, k=rng.randint(0, 4))) for _ in range(rng.randint(1, 8))]
        seen = Counter(t[i : i + size] for t in own for i in range(len(t) - size + 1))
        want = [[seen[t[i : i + size]] > 1 for i in range(len(t) - size + 1)] for t in own]
        assert [list(map(bool, m)) for m in repeats.repeated_starts(own, size)] == want


def test_prefix_counts_are_the_librarys(docs, texts):
    counter = PrefixCounter(vocabulary("word_bpe_49k.json"))
    for text in ("don't 'r 're 'sam", "x<|endoftext|>y !!<|endo", "Ünïted États 12,3 漢字"):
        assert counter.table(text).tolist() == [counter.count_pieces(text[: i + 1]) for i in range(len(text))]
    found = prefix_token_counts(docs, vocabulary("word_bpe_49k.json"))
    column = found["prefix_tokens"]
    rows = found.select("doc_id", "n_bytes", total_tokens(column), tokens_up_to(column, 3), text_within(column, 7)).collect()
    count = lambda t: counter.count_pieces(t or "")
    fits = lambda t: max((n for n in range(min(len(t or ""), 60) + 1) if count((t or "")[:n]) <= 7), default=0)
    assert Counter((r[0], r[1], r[2], r[3]) for r in rows) == Counter((k, len((t or "").encode()), count(t), count((t or "")[:3])) for k, t, _ in texts)
    short = [(k, fits(t)) for k, t, _ in texts if "x" * 100 not in (t or "")]
    assert not Counter(short) - Counter((r[0], r[4]) for r in rows)


def test_words_counted_side_by_side_are_the_librarys():
    counter, rng = PrefixCounter(vocabulary("word_bpe_49k.json")), random.Random(7)
    words = ["x" * 64, "Éclair42!!", "straße", "ÿ", "1", *("".join(rng.choices("aeinrstAÉéßø17.,-", k=rng.randint(1, 20))) for _ in range(2000))]
    counter.learn([" ".join(words), "other\nlines", "don't 漢字 <|endoftext|>"])
    assert counter.learned.keys() == {*words, "other", "lines"}
    for word in words:
        assert counter.learned[word] == counter.word_table(word)
        assert counter.table(word).tolist() == [counter.count_pieces(word[: i + 1]) for i in range(len(word))]


def test_pieces_are_the_librarys(docs, texts):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    library, coder, rng = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceCoder(path), random.Random(5)
    odd = ["".join(rng.choices("abeint  .,<0x>▁漢é\n", k=rng.randint(1, 50))) for _ in range(500)]
    for text in [*odd, *(t or "" for _, t, _ in texts)]:
        ids = library.encode(text)
        assert coder.encode(text) == ids and coder.decode(ids) == library.decode(ids)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    encoded = [(k, library.encode(t or "")) for k, t, _ in texts]
    want = Counter((k, len(i), digest(",".join(map(str, i))), digest(library.decode(i))) for k, i in encoded)
    assert Counter(map(tuple, pieces.piece_digests(docs, path).collect())) == want
    back = pieces.decode_pieces(pieces.encode_pieces(docs, path), path).select("text", "decoded").collect()
    assert all((r.text or "") == r.decoded for r in back)


def test_packing_is_gapless_and_as_tight_as_best_fit_decreasing(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), 64).collect()
    want = Counter()
    for key, text, _ in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 64):
            want[key, k // 64, k, len(ids[k : k + 64]), zlib.crc32(np.array(ids[k : k + 64], "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [at for at, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 64
    free: list[int] = []
    for size in sorted((r.length for r in rows), reverse=True):
        best = min((f for f in free if f >= size), default=None)
        if best is not None:
            free.remove(best)
        free.append((64 if best is None else best) - size)
    assert len(places) == len(free)


def test_archives_give_back_every_page(spark):
    import base64

    rows = [(1, "http://a", "<p>é</p>\r\n\r\n"), (2, None, "<p>é</p>\r\n\r\n"), (3, "u\r\nX: y", None), (4, "u", ""), (5, "u", "z" * 100_000), (None, "u", "w"), (5, "u", "z" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(pages).collect()}
    sha = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    first = {1: None, 2: 1, 3: None, 4: 3, 5: None, None: None}
    assert found == {(k, len((t or "").encode()), sha(t or ""), "revisit" if first[k] else "response", first[k]) for k, _, t in rows}
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_every_archive_is_normalised_by_a_task_of_its_own(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"http://example.com/{k}", f"<p>{k}") for k in range(40)], "page_id long, url string, html string")
    warc.write_archives(warc.with_first_copies(pages).repartition(7), str(tmp_path / "raw"))
    names = warc.archive_names(spark, str(tmp_path / "raw"))
    assert names.count() == names.select(F.spark_partition_id()).distinct().count() == 7
    index = warc.normalise_archives(spark, str(tmp_path / "raw"), str(tmp_path / "whole"))
    assert {r.page_id for r in warc.read_records(index, str(tmp_path / "whole")).collect()} == set(range(40))


def test_near_copies_are_those_of_brute_force(docs, texts):
    rows = simhash.near_copies(docs).collect()
    prints = np.array([simhash.fingerprint(t, 4) for _, t, _ in texts], np.int64).view(np.uint64)
    groups = smallest_of(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if np.bitwise_count(prints[i] ^ prints[j]) <= 4])
    least = {g: min((texts[i][0] for i in range(len(texts)) if groups[i] == g and texts[i][0] is not None), default=None) for g in groups}
    assert Counter(map(tuple, rows)) == Counter((k, f"{int(p):016x}", least[g]) for (k, _, _), p, g in zip(texts, prints, groups))
    left = simhash.without_near_copies(docs)
    assert left.columns == docs.columns and left.count() == len(set(groups))


def test_exact_copies_with_any_filter_size(docs, texts):
    groups = defaultdict(list)
    for key, text, _ in texts:
        groups[hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()].append(key)
    largest = {d: max((k for k in own if k is not None), default=None) for d, own in groups.items()}
    want = Counter((k, largest[d], len(own), d) for d, own in groups.items() for k in own)
    for bits in (64, None):
        rows = exact_copies.exact_copies(docs, bits=bits).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
        assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(groups.keys())
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_near_vectors_find_all_links(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((60, 16))
    vectors = [(i, (centres[i % 60] + rng.standard_normal(16) * 0.08 * (i % 4)).tolist(), i % 2) for i in range(600)]
    odd = [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, [None] * 16, 1), (604, [1.0], 1), (605, vectors[0][1], None), vectors[0], (None, vectors[1][1], 1)]
    rows = vectors + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = embeddings.near_vectors(table, leaf_rows=50, block_rows=20).collect()
    units, good = embeddings.unit_vectors([r[1] for r in rows], 16)
    tags = np.array([-1 if r[2] is None else r[2] for r in rows])
    near = (units @ units.T >= 0.93) & (tags[:, None] == tags) & good & good[:, None] & (tags >= 0)
    links = Counter((r[0], int(n)) for r, n in zip(rows, np.maximum(near.sum(1) - near.diagonal(), 0)))
    assert sum((links - Counter((r.vec_id, r.n_links) for r in found)).values()) <= 0.02 * len(rows)
    assert len(found) == len(rows)


def test_shards_are_exact_and_rows_whole(docs):
    for blocks in (3, sharding.BLOCK_ROWS):
        rows = sharding.shuffled_shards(docs.select("doc_id", "text", "slot"), 5, block_rows=blocks).collect()
        own = defaultdict(list)
        for r in rows:
            own[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in own.values()) and max(map(len, own.values())) - min(map(len, own.values())) <= 1
        assert Counter((r.doc_id, r.text) for r in rows) == Counter(map(tuple, docs.select("doc_id", "text").collect()))
    draws = [sharding.hypergeometric(np.random.default_rng(i), 3 * 10**9, 10**9, 10**6) for i in range(200)]
    assert abs(np.mean(draws) - 750_000) < 150 and 300 < np.std(draws) < 560


def test_model_is_a_distribution_and_rejects_junk(spark, docs, labels):
    bodies = [(r.text or "").encode() for r in docs.where("doc_id between 14 and 33").collect()]
    grams, seen = np.unique(fluency.grams_of(bodies)[0], return_counts=True)
    model, after = fluency.Model(grams, seen), np.arange(256)
    contexts = [*np.unique(grams >> 8).tolist(), *(int.from_bytes(c, "big") for c in (b"zzar", b"zzzz"))]
    assert np.allclose([np.exp(model.log_chances((c << 8) | after)).sum() for c in contexts], 1)
    junk = spark.createDataFrame([(900, "QX#7||ZK%%9 " * 40, "en", *range(len(EXTRA)))], SCHEMA)
    rows = fluency.quality_scores(docs.unionByName(junk), labels).collect()
    assert len(rows) == docs.count() + 1
    assert [r.kept for r in rows if r.doc_id == 900] == [False] and all(r.kept for r in rows if r.doc_id in range(14, 34))
    left = fluency.fluent_documents(docs.unionByName(junk), labels)
    assert left.columns == docs.columns and left.count() == sum(r.kept for r in rows)
    assert fluency.fluent_documents(docs, labels.limit(0)).count() == docs.count()


def direct_log_perplexity(text: bytes, trusted: list[bytes]) -> float:
    """Interpolated modified Kneser-Ney over five bytes, one chance at a time."""
    lead = fluency.ORDER - 1
    runs = lambda t: [(b"\n" * lead + t + b"\n")[i : i + lead + 1] for i in range(len(t) + 1)]
    counts = {5: Counter(r for t in trusted for r in runs(t))}
    for size in (4, 3, 2, 1):
        counts[size] = Counter(r[1:] for r in counts[size + 1])

    def discount(run, n):
        alike = lambda r: len(run) < 3 or r[-3:-1] == run[-3:-1]
        n1, n2, n3, n4 = (sum(c == k and alike(r) for r, c in counts[len(run)].items()) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        low, high = {1: (n1, n2), 2: (n2, n3)}.get(n, (n3, n4))
        n = min(n, 3)
        return min(max(n - (n + 1) * y * high / max(low, 1), 0.1), n)

    @functools.cache
    def chance(run):
        if not run:
            return 1 / 256
        after = {r: n for r, n in counts[len(run)].items() if r[:-1] == run[:-1]}
        if not after:
            return chance(run[1:])
        taken = {r: discount(r, n) for r, n in after.items()}
        return (after.get(run, 0) - taken.get(run, 0) + sum(taken.values()) * chance(run[1:])) / sum(after.values())

    return -sum(math.log(chance(r)) for r in runs(text)) / (len(text) + 1)


def test_perplexity_equals_a_direct_computation(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abé \n", k=rng.randrange(40))) for _ in range(24)] + ["", "xyz", "abab" * 9]
    docs = spark.createDataFrame([(i, t, i < 20) for i, t in enumerate(texts)], "doc_id long, text string, trusted boolean").repartition(3)
    folds = {r.doc_id: r.fold for r in docs.selectExpr("doc_id", f"pmod(xxhash64(text), {fluency.FOLDS}) AS fold").collect()}
    found = {r.doc_id: r.log_perplexity for r in fluency.perplexities(docs).collect()}
    expected = {i: direct_log_perplexity(t.encode(), [o.encode() for j, o in enumerate(texts[:20]) if folds[j] != folds[i]]) for i, t in enumerate(texts)}
    assert found == pytest.approx(expected)


def test_model_tells_accented_letters_apart(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["été", "où", "forêt", "élan", "pré"], k=60)) for _ in range(60)]
    rows = [(i, t, "fr") for i, t in enumerate([*texts, texts[0].translate(str.maketrans("éùê", "øßж"))])]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in fluency.quality_scores(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert found[60].log_perplexity > 2 * found[0].log_perplexity and found[0].kept and not found[60].kept


def test_junk_goes_and_clean_text_stays_beyond_the_known_labels(spark):
    docs, labels = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    known = labels.where("doc_id % 3 > 0")
    scores = fluency.quality_scores(docs, known).join(labels.where("doc_id % 3 = 0"), "doc_id")
    kept = {q: [r.kept for r in scores.where(f"quality = {q}").collect()] for q in (0, 1)}
    assert np.mean(kept[0]) <= 0.05 and np.mean(kept[1]) >= 0.95


def test_limits_of_a_language_change_smoothly_with_its_documents(spark):
    found = []
    for n in (1, 199, 200, 20_000):
        rows = [("en", 1.0, 0.5, True)] * 20_000 + [("fr", 2.0, 0.25, True)] * n + [(None, 1.0, 0.5, False)]
        scores = spark.createDataFrame(rows, "lang string, log_perplexity double, novelty double, trusted boolean")
        limits = {r["of lang"]: r for r in fluency.thresholds(scores).collect()}
        assert limits["en"].threshold <= limits["fr"].threshold and limits[None].threshold in (1.0, 2.0)
        found.append((limits["fr"].threshold, limits["fr"].least_novelty))
    assert abs(found[1][0] - found[2][0]) < 0.01 and abs(found[1][1] - found[2][1]) < 0.01


@pytest.fixture
def split_anew(spark, monkeypatch):
    """Splits files otherwise after every stored table and every call, as when workers come or go."""
    sizes, setting = itertools.cycle(["1k", "128m", "3k"]), "spark.sql.files.maxPartitionBytes"
    before, store = spark.conf.get(setting), repeats.staged
    change = lambda: spark.conf.set(setting, next(sizes))

    def staged(*args):
        out = store(*args)
        change()
        return out

    for module in (repeats, embeddings, sharding):
        monkeypatch.setattr(module, "staged", staged)
    yield change
    spark.conf.set(setting, before)


def test_passages_are_cut_from_their_own_texts_however_files_are_split(spark, split_anew, tmp_path):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=12))
    shared = " ".join(word() for _ in range(50))
    rows = [(i, " ".join(word() for _ in range(40)) + (shared if i % 7 == 0 else "")) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(str(tmp_path / "docs"))
    found = repeats.removal_report(spark.read.parquet(str(tmp_path / "docs")))
    split_anew()
    removed = {r.doc_id: r.n_removed for r in found.collect()}  # letters before the passage may be equal too
    assert all(n >= len(shared) if i % 7 == 0 else n == 0 for i, n in removed.items()) and len(removed) == 300


def test_vectors_and_shards_stay_whole_however_files_are_split(spark, split_anew):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((300, 16))
    rows = [(i, (centres[i % 300] * (1 + i // 300)).tolist(), 1) for i in range(600)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    found = embeddings.near_vectors(table)
    split_anew()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {i: (1, i % 300) for i in range(600)}
    dealt = sharding.shuffled_shards(table, 7)
    split_anew()
    rows = dealt.collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [85, 85, 86, 86, 86, 86, 86] and len({r.vec_id for r in rows}) == 600


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 30], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {i: 0 if i <= 30 else 31 for i in range(61)}


def test_empty_tables_give_empty_results(docs, labels):
    none = docs.limit(0)
    words, signs = vocabulary("word_bpe_49k.json"), vocabulary("piece_bpe_32k.model")
    results = [
        repeats.removal_report(none), repeats.without_repeats(none), prefix_token_counts(none, words), pieces.piece_digests(none, signs),
        packing.pack_documents(none, words), simhash.near_copies(none), simhash.without_near_copies(none), exact_copies.exact_copies(none),
        exact_copies.without_copies(none), sharding.shuffled_shards(none), fluency.quality_scores(none, labels), fluency.fluent_documents(none, labels),
        embeddings.near_vectors(none.selectExpr("doc_id vec_id", "array(1d) embedding", "1 label")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
