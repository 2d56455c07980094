"""The trie of conversation beginnings against one built in memory, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from fleetgrowth.llm.prefix_trie import list_ranks, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, h1 string"
NOTHING = hashlib.sha256(b"").hexdigest()


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    digest = lambda node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
    row = lambda n: (members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n], digest(n))
    return sorted(map(row, members), key=str)


def rows_of(conversations):
    return [(c, k, *turn, "x") for c, turns in conversations.items() for k, turn in enumerate(turns)]


def test_equals_a_trie_built_in_memory(spark):
    rng = random.Random(2)
    said = [("user", "good morning to you"), ("user", "a b"), ("assistant", "a b"), ("assistant", ""), ("", "one")]
    conversations = {c: rng.choices(said, k=rng.choice([1, 2, 3, 9])) for c in range(-5, 3000, 7)}
    conversations |= {c: [said[0]] * 2 for c in range(5000, 8000)}  # a large group of copies over several buckets
    conversations[9000] = [rng.choice(said) for _ in range(2500)]  # one long conversation over several partitions
    table = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(5)
    want = expected(conversations)
    for few in (1 << 16, 2000):
        assert sorted(map(tuple, prefix_trie(table, few=few).collect()), key=str) == want


def test_nulls_and_repeated_rows(spark):
    rows = [
        (1, None, "user", "first", "x"), (1, 0, None, "then", "x"), (1, 0, None, "then", "x"),
        (2, 5, "user", "first", "x"), (2, 6, "", "then", "x"),
        (3, None, None, None, "x"), (None, 1, "user", "first", "x"), (4, 1, None, None, "x"),
    ]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    first, then = ("user", "first"), ("", "then")
    assert sorted(map(tuple, found.collect()), key=str) == expected({1: [first, then, then], 2: [first, then], 3: [], 4: [("", "")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_list_ranks_add_up_to_the_end(spark):
    order = list(range(0, 3000, 3))
    random.Random(3).shuffle(order)
    arcs = [(a, b, a % 5) for a, b in zip(order, [*order[1:], None])]
    want, total = {}, 0
    for arc, _, value in reversed(arcs):
        total += value
        want[arc] = total
    found = list_ranks(spark.createDataFrame(arcs, "arc long, next long, value long"), ["value"], few=100)
    assert {r.arc: r.value for r in found.collect()} == want
