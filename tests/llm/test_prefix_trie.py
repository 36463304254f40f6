"""The trie against a plain one built from dictionaries, on rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """{(smallest member, depth): figures} from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0) + sum(saved[p] for p in below)
    out = {}
    for path, ids in members.items():
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(path))))
        parent = min(members[path[:-1]]) if path else None
        out[min(ids), len(path)] = (parent, len(ids), len(children[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest())
    return out


def result(frame):
    rows = frame.collect()
    found = {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_chars"], r["ends_sha256"]) for r in rows}
    assert len(found) == len(rows)
    return found


def check(spark, conversations):
    rows = [(c, k, *turn, "clash") for c, turns in conversations.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert result(trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids)) == plain_trie(conversations)


def made_up(n, seed, words=3, most=6):
    r = random.Random(seed)
    return {c: [("user" if k % 2 else "", "é" * r.randrange(words)) for k in range(r.randrange(most))] for c in r.sample(range(-9, 5 * n), n)}


@pytest.mark.parametrize("seed", range(2))
def test_equals_a_plain_trie(spark, seed):
    check(spark, made_up(400, seed))


def test_one_first_turn_many_copies_and_a_very_long_conversation(spark):
    long = [("user", f"t{k}") for k in range(700)]
    conversations = {c: [("user", "hello"), *([("assistant", str(c))] if c % 3 else [])] for c in range(600)}
    check(spark, {**conversations, 1000: long, 1001: long[:350], 1002: long[:350] + [("user", "x" * 100_000)]})


def test_few_conversations_and_none(spark):
    check(spark, {5: []})
    check(spark, {5: [], 3: [], 4: [("", "")]})
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_null_and_repeated_rows(spark):
    rows = [(1, None, None, None, ""), (1, 1, "user", "a", ""), (1, 1, "user", "a", ""), (None, 1, "user", "a", ""), (2, 0, "", "", ""), (2, 7, "user", "a", "")]
    plain = plain_trie({1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", ""), ("user", "a")]})
    assert result(trie.prefix_trie(spark.createDataFrame(rows, TURNS))) == plain


def test_minima_find_the_least_and_both_ends():
    r = np.random.default_rng(0)
    values = r.integers(0, 9, 77)
    table = trie.Minima(values)
    first = r.integers(0, 77, 300)
    last = np.minimum(76, first + r.integers(0, 77, 300))
    assert table.least(first, last).tolist() == [values[a : b + 1].min() for a, b in zip(first, last)]
    for a, d in zip(first.tolist(), r.integers(0, 10, 300).tolist()):
        run = lambda part: next((k for k, v in enumerate(part) if v < d), len(part))
        assert table.reach_right(np.array([a]), np.array([d])) == run(values[a:])
        assert table.reach_left(np.array([a]), np.array([d])) == run(values[a::-1])
