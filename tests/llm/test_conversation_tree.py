"""The conversation tree against one built from dictionaries, on chat turns made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest

from tickbars.llm import conversation_tree
from tickbars.llm.storage import RunFolder


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> collections.Counter:
    members, ends, children = (collections.defaultdict(list) for _ in range(3))
    for conv_id in sorted(conversations):
        turns = conversations[conv_id]
        for depth in range(len(turns) + 1):
            node = tuple(turns[:depth])
            if node not in members and depth:
                children[node[:-1]].append(node)
            members[node].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in children[node])
    return collections.Counter(
        (
            members[node][0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(members[node]),
            len(children[node]),
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node in members
    )


@pytest.fixture(scope="module")
def conversations():
    chosen = random.Random(3)
    made = {n: [("user", "hello"), ("bot", "hello, what can I do?")] for n in range(0, 60, 2)}
    for n in range(1, 200, 2):
        made[n] = [("user" if d % 2 else "bot", chosen.choice(["yes", "no", "tell me more", ""])) for d in range(chosen.randrange(9))]
    made[500] = [("user", "again and again")] * 300
    made[501] = made[500][:250] + [("user", "stop")]
    return made


@pytest.mark.parametrize("shard", [4, 90, 100_000])
def test_tree_equals_brute_force(spark, conversations, monkeypatch, shard):
    monkeypatch.setattr(conversation_tree, "SHARD_TURNS", shard)
    monkeypatch.setattr(conversation_tree, "PART_TURNS", 100)
    monkeypatch.setattr(conversation_tree, "PIECE_CHARACTERS", 20)
    rows = [(c, d, role or None, text or None, "x") for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    empty = spark.createDataFrame([(c,) for c, turns in conversations.items() if not turns], "conv_id long")
    found = conversation_tree.shared_beginnings(turns, RunFolder(spark, "test").store, empty)
    assert collections.Counter(map(tuple, found.collect())) == brute_force(conversations)


def test_odd_rows(spark):
    store = RunFolder(spark, "test").store
    schema = "conv_id long, turn long, role string, text string"
    # a repeated row is a repeated turn; a null turn comes first; rows without id are left out
    rows = [(7, 1, "user", "b"), (7, None, "user", "a"), (7, 1, "user", "b"), (None, 1, "user", "a")]
    found = conversation_tree.shared_beginnings(spark.createDataFrame(rows, schema), store)
    assert collections.Counter(map(tuple, found.collect())) == brute_force({7: [("user", "a"), ("user", "b"), ("user", "b")]})
    none = spark.createDataFrame([], schema)
    assert conversation_tree.shared_beginnings(none, store).count() == 0
    only = conversation_tree.shared_beginnings(none, store, spark.createDataFrame([(3,), (10,)], "conv_id long")).collect()
    assert collections.Counter(map(tuple, only)) == brute_force({3: [], 10: []})


def test_closing_parentheses():
    chosen = np.random.default_rng(5)
    for size in (1, 5, 40, 700):
        steps, depth = [1], 1
        while len(steps) < 2 * size or depth:
            up = depth == 0 or (len(steps) + depth < 2 * size and chosen.random() < 0.55)
            steps.append(1 if up else -1)
            depth += steps[-1]
        stack, expected = [], {}
        for place, step in enumerate(steps):
            if step == 1:
                stack.append(place)
            else:
                expected[stack.pop()] = place
        opens = np.flatnonzero(np.array(steps) == 1)
        assert conversation_tree.Parentheses(np.array(steps)).find_close(opens).tolist() == [expected[p] for p in opens]
