"""Groups of near duplicates against a comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from tickbars.llm import near_duplicates
from tickbars.llm.storage import RunFolder


def brute_force(texts: dict[int, str | None], least_percent: int) -> dict[int, int]:
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {doc_id: doc_id for doc_id in texts}
    for one in sorted(texts):
        for other in sorted(texts):
            shared = len(sets[one] & sets[other])
            if one < other and shared and 100 * shared >= least_percent * len(sets[one] | sets[other]) and root[one] != root[other]:
                low, high = sorted((root[one], root[other]))
                root = {doc_id: low if r == high else r for doc_id, r in root.items()}
    return root


@pytest.mark.parametrize("large_table", [100, 1])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, large_table):
    monkeypatch.setattr(near_duplicates, "LARGE_TABLE", large_table)
    monkeypatch.setattr(near_duplicates, "SAMPLED", 2)
    chosen = random.Random(6)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "two words", 3: "Two  Words"}
    for _ in range(12):  # groups of edited copies, whose edits add up
        words = [f"w{chosen.randrange(5000)}" for _ in range(chosen.randrange(40, 160))]
        for _ in range(chosen.randrange(1, 14)):
            texts[len(texts)] = " ".join(words)
            if chosen.random() < 0.7:
                words[chosen.randrange(len(words))] = f"new{len(texts)}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = near_duplicates.near_duplicate_groups(docs, RunFolder(spark, "test").store, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_force(texts, 85)
