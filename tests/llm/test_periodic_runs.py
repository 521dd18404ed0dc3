"""Periodic runs against a search for every period, on texts made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa

from tickbars.llm import periodic_runs


def brute_force(words: list[str], least_words: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least_words, least_repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in gone)


def random_texts(n: int) -> list[str]:
    chosen, texts = random.Random(4), []
    for number in range(n):
        words = [chosen.choice("abc"[: 2 + number % 2]) for _ in range(chosen.randrange(70))]
        if number % 3 and words:
            at, period = chosen.randrange(len(words)), chosen.randrange(1, 7)
            words = [word if i < at else words[min(len(words) - 1, at + (i - at) % period)] for i, word in enumerate(words)]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_brute_force():
    texts = random_texts(1500) + ["", None, " \n", "x " * 5000, "a b c " * 2000 + "end"]
    for text, found in zip(texts, periodic_runs.collapse_texts(pa.array(texts)).to_pylist()):
        words = (text or "").split()
        runs = brute_force(words)
        assert [tuple(run.values()) for run in found["runs"]] == runs
        assert (found["n_words"], found["collapsed"]) == (len(words), collapsed(words, runs))


def test_other_bounds_equal_brute_force():
    texts = random_texts(300)
    for least_words, least_repeats in ((3, 2), (10, 3)):
        found = periodic_runs.collapse_texts(pa.array(texts), least_words, least_repeats).to_pylist()
        assert [[tuple(run.values()) for run in row["runs"]] for row in found] == [brute_force(t.split(), least_words, least_repeats) for t in texts]


def test_every_row_gets_a_summary(spark):
    rows = [(1, "go on " * 4 + "then", "x"), (1, "go on " * 4 + "then", "x"), (None, None, None), (3, "", "y"), (4, "no no no no no no a b a b a b a b", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic string")
    found = sorted(map(tuple, periodic_runs.summarize_runs(docs).drop("runs_sha256", "collapsed_sha256").collect()), key=repr)
    assert found == [(1, 1, 0, 8, 2, 4000)] * 2 + [(3, 0, None, None, None, None), (4, 2, 0, 6, 1, 6000), (None, 0, None, None, None, None)]
    assert periodic_runs.with_runs(docs).columns == docs.columns
    assert periodic_runs.summarize_runs(docs.limit(0)).count() == 0
