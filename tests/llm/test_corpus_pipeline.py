"""The stages from documents to packed sequences, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

COMMON = "the of and to a in is that it was for on with as by this are be at from".split()


def _story(seed: int, lines: int) -> str:
    """Lines with about as many common words as English text has."""
    chosen = random.Random(seed)
    words = [[chosen.choice(COMMON) if chosen.random() < 0.4 else f"{chosen.choice('bcdfgm')}{chosen.choice('aeiou')}ndal{chr(97 + chosen.randrange(26))}{chr(97 + chosen.randrange(26))}" for _ in range(14)] for _ in range(lines)]
    return "\n".join(" ".join(line).capitalize() + "." for line in words)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_stages_keep_one_of_each_text(spark, scratch):
    footer = "Subscribe to the newsletter of this site for more of the same"
    rows = [(n, f"{_story(n, 8)}\n{footer}", "ab"[n % 2]) for n in range(40)]
    changed = _story(3, 8).split("\n")
    copies = [(100, rows[5][1], "a"), (101, "\n".join(line.replace(" the ", " one ").replace(" of ", " two ") for line in changed), "b")]
    bad = [(200, "$$$ ### " * 50, "a"), (201, "too short", "b"), (202, None, "a")]
    docs = spark.createDataFrame(rows + copies + bad, "doc_id long, text string, source string")

    kept = corpus_pipeline.keep_good_documents(spark, docs, scratch)
    assert {r["doc_id"] for r in kept.collect()} == {*range(40), 100, 101}
    lines = corpus_pipeline.drop_repeated_lines(spark, kept, scratch)
    texts = {r["doc_id"]: r["text"] for r in lines.collect()}
    assert set(texts) == {*range(40), 101} and [n for n, text in texts.items() if footer in text] == [0]
    assert texts[7] == _story(7, 8)

    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} <= set(texts) and len({r["doc_id"] for r in packed}) >= 35
