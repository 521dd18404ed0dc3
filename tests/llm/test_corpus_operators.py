"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickbars.llm import jobs, line_duplicates, mixing, near_duplicates, packing, pages, quality, repeated_text, sharding, topk, toxicity
from tickbars.llm.storage import RunFolder
from tickbars.operators.components import connected_components

SCHEMA = "doc_id long, text string, source string, quality string, mix int"
WORDS = "time people water light house small river green paper music stone round early quiet plant".split()


def _text(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    long = _text(1, 200)
    changed = long.replace(long.split(" ")[90], "other", 1)
    texts = [long, long, changed, _text(2, 30) + "\n" + _text(3, 20), _text(4, 12) + "\n" + _text(3, 20), None, "", " \n\t", "a", "a" * 3000, _text(5, 20_000)]
    made = [(n, text, None if n % 4 == 0 else f"s{n % 3}", "x", 1) for n, text in enumerate(texts)]
    return made + [made[0], (None, "no id " * 3, "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def store(spark):
    return RunFolder(spark, "test").store


def test_every_operator_takes_an_empty_table(spark, store):
    none = spark.createDataFrame([], SCHEMA)
    assert quality.with_quality(none).count() == 0
    assert mixing.with_copies(none, store).count() == 0
    assert sharding.with_shards(none, 5).count() == 0
    assert line_duplicates.with_repeated_lines(none, store).count() == 0
    assert near_duplicates.near_duplicate_groups(none, store).count() == 0
    assert repeated_text.summarize_removal(none, store).count() == 0
    assert toxicity.with_toxicity(none, toxicity.train(none.selectExpr("doc_id id", "text", "1 label"))).count() == 0


def test_quality_keeps_all_columns_and_rows(docs, rows):
    judged = quality.with_quality(docs, "verdict")
    assert judged.columns == [*docs.columns, "verdict"] and judged.count() == len(rows)
    assert quality.keep_good_documents(docs).columns == docs.columns
    repeated = pa.array(["b c d e f g b c d e f", "x\nx\n\n\ny"])
    assert [r["n_repeat_words"] for r in quality.measure_texts(repeated).to_pylist()] == [10, 0]
    assert [r["n_dup_lines"] for r in quality.measure_texts(repeated).to_pylist()] == [0, 1]


def test_mix_reaches_its_targets(spark, store):
    rows = [(n, "w " * (n % 50 + 1), None if n % 5 == 0 else "abc"[n % 3]) for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.with_copies(docs, store).select("source", "mix.*").toPandas()
    assert mixed["copies"].max() <= 2
    sums = mixed.assign(taken=mixed["size"] * mixed["copies"]).groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum"})
    assert abs(sums["target"].sum() - 1.5 * sums["size"].sum()) < 1e-6 * sums["size"].sum()
    assert ((sums["taken"] - sums["target"]).abs() <= 50).all()
    liked = mixing.with_copies(docs, store, preference=F.when(F.col("doc_id") < 1500, 3).otherwise(1)).select("doc_id", "mix.copies").toPandas()
    assert liked[liked.doc_id < 1500]["copies"].mean() > 2 * liked[liked.doc_id >= 1500]["copies"].mean()


def test_shards_move_only_into_the_new_one(docs, rows):
    keys = np.arange(20_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    before, after = sharding.jump_hash(keys, 40), sharding.jump_hash(keys, 41)
    assert set(after[before != after]) == {40} and 300 < (before != after).sum() < 700
    assert np.bincount(before).min() > 350
    placed = sharding.with_shards(docs, 3).select("place.*").collect()
    slots = collections.defaultdict(list)
    for row in placed:
        slots[row["shard"]].append(row["slot"])
    assert len(placed) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing_places_every_piece_once():
    lengths = np.random.default_rng(1).integers(1, 101, 3000)
    packed = packing.best_two_fit(lengths, 100)
    assert sorted(row for rows in packed for row in rows) == list(range(3000))
    assert all(lengths[rows].sum() <= 100 for rows in packed)
    assert len(packed) <= 1.01 * -(-lengths.sum() // 100) + 20
    # 60 + 30 leaves 10; 20 + 20 fill the place of 30
    assert sorted(len(rows) for rows in packing.best_two_fit(np.array([60, 30, 20, 20]), 100)) == [1, 3]


def test_repeated_lines(spark, store):
    line = "one two three four five six seven eight nine"
    near = line.replace("five", "5")
    rows = [(2, line + "\nshort"), (1, "\n".join([line, line, "short", "short"])), (3, near + "\n" + line.replace("two", "2").replace("six", "6")), (4, None)]
    found = line_duplicates.with_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), store)
    assert {r["doc_id"]: sorted(r["repeated"]) for r in found.collect()} == {1: [1, 3], 2: [0, 1], 3: [0], 4: []}


def test_short_lines_of_a_copy_go_too(spark, store):
    text = "A heading\n\n---\nOne line that is somewhat longer than the others.\nYes."
    docs = spark.createDataFrame([(1, text), (2, text), (3, "Yes.\n---\nNo."), (4, "---\n")], "doc_id long, text string")
    left = line_duplicates.drop_repeated_lines(docs, store).collect()
    assert {r["doc_id"]: r["text"] for r in left} == {1: text, 3: "---\nNo.", 4: "---\n"}


def test_near_copies_of_lines_of_five_words_and_without_spaces(spark, store):
    chinese = "春天的早晨我们沿着河边慢慢走到旧桥那里看日出"
    rows = [(1, "Subscribe to our newsletter today"), (2, "Subscribe to our newsletter now"), (3, "Frequently asked questions here"), (4, "Frequently asked questions below")]
    rows += [(5, chinese), (6, chinese.replace("旧", "新")), (7, chinese.replace("旧", "新").replace("早", "傍").replace("河", "湖"))]
    found = line_duplicates.with_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), store)
    assert {r["doc_id"] for r in found.collect() if r["repeated"]} == {2, 6}


def test_near_duplicates(docs, rows, store):
    found = {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicate_groups(docs, store).collect()}
    groups = {doc_id: component for doc_id, _, component, _ in found}
    assert groups[0] == groups[1] == groups[2] == 0
    assert all(groups[n] == n for n in range(3, 11))
    assert {n for n, size, _, _ in found if size == 0} == {5, 6, 7}


def test_copies_from_80_percent_on_are_dropped(spark, store):
    words = [f"w{n}" for n in range(200)]
    # 196 shingles each; 4 changed words leave 176 in common: 176 / 216 = 81 %
    changed = [f"new{n}" if n in (30, 70, 110, 150) else word for n, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r["doc_id"] for r in near_duplicates.drop_near_duplicates(docs, store).collect()] == [1]
    assert near_duplicates.near_duplicate_groups(docs, store, 85).filter("kept").count() == 2
    assert [near_duplicates.band_count(percent) for percent in (80, 85)] == [13, 10]


def test_components(spark, store):
    chain = spark.createDataFrame([(n, n + 1) for n in range(10, 60)] + [(3, 2), (2, 2)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(chain, store).collect()}
    assert roots == {n: 10 for n in range(10, 61)} | {3: 2, 2: 2}


def test_repeated_text_to_the_byte(docs, rows, store):
    texts = [(text or "").encode() for _, text, *_ in rows]
    seen = collections.Counter(t[k : k + 400] for t in texts for k in range(len(t) - 399))
    expected = collections.Counter()
    for (doc_id, *_), text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        expected[(doc_id, len(text), int(gone.sum()), hashlib.sha256(kept).hexdigest())] += 1
    got = repeated_text.summarize_removal(docs, store).collect()
    assert collections.Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in got) == expected


def test_large_groups_are_compared_by_spark(docs, store, monkeypatch):
    expected = sorted(map(repr, repeated_text.summarize_removal(docs, store).collect()))
    monkeypatch.setattr(repeated_text, "GROUP_CONTEXTS", 0)
    assert sorted(map(repr, repeated_text.summarize_removal(docs, store).collect())) == expected


def test_toxicity_finds_unseen_texts(spark):
    texts = [(n, _text(n, 40) + (" vile" if n % 4 == 0 else ""), int(n % 4 == 0)) for n in range(800)]
    known = spark.createDataFrame(texts[:600], "id long, text string, label int")
    fitted = toxicity.train(known)
    new = spark.createDataFrame([(n, text) for n, text, _ in texts[600:]] + [(999, None)], "doc_id long, text string")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.with_toxicity(new, fitted).collect()}
    assert all((scores[n] >= 0.7) == bool(label) for n, _, label in texts[600:]) and scores[999] < 0.7


def test_exact_top_k(spark, store):
    random_numbers = np.random.default_rng(2).integers(-50, 50, (700, 8)).astype(float)
    vectors = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(random_numbers)], "id long, vector array<double>").repartition(4)
    found = topk.exact_top_k(vectors, vectors.filter("id % 50 = 0"), 5, store).collect()
    for query in range(0, 700, 50):
        scores = (random_numbers @ random_numbers[query]).astype(int)
        best = [n for n in np.lexsort((np.arange(700), -scores)) if n != query][:5]
        assert [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == [(n, scores[n]) for n in best]


def test_main_text_of_pages():
    body = "This is running text of some length that tells a story. " * 3
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href='/'>Home</a></nav><header>Site</header>"
        f"<div class='cookie-notice'>We use cookies {body}</div><div id=content><h1>Head &amp; line</h1><p>{body}<p>A <b>sh</b>ort end.</div>"
        f"<aside>{body}</aside><section class='comments'><p>{body}</section><footer>Imprint {body}</footer></body></html>"
    )
    assert pages.main_text(page) == f"Head & line {body.strip()} A short end."
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<p></p>") == ""
    assert pages.main_text("<article>Just this") == "Just this"


def test_whole_article_stays():
    body = "This is running text of some length that tells a story. " * 3
    kept = f"{body.strip()} The end."
    menu = "<nav><a href='/'>Home</a></nav>"
    assert pages.main_text(f"<body>{menu}<div class='content has-sidebar'><p>{body}</p><p>The end.</p></div></body>") == kept
    assert pages.main_text(f"<article class='ad-free'><p>{body}</p><aside>Read more {body}</aside><p>The end.</p></article>") == kept
    assert pages.main_text(f"<main><h1>Head</h1><article><p>{body}</p><p>The end.</p></article></main>") == f"Head {kept}"
    for name in ("site-footer", "commentList", "ad-300x250", "cookie_notice main", "post-comments"):
        assert pages.main_text(f"<article><p>{body}</p><p>The end.</p><div class='{name}'><p>{body}</p></div></article>") == kept


def test_columns_may_have_any_name(spark, store):
    names = ["_id", "_version", "_repeated", "repeats", "_shard", "part_of_shard", "rows", "mix_source", "same", "quality", "shard"]
    line = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(n, f"{line}\n{_text(n, 40)}", "s") for n in (1, 2, 3)], "doc_id long, text string, source string")
    docs = docs.select("*", *(F.lit(7).alias(name) for name in names))
    assert line_duplicates.drop_repeated_lines(docs, store).filter(F.col("text").startswith(line)).count() == 1
    assert near_duplicates.drop_near_duplicates(docs, store).columns == docs.columns
    assert mixing.mix_documents(docs, store).columns == docs.columns
    placed = sharding.with_shards(docs, 3)
    assert placed.columns == [*docs.columns, "place"] and placed.count() == 3


def test_one_document_of_each_group_stays(spark, store):
    one, other, third = (_text(n, 60) for n in (1, 2, 3))
    near = one.replace(one.split(" ")[30], "new", 1)
    rows = [(1, one, 1), (2, near, 2), (2, other, 3), (3, third, 4), (3, third, 4), (4, third, 5), (5, None, 6), (5, None, 6), (6, "", 7), (None, one, 8)]
    # an id whose two texts are near copies of each other
    rows += [(7, _text(4, 60), 9), (7, _text(4, 60) + " more", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    left = near_duplicates.drop_near_duplicates(docs, store)
    assert sorted(r["n"] for r in left.collect()) == [1, 3, 4, 6, 7, 8, 9]


def test_quality_counts_equal_a_plain_count():
    chosen = random.Random(8)
    texts = ["".join(chosen.choice(["a ", "b ", "é# ", "c\n", "\n", "\u00a0", "d\t"]) for _ in range(chosen.randrange(60))) for _ in range(200)]
    for text, found in zip(texts, quality.measure_texts(pa.array(texts)).to_pylist()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        again = {k + i for k, window in enumerate(windows) if windows.count(window) > 1 for i in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert tuple(found[c] for c in quality.COUNTS) == counts


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_packed_pieces_hold_the_tokens_of_their_documents(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    expected = collections.Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            own = np.array(ids[start : start + 4096], "<u4")
            expected[(doc_id, piece, start, len(own), zlib.crc32(own.tobytes()))] += 1
    packed = packing.pack_documents(docs, jobs.tokenizer_path()).collect()
    assert collections.Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed) == expected
    sequences = collections.defaultdict(list)
    for row in packed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
