"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, fitted by FTRL-proximal.

FTRL-proximal gives each coordinate its own learning rate and, through its L1
term, leaves most weights at exactly 0. The few others are small enough to
send to every task, which then scores whole texts on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickbars.llm.words import MIX_A, MIX_B, hash_strings, scramble, split_words, text_slices

#: Features are hashed to so many bits.
FEATURE_BITS = 20
#: Mean number of labelled rows to learn from; more are thinned by a hash of their id.
TRAINING_ROWS = 12_000


@dataclass(frozen=True)
class Ftrl:
    """Settings of the fit: learning rate, its offset, the two penalties, the passes, and what a row of label 1 counts."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 12.0
    l2: float = 0.0
    passes: int = 3
    positive: float = 3.0


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of each word, pair of neighbours and pair with one word between."""
    words = split_words(texts)
    plain = pc.utf8_lower(pc.utf8_trim(words.vocabulary, """.,;:!?'"()#$%&*|<>-"""))
    unique = plain.dictionary_encode()
    one = hash_strings(unique.dictionary)[unique.indices.to_numpy()][words.codes]
    owners = words.owners
    keys, texts_of = [scramble(one)], [owners]
    for gap, salt in ((1, MIX_A), (2, MIX_B)):
        if len(one) > gap:
            together = owners[:-gap] == owners[gap:]
            keys.append(scramble(one[:-gap] * salt + one[gap:])[together])
            texts_of.append(owners[:-gap][together])
    features = np.concatenate(keys) >> np.uint64(64 - FEATURE_BITS)
    return np.concatenate(texts_of), features.astype(np.int32)


def _distinct(owners: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique((owners.astype(np.int64) << FEATURE_BITS) | features)
    return both >> FEATURE_BITS, (both & ((1 << FEATURE_BITS) - 1)).astype(np.int32)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, settings: Ftrl) -> np.ndarray:
    """Weights of all features and, last, the intercept. Each row lists the distinct features it has."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == size - 1, 0, settings.l1), 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    order = np.random.default_rng(5)
    for _ in range(settings.passes):
        for row in order.permutation(len(rows)):
            at = np.append(rows[row], size - 1)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[row]
            gradient *= settings.positive if labels[row] else 1
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / settings.alpha
            z[at] += gradient - step * w
            n[at] += gradient**2
    return weights(np.arange(size))


def train(texts: DataFrame, settings: Ftrl = Ftrl()) -> pd.DataFrame:
    """Fit on a bounded table (id, text, label 0 or 1); returns the weights that are not 0 (feature, weight).

    Features are made in parallel; the fit itself is one task. Rows are taken
    in the order of their ids, so that runs agree. Without rows there are no
    weights.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch["text"]):
                owners, found = _distinct(*text_features(part))
                ends = np.searchsorted(owners, np.arange(len(part) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found))
                n = len(part)
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, n), batch["label"].slice(at, n), lists], ["id", "label", "features"])
                at += n

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, rows = [], [], []
        for batch in batches:
            ids += batch["id"].to_pylist()
            labels += batch["label"].to_pylist()
            rows += [np.array(x) for x in batch["features"].to_numpy(zero_copy_only=False)]
        order = sorted(range(len(ids)), key=lambda k: (ids[k], labels[k], len(rows[k])))
        weights = fit_ftrl([rows[k] for k in order], np.array(labels, float)[order], settings) if rows else np.zeros(1)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(weights[used])], ["feature", "weight"])

    found = texts.select("id", "text", "label").mapInArrow(features, "id long, label int, features array<int>")
    return found.repartition(1).mapInArrow(fit, "feature int, weight double").toPandas()


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Chance that each text is toxic. `weights` has one for each feature, then the intercept."""
    owners, features = text_features(texts)
    used = weights[features] != 0
    owners, features = _distinct(owners[used], features[used])
    sums = np.bincount(owners, weights=weights[features], minlength=len(texts)) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def with_toxicity(docs: DataFrame, fitted: pd.DataFrame, into: str = "toxicity") -> DataFrame:
    """Add the score of each whole text, from 0 to 1; null and empty texts get that of no words.

    It replaces a column of that name. `fitted` is what train() returned.
    """
    places, values = fitted["feature"].to_numpy(np.int32), fitted["weight"].to_numpy(float)

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[places] = values
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(score_texts(part, weights) for part in text_slices(texts))]))

    return docs.withColumn(into, score.asNondeterministic()(F.col("text").cast("string")))


def training_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Labelled texts (id, text, label), thinned to about `rows`.

    `labels` has doc_id and label. The thinned labels are bounded, so they are
    sent to the documents and no text is shuffled. Rows without id, text or a
    label of 0 or 1 are left out; with several labels, the highest counts.
    """
    known = labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text is not null")
    return found.select(F.col("doc_id").cast("long").alias("id"), "text", "label")
