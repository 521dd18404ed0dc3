"""Quality rules: text counts, and how far a text's make-up lies from that of known languages.

Two histograms of a text are compared with a reference for each language by
the Jensen-Shannon distance (0: the same, 1: nothing in common):

* the classes of its characters (lower case, upper case, digits, sentence
  punctuation, other symbols), and
* its most common words, with one more bin for all other words.

The text is judged by the language that it fits best, so a missing or wrong
language tag costs nothing. Short texts have ragged histograms, so each
comparison only counts from a least number of words on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tickbars.llm.storage import free_name
from tickbars.llm.words import scramble, split_words, text_slices

#: Share of each character class in running text: lower, upper, digit, punctuation, symbol.
CHARACTER_SHARES = {
    "en": (0.930, 0.030, 0.010, 0.028, 0.002),
    "de": (0.905, 0.055, 0.010, 0.028, 0.002),
    "fr": (0.925, 0.030, 0.010, 0.033, 0.002),
    "es": (0.930, 0.028, 0.010, 0.030, 0.002),
}
#: The classes after lower case, in the order of the shares above.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{Nd}", r"""[.,;:!?'"()\x{2019}\x{00BF}\x{00A1}-]""", r"[^\p{L}\p{M}\p{Nd}.,;:!?'\"()\x{2019}\x{00BF}\x{00A1}-]")
#: The most common words of each language, with their approximate share of all words in percent.
COMMON_WORDS = {
    "en": {"the": 6.0, "of": 3.2, "and": 2.9, "to": 2.6, "a": 2.2, "in": 2.1, "is": 1.1, "that": 1.1, "it": 1.0, "was": 0.9, "for": 0.9, "on": 0.7, "with": 0.7, "as": 0.7, "by": 0.6, "this": 0.5, "are": 0.5, "be": 0.6, "at": 0.5, "from": 0.5},
    "de": {"der": 3.4, "die": 3.3, "und": 2.9, "in": 1.9, "den": 1.3, "das": 1.2, "zu": 1.2, "von": 1.1, "mit": 1.0, "sich": 0.9, "des": 0.9, "ist": 0.9, "nicht": 0.9, "ein": 0.8, "eine": 0.8, "auf": 0.8, "dem": 0.7, "für": 0.7, "es": 0.7, "im": 0.7},
    "fr": {"de": 5.0, "la": 3.0, "le": 2.5, "et": 2.3, "les": 2.1, "des": 1.9, "en": 1.5, "un": 1.3, "du": 1.3, "une": 1.1, "est": 1.1, "à": 1.9, "que": 1.1, "qui": 0.9, "dans": 0.9, "pour": 0.8, "il": 0.9, "par": 0.7, "au": 0.7, "sur": 0.6},
    "es": {"de": 6.2, "la": 3.8, "que": 3.0, "el": 2.9, "en": 2.7, "y": 2.6, "a": 1.9, "los": 1.7, "del": 1.2, "se": 1.1, "las": 1.1, "un": 1.0, "por": 0.9, "con": 0.9, "no": 0.9, "una": 0.8, "es": 0.8, "su": 0.7, "para": 0.7, "al": 0.6},
}

#: Least words for the two comparisons, and the greatest distances that a kept text may have.
LEAST_WORDS_CHARACTERS = 50
LEAST_WORDS_COMMON = 60
MOST_CHARACTER_DISTANCE = 0.22
MOST_COMMON_DISTANCE = 0.37

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DISTANCES = ("character_distance", "common_word_distance")
MEASURES = StructType([StructField(c, LongType()) for c in COUNTS] + [StructField(c, DoubleType()) for c in DISTANCES])


def _sum_by_text(owners: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(owners, weights=values, minlength=n)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance of each row of counts in `p` to the shares `q`, by base-2 logarithms; 1 for an empty row."""
    total = p.sum(axis=1, keepdims=True)
    p = np.divide(p, total, out=np.zeros_like(p, dtype=float), where=total > 0)
    q = np.broadcast_to(np.asarray(q, float) / np.sum(q), p.shape)
    m = (p + q) / 2

    def divergence(a):
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(m > 0, m, 1)), 0).sum(axis=1)

    return np.where(total[:, 0] > 0, np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1)), 1.0)


def _repeated_words(codes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Words in windows that occur at least twice in their text."""
    if len(codes) < WINDOW:
        return np.zeros(n)
    starts = len(codes) - WINDOW + 1
    keys = scramble(owners[:starts].astype(np.uint64) + np.uint64(1))
    for k in range(WINDOW):
        keys = scramble(keys + codes[k : k + starts].astype(np.uint64))
    inside = np.flatnonzero(owners[:starts] == owners[WINDOW - 1 :])
    _, which, times = np.unique(keys[inside], return_inverse=True, return_counts=True)
    again = inside[times[which] > 1]
    edges = np.bincount(again, minlength=len(codes) + 1) - np.bincount(again + WINDOW, minlength=len(codes) + 1)
    return _sum_by_text(owners, np.cumsum(edges)[:-1] > 0, n)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """All measures of each text, in the order of MEASURES."""
    n = len(texts)
    words = split_words(texts)
    owners, codes, vocabulary = words.owners, words.codes, words.vocabulary

    def total(per_word) -> np.ndarray:
        return _sum_by_text(owners, np.asarray(per_word, float)[codes], n)

    chars = total(pc.utf8_length(vocabulary))
    classes = [total(pc.count_substring_regex(vocabulary, pattern)) for pattern in CHARACTER_CLASSES]
    histogram = np.column_stack([np.maximum(chars - sum(classes), 0), *classes])
    character = np.min([jensen_shannon(histogram, q) for q in CHARACTER_SHARES.values()], axis=0)

    plain = pc.utf8_lower(pc.utf8_trim(vocabulary, """.,;:!?'"()"""))
    common = np.ones(n)
    for shares in COMMON_WORDS.values():
        found = pc.fill_null(pc.index_in(plain, pa.array(list(shares), plain.type)), len(shares)).to_numpy(zero_copy_only=False)
        width = len(shares) + 1
        counts = np.bincount(owners * width + found[codes], minlength=n * width).reshape(n, width).astype(float)
        common = np.minimum(common, jensen_shannon(counts, [*shares.values(), 100 - sum(shares.values())]))

    whole = [
        words.counts,
        chars,
        pc.fill_null(pc.count_substring_regex(texts, SYMBOLS), 0).to_numpy(zero_copy_only=False),
        [_repeated_lines(t) for t in texts.to_pylist()],
        _repeated_words(codes, owners, n),
    ]
    values = [pa.array(np.asarray(v, np.int64)) for v in whole] + [pa.array(character), pa.array(common)]
    return pa.StructArray.from_arrays(values, names=[*COUNTS, *DISTANCES])


@F.arrow_udf(MEASURES)
def _measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = [measure_texts(part) for part in text_slices(texts)] or [measure_texts(texts)]
        yield pa.concat_arrays(parts)


def judge(measures: Column) -> tuple[Column, Column]:
    """(base_failed, kept) of a text by its measures."""
    n_words = measures["n_words"]
    base_failed = (n_words < 10) | (100 * measures["n_repeat_words"] > 20 * n_words)
    strange = ((n_words >= LEAST_WORDS_CHARACTERS) & (measures["character_distance"] > MOST_CHARACTER_DISTANCE)) | (
        (n_words >= LEAST_WORDS_COMMON) & (measures["common_word_distance"] > MOST_COMMON_DISTANCE)
    )
    return base_failed, ~base_failed & ~strange


def with_quality(docs: DataFrame, into: str = "quality") -> DataFrame:
    """Add one struct column with all measures, `base_failed` and `kept`; it replaces a column of that name.

    A null text counts as empty: it has no words and fails. Every row is
    judged by itself, so repeated rows get equal verdicts, and an empty table
    stays empty.
    """
    measured = docs.withColumn(into, _measures.asNondeterministic()(F.col("text").cast("string")))
    base_failed, kept = judge(F.col(into))
    return measured.withColumn(into, F.col(into).withField("base_failed", base_failed).withField("kept", kept))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged."""
    name = free_name(docs, "quality")
    return with_quality(docs, name).filter(F.col(name)["kept"]).drop(name)
