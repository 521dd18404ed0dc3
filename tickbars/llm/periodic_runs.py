"""Find stretches of text that repeat themselves, and collapse them to their first period.

A run is a stretch of words with a period: words that lie one period apart are
equal. All maximal runs of a text are found from its suffixes. Suffixes are
sorted by doubling, neighbours get the length of their common prefix (LCP),
and classes of suffixes are united from the longest common prefix down, as
Kruskal's algorithm does with edges. Each class keeps its positions in order.
When a union makes two positions neighbours that lie no further apart than
their common prefix reaches, the text between them repeats at once: a run.

Only words that start a phrase which occurs again in their text take part, so
ordinary text costs little more than the search for such phrases.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tickbars.llm.words import Words, split_words, text_slices

#: Least words of a run, and least times that it holds its period.
LEAST_WORDS = 6
LEAST_REPEATS = 4

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
FOUND = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """For each of some sorted keys, the place of the first one equal to it."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def sorted_suffixes(words: Words, least_lcp: int) -> np.ndarray:
    """Places of words in the order of the suffixes they start, text by text, where a neighbour may share `least_lcp` words.

    A suffix ends with its text. Sorting looks at 1, 2, 4, ... words and only
    goes on with suffixes that are equal so far.
    """
    n, owners = len(words.codes), words.owners
    ends = words.offsets[1:][owners]
    keys = owners * np.int64(len(words.vocabulary) + 1) + words.codes
    alike = np.argsort(keys, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[alike] = _group_starts(keys[alike])
    rank[n] = -1
    width, wanted = 1, None
    places = np.arange(n)
    while True:
        sizes = np.bincount(rank[places], minlength=n)
        places = places[sizes[rank[places]] > 1]
        if wanted is None and (2 * width > least_lcp or not len(places)):
            wanted = places
        if not len(places):
            break
        following = places + width
        second = np.where(following < ends[places], rank[np.minimum(following, n)], -1)
        keys = rank[places] * np.int64(n + 2) + second + 1
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        before = rank[places]
        rank[places] = before + _group_starts(keys) - _group_starts(before)
        width *= 2
    return wanted[np.argsort(rank[wanted], kind="stable")]


def common_prefixes(codes: list[int], text_ends: list[int], order: list[int], least_lcp: int) -> list[int]:
    """Words that each suffix in `order` shares with the one before it.

    The next place shares at least one word less, as long as that is enough for its neighbour to be in `order`.
    """
    before = dict(zip(order[1:], order))
    shared, length, last = {}, 0, -2
    for place in sorted(order):
        length = length - 1 if place == last + 1 and length > least_lcp else 0
        last = place
        other = before.get(place)
        end = text_ends[place]
        if other is None or text_ends[other] != end:
            length = 0
        else:
            most = end - max(place, other)
            while length < most and codes[place + length] == codes[other + length]:
                length += 1
        shared[place] = length
    return [shared[place] for place in order]


def find_runs(words: Words, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows (place of the first word, length, period) of all maximal runs, by place and period."""
    # a run shares all but its first period with the suffix one period on
    least_lcp = min(max(least_words - period, (least_repeats - 1) * period) for period in range(1, least_words + 1))
    order = sorted_suffixes(words, least_lcp).tolist()
    if not order:
        return np.zeros((0, 3), np.int64)
    codes, firsts = words.codes.tolist(), words.offsets[:-1][words.owners].tolist()
    shared = common_prefixes(codes, words.offsets[1:][words.owners].tolist(), order, least_lcp)
    found: dict[tuple[int, int], int] = {}

    def seed(one: int, other: int, lcp: int) -> None:
        period = other - one
        length = lcp + period
        if length >= least_repeats * period and length >= least_words and (one == firsts[one] or codes[one - 1] != codes[other - 1]):
            found[one, length] = min(period, found.get((one, length), period))

    home = {place: number for number, place in enumerate(order)}
    classes = [[place] for place in order]
    links = np.array(shared)
    for link in np.argsort(-links, kind="stable").tolist():
        lcp = shared[link]
        if lcp < least_lcp:
            break
        large, small = home[order[link - 1]], home[order[link]]
        if len(classes[large]) < len(classes[small]):
            large, small = small, large
        joined, added = classes[large], classes[small]
        for place in added:
            home[place] = large
            at = bisect(joined, place)
            if at:
                seed(joined[at - 1], place, lcp)
            if at < len(joined):
                seed(place, joined[at], lcp)
        if len(added) > 8:
            joined += added
            joined.sort()
        else:
            for place in added:
                insort(joined, place)
        classes[small] = []
    rows = np.array([(start, length, period) for (start, length), period in found.items()], np.int64).reshape(-1, 3)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def collapse_texts(texts: pa.Array, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> pa.StructArray:
    """The words of each text, its runs, and its words without what follows the first period of a run."""
    words = split_words(texts)
    runs = find_runs(words, least_words, least_repeats)
    starts, lengths, periods = runs.T
    n = len(words.codes)
    edges = np.bincount(starts + periods, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    kept = np.cumsum(edges)[:n] == 0
    left = np.concatenate(([0], np.cumsum(kept)))[words.offsets]
    lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.vocabulary.take(pa.array(words.codes[kept])))
    of_text = np.searchsorted(starts, words.offsets)
    inside = starts - np.repeat(words.offsets[:-1], np.diff(of_text))
    rows = pa.StructArray.from_arrays([pa.array(c) for c in (inside, lengths, periods)], names=RUN.names)
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), rows), pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())],
        names=FOUND.names,
    )


def with_runs(docs: DataFrame, into: str = "periodic", least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Add one struct column; it replaces a column of that name.

    It holds `n_words`, `runs` (start, length and period in words, by start,
    then period) and `collapsed`: the words joined by one space, where of each
    run only the first period is left. A run has at least `least_words` words
    and `least_repeats` periods. Words lie between white space. A null or empty
    text has no words and no runs. Each row is read by itself, so repeated rows
    get equal results, and an empty table stays empty.
    """

    @F.arrow_udf(FOUND)
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [collapse_texts(part, least_words, least_repeats) for part in text_slices(texts)]
            yield pa.concat_arrays(parts or [collapse_texts(texts, least_words, least_repeats)])

    return docs.withColumn(into, collapse.asNondeterministic()(F.col("text").cast("string")))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: n_runs, the run that repeats most (ties: the first), and digests of all runs and of the collapsed text.

    `exponent_milli` is a run's length in thousandths of its period. A
    document without runs has nulls for the run.
    """
    found = with_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    # the quotient of two numbers below 2^26 tells any two such quotients apart
    ranked = F.transform("runs", lambda run: F.struct(run["length"] / run["period"], -run["start"], -run["period"], run.alias("run")))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return (
        found.withColumn("most", F.array_max(ranked)["run"])
        .withColumn("lines", F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(""))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "most.start",
            "most.length",
            "most.period",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"),
            F.sha2("lines", 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
