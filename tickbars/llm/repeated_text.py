"""Remove long strings that occur more than once in a corpus, to the byte.

The suffixes that matter are sorted only as far as needed, in the manner of
the difference-cover construction of suffix arrays:

1. A sample of positions is taken so that equal strings sample equal places:
   the 81 bytes with the smallest name in each window of LENGTH bytes.
2. Names of 3, 9, 27, 81 and 243 bytes are made of triples of the names
   before them.
3. Sampled places are grouped by name. All windows with one sampled place
   form a context. Equal contexts repeat as a whole.
4. Only where different contexts share a sampled name, the suffixes between
   sampled places are merged in: their names are sorted and neighbours compared.

Names are 64-bit hashes instead of ranks, so a level needs no sort of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tickbars.llm.words import MIX_A, MIX_B, scramble, text_slices

#: Bytes of a string that may occur once only, and of a sampled name.
LENGTH = 400
SAMPLE = 81
#: Bytes handled at once; longer texts are cut into overlapping parts.
PART_BYTES = 1 << 20
#: Contexts with one sampled name that a task compares at once; larger groups are compared by Spark, row by row.
GROUP_CONTEXTS = 20_000
#: Mean number of contexts that are compared in one call.
CALL_CONTEXTS = 4_000

CONTEXTS = ArrayType(
    StructType(
        [StructField("sample", LongType()), StructField("context", LongType())]
        + [StructField(name, IntegerType()) for name in ("start", "end", "last", "times")]
    )
)


def _names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the SAMPLE and of the LENGTH bytes from each position on."""
    names, width, sample = data.astype(np.uint64) + np.uint64(1), 1, None
    while width < 243:
        n = len(names) - 2 * width
        names = names[:n] * MIX_A + (names[width : width + n] ^ (names[width : width + n] >> np.uint64(31))) * MIX_B + names[2 * width :]
        names ^= names >> np.uint64(29)
        width *= 3
        if width == SAMPLE:
            sample = names
    n = len(data) - LENGTH + 1
    return sample, scramble(names[:n] * MIX_B + names[LENGTH - width : LENGTH - width + n])


def _contexts(data: np.ndarray, owners: np.ndarray) -> pd.DataFrame:
    """Contexts of joined texts; `owners` has the text of each byte."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return pd.DataFrame({c: [] for c in ("owner", "sample", "context", "start", "end", "last", "times")})
    sample, whole = _names(data)
    low = np.uint64((1 << 24) - 1)
    least = (scramble(sample) & ~low) | np.arange(len(sample), dtype=np.uint64)
    width, windows = 1, LENGTH - SAMPLE + 1
    while 2 * width <= windows:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[windows - width : windows - width + n]) & low
    inside = owners[:n] == owners[LENGTH - 1 :]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    starts = np.flatnonzero(first)
    final = inside.copy()
    final[:-1] &= ~inside[1:] | (least[1:] != least[:-1])
    ends = np.flatnonzero(final)
    rows = pd.DataFrame({"owner": owners[starts], "sample": sample[least[starts].astype(np.int64)], "start": starts, "end": ends})
    rows["context"] = scramble(whole[starts] * MIX_A + whole[ends] * MIX_B + (ends - starts).astype(np.uint64))
    # text with a short period repeats its context at once
    new = np.ones(len(rows), bool)
    new[1:] = np.logical_or.reduce([rows[c].to_numpy()[1:] != rows[c].to_numpy()[:-1] for c in ("owner", "sample", "context")])
    at = np.flatnonzero(new)
    out = rows.iloc[at].copy()
    ending = np.append(at[1:], len(rows)) - 1
    out["last"], out["times"] = rows["end"].to_numpy()[ending], ending - at + 1
    return out


def find_contexts(texts: pa.Array) -> pa.Array:
    """The contexts of each text, with byte positions in the text."""
    raw = [(text.as_py() or "").encode() for text in texts]
    parts: list[tuple[int, int, bytes]] = []
    for number, text in enumerate(raw):
        parts += [(number, at, text[at : at + PART_BYTES + LENGTH - 1]) for at in range(0, max(0, len(text) - LENGTH + 1), PART_BYTES)]
    found, at = [], 0
    while at < len(parts):
        to, size = at, 0
        while to < len(parts) and (to == at or size + len(parts[to][2]) <= 2 * PART_BYTES):
            size += len(parts[to][2])
            to += 1
        lengths = np.array([len(p[2]) for p in parts[at:to]])
        rows = _contexts(np.frombuffer(b"".join(p[2] for p in parts[at:to]), np.uint8), np.repeat(np.arange(to - at), lengths))
        owner = rows["owner"].to_numpy(np.int64)
        shift = np.array([p[1] for p in parts[at:to]]) - (np.cumsum(lengths) - lengths)
        for column in ("start", "end", "last"):
            rows[column] = rows[column].to_numpy(np.int64) + shift[owner]
        rows["owner"] = np.array([p[0] for p in parts[at:to]])[owner]
        found.append(rows)
        at = to
    rows = pd.concat(found) if found else _contexts(np.zeros(0, np.uint8), np.zeros(0, np.int64))
    offsets = np.searchsorted(rows["owner"].to_numpy(np.int64), np.arange(len(raw) + 1))
    fields = [pa.array(rows[c].to_numpy(np.uint64).view(np.int64)) for c in ("sample", "context")]
    fields += [pa.array(rows[c].to_numpy(np.int32)) for c in ("start", "end", "last", "times")]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, names=CONTEXTS.elementType.names))


@F.arrow_udf(CONTEXTS)
def _find_contexts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.concat_arrays([find_contexts(part) for part in text_slices(texts)] or [find_contexts(texts)])


@F.arrow_udf(ArrayType(LongType()))
def _window_names(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for strings in batches:
        yield pa.array([_names(np.frombuffer(s.as_py(), np.uint8))[1].view(np.int64) for s in strings], pa.list_(pa.int64()))


def _repeats_in_groups(groups: pd.DataFrame) -> pd.DataFrame:
    """Runs of starts whose window occurs in another context with the same sampled name, for contexts that occur once."""
    sizes = groups["bytes"].map(len).to_numpy()
    windows = sizes - LENGTH + 1
    of = np.repeat(np.arange(len(groups)), windows)
    offset = np.arange(len(of)) - (np.cumsum(windows) - windows)[of]
    names = _names(np.frombuffer(b"".join(groups["bytes"]), np.uint8))[1][(np.cumsum(sizes) - sizes)[of] + offset]
    names = scramble(names ^ groups["sample"].to_numpy(np.int64).view(np.uint64)[of])
    order = np.argsort(names, kind="stable")
    alike = np.flatnonzero(names[order][1:] == names[order][:-1])
    again = np.zeros(len(names), bool)
    again[order[alike]] = again[order[alike + 1]] = True
    again &= groups["single"].to_numpy(bool)[of]
    joined = again[1:] & again[:-1] & (of[1:] == of[:-1])
    first = np.flatnonzero(again & ~np.concatenate(([False], joined)))
    last = np.flatnonzero(again & ~np.concatenate((joined, [False])))
    found = groups.iloc[of[first]]
    return pd.DataFrame(
        {
            "doc_id": found["doc_id"].astype("Int64"),
            "version": found["version"],
            "start": found["start"] + offset[first],
            "last": found["start"] + offset[last],
        }
    )


def repeated_starts(docs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(doc_id, version, start, last): runs of positions at which a string of LENGTH bytes starts that occurs elsewhere."""
    found = store(docs.select("doc_id", "version", F.inline(_find_contexts.asNondeterministic()("text"))))
    place = F.struct("doc_id", "version", "start", "end")
    contexts = store(found.groupBy("sample", "context").agg(F.sum("times").alias("times"), F.min(place).alias("place")))
    whole = found.join(contexts.filter("times > 1").select("sample", "context"), ["sample", "context"])

    mixed = contexts.groupBy("sample").agg(F.count("*").alias("contexts"), F.min("times").alias("least"))
    mixed = contexts.join(mixed.filter("contexts > 1 and least = 1"), "sample")
    wanted = mixed.groupBy(F.col("place.doc_id").alias("_id"), F.col("place.version").alias("_version")).agg(
        F.collect_list(F.struct("sample", "contexts", (F.col("times") == 1).alias("single"), "place.start", "place.end")).alias("wanted")
    )
    one_each = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")))
    cut = one_each.select("doc_id", "version", F.col("text").cast("binary").alias("bytes"), F.inline("wanted"))
    cut = cut.withColumn("bytes", F.substring("bytes", F.col("start") + 1, F.col("end") - F.col("start") + LENGTH))
    cut = store(cut)

    # many small groups share a task's call
    calls = max(1, cut.count() // CALL_CONTEXTS)
    small = cut.filter(F.col("contexts") <= GROUP_CONTEXTS).groupBy(F.pmod("sample", F.lit(calls)).alias("call"))
    small = small.applyInPandas(_repeats_in_groups, "doc_id long, version long, start int, last int")
    large = cut.filter(F.col("contexts") > GROUP_CONTEXTS).withColumn("names", _window_names.asNondeterministic()("bytes"))
    large = large.select("sample", "single", "doc_id", "version", "start", F.posexplode("names").alias("offset", "name"))
    again = large.groupBy("sample", "name").agg(F.count("*").alias("n")).filter("n > 1").select("sample", "name")
    at = (F.col("start") + F.col("offset")).cast("int")
    large = large.filter("single").join(again, ["sample", "name"]).select("doc_id", "version", at.alias("start"), at.alias("last"))
    return whole.select("doc_id", "version", "start", "last").unionByName(small).unionByName(large)


CUT = StructType(
    [StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [StructField(c, StringType()) for c in ("kept_sha256", "kept_text")]
)


def _removed(size: int, runs: list[dict] | None) -> np.ndarray:
    edges = np.zeros(size + 1, np.int32)
    for run in runs or []:
        edges[run["start"]] += 1
        edges[run["last"] + LENGTH] -= 1
    return np.cumsum(edges)[:-1] > 0


@F.arrow_udf(CUT)
def _summary(texts: pa.Array, runs: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts, runs):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        gone = _removed(len(data), own.as_py())
        spans = np.count_nonzero(np.diff(np.concatenate(([0], gone.astype(np.int8)))) == 1)
        kept = data[~gone].tobytes()
        rows.append((len(data), int(gone.sum()), int(spans), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    return pa.StructArray.from_arrays([pa.array([row[k] for row in rows], t) for k, t in enumerate(types)], names=CUT.names)


@F.arrow_udf(StringType())
def _kept_text(texts: pa.Array, runs: pa.Array) -> pa.Array:
    kept = []
    for text, own in zip(texts, runs):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        kept.append(data[~_removed(len(data), own.as_py())].tobytes().decode(errors="ignore"))
    return pa.array(kept, pa.string())


def with_repeats(docs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(doc_id, text, runs) per document, where `runs` are the starts of repeated strings.

    A null text is empty. Rows equal in id and text repeat each other. `store`
    writes a table to shared storage and returns it. An empty table stays empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
    starts = repeated_starts(keyed, store).distinct()
    runs = starts.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_list(F.struct("start", "last")).alias("runs"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    return keyed.join(runs, same, "left").select("doc_id", "text", "runs")


def summarize_removal(docs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans, the SHA-256 of the bytes that stay, and kept_text.

    A character cut in its middle is left out of kept_text as a whole.
    """
    return with_repeats(docs, store).select("doc_id", _summary.asNondeterministic()("text", "runs").alias("cut")).select("doc_id", "cut.*")


def remove_repeats(docs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(doc_id, text) per document without repeated strings; a character cut in its middle goes as a whole."""
    return with_repeats(docs, store).select("doc_id", _kept_text.asNondeterministic()("text", "runs").alias("text"))
