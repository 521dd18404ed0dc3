"""Near-duplicate documents by MinHash with tensored banding.

Documents that share most of their word shingles must meet in a table. Plain
banding needs a set of minhashes for each table. Here two small collections of
band hashes are computed, and every pair of one from each keys a table: 26
bands of 3 minhashes give 169 tables of 6.

Meeting only makes candidates. Groups of candidates are then compared on
their full shingle sets, in blocks of bounded size, and only the links that
join documents anew leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tickbars.llm.storage import free_name
from tickbars.llm.words import MIX_A, hash_strings, scramble, split_words, text_slices, window_hashes
from tickbars.operators.components import connected_components

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in percent of their joint shingles.
LEAST_PERCENT = 80
#: Minhashes in a band.
BAND_HASHES = 3
#: Chance that a pair of the least similarity agrees on no band of a collection. It meets with a chance of 99.98 %.
MISSED = 1e-4
#: One node in so many is sampled to find large tables, nodes of the sample that make one, and the parts it is read in.
SAMPLED = 1024
LARGE_TABLE = 100
TABLE_PARTS = 64
#: Bits of the filter for texts that are compared: 8 MB.
FILTER_BITS = 1 << 26
#: Shingles of a group that are compared in one block.
BLOCK_SHINGLES = 400_000

SKETCH = StructType(
    [StructField("n_shingles", LongType()), StructField("set_a", LongType()), StructField("set_b", LongType()), StructField("tables", ArrayType(LongType()))]
)


def band_count(least_percent: int) -> int:
    """Bands that each of the two collections needs for pairs of this similarity to meet."""
    agree = (min(least_percent, 99) / 100) ** BAND_HASHES
    return math.ceil(math.log(MISSED) / math.log(1 - agree))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, hashes) of the distinct shingles of each text, in ascending order.

    A shingle is five words in a row, with A-Z in lower case; a text of fewer words is one shingle.
    """
    words = split_words(texts)
    hashes = hash_strings(pc.ascii_lower(words.vocabulary))[words.codes]
    owners, counts = words.owners, words.counts
    whole = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    short = [window_hashes(hashes[words.offsets[i] : words.offsets[i + 1]], counts[i])[0] for i in whole]
    inside = owners[: max(0, len(owners) - SHINGLE_WORDS + 1)] == owners[SHINGLE_WORDS - 1 :]
    found = np.concatenate([window_hashes(hashes, SHINGLE_WORDS)[inside], np.array(short, np.uint64)])
    of = np.concatenate([owners[: len(inside)][inside], whole])
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    found, of = found[new], of[new]
    return np.searchsorted(of, np.arange(len(texts) + 1)), found


def sketch_texts(texts: pa.Array, n_bands: int) -> pa.StructArray:
    """Number of shingles, two hashes of the whole set, and its table keys."""
    n_tables = n_bands * n_bands
    offsets, found = shingle_sets(texts)
    counts = np.diff(offsets)
    some = np.flatnonzero(counts)
    starts = offsets[some]
    set_a, set_b = np.zeros(len(texts), np.uint64), np.zeros(len(texts), np.uint64)
    keys = np.zeros((len(some), n_tables), np.uint64)
    if len(some):
        set_a[some] = np.add.reduceat(scramble(found), starts)
        set_b[some] = np.add.reduceat(scramble(found ^ MIX_A), starts)
        random = np.random.default_rng(11).integers(1, 2**63, (2 * n_bands, BAND_HASHES, 2), np.uint64)
        bands = np.zeros((2 * n_bands, len(some)), np.uint64)
        for band, factors in zip(bands, random):
            for times, plus in factors:
                band[:] = scramble(band + np.minimum.reduceat(found * (times | np.uint64(1)) + plus, starts))
        pairs = bands[:n_bands, None] * MIX_A + bands[None, n_bands:]
        numbers = np.arange(n_tables, dtype=np.uint64)
        keys = scramble(pairs.reshape(n_tables, -1).T + numbers)
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate(([0], np.cumsum(counts > 0) * n_tables)), pa.int32()), pa.array(keys.ravel().view(np.int64))
    )
    return pa.StructArray.from_arrays(
        [pa.array(counts.astype(np.int64)), pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)), lists], names=SKETCH.names
    )


def _sketch(text: Column, n_bands: int) -> Column:
    @F.arrow_udf(SKETCH)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([sketch_texts(part, n_bands) for part in text_slices(texts)] or [sketch_texts(texts, n_bands)])

    return sketch.asNondeterministic()(text)


def link_sets(ids: np.ndarray, sets: list[np.ndarray], least_percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that can be reached; others are left out."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(n), sizes)
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    holders = owners[order]  # the sets that hold a value lie together
    ends = np.cumsum(np.bincount(codes, minlength=len(values)))
    starts = ends - np.bincount(codes, minlength=len(values))
    at = np.concatenate(([0], np.cumsum(sizes)))
    root = np.arange(n)
    links = []
    for one in range(n):
        own = codes[at[one] : at[one + 1]]
        lengths = ends[own] - starts[own]
        places = np.repeat(starts[own] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[places], minlength=n)
        near = np.flatnonzero(100 * shared >= least_percent * (sizes + sizes[one] - shared))
        for other in near[np.unique(root[near], return_index=True)[1]]:
            if root[other] != root[one]:
                links.append((int(ids[one]), int(ids[other])))
                root[root == root[other]] = root[one]
    return links


def _shingles_of(docs: DataFrame) -> DataFrame:
    @F.arrow_udf(ArrayType(LongType()))
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for part in text_slices(texts):
                offsets, found = shingle_sets(part)
                parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.view(np.int64))))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return docs.withColumn("shingles", shingles.asNondeterministic()(F.col("text")))


def _without_most_others(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose node is wanted, and some others, so that few need to be shuffled.

    Every task gets a bitmap of the wanted nodes' hashes. It never takes more
    than FILTER_BITS; the more nodes are wanted, the more others pass.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS)) + 1
    bits = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = texts.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "bucket")
    return found.filter(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1).select(*texts.columns)


def _verified_links(groups: DataFrame, docs: DataFrame, least_percent: int) -> DataFrame:
    """Links (a, b) inside candidate groups (node, root, n_shingles, set_a, set_b), by their full sets."""
    parts = groups.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    placed = groups.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    texts = _without_most_others(texts, placed).join(placed, "node")
    # every two parts of a group meet in one block
    blocks = _shingles_of(texts).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    blocks = blocks.select("root", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "node", "set_a", "set_b", "shingles")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("node")  # links then lead to the smallest node of a block
        sets = [np.asarray(s).view(np.uint64) for s in block["shingles"]]
        # an id may come with several texts; only the one that stands for its set counts
        meant = [(np.add.reduce(scramble(s)), np.add.reduce(scramble(s ^ MIX_A))) for s in sets]
        known = zip(block["set_a"].to_numpy().view(np.uint64), block["set_b"].to_numpy().view(np.uint64), meant)
        rows = {int(node): k for k, (node, (a, b, m)) in enumerate(zip(block["node"], known)) if (a, b) == m}
        links = link_sets(np.array(list(rows)), [sets[k] for k in rows.values()], least_percent) if len(rows) > 1 else []
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return blocks.groupBy("root", "low", "high").applyInPandas(compare, "a long, b long")


def _meetings(distinct: DataFrame) -> DataFrame:
    """(a, b): each node of a table with the table's smallest one.

    The keys are shuffled once. In each table nodes are read in order, so the
    smallest comes first and a task holds no more than a row. Tables that hold
    many of a sample of nodes are read in parts, whose first nodes are then
    brought together; this changes the work, not the links.
    """
    entries = distinct.select(F.explode("tables").alias("table"), "node")
    sample = distinct.filter(F.pmod(F.xxhash64("node"), F.lit(SAMPLED)) == 0).select(F.explode("tables").alias("table"))
    # a node lies in a fixed number of tables, so no more than a thousand times that number hold so large a share
    least = max(LARGE_TABLE, distinct.count() // (1000 * SAMPLED))
    large = sample.groupBy("table").count().filter(F.col("count") >= least).select("table", F.lit(True).alias("large"))

    def first_of(*key: str) -> Column:
        return F.min("node").over(Window.partitionBy(*key).orderBy("node").rowsBetween(Window.unboundedPreceding, Window.currentRow))

    if large.isEmpty():
        return entries.withColumn("first", first_of("table")).filter("node <> first").select("node", "first").toDF("a", "b")
    entries = entries.join(F.broadcast(large), "table", "left")
    part = F.when(F.col("large"), F.pmod(F.xxhash64(F.lit(1), "node"), F.lit(TABLE_PARTS))).otherwise(0)
    read = entries.withColumn("part", part).withColumn("first", first_of("table", "part")).filter("node <> first or large")
    tops = read.filter("large and node = first").select("table", "node").withColumn("first", first_of("table"))
    return read.select("node", "first").unionByName(tops.select("node", "first")).filter("node <> first").toDF("a", "b")


def _few_links(met: DataFrame) -> DataFrame:
    """Links that connect the same nodes: each node goes to the smallest that it met, and so do the others that it met."""
    nodes = met.groupBy("a").agg(F.collect_set("b").alias("others")).withColumn("least", F.array_min("others"))
    return nodes.select(F.explode(F.array_append("others", F.col("a"))).alias("a"), F.col("least").alias("b")).filter("a <> b").distinct()


def _version(text: Column) -> Column:
    """Tells apart the texts of rows with equal ids."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def _grouped(docs: DataFrame, store: Callable[[DataFrame], DataFrame], least_percent: int) -> DataFrame:
    """(doc_id, version, n_shingles, component_id) per document."""
    sketch = _sketch(F.col("text").cast("string"), band_count(least_percent))
    sketches = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _version(F.col("text")).alias("version"), sketch.alias("sketch"))
    sketches = store(sketches.select("doc_id", "version", "sketch.*"))
    known = sketches.filter("n_shingles > 0 and doc_id is not null")
    distinct = known.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles"), F.first("tables").alias("tables")
    )
    distinct = store(distinct)

    groups = connected_components(_few_links(_meetings(distinct)), store)
    members = store(groups.join(distinct.drop("tables"), "node"))
    links = store(_verified_links(members, docs, least_percent))
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    linked = connected_components(_few_links(links), store)

    sets = distinct.select("set_a", "set_b", "node").join(linked, "node", "left")
    sets = sets.select("set_a", "set_b", F.coalesce("root", "node").alias("component_id"))
    found = sketches.drop("tables").join(sets, ["set_a", "set_b"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "version", "n_shingles", component.alias("component_id"))


def near_duplicate_groups(docs: DataFrame, store: Callable[[DataFrame], DataFrame], least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id that links reach) and kept.

    Documents with equal shingle sets are compared once. A null or empty text
    has no shingles and links with nothing, and neither has a row without an
    id. Rows with equal ids get one row each. `store` writes a table to shared
    storage and returns it; an empty table gives none.
    """
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return _grouped(docs, store, least_percent).drop("version").withColumn("kept", kept)


def drop_near_duplicates(docs: DataFrame, store: Callable[[DataFrame], DataFrame], least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; columns are unchanged.

    Documents without words stay, and so do rows without an id. Where an id
    comes with several texts, each is judged by itself; of those that would
    stand for the same group one stays. Of rows equal in id and text one stays.
    """
    members = store(_grouped(docs, store, least_percent).filter("doc_id is not null"))
    rows = members.groupBy("doc_id", "version").agg(
        F.count("*").alias("rows"), F.first("n_shingles").alias("n_shingles"), F.first("component_id").alias("component_id")
    )
    stand = rows.filter("n_shingles > 0 and doc_id = component_id").groupBy("doc_id").agg(F.min("version").alias("chosen"))
    rows = rows.join(stand, "doc_id", "left")
    chosen = (F.col("doc_id") == F.col("component_id")) & (F.col("version") == F.col("chosen"))
    stays = (F.col("n_shingles") == 0) | F.coalesce(chosen, F.lit(False))
    known = store(rows.select("doc_id", "version", stays.alias("stays"), "rows").filter("not stays or rows > 1"))

    def same(some: DataFrame) -> tuple[DataFrame, Column]:
        keys = some.select(F.struct("doc_id", "version").alias(name))
        return keys, (F.col("doc_id") == F.col(name)["doc_id"]) & (_version(F.col("text")) == F.col(name)["version"])

    name = free_name(docs, "same")
    single = docs.join(*same(known), "left_anti")
    repeated = docs.join(*same(known.filter("stays"))).dropDuplicates([name]).drop(name)
    return single.unionByName(repeated)
