"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word.

Near copies are found by their deletion neighbourhood. A line emits a hashed
key for each way to take out one word, and for each gap between words, with
the place in the key. Lines that are one word's insertion, removal or
replacement apart have an equal key, and no others do: the place verifies the
edit distance. Of lines with an equal key, the earliest stays. A line also
goes if the one that it repeats goes itself: of a chain of lines, each a word
apart from the one before, only the first stays.

Two such lines also agree on their first or last half. That is tested first,
so that only lines which share a half emit keys, and only for the other half.
Everything is made of DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.storage import free_name

#: A line is compared if it holds a letter or digit; blank lines, rules and brackets always stay.
WORD = r"[\p{L}\p{N}]"
#: Shorter lines, and lines of fewer words, are only compared exactly.
LEAST_CHARACTERS = 20
LEAST_WORDS = 5
#: Between words. Each character of a script written without spaces is a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
BETWEEN_WORDS = f" |(?<={UNSPACED})(?=[^ ])|(?<=[^ ])(?={UNSPACED})"


def _half(words: Column) -> Column:
    """About half of a number of words, rounded down so that neighbouring numbers mostly agree."""
    half = F.floor(words / 2)
    step = F.pow(F.lit(2.0), F.greatest(F.lit(0.0), F.floor(F.log2(half.cast("double"))) - 2))
    return (F.floor(half / step) * step).cast("int")


def _words(content: Column) -> Column:
    return F.when(content.rlike(UNSPACED), F.split(content, BETWEEN_WORDS)).otherwise(F.split(content, " "))


def _document_key(docs: DataFrame) -> DataFrame:
    """Documents as (doc_id, version, text): rows with equal ids are told apart by their text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that hold a word, each with two hashes that identify it."""
    lines = docs.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.filter(F.col("content").rlike(WORD))
    return lines.withColumn("hash_a", F.xxhash64("content")).withColumn("hash_b", F.xxhash64(F.lit(1), "content"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """An array made of a value that is worked out once, however often `use` refers to it."""
    return F.flatten(F.transform(F.array(value), use))


def _halves(words: Column) -> Column:
    """Hashes of the first and last half; none for a line of few words."""
    n = F.size(words)
    widths = F.array_distinct(F.array(_half(n), _half(n - 1)))
    both = F.flatten(
        F.transform(
            widths,
            lambda w: F.array(
                F.struct(F.xxhash64(F.lit("first"), w, F.slice(words, 1, w)).alias("hash"), w.alias("width")),
                F.struct(F.xxhash64(F.lit("last"), w, F.slice(words, -w, w)).alias("hash"), (-w).alias("width")),
            ),
        )
    )
    return F.when(n >= LEAST_WORDS, both).otherwise(F.array().cast("array<struct<hash:bigint,width:int>>"))


def _neighbourhood(words: Column, width: Column) -> Column:
    """Keys of a line with one word taken out, or a gap marked, outside the half of `width` words (below 0: the last)."""
    n = F.size(words)
    places = F.sequence(F.greatest(width, F.lit(0)), F.least(n, n + width))

    def key(place: Column, skipped: int) -> Column:
        return F.xxhash64(place, n - skipped, F.slice(words, F.lit(1), place), F.slice(words, place + 1 + skipped, F.greatest(n - place - skipped, F.lit(0))))

    taken_out = F.transform(F.filter(places, lambda p: p < n), lambda p: key(p, 1))
    return F.concat(taken_out, F.transform(places, lambda p: key(p, 0)))


def first_lines(docs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(doc_id, version, line) of the lines that stay, of those that hold a word."""
    halves = F.when(F.length("content") >= LEAST_CHARACTERS, _once(_words(F.col("content")), _halves))
    found = _lines(docs).withColumn("halves", halves)
    place = F.struct("doc_id", "version", "line")
    distinct = store(found.groupBy("hash_a", "hash_b").agg(F.min(place).alias("place"), F.first("halves").alias("halves")).select("place", "halves"))

    halves = distinct.select("place", F.inline("halves"))
    shared = halves.groupBy("hash").agg(F.count("*").alias("lines")).filter("lines > 1").select("hash")
    alike = halves.join(shared, "hash").groupBy("place.doc_id", "place.version").agg(
        F.collect_set(F.struct(F.col("place.line").alias("line"), "width")).alias("alike")
    )
    near = docs.join(
        alike.withColumnsRenamed({"doc_id": "_id", "version": "_version"}),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")),
    )

    def content(lines: Column) -> Column:
        return F.transform("alike", lambda a: F.struct(a["line"].alias("line"), a["width"].alias("width"), F.get(lines, a["line"]).alias("content")))

    near = near.select("doc_id", "version", F.inline(_once(F.split("text", "\n"), content)))
    words = F.transform(_words(F.col("content")), lambda word: F.xxhash64(word))
    keys = _once(words, lambda hashes: _neighbourhood(hashes, F.col("width")))
    keys = store(near.select(place.alias("place"), F.explode(keys).alias("key")))
    earliest = keys.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first < last")
    repeats = keys.join(earliest.select("key", "first"), "key").filter("place > first").select("place").distinct()
    return distinct.select("place").join(repeats, "place", "left_anti").select("place.*")


def with_repeated_lines(docs: DataFrame, store: Callable[[DataFrame], DataFrame], into: str = "repeated") -> DataFrame:
    """(doc_id, version, n_lines, repeated) per document: the numbers, from 0, of its lines that repeat an earlier one.

    Earlier means a smaller doc_id, null first, then a smaller line number.
    Rows equal in id and text count as one document and all keep the same
    lines. A null text is one empty line. `store` writes a table to shared
    storage and returns it.
    """
    keyed = _document_key(docs)
    stay = first_lines(keyed, store).groupBy("doc_id", "version").agg(F.collect_list("line").alias("stay"))
    lines = F.split("text", "\n")
    compared = F.filter(F.transform(lines, lambda x, i: F.when(x.rlike(WORD), i)), lambda i: i.isNotNull())
    numbered = keyed.select("doc_id", "version", F.size(lines).alias("n_lines"), compared.alias("compared"))
    joined = numbered.join(
        stay.withColumnsRenamed({"doc_id": "_id", "version": "_version"}),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")),
        "left",
    )
    repeated = F.array_except("compared", F.coalesce("stay", F.array().cast("array<int>")))
    return joined.select("doc_id", "version", "n_lines", repeated.alias(into))


def drop_repeated_lines(docs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents without lines that repeat an earlier one; a document of which no word is left goes.

    `n_chars`, where there is one, follows the text. Other columns are unchanged.
    """
    found = with_repeated_lines(docs, store).filter(F.size("repeated") > 0).distinct()
    name = free_name(docs, "repeats")
    own = F.col(name)
    found = found.select(F.struct("doc_id", "version", "repeated").alias(name))
    same = F.col("doc_id").eqNullSafe(own["doc_id"]) & (F.xxhash64(F.coalesce(F.col("text"), F.lit(""))) == own["version"])
    joined = docs.join(found, same, "left")
    left = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains(own["repeated"], i))
    text = F.when(own.isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    out = joined.withColumn("text", text).filter(own.isNull() | F.col("text").rlike(WORD))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(own.isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*docs.columns)
