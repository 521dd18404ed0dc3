"""Mix sources to target weights by Pareto order sampling.

Each document gets an expected number of copies. The whole part is certain;
for the rest, documents are ranked by the odds of a random number divided by
the odds of their remaining inclusion chance, and the lowest ranks are taken
until the source has its share of words. This draws samples of a fixed size
with unequal chances.

The cut between taken and left documents is found per source from a
histogram of the ranks and, inside one bin of it, from the rows themselves.
Only totals and cuts are joined, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.storage import free_name

#: Relative weights of the sources in code point order, repeated as often as needed.
SOURCE_WEIGHTS = (3, 1, 2)
#: Size of the mix, and most uses of a source, in multiples of their words.
MIX_SHARE = 1.5
MOST_REPEATS = 2.0
#: Bins of the rank histogram for each factor e of the odds.
BINS_PER_UNIT = 256


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and U+0009 to U+000D; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    ends = (parts[0] == "").cast("long") + ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("long")
    return F.size(parts).cast("long") - ends


def source_targets(
    totals: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """Add `target` to one row per source (source, source_size).

    The mix is shared out by weight. No source is used more than
    `most_repeats` times; what is cut off there goes to the others by weight.
    With sources in the order of their limit per weight, the limited ones
    come first, so running sums give the final shares at once. The windows run
    over one small row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = totals.withColumn("_weight", F.get(cycle, (F.row_number().over(in_order) - 1) % len(weights)))
    rows = rows.withColumn("_limit", most_repeats * F.col("source_size"))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    ) / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    rows = rows.withColumn("_level", level)
    rows = rows.withColumn("_open", F.col("_level") * F.col("_weight") <= F.col("_limit"))
    final = F.min(F.when(F.col("_open"), F.struct(F.col("_limit") / F.col("_weight"), "_level"))).over(everything)["_level"]
    target = F.least(F.col("_limit"), F.coalesce(final * F.col("_weight"), F.col("_limit")))
    return rows.select("source", "source_size", target.alias("target"))


#: Most rows of a table of sources that is sent to every task.
SMALL_TABLE_ROWS = 10_000


def _small(table: DataFrame) -> DataFrame:
    """Mark a stored table to be sent to every task if it is small; else Spark joins it by shuffling."""
    return F.broadcast(table) if table.count() <= SMALL_TABLE_ROWS else table


def with_copies(
    docs: DataFrame,
    store: Callable[[DataFrame], DataFrame],
    seed: int = 17,
    preference: Column | None = None,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    most_repeats: float = MOST_REPEATS,
    into: str = "mix",
) -> DataFrame:
    """Add a struct column: size, source_size, target and copies, the uses of the document in the mix.

    `preference` (above 0) makes documents of a source more or less likely;
    by default they are equal. The random number of a document depends on its
    id, text and the seed alone, so runs agree. Rows equal in all three are
    used equally often. A null source is a source of its own, a null text has
    no words, and an empty table stays empty. `store` writes a table to shared
    storage and returns it.
    """
    wish = F.lit(1.0) if preference is None else preference.cast("double")
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11).cast("double") + 0.5) / 2.0**53
    facts = F.struct(word_count(F.col("text")).alias("size"), wish.alias("wish"), random.alias("random"), F.col("source").alias("source"))
    sized = docs.withColumn(into, facts)
    drawn = sized.select(f"{into}.*")

    totals = drawn.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("wish")).alias("wished")
    )
    targets = source_targets(totals.select("source", "source_size"), weights, share, most_repeats)
    shares = targets.join(totals.drop("source_size").withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).select(
        "source", "source_size", "target", F.when(F.col("wished") > 0, F.col("target") / F.col("wished")).otherwise(0.0).alias("rate")
    )

    shares = _small(store(shares))
    expected = F.col("rate") * F.col("wish")
    chance = expected - F.floor(expected)
    # the logarithm of the rank: odds of the random number over odds of inclusion
    rank = F.when(chance > 0, F.ln(F.col("random") / (1 - F.col("random"))) - F.ln(chance / (1 - chance)))
    ranked = (
        drawn.join(shares.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .select("source", "size", chance.alias("chance"), rank.alias("rank"))
        .filter("rank is not null")
        .withColumn("bin", F.floor(F.col("rank") * BINS_PER_UNIT))
    )
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.sum(F.col("size") * F.col("chance")).alias("due"))
    by_rank = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = bins.withColumn("before", F.sum("words").over(by_rank) - F.col("words"))
    bins = bins.withColumn("wanted", F.sum("due").over(Window.partitionBy("source")))
    edge = bins.filter("before < wanted and before + words >= wanted").select(
        F.col("source").alias("_s"), F.col("bin").alias("_bin"), "before", "wanted"
    )
    inside = ranked.join(_small(store(edge)), F.col("source").eqNullSafe(F.col("_s")) & (F.col("bin") == F.col("_bin")))
    running = Window.partitionBy("source", "bin").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    # the document at the edge is taken if that comes nearer to what is wanted
    taken = F.col("before") + F.sum("size").over(running) - F.col("size") / 2 <= F.col("wanted")
    cuts = (
        inside.withColumn("taken", taken)
        .groupBy("source")
        .agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("rank"))), F.min("bin") / BINS_PER_UNIT).alias("cut"))
    )

    found = free_name(sized, "mix_source")
    decided = shares.join(cuts.withColumnRenamed("source", "_c"), F.col("source").eqNullSafe(F.col("_c")), "left").select(
        F.struct("source", "source_size", "target", "rate", "cut").alias(found)
    )
    joined = sized.join(_small(store(decided)), F.col(into)["source"].eqNullSafe(F.col(found)["source"]), "left")
    expected = F.col(found)["rate"] * F.col(into)["wish"]
    chance = expected - F.floor(expected)
    odds = F.ln(F.col(into)["random"] / (1 - F.col(into)["random"])) - F.ln(chance / (1 - chance))
    copies = F.floor(expected) + F.when((chance > 0) & (odds <= F.col(found)["cut"]), 1).otherwise(0)
    out = F.struct(
        F.col(into)["size"].alias("size"),
        F.col(found)["source_size"].alias("source_size"),
        F.col(found)["target"].alias("target"),
        copies.cast("long").alias("copies"),
    )
    return joined.withColumn(into, out).drop(found)


def mix_documents(docs: DataFrame, store: Callable[[DataFrame], DataFrame], **options) -> DataFrame:
    """The documents of the mix, each row as often as it is used, with their columns unchanged."""
    name = free_name(docs, "mix")
    mixed = with_copies(docs, store, into=name, **options).filter(F.col(name)["copies"] > 0)
    return mixed.withColumn(name, F.explode(F.sequence(F.lit(1), F.col(name)["copies"].cast("int")))).drop(name)
