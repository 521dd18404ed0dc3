"""Corrected trades: chains of correction notices reduced to the trade that stands."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.components import connected_components

PRINT_KEY = ["ticker", "time_ns", "sequence_number"]
FACTS = ["price", "size", "conditions", "correction"]
#: Correction indicators of a trade that was cancelled or reported in error.
WITHDRAWN = (7, 8, 10, 11)


def linked_prints(valid: DataFrame, notices: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every print that a notice links to others, with the earliest print of its trade: print, first.

    Both are structs of ticker, time and sequence number. A notice counts only
    if its corrected print was delivered and is marked as a correction. The
    earliest print may be one that was never delivered.
    """
    named = notices.dropna(subset=[*PRINT_KEY, "original_time_ns", "original_sequence_number"])
    corrected = valid.where("correction <> 0").select(*PRINT_KEY)
    original = F.struct("ticker", F.col("original_time_ns").alias("time_ns"), F.col("original_sequence_number").alias("sequence_number"))
    edges = named.join(corrected, PRINT_KEY, "left_semi").select(F.struct(*PRINT_KEY).alias("a"), original.alias("b"))
    return connected_components(edges, store).toDF("print", "first")


def apply_corrections(valid: DataFrame, notices: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per trade that stands: its first time, what its latest print says, and its number of prints.

    Prints that notices link, directly or through others, are one trade. It is
    left out if its latest print withdraws it. A corrected print that no notice
    links is left out too, as nobody knows what it corrects. Copies of prints
    and notices count once. Only linked prints are grouped; all others pass
    through a join and one removal of copies. `store` writes a table to shared
    storage and returns it.
    """
    links = store(linked_prints(valid, notices, store).select("print.*", "first"))
    prints = valid.select(*PRINT_KEY, *FACTS)
    alone = prints.where("correction = 0").join(links, PRINT_KEY, "left_anti").distinct().withColumn("prints", F.lit(1).cast("long"))
    latest = F.max_by(F.struct(*FACTS), F.struct("time_ns", "sequence_number")).alias("latest")
    chained = prints.join(links, PRINT_KEY).distinct().groupBy("first").agg(latest, F.count(F.lit(1)).alias("prints"))
    standing = chained.where(~F.col("latest.correction").isin(*WITHDRAWN)).select("first.*", "latest.*", "prints")
    return alone.unionByName(standing)
