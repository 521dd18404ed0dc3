"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, root) of every node with an edge; the root is the smallest node that it can reach.

    `edges` has two columns of one type that can be ordered, a and b. Every round first links each
    node's larger neighbours to its smallest one, then its smaller ones, until
    all that is left are links to the roots. Rounds grow with the logarithm of
    the longest path. `store` writes a table to shared storage and returns it.
    """

    def smallest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("a").agg(F.min("b").alias("least"))

    def state(rows: DataFrame) -> tuple:
        # whole numbers, so that the order of the rows makes no difference
        return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = store(edges.distinct())
    now, before = state(edges), None
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = smallest(both).withColumn("least", F.least("a", "least"))
        outward = both.join(hubs, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lows = smallest(outward)
        inward = outward.join(lows, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = store(inward.unionByName(lows.withColumnRenamed("least", "b")).distinct())
        now, before = state(edges), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
