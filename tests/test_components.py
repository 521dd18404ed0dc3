"""Connected components end after few rounds, in whatever order rows are read."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickbars.operators.components import connected_components
from tickbars.sources.workdir import RunFolder


def test_rounds_end_when_rows_change_their_order(spark):
    run, stored = RunFolder(spark, "test"), []

    def store(table):
        assert len(stored) < 4, "the search does not end"
        stored.append(run.store(table.repartition(20, F.rand(len(stored)))))
        return stored[-1]

    edges = spark.range(20_000).selectExpr("id as a", "id div 50 * 50 as b")  # each node is linked to its root already
    found = connected_components(edges, store).collect()
    assert {r["node"]: r["root"] for r in found} == {n: n // 50 * 50 for n in range(20_000)}
