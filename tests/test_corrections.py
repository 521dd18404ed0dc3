"""Chains of correction notices on small trades made up for the test."""

from __future__ import annotations

from tickbars.operators import corrections
from tickbars.sources.workdir import RunFolder


def test_chains_become_the_trade_that_stands(spark):
    prints = [  # sequence number at time 10 * number, price, correction
        (1, 5.0, 0), (2, 6.0, 1), (3, 7.0, 1),  # corrected twice
        (4, 5.5, 0), (5, 5.5, 8),  # withdrawn
        (7, 9.0, 12),  # its original, 6, was never delivered
        (8, 1.0, 1),  # corrects something unknown
        (9, 2.0, 0), (10, 3.0, 0),  # not corrected; a notice that names a print without a correction does not count
    ]
    links = [(2, 1), (3, 2), (5, 4), (7, 6), (10, 9), (11, 9)]
    valid = spark.createDataFrame(
        [("A", 10 * n, n, price, 100, [n], correction) for n, price, correction in prints + prints[:3]],
        "ticker string, time_ns long, sequence_number long, price double, size long, conditions array<smallint>, correction smallint",
    )
    notices = spark.createDataFrame(
        [("A", 10 * n, n, 10 * o, o) for n, o in links + links[:2]],
        "ticker string, time_ns long, sequence_number long, original_time_ns long, original_sequence_number long",
    )
    found = corrections.apply_corrections(valid, notices, RunFolder(spark, "test").store).collect()
    assert sorted((r["time_ns"], r["sequence_number"], r["price"], r["conditions"], r["correction"], r["prints"]) for r in found) == [
        (10, 1, 7.0, [3], 1, 3),
        (60, 6, 9.0, [7], 12, 1),
        (90, 9, 2.0, [9], 0, 1),
        (100, 10, 3.0, [10], 0, 1),
    ]
