"""Laws of the bar operators: exact merges of any split, order independence, roll-up equals direct."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from comparing import as_multiset, assert_same_rows
from tickbars.operators import bars, validate
from tickbars.sources import tables


@pytest.fixture(scope="module")
def valid(spark, sf001):
    return validate.valid_trades(tables.read_raw_trades(spark, sf001)).cache()


@pytest.mark.parametrize("seed", [1, 2])
def test_merge_of_random_split_equals_one_pass(spark, valid, seed):
    split = valid.withColumn("_part", (F.rand(seed) * 5).cast("int"))
    for grain, op in [(bars.MINUTE, bars.bars_1m), (bars.DAY, bars.bars_1d)]:
        kept = bars.intraday_trades(split) if grain == bars.MINUTE else bars.day_trades(split)
        partials = bars.partial_bars(kept, grain, by=["_part"]).drop("_part")
        merged = bars.finish_bars(bars.merge_partials(partials.orderBy(F.rand(seed))))
        assert_same_rows(merged.collect(), op(valid).collect())


def test_consolidated_merge_applies_zero_filter_last(spark, valid):
    split = valid.withColumn("_part", (F.rand(3) * 4).cast("int"))
    partials = None
    for p in range(4):
        one = bars.consolidated_partial_bars(split.where(F.col("_part") == p), bars.MINUTE)
        partials = one if partials is None else partials.unionByName(one)
    merged = bars.finish_consolidated_bars(bars.merge_partials(partials, consolidated=True))
    assert_same_rows(merged.collect(), bars.bars_1m_consolidated(valid).collect())


def test_rollup_equals_daily_bars_of_intraday_trades(spark, valid):
    direct = bars.finish_bars(bars.partial_bars(bars.intraday_trades(valid), bars.DAY))
    assert_same_rows(bars.bars_1d_intraday(valid).collect(), direct.collect())


def test_row_order_and_partitioning_change_nothing(spark, valid):
    shuffled = valid.repartition(13).orderBy(F.rand(11))
    assert_same_rows(bars.bars_1m(shuffled).collect(), bars.bars_1m(valid).collect())
    assert_same_rows(bars.bars_1d_consolidated(valid.coalesce(1)).collect(), bars.bars_1d_consolidated(valid).collect())


def test_bar_laws(valid):
    for op in (bars.bars_1m, bars.bars_1d, bars.bars_1d_intraday):
        bad = op(valid).where(
            (F.col("low") > F.col("open")) | (F.col("open") > F.col("high")) | (F.col("low") > F.col("close")) | (F.col("close") > F.col("high")) | (F.col("count") < 1)
        )
        assert bad.count() == 0


def test_quarantine_plus_stored_is_the_input(spark, odd):
    raw = tables.read_raw_trades(spark, odd)
    bad = validate.quarantine_trades(raw).drop("reasons")
    good = validate.valid_trades(raw)
    assert as_multiset(bad.unionByName(good).collect()) == as_multiset(raw.collect())
    rawt = tables.read_raw_tickers(spark, odd)
    assert validate.quarantine_snapshots(rawt).count() + validate.conform_snapshots(rawt).count() == rawt.count()


def test_dedupe_is_idempotent(spark, odd):
    from tickbars.operators import reports

    once = reports.dedupe_trades(validate.valid_trades(tables.read_raw_trades(spark, odd)))
    assert_same_rows(reports.dedupe_trades(once).collect(), once.collect())


def test_venue_shares_sum_to_one(spark, sf001):
    from tickbars.operators import reports

    shares = reports.venue_daily_volume(validate.valid_trades(tables.read_raw_trades(spark, sf001)))
    sums = shares.groupBy("trade_date").agg(F.sum("volume_share").alias("s"), F.sum("volume").alias("v"))
    for r in sums.collect():
        assert r["v"] == 0 or abs(r["s"] - 1.0) < 1e-9
