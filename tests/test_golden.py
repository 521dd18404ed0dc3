"""Flags, bars and the export of the hand-written golden trades."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from golden import (
    BARS_1D,
    BARS_1D_CONSOLIDATED,
    BARS_1D_INTRADAY,
    BARS_1M,
    BARS_1M_CONSOLIDATED,
    GOLDEN,
    golden_trades,
)
from tickbars.operators import bars, lookups, validate


def _as_tuples(df):
    count_col = "n" if "n" in df.columns else "count"
    rows = df.select(
        "ticker", F.unix_seconds("time").alias("t"), "open", "high", "low", "close", "volume", "vwap", count_col
    ).collect()
    return sorted(tuple(r) for r in rows)


def _same(actual, expected):
    assert len(actual) == len(expected)
    for a, e in zip(actual, sorted(expected)):
        assert a[:7] == e[:7]
        assert (a[7] is None and e[7] is None) or math.isclose(a[7], e[7], rel_tol=1e-12)
        assert a[8] == e[8]


@pytest.fixture(scope="module")
def valid(spark):
    return validate.valid_trades(golden_trades(spark))


def test_all_golden_rows_are_valid(spark, valid):
    assert valid.count() == len(GOLDEN)
    assert validate.quarantine_trades(golden_trades(spark)).count() == 0


def test_flags(valid):
    flags = {r["sequence_number"]: r for r in lookups.trade_flags(valid).collect()}
    cons = {r["sequence_number"]: r for r in lookups.consolidated_flags(valid).collect()}
    for seq, *_, intraday, day, price_ok, volume_ok in GOLDEN:
        assert flags[seq]["update_intraday"] is intraday
        assert flags[seq]["update_day"] is day
        assert cons[seq]["price_eligible"] is price_ok
        assert cons[seq]["update_high_low"] is price_ok
        assert cons[seq]["update_last"] is price_ok
        assert cons[seq]["update_volume"] is volume_ok


@pytest.mark.parametrize(
    "op,expected",
    [
        (bars.bars_1m, BARS_1M),
        (bars.bars_1d, BARS_1D),
        (bars.bars_1d_intraday, BARS_1D_INTRADAY),
        (bars.bars_1m_consolidated, BARS_1M_CONSOLIDATED),
        (bars.bars_1d_consolidated, BARS_1D_CONSOLIDATED),
    ],
)
def test_bars(valid, op, expected):
    _same(_as_tuples(op(valid)), expected)


@pytest.mark.parametrize("prices", [[98.96000000000001], [1e-11, 3e-11], [2e17, 1.0], [2e17, 4e17], [1234567.8912345678, 0.1]])
def test_vwap_keeps_every_digit_of_a_price(spark, prices):
    base = golden_trades(spark).where("sequence_number = 3").drop("price", "size")
    rows = spark.createDataFrame([(p, 7) for p in prices], "price double, size long")
    trades = base.crossJoin(rows).select(*golden_trades(spark).columns)
    exact = float(sum(Fraction(p) for p in prices) / len(prices))
    for op in (bars.bars_1m, bars.bars_1d_intraday, bars.bars_1d_consolidated):
        assert math.isclose(op(trades).first()["vwap"], exact, rel_tol=4e-16)
