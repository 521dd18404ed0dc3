"""Thirteen hand-written trades (made up for the tests) and the bars they must give.

Times are New York local; tape 1 and exchange 10 throughout.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from zoneinfo import ZoneInfo

from tickbars.schema import RAW_TRADE_SCHEMA

NY = ZoneInfo("America/New_York")


def ny_ns(text: str) -> int:
    """Epoch nanoseconds of a New York local time with up to nine fractional digits."""
    whole, _, frac = text.partition(".")
    dt = datetime.strptime(whole, "%Y-%m-%d %H:%M:%S").replace(tzinfo=NY)
    return int(dt.timestamp()) * 10**9 + int((frac + "000000000")[:9])


# seq, ticker, New York time, price, size, conditions, correction, and the expected
# update_intraday, update_day, price_eligible and update_volume flags.
GOLDEN = [
    (1, "AAA", "2024-01-02 08:00:00", 9.0, 100, [12], 0, True, False, True, True),
    (3, "AAA", "2024-01-02 09:30:00.000000100", 10.0, 100, [], 0, True, True, True, True),
    (2, "AAA", "2024-01-02 09:30:00.000000900", 12.0, 50, [37], 0, True, True, False, True),
    (4, "AAA", "2024-01-02 09:30:20", 99.0, 100, [], 1, False, False, True, True),
    (5, "AAA", "2024-01-02 09:30:30", 50.0, 200, [16], 0, False, False, False, False),
    (6, "AAA", "2024-01-02 09:30:59.999999999", 11.0, 100, [14], 0, True, True, True, True),
    (7, "AAA", "2024-01-02 09:30:59.999999999", 10.5, 150, [], 0, True, True, True, True),
    (8, "AAA", "2024-01-02 09:31:00", 0.0, 100, [], 0, False, False, True, True),
    (9, "AAA", "2024-01-02 09:32:00", 13.0, 0, [], 0, False, False, True, True),
    (10, "AAA", "2024-01-02 16:00:00", 11.5, 100, [38], 0, False, False, True, False),
    (11, "AAA", "2024-01-02 19:30:00", 8.0, 100, [12, 37], 0, True, False, False, True),
    (12, "BBB", "2024-03-10 12:00:00", 20.0, 10, [13], 0, True, True, True, True),
    (13, "BBB", "2024-03-11 00:30:00", 21.0, 10, [40], 0, False, False, True, True),
]


def golden_rows(source_file: str = "2024-01-02.csv.zst"):
    rows = []
    for seq, ticker, t, price, size, conds, corr, *_ in GOLDEN:
        ns = ny_ns(t)
        rows.append((seq, 1, Decimal(seq), ticker, ns, ns - 1000, None, price, size, conds, corr, 10, None, source_file))
    return rows


def golden_trades(spark, source_file: str = "2024-01-02.csv.zst"):
    return spark.createDataFrame(golden_rows(source_file), RAW_TRADE_SCHEMA)


# Expected bars: (ticker, bucket start in epoch seconds, open, high, low, close, volume, vwap, count).
BARS_1M = [
    ("AAA", 1704200400, 9.0, 9.0, 9.0, 9.0, 100, 9.0, 1),
    ("AAA", 1704205800, 10.0, 12.0, 10.0, 10.5, 400, 10.6875, 4),
    ("AAA", 1704241800, 8.0, 8.0, 8.0, 8.0, 100, 8.0, 1),
    ("BBB", 1710086400, 20.0, 20.0, 20.0, 20.0, 10, 20.0, 1),
]
BARS_1D = [
    ("AAA", 1704171600, 10.0, 12.0, 10.0, 10.5, 400, 10.6875, 4),
    ("BBB", 1710046800, 20.0, 20.0, 20.0, 20.0, 10, 20.0, 1),
]
BARS_1D_INTRADAY = [
    ("AAA", 1704171600, 9.0, 12.0, 8.0, 8.0, 600, 5975 / 600, 6),
    ("BBB", 1710046800, 20.0, 20.0, 20.0, 20.0, 10, 20.0, 1),
]
BARS_1M_CONSOLIDATED = [
    ("AAA", 1704200400, 9.0, 9.0, 9.0, 9.0, 100, 9.0, 1),
    ("AAA", 1704205800, 10.0, 99.0, 10.0, 10.5, 500, 24175 / 700, 6),
    ("AAA", 1704205920, 13.0, 13.0, 13.0, 13.0, 0, None, 1),
    ("AAA", 1704229200, 11.5, 11.5, 11.5, 11.5, 0, 11.5, 1),
    ("BBB", 1710086400, 20.0, 20.0, 20.0, 20.0, 10, 20.0, 1),
    ("BBB", 1710131400, 21.0, 21.0, 21.0, 21.0, 10, 21.0, 1),
]
BARS_1D_CONSOLIDATED = [
    ("BBB", 1710046800, 20.0, 20.0, 20.0, 20.0, 10, 20.0, 1),
    ("BBB", 1710129600, 21.0, 21.0, 21.0, 21.0, 10, 21.0, 1),
]
EXPORT_0930 = ("500", "34.5357", "10", "10.5", "99", "10", 1704205800000, 6)
