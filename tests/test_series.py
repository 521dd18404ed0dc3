"""Last sales, minute series and the index on small tables made up for the tests."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from golden import NY, ny_ns
from tickbars.functions import rules
from tickbars.operators import series

TRADE = "ticker string, time_ns long, sequence_number long, price double, conditions array<smallint>"


def followed(rows: list[tuple]) -> list[tuple]:
    """The last sale after each trade, by following each day's trades one by one."""
    standing: dict[tuple, float | None] = {}
    out = []
    for ticker, time_ns, number, price, conditions in sorted(rows, key=lambda r: r[:3]):
        day = ticker, datetime.datetime.fromtimestamp(time_ns // 10**9, NY).date()
        last = standing.setdefault(day, None)
        if not set(conditions) & set(rules.PRICE_EXCLUDED) and (last is None or not set(conditions) & set(rules.FIRST_SALE_ONLY)):
            standing[day] = last = price
        out.append((ticker, time_ns, number, price, last))
    return out


def test_last_sale_equals_following_each_trade(spark):
    chosen = random.Random(2)
    start = ny_ns("2024-03-08 23:40:00")
    rows = []
    for n in range(3000):  # two tickers over a midnight, with quiet slices and equal times
        time_ns = start + chosen.randrange(100) * 31_000_000_000
        conditions = chosen.choice([[], [10], [32, 14], [2], [33, 7], [37], [22], [10], [2], [2]])
        rows.append((chosen.choice("AB"), time_ns, n, float(chosen.randrange(100)), conditions))
    rows += rows[:50]  # copies
    found = series.running_last_sale(spark.createDataFrame(rows, TRADE).repartition(5)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(followed(rows), key=repr)


def test_minute_series_across_the_clock_change(spark):
    at = {"2024-03-08 08:15": 5.0, "2024-03-08 09:31": 6.0, "2024-03-11 09:30": 7.0, "2024-03-12 17:00": 8.0}
    rows = [("A", ny_ns(t + ":00") // 10**9, close, 10, 2) for t, close in at.items()]
    bars = spark.createDataFrame(rows, "ticker string, s long, close double, volume long, count long").withColumn("time", F.timestamp_seconds("s"))
    found = series.fill_minute_series(bars).select(F.unix_seconds("time").alias("s"), "close", "volume", "count").collect()
    by_time = {datetime.datetime.fromtimestamp(r["s"], NY).strftime("%Y-%m-%d %H:%M"): tuple(r)[1:] for r in found}
    assert len(found) == len(by_time) == 3 * 390
    assert by_time["2024-03-08 09:30"] == (5.0, 0, 0) and by_time["2024-03-08 09:31"] == (6.0, 10, 2) and by_time["2024-03-08 15:59"] == (6.0, 0, 0)
    assert by_time["2024-03-11 09:30"] == (7.0, 10, 2) and by_time["2024-03-12 15:59"] == (None, 0, 0)
    # the minutes are laid out after the bars are sorted, so no task sorts all of them
    plan = series.fill_minute_series(bars)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Generate") < plan.index("Window")


def test_bad_prints_equal_looking_around_each_trade(spark):
    chosen = random.Random(5)
    start = ny_ns("2024-03-08 23:00:00")
    rows = []
    for ticker, trades, minutes in (("A", 900, 90), ("B", 60, 90), ("C", 12, 1), ("D", 1, 1)):  # busy and quiet, over a midnight
        for n in range(trades):
            price = chosen.choice([50.0, 50.2, 50.3, 49.9, 51.0, 20.0, -50.0])
            rows.append((ticker, start + chosen.randrange(minutes * 60) * 10**9, n, price, []))
    days = {}
    for r in rows:
        days.setdefault((r[0], datetime.datetime.fromtimestamp(r[1] // 10**9, NY).date()), []).append(r)
    expected = []
    for day in days.values():
        day.sort(key=lambda r: r[1:3])
        for at, row in enumerate(day):
            around = sorted(r[3] for r in day[max(0, at - 10) : at] + day[at + 1 : at + 11])
            if around and abs(row[3] - around[(len(around) - 1) // 2]) > 0.01 * abs(around[(len(around) - 1) // 2]):
                expected.append((*row[:4], around[(len(around) - 1) // 2]))
    trades = spark.createDataFrame(rows + rows[:40], TRADE).withColumns({"size": F.lit(1), "correction": F.lit(0)})
    found = series.find_bad_prints(trades.repartition(5)).collect()
    assert len(found) > 100 and sorted(map(tuple, found)) == sorted(expected)


def test_official_close_comes_from_the_listing_venue_of_the_day(spark):
    day = "2024-03-08 16:00:0"
    rows = [  # second, venue, price, conditions
        ("A", 0, 10, 5.0, []), ("A", 1, 10, 6.0, [15]), ("A", 2, 12, 7.0, [15]), ("A", 3, 12, 8.0, []),
        ("B", 0, 12, 1.0, []), ("B", 1, 12, 2.0, [12]), ("B", 2, 10, 3.0, [38]), ("C", 0, 10, 4.0, [15]),
    ]
    made = [(t, ny_ns(f"{day}{s}"), s, price, conditions, venue) for t, s, venue, price, conditions in rows]
    trades = spark.createDataFrame(made, TRADE + ", exchange tinyint").withColumns({"size": F.lit(1), "correction": F.lit(0)})
    moved = [("A", "2024-03-01", "XTWO"), ("A", "2024-03-08", "XONE"), ("A", "2024-03-09", "XTWO"), ("B", "2024-03-01", "")]
    stored = spark.createDataFrame(moved, "ticker string, day string, primary_exchange string").withColumn("time", F.to_date("day"))
    venues = spark.createDataFrame([(10, "XONE"), (12, "")], "id int, mic string")
    found = series.closing_prices(trades, stored, venues).collect()
    assert {(r["ticker"], r["close"], r["source"]) for r in found} == {("A", 6.0, "official"), ("B", 1.0, "last")}
