"""Ticker reference history: latest attributes, changes, listing spans and market value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import timecols
from tickbars.schema import TICKER_COLUMNS

COMPARED_COLUMNS = [c for c in TICKER_COLUMNS if c not in ("ticker", "time")]


def one_row_per_snapshot(stored: DataFrame) -> DataFrame:
    """Drop repeated rows: a ticker has one row per snapshot date.

    Rows of one ticker and date are copies, so a distinct over all columns
    keeps one of each as a hash aggregate.
    """
    return stored.select(*TICKER_COLUMNS).distinct()


def snapshot_as_of(stored: DataFrame, as_of: str) -> DataFrame:
    """Each ticker's row from its latest snapshot dated on or before `as_of`."""
    eligible = stored.where(F.col("time") <= F.to_date(F.lit(as_of)))
    latest_first = Window.partitionBy("ticker").orderBy(F.col("time").desc())
    ranked = eligible.withColumn("_rank", F.row_number().over(latest_first))
    return ranked.where(F.col("_rank") == 1).select(*TICKER_COLUMNS)


def ticker_changes(stored: DataFrame) -> DataFrame:
    """One row per ticker, snapshot date and attribute that differs from its previous snapshot."""
    snaps = one_row_per_snapshot(stored)
    by_time = Window.partitionBy("ticker").orderBy("time")
    prev = snaps.select(
        "ticker",
        "time",
        F.lag("time").over(by_time).alias("previous_time"),
        *[F.col(c) for c in COMPARED_COLUMNS],
        *[F.lag(c).over(by_time).alias(f"_prev_{c}") for c in COMPARED_COLUMNS],
    ).where(F.col("previous_time").isNotNull())
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in COMPARED_COLUMNS])
    )
    return prev.select("ticker", "time", F.explode(changed).alias("field"), "previous_time")


def ticker_listing_spans(stored: DataFrame) -> DataFrame:
    """First and last snapshot date per ticker, days present, and snapshot days missed in between.

    Snapshot dates of the whole table get a running index (one row per
    snapshot day, so the ordering window is small); the days between a
    ticker's first and last date are then a difference of two indexes.
    """
    snaps = stored.select("ticker", "time").distinct()
    per_ticker = snaps.groupBy("ticker").agg(
        F.min("time").alias("first_date"),
        F.max("time").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("snapshots"),
    )
    days = snaps.select("time").distinct().withColumn("_idx", F.row_number().over(Window.orderBy("time")))
    first_idx = days.select(F.col("time").alias("first_date"), F.col("_idx").alias("_first_idx"))
    last_idx = days.select(F.col("time").alias("last_date"), F.col("_idx").alias("_last_idx"))
    spans = per_ticker.join(first_idx, "first_date").join(last_idx, "last_date")
    between = F.col("_last_idx") - F.col("_first_idx") - F.lit(1)
    present_between = F.greatest(F.col("snapshots") - F.lit(2), F.lit(0))
    missed = F.when(F.col("first_date") == F.col("last_date"), F.lit(0)).otherwise(between - present_between)
    return spans.select("ticker", "first_date", "last_date", "snapshots", missed.cast("int").alias("missed"))


def daily_market_cap(daily_bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Daily close times weighted shares outstanding from the latest snapshot on or before that day.

    An as-of join without pairs: bars and snapshots are unioned per ticker and
    ordered by date (snapshots first on a tie), and each bar takes the last
    snapshot seen so far. Each ticker's partition holds one row per day.
    """
    bars = daily_bars.select(
        "ticker",
        timecols.ny_date_of_ts(F.col("time")).alias("date"),
        F.lit(1).alias("_kind"),
        "close",
        F.lit(None).cast("struct<time:date,wso:double>").alias("_snap"),
    )
    snaps = one_row_per_snapshot(stored).select(
        "ticker",
        F.col("time").alias("date"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("double").alias("close"),
        F.struct(F.col("time").alias("time"), F.col("weighted_shares_outstanding").alias("wso")).alias("_snap"),
    )
    upto = Window.partitionBy("ticker").orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = bars.unionByName(snaps).withColumn("_latest", F.last("_snap", ignorenulls=True).over(upto))
    wso = F.col("_latest.wso")
    return merged.where(F.col("_kind") == 1).select(
        "ticker",
        "date",
        "close",
        wso.alias("weighted_shares_outstanding"),
        (F.col("close") * wso).alias("market_cap"),
    )


def attributes_on_days(days: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Text attributes of each (ticker, date) from the ticker's latest snapshot on or before that date.

    Days are unioned with one row per snapshot and take the last snapshot
    seen, so a ticker's window holds one row per day. The attributes come as
    one struct, `reference`, which is null before the first snapshot.
    """
    nothing = F.lit(None).cast("struct<" + ",".join(f"{c}:string" for c in columns) + ">")
    asked = days.select("ticker", "date", F.lit(1).alias("_kind"), nothing.alias("_snap"))
    known = stored.select("ticker", F.col("time").alias("date"), *columns).distinct()
    snaps = known.select("ticker", "date", F.lit(0).alias("_kind"), F.struct(*columns).alias("_snap"))
    upto = Window.partitionBy("ticker").orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = asked.unionByName(snaps).withColumn("reference", F.last("_snap", ignorenulls=True).over(upto))
    return seen.where(F.col("_kind") == 1).select("ticker", "date", "reference")


def bars_with_reference(minute_bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Minute bars with name, primary exchange and type from the latest snapshot on or before their day.

    Attributes are found once per ticker and day and then joined to the
    minute bars, so no window ever holds a busy ticker's minute bars.
    """
    columns = ["name", "primary_exchange", "type"]
    dated = minute_bars.withColumn("_date", timecols.ny_date_of_ts(F.col("time")))
    days = dated.select("ticker", F.col("_date").alias("date")).distinct()
    found = attributes_on_days(days, stored, columns).select("ticker", F.col("date").alias("_date"), F.col("reference").alias("_ref"))
    joined = dated.join(found, ["ticker", "_date"], "left")
    return joined.select(*minute_bars.columns, *[F.col(f"_ref.{c}").alias(c) for c in columns])
