"""Open/high/low/close/volume bars with a volume-weighted average price.

Bars are computed in two steps. A *partial* bar holds mergeable state for one
ticker and bucket: open and close with the trade-order key that chose them,
high, low, volume, the notional sum(price * size) and the row count. The
notional is an exact decimal for prices of up to ten places; what finer or huge
prices hold beyond that is summed beside it as a double. Partials from any split of the trades merge exactly
(`merge_partials`), which is what incremental loads, upserts, streaming and
compaction rely on. `finish_bars` turns merged partials into the published
columns.

Trade order is (time_ns, sequence_number). It is packed into one decimal key,
offset-in-bucket * 2^64 + (sequence_number + 2^63), so that `min_by`/`max_by`
run as hash aggregates with map-side partial aggregation: a ticker holding a
third of all rows is reduced inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import rules, timecols
from tickbars.schema import BAR_COLUMNS, CONSOLIDATED_BAR_COLUMNS

MINUTE = "minute"
DAY = "day"

# Ten decimal places, below 10^17.
PRICE_DECIMAL = "decimal(27,10)"
SIZE_DECIMAL = "decimal(10,0)"
KEY_DECIMAL = "decimal(38,0)"


def _two_pow_64() -> Column:
    return F.expr("CAST(18446744073709551616 AS DECIMAL(20,0))")


def _two_pow_63() -> Column:
    return F.expr("CAST(9223372036854775808 AS DECIMAL(19,0))")

PARTIAL_COLUMNS = [
    "ticker",
    "time",
    "open",
    "open_key",
    "high",
    "low",
    "close",
    "close_key",
    "volume",
    "notional",
    "notional_rest",
    "count",
]
CONSOLIDATED_PARTIAL_COLUMNS = PARTIAL_COLUMNS[:-1] + ["size_total", "n"]


def bucket_start_ns(grain: str) -> Column:
    """Epoch nanoseconds of the start of the trade's bucket."""
    if grain == MINUTE:
        return timecols.minute_start_ns("time_ns")
    if grain == DAY:
        return timecols.epoch_ns_of_ts(timecols.ny_day_start("time_ns"))
    raise ValueError(f"unknown bar grain {grain!r}")


def order_key(bucket_ns: Column) -> Column:
    """Trade order within a bucket, packed into one decimal."""
    offset = (F.col("time_ns") - bucket_ns).cast("decimal(18,0)")
    return (offset * _two_pow_64() + (F.col("sequence_number").cast("decimal(20,0)") + _two_pow_63())).cast(KEY_DECIMAL)


def notional_sums() -> list[Column]:
    """Sum of price * size, in two columns: exact to ten places of the price, and the rest of each price."""
    rounded = F.col("price").try_cast(PRICE_DECIMAL)
    rest = F.col("price") - F.coalesce(rounded.cast("double"), F.lit(0.0))
    return [
        F.sum(rounded * F.col("size").cast(SIZE_DECIMAL)).alias("notional"),
        F.sum(rest * F.col("size")).alias("notional_rest"),
    ]


def vwap(volume: str) -> Column:
    """Notional of merged sums over the volume in the named column; null when that is zero."""
    notional = F.coalesce(F.col("notional").cast("double"), F.lit(0.0)) + F.col("notional_rest")
    return F.try_divide(notional, F.col(volume).cast("double")).alias("vwap")


def _keyed(trades: DataFrame, grain: str) -> DataFrame:
    bucket = bucket_start_ns(grain)
    return trades.withColumn("_bucket_ns", bucket).withColumn("_key", order_key(F.col("_bucket_ns")))


def _bucket_time() -> Column:
    return F.timestamp_micros(F.call_function("div", F.col("_bucket_ns"), F.lit(timecols.NS_PER_US))).alias("time")


def partial_bars(trades: DataFrame, grain: str, by: list[str] | None = None) -> DataFrame:
    """Partial live bars of the given trades (already filtered by the bar's rule).

    `by` adds grouping columns, such as the delivering file, to keep one
    partial per load.
    """
    keyed = _keyed(trades, grain)
    key, price = F.col("_key"), F.col("price")
    extra = list(by or [])
    agg = keyed.groupBy("ticker", "_bucket_ns", *extra).agg(
        F.min_by(price, key).alias("open"),
        F.min(key).alias("open_key"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, key).alias("close"),
        F.max(key).alias("close_key"),
        F.sum("size").alias("volume"),
        *notional_sums(),
        F.count(F.lit(1)).alias("count"),
    )
    return agg.select("ticker", _bucket_time(), *PARTIAL_COLUMNS[2:], *extra)


def consolidated_partial_bars(
    trades: DataFrame, grain: str, extra: dict[str, Column] | None = None, by: list[str] | None = None
) -> DataFrame:
    """Partial consolidated-tape bars: one eligibility rule per field, no row filter.

    Open and close follow the high/low rule and high and low the last-price
    rule (the rules are identical, so the pairing does not change results).
    `extra` adds named aggregates computed in the same pass, `by` grouping columns.
    """
    keyed = _keyed(trades, grain)
    key, price = F.col("_key"), F.col("price")
    hl = rules.update_high_low()
    last = rules.update_last()
    vol = rules.update_volume()
    hl_key = F.when(hl, key)
    agg = keyed.groupBy("ticker", "_bucket_ns", *(by or [])).agg(
        F.min_by(price, hl_key).alias("open"),
        F.min(hl_key).alias("open_key"),
        F.max(F.when(last, price)).alias("high"),
        F.min(F.when(last, price)).alias("low"),
        F.max_by(price, hl_key).alias("close"),
        F.max(hl_key).alias("close_key"),
        F.sum(F.when(vol, F.col("size"))).alias("volume"),
        *notional_sums(),
        F.sum("size").alias("size_total"),
        F.count(F.lit(1)).alias("n"),
        *[c.alias(name) for name, c in (extra or {}).items()],
    )
    return agg.select("ticker", _bucket_time(), *CONSOLIDATED_PARTIAL_COLUMNS[2:], *(extra or {}), *(by or []))


def merge_partials(partials: DataFrame, consolidated: bool = False, by: list[str] | None = None) -> DataFrame:
    """Merge partial bars of one ticker and bucket into one exact partial.

    The result does not depend on how trades were split into partials or on
    the order of the partial rows. `by` adds grouping columns, such as the load.
    """
    sums = ["size_total", "n"] if consolidated else ["count"]
    agg = partials.groupBy("ticker", "time", *(by or [])).agg(
        F.min_by("open", "open_key").alias("open"),
        F.min("open_key").alias("open_key"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "close_key").alias("close"),
        F.max("close_key").alias("close_key"),
        F.sum("volume").alias("volume"),
        F.sum("notional").alias("notional"),
        F.sum("notional_rest").alias("notional_rest"),
        *[F.sum(c).alias(c) for c in sums],
    )
    return agg.select(*(CONSOLIDATED_PARTIAL_COLUMNS if consolidated else PARTIAL_COLUMNS), *(by or []))


def rollup_to_days(minute_partials: DataFrame, consolidated: bool = False, by: list[str] | None = None) -> DataFrame:
    """Daily partial bars from minute partials (New York days).

    A minute key becomes a day key by adding the minute's offset from New York
    midnight, so the day's open and close are exactly those of its trades.
    """
    day_start = timecols.ny_day_start_of_ts(F.col("time"))
    shift = (timecols.epoch_ns_of_ts(F.col("time")) - timecols.epoch_ns_of_ts(day_start)).cast("decimal(18,0)") * _two_pow_64()
    shifted = minute_partials.withColumns(
        {
            "time": day_start,
            "open_key": (F.col("open_key") + shift).cast(KEY_DECIMAL),
            "close_key": (F.col("close_key") + shift).cast(KEY_DECIMAL),
        }
    )
    return merge_partials(shifted, consolidated, by)


def days_from_minute_bars(minute_bars: DataFrame) -> DataFrame:
    """Daily bars from one-row-per-minute bars: open of the earliest minute, close of the latest.

    Minutes are unique per ticker, so the minute start orders them and the
    roll-up needs no trade-order keys.
    """
    day = timecols.ny_day_start_of_ts(F.col("time"))
    agg = minute_bars.groupBy("ticker", day.alias("time")).agg(
        F.min_by("open", "time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "time").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("notional").alias("notional"),
        F.sum("notional_rest").alias("notional_rest"),
        F.sum("count").alias("count"),
    )
    return finish_bars(agg.withColumns({"open_key": F.lit(None), "close_key": F.lit(None)}))


def finish_bars(partials: DataFrame) -> DataFrame:
    """Published live bars from one-row-per-key partials."""
    return partials.select(
        "ticker",
        "time",
        "open",
        "high",
        "low",
        "close",
        F.col("volume").cast("long").alias("volume"),
        vwap("volume"),
        F.col("count").cast("long").alias("count"),
    )


def finish_consolidated_bars(partials: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Published consolidated bars from one-row-per-key partials.

    VWAP covers every trade and is null when their sizes sum to zero. Bars
    whose final open, high, low or close is zero or missing are dropped, so
    this filter runs only after all partials are merged.
    """
    out = partials.select(
        "ticker",
        "time",
        "open",
        "high",
        "low",
        "close",
        F.coalesce(F.col("volume"), F.lit(0)).cast("long").alias("volume"),
        vwap("size_total"),
        F.col("n").cast("long").alias("n"),
        *(keep or []),
    )
    nonzero = (F.col("open") != 0) & (F.col("high") != 0) & (F.col("low") != 0) & (F.col("close") != 0)
    return out.where(nonzero).select(*CONSOLIDATED_BAR_COLUMNS, *(keep or []))


# ---------------------------------------------------------------- the published bar tables


def intraday_trades(valid: DataFrame) -> DataFrame:
    """Valid trades allowed to update intraday bars."""
    return valid.where(rules.update_intraday())


def day_trades(valid: DataFrame) -> DataFrame:
    """Valid trades allowed to update daily bars."""
    return valid.where(rules.update_day())


def bars_1m(valid: DataFrame) -> DataFrame:
    """One-minute bars from trades allowed to update intraday bars."""
    return finish_bars(partial_bars(intraday_trades(valid), MINUTE)).select(*BAR_COLUMNS)


def bars_1d(valid: DataFrame) -> DataFrame:
    """New York daily bars from trades allowed to update daily bars (condition 12 excluded)."""
    return finish_bars(partial_bars(day_trades(valid), DAY)).select(*BAR_COLUMNS)


def bars_1d_intraday(valid: DataFrame) -> DataFrame:
    """New York daily bars rolled up from the one-minute bars, extended hours included."""
    minutes = partial_bars(intraday_trades(valid), MINUTE)
    return days_from_minute_bars(minutes).select(*BAR_COLUMNS)


def bars_1m_consolidated(valid: DataFrame) -> DataFrame:
    """One-minute bars under consolidated-tape rules."""
    return finish_consolidated_bars(consolidated_partial_bars(valid, MINUTE))


def bars_1d_consolidated(valid: DataFrame) -> DataFrame:
    """New York daily bars under consolidated-tape rules."""
    return finish_consolidated_bars(consolidated_partial_bars(valid, DAY))


def bar_revisions(valid: DataFrame) -> DataFrame:
    """Each daily bar as it was known after every file that brought trades of its day, files in name order.

    Trades are reduced to one partial bar per file first. Partials merge
    exactly, so a revision is the running merge of those up to its file, and a
    window holds one row per file that reached the day.
    """
    per_file = partial_bars(day_trades(valid), DAY, by=["source_file"])
    day = Window.partitionBy("ticker", "time").orderBy("source_file")
    upto = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = per_file.select(
        "ticker",
        "time",
        "source_file",
        F.row_number().over(day).alias("revision"),
        F.min_by("open", "open_key").over(upto).alias("open"),
        F.max_by("close", "close_key").over(upto).alias("close"),
        F.max("high").over(upto).alias("high"),
        F.min("low").over(upto).alias("low"),
        *[F.sum(c).over(upto).alias(c) for c in ("volume", "notional", "notional_rest", "count")],
    )
    return merged.select("ticker", "time", "source_file", "revision", *["open", "high", "low", "close", "volume"], vwap("volume"), "count")
