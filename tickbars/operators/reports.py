"""Data-quality and market-structure reports over trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import codes, rules, timecols
from tickbars.operators import bars, validate
from tickbars.schema import RAW_TRADE_COLUMNS

FILE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def file_date(name: str = "source_file"):
    """Date in the first 10 characters of a daily file name; null when they are not an ISO date."""
    c = F.col(name)
    return F.when(c.rlike(FILE_DATE_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def dedupe_trades(valid: DataFrame) -> DataFrame:
    """One row per trade: rows equal in ticker, time_ns and sequence_number are copies.

    Copies are equal in every column, so a distinct over all columns keeps
    one of each. It runs as a hash aggregate with map-side partial
    de-duplication (a subset key would have to carry the array column as an
    aggregation buffer, which forces a sort-based plan), and the shuffle
    hashes time and sequence number too, so a busy ticker spreads out.
    """
    return valid.select(*RAW_TRADE_COLUMNS).distinct()


def late_trade_report(valid: DataFrame) -> DataFrame:
    """Trades delivered in a file dated differently from their New York trade date."""
    dated = valid.select(
        "ticker",
        "time_ns",
        "sequence_number",
        "source_file",
        timecols.ny_date("time_ns").alias("trade_date"),
        file_date().alias("file_date"),
    )
    return dated.where(~F.col("trade_date").eqNullSafe(F.col("file_date"))).withColumn(
        "days_late", F.datediff("file_date", "trade_date")
    )


def venue_daily_volume(valid: DataFrame) -> DataFrame:
    """Prints and consolidated volume per New York trade date and venue, with each venue's share."""
    per_venue = (
        valid.withColumn("trade_date", timecols.ny_date("time_ns"))
        .groupBy("trade_date", "exchange")
        .agg(
            F.count(F.lit(1)).alias("prints"),
            F.coalesce(F.sum(F.when(rules.update_volume(), F.col("size"))), F.lit(0)).cast("long").alias("volume"),
        )
    )
    day_total = F.sum("volume").over(Window.partitionBy("trade_date"))
    return per_venue.withColumn("volume_share", F.try_divide(F.col("volume").cast("double"), day_total.cast("double")))


def condition_usage(valid: DataFrame) -> DataFrame:
    """How many valid trades carry each sale-condition code, with its label and exclusion sets."""
    counted = (
        valid.select(F.explode(F.array_distinct("conditions")).alias("code"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.select(
        F.col("code").cast("smallint").alias("code"),
        codes.condition_label("code").alias("label"),
        "rows",
        F.col("code").isin(*rules.INTRADAY_EXCLUDED).alias("in_intraday_exclusions"),
        F.col("code").isin(*rules.PRICE_EXCLUDED).alias("in_price_exclusions"),
        F.col("code").isin(*rules.VOLUME_EXCLUDED).alias("in_volume_exclusions"),
    )


def plan_backfill(files: DataFrame, cutoff: str) -> DataFrame:
    """Files to load up to `cutoff` (inclusive), newest first.

    `files` has one column `path`, which may repeat. The ordering window spans
    the file list only: one row per daily file. Later files are numbered last
    and left out after that, so names are checked by file, not by row.
    """
    dated = files.select("path").distinct().withColumn("file_date", file_date("path"))
    dated = dated.withColumn("_in_time", F.coalesce(F.col("file_date") <= F.to_date(F.lit(cutoff)), F.lit(False)))
    order = Window.orderBy(F.col("_in_time").desc(), F.col("path").desc())
    return dated.withColumn("load_order", F.row_number().over(order).cast("int")).where("_in_time").drop("_in_time")


# New York session boundaries, in microseconds after local midnight: 09:30 and 16:00.
REGULAR_OPEN_US = (9 * 60 + 30) * 60 * 1_000_000
REGULAR_CLOSE_US = 16 * 60 * 60 * 1_000_000


def vwap_by_session(valid: DataFrame) -> DataFrame:
    """VWAP per ticker, New York day and clock session of the trades allowed to update intraday bars.

    Sessions follow the New York clock: 'pre' before 09:30, 'regular' until
    16:00, 'post' after. `form_t_trades` counts prints with condition 12 (Form
    T / extended hours), so a regular-session count above zero shows where the
    condition and the clock disagree. Grouping by ticker, day and session is
    reduced map-side before the shuffle.
    """
    ts = timecols.timestamp_of("time_ns")
    local_us = F.pmod(timecols.ny_local_micros(ts), F.lit(timecols.US_PER_DAY))
    session = (
        F.when(local_us < REGULAR_OPEN_US, F.lit("pre"))
        .when(local_us < REGULAR_CLOSE_US, F.lit("regular"))
        .otherwise(F.lit("post"))
    )
    kept = valid.where(rules.update_intraday()).select(
        "ticker",
        timecols.ny_date_of_ts(ts).alias("trade_date"),
        session.alias("session"),
        "size",
        "price",
        rules.has_any("conditions", rules.DAY_EXCLUDED).alias("_form_t"),
    )
    agg = kept.groupBy("ticker", "trade_date", "session").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("size").alias("volume"),
        *bars.notional_sums(),
        F.count(F.when(F.col("_form_t"), F.lit(1))).alias("form_t_trades"),
    )
    return agg.select(
        "ticker",
        "trade_date",
        "session",
        "trades",
        "volume",
        bars.vwap("volume"),
        "form_t_trades",
    )


def bar_gaps(valid: DataFrame) -> DataFrame:
    """Minutes with a consolidated bar but no live bar, and what kept their trades out.

    One aggregation per ticker and minute computes the consolidated partial
    bar together with the number of trades allowed into the live bar, the
    corrected and zero-price-or-size prints, and which intraday-excluding
    conditions occurred. Those conditions are an 18-bit mask combined with
    `bit_or`, so the aggregation buffer stays constant however many trades a
    busy minute holds.
    """
    excluded = rules.INTRADAY_EXCLUDED
    positions = "map(" + ", ".join(f"{c}S, {i}" for i, c in enumerate(excluded)) + ")"
    mask = F.expr(
        f"aggregate(conditions, 0L, (acc, c) -> acc | coalesce(shiftleft(1L, try_element_at({positions}, c)), 0L))"
    )
    flagged = valid.withColumns(
        {
            "_live": F.coalesce(rules.update_intraday(), F.lit(False)),
            "_mask": mask,
            "_corrected": F.col("correction") != 0,
            "_zero": (F.col("price") == 0) | (F.col("size") == 0),
        }
    )
    extra = {
        "live_trades": F.count(F.when(F.col("_live"), F.lit(1))),
        "excluded_mask": F.bit_or("_mask"),
        "corrected_trades": F.count(F.when(F.col("_corrected"), F.lit(1))),
        "zero_price_or_size_trades": F.count(F.when(F.col("_zero"), F.lit(1))),
    }
    minutes = bars.consolidated_partial_bars(flagged, bars.MINUTE, extra=extra)
    finished = bars.finish_consolidated_bars(minutes, keep=list(extra))
    codes_sql = "array(" + ", ".join(f"{c}S" for c in excluded) + ")"
    present = F.expr(f"filter({codes_sql}, (c, i) -> shiftright(excluded_mask, i) & 1 = 1)")
    return finished.where(F.col("live_trades") == 0).select(
        "ticker",
        "time",
        "n",
        present.alias("excluded_conditions"),
        "corrected_trades",
        "zero_price_or_size_trades",
    )


def trade_corrections(valid: DataFrame, notices: DataFrame) -> DataFrame:
    """Corrected prints next to the prints they correct, as named by the correction notices.

    A print is known by ticker, time and sequence number; copies count once.
    A corrected print without a notice, or whose original was never
    delivered, keeps nulls for what is unknown.
    """
    key = ["ticker", "time_ns", "sequence_number"]
    prints = valid.select(*key, "price", "size", "correction").dropDuplicates(key)
    links = notices.select(*key, "original_time_ns", "original_sequence_number").distinct()
    originals = prints.select(
        "ticker",
        F.col("time_ns").alias("original_time_ns"),
        F.col("sequence_number").alias("original_sequence_number"),
        *[F.col(c).alias(f"original_{c}") for c in ("price", "size", "correction")],
    )
    corrected = prints.where("correction <> 0").join(links, key, "left")
    joined = corrected.join(originals, ["ticker", "original_time_ns", "original_sequence_number"], "left")
    facts = ["price", "size", "correction"]
    return joined.select(*key, *facts, "original_time_ns", "original_sequence_number", *[f"original_{c}" for c in facts])


def reporting_delays(valid: DataFrame) -> DataFrame:
    """Nanoseconds from the venue's or facility's clock to the consolidated tape, per New York day and venue.

    The percentiles are delays that occur, within a ten-thousandth of the
    asked share; their summaries merge, so a busy venue needs no sort.
    """
    delays = F.array(
        F.struct(F.lit("participant").alias("clock"), (F.col("time_ns") - F.col("time_participant_ns")).alias("delay")),
        F.struct(F.lit("trf").alias("clock"), (F.col("time_ns") - F.col("time_trf_ns")).alias("delay")),
    )
    rows = valid.select(timecols.ny_date("time_ns").alias("trade_date"), "exchange", F.inline(delays)).where("delay is not null")
    return rows.groupBy("trade_date", "exchange", "clock").agg(
        F.count("*").alias("delays"),
        F.count_if(F.col("delay") < 0).alias("negative"),
        F.max("delay").alias("max_ns"),
        F.percentile_approx("delay", 0.5, 10_000).alias("p50_ns"),
        F.percentile_approx("delay", 0.99, 10_000).alias("p99_ns"),
    )


def delivery_audit(raw_trades: DataFrame, raw_snapshots: DataFrame) -> DataFrame:
    """What each day's trade and snapshot files brought, and where the two disagree.

    Each feed is read once and reduced to one row per day and ticker. The two
    are then laid over each other: a ticker may be traded but not listed that
    day, or listed but not traded. `repeated_rows` are valid trade rows beyond
    the first of each trade.
    """
    key = ["day", "ticker"]
    valid = F.coalesce(validate.trade_is_valid(), F.lit(False))
    prints = (
        raw_trades.select(F.substring("source_file", 1, 10).alias("day"), "ticker", "time_ns", "sequence_number", valid.alias("valid"))
        .groupBy(*key, "time_ns", "sequence_number", "valid")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    traded = prints.groupBy(*key).agg(
        F.sum("rows").alias("trade_rows"),
        F.sum(F.when(F.col("valid"), 0).otherwise(F.col("rows"))).alias("invalid_rows"),
        F.sum(F.when(F.col("valid"), F.col("rows") - 1).otherwise(0)).alias("repeated_rows"),
        F.max(F.col("valid").cast("int")).alias("traded"),
        F.lit(0).alias("snapshot_rows"),
    )
    listed = raw_snapshots.groupBy(F.substring("snapshot_file", 1, 10).alias("day"), "ticker").agg(
        *[F.lit(0).alias(c) for c in ("trade_rows", "invalid_rows", "repeated_rows", "traded")], F.count(F.lit(1)).alias("snapshot_rows")
    )
    counts = ["trade_rows", "invalid_rows", "repeated_rows", "snapshot_rows"]
    both = traded.unionByName(listed).groupBy(*key).agg(*[F.sum(c).alias(c) for c in counts], F.max("traded").alias("traded"))
    return both.groupBy("day").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.count_if((F.col("traded") == 1) & (F.col("snapshot_rows") == 0)).alias("unlisted_tickers"),
        F.count_if((F.col("traded") == 0) & (F.col("snapshot_rows") > 0)).alias("untraded_tickers"),
    )
