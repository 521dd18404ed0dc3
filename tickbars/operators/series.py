"""Prices over time: last sales, closing prices, prints out of line, gapless minute series and a market index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import rules, timecols
from tickbars.operators import bars, tickers

#: Trades are followed in slices of this length, which always lie within one New York day.
SLICE_NS = 5 * timecols.NS_PER_MINUTE
#: A price is compared with so many trades on either side, and may differ from their median by this share.
NEIGHBOURS = 10
MOST_DEVIATION = 0.01
OPEN_MINUTE, SESSION_MINUTES = 9 * 60 + 30, 390


def running_last_sale(valid: DataFrame) -> DataFrame:
    """Each trade with the last sale price that stands after it, on its ticker and New York day.

    Most trades set the price. Some only set it while the day has none, so the
    price after a trade is that of the latest ordinary trade, or else that of
    the day's first conditional one. Both can be found from summaries: each
    slice of a day is followed by itself, and takes what stood before it from
    a running summary with one row per slice. A busy ticker's day is spread
    over many tasks.
    """
    ordinary = rules.sets_last_sale() & ~rules.sets_first_sale_only()
    opening = rules.sets_last_sale() & rules.sets_first_sale_only()
    rows = valid.select(
        "ticker",
        "time_ns",
        "sequence_number",
        "price",
        timecols.floor_div(F.col("time_ns"), SLICE_NS).alias("slice"),
        F.when(ordinary, F.col("price")).alias("sale"),
        F.when(opening, F.col("price")).alias("first_sale"),
    )
    order = F.struct("time_ns", "sequence_number")
    slices = rows.where("sale is not null or first_sale is not null").groupBy("ticker", "slice").agg(
        F.max_by("sale", F.when(F.col("sale").isNotNull(), order)).alias("sale"),
        F.min_by("first_sale", F.when(F.col("first_sale").isNotNull(), order)).alias("first_sale"),
    )
    # every slice of a day with a trade gets what stood before it, whether it sets a price or not
    slices = rows.select("ticker", "slice").distinct().join(slices, ["ticker", "slice"], "left")
    day = timecols.ny_date(F.col("slice") * SLICE_NS)
    earlier = Window.partitionBy("ticker", day).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(
        "ticker",
        "slice",
        F.last("sale", ignorenulls=True).over(earlier).alias("sale_before"),
        F.first("first_sale", ignorenulls=True).over(earlier).alias("first_before"),
    )
    within = Window.partitionBy("ticker", "slice").orderBy("time_ns", "sequence_number")
    within = within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    followed = rows.withColumns(
        {
            "sale": F.last("sale", ignorenulls=True).over(within),
            "first_sale": F.first("first_sale", ignorenulls=True).over(within),
        }
    )
    standing = F.coalesce("sale", "sale_before", "first_before", "first_sale")
    return followed.join(before, ["ticker", "slice"]).select("ticker", "time_ns", "sequence_number", "price", standing.alias("last_price"))


def closing_prices(valid: DataFrame, stored: DataFrame, venues: DataFrame) -> DataFrame:
    """Closing price of each ticker and New York day: the listing venue's official close, else the last sale.

    A ticker is listed where its latest snapshot by that day says. Trades are
    reduced to one row per ticker, day and venue before that is looked up.
    """
    keyed = valid.withColumn("_bucket_ns", bars.bucket_start_ns(bars.DAY))
    key = bars.order_key(F.col("_bucket_ns"))
    latest = []
    for name, counts in (("official", rules.official_close()), ("last", rules.update_day())):
        own = F.when(counts, key)
        latest += [F.max_by("price", own).alias(name), F.max(own).alias(f"{name}_key")]
    closes = keyed.groupBy("ticker", "_bucket_ns", "exchange").agg(*latest).where("official_key is not null or last_key is not null")
    closes = closes.withColumn("date", timecols.ny_date("_bucket_ns"))
    # `exchange` is a tinyint, so at most 256 venues are sent to the tasks
    mics = venues.where(F.col("id").between(-128, 127) & (F.col("mic") != "")).select(F.col("id").cast("tinyint").alias("exchange"), "mic")
    listed = tickers.attributes_on_days(closes.select("ticker", "date").distinct(), stored, ["primary_exchange"])
    placed = closes.join(F.broadcast(mics), "exchange", "left").join(listed, ["ticker", "date"], "left")
    at_home = F.col("mic") == F.col("reference.primary_exchange")
    days = placed.groupBy("ticker", "date").agg(
        F.max_by("official", F.when(at_home, F.col("official_key"))).alias("official"), F.max_by("last", "last_key").alias("last")
    )
    source = F.when(F.col("official").isNotNull(), "official").otherwise("last")
    return days.select("ticker", "date", F.coalesce("official", "last").alias("close"), source.alias("source")).where("close is not null")


def find_bad_prints(valid: DataFrame) -> DataFrame:
    """Trades of the live bars whose price is more than 1 % off the median of the trades around them.

    A trade is compared with the ten before and the ten after it on its ticker
    and New York day, or as many as there are; of two middle prices the lower
    counts. Copies count once. Days are searched in short slices, so a busy
    ticker spreads over many tasks. Only trades near the ends of a slice need
    others: those follow in a second pass over the ends of all slices.
    """
    key = ["ticker", "slice", "time_ns", "sequence_number"]
    trades = bars.intraday_trades(valid).withColumn("slice", timecols.floor_div(F.col("time_ns"), SLICE_NS))
    trades = trades.select(*key, "price").repartition("ticker", "slice").dropDuplicates(key)

    def with_neighbours(rows: DataFrame, *part) -> DataFrame:
        order = Window.partitionBy("ticker", *part).orderBy("time_ns", "sequence_number")
        sides = [order.rowsBetween(-NEIGHBOURS, -1), order.rowsBetween(1, NEIGHBOURS)]
        return rows.withColumn("around", F.concat(*[F.collect_list("price").over(side) for side in sides]))

    whole = Window.partitionBy("ticker", "slice")
    before = F.row_number().over(whole.orderBy("time_ns", "sequence_number")) - 1
    placed = with_neighbours(trades, "slice").withColumn("before", before)
    placed = placed.withColumn("to_end", F.least("before", F.count(F.lit(1)).over(whole) - 1 - F.col("before")))
    ends = placed.where(F.col("to_end") < 2 * NEIGHBOURS)
    ends = with_neighbours(ends, timecols.ny_date("time_ns")).where(F.col("to_end") < NEIGHBOURS)
    compared = placed.where(F.col("to_end") >= NEIGHBOURS).unionByName(ends)
    middle = F.call_function("div", F.size("around") - 1, F.lit(2)).cast("int")
    median = F.when(F.size("around") > 0, F.get(F.array_sort("around"), middle))
    found = compared.select("ticker", "time_ns", "sequence_number", "price", median.alias("median"))
    return found.where(F.abs(F.col("price") - F.col("median")) > MOST_DEVIATION * F.abs("median"))


def fill_minute_series(minute_bars: DataFrame) -> DataFrame:
    """One row per minute of the regular session (09:30 to 15:59 New York) for each ticker and day with a bar.

    A minute without a bar keeps the close of the latest earlier bar of that
    day, early ones included, and has no volume. Each bar yields the session's
    minutes up to the next one, and a day's first bar also those before it, so
    only bars are sorted, never the minutes laid out from them.
    """
    dated = minute_bars.withColumn("date", timecols.ny_date_of_ts(F.col("time")))
    local_open = F.unix_date("date").cast("long") * timecols.US_PER_DAY + OPEN_MINUTE * 60 * 1_000_000
    first = F.unix_micros(F.to_utc_timestamp(F.timestamp_micros(local_open), timecols.NEW_YORK))
    minute = F.call_function("div", F.unix_micros("time") - first, F.lit(60_000_000)).cast("int")
    day = Window.partitionBy("ticker", "date").orderBy("time")
    placed = dated.select("ticker", "date", "time", "close", "volume", "count", first.alias("first"), minute.alias("own"))
    placed = placed.withColumns({"earlier": F.lag("own").over(day), "next": F.lead("own").over(day)})
    start = F.when(F.col("earlier").isNull(), F.lit(0)).otherwise(F.greatest("own", F.lit(0)))
    end = F.least(F.coalesce(F.col("next") - 1, F.lit(SESSION_MINUTES - 1)), F.lit(SESSION_MINUTES - 1))
    spans = placed.withColumns({"start": start, "end": end}).where("start <= end")
    laid = spans.withColumn("minute", F.explode(F.sequence("start", "end")))
    return laid.select(
        "ticker",
        F.timestamp_micros(F.col("first") + F.col("minute").cast("long") * 60_000_000).alias("time"),
        F.when(F.col("minute") >= F.col("own"), F.col("close")).alias("close"),
        *[F.when(F.col("minute") == F.col("own"), F.col(c)).otherwise(F.lit(0)).cast("long").alias(c) for c in ("volume", "count")],
    )


def market_index(daily_bars: DataFrame, stored: DataFrame) -> DataFrame:
    """A daily index of all tickers, weighted by market value: members, growth over the day before, and level from 100.

    A ticker is a member on a day if it closed on that day and on the one
    before, with shares known by then. Shares come with the earlier close, so
    news of the day does not move its own index. Growth is summed up per day
    in parallel; only one row per day reaches the chained product.
    """
    valued = tickers.daily_market_cap(daily_bars, stored)
    days = Window.partitionBy("ticker").orderBy("date")
    shares = F.col("weighted_shares_outstanding")
    pairs = valued.select(
        "date",
        "close",
        *[F.lag(c).over(days).alias(f"previous_{c}") for c in ("date", "close")],
        F.lag(F.when((shares > 0) & (shares < float("inf")), shares)).over(days).alias("shares"),
    )
    dates = valued.select("date").distinct().withColumn("day_before", F.lag("date").over(Window.orderBy("date")))
    member = F.coalesce((F.col("previous_date") == F.col("day_before")) & F.col("shares").isNotNull(), F.lit(False))
    sums = pairs.join(dates, "date").groupBy("date").agg(
        F.count_if(member).alias("members"),
        F.sum(F.when(member, F.col("shares") * F.col("close"))).alias("value"),
        F.sum(F.when(member, F.col("shares") * F.col("previous_close"))).alias("value_before"),
    )
    grown = sums.select("date", "members", F.coalesce(F.try_divide("value", "value_before"), F.lit(1.0)).alias("growth"))
    return grown.withColumn("level", 100 * F.product("growth").over(Window.orderBy("date")))
