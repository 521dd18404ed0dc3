"""Time columns derived from epoch nanoseconds.

Everything is integer arithmetic on `time_ns` plus explicit New York zone
conversions, so results never depend on the session time zone and never lose
nanoseconds to floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"
NS_PER_US = 1_000
NS_PER_MINUTE = 60_000_000_000
US_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, d: int) -> Column:
    """Exact long division rounding toward negative infinity."""
    return F.call_function("div", x - F.pmod(x, F.lit(d)), F.lit(d))


def micros_of(ns: Column | str) -> Column:
    """Epoch microseconds, floored, of epoch nanoseconds (null stays null)."""
    return floor_div(_col(ns), NS_PER_US)


def timestamp_of(ns: Column | str) -> Column:
    """Timestamp of epoch nanoseconds, floored to the microsecond (null stays null)."""
    return F.timestamp_micros(micros_of(ns))


def minute_start_ns(ns: Column | str) -> Column:
    """Epoch nanoseconds of the start of the minute holding `ns`."""
    x = _col(ns)
    return x - F.pmod(x, F.lit(NS_PER_MINUTE))


def minute_start(ns: Column | str) -> Column:
    """Start of the minute holding `ns`, as an instant."""
    return F.timestamp_micros(F.call_function("div", minute_start_ns(ns), F.lit(NS_PER_US)))


def ny_local_micros(ts: Column) -> Column:
    """New York wall-clock time of an instant, encoded as epoch microseconds."""
    return F.unix_micros(F.from_utc_timestamp(ts, NEW_YORK))


def ny_date_of_ts(ts: Column) -> Column:
    """New York calendar date of an instant."""
    return F.date_from_unix_date(floor_div(ny_local_micros(ts), US_PER_DAY).cast("int"))


def ny_date(ns: Column | str) -> Column:
    """New York calendar date of epoch nanoseconds."""
    return ny_date_of_ts(timestamp_of(ns))


def ny_day_start_of_date(d: Column) -> Column:
    """Instant of New York midnight starting date `d`."""
    return F.to_utc_timestamp(F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(US_PER_DAY)), NEW_YORK)


def ny_day_start_of_ts(ts: Column) -> Column:
    """Instant of New York midnight starting the New York day of instant `ts`."""
    return ny_day_start_of_date(ny_date_of_ts(ts))


def ny_day_start(ns: Column | str) -> Column:
    """Instant of New York midnight starting the New York day of epoch nanoseconds."""
    return ny_day_start_of_date(ny_date(ns))


def epoch_ns_of_ts(ts: Column) -> Column:
    """Epoch nanoseconds of a timestamp (exact for whole microseconds)."""
    return F.unix_micros(ts) * F.lit(NS_PER_US)


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a whole-second instant, as the export writes it."""
    return F.unix_seconds(_col(ts)) * F.lit(1000)


def month_key(d: Column) -> Column:
    """yyyymm integer of a date, the minute-bar partition."""
    return F.year(d) * 100 + F.month(d)
