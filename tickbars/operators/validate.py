"""Format checks of the raw feeds, quarantine of failing rows, and typed stored rows.

A row either passes every check and is stored, or is set aside with the list
of checks it fails; the two outputs always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions import rules, timecols
from tickbars.schema import RAW_TICKER_COLUMNS, TICKER_COLUMNS, TICKER_TEXT_COLUMNS, TRADE_COLUMNS

UINT32_MAX = 4_294_967_295
UINT16_MAX = 65_535
UINT8_MAX = 255
VENUE_CODES = tuple(range(1, 22)) + (62,)


def _venue_ok_sql(c: str) -> str:
    return f"({c} BETWEEN 1 AND 21 OR {c} = 62)"


# (check name, SQL predicate that is true when a trade row fails the check), in report order.
TRADE_FAILURES: list[tuple[str, str]] = [
    ("tape", "(tape IS NULL OR NOT tape BETWEEN 1 AND 3)"),
    ("exchange", f"(exchange IS NULL OR NOT {_venue_ok_sql('exchange')})"),
    ("trf", f"(trf IS NOT NULL AND NOT {_venue_ok_sql('trf')})"),
    ("size", f"(size IS NULL OR NOT size BETWEEN 0 AND {UINT32_MAX})"),
    (
        "conditions",
        # Ascending sort puts nulls first, so a null element shows up as a null first element.
        "(conditions IS NULL"
        " OR (size(conditions) > 0 AND try_element_at(sort_array(conditions), 1) IS NULL)"
        " OR coalesce(array_min(conditions) < 0, false)"
        f" OR coalesce(array_max(conditions) > {UINT8_MAX}, false))",
    ),
    ("correction", f"(correction IS NULL OR NOT correction BETWEEN 0 AND {UINT8_MAX})"),
    ("time", "(time_ns IS NULL)"),
    ("sequence_number", "(sequence_number IS NULL)"),
    ("id", "(id IS NULL)"),
    ("price", "(price IS NULL OR isnan(price) OR price = double('Infinity') OR price = double('-Infinity'))"),
]


def trade_failures() -> list[tuple[str, Column]]:
    """(check name, failing predicate) for every format rule of a trade row, in report order."""
    return [(name, F.expr(sql)) for name, sql in TRADE_FAILURES]


def trade_is_valid() -> Column:
    """True when a trade row passes every format rule."""
    return F.expr("NOT (" + " OR ".join(sql for _, sql in TRADE_FAILURES) + ")")


def trade_reasons() -> Column:
    """Names of the rules a trade row fails, in report order; empty when it passes."""
    items = ", ".join(f"CASE WHEN {sql} THEN '{name}' END" for name, sql in TRADE_FAILURES)
    return F.expr(f"array_compact(array({items}))")


def valid_trades(raw: DataFrame) -> DataFrame:
    """Rows of a raw trade feed that pass every format rule."""
    return raw.where(trade_is_valid())


def quarantine_trades(raw: DataFrame) -> DataFrame:
    """Rows of a raw trade feed that fail a rule, with `reasons`."""
    return raw.where(~trade_is_valid()).withColumn("reasons", trade_reasons())


def conform_trades(valid: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed stored trade rows: microsecond timestamps, the two flags and the New York trade date."""
    out = valid.select(
        "sequence_number",
        "tape",
        "id",
        "ticker",
        timecols.timestamp_of("time_ns").alias("time"),
        "time_ns",
        timecols.timestamp_of("time_participant_ns").alias("time_participant"),
        "time_participant_ns",
        timecols.timestamp_of("time_trf_ns").alias("time_trf"),
        "time_trf_ns",
        "price",
        "size",
        "conditions",
        "correction",
        "exchange",
        "trf",
        F.coalesce(rules.update_intraday(), F.lit(False)).alias("update_intraday"),
        F.coalesce(rules.update_day(), F.lit(False)).alias("update_day"),
        timecols.ny_date("time_ns").alias("trade_date"),
        *(["source_file"] if keep_source else []),
    )
    return out


# ---------------------------------------------------------------- ticker snapshots

#: Column that rows read from text may have: the fields whose text could not be read.
UNREADABLE = "unreadable"
SNAPSHOT_FILE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$"


def snapshot_date(snapshot_file: Column | str = "snapshot_file") -> Column:
    """The date a snapshot file is named for; null when the name is not YYYY-MM-DD.csv of a real date."""
    name = F.col(snapshot_file) if isinstance(snapshot_file, str) else snapshot_file
    return F.when(
        name.rlike(SNAPSHOT_FILE_PATTERN),
        F.try_to_date(F.substring(name, 1, 10), "yyyy-MM-dd"),
    )


def snapshot_failures() -> list[tuple[str, Column]]:
    """(check name, failing predicate) for every rule of a snapshot row, in report order."""
    sic, employees = F.col("sic_code"), F.col("total_employees")
    return [
        ("snapshot_file", snapshot_date().isNull()),
        ("sic_code", sic.isNotNull() & ~sic.between(0, UINT16_MAX)),
        ("total_employees", employees.isNotNull() & ~employees.between(0, UINT32_MAX)),
    ]


def snapshot_reasons(raw: DataFrame) -> Column:
    """Names of the rules a snapshot row fails, in rule order, then of its unreadable fields; empty when it passes."""
    reasons = F.array_compact(F.array(*[F.when(failing, F.lit(name)) for name, failing in snapshot_failures()]))
    return F.concat(reasons, F.col(UNREADABLE)) if UNREADABLE in raw.columns else reasons


def quarantine_snapshots(raw: DataFrame) -> DataFrame:
    """Snapshot rows that fail a rule, with `reasons`."""
    return raw.withColumn("reasons", snapshot_reasons(raw)).where(F.size("reasons") > 0).select(*RAW_TICKER_COLUMNS, "reasons")


def conform_snapshots(raw: DataFrame, keep_source: bool = False) -> DataFrame:
    """Stored ticker rows of valid snapshot rows: dated from the file name, missing text as ''."""
    cols = []
    for name in TICKER_COLUMNS:
        if name == "time":
            cols.append(snapshot_date().alias("time"))
        elif name in TICKER_TEXT_COLUMNS:
            cols.append(F.coalesce(F.col(name), F.lit("")).alias(name))
        else:
            cols.append(F.col(name))
    if keep_source:
        cols.append(F.col("snapshot_file"))
    return raw.where(F.size(snapshot_reasons(raw)) == 0).select(*cols)
