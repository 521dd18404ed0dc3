"""Which trades may update which part of a price bar.

Each rule is a plain Column expression over built-in functions, so it stays
inside whole-stage code generation and folds its literal code sets into
constants. `register_rule_functions` exposes the same rules to SQL by name.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Sale conditions that keep a trade out of the live (intraday) bars.
INTRADAY_EXCLUDED = (10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53)
# Additional condition that keeps a trade out of the daily bars: Form T / extended hours.
DAY_EXCLUDED = (12,)
# Sale conditions whose price may not set open, high, low or close under consolidated-tape rules.
PRICE_EXCLUDED = (2, 7, 15, 16, 20, 21, 29, 37, 52, 53)
# Sale conditions whose price counts as last sale only while the day has none.
FIRST_SALE_ONLY = (10, 22, 32, 33)
# Sale conditions of a listing venue's official closing price.
OFFICIAL_CLOSE = (15, 38)
# Sale conditions whose size does not count toward consolidated volume.
VOLUME_EXCLUDED = (15, 16, 38)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_set(codes: tuple[int, ...]) -> str:
    """SQL text of a literal array<smallint> of condition codes."""
    return "array(" + ", ".join(f"{c}S" for c in codes) + ")"


def _ref(c: Column | str) -> str | None:
    return f"`{c}`" if isinstance(c, str) else None


def code_set(codes: tuple[int, ...]) -> Column:
    """A literal array<smallint> of condition codes."""
    return F.expr(sql_set(codes))


def _has_any_sql(conditions: str, codes: tuple[int, ...]) -> str:
    return f"arrays_overlap({conditions}, {sql_set(codes)})"


def has_any(conditions: Column | str, codes: tuple[int, ...]) -> Column:
    """True when the condition array holds any of `codes`; false on an empty array."""
    if isinstance(conditions, str):
        return F.expr(_has_any_sql(_ref(conditions), codes))
    return F.arrays_overlap(conditions, code_set(codes))


def _intraday_sql(price: str, size: str, conditions: str, correction: str) -> str:
    return (
        f"({correction} = 0 AND {price} != 0 AND {size} != 0 "
        f"AND NOT {_has_any_sql(conditions, INTRADAY_EXCLUDED)})"
    )


def update_intraday(price="price", size="size", conditions="conditions", correction="correction") -> Column:
    """May the trade update intraday (one-minute) bars.

    Uncorrected, with a non-zero price and size (negative prices pass), and no
    condition from the intraday exclusion set.
    """
    refs = [_ref(c) for c in (price, size, conditions, correction)]
    if all(refs):
        return F.expr(_intraday_sql(*refs))
    return (
        (_col(correction) == 0)
        & (_col(price) != 0)
        & (_col(size) != 0)
        & ~has_any(conditions, INTRADAY_EXCLUDED)
    )


def update_day(price="price", size="size", conditions="conditions", correction="correction") -> Column:
    """May the trade update daily bars: the intraday rule without condition 12."""
    refs = [_ref(c) for c in (price, size, conditions, correction)]
    if all(refs):
        return F.expr(f"(NOT {_has_any_sql(refs[2], DAY_EXCLUDED)} AND {_intraday_sql(*refs)})")
    return ~has_any(conditions, DAY_EXCLUDED) & update_intraday(price, size, conditions, correction)


def price_eligible(conditions="conditions") -> Column:
    """May the trade's price set a consolidated bar's open/high/low/close."""
    return ~has_any(conditions, PRICE_EXCLUDED)


def cta_update_high_low(conditions="conditions") -> Column:
    """High/low rule of the CTA plan (tape 1); equal to `price_eligible`."""
    return price_eligible(conditions)


def cta_update_last(conditions="conditions") -> Column:
    """Last-price rule of the CTA plan (tape 1); equal to `price_eligible`."""
    return price_eligible(conditions)


def utp_update_high_low(conditions="conditions") -> Column:
    """High/low rule of the UTP plan (tapes 2 and 3); equal to `price_eligible`."""
    return price_eligible(conditions)


def utp_update_last(conditions="conditions") -> Column:
    """Last-price rule of the UTP plan (tapes 2 and 3); equal to `price_eligible`."""
    return price_eligible(conditions)


def update_high_low(conditions="conditions", tape="tape") -> Column:
    """High/low rule chosen by tape plan."""
    return F.when(_col(tape) == 1, cta_update_high_low(conditions)).otherwise(utp_update_high_low(conditions))


def update_last(conditions="conditions", tape="tape") -> Column:
    """Last-price rule chosen by tape plan."""
    return F.when(_col(tape) == 1, cta_update_last(conditions)).otherwise(utp_update_last(conditions))


def update_volume(conditions="conditions") -> Column:
    """May the trade's size count toward consolidated volume."""
    return ~has_any(conditions, VOLUME_EXCLUDED)


def with_trade_flags(trades):
    """Add the two stored flags, `update_intraday` and `update_day`."""
    return trades.withColumns({"update_intraday": update_intraday(), "update_day": update_day()})


def with_consolidated_flags(trades):
    """Add the consolidated-tape flags used by the consolidated bars."""
    return trades.withColumns(
        {
            "price_eligible": price_eligible(),
            "update_high_low": update_high_low(),
            "update_last": update_last(),
            "update_volume": update_volume(),
        }
    )


# SQL bodies of the rule functions, in dependency order: later rules call earlier ones by name.
RULE_FUNCTIONS: list[tuple[str, str, str, str]] = [
    (
        "updateIntraday",
        "price DOUBLE, size BIGINT, conditions ARRAY<SMALLINT>, correction SMALLINT",
        "BOOLEAN",
        "correction = 0 AND price != 0 AND size != 0 "
        f"AND NOT arrays_overlap(conditions, {sql_set(INTRADAY_EXCLUDED)})",
    ),
    (
        "updateDay",
        "price DOUBLE, size BIGINT, conditions ARRAY<SMALLINT>, correction SMALLINT",
        "BOOLEAN",
        f"NOT arrays_overlap(conditions, {sql_set(DAY_EXCLUDED)}) "
        "AND updateIntraday(price, size, conditions, correction)",
    ),
    ("neverAgg", "conditions ARRAY<SMALLINT>", "BOOLEAN", f"NOT arrays_overlap(conditions, {sql_set(PRICE_EXCLUDED)})"),
    ("ctaUpdateHighLow", "conditions ARRAY<SMALLINT>", "BOOLEAN", "neverAgg(conditions)"),
    ("ctaUpdateLast", "conditions ARRAY<SMALLINT>", "BOOLEAN", "neverAgg(conditions)"),
    ("utpUpdateHighLow", "conditions ARRAY<SMALLINT>", "BOOLEAN", "neverAgg(conditions)"),
    ("utpUpdateLast", "conditions ARRAY<SMALLINT>", "BOOLEAN", "neverAgg(conditions)"),
    (
        "updateHighLow",
        "conditions ARRAY<SMALLINT>, tape TINYINT",
        "BOOLEAN",
        "CASE WHEN tape = 1 THEN ctaUpdateHighLow(conditions) ELSE utpUpdateHighLow(conditions) END",
    ),
    (
        "updateLast",
        "conditions ARRAY<SMALLINT>, tape TINYINT",
        "BOOLEAN",
        "CASE WHEN tape = 1 THEN ctaUpdateLast(conditions) ELSE utpUpdateLast(conditions) END",
    ),
    ("updateVolume", "conditions ARRAY<SMALLINT>", "BOOLEAN", f"NOT arrays_overlap(conditions, {sql_set(VOLUME_EXCLUDED)})"),
]


def define_rule_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Create or replace one temporary SQL function; callers resolve it by name at analysis time."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def sets_last_sale(conditions="conditions") -> Column:
    """May the trade set the last sale price of its day at all."""
    return ~has_any(conditions, PRICE_EXCLUDED)


def sets_first_sale_only(conditions="conditions") -> Column:
    """Does the trade count as last sale only while the day has none."""
    return has_any(conditions, FIRST_SALE_ONLY)


def official_close() -> Column:
    """Is the trade an uncorrected official closing print (of whatever venue)."""
    return (F.col("correction") == 0) & (F.col("price") != 0) & has_any("conditions", OFFICIAL_CLOSE)


def register_rule_functions(spark: SparkSession) -> list[str]:
    """Make every eligibility rule callable from SQL by name; returns the names."""
    for name, params, returns, body in RULE_FUNCTIONS:
        define_rule_function(spark, name, params, returns, body)
    return [r[0] for r in RULE_FUNCTIONS]
