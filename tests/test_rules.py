"""Every condition code against the exclusion sets, the other rule inputs, and the SQL functions."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tickbars.functions import rules
from tickbars.operators import lookups, validate
from tickbars.schema import RAW_TRADE_SCHEMA

INTRADAY = {10, 15, 16, 17, 18, 19, 21, 22, 23, 24, 29, 30, 33, 38, 40, 46, 52, 53}
PRICE = {2, 7, 15, 16, 20, 21, 29, 37, 52, 53}
VOLUME = {15, 16, 38}


def _row(seq, price=10.0, size=100, conditions=(), correction=0, tape=1):
    return (seq, tape, Decimal(seq), "T", 1704205800 * 10**9 + seq, None, None, price, size, list(conditions), correction, 10, None, "2024-01-02.csv.zst")


@pytest.fixture(scope="module")
def code_table(spark):
    rows = [_row(c, conditions=[c]) for c in range(256)]
    rows += [_row(1000 + c, conditions=[c], tape=2) for c in range(256)]
    return validate.valid_trades(spark.createDataFrame(rows, RAW_TRADE_SCHEMA))


def test_every_code_against_every_set(spark, code_table):
    live = {r["sequence_number"]: r for r in lookups.trade_flags(code_table).collect()}
    cons = {r["sequence_number"]: r for r in lookups.consolidated_flags(code_table).collect()}
    assert len(live) == 512
    for seq in live:
        c = seq % 1000
        assert live[seq]["update_intraday"] is (c not in INTRADAY)
        assert live[seq]["update_day"] is (c not in INTRADAY and c != 12)
        assert cons[seq]["price_eligible"] is (c not in PRICE)
        assert cons[seq]["update_high_low"] is (c not in PRICE)
        assert cons[seq]["update_last"] is (c not in PRICE)
        assert cons[seq]["update_volume"] is (c not in VOLUME)


def test_price_size_correction(spark):
    rows = [
        _row(1),
        _row(2, price=0.0),
        _row(3, size=0),
        _row(4, correction=1),
        _row(5, price=-3.0),
        _row(6, conditions=[13]),
        _row(7, conditions=[]),
    ]
    valid = validate.valid_trades(spark.createDataFrame(rows, RAW_TRADE_SCHEMA))
    got = {r["sequence_number"]: (r["update_intraday"], r["update_day"]) for r in lookups.trade_flags(valid).collect()}
    assert got == {
        1: (True, True),
        2: (False, False),
        3: (False, False),
        4: (False, False),
        5: (True, True),
        6: (True, True),
        7: (True, True),
    }
    cons = {r["sequence_number"]: r["price_eligible"] for r in lookups.consolidated_flags(valid).collect()}
    assert all(cons.values())


def test_sql_functions_equal_column_rules(spark, code_table):
    by_sql = {r["sequence_number"]: tuple(r)[3:] for r in lookups.flags_by_sql(spark, code_table).collect()}
    live = {r["sequence_number"]: tuple(r)[3:] for r in lookups.trade_flags(code_table).collect()}
    cons = {r["sequence_number"]: tuple(r)[4:] for r in lookups.consolidated_flags(code_table).collect()}
    for seq in live:
        assert by_sql[seq] == live[seq] + cons[seq]


def test_replaced_rule_is_seen_by_callers(spark):
    names = rules.register_rule_functions(spark)
    assert "updateDay" in names and "updateHighLow" in names
    try:
        rules.define_rule_function(spark, "updateIntraday", rules.RULE_FUNCTIONS[0][1], "BOOLEAN", "false")
        assert spark.sql("SELECT updateDay(1.0D, 1L, array(1S), 0S) AS d").first()["d"] is False
    finally:
        rules.register_rule_functions(spark)
    assert spark.sql("SELECT updateDay(1.0D, 1L, array(1S), 0S) AS d").first()["d"] is True
    assert spark.sql("SELECT updateHighLow(array(37S), 1Y) AS a, updateLast(array(1S), 2Y) AS b").first() == (False, True)


def test_code_tables_round_trip(spark):
    from pyspark.sql import functions as F

    from tickbars.functions import codes

    venues = spark.createDataFrame([(c,) for c in list(codes.VENUES) + [0, 22, 99]], "code tinyint")
    got = venues.select("code", codes.venue_code(codes.venue_label("code")).alias("back"), codes.venue_label("code").alias("label")).collect()
    for r in got:
        assert r["back"] == (r["code"] if r["code"] in codes.VENUES else None)
        assert r["label"] == codes.VENUES.get(r["code"])
    tapes = spark.createDataFrame([(1,), (2,), (3,), (0,)], "code tinyint")
    assert [r[0] for r in tapes.select(codes.tape_code(codes.tape_label("code"))).collect()] == [1, 2, 3, None]
    conds = spark.createDataFrame([([12, 37, 0, 40, 200, 71],)], "c array<smallint>")
    labels = conds.select(codes.condition_labels("c").alias("l")).first()["l"]
    assert labels == ["Form T/Extended Hours", "Odd Lot Trade", None, None, None, "Financial Status - Redemptions Suspended"]
    back = conds.select(codes.condition_codes(codes.condition_labels("c")).alias("b")).first()["b"]
    assert back == [12, 37, None, None, None, 71]
    assert spark.range(1).select(F.size(codes.condition_labels(F.array().cast("array<smallint>")))).first()[0] == 0
