"""Every job with reference SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import pytest

from comparing import assert_same_rows, duck
from tickbars import jobs

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tickbars", "operators", "sql")
ALL = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))
STORED = {
    "rebuild_warehouse",
    "ingest_trade_files",
    "reload_trade_day",
    "scan_trades",
    "compact_tables",
    "upsert_bars",
    "scan_bars",
    "ingest_ticker_snapshots",
    "load_exchange_feed",
}
FAST = [n for n in ALL if n not in STORED]


def _check(spark, folder, name):
    sql = open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8").read()
    expected = duck(folder).execute(sql).fetchall()
    actual = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", FAST)
def test_query_equals_sql_odd(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("name", ALL)
def test_query_equals_sql_smallest(spark, sf001, name):
    _check(spark, sf001, name)
