"""Reading raw feed files: trade files, snapshot files and saved venue responses.

Every file here is made up for the test and written to a fresh folder.
"""

from __future__ import annotations

import csv
import io
import json
import os
import time

import pytest
import zstandard
from pyspark.sql import functions as F

from comparing import assert_same_rows
from tickbars.operators import validate
from tickbars.schema import RAW_TRADE_COLUMNS
from tickbars.sources import exchange_csv, snapshot_files, tables, trade_files

ORDER_A = trade_files.FILE_COLUMNS
ORDER_B = list(reversed(trade_files.FILE_COLUMNS))


def _text_of(value):
    if value is None:
        return ""
    if isinstance(value, list):
        return "[" + ",".join(str(v) for v in value) + "]"
    return str(value)


def _write_trade_file(path, rows, order):
    buf = io.StringIO()
    w = csv.writer(buf, delimiter="|", lineterminator="\n")
    w.writerow(order)
    for r in rows:
        w.writerow([_text_of(r[c]) for c in order])
    with open(path, "wb") as f:
        f.write(zstandard.ZstdCompressor().compress(buf.getvalue().encode("utf-8")))


def _as_file_row(r):
    d = r.asDict()
    d["time"], d["time_participant"], d["time_trf"] = d.pop("time_ns"), d.pop("time_participant_ns"), d.pop("time_trf_ns")
    return d


def test_trade_files_round_trip_by_header_name(spark, sf001, scratch):
    raw = tables.read_raw_trades(spark, sf001)
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:4]
    expected = raw.where(F.col("source_file").isin(names))
    for i, name in enumerate(names):
        rows = [_as_file_row(r) for r in expected.where(F.col("source_file") == name).collect()]
        _write_trade_file(os.path.join(scratch, name), rows, ORDER_A if i % 2 == 0 else ORDER_B)
    got = trade_files.read_trade_files(spark, [os.path.join(scratch, n) for n in names])
    assert got.columns == RAW_TRADE_COLUMNS
    assert_same_rows(got.collect(), expected.collect())


def test_trade_file_value_forms(spark, scratch):
    path = os.path.join(scratch, "2024-01-02.csv.zst")
    text = (
        "sequence_number|tape|id|ticker|time|time_participant|time_trf|price|size|conditions|correction|exchange|trf\n"
        "1|A-NYSE|18446744073709551615|AAA|1704205800000000100|\\N||10.5|100|[12,37]|0|New York Stock Exchange|\n"
        "2|1|7|AAA|2024-01-02 09:30:00.000000100|||10.5|100||0|10|\\N\n"
        "3|C-NASD|8|AAA|2024-01-02 09:30:01|||11|100|[]|0|4|FINRA Alternative Display Facility\n"
        "4|1|9|AAA|2024-01-02 09:30:02|||11|100|[1,x]|0|10|\n"
        "5|1|10|AAA|2024-01-02 09:30:03|||11|-100|[]|0|99|\n"
    )
    with open(path, "wb") as f:
        f.write(zstandard.ZstdCompressor().compress(text.encode()))
    rows = {r["sequence_number"]: r for r in trade_files.read_trade_files(spark, [path]).collect()}
    assert str(rows[1]["id"]) == "18446744073709551615"
    assert rows[1]["tape"] == 1 and rows[1]["exchange"] == 10 and rows[1]["trf"] is None
    assert rows[1]["time_ns"] == rows[2]["time_ns"] == 1704205800000000100
    assert rows[1]["time_participant_ns"] is None
    assert rows[2]["conditions"] == [] and rows[1]["conditions"] == [12, 37]
    assert rows[3]["tape"] == 3 and rows[3]["trf"] == 4
    assert rows[1]["source_file"] == "2024-01-02.csv.zst"
    bad = {r["sequence_number"]: r["reasons"] for r in validate.quarantine_trades(trade_files.read_trade_files(spark, [path])).collect()}
    assert bad == {4: ["conditions"], 5: ["exchange", "size"]}


def test_plan_trade_files_skips_after_cutoff(spark, scratch):
    for name in ["2024-03-14.csv.zst", "2024-03-15.csv.zst", "2024-03-18.csv.zst", "notes.txt"]:
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(b"x")
    plan = trade_files.plan_trade_files(spark, scratch, "2024-03-15").orderBy("load_order").collect()
    assert [r["name"] for r in plan] == ["2024-03-15.csv.zst", "2024-03-14.csv.zst"]
    assert [r["load_order"] for r in plan] == [1, 2]


def test_snapshot_files_keep_text_exactly(spark, scratch):
    # Invented companies and text for the test.
    tricky = 'Makes "widgets", gadgets\nand more; ''quoted'' parts, café ✓'
    with open(os.path.join(scratch, "2024-01-02.csv"), "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f, lineterminator="\n")
        w.writerow(["ticker", "name", "extra", "cik", "description", "sic_code", "list_date", "primary_exchange", "ticker_root"])
        w.writerow(["AAA", "Aaa Corp", "ignored", "0000123456", tricky, "3571", "20200115", "XNAS", "AAA"])
        w.writerow(["BBB", "'Bbb, Inc.", "x", "", "", "", "2019-06-01", "XNYS", "BBB"])
    with open(os.path.join(scratch, "2024-01-03.csv"), "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f, lineterminator="\n")
        w.writerow(["description", "ticker", "name", "primary_exchange", "ticker_root"])
        w.writerow(["later", "AAA", "Aaa Corp", "XNAS", "AAA"])
    raw = snapshot_files.read_snapshot_files(spark, [os.path.join(scratch, n) for n in ["2024-01-02.csv", "2024-01-03.csv"]])
    stored = {(r["ticker"], str(r["time"])): r for r in validate.conform_snapshots(raw).collect()}
    a = stored[("AAA", "2024-01-02")]
    assert a["description"] == tricky and a["cik"] == "0000123456" and a["sic_code"] == 3571
    assert str(a["list_date"]) == "2020-01-15"
    b = stored[("BBB", "2024-01-02")]
    assert b["name"] == "'Bbb, Inc." and b["cik"] == "" and b["description"] == "" and b["sic_code"] is None
    assert stored[("AAA", "2024-01-03")]["description"] == "later"
    assert stored[("AAA", "2024-01-03")]["homepage_url"] == ""


def test_snapshot_rows_with_unreadable_fields_are_set_aside(spark, scratch):
    path = os.path.join(scratch, "2024-01-02.csv")  # made up for the test
    with open(path, "w", encoding="utf-8") as f:
        f.write("ticker,sic_code,list_date,share_class_shares_outstanding\nA,12,,1e3\nB,n/a,soon,5\nC,70000,2024-01-01,many\n")
    raw = snapshot_files.read_snapshot_files(spark, [path])
    assert [r["ticker"] for r in validate.conform_snapshots(raw).collect()] == ["A"]
    reasons = {r["ticker"]: r["reasons"] for r in validate.quarantine_snapshots(raw).collect()}
    assert reasons == {"B": ["sic_code", "list_date"], "C": ["sic_code", "share_class_shares_outstanding"]}


def _write_days(spark, raw, folder, names, order=ORDER_A):
    for name in names:
        rows = [_as_file_row(r) for r in raw.where(F.col("source_file") == name).collect()]
        _write_trade_file(os.path.join(folder, name), rows, order)


def test_backfill_from_trade_files(spark, sf001, scratch):
    from tickbars.plans import warehouse

    raw = tables.read_raw_trades(spark, sf001)
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:6]
    files = os.path.join(scratch, "files")
    os.makedirs(files)
    _write_days(spark, raw, files, names)
    root = os.path.join(scratch, "wh")
    first = warehouse.ingest_trade_file_paths(spark, files, root, names[4][:10], files_per_load=2, max_files=2)
    assert first == [names[4], names[3]]
    rest = warehouse.ingest_trade_file_paths(spark, files, root, names[4][:10], files_per_load=2)
    assert rest == [names[2], names[1], names[0]]
    expected = validate.conform_trades(validate.valid_trades(raw.where(F.col("source_file").isin(names[:5]))))
    assert_same_rows(warehouse.read_trades(spark, root).collect(), expected.select(*warehouse.TRADE_COLUMNS).collect())


def test_trade_file_stream(spark, sf001, scratch):
    from tickbars.operators import bars
    from tickbars.sources import store
    from tickbars.streaming import ingest
    from tickbars.plans import warehouse

    raw = tables.read_raw_trades(spark, sf001)
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:5]
    files = os.path.join(scratch, "arrivals")
    os.makedirs(files)
    _write_days(spark, raw, files, names)
    root, ckpt = os.path.join(scratch, "wh"), os.path.join(scratch, "ckpt")
    q = ingest.start_trade_stream(trade_files.trade_file_stream(spark, files, 2), root, ckpt, [store.AGG1M])
    q.awaitTermination()
    valid = validate.valid_trades(raw.where(F.col("source_file").isin(names)))
    assert_same_rows(warehouse.read_bars(spark, root, store.AGG1M).collect(), bars.bars_1m(valid).collect())


def test_header_is_found_at_any_compression(spark, scratch):
    path = os.path.join(scratch, "2024-01-02.csv.zst")
    rows = "".join(f"{i}|1|{i * 7919}|AAA|{1704205800000000100 + i * 977}|||10.5|100|[]|0|10|\n" for i in range(20_000))
    text = "|".join(trade_files.FILE_COLUMNS) + "\n" + rows
    with open(path, "wb") as f:
        f.write(zstandard.ZstdCompressor(level=-1).compress(text.encode()))
    assert trade_files.read_trade_files(spark, [path]).where("price = 10.5 and size = 100").count() == 20_000
    empty = os.path.join(scratch, "2024-01-03.csv.zst")
    with open(empty, "wb") as f:
        f.write(zstandard.ZstdCompressor().compress(b""))
    with pytest.raises(ValueError, match="no header"):
        trade_files.read_trade_files(spark, [empty])


def test_empty_fields_get_defaults_and_unreadable_values_a_reason(spark, scratch):
    path = os.path.join(scratch, "2024-01-02.csv.zst")
    good = {"sequence_number": "1", "tape": "1", "id": "5", "ticker": "AAA", "time": "1704205800000000100", "time_participant": "",
            "time_trf": "", "price": "10.5", "size": "", "conditions": "", "correction": "", "exchange": "10", "trf": ""}
    bad = {"sequence_number": "x", "id": "x", "time": "2024-13-01 10:00:00", "time_participant": "x", "price": "n/a", "size": "x",
           "correction": "x", "exchange": "x", "trf": "x", "conditions": "[x]", "tape": "x"}
    lines = [good] + [good | {name: value} for name, value in bad.items()]
    text = "\n".join("|".join(row) for row in [list(good), *(r.values() for r in lines)]) + "\n"
    with open(path, "wb") as f:
        f.write(zstandard.ZstdCompressor().compress(text.encode()))
    raw = trade_files.read_trade_files(spark, [path])
    stored = validate.valid_trades(raw).collect()
    assert [(r["size"], r["correction"], r["conditions"], r["trf"]) for r in stored] == [(0, 0, [], None)]
    reasons = sorted(r["reasons"][0] for r in validate.quarantine_trades(raw).collect())
    assert reasons == sorted("time" if name == "time_participant" else name for name in bad)


def test_venue_text_survives_the_csv(spark, scratch):
    odd = ["  lead and trail ", 'say "hi", ok', "two\nlines"]
    fields = exchange_csv.CSV_SCHEMA.fieldNames()
    rows = [(i, *([text] * (len(fields) - 1))) for i, text in enumerate(odd)]
    exchange_csv.write_exchanges_csv(spark.createDataFrame(rows, exchange_csv.CSV_SCHEMA), os.path.join(scratch, "venues"))
    read = exchange_csv.read_exchanges_csv(spark, os.path.join(scratch, "venues")).orderBy("id").collect()
    assert [r[fields[1]] for r in read] == odd
