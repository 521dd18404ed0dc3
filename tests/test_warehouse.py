"""Stored tables: idempotent loads, reloads, upserts, compaction, rebuilds and pruned scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from tickbars.operators import bars, reports, validate
from tickbars.plans import warehouse
from tickbars.schema import TRADE_COLUMNS
from tickbars.sources import store, tables


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return tables.read_raw_trades(spark, sf001)


def _data_files(root, name):
    return sum(f.endswith(".parquet") for _, _, files in os.walk(store.table_path(root, name)) for f in files)


def _expected_trades(raw):
    return validate.conform_trades(validate.valid_trades(raw)).select(*TRADE_COLUMNS)


def test_rebuild_twice_replaces(spark, sf001, raw, scratch):
    rawt = tables.read_raw_tickers(spark, sf001)
    first = {r["table"]: r["rows"] for r in warehouse.rebuild_warehouse(spark, raw, rawt, scratch).collect()}
    second = {r["table"]: r["rows"] for r in warehouse.rebuild_warehouse(spark, raw, rawt, scratch).collect()}
    assert first == second
    assert first["trades"] == validate.valid_trades(raw).count()
    assert first["agg1m"] == bars.bars_1m(validate.valid_trades(raw)).count()
    expected_days = bars.bars_1d_consolidated(validate.valid_trades(raw)).collect()
    assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1D_CONS).collect(), expected_days)
    assert spark.sql("SELECT count(*) FROM agg1d_cons").first()[0] == first["agg1d_cons"]
    parts = os.listdir(store.table_path(scratch, store.TRADES))
    assert any(p.startswith("trade_date=") for p in parts)
    quarantined = store.read_table(spark, os.path.join(scratch, store.QUARANTINE_TRADES))
    expected_bad = validate.quarantine_trades(raw)
    assert_same_rows(quarantined.select(*expected_bad.columns).collect(), expected_bad.collect())


def test_backfill_resume_and_reload(spark, raw, scratch):
    loaded = warehouse.ingest_trade_files(spark, raw, scratch, "2024-01-31", files_per_load=3, max_files=4)
    assert loaded == sorted(loaded, reverse=True)
    assert all(f[:10] <= "2024-01-31" for f in loaded)
    rest = warehouse.ingest_trade_files(spark, raw, scratch, "2024-01-31", files_per_load=3)
    assert not set(rest) & set(loaded)
    expected = _expected_trades(raw.where(F.substring("source_file", 1, 10) <= "2024-01-31"))
    assert_same_rows(warehouse.read_trades(spark, scratch).collect(), expected.collect())
    assert warehouse.ingest_trade_files(spark, raw, scratch, "2024-01-31") == []
    warehouse.reload_trade_file(spark, raw, scratch, loaded[1])
    assert_same_rows(warehouse.read_trades(spark, scratch).collect(), expected.collect())


def test_half_written_load_is_redone_once(spark, raw, scratch):
    name = sorted(r[0] for r in raw.select("source_file").distinct().collect())[2]
    one = raw.where(F.col("source_file") == name)
    path = store.table_path(scratch, store.TRADES)
    store.log_event(spark, path, name, "staged")
    store.write_table(spark, store.TRADES, warehouse.stored_trade_rows(one.limit(5), name), path, "append")
    warehouse.ingest_trade_files(spark, one, scratch)
    assert_same_rows(warehouse.read_trades(spark, scratch).collect(), _expected_trades(one).collect())


def test_bar_appends_upsert_and_compaction(spark, raw, scratch):
    valid = validate.valid_trades(raw)
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    stored = validate.conform_trades(valid, keep_source=True)
    for i in range(0, len(names), 7):
        warehouse.add_bar_partials(spark, scratch, stored.where(F.col("source_file").isin(names[i : i + 7])), f"load-{i}")
    warehouse.add_bar_partials(spark, scratch, stored.where(F.col("source_file").isin(names[:7])), "load-0")
    expected = {
        store.AGG1M: bars.bars_1m(valid),
        store.AGG1D: bars.bars_1d(valid),
        store.AGG1D_INTRA: bars.bars_1d_intraday(valid),
        store.AGG1M_CONS: bars.bars_1m_consolidated(valid),
        store.AGG1D_CONS: bars.bars_1d_consolidated(valid),
    }
    for name, exp in expected.items():
        assert_same_rows(warehouse.read_bars(spark, scratch, name).collect(), exp.collect())
    warehouse.compact_tables(spark, scratch, [store.AGG1M, store.AGG1D_INTRA])
    partials = warehouse.read_partials(spark, scratch, store.AGG1M)
    assert partials.count() == partials.select("ticker", "time").distinct().count()
    assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1M).collect(), expected[store.AGG1M].collect())
    assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1D_INTRA).collect(), expected[store.AGG1D_INTRA].collect())


def test_compaction_leaves_compacted_partitions_alone(spark, raw, scratch):
    warehouse.ingest_trade_files(spark, raw, scratch, None, files_per_load=25, bar_tables=[store.AGG1D_CONS])
    tables_kept = [store.TRADES, store.AGG1D_CONS]

    def files():
        return {f for name in tables_kept for _, _, found in os.walk(store.table_path(scratch, name)) for f in found if f.endswith(".parquet")}

    before = files()
    warehouse.compact_tables(spark, scratch, tables_kept)
    compacted = files()
    assert compacted != before
    warehouse.compact_tables(spark, scratch, tables_kept)
    assert files() == compacted
    assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1D_CONS).collect(), bars.bars_1d_consolidated(validate.valid_trades(raw)).collect())


def test_load_log_finds_what_is_left_to_load(spark, scratch):
    path = os.path.join(scratch, "some table")
    store.log_committed(path, spark.range(500).select(F.format_string("%d: file=a/b %%.csv", "id")))
    store.log_event(spark, path, ["begun", "done"], "staged")
    store.log_event(spark, path, "done", "committed")
    assert store.has_reached(spark, path, "7: file=a/b %.csv", "committed")
    assert not store.has_reached(spark, path, "begun", "committed") and store.has_reached(spark, path, "begun", "staged")
    files = spark.range(498, 502).select(F.format_string("%d: file=a/b %%.csv", "id").alias("name"))
    assert sorted(r[0][:3] for r in store.not_loaded(spark, path, files, "name").collect()) == ["500", "501"]
    assert [r[0] for r in store.open_loads(spark, path).collect()] == ["begun"]
    assert store.not_loaded(spark, os.path.join(scratch, "none"), files, "name").count() == 4


def test_upsert_counts_a_batch_once(spark, raw, scratch):
    valid = validate.valid_trades(raw)
    early = F.substring("source_file", 1, 10) <= "2024-01-20"
    warehouse.store_bars(spark, scratch, store.AGG1M_CONS, valid.where(early), "initial")
    for _ in range(2):
        warehouse.upsert_bars(spark, scratch, store.AGG1M_CONS, valid.where(~early), "later")
    rows = warehouse.read_partials(spark, scratch, store.AGG1M_CONS)
    assert rows.count() == rows.select("ticker", "time").distinct().count()
    assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1M_CONS).collect(), bars.bars_1m_consolidated(valid).collect())


def test_scans_prune_partitions_and_push_filters(spark, raw, scratch):
    warehouse.ingest_trade_files(spark, raw, scratch, None, files_per_load=20)
    warehouse.store_bars(spark, scratch, store.AGG1M, warehouse.read_trades(spark, scratch))
    start, end = 1_704_205_800_000_000_000, 1_704_402_000_000_000_000
    trades_plan = warehouse.scan_trades(spark, scratch, ["QXZ"], start, end)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in trades_plan
    assert "PushedFilters: [" in trades_plan and "In(ticker" in trades_plan or "EqualTo(ticker" in trades_plan
    bars_plan = warehouse.scan_bars(spark, scratch, ["QXZ"], start, end)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in bars_plan
    for plan in (trades_plan, bars_plan):
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    got = warehouse.scan_trades(spark, scratch, ["QXZ"], start, end).collect()
    want = _expected_trades(raw).where((F.col("ticker") == "QXZ") & F.col("time_ns").between(start, end - 1)).collect()
    assert_same_rows(got, want)


def test_compaction_keeps_trades_and_tickers(spark, sf001, raw, scratch):
    warehouse.ingest_trade_files(spark, raw, scratch, None, files_per_load=10)
    warehouse.load_ticker_snapshots(spark, tables.read_raw_tickers(spark, sf001), scratch)
    before_trades = warehouse.read_trades(spark, scratch, include_load=True).collect()
    before_tickers = warehouse.read_tickers(spark, scratch).collect()
    files_before = _data_files(scratch, store.TRADES)
    warehouse.compact_tables(spark, scratch, [store.TRADES, store.TICKERS])
    assert_same_rows(warehouse.read_trades(spark, scratch, include_load=True).collect(), before_trades)
    assert_same_rows(warehouse.read_tickers(spark, scratch).collect(), before_tickers)
    assert _data_files(scratch, store.TRADES) < files_before
    assert os.listdir(os.path.join(scratch, "_staging")) == []


def test_rebuild_from_less_input_leaves_nothing_old(spark, sf001, raw, scratch):
    rawt = tables.read_raw_tickers(spark, sf001)
    warehouse.rebuild_warehouse(spark, raw, rawt, scratch)
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    less = raw.where(F.col("source_file").isin(names[:3]))
    warehouse.rebuild_warehouse(spark, less, rawt, scratch)
    assert_same_rows(warehouse.read_trades(spark, scratch).collect(), _expected_trades(less).collect())
    expected = bars.bars_1m(validate.valid_trades(less)).collect()
    assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1M).collect(), expected)
    # a later backfill knows the files that the rebuild has counted
    loaded = warehouse.ingest_trade_files(spark, raw.where(F.col("source_file").isin(names[:5])), scratch, None, 2, None, store.BAR_TABLES)
    assert sorted(loaded) == names[3:5]
    expected = bars.bars_1m(validate.valid_trades(raw.where(F.col("source_file").isin(names[:5])))).collect()
    assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1M).collect(), expected)


def test_files_count_once_however_a_restart_groups_them(spark, raw, scratch):
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:3]
    valid = validate.valid_trades(raw.where(F.col("source_file").isin(names)))
    stored = validate.conform_trades(valid, keep_source=True)
    warehouse.add_bar_partials(spark, scratch, stored, names[:2], [store.AGG1M])
    warehouse.add_bar_partials(spark, scratch, stored, names[1:], [store.AGG1M])
    assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1M).collect(), bars.bars_1m(valid).collect())


def test_redelivered_file_replaces_all_it_had_reached(spark, raw, scratch):
    name = "2024-01-05.csv.zst"
    bad = raw.where(F.col("source_file") == name).limit(1).withColumn("tape", F.lit(9).cast(raw.schema["tape"].dataType))
    warehouse.rebuild_trades(spark, raw.unionByName(bad), scratch)
    own = raw.where(F.col("source_file") == name)
    others = raw.where(F.col("source_file") != name)
    less = own.where(F.col("sequence_number") % 3 == 0).withColumn("size", F.col("size") + 1)
    for content in (less, own.limit(0)):
        for _ in range(2):
            warehouse.reload_trade_file(spark, content, scratch, name)
        now = others.unionByName(content)
        assert_same_rows(warehouse.read_trades(spark, scratch).collect(), _expected_trades(now).collect())
        valid = validate.valid_trades(now)
        assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1M).collect(), bars.bars_1m(valid).collect())
        assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1D_INTRA).collect(), bars.bars_1d_intraday(valid).collect())
        assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1D_CONS).collect(), bars.bars_1d_consolidated(valid).collect())
        quarantined = store.read_table(spark, os.path.join(scratch, store.QUARANTINE_TRADES))
        assert quarantined.where(F.col("source_file") == name).count() == validate.quarantine_trades(content).count()


def test_change_cut_off_after_staging_is_finished_by_the_next(spark, raw, scratch, monkeypatch):
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:3]
    some = raw.where(F.col("source_file").isin(names))
    warehouse.ingest_trade_files(spark, some.where(F.col("source_file") != names[2]), scratch)

    def stop(*args):
        raise RuntimeError("cut off")

    with monkeypatch.context() as patch:
        patch.setattr(store, "_apply_change", stop)
        with pytest.raises(RuntimeError):
            warehouse.reload_trade_file(spark, some.where(F.col("sequence_number") % 2 == 0), scratch, names[0])
    warehouse.reload_trade_file(spark, some, scratch, names[0])
    warehouse.ingest_trade_files(spark, some, scratch)
    assert_same_rows(warehouse.read_trades(spark, scratch).collect(), _expected_trades(some).collect())


def test_partition_filter_takes_thousands_of_days(spark):
    days = spark.range(6000).select(F.date_from_unix_date(F.col("id").cast("int")).alias("trade_date"))
    days = days.unionByName(spark.range(1).select(F.lit(None).cast("date").alias("trade_date")))
    wanted = {(r[0],) for r in days.limit(5000).collect()}
    assert days.where(store.in_partitions(store.TRADES, wanted)).count() == 5000
    assert days.where(store.in_partitions(store.TRADES, {(None,)})).count() == 1
    assert days.where(store.in_partitions(store.TRADES, set())).count() == 0


def test_files_loaded_together_keep_data_files_of_their_own(spark, raw, scratch):
    names = sorted((r[0] for r in raw.select("source_file").distinct().collect()), reverse=True)[:6]
    some = raw.where(F.col("source_file").isin(names))
    writes = []
    path = store.table_path(scratch, store.TRADES)
    with pytest.MonkeyPatch.context() as patch:
        write = store.write_table
        patch.setattr(store, "write_table", lambda *args: (writes.append(args[1]), write(*args)))
        assert warehouse.ingest_trade_files(spark, some, scratch, bar_tables=[store.AGG1M, store.AGG1D_INTRA]) == names
    assert writes.count(store.TRADES) == writes.count(store.AGG1M) == 1
    for name in (store.TRADES, store.AGG1M, store.AGG1D_INTRA):
        stored = store.read_table(spark, store.table_path(scratch, name))
        per_file = stored.groupBy("_metadata.file_path").agg(F.count_distinct("load_id").alias("loads"))
        assert per_file.where("loads > 1").count() == 0
        assert {r[0] for r in stored.select("load_id").distinct().collect()} == set(names)
    assert all(store.has_reached(spark, path, name, "committed") for name in names)
    assert_same_rows(warehouse.read_trades(spark, scratch).collect(), _expected_trades(some).collect())
    assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1D_INTRA).collect(), bars.bars_1d_intraday(validate.valid_trades(some)).collect())


def test_snapshot_files_are_written_together_as_loads_of_their_own(spark, sf001, scratch):
    rawt = tables.read_raw_tickers(spark, sf001)
    names = sorted(r[0] for r in rawt.select("snapshot_file").distinct().collect())[:5]
    some = rawt.where(F.col("snapshot_file").isin(names))
    writes = []
    with pytest.MonkeyPatch.context() as patch:
        write = store.write_table
        patch.setattr(store, "write_table", lambda *args: (writes.append(args[1]), write(*args)))
        warehouse.append_ticker_snapshots(spark, some, scratch)
        warehouse.append_ticker_snapshots(spark, some, scratch)
    assert writes.count(store.TICKERS) == 1
    stored = store.read_table(spark, store.table_path(scratch, store.TICKERS))
    per_file = stored.groupBy("_metadata.file_path").agg(F.count_distinct("load_id").alias("loads"))
    assert per_file.where("loads > 1").count() == 0
    expected = validate.conform_snapshots(some)
    assert_same_rows(stored.select(*expected.columns).collect(), expected.collect())


def test_backfill_reads_a_table_of_many_files_a_few_times(spark, raw, scratch, monkeypatch):
    names = sorted((r[0] for r in raw.select("source_file").distinct().collect()), reverse=True)
    assert len(names) > warehouse.BACKFILL_READS * warehouse.FILES_AT_ONCE
    writes, copies = [], []
    write, stage = store.write_table, store.stage
    monkeypatch.setattr(store, "write_table", lambda *args: (writes.append(args[1]), write(*args)))
    monkeypatch.setattr(store, "stage", lambda *args: (copies.append(args[2]), stage(*args))[1])
    assert warehouse.ingest_trade_files(spark, raw, scratch) == names
    assert writes.count(store.TRADES) == warehouse.BACKFILL_READS and writes.count(store.QUARANTINE_TRADES) == 1
    assert copies == []
    assert_same_rows(warehouse.read_trades(spark, scratch).collect(), _expected_trades(raw).collect())


def test_backfill_reads_the_trades_once_to_plan_its_files(spark, sf001, scratch):
    raw = tables.read_raw_trades(spark, sf001)
    read = spark.sparkContext.accumulator(0)

    def counted(name: str) -> str:
        read.add(1)
        return name

    name = F.udf(counted, "string").asNondeterministic()("source_file")
    warehouse.ingest_trade_files(spark, raw.withColumn("source_file", name), scratch, files_per_load=1000)
    # the plan with its counts, the quarantine and the load
    assert read.value == 3 * raw.count()


def test_bars_of_one_month_are_written_by_several_tasks(spark, scratch):
    bars = spark.range(1_500_000).select(
        F.sha2(F.col("id").cast("string"), 512).alias("ticker"), F.timestamp_seconds("id").alias("time"), F.lit(202401).alias("month")
    )
    store.write_table(spark, store.AGG1M, bars, scratch, "replace")
    assert len(store.read_table(spark, scratch).inputFiles()) > 1


def test_backfill_plan_checks_names_by_file(spark, monkeypatch):
    checked = spark.sparkContext.accumulator(0)
    file_date = reports.file_date

    def counted(day):
        checked.add(1)
        return day

    monkeypatch.setattr(reports, "file_date", lambda name: F.udf(counted, "date")(file_date(name)))
    files = spark.range(1000).selectExpr("concat(if(id % 6 = 0, 'notes', '2024-01-0' || id % 6), '.csv.zst') AS path")
    plan = reports.plan_backfill(files, "2024-01-03").orderBy("load_order").collect()
    assert [(r["path"][:10], str(r["file_date"]), r["load_order"]) for r in plan] == [
        ("2024-01-03", "2024-01-03", 1),
        ("2024-01-02", "2024-01-02", 2),
        ("2024-01-01", "2024-01-01", 3),
    ]
    assert checked.value < 50


def test_input_of_a_table_write_is_read_by_all_cores(spark, scratch):
    source, path = os.path.join(scratch, "source"), os.path.join(scratch, "stored")
    rows = spark.range(400).select(F.col("id").cast("string").alias("ticker"), F.timestamp_seconds("id").alias("time"), F.lit(202401).alias("month"))
    rows.repartition(40).write.parquet(source)
    setting = spark.conf.get("spark.sql.files.minPartitionNum", None)
    store.write_table(spark, store.AGG1M, spark.read.parquet(source).withColumn("part", F.spark_partition_id()), path, "replace")
    assert store.read_table(spark, path).select("part").distinct().count() == 40
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) == setting
