"""Streams equal batch runs: split batches, reversed arrival, restart from the checkpoint, replay."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from golden import golden_trades
from tickbars.operators import bars, validate
from tickbars.plans import warehouse
from tickbars.schema import RAW_TICKER_SCHEMA, RAW_TRADE_SCHEMA
from tickbars.sources import store, tables
from tickbars.streaming import ingest


def _deliver(df, folder, name):
    """Write one arriving Parquet file into the stream's input folder."""
    tmp = folder + "-" + name
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, name + ".parquet"))


def _run(spark, arrivals, root, checkpoint, tables_=None):
    stream = spark.readStream.schema(RAW_TRADE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(arrivals)
    q = ingest.start_trade_stream(stream, root, checkpoint, tables_)
    q.awaitTermination()
    return q


@pytest.mark.parametrize("reverse", [False, True])
def test_stream_equals_batch_with_restart_and_replay(spark, scratch, reverse):
    trades = golden_trades(spark)
    first = trades.where(F.col("sequence_number") <= 5)
    second = trades.where(F.col("sequence_number") > 5)
    if reverse:
        first, second = second, first
    arrivals, root, ckpt = (os.path.join(scratch, p) for p in ("in", "wh", "ckpt"))
    _deliver(first, arrivals, "a")
    _run(spark, arrivals, root, ckpt)
    time.sleep(1.1)
    _deliver(second, arrivals, "b")
    _run(spark, arrivals, root, ckpt)
    ingest.ingest_trade_batch(spark, second, 1, root, prefix=ingest.stream_id("stream", ckpt))
    valid = validate.valid_trades(trades)
    expected = {
        store.AGG1M: bars.bars_1m(valid),
        store.AGG1D: bars.bars_1d(valid),
        store.AGG1D_INTRA: bars.bars_1d_intraday(valid),
        store.AGG1M_CONS: bars.bars_1m_consolidated(valid),
        store.AGG1D_CONS: bars.bars_1d_consolidated(valid),
    }
    for name, exp in expected.items():
        assert_same_rows(warehouse.read_bars(spark, root, name).collect(), exp.collect())
    assert warehouse.read_trades(spark, root).count() == 13


def test_half_applied_batch_is_redone_exactly(spark, scratch):
    trades = golden_trades(spark)
    root = os.path.join(scratch, "wh")
    ingest.ingest_trade_batch(spark, trades.where(F.col("sequence_number") <= 6), 0, root, "stream", [store.AGG1M])
    batch = trades.where(F.col("sequence_number") > 6)
    rows = warehouse.stored_trade_rows(batch, ingest.load_id_of("stream", 1))
    path = store.table_path(root, store.AGG1M)
    partial = store.with_partition_columns(store.AGG1M, warehouse._partials_for(store.AGG1M, rows.limit(2)))
    store.log_event(spark, path, ingest.load_id_of("stream", 1), "staged")
    store.write_table(spark, store.AGG1M, partial.withColumn("load_id", F.lit(ingest.load_id_of("stream", 1))), path, "append")
    ingest.ingest_trade_batch(spark, batch, 1, root, "stream", [store.AGG1M])
    assert_same_rows(warehouse.read_bars(spark, root, store.AGG1M).collect(), bars.bars_1m(validate.valid_trades(trades)).collect())


def test_snapshot_stream(spark, sf001, scratch):
    raw = tables.read_raw_tickers(spark, sf001)
    arrivals, root, ckpt = (os.path.join(scratch, p) for p in ("in", "wh", "ckpt"))
    raw.repartition("snapshot_file").write.partitionBy("snapshot_file").parquet(arrivals)
    stream = spark.readStream.schema(RAW_TICKER_SCHEMA).option("maxFilesPerTrigger", 20).parquet(arrivals)
    ingest.start_snapshot_stream(stream, root, ckpt).awaitTermination()
    assert_same_rows(warehouse.read_tickers(spark, root).collect(), validate.conform_snapshots(raw).collect())


def test_two_streams_into_one_warehouse_lose_nothing(spark, scratch):
    trades = golden_trades(spark)
    root = os.path.join(scratch, "wh")
    for number, part in enumerate([F.col("sequence_number") <= 6, F.col("sequence_number") > 6]):
        arrivals, checkpoint = os.path.join(scratch, f"in-{number}"), os.path.join(scratch, f"ckpt-{number}")
        trades.where(part).write.parquet(arrivals)
        stream = spark.readStream.schema(trades.schema).parquet(arrivals)
        ingest.start_trade_stream(stream, root, checkpoint, [store.AGG1M]).awaitTermination()
    assert_same_rows(warehouse.read_bars(spark, root, store.AGG1M).collect(), bars.bars_1m(validate.valid_trades(trades)).collect())


def test_two_enriching_streams_into_one_sink_lose_nothing(spark, sf001, scratch):
    trades = golden_trades(spark)
    sink = os.path.join(scratch, "sink")
    lookup = ingest.VenueLookup(lambda: tables.read_exchange_feed(spark, sf001))
    for number, part in enumerate([F.col("sequence_number") <= 6, F.col("sequence_number") > 6]):
        arrivals, checkpoint = os.path.join(scratch, f"in-{number}"), os.path.join(scratch, f"ckpt-{number}")
        trades.where(part).write.parquet(arrivals)
        ingest.start_enrich_stream(spark.readStream.schema(trades.schema).parquet(arrivals), lookup, sink, checkpoint).awaitTermination()
    assert sorted(r["sequence_number"] for r in spark.read.parquet(sink).collect()) == list(range(1, 14))


def test_a_batch_read_by_one_task_is_spread_over_the_cores(spark, sf001, scratch, monkeypatch):
    raw = tables.read_raw_trades(spark, sf001).coalesce(1)
    parts = []
    add = warehouse.add_bar_partials
    monkeypatch.setattr(warehouse, "add_bar_partials", lambda s, r, rows, *rest: (parts.append(rows.rdd.getNumPartitions()), add(s, r, rows, *rest)))
    for _ in range(2):
        ingest.ingest_trade_batch(spark, raw, 0, scratch, "spread", [store.AGG1M, store.AGG1D_INTRA], store_trades=False)
    assert parts[0] == spark.sparkContext.defaultParallelism
    expected = bars.bars_1d_intraday(validate.valid_trades(raw))
    assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1D_INTRA).collect(), expected.collect())


def test_a_replayed_batch_is_not_computed_again(spark, scratch, monkeypatch):
    trades = golden_trades(spark)
    computed = []
    rows_of = warehouse.stored_trade_rows
    monkeypatch.setattr(warehouse, "stored_trade_rows", lambda *args: (computed.append(args[1]), rows_of(*args))[1])
    for _ in range(2):
        ingest.ingest_trade_batch(spark, trades, 0, scratch, "stream", [store.AGG1M])
    assert computed == [ingest.load_id_of("stream", 0)]
    # a batch that did not reach every table is applied to the rest
    ingest.ingest_trade_batch(spark, trades, 0, scratch, "stream", [store.AGG1M, store.AGG1D])
    valid = validate.valid_trades(trades)
    assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1M).collect(), bars.bars_1m(valid).collect())
    assert_same_rows(warehouse.read_bars(spark, scratch, store.AGG1D).collect(), bars.bars_1d(valid).collect())
