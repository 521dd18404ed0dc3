"""Incremental loads with Structured Streaming.

Every micro-batch is one *load* whose id is derived from the batch id. The
`foreachBatch` function appends the batch's stored trades and its partial
bars to each maintained table through the tables' load logs, so:

* there is no watermark: a trade of any age simply adds a partial to its
  bucket, and readers merge partials into the exact bar;
* a replayed batch (same batch id after a restart) is skipped, and one that
  stopped half way is redone without doubling;
* the checkpoint records source progress, so a restart resumes where the
  last committed batch ended.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.operators import exchanges, lookups, validate
from tickbars.plans import warehouse
from tickbars.sources import store

ALL_BARS = list(store.BAR_TABLES)


def stream_id(kind: str, checkpoint: str) -> str:
    """A name that tells streams apart by their checkpoint, which numbers their batches from 0."""
    return f"{kind}-{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:12]}"


def load_id_of(prefix: str, batch_id: int) -> str:
    return f"{prefix}-{batch_id:010d}"


def ingest_trade_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    root: str,
    prefix: str,
    bar_tables: list[str] | None = None,
    store_trades: bool = True,
) -> None:
    """Apply one micro-batch of raw trades to the warehouse at `root`, once per `prefix` (the stream's name) and batch."""
    load_id = load_id_of(prefix, batch_id)
    tables = ALL_BARS if bar_tables is None else bar_tables
    kept = [*tables, *([store.TRADES, store.QUARANTINE_TRADES + "_streamed"] if store_trades else [])]
    if all(store.has_reached(spark, store.table_path(root, name), load_id, "committed") for name in kept):
        return
    # A batch may be one file that a single task reads; the work that follows is spread over all cores.
    tasks = spark.sparkContext.defaultParallelism
    rows = warehouse.stored_trade_rows(batch, load_id).repartition(tasks, "ticker", "time_ns").persist()
    try:
        load_rows = {load_id: rows.count()}
        if store_trades:
            warehouse.append_load(spark, store.TRADES, store.table_path(root, store.TRADES), rows, load_id, root, load_rows)
            bad = warehouse.quarantined_trade_rows(batch, load_id)
            warehouse.append_quarantine(spark, root, bad, load_id)
        if tables:
            warehouse.add_bar_partials(spark, root, rows, load_id, tables, load_rows)
    finally:
        rows.unpersist()


def start_trade_stream(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    bar_tables: list[str] | None = None,
    store_trades: bool = True,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a stream of raw trades that keeps the warehouse at `root` current.

    With `available_now` the query processes everything available and stops;
    otherwise it runs with the default micro-batch trigger.
    """
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        ingest_trade_batch(spark, batch, batch_id, root, stream_id("stream", checkpoint), bar_tables, store_trades)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_snapshot_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, prefix: str) -> None:
    """Apply one micro-batch of raw ticker snapshot rows to the stored ticker table."""
    load_id = load_id_of(prefix, batch_id)
    rows = warehouse.stored_ticker_rows(batch, load_id)
    warehouse.append_load(spark, store.TICKERS, store.table_path(root, store.TICKERS), rows, load_id, root)
    bad = validate.quarantine_snapshots(batch).withColumn("load_id", F.lit(load_id))
    warehouse.append_quarantine(spark, root, bad, load_id, store.QUARANTINE_TICKERS)


def start_snapshot_stream(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream of raw ticker snapshot rows into the stored ticker table."""
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(lambda b, i: ingest_snapshot_batch(spark, b, i, root, stream_id("snapshots", checkpoint))).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class VenueLookup:
    """The venue lookup table, reloaded from the latest saved response once it is older than `refresh_seconds`.

    The table has at most one row per venue id and is cached on the
    executors; stale copies are released when a new one is loaded.
    """

    def __init__(self, load_feed, refresh_seconds: float = 300.0, clock=time.monotonic):
        self._load_feed = load_feed
        self._refresh = refresh_seconds
        self._clock = clock
        self._table: DataFrame | None = None
        self._loaded_at = 0.0
        self.reloads = 0

    def get(self) -> DataFrame:
        now = self._clock()
        if self._table is None or now - self._loaded_at >= self._refresh:
            fresh = exchanges.venue_table(self._load_feed()).cache()
            fresh.count()
            if self._table is not None:
                self._table.unpersist()
            self._table, self._loaded_at = fresh, now
            self.reloads += 1
        return self._table


def enrich_trade_batch(spark: SparkSession, batch: DataFrame, batch_id: int, lookup: VenueLookup, sink: str, prefix: str) -> None:
    """Attach venue attributes to one micro-batch of valid trades and write them to `sink`, once per stream and batch."""
    load_id = load_id_of(prefix, batch_id)
    if store.has_reached(spark, sink, load_id, "committed"):
        return
    enriched = lookups.lookup_exchange(validate.valid_trades(batch), lookup.get())
    enriched = enriched.withColumn("load_id", F.lit(load_id))
    with store._parquet_session(spark):
        enriched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(sink)
    store.log_event(spark, sink, load_id, "committed")


def start_enrich_stream(
    stream: DataFrame, lookup: VenueLookup, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a stream that enriches raw trades with venue attributes into the table at `sink`."""
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(lambda b, i: enrich_trade_batch(spark, b, i, lookup, sink, stream_id("enrich", checkpoint))).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
