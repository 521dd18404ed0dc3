"""Jobs that load, update, compact and rebuild the stored warehouse tables.

A *load* is one unit of new input (a daily file or one streaming micro-batch)
with a load id. Every table records in its load log which loads it has
committed, so repeating a load never counts it twice, and a load that stopped
half way is redone exactly:

* a load appends its trades and its mergeable partial bars; one found half done
  is redone by rewriting the partitions it touches without its earlier rows;
* a file delivered again replaces its rows wherever they are stored, and the
  bars of the days it had or has trades on are computed again;
* upserts and compaction rewrite whole partitions from a staging copy, and
  readers merge partials, so every read sees one exact bar per key.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import timecols
from tickbars.operators import bars, reports, validate
from tickbars.schema import TICKER_COLUMNS, TRADE_COLUMNS
from tickbars.sources import store
from tickbars.sources.store import (
    AGG1D,
    AGG1D_CONS,
    AGG1D_INTRA,
    AGG1M,
    AGG1M_CONS,
    BAR_TABLES,
    CONSOLIDATED_TABLES,
    TICKERS,
    TRADES,
)

NEW_YORK = ZoneInfo("America/New_York")
QUARANTINE_TRADES = store.QUARANTINE_TRADES
QUARANTINE_TICKERS = store.QUARANTINE_TICKERS
#: Daily tables that follow from a table of minute bars.
MINUTES_OF = {AGG1D_INTRA: AGG1M, AGG1D_CONS: AGG1M_CONS}
#: Compaction joins files below this size; a write task's share makes a file of several times as much.
SMALL_FILE_BYTES = 16 << 20
#: Daily files that a backfill writes side by side, each as a load of its own.
FILES_AT_ONCE = 10
#: A backfill from one raw table reads it about this often, however many files the table holds.
BACKFILL_READS = 3


# ---------------------------------------------------------------- trades


def stored_trade_rows(raw: DataFrame, load_id: str | Column) -> DataFrame:
    """Valid raw rows as stored trades, with their file and load id."""
    load = F.lit(load_id) if isinstance(load_id, str) else load_id
    return validate.conform_trades(validate.valid_trades(raw), keep_source=True).withColumn("load_id", load)


def quarantined_trade_rows(raw: DataFrame, load_id: str | Column) -> DataFrame:
    load = F.lit(load_id) if isinstance(load_id, str) else load_id
    return validate.quarantine_trades(raw).withColumn("load_id", load)


def _write_quarantine(spark: SparkSession, root: str, name: str, rows: DataFrame, mode: str = "overwrite") -> None:
    """Store the quarantined rows of some files in place of their earlier ones, or of all files with mode 'replace'."""
    store.write_table(spark, name, rows, store.table_path(root, name), mode)


def append_quarantine(spark: SparkSession, root: str, rows: DataFrame, load_id: str, name: str = QUARANTINE_TRADES) -> None:
    """Append one load's quarantined rows (streaming loads), once per load."""
    path = os.path.join(root, name + "_streamed")
    if store.has_reached(spark, path, load_id, "committed"):
        return
    with store._parquet_session(spark):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(
            path
        )
    store.log_event(spark, path, load_id, "committed")


def append_load(
    spark: SparkSession,
    name: str,
    path: str,
    rows: DataFrame,
    loads: str | list[str],
    root: str,
    load_rows: dict[str, int] | None = None,
) -> bool:
    """Append the rows of one or several loads (named in their `load_id`) to a table, each load exactly once.

    A load logged as staged but never committed may have left some files; it
    is redone by rewriting the partitions it touches without its earlier rows.
    With `load_rows`, the most rows each load has, loads are written side by
    side into data files of their own.
    """
    store.finish_changes(spark, name, path)
    wanted = [loads] if isinstance(loads, str) else loads
    todo = [load for load in wanted if not store.has_reached(spark, path, load, "committed")]
    begun = [load for load in todo if store.has_reached(spark, path, load, "staged")]
    if begun and store.table_exists(spark, path):
        is_begun = F.col("load_id").isin(begun)
        replace_rows(spark, root, name, rows.where(is_begun), is_begun, begun)
        fresh = [load for load in todo if load not in begun]
    else:
        fresh = todo
    if fresh:
        if len(fresh) < len(wanted):
            rows = rows.where(F.col("load_id").isin(fresh))
        sizes = {load: load_rows.get(load, 0) for load in fresh} if load_rows is not None else None
        store.log_event(spark, path, fresh, "staged")
        store.write_table(spark, name, rows, path, "append", sizes)
        store.log_event(spark, path, fresh, "committed")
    return bool(todo)


def replace_rows(
    spark: SparkSession, root: str, name: str, rows: DataFrame, old: Column, loads: list[str] | None = None
) -> set[tuple]:
    """Put `rows` in the place of all stored rows for which `old` holds; returns the partitions changed.

    Only partitions that hold such rows, or get new ones, are rewritten.
    """
    path = store.table_path(root, name)
    store.finish_changes(spark, name, path)
    stored = store.read_table(spark, path)
    with store.staged(spark, rows, root) as new:
        touched = store.partition_values(new, name) | store.partition_values(stored.where(old), name)
        kept = stored.where(store.in_partitions(name, touched)).where(~F.coalesce(old, F.lit(False)))
        content = kept.select(*new.columns).unionByName(new)
        store.replace_partitions(spark, name, content, path, root, touched, loads)
    return touched


def ingest_trade_files(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    cutoff: str | None = None,
    files_per_load: int | None = None,
    max_files: int | None = None,
    bar_tables: list[str] | None = None,
) -> list[str]:
    """Load daily trade files newest first, up to `cutoff` (inclusive), skipping loaded ones.

    `raw` holds raw trade rows with `source_file`. Files are taken in
    descending name order. Each is a load of its own, with its own data files
    and partial bars, but `files_per_load` of them are written side by side;
    unless given, as many as let `BACKFILL_READS` reads of `raw` do. A restarted backfill skips files already committed and redoes half-written
    ones. Partial bars are added to the bar tables named in `bar_tables`.
    Returns the files loaded by this call.
    """
    # kept, so that the trades are read once for the plan and the counts, and names are checked by file, not by trade
    files = raw.groupBy(F.col("source_file").alias("path")).count().coalesce(1).persist()
    try:
        plan = reports.plan_backfill(files.select("path"), cutoff or "9999-12-31")
        plan = store.not_loaded(spark, store.table_path(root, TRADES), plan, "path").orderBy("load_order")
        todo = [r["path"] for r in plan.select("path", "load_order").collect()]
        if max_files is not None:
            todo = todo[:max_files]
        file_rows = dict(files.where(F.col("path").isin(todo)).collect())
    finally:
        files.unpersist()
    if todo:
        wanted = raw.where(F.col("source_file").isin(todo))
        _write_quarantine(spark, root, QUARANTINE_TRADES, quarantined_trade_rows(wanted, F.col("source_file")))
        at_once = files_per_load or max(FILES_AT_ONCE, -(-len(todo) // BACKFILL_READS))
        for i in range(0, len(todo), at_once):
            batch = todo[i : i + at_once]
            rows = stored_trade_rows(raw.where(F.col("source_file").isin(batch)), F.col("source_file"))
            if bar_tables:
                rows.persist()  # read for each table
            try:
                _load_files(spark, rows, root, batch, bar_tables, file_rows)
            finally:
                rows.unpersist()
    return todo


def _load_files(
    spark: SparkSession, rows: DataFrame, root: str, files: list[str], bar_tables: list[str] | None, file_rows: dict[str, int]
) -> None:
    """Append the stored trades of whole daily files and their partial bars for the given bar tables."""
    if bar_tables:
        add_bar_partials(spark, root, rows, files, bar_tables, file_rows)
    append_load(spark, TRADES, store.table_path(root, TRADES), rows, files, root, file_rows)


def ingest_trade_file_paths(
    spark: SparkSession,
    folder: str,
    root: str,
    cutoff: str | None = None,
    files_per_load: int = FILES_AT_ONCE,
    max_files: int | None = None,
    bar_tables: list[str] | None = None,
) -> list[str]:
    """Backfill daily trade files from a folder, newest first, reading only each load's own files.

    The file plan comes from the folder listing; every load reads its files
    with the header-bound trade file reader and is committed per file name,
    exactly like `ingest_trade_files`.
    """
    from tickbars.sources import trade_files

    plan = trade_files.plan_trade_files(spark, folder, cutoff or "9999-12-31")
    plan = store.not_loaded(spark, store.table_path(root, TRADES), plan, "name").orderBy("load_order")
    todo = [(r["name"], r["path"]) for r in plan.collect()]
    if max_files is not None:
        todo = todo[:max_files]
    loaded: list[str] = []
    for i in range(0, len(todo), files_per_load):
        batch = todo[i : i + files_per_load]
        raw = trade_files.read_trade_files(spark, [p for _, p in batch])
        names = [n for n, _ in batch]
        rows = stored_trade_rows(raw, F.col("source_file")).persist()  # text is parsed once
        try:
            file_rows = dict(rows.groupBy("load_id").count().collect())
            _write_quarantine(spark, root, QUARANTINE_TRADES, quarantined_trade_rows(raw, F.col("source_file")))
            _load_files(spark, rows, root, names, bar_tables, file_rows)
        finally:
            rows.unpersist()
        loaded += names
    return loaded


def reload_trade_file(spark: SparkSession, raw: DataFrame, root: str, source_file: str) -> None:
    """Replace all that one daily file delivered before by the raw rows `raw` holds of it now.

    Covers its trades on every day, its quarantined rows and the bars of those
    days in every bar table kept. The content may differ from the earlier one.
    A reload that was cut off can be run again.
    """
    raw = raw.where(F.col("source_file") == F.lit(source_file))
    same_file = F.col("source_file") == F.lit(source_file)
    bad = quarantined_trade_rows(raw, source_file)
    if store.table_exists(spark, store.table_path(root, QUARANTINE_TRADES)):
        replace_rows(spark, root, QUARANTINE_TRADES, bad, same_file)
    else:
        _write_quarantine(spark, root, QUARANTINE_TRADES, bad)
    days = replace_rows(spark, root, TRADES, stored_trade_rows(raw, source_file), same_file, [source_file])
    restate_bars(spark, root, [day for (day,) in days], [source_file])


def restate_bars(spark: SparkSession, root: str, days: list[date], loads: list[str] | None = None) -> None:
    """Compute the bars of some New York days again from the stored trades, in every bar table kept."""
    trades = read_trades(spark, root).where(F.col("trade_date").isin(days))
    for name in BAR_TABLES:
        if days and store.table_exists(spark, store.table_path(root, name)):
            rows = store.with_partition_columns(name, _partials_for(name, trades)).withColumn("load_id", F.lit("restated"))
            replace_rows(spark, root, name, rows, timecols.ny_date_of_ts(F.col("time")).isin(days), loads)


def read_trades(spark: SparkSession, root: str, include_load: bool = False) -> DataFrame:
    """The stored trades table (with `source_file` and `load_id` when asked)."""
    df = store.read_table(spark, store.table_path(root, TRADES))
    return df.select(*TRADE_COLUMNS, *(["source_file", "load_id"] if include_load else []))


def scan_trades(spark: SparkSession, root: str, tickers: list[str], start_ns: int, end_ns: int) -> DataFrame:
    """Stored trades of some tickers with start_ns <= time_ns < end_ns.

    The trade-date partition predicate is derived from the time range, so
    only the New York days the range covers are listed and read; the ticker
    and time filters reach the Parquet scan as pushed filters.
    """
    first_day, last_day = ny_dates_spanning(start_ns, end_ns)
    df = store.read_table(spark, store.table_path(root, TRADES))
    return (
        df.where(F.col("trade_date").between(F.lit(first_day), F.lit(last_day)))
        .where(F.col("ticker").isin(tickers))
        .where((F.col("time_ns") >= F.lit(start_ns)) & (F.col("time_ns") < F.lit(end_ns)))
        .select(*TRADE_COLUMNS)
    )


def ny_dates_spanning(start_ns: int, end_ns: int) -> tuple[date, date]:
    """First and last New York date touched by the half-open range [start_ns, end_ns)."""
    first = datetime.fromtimestamp(start_ns // 10**9, tz=timezone.utc).astimezone(NEW_YORK).date()
    last = datetime.fromtimestamp((end_ns - 1) // 10**9, tz=timezone.utc).astimezone(NEW_YORK).date()
    return first, last


def scan_bars(spark: SparkSession, root: str, tickers: list[str], start_ns: int, end_ns: int, name: str = AGG1M) -> DataFrame:
    """Stored bars of some tickers whose start lies in [start_ns, end_ns).

    Only the month (or year) partitions the range covers are read, and the
    ticker filter reaches the Parquet scan before partials are merged.
    """
    first_day, last_day = ny_dates_spanning(start_ns, end_ns)
    part = store.partition_columns(name)[0]
    if part == "month":
        lo, hi = first_day.year * 100 + first_day.month, last_day.year * 100 + last_day.month
    else:
        lo, hi = first_day.year, last_day.year
    start = F.timestamp_micros(F.lit(start_ns // 1000))
    end = F.timestamp_micros(F.lit(end_ns // 1000))
    partials = (
        read_partials(spark, root, name)
        .where(F.col(part).between(lo, hi))
        .where(F.col("ticker").isin(tickers))
        .where((F.col("time") >= start) & (F.col("time") < end))
    )
    consolidated = name in CONSOLIDATED_TABLES
    merged = bars.merge_partials(partials, consolidated)
    return bars.finish_consolidated_bars(merged) if consolidated else bars.finish_bars(merged)


# ---------------------------------------------------------------- bars


def _partials_for(
    name: str, trades: DataFrame, minute_partials: DataFrame | None = None, by: list[str] | None = None
) -> DataFrame:
    """Partial bars of a table, kept apart by the columns `by`.

    Given minute partials, the daily roll-up reads those instead of the trades.
    """
    if name == AGG1M:
        return bars.partial_bars(bars.intraday_trades(trades), bars.MINUTE, by)
    if name == AGG1D:
        return bars.partial_bars(bars.day_trades(trades), bars.DAY, by)
    if name == AGG1D_INTRA:
        minutes = minute_partials if minute_partials is not None else _partials_for(AGG1M, trades, by=by)
        return bars.rollup_to_days(minutes, by=by)
    if name == AGG1M_CONS:
        return bars.consolidated_partial_bars(trades, bars.MINUTE, by=by)
    if name == AGG1D_CONS and minute_partials is not None:
        return bars.rollup_to_days(minute_partials, consolidated=True, by=by)
    if name == AGG1D_CONS:
        return bars.consolidated_partial_bars(trades, bars.DAY, by=by)
    raise ValueError(name)


def add_bar_partials(
    spark: SparkSession,
    root: str,
    trades: DataFrame,
    loads: str | list[str],
    tables: list[str] | None = None,
    load_rows: dict[str, int] | None = None,
) -> None:
    """Append the partial bars of one load, or of several files, to every bar table, each exactly once.

    Each file's partials carry its own name as load id, so files count once
    however a restarted backfill groups them. The daily-from-minute table is
    rolled up from the minute partials of the load, never from the trades.
    `load_rows` is as for `append_load`: a load has no more bars than trades.
    """
    if isinstance(loads, str):
        trades = trades.withColumn("load_id", F.lit(loads))
    else:
        trades = trades.where(F.col("source_file").isin(loads)).withColumn("load_id", F.col("source_file"))
    tables = tables or BAR_TABLES
    # minute partials that a daily table follows from are computed once for both
    minutes = {m: _partials_for(m, trades, by=["load_id"]).persist() for d, m in MINUTES_OF.items() if {d, m} <= set(tables)}
    try:
        for name in tables:
            partials = minutes.get(name)
            if partials is None:
                partials = _partials_for(name, trades, minutes.get(MINUTES_OF.get(name)), by=["load_id"])
            rows = store.with_partition_columns(name, partials)
            append_load(spark, name, store.table_path(root, name), rows, loads, root, load_rows)
    finally:
        for cached in minutes.values():
            cached.unpersist()


def read_partials(spark: SparkSession, root: str, name: str) -> DataFrame:
    return store.read_table(spark, store.table_path(root, name))


def read_bars(spark: SparkSession, root: str, name: str, tickers: list[str] | None = None) -> DataFrame:
    """Finished bars of a stored bar table: partials merged to one exact row per key.

    With `tickers`, only those tickers' rows are read (the filter reaches the
    Parquet scan, whose files are sorted by ticker).
    """
    consolidated = name in CONSOLIDATED_TABLES
    partials = read_partials(spark, root, name)
    if tickers is not None:
        partials = partials.where(F.col("ticker").isin(tickers))
    merged = bars.merge_partials(partials, consolidated)
    return bars.finish_consolidated_bars(merged) if consolidated else bars.finish_bars(merged)


def store_bars(
    spark: SparkSession,
    root: str,
    name: str,
    trades: DataFrame,
    load_id: str = "rebuild",
    files: DataFrame | None = None,
    minute_partials: DataFrame | None = None,
) -> None:
    """Compute a bar table over all given trades and store it in place of what was there.

    `files`, a column of file names, are logged as loaded, so that a later backfill does not add them again.
    """
    partials = _partials_for(name, trades, minute_partials)
    partials = store.with_partition_columns(name, partials).withColumn("load_id", F.lit(load_id))
    path = store.table_path(root, name)
    store.write_table(spark, name, partials, path, "replace")
    store.log_event(spark, path, load_id, "committed")
    if files is not None:
        store.log_committed(path, files)


def upsert_bars(spark: SparkSession, root: str, name: str, trades: DataFrame, load_id: str) -> bool:
    """Upsert one batch's bars into a stored bar table in place.

    Touched partitions are rewritten with one merged row per key (updated
    bars and new bars); untouched partitions keep their files. The merged
    rows are staged before the overwrite and the staging folder is logged,
    so a crash between the two is finished from the staging copy and a
    repeated batch is skipped.
    """
    path = store.table_path(root, name)
    store.finish_changes(spark, name, path)
    if store.has_reached(spark, path, load_id, "committed"):
        return False
    consolidated = name in CONSOLIDATED_TABLES
    partials = store.with_partition_columns(name, _partials_for(name, trades)).withColumn("load_id", F.lit(load_id))
    with store.staged(spark, partials, root) as new:
        touched = store.partition_values(new, name)
        existing = store.read_table(spark, path).where(store.in_partitions(name, touched)).select(*new.columns)
        merged = bars.merge_partials(existing.unionByName(new), consolidated)
        merged = store.with_partition_columns(name, merged).withColumn("load_id", F.lit("merged"))
        store.replace_partitions(spark, name, merged, path, root, touched, [load_id])
    return True


# ---------------------------------------------------------------- tickers


def stored_ticker_rows(raw: DataFrame, load_id: str | Column) -> DataFrame:
    """Valid raw snapshot rows as stored tickers, with their file, year and load id."""
    load = F.lit(load_id) if isinstance(load_id, str) else load_id
    rows = validate.conform_snapshots(raw, keep_source=True).withColumn("load_id", load)
    return store.with_partition_columns(TICKERS, rows)


def load_ticker_snapshots(
    spark: SparkSession, raw: DataFrame, root: str, load_id: str = "snapshots", mode: str = "overwrite"
) -> None:
    """Store valid snapshot rows by year, quarantine the rest; a file loaded again replaces itself.

    Mode 'replace' replaces the whole table.
    """
    path = store.table_path(root, TICKERS)
    rows = stored_ticker_rows(raw, load_id)
    bad = validate.quarantine_snapshots(raw).withColumn("load_id", F.lit(load_id))
    if mode == "replace" or not store.table_exists(spark, path):
        store.write_table(spark, TICKERS, rows, path, "replace")
        _write_quarantine(spark, root, QUARANTINE_TICKERS, bad, "replace")
    else:
        files = [r[0] for r in raw.select("snapshot_file").distinct().collect()]
        same_files = F.col("snapshot_file").isin(files)
        replace_rows(spark, root, QUARANTINE_TICKERS, bad, same_files)
        replace_rows(spark, root, TICKERS, rows, same_files)
    store.log_event(spark, path, load_id, "committed")


def append_ticker_snapshots(spark: SparkSession, raw: DataFrame, root: str) -> None:
    """Load snapshot files oldest first, each appending to what is stored; loaded files are skipped.

    Each file is a load of its own, but several are written side by side.
    """
    path = store.table_path(root, TICKERS)
    files = raw.select("snapshot_file").where(F.col("snapshot_file").isNotNull()).distinct()
    todo = sorted(r[0] for r in store.not_loaded(spark, path, files, "snapshot_file").collect())
    with store.staged(spark, raw.where(F.col("snapshot_file").isin(todo)), root, by="snapshot_file") as split:
        file = F.col("snapshot_file")
        file_rows = dict(split.groupBy(file).count().collect())
        for i in range(0, len(todo), FILES_AT_ONCE):
            names = todo[i : i + FILES_AT_ONCE]
            own = split.where(file.isin(names))
            bad = validate.quarantine_snapshots(own).withColumn("load_id", file)
            _write_quarantine(spark, root, QUARANTINE_TICKERS, bad)
            append_load(spark, TICKERS, path, stored_ticker_rows(own, file), names, root, file_rows)


def read_tickers(spark: SparkSession, root: str) -> DataFrame:
    return store.read_table(spark, store.table_path(root, TICKERS)).select(*TICKER_COLUMNS)


# ---------------------------------------------------------------- compaction and rebuild


def compact_tables(spark: SparkSession, root: str, tables: list[str] | None = None) -> None:
    """Rewrite tables into fewer sorted files; bar tables merge partials into one row per key.

    Only partitions that gain by it are rewritten, so a second run writes
    nothing. A partition switches to its compacted files only when they are
    complete. Refuses to run while a load is half done.
    """
    for name in tables or [TRADES, TICKERS, *BAR_TABLES]:
        path = store.table_path(root, name)
        if not store.table_exists(spark, path):
            continue
        store.finish_changes(spark, name, path)
        pending = [r["load"] for r in store.open_loads(spark, path).take(10)]
        if pending:
            raise RuntimeError(f"{name}: loads {pending} are not committed; finish them before compacting")
        touched = store.partition_values(_scattered_partitions(spark, root, name), name)
        if not touched:
            continue
        rows = store.read_table(spark, path).where(store.in_partitions(name, touched))
        if name in BAR_TABLES:
            merged = bars.merge_partials(rows, name in CONSOLIDATED_TABLES)
            rows = store.with_partition_columns(name, merged).withColumn("load_id", F.lit("compacted"))
        store.replace_partitions(spark, name, rows, path, root, touched)


def _scattered_partitions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Partitions with several small files, or with bars of several loads, whose partials may share a key."""
    scattered = files_per_partition(spark, root, name).where("small_files > 1").select(*store.partition_columns(name))
    if name in BAR_TABLES:
        loads = read_partials(spark, root, name).groupBy(*store.partition_columns(name))
        loads = loads.agg(F.min("load_id").alias("first"), F.max("load_id").alias("last")).where("first <> last")
        scattered = scattered.unionByName(loads.select(*store.partition_columns(name)))
    return scattered


def files_per_partition(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of each partition of a stored table, the data files that hold them, and how many of those are small."""
    rows = store.read_table(spark, store.table_path(root, name))
    per_file = rows.groupBy(*store.partition_columns(name), F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes")
    )
    return per_file.groupBy(*store.partition_columns(name)).agg(
        F.sum("rows").alias("rows"), F.count("file").alias("files"), F.count_if(F.col("bytes") < SMALL_FILE_BYTES).alias("small_files")
    )


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Compact trades and tickers; returns each partition's rows and its data files before and after."""
    found = None
    for name in (TRADES, TICKERS):
        part = F.col(store.partition_columns(name)[0]).cast("string").alias("partition")
        before = files_per_partition(spark, root, name).select(part, F.col("files").alias("files_before"))
        before = store.stage(spark, before, store.new_staging(root))
        compact_tables(spark, root, [name])
        after = files_per_partition(spark, root, name).select(part, "rows", F.col("files").alias("files_after"))
        one = after.join(before, "partition").select(
            F.lit(name).alias("table"), "partition", "rows", "files_before", "files_after"
        )
        found = one if found is None else found.unionByName(one)
    return found


def rebuild_warehouse(spark: SparkSession, raw_trades: DataFrame, raw_tickers: DataFrame, root: str) -> DataFrame:
    """Recreate every table from the raw inputs and return (table, rows).

    Every table is replaced as a whole, with its load log, which then names
    each file of the input: a later backfill adds new files only. Bars are
    computed from the stored trades, and daily bars that follow from minute bars
    from those stored. Every table is registered as a view.
    """
    rebuild_trades(spark, raw_trades, root)
    load_ticker_snapshots(spark, raw_tickers, root, "rebuild", "replace")
    return register_views(spark, root)


def rebuild_trades(spark: SparkSession, raw: DataFrame, root: str) -> None:
    """Recreate the stored trades, their quarantine and every bar table from raw trades."""
    path = store.table_path(root, TRADES)
    store.write_table(spark, TRADES, stored_trade_rows(raw, "rebuild"), path, "replace")
    _write_quarantine(spark, root, QUARANTINE_TRADES, quarantined_trade_rows(raw, "rebuild"), "replace")
    store.log_event(spark, path, "rebuild", "committed")
    store.log_committed(path, raw.select("source_file"))
    files = store.load_log(spark, path).select("load")
    stored = read_trades(spark, root)
    for name in BAR_TABLES:
        minutes = read_partials(spark, root, MINUTES_OF[name]) if name in MINUTES_OF else None
        store_bars(spark, root, name, stored, "rebuild", files, minutes)


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Register every stored table as a temporary view and return (table, rows) for each."""
    views = {TRADES: read_trades(spark, root), TICKERS: read_tickers(spark, root)}
    for name in BAR_TABLES:
        views[name] = read_bars(spark, root, name)
    counts = None
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts

