"""Stored warehouse tables on plain partitioned Parquet.

Layout, under one warehouse root:

* ``trades``        by New York ``trade_date``
* ``tickers``       by snapshot ``year``
* ``agg1m``, ``agg1m_cons``                       partial bars by ``month`` (yyyymm)
* ``agg1d``, ``agg1d_intra``, ``agg1d_cons``      partial bars by ``year``

Rows are gathered by partition and sorted by ticker and time inside each
file, so Parquet statistics skip row groups for a ticker filter and partition
pruning skips whole days, months or years for a time filter.

Trades and tickers keep the file that delivered them as a column. A change of
stored rows first writes the new content of the partitions it touches to a
staging folder, names that folder in a file beside them and then overwrites the
partitions from it: new files replace old ones only once complete, a job may
read the partitions it rewrites, and a change that was cut off is finished by
the next one.

Each table keeps a load log (``_log``), itself a table partitioned by load and
state: a load that was committed is never applied twice, and one that was
begun is redone after a crash. Looking up one load takes one path, however
many there are; a backfill finds the files still to load by a join.
"""

from __future__ import annotations

import contextlib
import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import timecols

TRADES = "trades"
TICKERS = "tickers"
AGG1M = "agg1m"
AGG1D = "agg1d"
AGG1D_INTRA = "agg1d_intra"
AGG1M_CONS = "agg1m_cons"
AGG1D_CONS = "agg1d_cons"

QUARANTINE_TRADES = "quarantine_trades"
QUARANTINE_TICKERS = "quarantine_tickers"

PARTITIONS = {
    TRADES: ["trade_date"],
    QUARANTINE_TRADES: ["source_file"],
    QUARANTINE_TICKERS: ["snapshot_file"],
    TICKERS: ["year"],
    AGG1M: ["month"],
    AGG1M_CONS: ["month"],
    AGG1D: ["year"],
    AGG1D_INTRA: ["year"],
    AGG1D_CONS: ["year"],
}
# The column naming the file that delivered a row.
FILE_COLUMNS = {
    TRADES: "source_file",
    TICKERS: "snapshot_file",
    QUARANTINE_TRADES: "source_file",
    QUARANTINE_TICKERS: "snapshot_file",
}
SORT_KEYS = {
    TRADES: ["ticker", "time_ns", "sequence_number"],
    QUARANTINE_TRADES: ["ticker", "time_ns", "sequence_number"],
    QUARANTINE_TICKERS: ["ticker"],
    TICKERS: ["ticker", "time"],
}
BAR_TABLES = [AGG1M, AGG1D, AGG1D_INTRA, AGG1M_CONS, AGG1D_CONS]
CONSOLIDATED_TABLES = {AGG1M_CONS, AGG1D_CONS}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def partition_columns(name: str) -> list[str]:
    return PARTITIONS[name]


def sort_columns(name: str) -> list[str]:
    return SORT_KEYS.get(name, ["ticker", "time"])


def with_partition_columns(name: str, df: DataFrame) -> DataFrame:
    """Add the partition column a bar or ticker table derives from its rows."""
    if name in (AGG1M, AGG1M_CONS):
        return df.withColumn("month", timecols.month_key(timecols.ny_date_of_ts(F.col("time"))))
    if name in (AGG1D, AGG1D_INTRA, AGG1D_CONS):
        return df.withColumn("year", F.year(timecols.ny_date_of_ts(F.col("time"))))
    if name == TICKERS:
        return df.withColumn("year", F.year("time"))
    return df


# ---------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table exists once a write job committed a partition or an empty table into it."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    names = [s.getPath().getName() for s in fs.listStatus(jpath)]
    return any("=" in name or name == "_SUCCESS" for name in names)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# ---------------------------------------------------------------- load log


def _log_path(table: str) -> str:
    return os.path.join(table, "_log")


def _log_entry(spark: SparkSession, table: str, load: str, state: str) -> str:
    return os.path.join(_log_path(table), _partition_path(spark, {"load": load, "state": state}))


def log_event(spark: SparkSession, table: str, loads: str | list[str], state: str) -> None:
    """Record that a load, or each of a few, reached `state` ('staged' or 'committed') for the table at `table`."""
    for load in [loads] if isinstance(loads, str) else loads:
        entry = _log_entry(spark, table, load, state)
        if not path_exists(spark, entry):
            write_text(spark, os.path.join(entry, f"{uuid.uuid4().hex}.json"), '{"logged": true}')


def log_committed(table: str, loads: DataFrame) -> None:
    """Record every load named in the only column of `loads` as committed, however many there are."""
    named = loads.toDF("load").where("load is not null").distinct()
    entries = named.select("load", F.lit("committed").alias("state"), F.lit(True).alias("logged"))
    entries.repartition("load").write.mode("append").partitionBy("load", "state").json(_log_path(table))


def has_reached(spark: SparkSession, table: str, load: str, state: str) -> bool:
    """Whether a load was logged with this state. The log names each entry by its load, so nothing else is read."""
    return path_exists(spark, _log_entry(spark, table, load, state))


def load_log(spark: SparkSession, table: str) -> DataFrame:
    """(load, state) of every entry in a table's load log."""
    if not path_exists(spark, _log_path(table)):
        return spark.range(0).selectExpr("string(id) AS load", "string(id) AS state")
    return spark.read.schema("logged boolean, load string, state string").json(_log_path(table)).select("load", "state")


def not_loaded(spark: SparkSession, table: str, files: DataFrame, name: str) -> DataFrame:
    """The rows of `files` whose column `name` is no committed load of the table."""
    done = load_log(spark, table).where("state = 'committed'").select(F.col("load").alias(name))
    return files.join(done, name, "left_anti")


def open_loads(spark: SparkSession, table: str) -> DataFrame:
    """Loads that were begun and never committed."""
    states = load_log(spark, table).groupBy("load").agg(F.bool_or(F.col("state") == "committed").alias("done"))
    return states.where(~F.col("done")).select("load")


# ---------------------------------------------------------------- writes


# Shuffled bytes that one write task should hold; Parquet files come out at about half of it. A table has few
# months and years, so larger shares would leave most cores idle while bars are written.
TASK_BYTES = "64MB"


#: Least parts per core that the input of a table write is read in, as far as its files allow. The rows wanted of
#: a large table, such as those of some daily files, often lie close together and would keep few cores busy.
READS_PER_CORE = 8


@contextlib.contextmanager
def _session_with(spark: SparkSession, wanted: dict[str, str]):
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parquet_session(spark: SparkSession):
    """Size write tasks by TASK_BYTES, and store timestamps as INT64 so that Parquet keeps statistics for them."""
    wanted = {
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    }
    return _session_with(spark, wanted)


def _spread_reads(spark: SparkSession):
    """Read files in enough parts for all cores. For writes that shuffle: others would write a file for each part."""
    return _session_with(spark, {"spark.sql.files.minPartitionNum": str(READS_PER_CORE * spark.sparkContext.defaultParallelism)})


#: Rows of one load that one write task should hold when several loads are written at once.
LOAD_TASK_ROWS = 1_000_000


def _laid_out(name: str, df: DataFrame, load_rows: dict[str, int] | None = None) -> DataFrame:
    """Rows gathered by partition and sorted. Adaptive execution splits large partitions and joins small ones.

    With `load_rows`, the most rows that each load has, every task gets rows of one load only: each load
    writes data files of its own, and all loads are written side by side.
    """
    parts = partition_columns(name)
    if load_rows is None:
        gathered = df.hint("rebalance", *[F.col(c) for c in parts])
    else:
        total, places = 0, []
        for load, rows in load_rows.items():
            tasks = 1 + rows // LOAD_TASK_ROWS
            places += [F.lit(load), F.struct(F.lit(total).alias("first"), F.lit(tasks).alias("tasks"))]
            total += tasks
        place = F.element_at(F.create_map(*places), F.col("load_id"))
        task = place["first"] + F.pmod(F.hash(*sort_columns(name)), place["tasks"])
        gathered = df.repartitionById(total, task.cast("int"))
    return gathered.sortWithinPartitions(*parts, *sort_columns(name))


def write_table(
    spark: SparkSession, name: str, df: DataFrame, path: str, mode: str, load_rows: dict[str, int] | None = None
) -> None:
    """Write rows of table `name` with its layout; `load_rows` names several loads that keep apart (see `_laid_out`).

    Mode 'overwrite' replaces only the partitions written; 'replace' the whole table and its load log.
    """
    with _parquet_session(spark), _spread_reads(spark):
        (
            _laid_out(name, df, load_rows)
            .write.mode("overwrite" if mode == "replace" else mode)
            .option("partitionOverwriteMode", "static" if mode == "replace" else "dynamic")
            .partitionBy(*partition_columns(name))
            .parquet(path)
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path)


# ---------------------------------------------------------------- staged changes


def new_staging(root: str) -> str:
    return os.path.join(root, "_staging", uuid.uuid4().hex)


def stage(spark: SparkSession, df: DataFrame, staging: str, by: str | None = None) -> DataFrame:
    """Write rows to a staging folder, in one part for each value of `by` if given, and read them back."""
    with _parquet_session(spark):
        if by is None:
            df.write.mode("errorifexists").parquet(staging)
        else:
            df.hint("rebalance", F.col(by)).write.mode("errorifexists").partitionBy(by).parquet(staging)
    return spark.read.schema(df.schema).parquet(staging)


@contextlib.contextmanager
def staged(spark: SparkSession, df: DataFrame, root: str, by: str | None = None):
    """Rows staged for the length of a `with` block, whose staging folder is removed when the block succeeds."""
    staging = new_staging(root)
    yield stage(spark, df, staging, by)
    _remove_staging(spark, staging)


def _remove_staging(spark: SparkSession, staging: str) -> None:
    fs, jpath = _fs(spark, staging)
    fs.delete(jpath, True)


def partition_values(df: DataFrame, name: str) -> set[tuple]:
    """Partitions of table `name` that the rows fall into: days, months, years or files."""
    return {tuple(r) for r in df.select(*partition_columns(name)).distinct().collect()}


def in_partitions(name: str, values: set[tuple]) -> Column:
    """Whether a row lies in one of the given partitions. Every table has one partition column."""
    (column,) = partition_columns(name)
    found = F.coalesce(F.col(column).isin([value for (value,) in values if value is not None]), F.lit(False))
    return found | F.col(column).isNull() if (None,) in values else found


def _partition_path(spark: SparkSession, values: dict[str, object]) -> str:
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return "/".join(names.getPartitionPathString(c, None if v is None else str(v)) for c, v in values.items())


def _change_file(table: str) -> str:
    """Names the latest change of partitions; each change is finished before the next is named here."""
    return os.path.join(table, "_change.json")


def replace_partitions(
    spark: SparkSession, name: str, df: DataFrame, path: str, root: str, touched: set[tuple], loads: list[str] | None = None
) -> None:
    """Make `df` the whole content of the `touched` partitions, and log `loads` as committed with it.

    Partitions without rows in `df` end up empty.
    """
    staging = new_staging(root)
    rows = stage(spark, df, staging)
    columns = partition_columns(name)
    emptied = [_partition_path(spark, dict(zip(columns, value))) for value in touched - partition_values(rows, name)]
    change = {"id": f"change-{uuid.uuid4().hex}", "loads": loads or [], "staging": staging, "emptied": emptied}
    write_text(spark, _change_file(path), json.dumps(change), overwrite=True)
    _apply_change(spark, name, path, change)
    _remove_staging(spark, staging)


def _apply_change(spark: SparkSession, name: str, path: str, change: dict) -> None:
    rows = spark.read.parquet(change["staging"])
    write_table(spark, name, rows, path, "overwrite")
    for folder in change["emptied"]:
        nothing = rows.drop(*partition_columns(name)).limit(0)
        nothing.write.mode("overwrite").parquet(os.path.join(path, folder))
    log_event(spark, path, [*change["loads"], change["id"]], "committed")


def finish_changes(spark: SparkSession, name: str, path: str) -> None:
    """Finish a change of partitions that was cut off after its content had been staged."""
    if not path_exists(spark, _change_file(path)):
        return
    try:
        change = json.loads(read_text(spark, _change_file(path)))
    except ValueError:  # cut off while it was being named, so nothing was changed yet
        return
    if not has_reached(spark, path, change["id"], "committed"):
        _apply_change(spark, name, path, change)
