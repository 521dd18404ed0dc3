"""Daily trade files: zstd-compressed, pipe-delimited text with a header.

A file is named for its trading day (`YYYY-MM-DD...`). Times are epoch
nanoseconds or New York local text with up to nine fractional digits; tape
and venues are codes or labels; conditions are a JSON-style array such as
`[12,37]`. An empty field or `\\N` is the type's default: 0 for numbers that a
trade always has, null for others. A row with a value that cannot be read fails
the format checks, so it is quarantined rather than stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import codes
from tickbars.functions.timecols import NEW_YORK
from tickbars.operators import reports
from tickbars.schema import RAW_TRADE_COLUMNS
from tickbars.sources import delimited

FILE_COLUMNS = [
    "sequence_number",
    "tape",
    "id",
    "ticker",
    "time",
    "time_participant",
    "time_trf",
    "price",
    "size",
    "conditions",
    "correction",
    "exchange",
    "trf",
]


def _text(name: str) -> Column:
    c = F.col(name)
    return F.when((c == "") | (c == "\\N"), F.lit(None)).otherwise(c)


def _number(name: str, kind: str) -> Column:
    """A number that is 0 when empty and null when it cannot be read."""
    return F.when(_text(name).isNull(), F.lit(0).cast(kind)).otherwise(F.col(name).try_cast(kind))


def epoch_ns_of_text(c: Column) -> Column:
    """Epoch nanoseconds of epoch-nanosecond digits or of New York local 'yyyy-MM-dd HH:mm:ss[.f]' text."""
    digits = c.rlike(r"^-?[0-9]+$")
    local = F.try_make_timestamp(
        F.substring(c, 1, 4).try_cast("int"),
        F.substring(c, 6, 2).try_cast("int"),
        F.substring(c, 9, 2).try_cast("int"),
        F.substring(c, 12, 2).try_cast("int"),
        F.substring(c, 15, 2).try_cast("int"),
        F.substring(c, 18, 2).try_cast("decimal(2,0)"),
        F.lit(NEW_YORK),
    )
    fraction = F.rpad(F.regexp_extract(c, r"^.{19}\.([0-9]{1,9})$", 1), 9, "0").try_cast("long")
    local_ns = F.unix_seconds(local) * F.lit(1_000_000_000) + F.coalesce(fraction, F.lit(0))
    well_formed = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$")
    return F.when(digits, c.try_cast("long")).when(well_formed, local_ns)


def _code(c: Column, label_to_code) -> Column:
    return F.coalesce(label_to_code(c), c.try_cast("tinyint"))


def parse_trade_text(text: DataFrame) -> DataFrame:
    """Typed raw trade rows from the text columns of trade files (with `_file`)."""
    conditions = _text("conditions")
    times = {name: epoch_ns_of_text(_text(name)) for name in ("time", "time_participant", "time_trf")}
    unreadable = F.lit(False)
    for name in ("time_participant", "time_trf"):
        unreadable = unreadable | (_text(name).isNotNull() & times[name].isNull())
    trf = _text("trf")
    return text.select(
        _number("sequence_number", "long").alias("sequence_number"),
        _code(_text("tape"), codes.tape_code).alias("tape"),
        _number("id", "decimal(20,0)").alias("id"),
        F.coalesce("ticker", F.lit("")).alias("ticker"),
        F.when(~unreadable, times["time"]).alias("time_ns"),
        times["time_participant"].alias("time_participant_ns"),
        times["time_trf"].alias("time_trf_ns"),
        _number("price", "double").alias("price"),
        _number("size", "long").alias("size"),
        F.when(conditions.isNull(), F.array().cast("array<smallint>"))
        .otherwise(F.from_json(conditions, "array<smallint>"))
        .alias("conditions"),
        _number("correction", "smallint").alias("correction"),
        _code(_text("exchange"), codes.venue_code).alias("exchange"),
        F.when(trf.isNotNull(), F.coalesce(_code(trf, codes.venue_code), F.lit(-1).cast("tinyint"))).alias("trf"),
        F.col("_file").alias("source_file"),
    ).select(*RAW_TRADE_COLUMNS)


def read_trade_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw trade rows of daily trade files, columns bound by header name."""
    return parse_trade_text(delimited.read_by_header(spark, paths, FILE_COLUMNS, "|"))


def trade_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw trade rows of trade files arriving in `folder`, as a stream.

    A stream cannot group files by header, so every file must list the
    columns in the standard order; a file whose header differs fails the
    query instead of binding columns by position.
    """
    schema = ", ".join(f"`{c}` string" for c in FILE_COLUMNS)
    text = (
        spark.readStream.schema(schema)
        .option("sep", "|")
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(folder)
        .withColumn("_file", F.col("_metadata.file_name"))
    )
    return parse_trade_text(text)


def plan_trade_files(spark: SparkSession, folder: str, cutoff: str) -> DataFrame:
    """Files of a folder to load up to `cutoff`, newest first: (path, name, file_date, load_order).

    The listing reads file metadata only; file contents are never opened.
    """
    listing = spark.read.format("binaryFile").load(folder).select(
        F.col("path").alias("full_path"), F.element_at(F.split("path", "/"), -1).alias("path")
    )
    plan = reports.plan_backfill(listing.select("path"), cutoff)
    return plan.join(listing, "path").select(F.col("full_path").alias("path"), F.col("path").alias("name"), "file_date", "load_order")
