"""Daily ticker snapshot files: comma-delimited text with a header, one file per snapshot date.

Columns are bound by name and unknown columns are ignored. Quoted fields may
hold commas, doubled quotes and newlines; a leading apostrophe is ordinary
text. The snapshot date comes from the file name, per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import validate
from tickbars.schema import RAW_TICKER_COLUMNS
from tickbars.sources import delimited

FILE_COLUMNS = [c for c in RAW_TICKER_COLUMNS if c != "snapshot_file"]


def lenient_date(c: Column) -> Column:
    """ISO dates and timestamps, or yyyyMMdd; null otherwise."""
    return F.coalesce(c.try_cast("date"), F.try_to_date(c, "yyyyMMdd"))


#: How the fields that are not text are read.
READERS = {
    "sic_code": lambda c: c.try_cast("int"),
    "total_employees": lambda c: c.try_cast("long"),
    "list_date": lenient_date,
    "share_class_shares_outstanding": lambda c: c.try_cast("double"),
    "weighted_shares_outstanding": lambda c: c.try_cast("double"),
}


def parse_snapshot_text(text: DataFrame) -> DataFrame:
    """Typed raw snapshot rows from the text columns of snapshot files (with `_file`).

    An empty field is null unless it is text. `unreadable` names the fields
    whose text cannot be read; a row with such a field fails the format checks.
    """
    filled = {name: F.when(F.col(name) != "", F.col(name)) for name in READERS}
    values = {name: read(filled[name]) for name, read in READERS.items()}
    unreadable = [F.when(filled[name].isNotNull() & values[name].isNull(), F.lit(name)) for name in READERS]
    columns = {"snapshot_file": F.col("_file"), **values}
    return text.select(
        *[columns.get(name, F.col(name)).alias(name) for name in RAW_TICKER_COLUMNS],
        F.array_compact(F.array(*unreadable)).alias(validate.UNREADABLE),
    )


def read_snapshot_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw ticker snapshot rows of snapshot CSV files, columns bound by header name."""
    return parse_snapshot_text(delimited.read_by_header(spark, paths, FILE_COLUMNS, ",", multiline=True))
