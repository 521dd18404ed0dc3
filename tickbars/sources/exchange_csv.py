"""The venue lookup table as a CSV file with a header, the form the lookup service loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.schema import EXCHANGE_FIELDS, EXCHANGE_TEXT_FIELDS

CSV_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType())] + [T.StructField(f, T.StringType()) for f in EXCHANGE_TEXT_FIELDS]
)


def write_exchanges_csv(venues: DataFrame, path: str) -> None:
    """Write the venue table as one CSV file with a header row (the table has one row per venue id)."""
    (
        venues.select(*EXCHANGE_FIELDS)
        .coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_exchanges_csv(spark: SparkSession, path: str, check_unique: bool = True) -> DataFrame:
    """Read the venue CSV back as the lookup table; empty fields are ''.

    With `check_unique`, fails when an id appears twice.
    """
    raw = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    table = raw.select("id", *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in EXCHANGE_TEXT_FIELDS])
    if check_unique:
        dupes = table.groupBy("id").count().where(F.col("count") > 1).limit(1).collect()
        if dupes:
            raise ValueError(f"venue id {dupes[0]['id']} appears more than once in {path}")
    return table
