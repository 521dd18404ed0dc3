"""Saved responses of the venue reference service, one JSON document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_saved_responses(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(fetched_at, response) per saved file; fetched_at is the file's modification time."""
    return spark.read.option("wholetext", True).text(paths).select(
        F.col("_metadata.file_modification_time").alias("fetched_at"), F.col("value").alias("response")
    )
