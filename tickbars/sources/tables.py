"""Read the raw feed tables (trades, tickers, exchange_feed) from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickbars.schema import RAW_TICKER_COLUMNS, RAW_TRADE_COLUMNS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trade prints, one row per print as delivered, with the file it came in."""
    return spark.read.parquet(table_path(folder, "trades")).select(*RAW_TRADE_COLUMNS)


def read_raw_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ticker snapshot rows, one per ticker per snapshot file."""
    return spark.read.parquet(table_path(folder, "tickers")).select(*RAW_TICKER_COLUMNS)


def read_exchange_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Saved responses of the venue reference service: (fetched_at, response JSON)."""
    return spark.read.parquet(table_path(folder, "exchange_feed")).select("fetched_at", "response")
