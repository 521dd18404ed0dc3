"""Schemas of the raw feeds and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# One trade print as the daily trade files deliver it.
RAW_TRADE_SCHEMA = T.StructType(
    [
        T.StructField("sequence_number", T.LongType()),
        T.StructField("tape", T.ByteType()),
        T.StructField("id", T.DecimalType(20, 0)),
        T.StructField("ticker", T.StringType()),
        T.StructField("time_ns", T.LongType()),
        T.StructField("time_participant_ns", T.LongType()),
        T.StructField("time_trf_ns", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("conditions", T.ArrayType(T.ShortType())),
        T.StructField("correction", T.ShortType()),
        T.StructField("exchange", T.ByteType()),
        T.StructField("trf", T.ByteType()),
        T.StructField("source_file", T.StringType()),
    ]
)
RAW_TRADE_COLUMNS = [f.name for f in RAW_TRADE_SCHEMA.fields]

# Columns of the stored trades table, in order (the load also keeps `source_file`).
TRADE_COLUMNS = [
    "sequence_number",
    "tape",
    "id",
    "ticker",
    "time",
    "time_ns",
    "time_participant",
    "time_participant_ns",
    "time_trf",
    "time_trf_ns",
    "price",
    "size",
    "conditions",
    "correction",
    "exchange",
    "trf",
    "update_intraday",
    "update_day",
    "trade_date",
]

# One ticker row of a daily snapshot file as delivered.
RAW_TICKER_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("snapshot_file", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("primary_exchange", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("composite_figi", T.StringType()),
        T.StructField("share_class_figi", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("sic_code", T.IntegerType()),
        T.StructField("ticker_root", T.StringType()),
        T.StructField("homepage_url", T.StringType()),
        T.StructField("total_employees", T.LongType()),
        T.StructField("list_date", T.DateType()),
        T.StructField("share_class_shares_outstanding", T.DoubleType()),
        T.StructField("weighted_shares_outstanding", T.DoubleType()),
    ]
)
RAW_TICKER_COLUMNS = [f.name for f in RAW_TICKER_SCHEMA.fields]

# Text columns of the ticker table; a missing value is stored as ''.
TICKER_TEXT_COLUMNS = [
    "name",
    "primary_exchange",
    "type",
    "cik",
    "composite_figi",
    "share_class_figi",
    "phone_number",
    "description",
    "ticker_root",
    "homepage_url",
]

# Columns of the stored ticker table, in order.
TICKER_COLUMNS = [
    "ticker",
    "time",
    "name",
    "primary_exchange",
    "type",
    "cik",
    "composite_figi",
    "share_class_figi",
    "phone_number",
    "description",
    "sic_code",
    "ticker_root",
    "homepage_url",
    "total_employees",
    "list_date",
    "share_class_shares_outstanding",
    "weighted_shares_outstanding",
]

# Declared fields of a venue record, key first.
EXCHANGE_FIELDS = [
    "id",
    "acronym",
    "asset_class",
    "locale",
    "mic",
    "name",
    "operating_mic",
    "participant_id",
    "type",
    "url",
]
EXCHANGE_TEXT_FIELDS = EXCHANGE_FIELDS[1:]

# Columns of a finished bar.
BAR_COLUMNS = ["ticker", "time", "open", "high", "low", "close", "volume", "vwap", "count"]
CONSOLIDATED_BAR_COLUMNS = ["ticker", "time", "open", "high", "low", "close", "volume", "vwap", "n"]
