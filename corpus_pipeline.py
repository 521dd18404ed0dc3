"""Turn raw documents into packed training sequences, one written table per stage.

Each stage takes (spark, docs, folder), where `folder` holds the source
tables, and returns a table. All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickbars.llm import jobs, line_duplicates, mixing, near_duplicates, packing, quality
from tickbars.llm.storage import RunFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return line_duplicates.drop_repeated_lines(docs, RunFolder(spark, "lines").store)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs, RunFolder(spark, "near-duplicates").store)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_documents(docs, RunFolder(spark, "mix").store)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage reads what the one before it wrote."""
    tables = RunFolder(spark, "pipeline")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in STAGES:
        docs = tables.store(stage(spark, docs, folder))
    return docs
