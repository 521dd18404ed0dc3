"""Ready-to-run corpus jobs over a folder of tables, each returning a compact digest of its operator's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import license_scan, line_duplicates, mixing, near_duplicates, packing, pages, quality, repeated_text, sharding, topk, toxicity
from tickbars.llm.storage import RunFolder

SHARDS = 40
#: Least similarity of grouped documents, in percent of their joint shingles.
GROUPED_PERCENT = 85
TOKENIZER_FILE = "word_bpe_49k.json"


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    mixed = mixing.with_copies(_read(spark, folder, "documents").select("doc_id", "text", "source"), RunFolder(spark, "mix").store)
    taken = F.col("mix.copies") * F.col("mix.size")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"), "source", "mix.copies")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, and its shard once one more is added."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.with_shards(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "place.shard", "place.slot", "place.grown_shard")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and offset of every piece of every tokenized document."""
    return packing.pack_documents(_read(spark, folder, "documents"), tokenizer_path())


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for each document."""
    judged = quality.with_quality(_read(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(f"quality.{c}" for c in (*quality.COUNTS, "base_failed", "kept", *quality.DISTANCES)))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, learned from two thirds of the labelled ones."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    labels = _read(spark, folder, "labels").filter(fold != 1).select("doc_id", F.col("toxic").alias("label"))
    fitted = toxicity.train(toxicity.training_texts(docs, labels))
    scored = toxicity.with_toxicity(docs, fitted, "score")
    return scored.select("doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors by inner product for every hundredth embedding."""
    rows = _read(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("id"), "embedding")
    whole = F.transform("embedding", lambda x: F.rint(F.floor(x.cast("double") * 1024).cast("double")))
    vectors = rows.filter(F.col("id").isNotNull() & topk.usable(F.col("embedding"))).select("id", whole.alias("vector"))
    return topk.exact_top_k(vectors, vectors.filter("id % 100 = 0"), 10, RunFolder(spark, "search").store)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, and whether it is the one to keep."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_groups(docs, RunFolder(spark, "near-duplicates").store, GROUPED_PERCENT)


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that repeat an earlier line, exactly or but for one word."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = line_duplicates.with_repeated_lines(docs, RunFolder(spark, "lines").store)
    return found.select("doc_id", "n_lines", F.size("repeated").alias("n_removed"), "repeated")


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere too."""
    return repeated_text.summarize_removal(_read(spark, folder, "documents"), RunFolder(spark, "repeats").store)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    read = pages.with_main_text(_read(spark, folder, "pages").select("page_id", "url", "html"))
    return read.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return license_scan.scan_licenses(_read(spark, folder, "documents").select("doc_id", "text"))
