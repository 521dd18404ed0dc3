"""Delimited text files with a header row, bound to columns by header name.

Spark's CSV reader binds columns by position, so files whose headers list
the columns in different orders would silently mix. Files are grouped by
their header line (read on the driver, which is one small read per daily
file), each group is read with its own
column order, and the groups are unioned by name.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.sources import store

READ_BYTES = 1 << 16


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files matching a path or glob, sorted by name."""
    fs, jpath = store._fs(spark, pattern)
    statuses = fs.globStatus(jpath) or []
    out = []
    for st in statuses:
        if st.isDirectory():
            out += [str(s.getPath().toString()) for s in fs.listStatus(st.getPath()) if s.isFile()]
        else:
            out.append(str(st.getPath().toString()))
    return sorted(p for p in out if not p.rsplit("/", 1)[-1].startswith(("_", ".")))


def _decompressor(path: str):
    """A function that turns the next compressed bytes of a file into plain ones."""
    if path.endswith(".zst"):
        import zstandard

        return zstandard.ZstdDecompressor().decompressobj().decompress
    if path.endswith(".gz"):
        return zlib.decompressobj(zlib.MAX_WBITS | 16).decompress
    return bytes


def header_of(spark: SparkSession, path: str, sep: str) -> tuple[str, ...]:
    """Column names in the first line of a (possibly compressed) delimited file.

    The file is read until that line ends. A file without one is an error.
    """
    fs, jpath = store._fs(spark, path)
    stream = fs.open(jpath)
    decompress, head = _decompressor(path), b""
    try:
        while b"\n" not in head:
            data = bytes(stream.readNBytes(READ_BYTES))
            if not data:
                break
            head += decompress(data)
    finally:
        stream.close()
    first = head.split(b"\n", 1)[0].decode("utf-8-sig").rstrip("\r")
    if not first.strip():
        raise ValueError(f"{path} has no header line")
    return tuple(c.strip().strip('"') for c in first.split(sep))


def read_by_header(
    spark: SparkSession,
    paths: list[str],
    columns: list[str],
    sep: str,
    multiline: bool = False,
) -> DataFrame:
    """Read files as text columns bound by header name, plus `_file` (the file's base name).

    Columns of `columns` missing from a file are null; other columns are ignored.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for p in paths:
        groups.setdefault(header_of(spark, p, sep), []).append(p)
    parts = []
    for header, files in groups.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        df = (
            spark.read.schema(schema)
            .option("sep", sep)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", multiline)
            .option("mode", "FAILFAST")
            .csv(files)
        )
        parts.append(
            df.select(
                *[F.col(f"`{c}`") if c in header else F.lit(None).cast("string").alias(c) for c in columns],
                F.col("_metadata.file_name").alias("_file"),
            )
        )
    if not parts:
        raise FileNotFoundError(f"no input files among {paths!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
