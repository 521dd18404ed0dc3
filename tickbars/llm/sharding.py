"""Assign keys to shards by jump consistent hashing.

A key and the number of shards alone decide the shard. No table of the ring
is needed, and when shards are appended, the only keys that move are those
that the new shards take.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tickbars.llm.storage import free_name

#: Parts of a shard that number their rows independently.
PARTS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each unsigned 64-bit key.

    Each key walks through the shard counts at which it would move, as drawn
    by a linear congruential generator seeded with the key, and stays at the
    last one below `shards`. That takes about ln(shards) steps.
    """
    state = keys.astype(np.uint64)
    home = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target = np.floor((home[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        inside = target < shards
        moving = moving[inside]
        home[moving] = target[inside]
    return home


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; a null key is a key like others."""

    @F.arrow_udf(IntegerType())
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(zero_copy_only=False).view(np.uint64), shards).astype(np.int32))

    return jump.asNondeterministic()(F.xxhash64(key))


def with_shards(docs: DataFrame, shards: int, key: str = "doc_id", into: str = "place") -> DataFrame:
    """Add a struct column with `shard`, `grown_shard` (with one shard more) and `slot`.

    Slots number the rows of a shard from 0 without gaps. Each shard is
    numbered in many parts, one after the other, so no task sorts a whole
    shard. Rows with equal keys share a shard; an empty table stays empty.
    """
    part = F.pmod(F.xxhash64(F.lit("part"), key), F.lit(PARTS))
    place = F.struct(shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), shards + 1).alias("grown_shard"), part.alias("part"))
    placed = docs.withColumn(into, place)
    counts = placed.groupBy(F.col(into)["shard"].alias("shard"), F.col(into)["part"].alias("part")).agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")
    found = free_name(placed, "part_of_shard")
    firsts = counts.select("shard", "part", first).select(F.struct("shard", "part", "first").alias(found))
    part = F.col(found)
    joined = placed.join(firsts, (F.col(into)["shard"] == part["shard"]) & (F.col(into)["part"] == part["part"]))
    within = Window.partitionBy(part["shard"], part["part"]).orderBy(key)
    slot = part["first"] + F.row_number().over(within) - 1
    out = F.struct(F.col(into)["shard"].alias("shard"), F.col(into)["grown_shard"].alias("grown_shard"), slot.alias("slot"))
    return joined.withColumn(into, out).drop(found)
