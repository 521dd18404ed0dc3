"""Exact top-k search by inner product, with a ball tree in each shard of the vectors.

A ball tree bounds the inner product of a query with everything below a node:
query times centre, plus the query's length times the radius. Nodes are
visited in the order of that bound, until it falls below the query's k-th
best score so far. That score is shared: a first round over a few shards
gives every query a score to beat in all others, and a task that meets one
query block with several shards carries it along.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors in a tree leaf and in a shard, and most queries in a block.
LEAF_ROWS = 128
SHARD_ROWS = 8192
BLOCK_QUERIES = 512
#: One shard in so many is searched first.
FIRST_SHARDS = 16

NO_SCORE = -(2**63)


class BallTree:
    """Vectors (rows of whole numbers held as doubles) with ids, split in halves down to small leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.leaves: list[np.ndarray | None] = []
        self.children: list[tuple[int, int] | None] = []
        centres, radii = [], []
        waiting = [(np.arange(len(ids)), -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            node = len(centres)
            if parent >= 0:
                pair = list(self.children[parent] or (0, 0))
                pair[side] = node
                self.children[parent] = (pair[0], pair[1])
            own = vectors[rows]
            centre = own.mean(axis=0)
            away = np.linalg.norm(own - centre, axis=1)
            centres.append(centre)
            radii.append(away.max())
            self.children.append(None)
            if len(rows) <= LEAF_ROWS or away.max() == 0:
                self.leaves.append(rows)
                continue
            self.leaves.append(None)
            # halve along the line through two far ends
            end = own[away.argmax()]
            other = own[np.linalg.norm(own - end, axis=1).argmax()]
            order = np.argsort(own @ (other - end), kind="stable")
            waiting += [(rows[order[: len(rows) // 2]], node, 0), (rows[order[len(rows) // 2 :]], node, 1)]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.largest = float(np.abs(vectors).max(initial=0))

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products; those beyond 64 bits become the nearest such number."""
        if self.largest * float(np.abs(query).max(initial=0)) * len(query) < 2**53:
            return (self.vectors[rows] @ query).astype(np.int64)
        whole = [int(x) for x in query]
        sums = [sum(int(a) * b for a, b in zip(v, whole)) for v in self.vectors[rows]]
        return np.array([min(max(s, -(2**63) + 1), 2**63 - 1) for s in sums], np.int64)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, to_beat: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its number, ids and scores of up to k vectors, none below `to_beat`; raises `to_beat`."""
        reach = queries @ self.centres.T + np.linalg.norm(queries, axis=1)[:, None] * self.radii
        reach += np.abs(reach) * 1e-9 + 1  # rounding must not hide a tie
        for number, query in enumerate(queries):
            bounds, best_ids, best = reach[number], np.zeros(0, np.int64), np.zeros(0, np.int64)
            nodes = [(-bounds[0], 0)]
            while nodes and -nodes[0][0] >= to_beat[number]:
                _, node = heapq.heappop(nodes)
                if self.leaves[node] is None:
                    for child in self.children[node]:
                        heapq.heappush(nodes, (-bounds[child], child))
                    continue
                rows = self.leaves[node]
                rows = rows[self.ids[rows] != query_ids[number]]
                scores = self._scores(rows, query)
                good = scores >= to_beat[number]
                best_ids = np.concatenate([best_ids, self.ids[rows[good]]])
                best = np.concatenate([best, scores[good]])
                if len(best) > k:
                    top = _top(best_ids, best, k)
                    best_ids, best = best_ids[top], best[top]
                if len(best) == k:
                    to_beat[number] = max(to_beat[number], best.min())
            yield number, best_ids, best


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, ties to smaller ids."""
    return np.lexsort((ids, ~scores))[:k]


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(fine, F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    width = max(map(len, column), default=0)
    out = np.zeros((len(column), max(1, width)))
    for row, values in enumerate(column):
        out[row, : len(values)] = values
    return out


def _in_blocks(vectors: DataFrame, most_rows: int, pack: Callable[[np.ndarray, np.ndarray], object]) -> DataFrame:
    """One row per block of up to `most_rows` rows that lie together, with what `pack` makes of it."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most_rows):
                part = batch.slice(at, most_rows).to_pandas()
                packed = pickle.dumps(pack(part["id"].to_numpy(np.int64), _matrix(part["vector"])))
                yield pa.RecordBatch.from_pydict({"block": pa.array([packed], pa.binary())})

    return vectors.mapInArrow(blocks, "block binary")


def _search(queries: DataFrame, shards: DataFrame, k: int) -> DataFrame:
    """Candidates (query_id, vec_id, score) of each query block in each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors, to_beat = pickle.loads(row["queries"])
                tree = pickle.loads(row["shard"])
                width = max(vectors.shape[1], tree.vectors.shape[1])
                if width > tree.vectors.shape[1]:
                    tree = BallTree(tree.ids, np.pad(tree.vectors, ((0, 0), (0, width - tree.vectors.shape[1]))))
                vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
                key = hash(ids.tobytes())
                to_beat = np.maximum(to_beat, reached.get(key, to_beat))
                found = [(np.full(len(i), ids[n]), i, s) for n, i, s in tree.search(ids, vectors, to_beat, k)]
                reached = {key: to_beat}
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    pairs = queries.select(F.col("block").alias("queries")).join(shards.select(F.col("block").alias("shard")))
    return pairs.mapInArrow(run, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The k best vectors of each query: query_id, rank from 1, vec_id, score.

    Both tables have `id` and `vector`, an array of whole numbers as doubles.
    `store` writes a table to shared storage and returns it. Vectors must be
    usable(). Rows with the query's own id are no candidates for it. Of
    queries with equal ids the smallest vector counts; repeated vectors each
    take a rank. Equal scores rank by id. Shorter vectors end in zeros.
    """
    trees = _in_blocks(vectors.select("id", "vector"), SHARD_ROWS, BallTree)
    shards = store(trees.withColumn("first", F.pmod(F.xxhash64("block"), F.lit(FIRST_SHARDS)) == 0))
    asked = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    asked = store(asked.repartition(max(1, -(-asked.count() // BLOCK_QUERIES))))
    start = _in_blocks(asked, BLOCK_QUERIES, lambda i, v: (i, v, np.full(len(i), NO_SCORE, np.int64)))
    first = store(_ranked(_search(start, shards.filter("first"), k), k).drop("rank"))

    reached = first.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n")).filter(F.col("n") == k)
    known = asked.join(reached, F.col("id") == F.col("query_id"), "left").select(
        "id", F.array_prepend("vector", F.coalesce(F.col("score"), F.lit(NO_SCORE)).cast("double")).alias("vector")
    )
    # a double may lie above the score it stands for, so it is lowered by its rounding
    second = _in_blocks(known, BLOCK_QUERIES, lambda i, v: (i, v[:, 1:], _lowered(v[:, 0])))
    rest = _search(second, shards.filter("not first"), k)
    return _ranked(first.unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def _lowered(scores: np.ndarray) -> np.ndarray:
    return np.maximum(scores - np.where(np.abs(scores) < 2**53, 0, np.abs(scores) * 1e-15), -(2.0**63)).astype(np.int64)
