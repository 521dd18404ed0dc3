"""The tree of all beginnings that conversations share, with what a cache of each would save.

A node stands for a distinct sequence of first turns. It is known by a hash of
them, so counting its conversations is an aggregation by Spark, and a group of
equal conversations is reduced before it is shuffled.

Sums over subtrees need the shape of the tree. Nodes with one conversation
form chains without branches and are worth nothing, so only shared paths take
part. Sorted, they are cut into shards. A shard writes its part of the tree
as balanced parentheses: the matching one closes a subtree, pairs `()` are
leaves, and running totals over the parentheses give each subtree's sum. The
paths at the edges of a shard go on in other shards. They leave it with what
the shard found below them, and are merged as a smaller tree of the same kind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers that are counted together; a conversation of more is numbered in several tasks.
PART_TURNS = 10_000
#: Path elements in a shard of the tree.
SHARD_TURNS = 100_000
#: Least paths in a shard, and shards that a task handles one after the other.
LEAST_PATHS = 8
TASK_SHARDS = 4
#: Characters of a piece of a list of ids that is hashed as one.
PIECE_CHARACTERS = 1 << 16
#: Steps in a block of parentheses.
BLOCK = 32

NODE = ["id_a", "id_b"]
PATH = ["path", "gains", "below", "worth"]
_LONG, _LONGS = pa.int64(), pa.list_(pa.int64())
TOTALS = pa.schema(
    [("id_a", _LONG), ("id_b", _LONG), ("n_leaves", _LONG), ("saved", _LONG), ("path", pa.list_(pa.struct([("id_a", _LONG), ("id_b", _LONG)])))]
    + [(name, _LONGS) for name in PATH[1:]]
)
PIECES = pa.schema([("id_a", _LONG), ("id_b", _LONG), ("first", _LONG), ("ids", pa.string())])
DIGESTS = pa.schema([("id_a", _LONG), ("id_b", _LONG), ("digest", pa.string())])


# ---------------------------------------------------------------- balanced parentheses


class Parentheses:
    """A tree as a sequence of steps: 1 opens a node, -1 closes it.

    The excess is the number of open nodes after each step. A search tree over
    the least excess of each block finds the closing step of a node without
    reading what lies between.
    """

    def __init__(self, steps: np.ndarray):
        self.excess = np.cumsum(steps)
        blocks = -(-len(steps) // BLOCK)
        self.leaves = 1 << max(0, int(blocks - 1).bit_length())
        padded = np.full(self.leaves * BLOCK, len(steps) + 1)
        padded[: len(steps)] = self.excess
        self.padded = padded.reshape(-1, BLOCK)
        self.least = np.full(2 * self.leaves, len(steps) + 1)
        self.least[self.leaves :] = self.padded.min(axis=1)
        for node in range(self.leaves - 1, 0, -1):
            self.least[node] = min(self.least[2 * node], self.least[2 * node + 1])

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The step that closes each node that the given steps open."""
        wanted = self.excess[opens] - 1
        block = opens // BLOCK
        later = np.arange(BLOCK) > (opens % BLOCK)[:, None]
        here = later & (self.padded[block] <= wanted[:, None])
        close = block * BLOCK + here.argmax(axis=1)
        far = np.flatnonzero(~here.any(axis=1))
        if len(far):
            node, goal = block[far] + self.leaves, wanted[far]
            climbing = np.ones(len(far), bool)
            while climbing.any():  # up, until a part to the right reaches low enough
                right = node[climbing] % 2 == 0
                found = right & (self.least[np.minimum(node[climbing] + 1, 2 * self.leaves - 1)] <= goal[climbing])
                node[climbing] = np.where(found, node[climbing] + 1, node[climbing] // 2)
                climbing[np.flatnonzero(climbing)[found]] = False
            while (node < self.leaves).any():  # down, to its first block that does
                inner = node < self.leaves
                left = 2 * node[inner]
                node[inner] = np.where(self.least[left] <= goal[inner], left, left + 1)
            block = node - self.leaves
            close[far] = block * BLOCK + (self.padded[block] <= goal[:, None]).argmax(axis=1)
        return close


def subtree_totals(paths: list[tuple[list, list, list, list]], edges: bool) -> tuple[list[tuple], list[tuple]]:
    """Leaves and savings below each node of some sorted paths.

    A path is (ids, gains, leaves, saved), each a list along its nodes: what a
    node itself saves, and what is known to lie below it apart from these
    paths. Returns rows (*id, leaves, saved) of finished nodes and,
    with `edges`, the first and last path with what was found below them.
    """
    steps: list[int] = []
    ids: list = []
    gains: list[int] = []
    parents: list[int] = []
    own: list[list[int]] = []
    current: list[int] = []
    first: list[int] = []
    for names, path_gains, leaves, saved in paths:
        shared = 0
        while shared < min(len(current), len(names)) and ids[current[shared]] == names[shared]:
            shared += 1
        steps += [-1] * (len(current) - shared) + [1] * (len(names) - shared)
        del current[shared:]
        for depth in range(shared, len(names)):
            parents.append(current[-1] if current else -1)
            current.append(len(ids))
            ids.append(names[depth])
            gains.append(path_gains[depth])
            own.append([0, 0])
        for depth, node in enumerate(current):
            own[node][0] += leaves[depth]
            own[node][1] += saved[depth]
        first = first or list(current)
    steps += [-1] * len(current)

    tree, found, parent = np.array(steps), np.array(own, np.int64), np.array(parents)
    opens = np.flatnonzero(tree == 1)
    closes = Parentheses(tree).find_close(opens)
    inner = np.ones(len(ids), bool)
    if edges:
        inner[first] = inner[current] = False
    leaf = inner & (tree[opens + 1] == -1) & (found[:, 0] == 0)

    def below(values: np.ndarray) -> np.ndarray:
        """The sum of values from each opening step to the one that closes it."""
        running = np.zeros(len(tree) + 1, np.int64)
        running[opens + 1] = values
        running = np.cumsum(running)
        return running[closes] - running[opens]

    totals = np.column_stack([below(found[:, 0] + leaf), below(found[:, 1] + np.where(inner, gains, 0))])
    done = [(*ids[k], *totals[k].tolist()) for k in np.flatnonzero(inner)]
    if not edges:
        return done, []
    top = np.flatnonzero(inner & (parent >= 0) & ~inner[parent])
    np.add.at(found, parent[top], totals[top])
    given, out = set(), []
    for path in [first] if first == current else [first, current]:
        rest = [(0, 0) if node in given else found[node].tolist() for node in path]
        given.update(path)
        out.append(([ids[node] for node in path], [gains[node] for node in path], [r[0] for r in rest], [r[1] for r in rest]))
    return done, out


def _in_shards(paths: DataFrame, edges: bool) -> DataFrame:
    """subtree_totals() of each shard of some paths: finished nodes have a null path, edges a path."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def give(shard: list[tuple]) -> pa.RecordBatch:
            done, rest = subtree_totals(shard, edges)
            rows = [dict(zip(TOTALS.names, (*row, None, None, None, None))) for row in done]
            for names, gains, leaves, saved in rest:
                path = [{"id_a": a, "id_b": b} for a, b in names]
                rows.append(dict(zip(TOTALS.names, (None, None, None, None, path, gains, leaves, saved))))
            return pa.RecordBatch.from_pylist(rows, TOTALS)

        shard: list[tuple] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                shard.append(([(node["id_a"], node["id_b"]) for node in row["path"]], row["gains"], row["below"], row["worth"]))
                size += len(row["path"])
                if edges and size >= SHARD_TURNS and len(shard) >= LEAST_PATHS:
                    yield give(shard)
                    shard, size = [], 0
        if shard:
            yield give(shard)

    return paths.mapInArrow(run, "id_a long, id_b long, n_leaves long, saved long, path array<struct<id_a:bigint,id_b:bigint>>, gains array<bigint>, below array<bigint>, worth array<bigint>")


def _totals(paths: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id_a, id_b, n_leaves, saved) of every node on the given paths.

    Each pass leaves two paths a shard, until one task can hold them, or until
    so few are left that a pass no longer pays.
    """
    whole, before = None, None
    while True:
        size, count = paths.agg(F.coalesce(F.sum(F.size("path")), F.lit(0)), F.count("*")).first()
        parts = min(size // (TASK_SHARDS * SHARD_TURNS), count // (2 * LEAST_PATHS))
        last = parts <= 1 or (before is not None and 2 * size > before)
        spread = paths.repartition(1) if last else paths.repartitionByRange(parts, "path")
        out = store(_in_shards(spread.sortWithinPartitions("path"), not last))
        done = out.filter("path is null").select(*NODE, "n_leaves", "saved")
        whole = done if whole is None else whole.unionByName(done)
        if last:
            return whole
        paths, before = out.filter("path is not null").select(*PATH), size


# ---------------------------------------------------------------- turns and nodes


def _running(rows: DataFrame, value: Column, total: Callable, join: Callable[[Column, Column], Column], into: str, start: int) -> DataFrame:
    """Add a running total over the turns of each conversation, which its parts work out independently."""
    part, order = ["conv_id", "part"], ["turn", "item_a", "item_b"]
    sums = rows.withColumn("_sum", value).groupBy(*part).agg(total("_sum").alias("_sum"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*part, F.coalesce(total("_sum").over(earlier), F.lit(start)).alias("_before"))
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("_own", value).withColumn("_own", total("_own").over(within)).join(before, part)
    return summed.withColumn(into, join(F.col("_before"), F.col("_own"))).drop("_own", "_before")


def numbered_turns(turns: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Turns as (conv_id, depth, id_a, id_b, parent_a, parent_b, length): no text, and the node each one reaches."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    number = F.col("turn").cast("long")
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        number.alias("turn"),
        F.coalesce(F.floor(number / PART_TURNS), F.lit(-(2**62))).alias("part"),
        F.xxhash64(role, text).alias("item_a"),
        F.xxhash64(text, F.lit(1), role).alias("item_b"),
        F.length(text).cast("long").alias("length"),
    )
    rows = _running(store(rows), F.lit(1).cast("long"), F.sum, lambda a, b: a + b, "depth", 0)
    for name in ("a", "b"):
        rows = rows.withColumn(f"step_{name}", F.xxhash64(f"item_{name}", "depth"))
        rows = _running(rows, F.col(f"step_{name}"), F.bit_xor, lambda a, b: a.bitwiseXOR(b), f"id_{name}", 0)
        rows = rows.withColumn(f"parent_{name}", F.col(f"id_{name}").bitwiseXOR(F.col(f"step_{name}")))
    return store(rows.select("conv_id", "depth", *NODE, "parent_a", "parent_b", "length"))


def _digests(ends: DataFrame) -> DataFrame:
    """(id_a, id_b, digest): the SHA-256 of the comma-joined conv_ids of each node, in ascending order.

    Ids are joined to pieces where they lie, so that the one task which must
    hash a long list reads few rows. It holds one piece at a time.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, ids, size = None, None, [], 0
        for batch in batches:
            rows = []
            for a, b, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if node != (a, b) or size >= PIECE_CHARACTERS:
                    if ids:
                        rows.append((*node, first, ",".join(ids)))
                    node, first, ids, size = (a, b), conv_id, [], 0
                ids.append(str(conv_id))
                size += len(ids[-1]) + 1
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "first", "ids"), row)) for row in rows], PIECES)
        if ids:
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "first", "ids"), (*node, first, ",".join(ids))))], PIECES)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if node != (row["id_a"], row["id_b"]):
                    if node:
                        rows.append({"id_a": node[0], "id_b": node[1], "digest": state.hexdigest()})
                    node, state = (row["id_a"], row["id_b"]), hashlib.sha256(row["ids"].encode())
                else:
                    state.update(b"," + row["ids"].encode())
            yield pa.RecordBatch.from_pylist(rows, DIGESTS)
        if node:
            yield pa.RecordBatch.from_pylist([{"id_a": node[0], "id_b": node[1], "digest": state.hexdigest()}], DIGESTS)

    key = [*NODE, "conv_id"]
    joined = ends.select(*key).repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(pieces, "id_a long, id_b long, first long, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, "id_a long, id_b long, digest string")


def shared_beginnings(turns: DataFrame, store: Callable[[DataFrame], DataFrame], turnless: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    `turns` has conv_id, turn, role and text. A conversation follows its turn
    numbers, null first; turns with equal numbers follow a fixed order of their
    content, and repeated rows are repeated turns. A null role or text is
    empty. Rows without conv_id belong to no conversation and are left out.
    `turnless` may name, as conv_id, conversations without turns. `store`
    writes a table to shared storage and returns it.

    Columns: conv_id (smallest conversation that begins so), depth (turns),
    parent_conv_id (that of the beginning one turn shorter), n_convs,
    n_children, n_leaves (beginnings below, or this one, that nothing
    continues), saved_tokens (characters that repeat over all beginnings from
    this one on) and ends_sha256 (digest of the ids of conversations that end
    here). An empty table gives no rows.
    """
    rows = numbered_turns(turns, store)
    last = rows.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    rows = store(rows.join(last.withColumnRenamed("depth", "turns"), "conv_id"))
    ends = F.col("depth") == F.col("turns")
    nodes = store(
        rows.groupBy(*NODE).agg(
            *(F.min(c).alias(c) for c in ("depth", "parent_a", "parent_b", "conv_id", "length")),
            F.count("*").alias("n_convs"),
            F.count_if(ends).alias("n_ends"),
            F.min(F.when(ends, F.col("conv_id"))).alias("end"),
        )
    )
    gain = (F.col("n_convs") - 1) * F.col("length")
    shared = nodes.filter("n_convs > 1")

    element = F.struct("depth", "id_a", "id_b", gain.alias("gain"))
    paths = rows.select("conv_id", "turns", *NODE).join(shared.select(*NODE, "depth", "n_convs", "length"), NODE)
    paths = paths.groupBy("conv_id", "turns").agg(F.sort_array(F.collect_list(element)).alias("nodes"))
    path = F.transform("nodes", lambda n: F.struct(n["id_a"].alias("id_a"), n["id_b"].alias("id_b")))
    # turns after the shared ones are a leaf of their own
    paths = paths.select(path.alias("path"), F.col("nodes.gain").alias("gains"), (F.col("turns") > F.size("nodes")).cast("long").alias("alone"))
    paths = paths.groupBy("path", "gains").agg(F.sum("alone").alias("alone"))
    nothing = F.transform("gains", lambda g: F.lit(0).cast("long"))
    below = F.concat(F.slice(nothing, F.lit(1), F.size("gains") - 1), F.array("alone"))
    totals = _totals(store(paths.select("path", "gains", below.alias("below"), nothing.alias("worth"))), store)

    root = (F.lit(0).cast("long").alias("id_a"), F.lit(0).cast("long").alias("id_b"))
    children = nodes.groupBy(F.col("parent_a").alias("id_a"), F.col("parent_b").alias("id_b")).agg(F.count("*").alias("n_children"))
    many = rows.filter(ends).join(shared.filter("n_ends > 1").select(*NODE), NODE).select(*NODE, "conv_id")
    if turnless is not None:
        turnless = turnless.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        many = many.unionByName(turnless.select(*root, "conv_id"))
    digests = _digests(many)

    # every node is a leaf but those with children
    counts = nodes.select(
        F.lit(1).alias("leaves"), gain.alias("saved"), F.when(F.col("depth") == 1, F.col("n_convs")).otherwise(0).alias("convs"), "conv_id"
    ).unionByName(children.filter("id_a <> 0 or id_b <> 0").selectExpr("-1 leaves", "0 saved", "0 convs", "cast(null as bigint) conv_id"))
    if turnless is not None:
        counts = counts.unionByName(turnless.selectExpr("0 leaves", "0 saved", "1 convs", "conv_id"))
    top = counts.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved_tokens"), F.sum("convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    top = top.filter("n_convs > 0").select(
        *root, "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.greatest("leaves", F.lit(1)).alias("n_leaves"), "saved_tokens"
    )

    empty = F.sha2(F.lit("").cast("binary"), 256)
    one = F.sha2(F.col("end").cast("string").cast("binary"), 256)
    known = shared.join(totals, NODE, "left").withColumnRenamed("saved", "saved_tokens")
    known = known.unionByName(top, allowMissingColumns=True).join(children, NODE, "left").join(digests, NODE, "left")
    known = known.withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumn("digest", F.coalesce("digest", F.when(F.col("n_ends") == 1, one), empty))
    single = nodes.filter("n_convs = 1").select(
        "*",
        F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"),
        (1 - F.col("n_ends")).alias("n_children"),
        F.when(F.col("n_ends") == 1, one).otherwise(empty).alias("digest"),
    )
    known = store(known)
    parents = known.select(F.col("id_a").alias("parent_a"), F.col("id_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    found = known.unionByName(single, allowMissingColumns=True).join(parents, ["parent_a", "parent_b"], "left")
    # the one conversation of a single node is that of its parent too, unless others share the parent
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    numbers = [F.col(c).cast("long").alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), parent.alias("parent_conv_id"), *numbers, F.col("digest").alias("ends_sha256"))
