"""Trie of the beginnings that conversations share.

A node is a distinct sequence of first turns; its members are the conversations
that start with it. Conversations are cut into shards by ranges of their turn
sequences, so that a node's members are neighbours and equal conversations can
be divided. In a shard, padded matrices of turn numbers are sorted and compared
row by row: where a column or one before it changes, a node starts, and one
reduction per depth sums up its members. Nodes that reach over the edge of a
shard are put together from the shards' parts, which add up because each shard
also knows the sequences next to its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.sources.storage import materialize

# Bytes that stand for a turn: the beginning of the SHA-256 of its role and text.
TURN_BYTES = 16
# Columns of a padded matrix; longer conversations go on in the next one.
WIDTH = 32
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

_LONGS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens first_end".split()
_NODES = pa.schema(
    [("node", pa.binary()), ("parent_node", pa.binary()), *[(c, pa.int64()) for c in _LONGS], ("ends", pa.binary())]
)
_NODE = f"node binary, parent_node binary, {', '.join(f'{c} long' for c in _LONGS)}, ends binary"
_ENDS = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])


def sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, its turns as `path` (TURN_BYTES each) and
    `words`, the number of words of each turn's text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    own = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES).alias("id"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        ).alias("own"),
    )
    joined = own.groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("own"))
    return (
        conversations.select("conv_id")
        .where("conv_id IS NOT NULL")
        .distinct()
        .join(joined, "conv_id", "left")
        .select(
            F.col("conv_id").cast("long"),
            F.coalesce(F.unhex(F.array_join("own.id", "")), F.lit(b"")).alias("path"),
            F.coalesce("own.words", F.array().cast("array<int>")).alias("words"),
        )
    )


def _blocks(first: np.ndarray, length: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For every WIDTH columns: how many lie before, and the rows that reach them."""
    for start in range(0, int(length.max(initial=0)), WIDTH):
        yield start, np.flatnonzero(length > start)


def _matrix(turns: np.ndarray, first: np.ndarray, length: np.ndarray, start: int) -> np.ndarray:
    """Turns `start` to `start + WIDTH` of each row, padded with 0."""
    column = start + np.arange(min(WIDTH, int(length.max(initial=0)) - start))
    inside = column < length[:, None]
    return np.where(inside, turns[np.where(inside, first[:, None] + column, 0)], 0)


def trie_order(turns: np.ndarray, first: np.ndarray, length: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Rows ordered by their turns, shorter ones before those that go on, equal
    ones by id. `turns` are numbers above 0; row r has those from `first[r]` on."""
    order = np.argsort(ids, kind="stable")
    for start, _ in reversed(list(_blocks(first, length))):
        goes_on = length[order] > start
        longer = order[goes_on]
        matrix = _matrix(turns, first[longer], length[longer], start)
        order = np.r_[order[~goes_on], longer[np.lexsort(matrix.T[::-1])]]
    return order


def node_starts(turns: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each turn of ordered rows, whether the row before lacks this turn or one
    of those that lead to it."""
    starts = np.zeros(len(turns), bool)
    changed = np.zeros(len(first), bool)
    for start, rows in _blocks(first, length):
        own = _matrix(turns, first[rows], length[rows], start)
        before = np.zeros_like(own)
        reaches = rows[(rows > 0) & (length[rows - 1] > start)]
        at = np.searchsorted(rows, reaches)
        previous = _matrix(turns, first[reaches - 1], length[reaches - 1], start)
        before[at, : previous.shape[1]] = previous[:, : own.shape[1]]
        change = own != before
        change[:, 0] |= changed[rows]
        change = np.logical_or.accumulate(change, axis=1)
        changed[rows] = change[:, -1]
        column = start + np.arange(own.shape[1])
        inside = column < length[rows][:, None]
        starts[(first[rows][:, None] + column)[inside]] = change[inside]
    return starts


def _common(a: bytes | None, b: bytes | None) -> int:
    """Number of first turns that two sequences share; -1 without a second one."""
    if a is None or b is None:
        return -1
    size = min(len(a), len(b)) // TURN_BYTES
    pair = [np.frombuffer(x, "V16", size) for x in (a, b)]
    different = np.flatnonzero(pair[0] != pair[1])
    return int(different[0]) if len(different) else size


def _prefixes(path: bytes, depth: int) -> list[bytes]:
    """A name for each of the first `depth` + 1 nodes on a path, root first."""
    digest = hashlib.sha256()
    names = [digest.digest()]
    for at in range(0, depth * TURN_BYTES, TURN_BYTES):
        digest.update(path[at : at + TURN_BYTES])
        names.append(digest.digest())
    return names


def _turn_numbers(paths: list[bytes]) -> np.ndarray:
    """All turns of the paths as numbers from 1 on, in the order of their bytes."""
    halves = np.frombuffer(b"".join(paths), ">u8").astype(np.uint64).reshape(-1, 2)
    order = np.lexsort((halves[:, 1], halves[:, 0]))
    changes = (halves[order][1:] != halves[order][:-1]).any(axis=1)
    numbers = np.ones(len(halves), np.int64)
    numbers[order[1:]] += np.cumsum(changes)
    return numbers


def shard_nodes(
    ids: np.ndarray, paths: list[bytes], words: np.ndarray, before: bytes | None, after: bytes | None
) -> Iterator[dict]:
    """The nodes of one shard as columns, depth by depth. `before` and `after` are
    the sequences next to the shard's own, or None at either end.

    A node that another shard has as well carries a name, and this shard's part of
    its sums and members; all others are complete."""
    length = np.fromiter(map(len, paths), np.int64, len(paths)) // TURN_BYTES
    turns, first = _turn_numbers(paths), np.cumsum(length) - length
    order = trie_order(turns, first, length, ids)
    top, bottom = paths[order[0]], paths[order[-1]]
    flat = np.repeat(first[order], length[order]) + np.arange(len(turns))
    ids, length = ids[order], length[order]
    first = np.cumsum(length) - length
    flat -= np.repeat(first, length)
    turns, words = turns[flat], words[flat]
    starts = node_starts(turns, first, length)
    above, below = _common(before, top), _common(bottom, after)
    names_above, names_below = _prefixes(top, above), _prefixes(bottom, below)

    # Turns whose node no earlier row has, here or in another shard.
    new = starts.copy()
    new[: max(above, 0)] = False
    repeated = np.r_[0, np.cumsum(np.where(new, 0, words))]
    # The last row with a sequence that no other one goes on from.
    last_turn = np.minimum(first[1:] + length[:-1], len(turns)) - 1
    extended = (length[1:] >= length[:-1]) & ((length[:-1] == 0) | ~np.r_[starts, True][last_turn])
    leaf = ~np.r_[extended, below == length[-1]]

    parents, parent_names = None, None
    for depth in range(int(length.max()) + 1):
        rows = np.flatnonzero(length >= depth)
        begin = np.flatnonzero(starts[first[rows] + depth - 1]) if depth else np.zeros(1, int)
        size = np.diff(np.r_[begin, len(rows)])
        goes_on = length[rows] > depth
        child = goes_on & np.r_[new, False][np.where(goes_on, first[rows] + depth, -1)]
        saved = repeated[first[rows] + length[rows]] - repeated[first[rows] + max(depth - 1, 0)]
        members = np.minimum.reduceat(ids[rows], begin)
        names = np.full(len(begin), None, object)
        if depth <= above:
            names[0] = names_above[depth]
        if depth <= below:
            names[-1] = names_below[depth]
        ended = np.add.reduceat((~goes_on).astype(np.int64), begin)
        ends = np.full(len(begin), b"", object)
        for at in np.flatnonzero(ended):
            start = rows[begin[at]]
            ends[at] = ",".join(map(str, ids[start : start + ended[at]].tolist())).encode()
        head = rows[begin]
        yield {
            "node": names,
            "parent_node": parent_names[head] if depth else np.full(1, None, object),
            "conv_id": members,
            "depth": np.full(len(begin), depth),
            "parent_conv_id": parents[head] if depth else np.full(1, None, object),
            "n_convs": size,
            "n_children": np.add.reduceat(child.astype(np.int64), begin),
            "n_leaves": np.add.reduceat(leaf[rows].astype(np.int64), begin),
            "saved_tokens": np.add.reduceat(saved, begin),
            "first_end": np.where(ended > 0, ids[head], 0),
            "ends": ends,
        }
        parents, parent_names = np.zeros(len(ids), np.int64), np.full(len(ids), None, object)
        parents[rows] = np.repeat(members, size)
        parent_names[rows] = np.repeat(names, size)


def _join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each shared node's members, from its parts in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for name, part in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if name != node:
                done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(part)
            else:
                digest.update(b"," + part)
        found = [d for d in done if d[0] is not None]
        yield pa.RecordBatch.from_pydict({"node": [f[0] for f in found], "ends_sha256": [f[1] for f in found]}, _ENDS)
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]}, _ENDS)


def prefix_trie(turns: DataFrame, conversations: DataFrame, folder: str) -> DataFrame:
    """The nodes of the trie over `conversations` (conv_id), whose `turns` are rows
    of conv_id, turn (their order), role and text: conv_id (the smallest member),
    depth, parent_conv_id (the parent's conv_id; null for the root), n_convs
    (members), n_children, n_leaves (nodes without children in its subtree),
    saved_tokens (words of texts that need not be kept again for every member, over
    its subtree) and ends_sha256 (of the ids of the members that end here).

    The root has no turn, and conversations without turns end there. Null roles and
    texts are empty, a null turn comes first, turns of equal order are ordered by
    role and text; rows without a conv_id are left out; without conversations there
    are no nodes. `folder` takes intermediate tables.
    """
    rows = sequences(turns, conversations).repartitionByRange("path", "conv_id")
    rows = materialize(rows.withColumn("shard", F.spark_partition_id()), f"{folder}/sequences")
    # One row per shard.
    edges = rows.groupBy("shard").agg(F.min("path").alias("lowest"), F.max("path").alias("highest"))
    by_shard = Window.orderBy("shard")
    edges = edges.select(
        "shard", F.lag("highest").over(by_shard).alias("before"), F.lead("lowest").over(by_shard).alias("after")
    )

    def nodes(shard: pa.Table, edge: pa.Table) -> pa.Table:
        words = shard["words"].combine_chunks().flatten().to_numpy().astype(np.int64)
        found = shard_nodes(
            shard["conv_id"].to_numpy(), shard["path"].to_pylist(), words, edge["before"][0].as_py(), edge["after"][0].as_py()
        )
        return pa.concat_tables([pa.table([pa.array(v[f.name], f.type) for f in _NODES], _NODES) for v in found])

    parts = materialize(
        rows.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(nodes, _NODE), f"{folder}/nodes"
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = parts.where("node IS NULL").withColumn("ends_sha256", F.sha2("ends", 256))
    shared = parts.where("node IS NOT NULL")
    ends = (
        shared.where("ends != X''")
        .select("node", "first_end", "ends")
        .repartition("node")
        .sortWithinPartitions("node", "first_end")
        .mapInArrow(_join_ends, "node binary, ends_sha256 string")
    )
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    joined = (
        shared.groupBy("node", "parent_node", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums])
        .join(ends, "node", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_MEMBERS)))
    )
    heads = joined.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    below_shared = whole.where("parent_node IS NOT NULL").drop("parent_conv_id", "node", "first_end", "ends")
    open_parent = below_shared.unionByName(joined.drop("node")).join(heads, "parent_node", "left")
    return whole.where("parent_node IS NULL").select(columns).unionByName(open_parent.select(columns))
