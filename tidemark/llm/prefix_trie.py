"""The trie of all prefixes that conversations share, one row a node.

Conversations are sequences of turns. Sorted by their turns, those that start alike lie side by side,
so the members of a trie node are an interval of the sorted rows. How many turns each row shares
with the one before it, its LCP, tells where an interval ends: a sparse table of range minima over
the LCPs lets every candidate prefix find its left and its right end by binary search, each on its own.

The sorted rows are dealt over tasks in bounded blocks. Whatever a node needs is a sum or a minimum
over its interval, so nodes that reach beyond a block are added up afterwards from one partial row a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Conversations that one task holds at once, about.
BLOCK_ROWS = 20_000
TURN_BYTES = 16

_NODE = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_chars": pa.int64()}
_FOUND = pa.schema({**_NODE, "ends": pa.string(), "node": pa.binary(), "parent": pa.binary(), "part": pa.int32()}.items())
_NO_ENDS = hashlib.sha256().hexdigest()


class Minima:
    """A sparse table: the least of any stretch of ``values``, whatever its length, in constant time."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value of each stretch, both ends included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out

    def reach_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How many values in a row from ``start`` on are at least ``least``, by binary search."""
        end = start.copy()
        for k in reversed(range(len(self.levels))):
            row = self.levels[k]
            fits = end < len(row)
            fits[fits] = row[end[fits]] >= least[fits]
            end[fits] += 1 << k
        return end - start

    def reach_left(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The same from ``start`` backwards."""
        end = start.copy()
        for k in reversed(range(len(self.levels))):
            at = end - (1 << k) + 1
            fits = at >= 0
            fits[fits] = self.levels[k][at[fits]] >= least[fits]
            end[fits] -= 1 << k
        return start - end


def _places(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def shared_turns(turns: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many leading turns each sequence but the first shares with the one before it."""
    most = np.minimum(counts[1:], counts[:-1])
    place, row = _places(most), np.repeat(np.arange(len(most)), most)
    differ = turns[starts[1:][row] + place] != turns[starts[:-1][row] + place]
    np.minimum.at(most, row[differ], place[differ])
    return most


def _nodes(part: int, ids: np.ndarray, keys: list[bytes], sizes: np.ndarray, before: int, after: int) -> pa.RecordBatch:
    """The nodes that a block's conversations belong to.

    ``before`` and ``after`` are the turns that the first and the last share with their neighbours outside, -1
    for none. Nodes that reach beyond the block carry an id, ``node``, and the block's share of each figure.
    """
    n = len(ids)
    counts = np.array([len(k) // TURN_BYTES for k in keys])
    starts = np.cumsum(counts) - counts
    turns = np.frombuffer(b"".join(keys), f"V{TURN_BYTES}")
    lcp = np.concatenate([[before], shared_turns(turns, starts, counts), [after]])

    depth, row = _places(counts + 1), np.repeat(np.arange(n), counts + 1)
    inner = Minima(lcp[1:-1])
    right = row + inner.reach_right(row, depth)
    left = row - inner.reach_left(row - 1, depth)
    place = np.cumsum(counts + 1) - counts - 1
    named = left == row
    number = np.cumsum(named) - 1
    of = number[place[left] + depth]
    first, last, depth = row[named], right[named], depth[named]
    parent = np.where(depth > 0, of[np.maximum(np.flatnonzero(named) - 1, 0)], -1)

    new = lcp[first] < depth
    children = np.bincount(parent[new & (depth > 0)], minlength=len(first))
    leaves = np.concatenate([[0], np.cumsum(lcp[1:] < counts)])
    upto = np.concatenate([[0], np.cumsum(sizes)])
    size_of = lambda row, turn: upto[starts[row] + np.maximum(turn, 0)] - upto[starts[row]]
    each = np.arange(n)
    whole, fresh = size_of(each, counts), size_of(each, counts) - size_of(each, lcp[:-1])
    all_whole, all_fresh = np.concatenate([[0], np.cumsum(whole)]), np.concatenate([[0], np.cumsum(fresh)])
    members = last - first + 1
    read = all_whole[last + 1] - all_whole[first] - members * size_of(first, depth - 1)
    kept = all_fresh[last + 1] - all_fresh[first + 1] + whole[first] - size_of(first, np.maximum(lcp[first], depth - 1))

    beyond = (first == 0) & (before >= depth) | (last == n - 1) & (after >= depth)
    ended = counts[first] == depth
    runs = _runs(counts, lcp)
    copies = np.searchsorted(runs, runs[first], "right") - first
    names = {k: hashlib.blake2b(keys[first[k]][: TURN_BYTES * depth[k]], digest_size=16).digest() for k in np.flatnonzero(beyond).tolist()}
    ends = []
    for a, size, has, open_ended in zip(first.tolist(), copies.tolist(), ended.tolist(), beyond.tolist(), strict=True):
        text = ",".join(map(str, ids[a : a + size].tolist())) if has else ""
        ends.append(text if open_ended else hashlib.sha256(text.encode()).hexdigest() if has else _NO_ENDS)
    least = Minima(ids).least(first, last)
    known = (parent >= 0) & ~beyond[parent]
    columns = [
        least, depth, pa.array(least[parent], mask=~known), members, children, leaves[last + 1] - leaves[first], read - kept,
        ends, pa.array([names.get(k) for k in range(len(first))], pa.binary()), pa.array([names.get(k) for k in parent.tolist()], pa.binary()), np.full(len(first), part, np.int32),
    ]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _FOUND, strict=True)], schema=_FOUND)


def _runs(counts: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """A number for each stretch of equal sequences, ascending."""
    same = (lcp[1:-1] == counts[1:]) & (lcp[1:-1] == counts[:-1])
    return np.concatenate([[0], np.cumsum(~same)])


def _block_nodes(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if len(b)]
    if not held:
        return
    block = pa.Table.from_batches(held)
    part = block["part"][0].as_py()
    sizes = np.concatenate([[0], *(c.flatten().to_numpy(zero_copy_only=False) for c in block["sizes"].chunks)])[1:].astype(np.int64)
    yield _nodes(part, block["conv_id"].to_numpy(), block["key"].to_pylist(), sizes, *borders[part])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest a node from its pieces in order; only the running digest is held."""
    node, digest, empty = None, None, True
    for batch in batches:
        nodes, digests = [], []
        for name, text in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if name != node:
                if node is not None:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest, empty = name, hashlib.sha256(), True
            digest.update(text.encode() if empty else f",{text}".encode())
            empty = False
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _shared(a: bytes, b: bytes) -> int:
    a, b = (np.frombuffer(x, f"V{TURN_BYTES}") for x in (a, b))
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first, and equal ones by content; a NULL role or text counts as empty.
    ``conversations`` (conv_id) adds conversations that may have no turns. Rows without ``conv_id`` belong to no
    conversation. The root, at depth 0, stands for no turns and is there unless there is no conversation at all.

    A node is named by its smallest member, ``conv_id``, and its ``depth``; ``parent_conv_id`` names its parent.
    ``n_convs`` counts members, ``n_children`` children and ``n_leaves`` childless nodes of the subtree, the node
    included. ``saved_chars`` is the text that need not be read again if each node of the subtree is read once and
    not once a member. ``ends_sha256`` is the digest of the ids, ascending, of members that have no further turn.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.expr(f"substring(unhex(sha2(concat(length(r), ':', r, t), 256)), 1, {TURN_BYTES})")
    each = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role.alias("r"), text.alias("t"))
    listed = each.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", digest.alias("digest"), F.length("t").alias("size")))).alias("turns"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        listed = ids.join(listed, "conv_id", "full")
    key = F.expr("coalesce(unhex(array_join(transform(turns, x -> hex(x.digest)), '')), X'')")
    keyed = listed.select("conv_id", key.alias("key"), F.expr("coalesce(turns.size, array())").cast("array<int>").alias("sizes")).checkpoint()

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-keyed.count() // BLOCK_ROWS))
    blocks = keyed.repartitionByRange(parts, "key", "conv_id").sortWithinPartitions("key", "conv_id").withColumn("part", F.spark_partition_id()).checkpoint()
    edges = blocks.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("part").collect()
    between = [-1, *(_shared(bytes(a["last"]), bytes(b["first"])) for a, b in zip(edges, edges[1:])), -1]
    borders = {e["part"]: (between[k], between[k + 1]) for k, e in enumerate(edges)}

    found = blocks.mapInArrow(partial(_block_nodes, borders=borders), "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, ends string, node binary, parent binary, part int").checkpoint()
    pieces = found.where("node is not null")
    hashed = pieces.where("ends != ''").select("node", "part", "ends").repartition("node").sortWithinPartitions("node", "part").mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    figures = ["n_convs", "n_children", "n_leaves", "saved_chars"]
    joined = pieces.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), *(F.sum(c).alias(c) for c in figures))
    joined = joined.join(hashed, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))).checkpoint()

    columns = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256"]
    whole = found.where("node is null").withColumnRenamed("ends", "ends_sha256")
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    open_above = whole.where("parent is not null").drop("parent_conv_id").select("parent", *(c for c in columns if c != "parent_conv_id"))
    linked = open_above.union(joined.select(open_above.columns)).join(above, "parent", "left")
    return whole.where("parent is null").select(columns).union(linked.select(columns))
