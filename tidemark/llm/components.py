"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that a task joins at once, some 100 MB of memory.
TASK_LINKS = 1 << 20


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node of the links (a, b) to the smallest node of its component, but for that node itself."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        of_a, of_b = root[a], root[b]
        np.minimum.at(root, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
        while (root[root] != root).any():
            root = root[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _join(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def joined() -> pa.RecordBatch:
        u, v = stars(*(np.concatenate([b[k].to_numpy(zero_copy_only=False) for b in held]) for k in ("u", "v")))
        return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= most:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each task first joins the links it holds, up to ``task_links``, into stars. Where there is more than one
    task, two steps alternate until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Both keep components whole and shrink them towards
    stars in a logarithmic number of rounds. Each round is cut off by a checkpoint.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    given = links.select(F.col("a").cast("long").alias("u"), F.col("b").cast("long").alias("v")).where("u != v").checkpoint()
    count = given.count()
    edges = given.coalesce(-(-count // task_links) or 1).mapInArrow(partial(_join, most=max(task_links, 1)), "u long, v long").checkpoint()
    before = None
    while count >= task_links and (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        low = smallest(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(low.select("u", F.col("m").alias("v")))
        edges = small.where("u != v").distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
