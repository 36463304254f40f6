"""Shards of near equal bytes whose documents are alike: a k-d tree over document metadata.

The tree starts with all documents and splits each node at a weighted median along the dimension
in which the node is widest, until every leaf is one shard. A median is found by counting bytes in
ever finer bins, so the driver sees sums of a fixed number of bins and no rows. A shard is then an
expression over a row's own columns: assigning it moves no text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.raw import read_source

SHARDS = 24
#: Bytes that a document takes beside its text.
OVERHEAD = 8
#: A cut is as near to its median as this share of a shard.
TOLERANCE = 0.001
#: Rows of a shard that are numbered together.
SLOT_ROWS = 2000
_BIN_BITS = 10
_SPREAD_BITS, _TEXT_BITS, _ID_BITS = 16, 24, 22


@dataclass
class Node:
    """``shards`` shards from ``first`` on; ``dimension`` and ``cut`` once it is split."""

    first: int
    shards: int
    dimension: int = -1
    cut: int = 0
    children: tuple[Node, Node] | None = None


def row_size(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def dimensions(columns: list[str], doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """One whole number per dimension: the text's size, then each metadata column.

    The high bits hold the value, the low ones a hash of the text and then of the id. Copies of a
    text with equal metadata thus lie together, and only a cut through a crowd of copies parts them.
    """
    tie = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - _TEXT_BITS), _ID_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _ID_BITS))
    top = 2**_SPREAD_BITS - 1
    values = [(F.log2(row_size(text)) / 40 * top).cast("long")]
    values += [F.when(F.col(c).isNull(), 0).otherwise(F.shiftrightunsigned(F.xxhash64(c), 64 - _SPREAD_BITS)) for c in columns]
    return [F.shiftleft(F.least(v, F.lit(top)), _TEXT_BITS + _ID_BITS).bitwiseOR(tie) for v in values]


def leaf(tree: Node, dims: list[Column]) -> Column:
    """The first shard of the leaf that a row falls into."""
    if not tree.children:
        return F.lit(tree.first)
    left, right = tree.children
    return F.when(dims[tree.dimension] < tree.cut, leaf(left, dims)).otherwise(leaf(right, dims))


def _medians(rows: DataFrame, names: list[str], tree: Node, open_nodes: list[Node], slack: float) -> None:
    """Choose the dimension and the cut of every open node."""
    placed = rows.withColumn("node", leaf(tree, [F.col(n) for n in names]))
    spans = {r["node"]: r for r in placed.groupBy("node").agg(F.sum("size").alias("size"), *(f(n).alias(f"{w}_{n}") for n in names for w, f in (("min", F.min), ("max", F.max)))).collect()}
    open_nodes = [n for n in open_nodes if n.first in spans]
    search = {}
    for node in open_nodes:
        span = spans[node.first]
        widths = [span[f"max_{n}"] - span[f"min_{n}"] for n in names]
        node.dimension = widths.index(max(widths))
        name = names[node.dimension]
        low, high = span[f"min_{name}"], span[f"max_{name}"] + 1
        search[node.first] = [low, max(0, (high - low - 1).bit_length() - _BIN_BITS), span["size"] * (node.shards // 2) / node.shards, node]
        node.cut = low
    while search:
        key, low, shift = (F.lit(None).cast("long") for _ in range(3))
        for first, (start, bits, _, node) in search.items():
            here = F.col("node") == first
            key, low, shift = F.when(here, F.col(names[node.dimension])).otherwise(key), F.when(here, F.lit(start)).otherwise(low), F.when(here, F.lit(2**bits)).otherwise(shift)
        offset = placed.select("node", "size", (key - low).alias("offset"), shift.alias("width"))
        bins = offset.where(f"offset >= 0 and offset < width * {2**_BIN_BITS}").groupBy("node", F.expr("offset div width").alias("bin")).agg(F.sum("size").alias("size"))
        sums: dict[int, list[tuple[int, int]]] = {first: [] for first in search}
        for r in bins.collect():
            sums[r["node"]].append((r["bin"], r["size"]))
        for first, found in sums.items():
            start, bits, wanted, node = search.pop(first)
            for k, size in sorted(found):
                if size > wanted:
                    if size > slack and bits:
                        search[first] = [start + (k << bits), max(0, bits - _BIN_BITS), wanted, node]
                    else:
                        node.cut = start + ((k + (wanted > size / 2)) << bits)
                    break
                wanted -= size
                node.cut = start + ((k + 1) << bits)


def grow(rows: DataFrame, names: list[str], shards: int) -> Node:
    """A tree of ``shards`` leaves over ``rows`` (size, and a whole number in each column of ``names``)."""
    tree = Node(0, shards)
    total = rows.agg(F.sum("size")).first()[0] or 0
    level = [tree]
    while level := [n for n in level if n.shards > 1]:
        if total:
            _medians(rows, names, tree, level, TOLERANCE * total / shards)
        for n in level:
            half = n.shards // 2
            n.dimension = max(n.dimension, 0)
            n.children = (Node(n.first, half), Node(n.first + half, n.shards - half))
        level = [child for n in level for child in n.children]
    return tree


def numbered(rows: DataFrame, group: str, order: list[str], group_rows: int = SLOT_ROWS) -> DataFrame:
    """Add ``slot``, which counts the rows of each ``group`` from 0 without gaps, in a scattered order.

    Rows are counted in parts of about ``group_rows`` rows, and each part starts where the one before ends.
    """
    most = rows.groupBy(group).count().agg(F.max("count")).first()[0] or 1
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(-(-most // group_rows))))
    counts = parts.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_part")) - F.col("_rows")
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return parts.withColumn("_place", place).join(counts.select(group, "_part", before.alias("_before")), [group, "_part"]).withColumn("slot", (F.col("_before") + F.col("_place")).cast("long")).drop("_part", "_place", "_before")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there, with shards of near equal bytes.

    A NULL text has no bytes and the checksum of an empty text. Rows that repeat are placed one by one.
    """
    dims = dimensions(["lang"])
    names = [f"d{k}" for k in range(len(dims))]
    rows = read_source(spark, folder, "documents").select("doc_id", row_size().alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), *(d.alias(n) for d, n in zip(dims, names, strict=True))).checkpoint()
    tree = grow(rows, names, SHARDS)
    placed = rows.withColumn("shard", leaf(tree, [F.col(n) for n in names]))
    return numbered(placed, "shard", ["doc_id", "text_crc32"]).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def with_shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the column ``shard``, ready to be written with ``partitionBy("shard")``."""
    dims = dimensions(["lang"])
    names = [f"d{k}" for k in range(len(dims))]
    rows = docs.select(row_size().alias("size"), *(d.alias(n) for d, n in zip(dims, names, strict=True))).checkpoint()
    return docs.withColumn("shard", leaf(grow(rows, names, shards), dims))
