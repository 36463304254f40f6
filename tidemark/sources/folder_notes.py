"""What each folder of a table holds, noted when the folder is written, so that jobs can leave folders unread.

A folder's notes lie inside it, under a name that readers of the table skip, and so move with it. A small text file
gives the number of rows and the greatest value of the column that orders changes, so that gates start no job; beside
it lies a Bloom filter of the keys. The filter comes in blocks of 32,768 bits, one for about a thousand keys; a key's
block and its ten bits in it follow from its hash. Notes also count the data files they describe: a folder with other
files counts as unknown, never as empty.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import uuid
from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources import fs

#: Readers skip folders whose names start with an underscore.
PREFIX = "_notes_"
BLOCK_BITS, BLOCK_KEYS, BITS_A_KEY = 32768, 1024, 10
#: Blocks that are filled together, from the keys of one group of rows.
GROUP_BLOCKS = 256
SUMMARY = "_summary.json"
FILTERS = "folder string, blocks long, block long, bits binary"


@dataclass(frozen=True)
class Notes:
    """Notes on a table's folders: the filters, the blocks of each known folder's filters, and the folders' greatest marks.

    A folder that is not in ``blocks`` may hold anything. ``rows`` counts the rows of the known folders.
    """

    filters: DataFrame
    folders: frozenset[str]
    blocks: dict[str, set[int]]
    marks: dict[str, Any]
    rows: int


def _hash(keys: list[str], salt: int) -> Column:
    return F.xxhash64(F.lit(salt), *keys)


def _start_and_step(keys: list[str]) -> tuple[Column, Column]:
    """The place of a key's first bit in its block, and the distance from each bit to the next."""
    return tuple(F.pmod(F.shiftrightunsigned(_hash(keys, salt), 8), F.lit(BLOCK_BITS)).cast("int") for salt in (1, 2))


def _bits(keys: list[str]) -> Column:
    """The places of a key's bits in its block."""
    start, step = _start_and_step(keys)
    return F.array(*(F.pmod(start + step * k, F.lit(BLOCK_BITS)).cast("long") for k in range(BITS_A_KEY)))


def _filters_of(keys: pa.Table) -> pa.Table:
    """The blocks of a group of keys, with the bits of each key set."""
    blocks, row = np.unique(keys["block"].to_numpy(), return_inverse=True)
    start, step = (keys[c].to_numpy() for c in ("start", "step"))
    marked = np.zeros((len(blocks), BLOCK_BITS), bool)
    for k in range(BITS_A_KEY):
        marked[row, (start + step * k) % BLOCK_BITS] = True
    bits = [b.tobytes() for b in np.packbits(marked, axis=1, bitorder="little")]
    same = [pa.array([keys[c][0].as_py()] * len(blocks), keys.schema.field(c).type) for c in ("folder", "blocks", "into")]
    return pa.table([*same, pa.array(blocks, pa.int64()), pa.array(bits, pa.binary())], ["folder", "blocks", "into", "block", "bits"])


def _block(keys: list[str], blocks: Column) -> Column:
    return F.pmod(_hash(keys, 0), blocks)


def _data_files(spark: SparkSession, folder: str) -> int:
    return sum(not name.startswith("_") for name in fs.children(spark, folder))


_READ_MARK = {"datetime": dt.datetime.fromisoformat, "date": dt.date.fromisoformat, "Decimal": decimal.Decimal}


def _mark_text(mark: Any) -> list:
    kind = type(mark).__name__
    return [kind, str(mark) if kind in _READ_MARK else mark]


def write_notes(spark: SparkSession, path: str, schema: StructType, partition: str, keys: list[str], mark: str | None) -> None:
    """Add notes to every folder of the newly written rows in ``path``, whose columns ``schema`` gives; only the key and ``mark`` columns are read again."""
    names = [n for n in fs.children(spark, path) if n.startswith(f"{partition}=")]
    if not names:
        return
    folder = F.concat(F.lit(f"{partition}="), F.coalesce(F.col(partition).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
    order = F.col(mark) if mark else F.lit(None).cast("int")
    rows = spark.read.schema(schema).parquet(path).select(folder.alias("folder"), *keys, order.alias("_mark"))
    held = {r["folder"]: r for r in rows.groupBy("folder").agg(F.count("*").alias("n_rows"), F.max("_mark").alias("high")).collect()}
    if not held:
        return
    sizes = F.create_map(*(F.lit(v) for n, r in held.items() for v in (n, -(-r["n_rows"] // BLOCK_KEYS))))
    # Keys go to their block as two small numbers. Blocks filled in part by every task would take tasks times all blocks.
    start, step = _start_and_step(keys)
    placed = rows.select("*", sizes[F.col("folder")].cast("long").alias("blocks")).select(
        "folder", "blocks", F.col("folder").alias("into"), _block(keys, F.col("blocks")).alias("block"), start.alias("start"), step.alias("step")
    )
    groups = placed.groupBy("folder", F.floor(F.col("block") / GROUP_BLOCKS).alias("group"))
    staged = fs.sibling(path, "notes")
    groups.applyInArrow(_filters_of, "folder string, blocks long, into string, block long, bits binary").write.partitionBy("into").parquet(staged)
    for name in fs.children(spark, staged):
        into = name.removeprefix("into=").replace("%3D", "=")
        r, noted = held[into], f"{path}/{into}/{PREFIX}{uuid.uuid4().hex[:12]}"
        about = {"n_rows": r["n_rows"], "n_files": _data_files(spark, f"{path}/{into}"), "blocks": -(-r["n_rows"] // BLOCK_KEYS), "mark": _mark_text(r["high"])}
        fs.write_text(spark, f"{staged}/{name}/{SUMMARY}", json.dumps(about))
        fs.rename(spark, f"{staged}/{name}", noted)
    fs.delete_own(spark, staged)


def read_notes(spark: SparkSession, path: str, partition: str) -> Notes | None:
    """The notes of a table's folders, or ``None`` if there are none."""
    names = [n for n in fs.children(spark, path) if n.startswith(f"{partition}=")]
    # Files that an append added have notes of their own; each says how many files it describes.
    described, held, found = Counter(), Counter(), []
    blocks, marks, n_files = defaultdict(set), {}, {}
    for name in names:
        inside = fs.children(spark, f"{path}/{name}")
        n_files[name] = sum(not n.startswith("_") for n in inside)
        for note in (f"{path}/{name}/{n}" for n in inside if n.startswith(PREFIX)):
            if not fs.exists(spark, f"{note}/{SUMMARY}"):
                continue
            about = json.loads(fs.read_text(spark, f"{note}/{SUMMARY}"))
            kind, value = about["mark"]
            found.append(note)
            described[name] += about["n_files"]
            held[name] += about["n_rows"]
            blocks[name].add(about["blocks"])
            marks[name] = max((m for m in (marks.get(name), _READ_MARK.get(kind, lambda v: v)(value)) if m is not None), default=None)
    if not found:
        return None
    known = {n for n in described if described[n] == n_files[n]}
    filters = spark.read.schema(FILTERS).parquet(*found)
    return Notes(filters, frozenset(names), {n: blocks[n] for n in known}, {n: marks[n] for n in known}, sum(held[n] for n in known))


def folders_that_may_hold(notes: Notes, delta: DataFrame, keys: list[str]) -> set[str]:
    """The folders that hold a key of ``delta``, and few others: one in about 500,000 lookups is wrong."""
    sizes = [F.struct(F.lit(n).alias("folder"), F.lit(b).cast("long").alias("blocks")) for n, known in notes.blocks.items() for b in known]
    unknown = set(notes.folders - notes.blocks.keys())
    if not sizes:
        return unknown
    wanted = delta.select(*keys, F.explode(F.array(*sizes)).alias("at")).select("at.*", _block(keys, F.col("at.blocks")).alias("block"), _bits(keys).alias("places"))
    met = wanted.join(notes.filters.select("folder", "blocks", "block", "bits"), ["folder", "blocks", "block"])
    return unknown | {r["folder"] for r in met.where(F.forall("places", _is_marked)).select("folder").distinct().collect()}


def _is_marked(place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
