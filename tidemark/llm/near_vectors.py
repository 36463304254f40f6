"""Groups of vectors that point almost the same way.

Vectors are rotated so that their leading dimensions carry the most of their length. Tiles of them are
then compared by the leading dimensions alone: what the others can add is at most the product of both
remainders' norms, and a pair whose cosine can't reach the limit any more is left there.

Which tiles are compared: a bounded sample gives pivots, the densest places first. Each vector is at home
with its nearest pivot and visits the pivots that are almost as near, so that two alike vectors meet at the
home of one of them. Vectors within half the limit's angle of a pivot, its core, are all alike: they are
counted, not compared, however many there are. The rest of a large home is split over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import sample_of
from tidemark.llm.components import connected_components
from tidemark.llm.vectors import matrix_of, usable
from tidemark.sources.raw import read_source

COSINE = 0.95
#: Vectors that the axes and the pivots are learned from, at most; also the most pivots.
SAMPLE = 4096
#: Vectors that a pivot is meant for, and the fewest pivots aimed at.
HOME_ROWS, PIVOTS = 2048, 256
#: No pivot is this near to another.
PIVOTS_APART = 0.9
#: Most residents, and about the most callers, that one task compares at once.
TILE, CALLERS = 2048, 4096
#: Dimensions added at each step of a comparison.
STEP = 16
_SLACK = 1e-9
_BLOCK = 1 << 20


def _angle(times: float) -> float:
    """The cosine of a multiple of the limit's angle."""
    return float(np.cos(times * np.arccos(COSINE)))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Map:
    """Axes by falling weight, pivots on them, and how much farther than its home a vector visits."""

    axes: np.ndarray
    pivots: np.ndarray
    reach: float


def fit(sample: np.ndarray, rows: int) -> Map:
    """Learn axes and pivots for ``rows`` vectors from a sample of unit vectors."""
    weights, axes = np.linalg.eigh(sample.T @ sample)
    axes = np.ascontiguousarray(axes[:, ::-1])
    points = sample @ axes
    alike = np.concatenate([points[k : k + 512] @ points.T >= COSINE for k in range(0, len(points), 512)])
    wanted = min(len(points), max(PIVOTS, rows // HOME_ROWS))
    free, chosen = np.ones(len(points), bool), []
    for k in np.argsort(-alike.sum(1), kind="stable"):
        if free[k]:
            chosen.append(k)
            free &= points @ points[k] < PIVOTS_APART
            if len(chosen) == wanted:
                break
    pivots = unit(np.stack([points[alike[k]].mean(0) for k in chosen]))
    # Vectors x and y miss each other only if their difference points from one home to the other, by more than
    # twice the reach. The exact bound is half their distance; random differences stay below 4 standard deviations.
    apart, spread = np.sqrt(2 - 2 * COSINE), np.sqrt((weights**2).sum()) / weights.sum()
    return Map(axes, pivots, float(apart * min(0.5, 2 * spread)))


def _place(batches: Iterator[pa.RecordBatch], at: Map) -> Iterator[pa.RecordBatch]:
    """Each vector's home, whether it is in its core, the pivots it visits, and those whose cores are near."""
    between = np.sqrt(np.maximum(0, 2 - 2 * at.pivots @ at.pivots.T))
    for batch in batches:
        for start in range(0, len(batch), 4096):
            part = batch.slice(start, 4096)
            near = unit(matrix_of(part["embedding"])) @ at.axes @ at.pivots.T
            home = near.argmax(1)
            best = near[np.arange(len(home)), home]
            visits = near >= best[:, None] - at.reach * between[home] - _SLACK
            close = visits & (near >= _angle(1.5) - _SLACK)
            lists = (pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(x.sum(1))]).astype(np.int32), np.nonzero(x)[1].astype(np.int32)) for x in (visits, close))
            yield pa.RecordBatch.from_arrays([part["vec_id"], part["embedding"], pa.array(home, pa.int32()), pa.array(best >= _angle(0.5) + _SLACK), *lists], ["vec_id", "embedding", "home", "core", "visits", "close"])


def _deal(batches: Iterator[pa.RecordBatch], counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A row for each tile that a vector is compared in: as resident of its home, as caller wherever it may find others."""
    pieces = lambda n, size: -(-n // size)
    tiles = {False: pieces(counts["ring"], TILE), True: pieces(counts["core"], TILE)}
    chunks = {False: pieces(counts["callers"], CALLERS), True: pieces(counts["near"], CALLERS)}
    for batch in batches:
        ids = batch["vec_id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
        home, core = (batch[c].to_numpy(zero_copy_only=False) for c in ("home", "core"))
        out = []
        for inner, column in ((False, "visits"), (True, "close")):
            row = np.repeat(np.arange(len(batch)), batch[column].value_lengths().to_numpy())
            cell = batch[column].flatten().to_numpy()
            calls = ~(core[row] & (cell == home[row]))
            row, cell = row[calls], cell[calls]
            live = np.flatnonzero(core == inner)
            for at, where, own, other, resident in ((row, cell, chunks[inner], tiles[inner], False), (live, home[live], tiles[inner], chunks[inner], True)):
                some = (own[where] > 0) & (other[where] > 0)
                at, where = at[some], where[some]
                fixed = (ids[at] % own[where].astype(np.uint64)).astype(np.int32)
                times = other[where]
                each = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                tile, chunk = (np.repeat(fixed, times), each) if resident else (each, np.repeat(fixed, times))
                out.append((np.repeat(at, times), np.repeat(where, times), np.full(len(each), inner), tile, chunk, np.full(len(each), resident)))
        at, cell, inner, tile, chunk, resident = (np.concatenate(x) for x in zip(*out, strict=True))
        for k in range(0, len(at), 20_000):
            part = slice(k, k + 20_000)
            taken = [batch[c].take(pa.array(at[part])) for c in ("vec_id", "embedding", "home", "visits")]
            yield pa.RecordBatch.from_arrays([pa.array(cell[part], pa.int32()), pa.array(inner[part]), pa.array(tile[part], pa.int32()), pa.array(chunk[part], pa.int32()), pa.array(resident[part]), *taken], ["cell", "inner", "tile", "chunk", "resident", "vec_id", "embedding", "home", "visits"])


def alike_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of pairs of unit vectors with a cosine of at least the limit, some at a time."""
    a, b = left @ axes, right @ axes
    rest = lambda x: np.sqrt(np.maximum(0, 1 - np.cumsum(x**2, 1)))[:, STEP - 1 :: STEP]
    rest_a, rest_b = rest(a), rest(b)
    step = max(1, _BLOCK // max(1, len(b)))
    for at in range(0, len(a), step):
        cosine = a[at : at + step, :STEP] @ b[:, :STEP].T
        most = cosine + (rest_a[at : at + step, :1] * rest_b[:, 0] if rest_a.shape[1] else 0)
        all_x, all_y = np.nonzero(most >= COSINE - 1e-7)
        for k in range(0, len(all_x), _BLOCK // 8):
            x, y = all_x[k : k + _BLOCK // 8], all_y[k : k + _BLOCK // 8]
            sums = cosine[x, y]
            x = x + at
            for done in range(STEP, a.shape[1], STEP):
                sums = sums + np.einsum("ij,ij->i", a[x, done : done + STEP], b[y, done : done + STEP])
                if done // STEP < rest_a.shape[1]:
                    fit = sums + rest_a[x, done // STEP] * rest_b[y, done // STEP] >= COSINE - 1e-7
                    x, y, sums = x[fit], y[fit], sums[fit]
            sure = np.einsum("ij,ij->i", left[x], right[y]) >= COSINE
            yield x[sure], y[sure]


def _join_up(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the ends of each pair, and all that they were joined with, the least of their labels."""
    while len(a):
        low = np.minimum(label[a], label[b])
        high = np.maximum(label[a], label[b])
        if (low == high).all():
            return
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label[:] = label[label]


def _compare(block: pa.Table, axes: np.ndarray) -> pa.Table:
    """How many others each vector of a tile is linked with, and the least id that its links reach within the tile."""
    block = block.sort_by("vec_id")
    ids, home, resident = (block[c].to_numpy() for c in ("vec_id", "home", "resident"))
    cell = block["cell"][0].as_py()
    vectors = unit(matrix_of(block["embedding"]))
    callers, residents = np.flatnonzero(~resident), np.flatnonzero(resident)
    visits = block["visits"].combine_chunks()
    met = np.repeat(np.arange(len(ids)), visits.value_lengths().to_numpy()) << 32 | visits.flatten().to_numpy()
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    # A row that is here twice, as caller and as resident, is one vector.
    label[1:][ids[1:] == ids[:-1]] -= 1
    inner = block["inner"][0].as_py()
    for x, y in alike_pairs(vectors[callers], vectors[residents], axes):
        x, y = callers[x], residents[y]
        x, y = x[ids[x] != ids[y]], y[ids[x] != ids[y]]
        # Two vectors that visit each other's homes are compared at both; the lower one counts.
        here = (home[x] >= cell) | ~np.isin(y << 32 | home[x], met)
        x, y = x[here], y[here]
        links += np.bincount(x, minlength=len(ids))
        both = np.ones(len(x), bool) if inner else home[x] != cell
        links += np.bincount(y[both], minlength=len(ids))
        _join_up(label, x, y)
    label = label[label]
    some = (links > 0) | (label != np.arange(len(ids)))
    return pa.table({"vec_id": ids[some], "links": links[some], "reached": ids[label[some]]})


def find_groups(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id) for every vector in ``vectors`` (vec_id, embedding).

    Vectors with a cosine of 0.95 or more are linked; a component is what links reach, named by its smallest
    ``vec_id``. A vector that is NULL, zero or holds NULL or infinite components is linked with nothing, nor is
    one with another number of dimensions than most. Rows that repeat a ``vec_id`` are one vector, the smallest
    of theirs, and rows without one are dropped.
    """
    rows = vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding")).checkpoint()
    directed = rows.where(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    size = directed.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    directed = directed.where(F.size("embedding") == size["size"])
    at = fit(unit(matrix_of(sample_of(directed, SAMPLE, "vec_id").select("embedding").toArrow()["embedding"])), size["count"])

    kind = directed.schema["embedding"].dataType.simpleString()
    placed = directed.mapInArrow(partial(_place, at=at), f"vec_id long, embedding {kind}, home int, core boolean, visits array<int>, close array<int>").checkpoint()
    met = placed.select("vec_id", "core", F.explode(F.expr("transform(visits, c -> struct(c as cell, core and c = home as own_core, c = home as own, array_contains(close, c) as close))")).alias("at")).select("vec_id", "at.*")
    counted = met.groupBy("cell").agg(
        F.count_if("own_core").alias("core"), F.count_if(F.expr("own and not own_core")).alias("ring"), F.count_if(~F.col("own_core")).alias("callers"),
        F.count_if(F.expr("close and not own_core")).alias("near"), F.min(F.expr("if(own_core, vec_id, null)")).alias("first"),
    ).checkpoint()
    counts = {c: np.zeros(len(at.pivots), np.int64) for c in ("core", "ring", "callers", "near")}
    for r in counted.collect():
        for c, values in counts.items():
            values[r["cell"]] = r[c]

    dealt = placed.mapInArrow(partial(_deal, counts=counts), f"cell int, inner boolean, tile int, chunk int, resident boolean, vec_id long, embedding {kind}, home int, visits array<int>")
    compared = dealt.groupBy("cell", "inner", "tile", "chunk").applyInArrow(lambda block: _compare(block, at.axes), "vec_id long, links long, reached long")
    cores = F.broadcast(counted.select(F.col("cell").alias("home"), (F.col("core") - 1).alias("links"), F.col("first").alias("reached")))
    found = compared.union(placed.where("core").select("vec_id", "home").join(cores, "home").select("vec_id", "links", "reached")).checkpoint()

    linked = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("reached").alias("b"))).withColumnRenamed("node", "vec_id")
    joined = rows.select("vec_id").join(linked, "vec_id", "left").join(groups, "vec_id", "left")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of alike vectors that each embedding belongs to, and whether it is the one that stays."""
    return find_groups(read_source(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
