"""Hard negatives for contrastive training: rows of other labels that score nearly as high as an anchor's positives.

Scores are inner products. A further component brings all candidates of a block to the same norm, so that the
highest product is the smallest angle, and a cover tree over them bounds the products of whole subtrees. An
anchor descends into its most promising nodes first, leaves out those that lie outside its windows or below
what it has found already, and scores the rows of the leaves that are left, all of them and exactly.

Anchors go to the candidates in chunks of bounded size; no row is shuffled to meet them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.vectors import matrix_of, usable
from tidemark.sources.fs import scratch_path

POSITIVES, NEGATIVES = 5, 3
#: A negative scores from ``LOWEST`` to ``HIGHEST`` percent of the positive.
LOWEST, HIGHEST = 50, 95
#: Components count in steps of 1/256, so that scores are whole numbers: equal ones are ties on every machine.
STEPS = 256
#: Components from this size on could not be scored exactly.
TOO_LARGE = 1 << 14
#: About the most anchors sent to the tasks at once, candidates of one tree, and rows of a leaf.
ANCHORS, BLOCK, LEAF = 8192, 8192, 1024
#: How much narrower the nodes of a level are than those above.
NARROWER = 0.93
_NONE = np.iinfo(np.int64).min


@dataclass
class Level:
    """Nodes of one level: their centres, the largest angle from a centre to a row below it, and their parents."""

    centres: np.ndarray
    radii: np.ndarray
    parents: np.ndarray


def cover_tree(points: np.ndarray) -> tuple[list[Level], list[np.ndarray]]:
    """The levels of a cover tree over unit vectors, and the rows of each node of the last."""
    angles = lambda k, rows: np.arccos(np.clip(points[rows] @ points[k], -1, 1))
    rows = np.arange(len(points))
    nodes = [(0, rows, angles(0, rows).max())]
    levels = [Level(points[:1], np.array([nodes[0][2]]), np.zeros(1, int))]
    reach = nodes[0][2]
    while any(len(rows) > LEAF and radius > 1e-6 for _, rows, radius in nodes):
        reach *= NARROWER
        below, parents = [], []
        for parent, (centre, rows, radius) in enumerate(nodes):
            if len(rows) <= LEAF or radius <= max(reach, 1e-6):
                below.append((centre, rows, radius))
                parents.append(parent)
                continue
            while len(rows):
                away = angles(rows[0], rows)
                covered = away <= reach
                covered[0] = True
                below.append((rows[0], rows[covered], away[covered].max()))
                parents.append(parent)
                rows = rows[~covered]
        nodes = below
        levels.append(Level(points[[n[0] for n in nodes]], np.array([n[2] for n in nodes]), np.array(parents)))
    return levels, [n[1] for n in nodes]


@dataclass
class Wanted:
    """Anchors and what each looks for: its best ``most`` rows in each of its windows of scores, both ends included."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    most: int


class Found:
    """The best rows of every window so far."""

    def __init__(self, wanted: Wanted):
        self.wanted = wanted
        self.scores = np.full((wanted.low.size, wanted.most), _NONE)
        self.ids = np.zeros_like(self.scores)

    def least(self) -> np.ndarray:
        """The lowest score that can still matter in each window."""
        return np.maximum(self.wanted.low, self.scores[:, -1].reshape(self.wanted.low.shape))

    def add(self, window: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        at, place = np.unique(window, return_inverse=True)
        most = self.scores.shape[1]
        place = np.concatenate([np.repeat(np.arange(len(at)), most), place])
        scores, ids = np.concatenate([self.scores[at].ravel(), scores]), np.concatenate([self.ids[at].ravel(), ids])
        order = np.lexsort((ids, ~scores, place))
        place, scores, ids = place[order], scores[order], ids[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        first = rank < most
        self.scores[at[place[first]], rank[first]] = scores[first]
        self.ids[at[place[first]], rank[first]] = ids[first]


def search(found: Found, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Add what the anchors look for among a block of candidates."""
    wanted = found.wanted
    norms = np.linalg.norm(vectors, axis=1)
    size = norms.max() or 1.0
    points = np.column_stack([vectors, np.sqrt(np.maximum(0, size**2 - norms**2))]) / size
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    levels, leaves = cover_tree(points)

    lengths = np.linalg.norm(wanted.vectors, axis=1)[:, None]
    towards = wanted.vectors / np.maximum(lengths, 1e-300)
    open_, upper = np.ones((len(lengths), 1), bool), None
    least, highest = found.least().min(1), wanted.high.max(1)
    for level in levels:
        angle = np.arccos(np.clip(towards @ level.centres[:, :-1].T, -1, 1))
        slack = 1 + 1e-9 * lengths * size
        upper = lengths * size * np.cos(np.maximum(0, angle - level.radii)) + slack
        lower = lengths * size * np.cos(np.minimum(np.pi, angle + level.radii)) - slack
        open_ = open_[:, level.parents] & (upper >= least[:, None]) & (lower <= highest[:, None])
    upper = np.where(open_, upper, -np.inf)
    order = np.argsort(-upper, 1)
    best, done = np.take_along_axis(upper, order, 1), 0
    while done < len(leaves):
        # Each anchor takes its best leaf first, then the next two, the next four and so on.
        least, turn = found.least(), slice(done, 2 * done + 1)
        go, place = np.nonzero((best[:, turn] > -np.inf) & (best[:, turn] >= least.min(1)[:, None]))
        if not len(go):
            break
        leaf, done = order[go, done + place], 2 * done + 1
        hits = []
        for k in np.unique(leaf):
            anchors, rows = go[leaf == k], leaves[k]
            # Whole numbers below 2**53 add up exactly in any order.
            scores = wanted.vectors[anchors] @ vectors[rows].T
            a, b = np.nonzero((scores >= least[anchors].min(1)[:, None]) & (scores <= wanted.high[anchors].max(1)[:, None]))
            fits = (wanted.labels[anchors[a]] == labels[rows[b]]) == wanted.same_label
            fits &= wanted.ids[anchors[a]] != ids[rows[b]]
            a, b = a[fits], b[fits]
            score, a = scores[a, b], anchors[a]
            at, window = np.nonzero((score[:, None] >= least[a]) & (score[:, None] <= wanted.high[a]))
            hits.append((a[at] * least.shape[1] + window, score[at].astype(np.int64), ids[rows[b[at]]]))
        window, scores, others = (np.concatenate(x) for x in zip(*hits, strict=True))
        if len(window):
            found.add(window, scores, others)


def _search_all(batches: Iterator[pa.RecordBatch], wanted: Wanted) -> Iterator[pa.RecordBatch]:
    found = Found(wanted)
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            part = batch.slice(start, BLOCK)
            search(found, part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix_of(part["steps"]))
    at, rank = np.nonzero(found.scores != _NONE)
    windows = wanted.low.shape[1]
    columns = [wanted.ids[at // windows], at % windows, found.scores[at, rank], found.ids[at, rank]]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "window", "score", "vec_id"])


def _best(rows: DataFrame, wanted: Wanted) -> DataFrame:
    """(anchor_id, window, score, vec_id, rank) over all ``rows``: each task hands on only its own best."""
    found = rows.mapInArrow(partial(_search_all, wanted=wanted), "anchor_id long, window long, score long, vec_id long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors in ``vectors``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on ``vec_id``. An anchor's
    positives are the 5 other rows of its label with the highest scores. For each, the 3 rows of other labels with
    the highest scores from 50 to 95 percent of the positive's are returned, fewer if there are no more. Of equal
    scores the smaller ``vec_id`` comes first.

    Rows without id, label or vector take no part, nor do vectors with a NULL or infinite component, with one of
    2**14 or more in size, or with another number of dimensions than most. Rows that repeat a ``vec_id`` are one.
    """
    spark = vectors.sparkSession
    small = F.forall("embedding", lambda x: F.abs(x) < TOO_LARGE)
    given = vectors.where("vec_id is not null and label is not null").where(usable(F.col("embedding")) & small)
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("double"))
    rows = given.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), steps.alias("steps"))).alias("row")).select("vec_id", "row.*")
    rows = rows.checkpoint()
    size = rows.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("steps") == (size["size"] if size else 0)).coalesce(max(1, spark.sparkContext.defaultParallelism))
    anchors = rows.where(is_anchor)
    chunks = -(-anchors.count() // ANCHORS)

    folder = scratch_path(spark, "hard_negatives")
    none = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    none.write.parquet(f"{folder}/none")
    for k in range(chunks):
        chunk = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == k).orderBy("vec_id").toArrow()
        ids, labels, points = chunk["vec_id"].to_numpy(), chunk["label"].to_numpy(), matrix_of(chunk["steps"])
        anywhere = np.full((len(ids), 1), _NONE), np.full((len(ids), 1), np.iinfo(np.int64).max)
        positives = _best(rows, Wanted(ids, labels, points, *anywhere, True, POSITIVES)).toArrow()
        at, place = np.searchsorted(ids, positives["anchor_id"].to_numpy()), positives["rank"].to_numpy() - 1
        score = positives["score"].to_numpy()
        low, high = np.full((len(ids), POSITIVES), 1), np.zeros((len(ids), POSITIVES), np.int64)
        low[at, place], high[at, place] = -(-LOWEST * score // 100), HIGHEST * score // 100
        named = spark.createDataFrame(positives.select(["anchor_id", "rank", "vec_id", "score"]).rename_columns(["anchor_id", "window", "positive_id", "positive_score"]))
        best = _best(rows, Wanted(ids, labels, points, low, high, False, NEGATIVES)).withColumnRenamed("score", "negative_score").withColumnRenamed("vec_id", "negative_id")
        joined = best.withColumn("window", F.col("window") + 1).join(F.broadcast(named), ["anchor_id", "window"])
        joined.select(none.columns).write.parquet(f"{folder}/chunk{k}")
    return spark.read.schema(none.schema).parquet(f"{folder}/none", *(f"{folder}/chunk{k}" for k in range(chunks)))
