"""Mined negatives against scores of all pairs, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as hard

VECTORS = "vec_id long, embedding array<double>, label int, rank string"


def plain(rows, is_anchor):
    rows = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows]
    out = []
    for a, v, label in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-int(v @ w), i, other) for i, w, other in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            negatives = [(i, -t) for t, i, other in scored if other != label and -50 * s <= -100 * t <= -95 * s][:3]
            out += [(a, p, k + 1, i, -s, t) for k, (i, t) in enumerate(negatives)]
    return sorted(out)


def mined(spark, rows, condition):
    frame = spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], label, "clash") for i, v, label in rows], VECTORS)
    return sorted(tuple(r) for r in hard.mine_hard_negatives(frame, F.expr(condition)).collect())


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_equals_all_pairs(spark, spread, monkeypatch):
    monkeypatch.setattr(hard, "ANCHORS", 40)
    r = np.random.default_rng(3)
    centres = r.normal(size=(9, 12)) * spread
    rows = [(int(i), (centres[i % 9] + np.round(r.normal(size=12), 1)) * r.choice([0.1, 1, 5]), int(i % 4)) for i in r.permutation(1500)]
    assert mined(spark, rows, "vec_id % 15 = 0") == plain(rows, lambda i: i % 15 == 0)


def test_ties_few_rows_and_odd_vectors(spark):
    nan = float("nan")
    rows = [(k, [1, 0.5], 0 if k < 4 else 1) for k in range(8)] + [(k, [0.8, 0.5], 1) for k in range(8, 13)] + [(20, [-1, 0], 2), (21, [-1, 0.1], 2)]
    odd = [(50, None, 0), (51, [1, None], 0), (52, [nan, 1], 1), (53, [1, 1], None), (None, [1, 1], 1), (54, [1, 1, 1], 1), (55, [1e9, 1], 1), (0, [1, 0.5], 0)]
    assert mined(spark, rows + odd, "vec_id % 2 = 0") == plain(rows, lambda i: i % 2 == 0)
    assert mined(spark, [], "true") == []
    assert mined(spark, rows, "false") == []


def test_tree_nodes_cover_their_rows():
    r = np.random.default_rng(5)
    points = np.concatenate([r.normal(size=(900, 6)), np.ones((600, 6)) + r.normal(size=(600, 6)) * 1e-3, np.ones((400, 6))])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    levels, leaves = hard.cover_tree(points)
    assert sorted(np.concatenate(leaves)) == list(range(len(points)))
    for k, rows in enumerate(leaves):
        node = k
        for level in reversed(levels):
            assert (np.arccos(np.clip(points[rows] @ level.centres[node], -1, 1)) <= level.radii[node] + 1e-7).all()
            node = level.parents[node]
