"""Vector groups against all pairs compared, on vectors made up for the tests."""

import numpy as np
import pytest

from tidemark.llm import near_vectors

VECTORS = "vec_id long, embedding array<float>, cell int"


def cosines(vectors):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return units @ units.T


def plain_groups(ids, vectors):
    alike = cosines(vectors) >= 0.95
    np.fill_diagonal(alike, False)
    component = np.array(ids)
    while True:
        least = np.minimum(component, np.where(alike, component, max(ids)).min(1))
        if (least == component).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, alike.sum(1), component)}
        component = least


def crowd(r, centre, n, cosine):
    """Vectors whose cosines with each other are about ``cosine``."""
    noise = r.normal(size=(n, len(centre)))
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    return centre / np.linalg.norm(centre) * np.sqrt(cosine) + noise * np.sqrt(1 - cosine)


def found(spark, ids, vectors):
    rows = [(int(i), [float(x) for x in v], 1) for i, v in zip(ids, vectors)]
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.find_groups(spark.createDataFrame(rows, VECTORS)).collect()}


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 64)
    monkeypatch.setattr(near_vectors, "CALLERS", 128)


@pytest.mark.parametrize("size", [64, 20])
def test_equals_all_pairs(spark, size, small_tiles):
    r = np.random.default_rng(size)
    near = [crowd(r, r.normal(size=size), 4, c) * 3 for c in np.linspace(0.94, 0.97, 60)]
    vectors = np.concatenate([r.normal(size=(900, size)), *near, crowd(r, r.normal(size=size), 500, 0.99), crowd(r, r.normal(size=size), 300, 0.955)]).astype(np.float32).astype(float)
    ids = r.permutation(5 * len(vectors))[: len(vectors)].tolist()
    plain, ours = plain_groups(ids, vectors), found(spark, ids, vectors)
    assert ours.keys() == plain.keys()
    assert sum(n for n, _ in ours.values()) >= 0.999 * sum(n for n, _ in plain.values())
    assert all(ours[i][0] <= plain[i][0] for i in ids)
    assert sum(ours[i] == plain[i] for i in ids) >= 0.99 * len(ids)


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    given = [[1.0, 0.0], [2.0, 0.1], None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [1.0, None], [1.0, 0.0, 0.0], [0.0, 1.0], [1.0, 0.0]]
    rows = [(k, v, 0) for k, v in enumerate(given)] + [(0, [1.0, 0.0], 5), (None, [1.0, 0.0], 0)]
    out = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.find_groups(spark.createDataFrame(rows, VECTORS)).collect()}
    assert out == {**{k: (0, k) for k in range(len(given))}, 0: (2, 0), 1: (2, 0), 10: (2, 0)}
    assert near_vectors.find_groups(spark.createDataFrame([], VECTORS)).count() == 0
