"""Stored tables, sync dataflows and scans on small hand-built rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators.merge import KeyViolation, require_unique_keys
from tidemark.operators.risk import rate_quartiles
from tidemark.plans.datasets import Dataset
from tidemark.sources.fs import scratch_path
from tidemark.sources.scan import range_pieces
from tidemark.sources.tables import (
    Layout,
    Table,
    create_table,
    delete_from_table,
    upsert_table,
)

SCHEMA = "id string, day int, v int, t int"
YEARLY = Layout(partition_col="bucket", partition_expr=lambda: F.col("day") % 3, sort_by=("id",))

SIMPLE = Dataset(name="simple", sources=("src",), convert=lambda s: s["src"], key=("id",), watermark="t",
                 latest_by=("t",))


def _rows(table, spark):
    return sorted(tuple(r) for r in table.read(spark).select("id", "day", "v", "t").collect())


@pytest.mark.parametrize("layout", [Layout(), YEARLY])
def test_upsert_table_update_insert_and_move(spark, layout):
    target = Table(scratch_path(spark, "t"), layout)
    create_table(spark, spark.createDataFrame([("a", 1, 1, 1), ("b", 2, 2, 1), ("c", 3, 3, 1)], SCHEMA), target)
    delta = spark.createDataFrame([("a", 2, 10, 2), ("d", 4, 4, 2)], SCHEMA)
    result = upsert_table(spark, target, delta, ["id"])
    assert (result.inserted, result.matched) == (1, 1)
    assert _rows(target, spark) == [("a", 2, 10, 2), ("b", 2, 2, 1), ("c", 3, 3, 1), ("d", 4, 4, 2)]
    upsert_table(spark, target, delta, ["id"])
    assert len(_rows(target, spark)) == 4


def test_upsert_emptying_a_partition(spark):
    target = Table(scratch_path(spark, "t"), YEARLY)
    create_table(spark, spark.createDataFrame([("a", 1, 1, 1), ("b", 2, 2, 1)], SCHEMA), target)
    upsert_table(spark, target, spark.createDataFrame([("a", 2, 5, 2)], SCHEMA), ["id"])
    assert _rows(target, spark) == [("a", 2, 5, 2), ("b", 2, 2, 1)]


def test_upsert_rejects_repeated_source_key(spark):
    target = Table(scratch_path(spark, "t"))
    create_table(spark, spark.createDataFrame([("a", 1, 1, 1)], SCHEMA), target)
    bad = spark.createDataFrame([("b", 1, 1, 1), ("b", 1, 2, 1)], SCHEMA)
    with pytest.raises(KeyViolation):
        upsert_table(spark, target, bad, ["id"])
    assert _rows(target, spark) == [("a", 1, 1, 1)]


@pytest.mark.parametrize("layout", [Layout(), YEARLY])
def test_delete_from_table_counts(spark, layout):
    target = Table(scratch_path(spark, "t"), layout)
    create_table(spark, spark.createDataFrame([("a", 1, 1, 1), ("b", 2, None, 1), ("c", 3, 40, 1)], SCHEMA), target)
    assert delete_from_table(spark, target, F.col("v") > 36) == 1
    assert [r[0] for r in _rows(target, spark)] == ["a", "b"]


def test_range_pieces_laws(spark):
    rows = [(i // 7 if i % 11 else None,) for i in range(500)]
    df = spark.createDataFrame(rows, "o int")
    got = range_pieces(df, "o", 60).collect()
    assert len(got) == len(rows)
    pieces = sorted({r["piece"] for r in got})
    assert pieces == list(range(len(pieces)))
    nulls = {r["piece"] for r in got if r["o"] is None}
    assert nulls == {pieces[-1]}
    by_piece = {}
    for r in got:
        if r["o"] is not None:
            by_piece.setdefault(r["piece"], []).append(r["o"])
    ordered = [by_piece[p] for p in sorted(by_piece)]
    for lo, hi in zip(ordered, ordered[1:]):
        assert max(lo) < min(hi)


def test_rate_quartiles_within_rank_tolerance(spark):
    vals = [((i * 37) % 101) / 100.0 for i in range(400)] + [None] * 5
    df = spark.createDataFrame([(1, v) for v in vals], "product_num long, chg_rate_d double")
    row = rate_quartiles(df).first()
    data = sorted(v for v in vals if v is not None)
    n = len(data)
    assert row["n"] == n
    for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
        exact = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(data) if v == q]
        assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_empty_partitioned_table_reads_and_merges(spark):
    target = Table(scratch_path(spark, "t"), YEARLY)
    create_table(spark, spark.createDataFrame([], SCHEMA), target)
    assert target.read(spark).count() == 0
    upsert_table(spark, target, spark.createDataFrame([("a", 1, 1, 1)], SCHEMA), ["id"])
    assert _rows(target, spark) == [("a", 1, 1, 1)]


@pytest.mark.parametrize("layout", [Layout(), YEARLY])
def test_failed_replace_leaves_the_old_table(spark, layout):
    from tidemark.sources.tables import replace_table

    target = Table(scratch_path(spark, "t"), layout)
    old = [("a", 1, 1, 1), ("b", 2, 2, 1)]
    create_table(spark, spark.createDataFrame(old, SCHEMA), target)
    failing = spark.createDataFrame([("c", 3, 3, 3)], SCHEMA).withColumn(
        "v", F.when(F.col("v") > 0, F.raise_error(F.lit("source broke"))).otherwise(F.col("v")).cast("int")
    )
    with pytest.raises(Exception):
        replace_table(spark, failing, target)
    assert _rows(target, spark) == old
    dup = spark.createDataFrame([("c", 3, 3, 3), ("c", 3, 4, 3)], SCHEMA)
    with pytest.raises(KeyViolation):
        replace_table(spark, dup, target, check=lambda df: require_unique_keys(df, ["id"]))
    assert _rows(target, spark) == old


def test_range_pieces_laws_on_timestamps_with_many_pieces(spark):
    base = dt.datetime(2022, 3, 13, 1, 0)
    rows = [(base + dt.timedelta(minutes=(i * 7) % 180, microseconds=i % 3) if i % 13 else None,) for i in range(600)]
    got = range_pieces(spark.createDataFrame(rows, "o timestamp_ntz"), "o", 9).collect()
    assert len(got) == len(rows)
    pieces = sorted({r["piece"] for r in got})
    assert pieces == list(range(len(pieces))) and len(pieces) > 20
    assert {r["piece"] for r in got if r["o"] is None} == {pieces[-1]}
    spans = {}
    for r in got:
        if r["o"] is not None:
            lo, hi = spans.get(r["piece"], (r["o"], r["o"]))
            spans[r["piece"]] = (min(lo, r["o"]), max(hi, r["o"]))
    ordered = [spans[p] for p in sorted(spans)]
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))
