"""Refresh modes on small tables with known outcomes."""

import datetime as dt

import pytest

from tidemark.operators.integrity import table_differences
from tidemark.plans.datasets import Dataset
from tidemark.plans.maintenance import carry_key_changes
from tidemark.sources import tables
from tidemark.sources.fs import scratch_path
from tidemark.sources.tables import Table, create_table

ROW = "k string, t timestamp_ntz, v int"
PLAIN = Dataset(name="plain", sources=("s",), convert=lambda s: s["s"], key=("k",), watermark="t", latest_by=("t",))


def _day(n):
    return dt.datetime(2023, 1, 1) + dt.timedelta(days=n)


def _table(spark, rows, schema=ROW):
    target = Table(scratch_path(spark, "small"))
    create_table(spark, spark.createDataFrame(rows, schema), target)
    return target


def _stored(spark, target):
    return sorted(tuple(r) for r in target.read(spark).collect())


def test_key_changes_reach_the_stored_children(spark):
    target = _table(spark, [(1, "x"), (1, "x"), (2, "y"), (3, "z"), (None, "n")], "p long, v string")
    changes = spark.createDataFrame([(1, 2), (2, None)], "old long, new long")
    assert carry_key_changes(spark, target, "p", changes) == (2, 1)
    rows = [tuple(r) for r in target.read(spark).collect()]
    assert sorted(rows, key=str) == sorted([(2, "x"), (2, "x"), (0, "y"), (3, "z"), (None, "n")], key=str)


def test_differences_name_missing_extra_and_changed_records(spark):
    stored = spark.createDataFrame([("a", _day(0), 1), ("b", None, 1), ("c", _day(0), 1), ("e", None, None)], ROW)
    source = spark.createDataFrame([("a", _day(0), 1), ("b", _day(1), 2), ("d", _day(0), 1), ("e", None, None)], ROW)
    got = sorted(tuple(r) for r in table_differences(stored, source, "k").collect())
    assert got == [("b", "changed", "t,v"), ("c", "extra", None), ("d", "missing", None)]
