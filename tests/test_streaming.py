"""Streaming syncs on small hand-built arrival files: restarts, replays and late arrivals."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans.datasets import Dataset
from tidemark.sources.fs import scratch_path
from tidemark.sources.tables import Layout, Table
from tidemark.streaming.sync import stream_append_new_keys, stream_upsert_newer

SCHEMA = "object_id string, day int, v int, update_date timestamp_ntz"
T = dt.datetime(2023, 1, 1)
DS = Dataset(name="s", sources=("src",), convert=lambda s: s["src"], key=("object_id",), watermark="update_date",
             latest_by=("update_date",), layout=Layout(partition_col="b", partition_expr=lambda: F.col("day") % 2))


def _arrive(spark, folder, i, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival_{i:02d}")


def _rows(spark, table):
    return sorted((r["object_id"], r["v"], r["update_date"]) for r in table.read(spark).collect())


def test_upsert_stream_keeps_newest_across_restarts_and_late_arrivals(spark):
    folder, ck = scratch_path(spark, "in"), scratch_path(spark, "ck")
    target = Table(scratch_path(spark, "out"), DS.layout)
    schema = spark.createDataFrame([], SCHEMA).schema
    _arrive(spark, folder, 0, [("a", 1, 1, T), ("b", 2, 1, T)])
    _arrive(spark, folder, 1, [("a", 1, 2, T + dt.timedelta(days=1)), ("a", 1, 3, T + dt.timedelta(days=2))])
    stream_upsert_newer(spark, DS, f"{folder}/*", schema, target, ck, files_per_batch=1)
    assert _rows(spark, target) == [("a", 3, T + dt.timedelta(days=2)), ("b", 1, T)]
    # After a stop: an older revision and an equal-time copy arrive, and a new key.
    _arrive(spark, folder, 2, [("a", 1, 9, T), ("b", 2, 7, T), ("c", 3, 1, T)])
    stream_upsert_newer(spark, DS, f"{folder}/*", schema, target, ck, files_per_batch=1)
    assert _rows(spark, target) == [("a", 3, T + dt.timedelta(days=2)), ("b", 1, T), ("c", 1, T)]
    # A rerun with nothing new changes nothing.
    stream_upsert_newer(spark, DS, f"{folder}/*", schema, target, ck, files_per_batch=1)
    assert len(_rows(spark, target)) == 3


def test_append_stream_writes_each_key_once(spark):
    folder, ck = scratch_path(spark, "in"), scratch_path(spark, "ck")
    target = Table(scratch_path(spark, "out"), DS.layout)
    schema = spark.createDataFrame([], SCHEMA).schema
    _arrive(spark, folder, 0, [("a", 1, 1, T), ("a", 1, 1, T), (None, 1, 1, T)])
    stream_append_new_keys(spark, DS, f"{folder}/*", schema, target, ck)
    _arrive(spark, folder, 1, [("a", 1, 1, T), ("b", 2, 2, T)])
    stream_append_new_keys(spark, DS, f"{folder}/*", schema, target, ck)
    assert _rows(spark, target) == [("a", 1, T), ("b", 2, T)]
