"""Folder notes let merges and gates leave folders unread, and never hide a row."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from tidemark.sources import fs
from tidemark.sources.tables import Table, append_to_table, by_year, create_table, upsert_table

SCHEMA = "name string, part int, day date, value int"
LAYOUT = by_year("day", "name", "day")


def rows(spark, first, last, value=0):
    """Row k has the key (k, k % 3) and lies in one of eight years by its number."""
    day = F.expr("make_date(cast(2010 + id div 500 as int), 3, cast(1 + id % 28 as int))")
    return spark.range(first, last).select(F.concat(F.lit("k"), "id").alias("name"), (F.col("id") % 3).cast("int").alias("part"), day.alias("day"), F.lit(value).alias("value"))


@pytest.fixture
def table(spark, tmp_path):
    return create_table(spark, rows(spark, 0, 4000), Table(str(tmp_path / "noted"), LAYOUT, ("name", "part"), "day"))


def content(table, spark):
    return sorted(map(str, table.read(spark).collect()))


def years_read(frame):
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return sorted(map(int, re.findall(r"20\d\d", re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan).group(1))))


def test_a_merge_looks_for_keys_only_in_folders_that_may_hold_them(spark, table):
    delta = rows(spark, 1490, 1510, value=1)
    assert years_read(table.where_keys_may_be(spark, delta, ["name", "part"])) == [2012, 2013]
    moved = rows(spark, 700, 703, value=2).withColumn("day", F.lit(dt.date(2017, 1, 1)))
    new = rows(spark, 9000, 9004)
    assert years_read(table.where_keys_may_be(spark, moved, ["name", "part"])) == [2011]
    result = upsert_table(spark, table, delta.union(moved).union(new), ["name", "part"])
    assert (result.inserted, result.matched) == (4, 23)
    expected = rows(spark, 0, 4000).join(delta.union(moved), ["name", "part"], "left_anti").union(delta).union(moved).union(new)
    assert content(table, spark) == sorted(map(str, expected.collect()))
    assert years_read(table.where_keys_may_be(spark, moved, ["name", "part"])) == [2017]


def test_appended_rows_are_found(spark, table):
    append_to_table(spark, table, rows(spark, 3990, 4600).where("value = 0 and name >= 'k4'"))
    found = upsert_table(spark, table, rows(spark, 4100, 4110, value=3), ["name", "part"])
    assert (found.inserted, found.matched) == (0, 10)
    # Files that a writer without notes added make their folder unknown, and it is read again.
    append_to_table(spark, Table(table.path, LAYOUT), rows(spark, 3000, 3001).withColumn("name", F.lit("late")))
    late = rows(spark, 3000, 3001).withColumn("name", F.lit("late"))
    assert upsert_table(spark, table, late, ["name", "part"]).matched == 1


def test_files_of_a_folder_hold_ranges_that_do_not_overlap(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = create_table(spark, rows(spark, 0, 4000).withColumn("day", F.lit(dt.date(2020, 1, 1))), Table(str(tmp_path / "t"), LAYOUT))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = sorted(table.read(spark).groupBy(F.input_file_name()).agg(F.min("name").alias("a"), F.max("name").alias("b")).select("a", "b").collect())
    assert len(ranges) > 1 and all(one.b < two.a for one, two in zip(ranges, ranges[1:]))


def test_gates_read_notes_without_starting_a_job(spark, table):
    spark.sparkContext.setJobGroup("notes", "notes")
    try:
        notes = table.notes(spark)
        assert (notes.rows, max(notes.marks.values())) == (4000, table.highest(spark, "day"))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("notes")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
