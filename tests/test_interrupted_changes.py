"""A change that stops half-way is finished by the next run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidemark.sources import fs
from tidemark.sources.tables import Table, append_to_table, by_year, clustered, create_table, delete_from_table, replace_table, upsert_table

SCHEMA = "key int, day date, value int"
OLD = [(k, dt.date(2019 + k % 4, 5, 1 + k), k) for k in range(12)]
NEW = [(k, dt.date(2020 + k % 4, 6, 1 + k), 100 + k) for k in range(6, 16)]


def change(spark, table, how):
    new = spark.createDataFrame(NEW, SCHEMA)
    if how == "upsert":
        upsert_table(spark, table, new, ["key"])
    elif how == "append":
        append_to_table(spark, table, new)
    elif how == "delete":
        delete_from_table(spark, table, F.year("day") <= 2020)
    else:
        replace_table(spark, new, table)


@pytest.mark.parametrize("layout", [by_year("day", "key"), clustered("key")], ids=["folders", "plain"])
@pytest.mark.parametrize("how", ["upsert", "append", "delete", "replace"])
def test_a_stop_after_any_move_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, how, layout):
    whole = Table(str(tmp_path / "whole"), layout)
    create_table(spark, spark.createDataFrame(OLD, SCHEMA), whole)
    change(spark, whole, how)
    expected = sorted(map(tuple, whole.read(spark).collect()))
    move = fs.rename
    for allowed in range(1, 5):
        table = Table(str(tmp_path / f"stopped{allowed}"), layout)
        create_table(spark, spark.createDataFrame(OLD, SCHEMA), table)
        left = [allowed]

        def stopping(spark, src, dst, left=left):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
            move(spark, src, dst)

        monkeypatch.setattr(fs, "rename", stopping)
        try:
            change(spark, table, how)
        except KeyboardInterrupt:
            pass
        monkeypatch.setattr(fs, "rename", move)
        assert table.exists(spark)
        assert sorted(map(tuple, table.read(spark).collect())) == expected


def test_a_conditional_merge_that_empties_a_folder_keeps_one_row_per_key(spark, tmp_path):
    table = Table(str(tmp_path / "t"), by_year("day"))
    create_table(spark, spark.createDataFrame([(1, dt.date(2020, 1, 1), 1), (2, dt.date(2021, 1, 1), 1)], SCHEMA), table)
    moved = spark.createDataFrame([(1, dt.date(2021, 1, 1), 2)], SCHEMA)
    upsert_table(spark, table, moved, ["key"], how="conditional", condition=lambda old, new: new["value"] > old["value"])
    assert sorted(r["key"] for r in table.read(spark).collect()) == [1, 2]
