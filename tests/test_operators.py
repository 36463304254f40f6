"""Operators on small hand-built rows, including NULLs and edge values."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import (
    basis_point_label,
    change,
    change_rate,
    composite_key,
    packed_day_to_date,
    packed_to_date,
    packed_to_timestamp,
    parse_day_text,
    restrict_domain,
    timestamp_to_packed,
)
from tidemark.operators import calendar as cal
from tidemark.operators.horizons import horizon_changes, net_value_changes_since
from tidemark.operators.integrity import foreign_key_violations, primary_key_violations, unique_violations
from tidemark.operators.merge import delete_null_rows, delete_rows, latest_per_key, merge_rows
from tidemark.operators.relational import ordered_page

D = decimal.Decimal


@pytest.fixture()
def merge_sides(spark):
    target = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "key int, value int")
    source = spark.createDataFrame([(2, None), (3, 35), (4, 40)], "key int, value int")
    return target, source


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_update_replaces_matches_in_full(merge_sides):
    t, s = merge_sides
    assert _sorted(merge_rows(t, s, ["key"], "update")) == [(1, 10), (2, None), (3, 35), (4, 40)]


def test_merge_ignore_keeps_matches(merge_sides):
    t, s = merge_sides
    assert _sorted(merge_rows(t, s, ["key"], "ignore")) == [(1, 10), (2, 20), (3, 30), (4, 40)]


def test_merge_conditional_updates_only_where_predicate_holds(merge_sides):
    t, s = merge_sides
    out = merge_rows(t, s, ["key"], "conditional", condition=lambda old, new: new["value"] > old["value"])
    assert _sorted(out) == [(1, 10), (2, 20), (3, 35), (4, 40)]


def test_merge_update_is_idempotent(merge_sides):
    t, s = merge_sides
    once = merge_rows(t, s, ["key"], "update")
    assert _sorted(merge_rows(once, s, ["key"], "update")) == _sorted(once)


def test_delete_where_keeps_null_predicate(merge_sides):
    _, s = merge_sides
    assert _sorted(delete_rows(s, F.col("value") > 36)) == [(2, None), (3, 35)]


def test_delete_nulls_or_and(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (None, None)], "a int, b int")
    assert _sorted(delete_null_rows(df, ["a", "b"], "or")) == [(1, 1)]
    kept = delete_null_rows(df, ["a", "b"], "and").collect()
    assert sorted(tuple(r) for r in kept if r["b"] is not None) == [(1, 1)] and len(kept) == 2


def test_latest_per_key_collapses_copies(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), ("b", 1, "z"), ("b", None, "w")], "k string, t int, v string"
    )
    assert _sorted(latest_per_key(df, ["k"], ["t"])) == [("a", 2, "y"), ("b", 1, "z")]


def test_day_text_parsing(spark):
    df = spark.createDataFrame([("20220105",), ("20220230",), ("",), (None,), ("2022-03-07",), ("2022010",)], "d string")
    got = [r[0] for r in df.select(parse_day_text("d")).collect()]
    assert got == [dt.date(2022, 1, 5), None, None, None, None, None]


def test_packed_values(spark):
    df = spark.createDataFrame([(20220105093000, 20220105), (20220105, 20220141), (None, None)], "a long, b long")
    rows = df.select(packed_to_date("a"), packed_to_timestamp("a"), packed_day_to_date("b")).collect()
    assert rows[0][0] == dt.date(2022, 1, 5) and rows[1][0] == dt.date(2022, 1, 5)
    assert rows[0][1] == dt.datetime(2022, 1, 5, 9, 30) and rows[1][1] is None
    assert rows[0][2] == dt.date(2022, 1, 5) and rows[1][2] is None and rows[2][2] is None


def test_timestamp_packing_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 3, 13, 2, 30, 5, 123456),)], "t timestamp_ntz")
    packed = df.select(timestamp_to_packed("t").alias("p")).first()["p"]
    assert packed == 20220313023005
    assert spark.range(1).select(packed_to_timestamp(F.lit(packed))).first()[0] == dt.datetime(2022, 3, 13, 2, 30, 5)


def test_composite_key_null_part(spark):
    df = spark.createDataFrame([(7, dt.date(2022, 1, 5)), (7, None)], "n long, d date")
    got = [r[0] for r in df.select(composite_key("n", F.date_format("d", "yyyy-MM-dd"))).collect()]
    assert got == ["7-2022-01-05", None]


def test_restrict_domain(spark):
    df = spark.createDataFrame([("T",), ("X",), (None,), ("n",), ("",)], "f string")
    got = [r[0] for r in df.select(restrict_domain("f", ["F", "N", "T", "Y", "0"], "0")).collect()]
    assert got == ["T", "0", None, "0", "0"]


def test_changes_and_rates(spark):
    df = spark.createDataFrame(
        [(1, D("100")), (2, D("110")), (3, D("0")), (4, D("50"))], "i int, v decimal(20,4)"
    )
    out = horizon_changes(df.withColumn("e", F.lit(1)), "e", "i", "v", horizons=(("d", 1),)).orderBy("i").collect()
    assert [r["chg_d"] for r in out] == [None, D("10"), D("-110"), D("50")]
    assert [r["chg_rate_d"] for r in out] == [None, 0.1, -1.0, None]


def test_basis_point_label(spark):
    df = spark.createDataFrame([(0.00055,), (-0.00055,), (0.0123,), (None,), (-0.0000001,)], "r double")
    got = [r[0] for r in df.select(basis_point_label("r")).collect()]
    assert got == ["05.50%%", "-05.50%%", "123.00%%", None, "00.00%%"]


def test_change_and_rate_null_base(spark):
    df = spark.createDataFrame([(D("5"), None)], "v decimal(20,4), p decimal(20,4)")
    row = df.select(change("v", "p"), change_rate("v", "p")).first()
    assert row[0] is None and row[1] is None


def test_yearly_lag_sees_history_before_cutoff(spark):
    rows = [(1, dt.date(2020, 1, 1) + dt.timedelta(days=i), D(100 + i), "P1", "n") for i in range(251)]
    df = spark.createDataFrame(rows, "product_num long, trade_date date, net_value decimal(20,4), product_id string, product_name string")
    out = net_value_changes_since(df, dt.date(2020, 1, 1) + dt.timedelta(days=249)).collect()
    assert len(out) == 1
    assert out[0]["previous_net_value_y"] == D(100)


def test_calendar_window_and_nearest(spark):
    days = spark.createDataFrame(
        [(d,) for d in [dt.date(2022, 1, 7), dt.date(2022, 1, 10), dt.date(2022, 1, 11), dt.date(2022, 1, 12)]],
        "trade_date date",
    )
    as_of = dt.date(2022, 1, 11)
    assert [r[0] for r in cal.trading_days_since(days, as_of, 3).collect()] == [dt.date(2022, 1, 10), dt.date(2022, 1, 11)]
    assert cal.nearest_trading_day(days, as_of, 3).first()[0] == dt.date(2022, 1, 10)
    with pytest.raises(ValueError):
        cal.trading_days_since(days, as_of, 0)


def test_key_reports(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    pk = {(r["k"], r["reason"]) for r in primary_key_violations(df, ["k"]).collect()}
    assert pk == {(1, "duplicate"), (None, "null")}
    assert [r["k"] for r in unique_violations(df, ["k"]).collect()] == [1]
    child = spark.createDataFrame([(1,), (9,), (None,), (9,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert [(r["k"], r["n"]) for r in foreign_key_violations(child, parent, ["k"]).collect()] == [(9, 2)]


def test_ordered_page_covers_each_row_once(spark):
    df = spark.createDataFrame([(i,) for i in range(49)], "v int")
    seen = []
    sizes = []
    for offset in range(0, 50, 10):
        page = ordered_page(df, ["v"], offset, 10).orderBy("pos").collect()
        sizes.append(len(page))
        seen += [r["v"] for r in page]
        assert [r["pos"] for r in page] == list(range(offset + 1, offset + 1 + len(page)))
    assert sizes == [10, 10, 10, 10, 9]
    assert sorted(seen) == list(range(49))


def test_parent_delete_variants(spark):
    from tidemark.operators.integrity import cascade_delete, restrict_parent_delete, set_null_on_parent_delete

    parent = spark.createDataFrame([(1, 4), (2, 1)], "k int, status int")
    child = spark.createDataFrame([(1, "x"), (2, "y"), (9, "z"), (1, "x")], "k int, v string")
    doomed = F.col("status") == 4
    kept_parents, kept_children = cascade_delete(parent, child, doomed, ["k"])
    assert _sorted(kept_parents) == [(2, 1)]
    assert _sorted(kept_children) == [(2, "y"), (9, "z")]
    nulled = sorted(set_null_on_parent_delete(parent, child, doomed, ["k"]).collect(), key=lambda r: r["v"])
    assert [(r["k"], r["v"]) for r in nulled] == [(None, "x"), (None, "x"), (2, "y"), (9, "z")]
    with pytest.raises(RuntimeError):
        restrict_parent_delete(parent, child, doomed, ["k"])


def test_conform_schema_renames_retypes_drops_and_adds(spark):
    from tidemark.operators.integrity import conform_schema

    df = spark.createDataFrame([(1, "a", 20220105, "m")], "n long, full string, d long, memo string")
    out = conform_schema(df, rename={"full": "full_name"}, retype={"d": packed_day_to_date("d")}, drop=["memo"],
                         add={"flag": F.lit(True)})
    assert out.columns == ["n", "full_name", "d", "flag"]
    assert tuple(out.first()) == (1, "a", dt.date(2022, 1, 5), True)


def test_changes_after_a_mark_equal_the_full_computation(spark):
    from tidemark.operators.horizons import net_value_changes_after

    rows = [
        (p, dt.date(2020, 1, 1) + dt.timedelta(days=i), None if (i + p) % 17 == 0 else D((i * 31 + p) % 89 + 1),
         f"P{p}", "n")
        for p in range(3) for i in range(400 + 50 * p)
    ]
    df = spark.createDataFrame(
        rows, "product_num long, trade_date date, net_value decimal(20,4), product_id string, product_name string"
    )
    mark = dt.date(2020, 1, 1) + dt.timedelta(days=320)
    got = sorted(tuple(r) for r in net_value_changes_after(df, mark).collect())
    expected = sorted(tuple(r) for r in net_value_changes_since(df, mark).collect())
    assert got == expected and len(got) > 0


def test_latest_per_key_keeps_keys_without_order_values(spark):
    df = spark.createDataFrame([("a", None, "x"), ("b", None, "y"), ("b", 2, "z")], "k string, t int, v string")
    assert _sorted(latest_per_key(df, ["k"], ["t"])) == [("a", None, "x"), ("b", 2, "z")]
