"""Properties of merges and windows on generated rows."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.horizons import net_value_changes
from tidemark.operators.merge import latest_per_key, merge_rows

keyed_rows = st.dictionaries(st.integers(0, 20), st.one_of(st.none(), st.integers(-50, 50)), max_size=12)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    return spark.createDataFrame([(k, v) for k, v in rows.items()], "key int, value int")


def _as_dict(df):
    out = {}
    for r in df.collect():
        assert r["key"] not in out
        out[r["key"]] = r["value"]
    return out


@SETTINGS
@given(target=keyed_rows, source=keyed_rows)
def test_update_merge_is_source_over_target_and_idempotent(spark, target, source):
    merged = merge_rows(_frame(spark, target), _frame(spark, source), ["key"], "update")
    assert _as_dict(merged) == {**target, **source}
    again = merge_rows(merged, _frame(spark, source), ["key"], "update")
    assert _as_dict(again) == {**target, **source}


@SETTINGS
@given(target=keyed_rows, source=keyed_rows)
def test_ignore_and_conditional_merges(spark, target, source):
    t, s = _frame(spark, target), _frame(spark, source)
    assert _as_dict(merge_rows(t, s, ["key"], "ignore")) == {**source, **target}
    cond = merge_rows(t, s, ["key"], "conditional", condition=lambda old, new: new["value"] > old["value"])
    expected = dict(target)
    for k, v in source.items():
        if k not in target or (v is not None and target[k] is not None and v > target[k]):
            expected[k] = v
    assert _as_dict(cond) == expected


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 30), st.integers(0, 9)), max_size=30))
def test_latest_per_key_takes_the_greatest_order(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df.dropDuplicates(["k", "t"]), ["k"], ["t"]).collect()}
    best = {}
    for k, t, v in rows:
        if k not in best or t > best[k][0]:
            best[k] = (t, v)
    assert {k: t for k, (t, _) in got.items()} == {k: t for k, (t, _) in best.items()}


def test_horizon_changes_do_not_depend_on_partitioning(spark):
    rows = [
        (p, dt.date(2020, 1, 1) + dt.timedelta(days=i), decimal.Decimal((i * 37 + p * 11) % 97 + 1), f"P{p}", "n")
        for p in range(3) for i in range(300)
    ]
    df = spark.createDataFrame(
        rows, "product_num long, trade_date date, net_value decimal(20,4), product_id string, product_name string"
    )
    one = sorted(tuple(r) for r in net_value_changes(df.repartition(1)).collect())
    many = sorted(tuple(r) for r in net_value_changes(df.repartition(7)).collect())
    assert one == many


@SETTINGS
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-100, 100)), min_size=1, max_size=40),
    k=st.integers(1, 9),
)
def test_sliding_extremes_match_brute_force(spark, values, k):
    from tidemark.operators.rolling import with_sliding_extremes

    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], "g string, i int, v int")
    got = {r["i"]: (r["hi"], r["lo"]) for r in with_sliding_extremes(df, ["g"], "i", "v", k, ("hi", "lo")).collect()}
    for i in range(len(values)):
        window = [v for v in values[max(0, i - k + 1):i + 1] if v is not None]
        assert got[i] == ((max(window), min(window)) if window else (None, None))
