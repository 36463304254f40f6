"""Rolling figures against direct calculations."""

import datetime as dt
import math
import statistics

import pytest

from pyspark.sql import functions as F

from tidemark.operators.risk import rolling_volatility
from tidemark.operators.rolling import SeriesSums, sum_term


@pytest.mark.parametrize("k", [2, 5, 20])
def test_one_extreme_rate_leaves_no_trace_in_later_windows(spark, k):
    rates = [None, 5e9, *(((i * 7) % 11 - 5) / 1000 for i in range(60))]
    rates[30] = None
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(len(rates))]
    changes = spark.createDataFrame([(1, d, r) for d, r in zip(days, rates)], "product_num long, trade_date date, chg_rate_d double")
    got = {r["trade_date"]: r for r in rolling_volatility(changes, (k,), k).collect()}
    for i, day in enumerate(days):
        window = [r for r in rates[max(0, i - k + 1) : i + 1] if r is not None]
        row = got[day]
        if i < k - 1 or len(window) < 2:
            assert row[f"vol_{k}"] is None and row[f"downside_vol_{k}"] is None
        else:
            assert math.isclose(row[f"vol_{k}"], statistics.stdev(window) * math.sqrt(250), rel_tol=1e-9)
            down = math.sqrt(sum(min(r, 0) ** 2 for r in window) / len(window)) * math.sqrt(250)
            assert math.isclose(row[f"downside_vol_{k}"], down, rel_tol=1e-9, abs_tol=1e-12)


def test_series_sums_sort_the_rows_of_a_series_once(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(7)]
    rows = spark.createDataFrame([(s, d, float(i)) for s in (1, None) for i, d in enumerate(days)], "series long, day date, x double")
    sums = SeriesSums(["series"], ["day"], (2, 3, 5))
    out = sums.add(rows, {"x": sum_term(F.col("x"))})
    assert out._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    for r in out.select("*", *(sums.last("x", k).alias(f"sum_{k}") for k in (2, 3, 5))).collect():
        i = days.index(r["day"])
        assert [r[f"sum_{k}"] for k in (2, 3, 5)] == [sum(range(max(0, i - k + 1), i + 1)) for k in (2, 3, 5)]
