"""Physical plans: shared windows, pushed-down marks, partial top-k, no Python UDFs."""

import re

import pytest
from pyspark.sql import functions as F

from tidemark.functions._util import typed_lit
from tidemark.plans import datasets as ds
from tidemark.plans import market, portfolio
from tidemark.sources.raw import read_source


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_all_horizons_share_one_window(spark, sf001, capsys):
    plan = _plan(portfolio.net_value_change_rows(spark, sf001), capsys)
    assert len(re.findall(r"^\(\d+\) Window\b", plan, re.M)) == 1


def test_watermark_filter_reaches_the_scan(spark, sf001, capsys):
    prices = read_source(spark, sf001, "eod_prices")
    mark = typed_lit("2023-06-30 00:00:00", prices.schema["update_date"].dataType)
    plan = _plan(prices.filter(F.col("update_date") > mark), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(update_date", plan)
    positions = read_source(spark, sf001, "fund_positions")
    plan = _plan(positions.filter(F.col("trade_date") > F.lit(20230630153000)), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(trade_date,20230630153000\)", plan)


def test_scan_reads_only_needed_columns(spark, sf001, capsys):
    plan = _plan(market.count_non_null(spark, sf001), capsys)
    assert re.search(r"ReadSchema: struct<close_price:decimal\(20,4\)>", plan)


def test_top_holdings_reads_positions_once(spark, sf001, capsys):
    plan = _plan(portfolio.top_holdings(spark, sf001), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


@pytest.mark.parametrize(
    "job",
    [portfolio.net_value_change_rows, portfolio.risk_volatility, portfolio.industry_exposure,
     portfolio.positions_market_value, market.stock_daily_returns, market.price_gaps_vs_calendar],
)
def test_no_python_udf_in_plans(spark, sf001, capsys, job):
    plan = _plan(job(spark, sf001), capsys)
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)


def test_holdings_reports_read_only_their_columns(spark, sf001, capsys):
    plan = _plan(portfolio.top_holdings(spark, sf001), capsys)
    assert "stock_value" in plan and not re.search("today_pnl|float_pnl|product_name|cost_price", plan)


def test_copies_of_positions_meet_by_key_before_they_are_compared(spark, sf001, capsys):
    plan = _plan(ds.POSITIONS.rows({"fund_positions": read_source(spark, sf001, "fund_positions")}), capsys)
    assert re.findall(r"hashpartitioning\((\w+)#\d+, \d+\)", plan) == ["object_id"]


def test_copies_are_found_by_key_and_whole_row(spark, capsys):
    """Only the key and one value for all other columns are compared; different rows with one key both stay."""
    rows = [(1, "a", 5), (1, "a", 5), (1, "b", None), (None, "a", 5), (2, None, None), (2, None, None)]
    dataset = ds.Dataset(name="t", sources=("s",), convert=lambda s: s["s"], key=("k",), drop_null_keys=True)
    once = dataset.rows({"s": spark.createDataFrame(rows, "k int, x string, y int")})
    assert once.columns == ["k", "x", "y"]
    assert sorted(once.collect(), key=str) == [(1, "a", 5), (1, "b", None), (2, None, None)]
    compared = re.findall(r"^Keys \[(\d+)\]", _plan(once, capsys), re.M)
    assert compared and set(compared) == {"2"}
