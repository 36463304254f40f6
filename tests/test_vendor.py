"""Vendor feeds on made-up rows: two feeds in one table, each with its own measures."""

import datetime as dt
import decimal

import pytest

from tidemark.plans import loads
from tidemark.sources.tables import Table

D = decimal.Decimal
FEED = "object_id string, symbol string, kind string, trade_date string, a1 decimal(20,4), a2 double, b1 int, update_date timestamp_ntz"


@pytest.mark.parametrize(
    ("job", "source", "feed", "columns"),
    [
        ("ds_balance_sheet", "company_statements", "feed = 'balance_sheet'", 181),
        ("ds_cash_flow", "company_statements", "feed = 'cash_flow'", 116),
        ("ds_stock_level2", "stock_order_flow", "feed = 'level2'", 23),
        ("ds_stock_money_flow", "stock_order_flow", "feed = 'money_flow'", 99),
        ("ds_stock_dividends", "stock_events", "feed = 'dividend'", 14),
        ("ds_stock_suspensions", "stock_events", "feed = 'suspension'", 8),
        ("ds_index_prices", "index_prices", "family = 'broad'", 15),
        ("ds_sector_index_prices", "index_prices", "family = 'sector'", 14),
        ("ds_industry_index_prices", "index_prices", "family = 'industry'", 14),
    ],
)
def test_every_feed_loads_each_record_once(spark, data_root, job, source, feed, columns):
    raw = spark.read.parquet(f"{data_root}/sf0.01/{source}.parquet").where(feed)
    got = getattr(loads, job)(spark, f"{data_root}/sf0.01")
    assert len(got.columns) == columns
    assert got.count() == got.select("object_id").distinct().count() == raw.select("object_id").distinct().count()
    newest = raw.groupBy("object_id").agg({"update_date": "max"})
    assert got.select("object_id", "update_date").exceptAll(newest).isEmpty()
