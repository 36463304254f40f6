"""Vendor feeds loaded as they come.

A vendor table can hold several feeds, told apart by a column, each with its
own measures. A feed becomes one dataset: its rows and columns pass through,
``yyyyMMdd`` day columns are parsed where the table is queried by date, and
the table is keyed by the vendor's record id and refreshed by modification
time. Measures are named by the first and last of a run of source columns, so
a measure that the vendor adds within the run needs no code change.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_day_text
from tidemark.plans.datasets import INCOME, Dataset
from tidemark.sources.tables import Layout, by_year, clustered

#: A column, or the first and last of a run of neighbouring columns.
Columns = tuple[str | tuple[str, str], ...]


def column_names(available: list[str], wanted: Columns) -> list[str]:
    """``wanted`` with every run spelled out from the ``available`` columns."""
    out: list[str] = []
    for item in wanted:
        if isinstance(item, str):
            out.append(item)
        else:
            first, last = map(available.index, item)
            out += available[first : last + 1]
    return out


def feed_dataset(name: str, source: str, feed: tuple[str, str], columns: Columns, layout: Layout, days: tuple[str, ...] = ()) -> Dataset:
    """The rows of ``source`` whose column ``feed[0]`` is ``feed[1]``, with the feed's ``columns``.

    ``days`` are parsed from ``yyyyMMdd`` text, bad values becoming NULL. Of several revisions of a record the latest stays.
    """

    def convert(sources: Mapping[str, DataFrame]) -> DataFrame:
        raw = sources[source]
        names = column_names(raw.columns, ("object_id", "symbol", *columns, "update_date"))
        return raw.where(F.col(feed[0]) == feed[1]).select(*(parse_day_text(c).alias(c) if c in days else F.col(c) for c in names))

    return Dataset(name=name, sources=(source,), convert=convert, key=("object_id",), layout=layout, watermark="update_date", latest_by=("update_date",))


def _daily(name: str, source: str, feed: tuple[str, str], *columns: str | tuple[str, str]) -> Dataset:
    return feed_dataset(name, source, feed, ("trade_date", *columns), by_year("trade_date", "symbol", "trade_date", name="trade_year"), days=("trade_date",))


def _statement(name: str, *items: str | tuple[str, str]) -> Dataset:
    heading = ("ann_date", "report_period", "statement_type", "currency", "company_kind")
    return feed_dataset(name, "company_statements", ("feed", name), (*heading, *items), INCOME.layout)


BALANCE_SHEET = _statement("balance_sheet", ("cash_and_deposits", "contingent_debts"))
CASH_FLOW = _statement("cash_flow", ("customer_receipts", "financing_in_rounding"))

STOCK_LEVEL2 = _daily("stock_level2", "stock_order_flow", ("feed", "level2"), ("initiative_buy_rate", "entrust_sell_amount"))
STOCK_MONEY_FLOW = _daily("stock_money_flow", "stock_order_flow", ("feed", "money_flow"), ("buy_value_exlarge_order", "total_volume_ask"))

STOCK_DIVIDENDS = feed_dataset(
    "stock_dividends", "stock_events", ("feed", "dividend"), (("ex_date", "consolidate_split_ratio"),), clustered("symbol", "ex_date")
)
STOCK_SUSPENSIONS = feed_dataset(
    "stock_suspensions", "stock_events", ("feed", "suspension"), (("suspend_date", "suspend_time"),), clustered("symbol", "suspend_date")
)

INDEX_PRICES = _daily("index_prices", "index_prices", ("family", "broad"), ("currency", "security_id"))
SECTOR_INDEX_PRICES = _daily("sector_index_prices", "index_prices", ("family", "sector"), ("currency", "amount"))
INDUSTRY_INDEX_PRICES = _daily("industry_index_prices", "index_prices", ("family", "industry"), ("currency", "amount"))
