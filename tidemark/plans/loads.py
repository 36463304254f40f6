"""First loads of the warehouse datasets, each writing a keyed, laid-out table.

``load_dataset`` is the job: it reads a dataset's sources, converts them,
removes and counts rows with an incomplete key, checks the key on the staged
rows and publishes the table, failing with nothing written if the target
already exists or the key is repeated. The functions named after a dataset
run that job into a fresh table under the session's shared work folder and
return the table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import datasets as ds
from tidemark.plans import derived, fundamentals, vendor
from tidemark.plans.sync import sync_chunked_insert, sync_chunked_upsert, sync_init
from tidemark.sources.fs import scratch_path
from tidemark.sources.raw import read_source
from tidemark.sources.tables import Table


def dataset_sources(spark: SparkSession, dataset: ds.Dataset, base_dir: str) -> dict[str, DataFrame]:
    return {n: read_source(spark, base_dir, n) for n in dataset.sources}


def load_dataset(
    spark: SparkSession, dataset: ds.Dataset, base_dir: str, target_path: str | None = None
) -> Table:
    """Run the first load of ``dataset`` from ``base_dir`` into ``target_path``."""
    target = dataset.table(target_path or scratch_path(spark, dataset.name))
    sync_init(spark, dataset, dataset_sources(spark, dataset, base_dir), target)
    return target


def _loaded(spark: SparkSession, dataset: ds.Dataset, base_dir: str, columns=("*",)) -> DataFrame:
    return load_dataset(spark, dataset, base_dir).read(spark).select(*columns)


# Rows per piece when a large fund table is loaded piece by piece.
FUND_PIECE_ROWS = 1_000_000


def _loaded_in_pieces(spark: SparkSession, dataset: ds.Dataset, base_dir: str, columns) -> DataFrame:
    target = dataset.table(scratch_path(spark, dataset.name))
    sync_chunked_insert(spark, dataset, dataset_sources(spark, dataset, base_dir), target, FUND_PIECE_ROWS)
    return target.read(spark).select(*columns)


def ds_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fund master as a table keyed by fund number."""
    return _loaded(spark, ds.PRODUCTS, base_dir, ds.PRODUCT_COLUMNS)


def ds_product_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fund valuations with parsed dates and a fund-and-day key."""
    return _loaded(spark, ds.VALUATIONS, base_dir, ds.VALUATION_COLUMNS)


def ds_product_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fund holdings with parsed instants, cleaned flags and a seven-part key, loaded in bounded pieces."""
    return _loaded_in_pieces(spark, ds.POSITIONS, base_dir, ds.POSITION_COLUMNS)


def ds_product_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fund ledger balances with the fund's name, NAV and assets and a composite key, loaded in bounded pieces."""
    return _loaded_in_pieces(spark, ds.LEDGER, base_dir, ds.LEDGER_COLUMNS)


def ds_stock_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily stock prices, one row per record at its latest revision."""
    return _loaded(spark, ds.PRICES, base_dir, ds.PRICE_COLUMNS)


def ds_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income statements, one row per statement record at its latest revision."""
    return _loaded(spark, ds.INCOME, base_dir, ds.INCOME_COLUMNS)


def ds_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trading calendar of all exchanges with parsed dates."""
    return _loaded(spark, ds.CALENDAR, base_dir, ds.CALENDAR_COLUMNS)


def ds_security_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Securities with their industry assignments, industry names and levels."""
    return _loaded(spark, ds.SECURITY_INDUSTRY, base_dir, ds.SECURITY_INDUSTRY_COLUMNS)


def ds_security_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Securities with the sector industry found through sector-index membership."""
    return _loaded(spark, ds.SECURITY_SECTOR, base_dir, ds.SECURITY_SECTOR_COLUMNS)


def ds_index_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constituents of all indexes with each index's description."""
    return _loaded(spark, ds.INDEX_MEMBERS, base_dir, ds.INDEX_MEMBER_COLUMNS)


def ds_sector_index_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constituents of sector indexes with each index's description."""
    return _loaded(spark, ds.SECTOR_INDEX_MEMBERS, base_dir, ds.INDEX_MEMBER_COLUMNS)


def ds_industry_index_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constituents of industry indexes with each index's description."""
    return _loaded(spark, ds.INDUSTRY_INDEX_MEMBERS, base_dir, ds.INDEX_MEMBER_COLUMNS)


def suspensions_from_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trading halts derived from runs of halted days in the daily prices."""
    return _loaded(spark, derived.SUSPENSIONS, base_dir, derived.SUSPENSION_COLUMNS)


def dividends_from_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dividend and adjustment events derived from changes of the adjustment factor."""
    return _loaded(spark, derived.DIVIDENDS, base_dir, derived.DIVIDEND_COLUMNS)


def ds_stock_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily period returns, return variances and market-model alpha and beta of every stock."""
    return _loaded(spark, derived.STOCK_YIELD, base_dir, derived.STOCK_YIELD_COLUMNS)


def ds_stock_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily stock market value, multiples, turnover and 52-week range."""
    return _loaded(spark, fundamentals.STOCK_INDICATORS, base_dir, fundamentals.STOCK_INDICATOR_COLUMNS)


def ds_index_financials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index-level income statement figures per reporting period."""
    return _loaded(spark, fundamentals.INDEX_FINANCIALS, base_dir, fundamentals.INDEX_FINANCIAL_COLUMNS)


def ds_index_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily index market value and multiples from its members."""
    return _loaded(spark, fundamentals.INDEX_VALUATION, base_dir, fundamentals.INDEX_VALUATION_COLUMNS)


def index_prices_from_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily open, high, low and close of every index, with the index's security id."""
    return _loaded(spark, derived.INDEX_PRICES, base_dir, derived.INDEX_PRICE_COLUMNS)


def sector_index_prices_from_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily open, high, low and close of the sector indexes."""
    return _loaded(spark, derived.SECTOR_INDEX_PRICES, base_dir, derived.FAMILY_INDEX_PRICE_COLUMNS)


def industry_index_prices_from_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily open, high, low and close of the industry indexes."""
    return _loaded(spark, derived.INDUSTRY_INDEX_PRICES, base_dir, derived.FAMILY_INDEX_PRICE_COLUMNS)


def ds_balance_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance sheets, one row per record at its latest revision."""
    return _loaded(spark, vendor.BALANCE_SHEET, base_dir)


def ds_cash_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cash-flow statements, one row per record at its latest revision."""
    return _loaded(spark, vendor.CASH_FLOW, base_dir)


def ds_stock_level2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active, large and entrusted buy and sell measures of every stock."""
    return _loaded(spark, vendor.STOCK_LEVEL2, base_dir)


def ds_stock_money_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily money flow by order size of every stock."""
    return _loaded(spark, vendor.STOCK_MONEY_FLOW, base_dir)


def ds_stock_dividends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dividends, bonus shares, rights issues, offerings and splits; dates stay text."""
    return _loaded(spark, vendor.STOCK_DIVIDENDS, base_dir)


def ds_stock_suspensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trading halts and resumptions; dates stay text."""
    return _loaded(spark, vendor.STOCK_SUSPENSIONS, base_dir)


def ds_index_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily prices of the broad indexes, with each index's security id."""
    return _loaded(spark, vendor.INDEX_PRICES, base_dir)


def ds_sector_index_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily prices of the sector indexes."""
    return _loaded(spark, vendor.SECTOR_INDEX_PRICES, base_dir)


def ds_industry_index_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily prices of the industry indexes."""
    return _loaded(spark, vendor.INDUSTRY_INDEX_PRICES, base_dir)


def clustered_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock prices written in folders by trade year, sorted by symbol and date, read back.

    The stored year column is returned with the rows.
    """
    table = load_dataset(spark, ds.PRICES, base_dir)
    return table.read_stored(spark).select(*ds.PRICE_COLUMNS, table.layout.partition_col)


# Most rows one merge piece carries in a chunked price load.
CHUNK_ROWS = 100_000


def chunked_upsert_latest_wins(spark: SparkSession, base_dir: str, piece_rows: int = CHUNK_ROWS) -> DataFrame:
    """Upsert the price source in bounded pieces by modification time into a new table."""
    target = ds.PRICES.table(scratch_path(spark, "stock_prices_chunked"))
    sync_chunked_upsert(
        spark, ds.PRICES, dataset_sources(spark, ds.PRICES, base_dir), target, "update_date", piece_rows
    )
    return target.read(spark).select(*ds.PRICE_COLUMNS)
