"""The nightly run: every stored table brought up to date by its own rule, with a report of what changed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import date_to_packed, timestamp_to_packed
from tidemark.operators.horizons import net_value_changes_after
from tidemark.operators.merge import KeyViolation
from tidemark.plans import datasets as ds
from tidemark.plans import vendor
from tidemark.plans.loads import dataset_sources
from tidemark.plans.portfolio import NET_VALUE_CHANGE_KEY
from tidemark.plans.sync import derive_incremental, gate_opens, marks, sync_replace, sync_replace_if_newer, sync_upsert_incremental
from tidemark.sources.tables import Table

log = logging.getLogger(__name__)

_by_day = partial(sync_upsert_incremental, source_col="trade_date", encode=date_to_packed)
_by_instant = partial(sync_upsert_incremental, source_col="trade_date", encode=timestamp_to_packed)

#: Every table that a source feeds, with its dataset and refresh rule.
REFRESHES: dict[str, tuple[ds.Dataset, Callable]] = {
    "ds_calendar": (ds.CALENDAR, sync_replace_if_newer),
    "ds_security_industry": (ds.SECURITY_INDUSTRY, sync_replace_if_newer),
    "ds_security_sector": (ds.SECURITY_SECTOR, sync_replace_if_newer),
    "ds_index_members": (ds.INDEX_MEMBERS, sync_replace_if_newer),
    "ds_sector_index_members": (ds.SECTOR_INDEX_MEMBERS, sync_replace_if_newer),
    "ds_industry_index_members": (ds.INDUSTRY_INDEX_MEMBERS, sync_replace_if_newer),
    "ds_stock_prices": (ds.PRICES, sync_upsert_incremental),
    "ds_stock_level2": (vendor.STOCK_LEVEL2, sync_upsert_incremental),
    "ds_stock_money_flow": (vendor.STOCK_MONEY_FLOW, sync_upsert_incremental),
    "ds_stock_dividends": (vendor.STOCK_DIVIDENDS, sync_upsert_incremental),
    "ds_stock_suspensions": (vendor.STOCK_SUSPENSIONS, sync_upsert_incremental),
    "ds_index_prices": (vendor.INDEX_PRICES, sync_upsert_incremental),
    "ds_sector_index_prices": (vendor.SECTOR_INDEX_PRICES, sync_upsert_incremental),
    "ds_industry_index_prices": (vendor.INDUSTRY_INDEX_PRICES, sync_upsert_incremental),
    "ds_products": (ds.PRODUCTS, sync_replace),
    "ds_product_ledger": (ds.LEDGER, _by_instant),
    "ds_product_positions": (ds.POSITIONS, _by_instant),
    "ds_product_valuation": (ds.VALUATIONS, _by_day),
}


#: Company statements, which come out seldom and are refreshed by a run of their own.
STATEMENT_REFRESHES: dict[str, tuple[ds.Dataset, Callable]] = {
    "ds_income": (ds.INCOME, sync_upsert_incremental),
    "ds_balance_sheet": (vendor.BALANCE_SHEET, sync_upsert_incremental),
    "ds_cash_flow": (vendor.CASH_FLOW, sync_upsert_incremental),
}


def _fingerprints(spark: SparkSession, table: Table, key: list[str]) -> DataFrame:
    """(key, row) of every stored row, the row as a hash of its values and of which are NULL."""
    rows = table.read(spark)
    return rows.select(F.struct(*key).alias("key"), F.xxhash64(*rows.columns, *(F.col(c).isNull() for c in rows.columns)).alias("row"))


def _changed(spark: SparkSession, name: str, table: Table, key: list[str], refresh: Callable[[], object]) -> tuple:
    """Run ``refresh`` and count what it changed; a refused refresh leaves the table as it was."""
    table.exists(spark)  # finishes a change that an earlier run left half-way
    old = _fingerprints(spark, table, key).withColumnRenamed("row", "old").checkpoint()
    try:
        refresh()
    except KeyViolation as refused:
        log.error("%s keeps its rows: %s", name, refused)
    both = old.join(_fingerprints(spark, table, key).withColumnRenamed("row", "new"), "key", "full_outer")
    counts = both.agg(
        F.count("old"), F.count_if(F.col("old").isNull()), F.count_if(F.col("old") != F.col("new")), F.count_if(F.col("new").isNull()), F.count("new")
    )
    return (name, *counts.first())


def _is_due(spark: SparkSession, dataset: ds.Dataset, rule: Callable, source: DataFrame, table: Table) -> bool:
    """Whether the rule would change anything; an unchanged table is then neither read nor compared."""
    if rule is sync_replace:
        return True
    given = getattr(rule, "keywords", {})
    return gate_opens(*marks(spark, source, table, given.get("source_col") or dataset.raw_watermark, dataset.watermark, given.get("encode")))


def _refresh_each(spark: SparkSession, folder: str, targets: Mapping[str, Table], refreshes: Mapping[str, tuple[ds.Dataset, Callable]]) -> list[tuple]:
    report = []
    for name, (dataset, rule) in refreshes.items():
        sources, table = dataset_sources(spark, dataset, folder), targets[name]
        if _is_due(spark, dataset, rule, sources[dataset.sources[0]], table):
            report.append(_changed(spark, name, table, list(dataset.key), partial(rule, spark, dataset, sources, table)))
        else:
            rows = table.read(spark).count()
            report.append((name, rows, 0, 0, 0, rows))
    return report


REPORT = "target string, rows_before long, inserted long, updated long, deleted long, rows_after long"


def refresh_all(spark: SparkSession, folder: str, targets: Mapping[str, Table]) -> DataFrame:
    """Refresh every table of ``targets`` from the source tables in ``folder``, one report row each.

    ``targets`` names the tables of ``REFRESHES`` and ``net_value_change``,
    which follows the stored valuations and so comes last. A table whose
    refresh is refused, because a key is NULL or repeated, keeps its rows and
    does not stop the others. Running it again changes nothing.
    """
    report = _refresh_each(spark, folder, targets, REFRESHES)
    key = list(NET_VALUE_CHANGE_KEY)
    derive = partial(
        derive_incremental, spark, targets["ds_product_valuation"].read(spark), targets["net_value_change"],
        producer=net_value_changes_after, base_col="trade_date", target_col="trade_date", keys=key,
    )
    report.append(_changed(spark, "net_value_change", targets["net_value_change"], key, derive))
    return spark.createDataFrame(report, REPORT)


def refresh_statements(spark: SparkSession, folder: str, targets: Mapping[str, Table]) -> DataFrame:
    """Refresh the stored company statements of ``targets``, named as in ``STATEMENT_REFRESHES``; one report row each.

    Records modified after a table's newest one are upserted; records deleted at the source stay.
    """
    return spark.createDataFrame(_refresh_each(spark, folder, targets, STATEMENT_REFRESHES), REPORT).drop("deleted")
