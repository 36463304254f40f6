"""Reports that hold feeds against each other: prices with events, and the three company statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_day_text
from tidemark.operators.merge import latest_per_key
from tidemark.plans.datasets import INCOME, PRICES, Dataset
from tidemark.plans.vendor import BALANCE_SHEET, CASH_FLOW, STOCK_DIVIDENDS, STOCK_SUSPENSIONS
from tidemark.sources.raw import read_source


def _rows(spark: SparkSession, folder: str, dataset: Dataset, *columns: str) -> DataFrame:
    return dataset.rows({n: read_source(spark, folder, n) for n in dataset.sources}, columns=columns)


# --- prices and corporate events ------------------------------------------------------

#: Suspensions that last whole days.
WHOLE_DAYS = 1


def event_contradictions(prices: DataFrame, dividends: DataFrame, suspensions: DataFrame) -> DataFrame:
    """(symbol, trade_date, kind) for every price day that contradicts the event records.

    A change of the adjustment factor should have a dividend record on that
    day, and a halted day a suspension that covers it; the reverse holds too.
    A symbol's first day has no earlier factor, so it is never called
    unadjusted. Only suspensions of whole days count.
    """
    key = ["symbol", "trade_date"]
    days = latest_per_key(prices.where("trade_date is not null").select(*key, "adj_factor", "trade_status", "update_date", "object_id"), key, ["update_date", "object_id"])
    before = F.lag("adj_factor").over(Window.partitionBy("symbol").orderBy("trade_date"))
    days = days.select(*key, before.isNull().alias("first"), F.coalesce(F.col("adj_factor") != before, F.lit(False)).alias("adjusted"), F.coalesce(F.col("trade_status") == "halted", F.lit(False)).alias("halted"))

    events = dividends.select("symbol", parse_day_text("ex_date").alias("trade_date")).where("trade_date is not null").distinct()
    halts = suspensions.where(F.col("suspend_type") == WHOLE_DAYS).select(
        "symbol", parse_day_text("suspend_date").alias("start"), parse_day_text("resume_date").alias("end"), F.col("resume_date").isNull().alias("open")
    )
    covered = days.select(*key).join(halts, "symbol").where("start <= trade_date and (open or end > trade_date)").select(*key).distinct()

    joined = days.join(events.withColumn("event", F.lit(True)), key, "left").join(covered.withColumn("suspended", F.lit(True)), key, "left")
    event, suspended = F.col("event").isNotNull(), F.col("suspended").isNotNull()
    kinds: dict[str, Column] = {
        "adjustment without event": F.col("adjusted") & ~event,
        "event without adjustment": event & ~F.col("adjusted") & ~F.col("first"),
        "halt without record": F.col("halted") & ~suspended,
        "record without halt": suspended & ~F.col("halted"),
    }
    found = F.array_compact(F.array(*(F.when(holds, kind) for kind, holds in kinds.items())))
    return joined.select(*key, F.explode(found).alias("kind"))


def market_events_check(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which stock prices and the vendor's dividend and suspension records contradict each other."""
    return event_contradictions(
        _rows(spark, folder, PRICES, "symbol", "trade_date", "adj_factor", "trade_status"),
        _rows(spark, folder, STOCK_DIVIDENDS, "symbol", "ex_date"),
        _rows(spark, folder, STOCK_SUSPENSIONS, "symbol", "suspend_date", "suspend_type", "resume_date"),
    )


# --- company statements -----------------------------------------------------------------

STATEMENT_KEY = ["symbol", "report_period", "statement_type"]
STATEMENT_ITEMS = {
    "income": ["net_profit"],
    "balance": ["total_assets", "total_liabilities", "total_equity"],
    "cash_flow": ["cash_opening", "cash_closing", "net_change_in_cash", "net_profit"],
}


def unreconciled_statements(income: DataFrame, balance: DataFrame, cash_flow: DataFrame) -> DataFrame:
    """Companies' statements of a period that are missing or do not agree, with the gaps between them.

    The three feeds are stacked and grouped once, each giving its latest record
    of a period. A gap is NULL if one of its terms is.
    """
    feeds = {"income": income, "balance": balance, "cash_flow": cash_flow}
    stacked = None
    for name, rows in feeds.items():
        side = rows.select(*STATEMENT_KEY, F.struct("update_date", "object_id").alias(f"{name}_order"), F.struct(*STATEMENT_ITEMS[name]).alias(name))
        stacked = side if stacked is None else stacked.unionByName(side, allowMissingColumns=True)
    latest = stacked.groupBy(*STATEMENT_KEY).agg(*(F.max_by(n, f"{n}_order").alias(n) for n in feeds))
    gap = lambda value, name: value.cast("decimal(24,4)").alias(name)
    out = latest.select(
        *STATEMENT_KEY, *(F.col(n).isNotNull().alias(f"has_{n}") for n in feeds),
        gap(F.col("balance.total_assets") - F.col("balance.total_liabilities") - F.col("balance.total_equity"), "balance_gap"),
        gap(F.col("cash_flow.cash_closing") - F.col("cash_flow.cash_opening") - F.col("cash_flow.net_change_in_cash"), "cash_gap"),
        gap(F.col("cash_flow.net_profit") - F.col("income.net_profit"), "profit_gap"),
    )
    apart = [F.coalesce(F.col(c) != 0, F.lit(False)) for c in ("balance_gap", "cash_gap", "profit_gap")]
    return out.where(~(F.col("has_income") & F.col("has_balance") & F.col("has_cash_flow")) | apart[0] | apart[1] | apart[2])


def statements_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting periods for which a company's income statement, balance sheet and cash flow are incomplete or disagree."""
    feeds = {"income": INCOME, "balance": BALANCE_SHEET, "cash_flow": CASH_FLOW}
    return unreconciled_statements(*(_rows(spark, folder, d, *STATEMENT_KEY, *STATEMENT_ITEMS[n]) for n, d in feeds.items()))
