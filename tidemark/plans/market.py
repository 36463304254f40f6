"""Market data analytics: prices, returns, calendar gaps and as-of classifications."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_day_text
from tidemark.operators import calendar as cal
from tidemark.operators.merge import latest_per_key
from tidemark.operators.relational import count_non_null as count_non_null_op
from tidemark.operators.relational import high_water_mark as high_water_mark_op
from tidemark.operators.relational import ordered_page as ordered_page_op
from tidemark.plans.datasets import CALENDAR, PRICES
from tidemark.plans.vendor import STOCK_MONEY_FLOW
from tidemark.sources.raw import read_source


def price_rows(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Stock prices at their latest revision per record, trade dates parsed; all columns or the key and those named."""
    return PRICES.rows({"eod_prices": read_source(spark, base_dir, "eod_prices")}, columns=columns)


def calendar_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trading calendar with parsed dates, copies once."""
    return CALENDAR.rows({"trade_calendar": read_source(spark, base_dir, "trade_calendar")})


# --- simple questions over prices ---------------------------------------------------


def prices_on_day(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2023, 3, 15)) -> DataFrame:
    """All stock price records of one trading day, at their latest revision."""
    return price_rows(spark, base_dir).filter(F.col("trade_date") == F.lit(day))


def high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest modification time stored in the price source."""
    return high_water_mark_op(read_source(spark, base_dir, "eod_prices"), "update_date", "mark")


def count_non_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of price rows with a close price, every copy and revision counted."""
    return count_non_null_op(read_source(spark, base_dir, "eod_prices"), "close_price", "n")


def ordered_page(spark: SparkSession, base_dir: str, offset: int = 1000, size: int = 500) -> DataFrame:
    """One page of the price source in ascending modification time and record id."""
    return ordered_page_op(read_source(spark, base_dir, "eod_prices"), ["update_date", "object_id"], offset, size)


def ordered_page_descending(spark: SparkSession, base_dir: str, offset: int = 1000, size: int = 500) -> DataFrame:
    """One page of the price source from the newest record backwards."""
    return ordered_page_op(read_source(spark, base_dir, "eod_prices"), ["update_date", "object_id"], offset, size, descending=True)


# --- returns, gaps and lateness -------------------------------------------------------


#: Price columns that returns are computed from.
RETURN_COLUMNS = ("symbol", "trade_date", "close_price", "adj_factor")


def stock_daily_returns_from(prices: DataFrame) -> DataFrame:
    """Adjusted close and row-to-row return of every stock.

    One row per ``(symbol, trade_date)``: the greatest modification time, then
    the greatest record id. The return is ``adj_close / previous - 1``, NULL for
    a symbol's first row or when either close is NULL or the previous is 0.
    """
    day = (
        prices.filter(F.col("trade_date").isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(
            F.max_by(F.struct("close_price", "adj_factor"), F.struct("update_date", "object_id")).alias("p")
        )
    )
    adj = (F.col("p.close_price").cast("double") * F.col("p.adj_factor")).alias("adj_close")
    x = day.select("symbol", "trade_date", adj)
    prev = F.lag("adj_close", 1).over(Window.partitionBy("symbol").orderBy("trade_date"))
    return x.select(
        "symbol", "trade_date", "adj_close",
        F.when(prev != 0, F.col("adj_close") / prev - F.lit(1.0)).alias("ret"),
    )


def stock_daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily adjusted close and return of every stock, row to row."""
    return stock_daily_returns_from(price_rows(spark, base_dir, *RETURN_COLUMNS))


def price_gaps_from(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trading days with no price row for a stock between its first and last priced days.

    A stock's exchange is the text after the last ``.`` of its symbol. Each
    stock's span is expanded into its calendar days (rows in proportion to
    the answer; no stock is paired with days outside its span), kept where
    its exchange trades (an equi-join on exchange and day against the
    fixed-size calendar), and the days that
    have a price row are removed with an anti join.
    """
    priced = prices.filter(F.col("trade_date").isNotNull()).select("symbol", "trade_date").distinct()
    spans = priced.groupBy("symbol").agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    span_days = spans.select(
        "symbol",
        F.substring_index("symbol", ".", -1).alias("exchange"),
        F.explode(F.sequence("lo", "hi")).alias("trade_date"),
    )
    days = calendar.filter(F.col("trade_date").isNotNull()).select("exchange", "trade_date").distinct()
    expected = span_days.join(days, ["exchange", "trade_date"], "left_semi")
    return expected.select("symbol", "trade_date").join(priced, ["symbol", "trade_date"], "left_anti")


def price_gaps_vs_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trading days with no price row for a stock within its priced span."""
    return price_gaps_from(price_rows(spark, base_dir, "symbol", "trade_date"), calendar_rows(spark, base_dir))


def late_rows_report_from(raw_prices: DataFrame, late_after_days: int = 5) -> DataFrame:
    """Per stock: price records written more than ``late_after_days`` after their trade date."""
    rows = raw_prices.distinct().select(
        "symbol",
        F.date_diff(F.to_date("update_date"), parse_day_text("trade_date")).alias("delay"),
    ).filter(F.col("delay").isNotNull())
    late = rows.filter(F.col("delay") > late_after_days)
    return late.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("delay").cast("int").alias("max_delay_days")
    )


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock, how many price records came more than five days late, and the longest delay."""
    return late_rows_report_from(read_source(spark, base_dir, "eod_prices"))


# --- calendar ------------------------------------------------------------------------


def trading_calendar(spark: SparkSession, base_dir: str, exchange: str = "SHN") -> DataFrame:
    """Trading days of one exchange, ascending."""
    return cal.trading_days(calendar_rows(spark, base_dir), exchange)


def trading_days_since(
    spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2023, 6, 15), n: int = 30, exchange: str = "SHN"
) -> DataFrame:
    """Trading days within the last ``n`` calendar days up to ``as_of``."""
    return cal.trading_days_since(cal.trading_days(calendar_rows(spark, base_dir), exchange), as_of, n)


def nearest_trading_day(
    spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2023, 6, 15), n: int = 30, exchange: str = "SHN"
) -> DataFrame:
    """The first trading day on or after ``as_of - n``, bounded by ``as_of``."""
    return cal.nearest_trading_day(cal.trading_days(calendar_rows(spark, base_dir), exchange), as_of, n)


# --- as-of classifications ---------------------------------------------------------


def index_constituents_from(members: DataFrame, descriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """Members of every index on ``as_of`` from membership validity intervals.

    A membership counts when its start parses and is on or before ``as_of`` and
    its end is NULL or parses to a later day; an unparsable end excludes it.
    """
    d = F.lit(as_of)
    start = parse_day_text("in_date")
    end = parse_day_text("out_date")
    valid = (start <= d) & (F.col("out_date").isNull() | (end > d))
    current = members.filter(valid).select("index_symbol", "symbol").distinct()
    names = descriptions.select("index_symbol", "index_name")
    return current.join(names, "index_symbol", "left").select(
        "index_symbol", "symbol", "index_name"
    )


def index_constituents_as_of(
    spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2022, 6, 30)
) -> DataFrame:
    """Members of every index on a given date, with the index name."""
    return index_constituents_from(
        read_source(spark, base_dir, "index_members"), read_source(spark, base_dir, "index_descriptions"), as_of
    )


def _assignment_intervals(assignments: DataFrame) -> DataFrame:
    """Distinct assignments with parsed entry and removal days; unparsable entries dropped."""
    return assignments.distinct().select(
        "symbol",
        "industry_code",
        "object_id",
        parse_day_text("entry_date").alias("entry"),
        F.col("remove_date").alias("remove_raw"),
        parse_day_text("remove_date").alias("remove"),
    ).filter(F.col("entry").isNotNull())


def _valid_on(day: F.Column) -> F.Column:
    return (F.col("entry") <= day) & (F.col("remove_raw").isNull() | (F.col("remove") > day))


def with_industry_on_day(rows: DataFrame, assignments: DataFrame) -> DataFrame:
    """``rows`` (unique, with ``symbol`` and ``trade_date``) plus the ``industry_code`` held that day.

    A symbol's industry on day ``x`` is its assignment with a parsed entry date
    on or before ``x`` and no removal date or a parsed one after ``x``; among
    several, the greatest entry date, then the greatest record id; NULL if
    none. The match is a left join on the symbol with the interval in the join
    condition; the pick is grouped by the row's own columns, which the input's
    partitioning already clusters, so it needs no further shuffle.
    """
    a = _assignment_intervals(assignments).alias("a")
    r = rows.alias("r")
    cond = (F.col("r.symbol") == F.col("a.symbol")) & _valid_on(F.col("r.trade_date"))
    j = r.join(a, cond, "left")
    return j.groupBy(*[F.col(f"r.{c}") for c in rows.columns]).agg(
        F.max_by("a.industry_code", F.struct("a.entry", "a.object_id")).alias("industry_code")
    )


def industry_as_of_from(assignments: DataFrame, codes: DataFrame, as_of: dt.date) -> DataFrame:
    """Each security's industry and top-level sector on ``as_of``."""
    held = (
        _assignment_intervals(assignments)
        .filter(_valid_on(F.lit(as_of)))
        .groupBy("symbol")
        .agg(F.max_by("industry_code", F.struct("entry", "object_id")).alias("industry_code"))
        .withColumn("level1_code", F.substring("industry_code", 1, 2))
    )
    names = codes.select("industry_code", "industry_name")
    level1 = names.select(F.col("industry_code").alias("level1_code"), F.col("industry_name").alias("level1_name"))
    return (
        held.join(names, "industry_code", "left")
        .join(level1, "level1_code", "left")
        .select("symbol", "industry_code", "industry_name", "level1_code", "level1_name")
    )


def industry_as_of(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2022, 6, 30)) -> DataFrame:
    """Each security's industry and top-level sector on a given date."""
    return industry_as_of_from(
        read_source(spark, base_dir, "industry_assignments"), read_source(spark, base_dir, "industry_codes"), as_of
    )


# --- industries and indexes -----------------------------------------------------------

ORDER_SIZES = ("exlarge", "large", "med", "small")


def industry_money_flow_from(flows: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per day and top-level industry: its stocks and the money bought minus sold, by order size.

    Stocks without an industry that day form a group of their own. A stock
    with only one side of an order size given adds nothing to that size.
    """
    key = ["symbol", "trade_date"]
    net = [(F.col(f"buy_value_{s}_order") - F.col(f"sell_value_{s}_order")).alias(f"net_{s}") for s in ORDER_SIZES]
    days = flows.where("trade_date is not null").select(*key, "update_date", "object_id", *net)
    days = latest_per_key(days, key, ["update_date", "object_id"]).drop("update_date", "object_id")
    return (
        with_industry_on_day(days, assignments)
        .groupBy("trade_date", F.substring("industry_code", 1, 2).alias("level1_code"))
        .agg(F.count("*").alias("stocks"), *(F.sum(f"net_{s}").cast("decimal(38,4)").alias(f"net_{s}") for s in ORDER_SIZES))
    )


def industry_money_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily net money flow into each top-level industry by order size."""
    sides = [f"{side}_value_{s}_order" for side in ("buy", "sell") for s in ORDER_SIZES]
    flows = STOCK_MONEY_FLOW.rows({"stock_order_flow": read_source(spark, base_dir, "stock_order_flow")}, columns=("symbol", "trade_date", *sides))
    return industry_money_flow_from(flows, read_source(spark, base_dir, "industry_assignments"))


def membership_spans(members: DataFrame) -> DataFrame:
    """Disjoint spans (index_symbol, symbol, start, end) in which a symbol belongs to an index; ``end`` is exclusive.

    Overlapping records of one membership are joined, so a day meets at most one span.
    """
    spans = members.select(
        "index_symbol", "symbol", parse_day_text("in_date").alias("start"),
        F.when(F.col("out_date").isNull(), F.lit(dt.date.max)).otherwise(parse_day_text("out_date")).alias("end"),
    ).where("start < end")
    own = Window.partitionBy("index_symbol", "symbol")
    earlier = own.orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    fresh = spans.withColumn("fresh", F.when(F.col("start") <= reached, 0).otherwise(1))
    numbered = fresh.withColumn("span", F.sum("fresh").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("index_symbol", "symbol", "span").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("span")


def index_levels_from(returns: DataFrame, members: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Equal-weighted level of every described index, chained from its base point through its members' mean returns."""
    spans = membership_spans(members)
    held = returns.where("ret is not null").join(spans, "symbol").where("start <= trade_date and trade_date < end")
    days = held.groupBy("index_symbol", "trade_date").agg(F.count("*").alias("members"), F.avg("ret").alias("day_return"))
    base = latest_per_key(descriptions.select("index_symbol", "object_id", "base_point"), ["index_symbol"], ["object_id"])
    so_far = Window.partitionBy("index_symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    level = F.col("base_point").cast("double") * F.product(1 + F.col("day_return")).over(so_far)
    return days.join(base, "index_symbol").select("index_symbol", "trade_date", "members", "day_return", level.alias("level"))


def index_levels_from_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """An equal-weighted daily level for every described index from the returns of its members."""
    return index_levels_from(
        stock_daily_returns(spark, base_dir), read_source(spark, base_dir, "index_members"), read_source(spark, base_dir, "index_descriptions")
    )
