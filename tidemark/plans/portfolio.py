"""Fund analytics over the warehouse's fund tables.

Each ``*_from`` function takes already-converted warehouse rows and returns
a DataFrame; the functions named after a job take a Spark session and the
folder holding the raw source tables, convert what they need and return the
job's result, so the same logic serves scheduled jobs and ad-hoc queries.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.money import product_rounded
from tidemark.operators.horizons import net_value_changes, net_value_changes_since
from tidemark.operators import risk as risk_ops
from tidemark.operators.risk import max_drawdown, rate_quartiles, rolling_volatility
from tidemark.plans.datasets import CALENDAR, LEDGER, POSITIONS, PRICES, VALUATIONS
from tidemark.plans.derived import market_returns
from tidemark.plans.market import with_industry_on_day
from tidemark.plans.vendor import INDEX_PRICES
from tidemark.operators.merge import latest_per_key, require_unique_keys
from tidemark.operators.rolling import RollingSums, count_term, sample_variance, sum_term
from tidemark.sources.fs import scratch_path
from tidemark.sources.raw import read_source
from tidemark.sources.tables import Layout, Table, create_table


def _sources(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_source(spark, base_dir, n) for n in names}


def valuation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Converted fund valuations: parsed dates, NULL keys removed, copies once."""
    return VALUATIONS.rows(_sources(spark, base_dir, "fund_valuations"))


def position_rows(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Fund positions by key with ``columns``: parsed instants, cleaned flags, NULL keys removed, copies once."""
    return POSITIONS.rows(_sources(spark, base_dir, "fund_positions"), columns=columns)


_SECURITY = ("stock_type", "stock_id", "exch_id", "trade_date")
_HOLDING = ("product_num", "trade_date", "stock_id", "exch_id", "product_account_type", "bs_flag", "hedge_flag", "stock_value")


# --- net value change and risk ---------------------------------------------------


def net_value_change_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily, monthly, quarterly and yearly net-value change of every fund, not stored."""
    return net_value_changes(valuation_rows(spark, base_dir))


# The net-value change table: one row per fund and day, in folders by year.
NET_VALUE_CHANGE_KEY = ("product_num", "trade_date")
NET_VALUE_CHANGE_LAYOUT = Layout(
    partition_col="trade_year",
    partition_expr=lambda: F.year("trade_date"),
    sort_by=("product_num", "trade_date"),
)


def net_value_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the net-value change table keyed by fund and day, and return it as stored."""
    table = Table(scratch_path(spark, "net_value_change"), NET_VALUE_CHANGE_LAYOUT)
    create_table(
        spark,
        net_value_change_rows(spark, base_dir),
        table,
        check=lambda df: require_unique_keys(df, list(NET_VALUE_CHANGE_KEY), what="net value change"),
    )
    return table.read(spark)


def net_value_change_since(spark: SparkSession, base_dir: str, cutoff: dt.date = dt.date(2023, 6, 30)) -> DataFrame:
    """Net-value changes of dates after ``cutoff``, offsets counted over the full history."""
    return net_value_changes_since(valuation_rows(spark, base_dir), cutoff)


def risk_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling 20- and 250-row annualised volatility and 250-row downside volatility."""
    return rolling_volatility(net_value_change_rows(spark, base_dir))


def risk_max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fund's largest peak-to-trough fall of net value, with dates and length."""
    return max_drawdown(net_value_change_rows(spark, base_dir))


def risk_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annualised return and volatility, Sharpe, Sortino and Calmar ratios per fund."""
    changes = net_value_change_rows(spark, base_dir)
    return risk_ops.risk_ratios(changes, max_drawdown(changes))


def net_value_rate_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of each fund's daily net-value change rate."""
    return rate_quartiles(net_value_change_rows(spark, base_dir))


# --- valuation reports -------------------------------------------------------------


def valuation_summary_from(valuations: DataFrame) -> DataFrame:
    """Seven headline figures per valuation row: the day's change and rate, assets and values.

    The change comes from the same window pass as the net-value change table;
    the valuation row's own columns are carried through it, so there is no join.
    """
    w = Window.partitionBy("product_num").orderBy("trade_date")
    prev = F.lag("net_value", 1).over(w)
    staged = valuations.select(
        "product_id", "product_name", "assets_total_value", "net_value", "unit_net_value",
        prev.alias("_prev"),
    )
    chg = F.col("net_value") - F.col("_prev")
    return staged.select(
        "product_id",
        "product_name",
        F.when(F.col("_prev") != 0, chg.cast("double") / F.col("_prev").cast("double")).alias("day_change_rate"),
        chg.alias("day_change"),
        "assets_total_value",
        "net_value",
        "unit_net_value",
    )


def valuation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven headline valuation figures per valuation row, without the date."""
    return valuation_summary_from(valuation_rows(spark, base_dir))


def product_time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fund id: number of valuation rows and first and last valuation dates."""
    v = valuation_rows(spark, base_dir)
    return (
        v.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
        )
        .orderBy("product_id")
    )


def active_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, id and name of funds whose status (1 or 2) marks them active."""
    p = read_source(spark, base_dir, "fund_products")
    return p.filter(F.col("product_status").isin(1, 2)).select("product_num", "product_id", "product_name").distinct()


# --- holdings ----------------------------------------------------------------------


def positions_market_value_from(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Equity holdings revalued at their security's close on the holding day.

    The price side is first reduced to one row per ``(symbol, day)`` (greatest
    modification time, then greatest record id), so the join is many-to-one
    and every holding stays exactly once. Both sides are large and grow with
    the data, so the join is left to a shuffle join; adaptive execution
    switches it to a broadcast only from measured runtime sizes.
    """
    eq = positions.filter(F.col("stock_type") == "E").select(
        "object_id",
        F.concat(F.col("stock_id"), F.lit("."), F.col("exch_id")).alias("symbol"),
        F.to_date("trade_date").alias("day"),
        "post_qty",
        "stock_value",
    )
    closes = (
        prices.filter(F.col("trade_date").isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(F.max_by("close_price", F.struct("update_date", "object_id")).alias("market_close"))
        .withColumnRenamed("trade_date", "day")
    )
    j = eq.join(closes, ["symbol", "day"], "left")
    mv = product_rounded("post_qty", "market_close")
    return j.select(
        "object_id",
        "symbol",
        "day",
        "post_qty",
        "stock_value",
        "market_close",
        mv.alias("market_value"),
        (mv - F.col("stock_value")).cast("decimal(38,4)").alias("value_gap"),
    )


def positions_market_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revalue each equity holding at the market close and show the gap to its stock value."""
    prices = PRICES.rows(_sources(spark, base_dir, "eod_prices"))
    return positions_market_value_from(position_rows(spark, base_dir, *_SECURITY, "post_qty", "stock_value"), prices)


def holdings_vs_valuation_from(positions: DataFrame, valuations: DataFrame) -> DataFrame:
    """Per fund and day: summed holdings value against the valuation's stock value.

    Holdings are aggregated per fund and day before the join (map-side partial
    sums), so the full outer join sees one row per fund and day on each side
    however many holdings a large fund has.
    """
    held = positions.groupBy("product_num", F.to_date("trade_date").alias("trade_date")).agg(
        F.sum("stock_value").cast("decimal(38,4)").alias("holdings_value")
    )
    reported = valuations.select("product_num", "trade_date", F.col("stock_value").alias("reported_stock_value"))
    j = held.join(reported, ["product_num", "trade_date"], "full_outer")
    return j.select(
        "product_num",
        "trade_date",
        "holdings_value",
        "reported_stock_value",
        (F.col("holdings_value") - F.col("reported_stock_value")).cast("decimal(38,4)").alias("gap"),
    )


def holdings_vs_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconcile each fund's summed holdings value per day against its reported stock value."""
    return holdings_vs_valuation_from(position_rows(spark, base_dir, "product_num", "trade_date", "stock_value"), valuation_rows(spark, base_dir))


def top_holdings_from(positions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest holdings of each fund on each day, with their weight.

    Rank and day total come from one window over ``(product_num, trade_date)``,
    so the holdings are read and de-duplicated once. A fund's holdings on one
    day are bounded by the securities it can hold, so even the largest fund's
    group stays small; copies were already collapsed map-side by the
    de-duplication before this shuffle.
    """
    day = Window.partitionBy("product_num", "trade_date")
    order = day.orderBy(
        F.col("stock_value").desc_nulls_last(), "stock_id", "exch_id", "product_account_type", "bs_flag",
        F.col("hedge_flag").asc_nulls_first(),
    )
    x = positions.select(
        "product_num", "trade_date", "stock_id", "exch_id", "product_account_type", "bs_flag", "stock_value",
        F.row_number().over(order).alias("rank"),
        F.sum("stock_value").over(day).alias("_total"),
    ).filter(F.col("rank") <= k)
    weight = F.when(F.col("_total") != 0, F.col("stock_value").cast("double") / F.col("_total").cast("double"))
    return x.select(
        "product_num", "trade_date", F.col("rank").cast("int").alias("rank"), "stock_id", "exch_id",
        "product_account_type", "bs_flag", "stock_value", weight.alias("weight"),
    )


def top_holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest holdings of each fund on each day, with their weight."""
    return top_holdings_from(position_rows(spark, base_dir, *_HOLDING))


def industry_exposure_from(positions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each fund's daily equity value by top-level industry of the held stocks.

    Holdings are first summed per fund, day and security (map-side partial
    sums); each of those rows is then tagged with the industry its security
    held that day and the values are summed per top-level industry. The
    holdings are read once, and the fund's day total is a window over the
    small per-industry result.
    """
    eq = positions.filter(F.col("stock_type") == "E")
    per_sec = eq.groupBy(
        "product_num",
        F.to_date("trade_date").alias("trade_date"),
        F.concat(F.col("stock_id"), F.lit("."), F.col("exch_id")).alias("symbol"),
    ).agg(F.sum("stock_value").alias("value"))
    tagged = with_industry_on_day(per_sec, assignments).withColumn(
        "level1_code", F.substring("industry_code", 1, 2)
    )
    by_group = tagged.groupBy("product_num", "trade_date", "level1_code").agg(
        F.sum("value").cast("decimal(38,4)").alias("exposure")
    )
    total = Window.partitionBy("product_num", "trade_date")
    fund_total = F.sum("exposure").over(total)
    return by_group.select(
        "product_num",
        "trade_date",
        "level1_code",
        "exposure",
        F.when(fund_total != 0, F.col("exposure").cast("double") / fund_total.cast("double")).alias("weight"),
    )


def industry_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fund's daily equity value by top-level industry, as of each day."""
    return industry_exposure_from(position_rows(spark, base_dir, *_SECURITY, "product_num", "stock_value"), read_source(spark, base_dir, "industry_assignments"))


# --- ledger --------------------------------------------------------------------------


def ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Converted ledger rows with fund details, NULL keys removed, copies once."""
    return LEDGER.rows(_sources(spark, base_dir, "fund_ledger", "fund_products"))


def ledger_balance_check_from(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose closing amount differs from opening plus debits minus credits."""
    amounts = ["previous_amt", "debit_amt", "credit_amt", "post_amt"]
    complete = ledger
    for c in amounts:
        complete = complete.filter(F.col(c).isNotNull())
    expected = F.col("previous_amt") + F.col("debit_amt") - F.col("credit_amt")
    x = complete.select("object_id", expected.alias("expected"), "post_amt")
    return x.filter(F.col("post_amt") != F.col("expected")).select(
        "object_id",
        F.col("expected").cast("decimal(23,4)").alias("expected"),
        "post_amt",
        (F.col("post_amt") - F.col("expected")).cast("decimal(24,4)").alias("diff"),
    )


def ledger_balance_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows whose closing amount is not opening plus debits minus credits."""
    return ledger_balance_check_from(ledger_rows(spark, base_dir))


# --- data quality ------------------------------------------------------------------


def valuation_gaps_from(valuations: DataFrame, calendar: DataFrame, exchange: str) -> DataFrame:
    """Trading days of ``exchange`` with no valuation row, inside each fund's valued span.

    A fund's span runs from its first to its last valuation day. Each span is
    expanded into its calendar days (rows in proportion to the answer, no
    pairing of funds with days), kept where the exchange trades (an equi-join
    against the fixed-size calendar), and the
    valued days are removed with an anti join.
    """
    valued = valuations.select("product_num", "trade_date").distinct()
    spans = valued.groupBy("product_num").agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    days = calendar.filter((F.col("exchange") == F.lit(exchange)) & F.col("trade_date").isNotNull()).select(
        "trade_date"
    ).distinct()
    span_days = spans.select("product_num", F.explode(F.sequence("lo", "hi")).alias("trade_date"))
    expected = span_days.join(days, "trade_date", "left_semi")
    return expected.select("product_num", "trade_date").join(valued, ["product_num", "trade_date"], "left_anti")


def valuation_gaps_vs_calendar(spark: SparkSession, base_dir: str, exchange: str = "SHN") -> DataFrame:
    """Trading days with no valuation row for a fund between its first and last valuation days."""
    calendar = CALENDAR.rows({"trade_calendar": read_source(spark, base_dir, "trade_calendar")})
    return valuation_gaps_from(valuation_rows(spark, base_dir), calendar, exchange)


# --- portfolio structure and trading -----------------------------------------------


def holdings_concentration_from(positions: DataFrame, k: int = 10) -> DataFrame:
    """Per fund and day: holdings count, the top ``k`` holdings' share, and the Herfindahl index.

    Weights are each holding's stock value over the day's total (holdings
    with a NULL value are left out; holdings stamped at any time of a day
    count for that day). The Herfindahl index is the sum of
    squared weights: 1 for a single holding, near 0 for a spread book. Rank
    and total come from one window over the fund's day.
    """
    day = Window.partitionBy("product_num", "day")
    valued = positions.filter(F.col("stock_value").isNotNull()).withColumn("day", F.to_date("trade_date")).select(
        "product_num", "day", "stock_value",
        F.sum("stock_value").over(day).alias("_total"),
        F.row_number().over(day.orderBy(F.col("stock_value").desc(), "stock_id", "exch_id",
                                        "product_account_type", "bs_flag", "hedge_flag")).alias("_rank"),
    )
    w = F.when(F.col("_total") != 0, F.col("stock_value").cast("double") / F.col("_total").cast("double"))
    return valued.groupBy("product_num", F.col("day").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("holdings"),
        F.sum(F.when(F.col("_rank") <= k, w)).alias(f"top{k}_share"),
        F.sum(w * w).alias("herfindahl"),
    )


def holdings_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fund and day: number of valued holdings, top-ten share and Herfindahl index."""
    return holdings_concentration_from(position_rows(spark, base_dir, *_HOLDING))


def fund_turnover_from(positions: DataFrame) -> DataFrame:
    """Per fund and day: value traded (quantity change at the close) and turnover ratio.

    A holding's traded value is ``|post_qty - previous_qty| * close_price``;
    holdings without a close price add nothing. Turnover is the traded value
    over the day's summed stock value, NULL when that sum is 0 or NULL.
    """
    traded = (F.abs(F.col("post_qty") - F.col("previous_qty")) * F.col("close_price"))
    agg = positions.groupBy("product_num", F.to_date("trade_date").alias("trade_date")).agg(
        F.sum(traded).cast("decimal(38,4)").alias("traded_value"),
        F.sum("stock_value").cast("decimal(38,4)").alias("holdings_value"),
    )
    return agg.select(
        "product_num", "trade_date", "traded_value", "holdings_value",
        F.when(F.col("holdings_value") != 0,
               F.col("traded_value").cast("double") / F.col("holdings_value").cast("double")).alias("turnover"),
    )


def fund_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fund and day: value traded and turnover against the day's holdings value."""
    return fund_turnover_from(position_rows(spark, base_dir, "product_num", "trade_date", "previous_qty", "post_qty", "close_price", "stock_value"))


def fund_pnl_by_industry_from(positions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each fund's daily equity profit and loss by top-level industry held that day.

    ``pnl`` sums ``today_pnl`` of the fund's equity holdings per day and
    top-level industry (NULL forming its own group, for securities with no
    industry that day); ``share`` is that over the fund's total equity P&L of
    the day, NULL when the total is 0 or NULL. Holdings are summed per
    security first (map-side partial sums), then tagged with their industry.
    """
    eq = positions.filter(F.col("stock_type") == "E")
    per_sec = eq.groupBy(
        "product_num",
        F.to_date("trade_date").alias("trade_date"),
        F.concat(F.col("stock_id"), F.lit("."), F.col("exch_id")).alias("symbol"),
    ).agg(F.sum("today_pnl").alias("pnl"))
    tagged = with_industry_on_day(per_sec, assignments).withColumn("level1_code", F.substring("industry_code", 1, 2))
    by_group = tagged.groupBy("product_num", "trade_date", "level1_code").agg(
        F.sum("pnl").cast("decimal(38,4)").alias("pnl")
    )
    total = F.sum("pnl").over(Window.partitionBy("product_num", "trade_date"))
    return by_group.select(
        "product_num", "trade_date", "level1_code", "pnl",
        F.when(total != 0, F.col("pnl").cast("double") / total.cast("double")).alias("share"),
    )


def fund_pnl_by_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fund's daily equity profit and loss by top-level industry."""
    return fund_pnl_by_industry_from(position_rows(spark, base_dir, *_SECURITY, "product_num", "today_pnl"), read_source(spark, base_dir, "industry_assignments"))


# Window lengths, in rows, of the rolling tracking error.
TRACKING_WINDOWS = (20, 250)


def tracking_error_from(changes: DataFrame, market: DataFrame) -> DataFrame:
    """Rolling annualised tracking error of each fund against the market's daily return.

    The active return of a day is the fund's daily change rate minus the
    market return; ``te_<k>`` is the sample standard deviation of the non-NULL
    active returns in the window of ``k`` rows, times ``sqrt(250)``, NULL when
    the window has fewer than ``k`` rows or fewer than two active returns.
    Window figures come from running sums.
    """
    x = changes.select("product_num", "trade_date", "chg_rate_d").join(
        market, "trade_date", "left"
    )
    active = F.col("chg_rate_d") - F.col("market_ret")
    sums = RollingSums(["product_num"], ["trade_date"], TRACKING_WINDOWS)
    x = sums.add(x.withColumn("active", active), {"n": count_term(F.col("active")), "s": sum_term(F.col("active")),
                                                  "ss": sum_term(F.col("active") * F.col("active"))})
    cols = [F.col("product_num"), F.col("trade_date"), F.col("active").alias("active_return")]
    for k in TRACKING_WINDOWS:
        var = sample_variance(sums.last("n", k), sums.last("s", k), sums.last("ss", k))
        cols.append(F.when(sums.full(k), F.sqrt(var) * math.sqrt(250)).alias(f"te_{k}"))
    return x.select(*cols)


def fund_tracking_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling 20- and 250-row tracking error of each fund against the equal-weighted market."""
    market = market_returns({"eod_prices": read_source(spark, base_dir, "eod_prices")})
    return tracking_error_from(net_value_change_rows(spark, base_dir), market)


#: Steps that a fund and an index must share for a fit.
LEAST_STEPS = 20


def benchmark_fit_from(changes: DataFrame, levels: DataFrame) -> DataFrame:
    """Beta, annualised alpha and correlation of every fund with every index over the fund's steps.

    A step runs from a fund's valuation day to its next one; the index's
    return is taken over the same two days. Index returns are computed once
    for each pair of days that any fund steps over. Figures are NULL below 20
    shared steps or where the index did not move, the correlation also where
    the fund did not.
    """
    before = F.lag("trade_date").over(Window.partitionBy("product_num").orderBy("trade_date"))
    steps = changes.select("product_num", before.alias("start"), F.col("trade_date").alias("end"), F.col("chg_rate_d").alias("y")).where("y is not null")
    day = ["symbol", "trade_date"]
    closes = latest_per_key(levels.where("trade_date is not null").select(*day, "close_price", "update_date", "object_id"), day, ["update_date", "object_id"])
    close = lambda when: closes.select(F.col("symbol").alias("index_symbol"), F.col("trade_date").alias(when), F.col("close_price").cast("double").alias(f"{when}_close"))
    moves = steps.select("start", "end").distinct().join(close("start").where("start_close != 0"), "start").join(close("end").where("end_close is not null"), ["index_symbol", "end"])
    pairs = steps.join(moves.select("index_symbol", "start", "end", (F.col("end_close") / F.col("start_close") - 1).alias("x")), ["start", "end"])
    fit = pairs.groupBy("product_num", "index_symbol").agg(
        F.count("*").alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"), F.var_samp("x").alias("vx"), F.covar_samp("x", "y").alias("cov"),
        F.corr("x", "y").alias("corr"), (F.min("x") < F.max("x")).alias("x_moves"), (F.min("y") < F.max("y")).alias("y_moves"),
    )
    known = (F.col("n") >= LEAST_STEPS) & F.col("x_moves")
    beta = F.col("cov") / F.col("vx")
    return fit.select(
        "product_num", "index_symbol", "n", F.when(known, beta).alias("beta"),
        F.when(known, (F.col("my") - beta * F.col("mx")) * 250).alias("alpha"), F.when(known & F.col("y_moves"), F.col("corr")).alias("correlation"),
    )


def fund_benchmark_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely each fund follows each broad market index over its whole history."""
    levels = INDEX_PRICES.rows({"index_prices": read_source(spark, base_dir, "index_prices")}, columns=("symbol", "trade_date", "close_price"))
    return benchmark_fit_from(net_value_change_rows(spark, base_dir), levels)
