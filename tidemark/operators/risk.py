"""Risk figures of a fund's net-value series.

Inputs are rows of the net-value change table: one per fund and day with
``net_value`` and the daily change rate ``chg_rate_d``. Every figure is a
window or grouped aggregate over one fund's series, so the work is spread
across funds and each task holds only one fund's history at a time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.rolling import RollingSums, count_term, sample_variance, sum_term

# Trading days in a year, used to annualise daily figures.
TRADING_DAYS_PER_YEAR = 250

_ANNUAL = math.sqrt(TRADING_DAYS_PER_YEAR)


def _down_square(rate: Column) -> Column:
    # least() skips NULLs, so guard explicitly: a NULL rate must stay out of the mean.
    return F.when(rate.isNotNull(), F.pow(F.least(rate, F.lit(0.0)), 2))


def rolling_volatility(changes: DataFrame, windows: tuple[int, ...] = (20, 250), downside: int = 250) -> DataFrame:
    """Rolling annualised volatility and downside volatility per fund and day.

    The window of a row is that row and the ``k - 1`` rows before it. A figure
    is NULL when the window has fewer than ``k`` rows or fewer than two
    non-NULL rates. Window sums come from running sums, so the cost per row
    does not grow with ``k``.
    """
    rate = F.col("chg_rate_d")
    sums = RollingSums(["product_num"], ["trade_date"], (*windows, downside))
    x = sums.add(
        changes.select("product_num", "trade_date", "chg_rate_d"),
        {"n": count_term(rate), "s": sum_term(rate), "ss": sum_term(rate * rate),
         "dd": sum_term(_down_square(rate))},
    )
    cols = [F.col("product_num"), F.col("trade_date")]
    for k in windows:
        var = sample_variance(sums.last("n", k), sums.last("s", k), sums.last("ss", k))
        cols.append(F.when(sums.full(k), F.sqrt(var) * _ANNUAL).alias(f"vol_{k}"))
    n = sums.last("n", downside)
    down = F.sqrt(sums.last("dd", downside) / n) * _ANNUAL
    cols.append(F.when(sums.full(downside) & (n >= 2), down).alias(f"downside_vol_{downside}"))
    return x.select(*cols)


def max_drawdown(changes: DataFrame) -> DataFrame:
    """Each fund's largest peak-to-trough fall of ``net_value``.

    Only rows with a positive net value count. The drawdown of a row is
    ``1 - value / running maximum``. The trough is the earliest row with the
    greatest drawdown, the peak the latest row at or before it whose value
    equals the running maximum, and ``drawdown_rows`` counts the rows after the
    peak up to the trough. A fund that never falls gets NULL dates and 0 rows.

    The latest row at the running maximum is itself a running aggregate, so
    peak, trough and length come from two window passes over one sort and one
    grouped aggregate, with no self-join.
    """
    w = Window.partitionBy("product_num").orderBy("trade_date")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = changes.filter(F.col("net_value") > 0).select("product_num", "trade_date", "net_value")
    x = rows.select(
        "product_num",
        "trade_date",
        "net_value",
        F.max("net_value").over(running).alias("peak_value"),
        F.row_number().over(w).alias("rn"),
    )
    at_peak = F.col("net_value") == F.col("peak_value")
    x = x.select(
        "product_num",
        "trade_date",
        "rn",
        (F.lit(1.0) - F.col("net_value").cast("double") / F.col("peak_value").cast("double")).alias("dd"),
        F.max(F.when(at_peak, F.col("rn"))).over(running).alias("peak_rn"),
        F.max(F.when(at_peak, F.col("trade_date"))).over(running).alias("peak_date"),
    )
    worst = F.max_by(
        F.struct("dd", "trade_date", "rn", "peak_rn", "peak_date"),
        F.struct(F.col("dd"), (-F.col("rn")).alias("earliest")),
    )
    agg = x.groupBy("product_num").agg(worst.alias("w"))
    fell = F.col("w.dd") > 0
    return agg.select(
        "product_num",
        F.col("w.dd").alias("max_drawdown"),
        F.when(fell, F.col("w.peak_date")).alias("peak_date"),
        F.when(fell, F.col("w.trade_date")).alias("trough_date"),
        F.when(fell, F.col("w.rn") - F.col("w.peak_rn")).otherwise(F.lit(0)).cast("int").alias("drawdown_rows"),
    )


def _ratio(num: Column, den: Column, enough: Column) -> Column:
    return F.when(enough & den.isNotNull() & (den != 0), num / den)


def risk_ratios(changes: DataFrame, drawdowns: DataFrame) -> DataFrame:
    """Annualised return and volatility, and Sharpe, Sortino and Calmar ratios per fund.

    Over the fund's non-NULL daily change rates ``r`` (``n`` of them): return
    is ``mean(r) * 250``, volatility the sample standard deviation times
    ``sqrt(250)``, downside deviation ``sqrt(mean(min(r, 0)^2)) * sqrt(250)``;
    the risk-free rate is 0, and Calmar divides by the fund's maximum
    drawdown. A figure is NULL when ``n < 2`` or its divisor is 0 or NULL.
    """
    r = F.col("chg_rate_d")
    stats = changes.groupBy("product_num").agg(
        F.count(r).alias("n"),
        F.avg(r).alias("mean_r"),
        F.stddev_samp(r).alias("sd_r"),
        F.avg(_down_square(r)).alias("down_sq"),
    )
    enough = F.col("n") >= 2
    ann_return = F.when(enough, F.col("mean_r") * TRADING_DAYS_PER_YEAR)
    ann_vol = F.when(enough, F.col("sd_r") * _ANNUAL)
    downside = F.when(enough, F.sqrt(F.col("down_sq")) * _ANNUAL)
    with_dd = stats.join(drawdowns.select("product_num", "max_drawdown"), "product_num", "left")
    return with_dd.select(
        "product_num",
        F.col("n").cast("long").alias("n"),
        ann_return.alias("ann_return"),
        ann_vol.alias("ann_vol"),
        _ratio(ann_return, ann_vol, enough).alias("sharpe"),
        _ratio(ann_return, downside, enough).alias("sortino"),
        _ratio(ann_return, F.col("max_drawdown"), enough).alias("calmar"),
    )


def rate_quartiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each fund's daily change rate, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per fund and merges partial
    sketches across tasks, so a fund with a very long series never needs its
    rates in one place. With the default accuracy the rank error is at most
    ``n / accuracy``.
    """
    r = F.col("chg_rate_d")
    q = F.percentile_approx(r, [0.25, 0.5, 0.75], accuracy)
    agg = changes.filter(r.isNotNull()).groupBy("product_num").agg(F.count(r).alias("n"), q.alias("q"))
    return agg.select(
        "product_num",
        F.col("n").cast("long").alias("n"),
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )
