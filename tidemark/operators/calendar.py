"""Trading-calendar questions answered as DataFrames.

The input is a calendar with a parsed ``trade_date`` and an ``exchange``.
An as-of date is always passed in, never read from the clock, so results are
repeatable and days after it never appear.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trading_days(calendar: DataFrame, exchange: str) -> DataFrame:
    """Distinct parsed trading days of one exchange (exact text match), ascending."""
    return (
        calendar.filter((F.col("exchange") == F.lit(exchange)) & F.col("trade_date").isNotNull())
        .select("trade_date")
        .distinct()
        .orderBy("trade_date")
    )


def _window(days: DataFrame, as_of: dt.date, n: int) -> DataFrame:
    if n <= 0:
        raise ValueError("n must be a positive number of calendar days")
    start = as_of - dt.timedelta(days=n)
    return days.filter(F.col("trade_date").between(F.lit(start), F.lit(as_of)))


def trading_days_since(days: DataFrame, as_of: dt.date, n: int) -> DataFrame:
    """Trading days ``d`` with ``as_of - n <= d <= as_of``, ascending."""
    return _window(days, as_of, n).select("trade_date").distinct().orderBy("trade_date")


def nearest_trading_day(days: DataFrame, as_of: dt.date, n: int) -> DataFrame:
    """One row: the earliest trading day in ``[as_of - n, as_of]``, NULL if none."""
    return _window(days, as_of, n).agg(F.min("trade_date").alias("trade_date"))

