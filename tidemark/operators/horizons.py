"""Multi-horizon changes of a series, counted in rows.

Each horizon ``h`` with offset ``k`` adds ``previous_<value>_h`` (the value
``k`` rows earlier in the same entity's series), ``chg_h``, ``chg_rate_h`` and
``pb_fmt_h``. Offsets count rows, not calendar days, and rows whose value is
NULL still count. All horizons are lags over one window specification, so
Spark shuffles and sorts the input once and evaluates them in a single
``Window`` operator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.changes import basis_point_label, change, change_rate

# Row offsets of the daily, monthly, quarterly and yearly horizons: one row,
# and 20, 60 and 250 trading days to a month, a quarter and a year.
HORIZONS: tuple[tuple[str, int], ...] = (("d", 1), ("m", 20), ("q", 60), ("y", 250))


def horizon_changes(
    df: DataFrame,
    entity: str,
    order: str,
    value: str,
    carry: tuple[str, ...] = (),
    horizons: tuple[tuple[str, int], ...] = HORIZONS,
    previous_name: str = "previous_{value}_{h}",
) -> DataFrame:
    """Entity, order, carried columns, value, then four columns per horizon.

    ``order`` must be unique within an entity for the result to be
    deterministic.
    """
    w = Window.partitionBy(entity).orderBy(order)
    cols = [F.col(entity), *[F.col(c) for c in carry], F.col(order), F.col(value)]
    for h, k in horizons:
        prev = F.lag(value, k).over(w)
        pname = previous_name.format(value=value, h=h)
        cols.append(prev.alias(pname))
    staged = df.select(*cols)
    out = [F.col(entity), *[F.col(c) for c in carry], F.col(order), F.col(value)]
    for h, _ in horizons:
        pname = previous_name.format(value=value, h=h)
        rate = change_rate(value, pname)
        out += [
            F.col(pname),
            change(value, pname).alias(f"chg_{h}"),
            rate.alias(f"chg_rate_{h}"),
            basis_point_label(rate).alias(f"pb_fmt_{h}"),
        ]
    return staged.select(*out)


def net_value_changes(valuations: DataFrame) -> DataFrame:
    """Daily, monthly, quarterly and yearly net-value changes of each fund.

    Input: one row per ``(product_num, trade_date)`` with ``product_id``,
    ``product_name`` and ``net_value``. Output columns follow the fund
    net-value change table: product number, id and name, date, net value and
    the four horizon columns for ``d``, ``m``, ``q`` and ``y``.
    """
    return horizon_changes(
        valuations,
        entity="product_num",
        order="trade_date",
        value="net_value",
        carry=("product_id", "product_name"),
    )


def net_value_changes_since(valuations: DataFrame, cutoff: dt.date) -> DataFrame:
    """Net-value changes of dates after ``cutoff``, lags still counted over full history.

    The filter is applied after the window, so earlier rows remain visible to
    the lags; Catalyst does not move a filter on the order column below a
    ``Window``.
    """
    return net_value_changes(valuations).filter(F.col("trade_date") > F.lit(cutoff))


def net_value_changes_after(valuations: DataFrame, mark) -> DataFrame:
    """Net-value changes of dates after ``mark``, computed from the rows they need.

    The longest lag reaches 250 rows back, so each fund's rows after the mark
    need only its last 250 rows at or before the mark. Those are picked with a
    ``row_number`` limit, which Spark applies per group before the shuffle, so
    an incremental refresh shuffles and sorts the new rows plus a bounded tail
    per fund instead of the whole history. The result equals
    :func:`net_value_changes_since` for the same mark.
    """
    longest = max(k for _, k in HORIZONS)
    d = F.col("trade_date")
    old = valuations.filter(d <= F.lit(mark))
    newest_first = Window.partitionBy("product_num").orderBy(d.desc())
    tail = old.withColumn("_back", F.row_number().over(newest_first)).filter(F.col("_back") <= longest).drop("_back")
    needed = tail.unionByName(valuations.filter(d > F.lit(mark)))
    return net_value_changes(needed).filter(d > F.lit(mark))
