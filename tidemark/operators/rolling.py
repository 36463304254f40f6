"""Sums over the last ``k`` rows of a series, from running sums.

Spark evaluates an aggregate over a sliding row frame by re-aggregating the
whole frame for every row, so its cost grows with the frame length. Here each
series is cut into blocks of ``k`` rows, with one running sum from each
block's start and one from its end. Any ``k`` consecutive rows are the end of
one block and the start of the next, so two of these sums add up to the
window. Nothing is subtracted: a window holds no trace of the rows outside
it, however large they were.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


class RollingSums:
    """Sums of named terms over the last ``k`` rows of each series, for every ``k`` of ``windows``."""

    def __init__(self, partition_by: list[str], order_by: list[str], windows: tuple[int, ...]):
        self.by = partition_by
        self.order_by = order_by
        self.series = Window.partitionBy(*partition_by).orderBy(*order_by)
        self.windows = sorted(set(windows))

    def add(self, df: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
        """``df`` with the row number and, for every term and window length, the two running sums of its block."""
        df = df.select("*", (F.row_number().over(self.series) - 1).alias("_row"), *(e.alias(f"_{name}") for name, e in terms.items()))
        for k in self.windows:
            block = Window.partitionBy(*self.by, F.floor(F.col("_row") / k))
            from_start = block.orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
            from_end = block.orderBy(F.desc("_row")).rowsBetween(Window.unboundedPreceding, 0)
            df = df.select(
                "*",
                *(F.sum(f"_{name}").over(from_start).alias(f"_start_{k}_{name}") for name in terms),
                *(F.sum(f"_{name}").over(from_end).alias(f"_end_{k}_{name}") for name in terms),
            )
        return df

    def last(self, name: str, k: int) -> Column:
        """Sum of term ``name`` over the current row and the ``k - 1`` rows before it."""
        older = F.when(F.col("_row") % k != k - 1, F.lag(f"_end_{k}_{name}", k - 1).over(self.series))
        return F.col(f"_start_{k}_{name}") + F.coalesce(older, F.lit(0))

    def full(self, k: int) -> Column:
        """True where the window of ``k`` rows is complete."""
        return F.col("_row") >= k - 1


def _window_sums(values: np.ndarray, k: int) -> np.ndarray:
    """For each value, its sum with the ``k - 1`` values before it, or as many as there are."""
    n = len(values)
    blocks = np.zeros(-(-n // k) * k, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, k)
    from_start = np.cumsum(blocks, axis=1).ravel()[:n]
    from_end = np.cumsum(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    older = np.zeros_like(from_start)
    older[k - 1 :] = from_end[: max(n - k + 1, 0)]
    older[k - 1 :: k] = 0  # the window is a whole block
    return from_start + older


def _with_sums(series: pa.Table, order_by: list[str], names: list[str], windows: list[int]) -> pa.Table:
    """The rows of one series in order, with their numbers and the sums of every term over every window length."""
    series = series.take(pc.sort_indices(series, sort_keys=[(c, "ascending") for c in order_by], null_placement="at_start"))
    out = series.append_column("_row", pa.array(np.arange(len(series))))
    for k in windows:
        for name in names:
            out = out.append_column(f"_last_{k}_{name}", pa.array(_window_sums(series[f"_{name}"].to_numpy(), k)))
    return out


class SeriesSums(RollingSums):
    """The same sums, added one series at a time, for tasks with many long series.

    Each window length of ``RollingSums`` sorts a widened copy of all rows of a task. Here the rows are sorted
    once, as they came, and a task holds the sums of a single series.
    """

    def add(self, df: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
        """``df`` with the row number and the sum of every term, none of them NULL, over every window length."""
        df = df.select("*", *(e.alias(f"_{name}") for name, e in terms.items()))
        schema = StructType(list(df.schema.fields)).add("_row", LongType())
        for k in self.windows:
            for name in terms:
                schema = schema.add(f"_last_{k}_{name}", df.schema[f"_{name}"].dataType)
        order_by, names, windows = self.order_by, list(terms), self.windows

        def add_sums(series: pa.Table) -> pa.Table:
            return _with_sums(series, order_by, names, windows)

        return df.groupBy(*self.by).applyInArrow(add_sums, schema)

    def last(self, name: str, k: int) -> Column:
        """Sum of term ``name`` over the current row and the ``k - 1`` rows before it."""
        return F.col(f"_last_{k}_{name}")


def count_term(value: Column) -> Column:
    """1 where ``value`` is not NULL, else 0."""
    return F.when(value.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")


def sum_term(value: Column) -> Column:
    """``value`` as double, NULL counted as 0."""
    return F.coalesce(value.cast("double"), F.lit(0.0))


def sample_variance(n: Column, s: Column, ss: Column) -> Column:
    """Sample variance from the count, sum and sum of squares; NULL below two values."""
    return F.when(n >= 2, F.greatest((ss - s * s / n) / (n - 1), F.lit(0.0)))


def sample_covariance(n: Column, sx: Column, sy: Column, sxy: Column) -> Column:
    """Sample covariance from the count, the two sums and the sum of products."""
    return F.when(n >= 2, (sxy - sx * sy / n) / (n - 1))


def with_sliding_extremes(
    df: DataFrame, partition_by: list[str], order_by: str, value: str, k: int, names: tuple[str, str]
) -> DataFrame:
    """``df`` with the max and min of ``value`` over each row and the ``k - 1`` rows before it.

    Sliding max and min have no running-sum form, and a sliding frame costs
    ``k`` per row. Rows are cut into consecutive blocks of ``k`` per series;
    a running extreme from each block's start and one from each block's end
    (both incremental window passes) combine into the extreme of any ``k``
    consecutive rows: the block-end running value ``k - 1`` rows back covers
    the older part of the window, the block-start running value at the row
    covers the rest. NULL values are ignored; windows shorter than ``k`` at a
    series' start use the rows available.
    """
    series = Window.partitionBy(*partition_by).orderBy(order_by)
    x = df.withColumn("_i", F.row_number().over(series) - 1).withColumn("_blk", F.floor(F.col("_i") / k))
    block = Window.partitionBy(*partition_by, "_blk")
    from_start = block.orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    from_end = block.orderBy(F.col("_i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value)
    x = x.select(
        "*",
        F.max(v).over(from_start).alias("_pmax"), F.min(v).over(from_start).alias("_pmin"),
        F.max(v).over(from_end).alias("_smax"), F.min(v).over(from_end).alias("_smin"),
    )
    back = k - 1
    hi = F.greatest(F.lag("_smax", back).over(series), F.col("_pmax")) if back else F.col("_pmax")
    lo = F.least(F.lag("_smin", back).over(series), F.col("_pmin")) if back else F.col("_pmin")
    return x.select(*df.columns, hi.alias(names[0]), lo.alias(names[1]))
