"""Projections, filters, simple aggregates, ordering and transform chains."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Transform = Callable[[DataFrame], DataFrame]


def snake_case(name: str) -> str:
    """``S_DQ_ADJCLOSE`` or ``TradeDate`` to ``s_dq_adjclose`` or ``trade_date``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """One ``select`` of source columns under warehouse names, in mapping order."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def filter_after(df: DataFrame, col: str, value) -> DataFrame:
    """Rows with ``col > value``, strictly. Pushed to the scan as a literal bound."""
    return df.filter(F.col(col) > F.lit(value))


def filter_between(df: DataFrame, col: str, low, high) -> DataFrame:
    """Rows with ``low <= col <= high``."""
    return df.filter(F.col(col).between(F.lit(low), F.lit(high)))


def filter_at(df: DataFrame, col: str, value) -> DataFrame:
    """Rows with ``col == value``."""
    return df.filter(F.col(col) == F.lit(value))


def high_water_mark(df: DataFrame, col: str, alias: str = "mark") -> DataFrame:
    """One row: the greatest value of ``col``, NULL for an empty or all-NULL table."""
    return df.agg(F.max(col).alias(alias))


def count_non_null(df: DataFrame, col: str, alias: str = "n") -> DataFrame:
    """One row: how many values of ``col`` are not NULL."""
    return df.agg(F.count(col).alias(alias))


def first_value(df: DataFrame, value: str, order: str, alias: str | None = None) -> DataFrame:
    """One row: ``value`` of the row with the smallest ``order``; independent of row order."""
    return df.agg(F.min_by(value, order).alias(alias or value))


def sort_rows(df: DataFrame, col: str) -> DataFrame:
    """Ascending sort with NULLs last."""
    return df.orderBy(F.col(col).asc_nulls_last())


def ordered_page(df: DataFrame, order: list[str], offset: int, size: int, pos: str = "pos", descending: bool = False) -> DataFrame:
    """Rows at 1-based positions ``offset+1 .. offset+size`` of an ascending or descending order.

    Rows still tied after ``order`` must be identical. Spark plans the limit as
    a top-k (each task keeps only ``offset + size`` rows), and only that many
    rows are numbered.
    """
    if offset < 0 or size <= 0:
        raise ValueError("offset must be >= 0 and size > 0")
    keys = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*keys).limit(offset + size)
    numbered = top.withColumn(pos, F.row_number().over(Window.orderBy(*keys)).cast("long"))
    return numbered.filter(F.col(pos) > offset)


def transform_chain(df: DataFrame, *steps: Transform) -> DataFrame:
    """Apply conversions in order; with none, the input unchanged."""
    for step in steps:
        df = df.transform(step)
    return df


def with_columns_replaced(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    """One projection replacing some columns in place, keeping column order."""
    return df.select(*[replacements[c].alias(c) if c in replacements else F.col(c) for c in df.columns])
