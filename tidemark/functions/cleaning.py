"""Null handling and value-domain cleaning applied to whole columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions._util import as_col


def restrict_domain(col: Column | str, allowed: Iterable, default) -> Column:
    """Keep values in ``allowed`` (exact, case-sensitive), map others to ``default``.

    NULL stays NULL: a missing flag is not an invalid one.
    """
    c = as_col(col)
    return F.when(c.isNull(), c).when(c.isin(list(allowed)), c).otherwise(F.lit(default))


def fill_nulls(df: DataFrame, value, columns: list[str]) -> DataFrame:
    """Replace NULLs with ``value`` in those of ``columns`` whose type matches the value.

    Text, boolean, integral and floating values are supported; a column of another
    type is left alone, as is empty text.
    """
    return df.na.fill(value, subset=list(columns))


def drop_null_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with NULL (or NaN) in any of ``columns``."""
    return df.na.drop(how="any", subset=list(columns))


def null_test(columns: list[str], conjunction: str = "or") -> Column:
    """True where any (``or``) or all (``and``) of ``columns`` are NULL. NaN is not NULL."""
    if conjunction not in ("or", "and"):
        raise ValueError("conjunction must be 'or' or 'and'")
    tests = [F.col(c).isNull() for c in columns]
    out = tests[0]
    for t in tests[1:]:
        out = (out | t) if conjunction == "or" else (out & t)
    return out
