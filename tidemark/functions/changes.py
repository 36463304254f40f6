"""Changes between a value and an earlier value of the same series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions._util import as_col


def change(value: Column | str, previous: Column | str) -> Column:
    """``value - previous`` in exact decimal arithmetic; NULL if either is NULL."""
    return as_col(value) - as_col(previous)


def change_rate(value: Column | str, previous: Column | str) -> Column:
    """``(value - previous) / previous`` as double; NULL when previous is 0 or NULL."""
    p = as_col(previous)
    diff = change(value, previous).cast("double")
    return F.when(p != 0, diff / p.cast("double"))


def basis_point_label(rate: Column | str) -> Column:
    """A rate in basis points as text: ``0.00055`` gives ``05.50%%``.

    The rate times 10,000 is rounded half away from zero to two decimals, then
    written with an optional minus sign, at least two zero-padded integer digits,
    two decimals and the suffix ``%%``. Moves of 1% or more simply widen
    (``0.0123`` gives ``123.00%%``). NULL stays NULL.
    """
    r = as_col(rate)
    bp = F.round(r * F.lit(10000.0), 2)
    sign = F.when(bp < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(r.isNotNull(), F.concat(sign, F.format_string("%05.2f", F.abs(bp)), F.lit("%%")))
