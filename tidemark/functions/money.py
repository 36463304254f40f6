"""Exact decimal arithmetic on money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions._util import as_col


def product_rounded(a: Column | str, b: Column | str) -> Column:
    """``a * b`` of two ``decimal(20,4)``, rounded once, half away from zero, to ``decimal(38,4)``.

    The exact product can need more digits than Spark's decimals have, so ``a`` is split: its whole
    part times ``b`` is exact with four decimals, and only its fraction's product is rounded. Both
    parts have the same sign, so rounding the smaller one rounds the sum.
    """
    x, y = as_col(a).cast("decimal(20,4)"), as_col(b).cast("decimal(20,4)")
    whole = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("decimal(16,0)")
    fraction = (x - whole).cast("decimal(4,4)")
    return (whole * y + F.round(fraction * y, 4)).cast("decimal(38,4)")
