"""Helpers for expressions over whole texts, and for bounded samples to learn from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used and wherever the optimizer moves it."""
    return F.transform(F.array(value), use)[0]


def sample_of(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """At most ``most`` rows, picked by a hash of ``keys``.

    Tasks hand on only rows whose hash falls into a share that holds about twice ``most`` rows in
    all, so what reaches the driver does not grow with the number of tasks.
    """
    pick = F.xxhash64(*keys)
    share = min(1.0, 2 * most / max(1, rows.count()))
    return rows.where(F.shiftrightunsigned(pick, 11) / float(2**53) < share).orderBy(pick, *keys).limit(most)
