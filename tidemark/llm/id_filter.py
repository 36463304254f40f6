"""A small filter that tells most rows without a wanted id apart, so that their columns need not be shuffled to a join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET = 15
#: The filter has 16 bits an id, but no more than these in all (32 MB); with more ids it lets more others pass.
MOST_BITS = 1 << 28


def may_hold(ids: DataFrame) -> Callable[[Column], Column]:
    """A condition that is true for every id in the only column of ``ids``, and for few others; NULL gives false."""
    bits = 1 << _BUCKET
    while bits < min(MOST_BITS, 16 * ids.count()):
        bits *= 2
    place = lambda value: F.xxhash64(value.cast("long")).bitwiseAND(F.lit(bits - 1))
    at = place(F.col(ids.columns[0]))
    marked = ids.where(F.col(ids.columns[0]).isNotNull()).groupBy(F.shiftright(at, _BUCKET).alias("bucket")).agg(F.bitmap_construct_agg(at.bitwiseAND(F.lit((1 << _BUCKET) - 1))).alias("bits"))
    table = np.zeros((bits >> _BUCKET, 1 << _BUCKET - 3), np.uint8)
    for bucket, row in marked.collect():
        table[bucket] = np.frombuffer(row, np.uint8)
    table = table.ravel()

    @F.pandas_udf("boolean")
    def marked_at(place: pd.Series) -> pd.Series:
        k = place.to_numpy()
        return pd.Series(table[k >> 3] >> (k & 7).astype(np.uint8) & 1 != 0)

    return lambda value: value.isNotNull() & marked_at(place(value))
