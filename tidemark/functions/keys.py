"""Composite keys built from several columns.

Warehouse tables whose source has no record id get one by joining the key
columns with a separator. Any NULL part makes the whole key NULL, so a row
with an incomplete key is visible as such and can be removed and counted
instead of colliding with another row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tidemark.functions._util import as_col
from tidemark.functions.dates import instant_text


def key_part(col: Column | str, data_type=None) -> Column:
    """Text of one key part: dates as ``yyyy-MM-dd``, instants as ``yyyy-MM-dd HH:mm:ss``."""
    c = as_col(col)
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return instant_text(c)
    if isinstance(data_type, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def composite_key(*parts: Column | str, sep: str = "-") -> Column:
    """Join key parts with ``sep``; NULL if any part is NULL (unlike ``concat_ws``)."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(as_col(part).cast("string"))
    return F.concat(*pieces)


def composite_key_of(df, columns: list[str], sep: str = "-") -> Column:
    """``composite_key`` over columns of ``df``, formatting each part by its type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return composite_key(*[key_part(c, types[c]) for c in columns], sep=sep)
