from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def typed_lit(value, data_type) -> Column:
    """A literal of ``data_type``, built without any time-zone conversion.

    A Python ``datetime`` becomes a zoned timestamp literal by default;
    comparing that with a ``timestamp_ntz`` column would shift it by the
    session zone. Text cast to ``timestamp_ntz`` carries the wall-clock value.
    """
    if value is not None and isinstance(data_type, TimestampNTZType):
        return F.lit(str(value)).cast("timestamp_ntz")
    return F.lit(value).cast(data_type) if value is not None else F.lit(None).cast(data_type)
