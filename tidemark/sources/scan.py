"""Reading a large table as disjoint, bounded pieces by ranges of an order column.

Boundaries come from one distributed quantile sketch of the order column, so
no task ever sorts the table, and each piece is a contiguous range of order
values: every value in piece ``p`` is smaller than every value in piece
``p + 1``, and all rows sharing a value land in the same piece. Each row
finds its piece by binary search over the boundaries. Rows with a NULL order
value form one piece of their own, numbered after the rest.

For JDBC sources the same boundaries become ``partitionColumn`` ranges, so
pieces are read in parallel by separate tasks instead of one page after
another.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)


def piece_bounds(df: DataFrame, order: str, piece_rows: int) -> tuple[int, list]:
    """The row count and the ascending, distinct upper bounds of all pieces but the last.

    Only the count and about ``count / piece_rows`` boundary values reach the
    driver. The sketch is ten times finer than the pieces, however many there are.
    """
    if piece_rows <= 0:
        raise ValueError("piece size must be positive")
    total = df.count()
    pieces = max(1, math.ceil(total / piece_rows))
    if pieces == 1:
        return total, []
    probs = [i / pieces for i in range(1, pieces)]
    sketch = df.agg(F.percentile_approx(order, probs, max(10_000, 10 * pieces)).alias("b")).first()["b"] or []
    bounds = sorted({b for b in sketch if b is not None})
    return total, bounds


def ordinal(col: Column, data_type: DataType) -> Column:
    """A double that orders like ``col``: equal values map to equal numbers.

    Exact for integers below 2^53, dates and microsecond timestamps of this
    era; beyond that it still never reverses the order. A zone-less
    timestamp is read from its own fields, so no session time zone can
    reorder values around a daylight-saving change.
    """
    if isinstance(data_type, (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)):
        return col.cast("double")
    if isinstance(data_type, DateType):
        return F.unix_date(col).cast("double")
    if isinstance(data_type, TimestampType):
        return F.unix_micros(col).cast("double")
    if isinstance(data_type, TimestampNTZType):
        return (
            F.unix_date(F.to_date(col)).cast("double") * 86_400e6
            + F.hour(col).cast("double") * 3_600e6
            + F.minute(col).cast("double") * 60e6
            + F.date_part(F.lit("SECOND"), col).cast("double") * 1e6
        )
    raise TypeError(f"cannot split by a column of type {data_type.simpleString()}")


def range_pieces(df: DataFrame, order: str, piece_rows: int, piece_col: str = "piece") -> DataFrame:
    """``df`` with ``piece_col``: the number of the range piece that carries each row.

    Pieces are numbered from 0 without gaps. Boundaries are quantiles of the
    order column (actual values); a piece holds the values from one boundary
    up to, not including, the next, so all rows sharing a value share a
    piece. A row finds its piece by binary search over the boundaries
    (Spark's ``Bucketizer``), so the cost per row grows with the logarithm of
    the number of pieces. NULL order values get the number after the last
    piece.
    """
    key = "_order_ordinal"
    keyed = df.withColumn(key, ordinal(F.col(order), df.schema[order].dataType))
    _, bounds = piece_bounds(keyed, key, piece_rows)
    if bounds:
        splits = [-math.inf] + [float(b) for b in bounds] + [math.inf]
        rank = Bucketizer(splits=splits, inputCol=key, outputCol="_rank", handleInvalid="keep").transform(keyed)
    else:
        rank = keyed.withColumn("_rank", F.when(F.col(key).isNotNull(), F.lit(0.0)))
    # Every bucket after the first starts at a boundary, which is a value of
    # the data, so only the first bucket can be empty; shift so numbering
    # starts at 0, and give NULLs the number after the last piece.
    lo_hi = rank.agg(F.min("_rank").alias("lo"), F.max("_rank").alias("hi")).first()
    lo = int(lo_hi["lo"]) if lo_hi["lo"] is not None else 0
    null_piece = 0 if lo_hi["hi"] is None else int(lo_hi["hi"]) - lo + 1
    piece = F.when(F.col("_rank").isNull(), F.lit(null_piece)).otherwise(F.col("_rank") - lo).cast("int")
    return rank.withColumn(piece_col, piece).drop("_rank", key)


def jdbc_range_predicates(column: str, bounds: list) -> list[str]:
    """WHERE clauses, one per piece, for ``spark.read.jdbc(..., predicates=...)``.

    The pieces are disjoint and together cover every row, NULLs included.
    """
    preds: list[str] = []
    lo = None
    for b in bounds:
        preds.append(f"{column} <= {b!r}" if lo is None else f"{column} > {lo!r} AND {column} <= {b!r}")
        lo = b
    preds.append(f"{column} IS NOT NULL" if lo is None else f"{column} > {lo!r}")
    preds.append(f"{column} IS NULL")
    return preds
