"""Reading from and writing to databases through Spark's JDBC source.

Reads are parallel: a large table is read as disjoint ranges of an order
column (one task per range, NULLs in a range of their own) instead of one
query pulled through a single connection. Writes are batched, with the
isolation level and the number of concurrent connections capped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.scan import jdbc_range_predicates


def read_query(spark: SparkSession, url: str, query: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """The result of ``query`` run inside the source database, as one read."""
    return spark.read.format("jdbc").options(url=url, query=query, **dict(options or {})).load()


def read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    bounds: list,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """A table read as disjoint ranges of ``column``; ``bounds`` are the ascending range ends.

    Every row arrives exactly once: the ranges cover ``(-inf, b0]``,
    ``(b0, b1]``, ..., ``(b_last, +inf)`` and a final range holds NULLs.
    """
    props = dict(options or {})
    return spark.read.jdbc(url, table, predicates=jdbc_range_predicates(column, bounds), properties=props)


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """A table read with Spark's numeric ``partitionColumn`` stride over ``[lower, upper]``."""
    return (
        spark.read.format("jdbc")
        .options(
            url=url,
            dbtable=table,
            partitionColumn=column,
            lowerBound=str(lower),
            upperBound=str(upper),
            numPartitions=str(partitions),
            **dict(options or {}),
        )
        .load()
    )


def write_batched(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 10_000,
    isolation_level: str = "READ_COMMITTED",
    max_connections: int = 8,
    options: Mapping[str, str] | None = None,
) -> None:
    """Insert rows with a batch size, an isolation level and at most ``max_connections`` writers."""
    (
        df.write.format("jdbc")
        .mode(mode)
        .options(
            url=url,
            dbtable=table,
            batchsize=str(batch_size),
            isolationLevel=isolation_level,
            numPartitions=str(max_connections),
            **dict(options or {}),
        )
        .save()
    )
