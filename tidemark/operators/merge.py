"""Keyed merges and deletes as pure DataFrame functions.

These take the current rows and the change and return the rows afterwards;
``tidemark.sources.tables`` applies them to stored tables, scoped to the
partitions a change touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cleaning import null_test


class KeyViolation(RuntimeError):
    """A key that must be unique and complete is repeated or has a NULL part."""


def require_unique_keys(df: DataFrame, keys: list[str], what: str = "rows") -> None:
    """Raise :class:`KeyViolation` if a key has a NULL part or more than one row.

    One aggregation with map-side partial counts; only up to five offending
    keys travel to the driver, for the message.
    """
    bad = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter((F.col("n") > 1) | null_test(keys, "or"))
        .limit(5)
        .collect()
    )
    if bad:
        sample = ", ".join(str(tuple(r[k] for k in keys)) for r in bad)
        raise KeyViolation(f"{what}: key {keys} is NULL or repeated, e.g. {sample}")


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    how: str = "update",
    condition: Callable[[Column, Column], Column] | None = None,
    broadcast_source: bool = False,
) -> DataFrame:
    """Rows of ``target`` after merging ``source`` on ``keys``; never deletes.

    * ``update``: every source row replaces the target row with its key in
      full, NULLs included; new keys are inserted.
    * ``ignore``: matched target rows stay; only new keys are inserted.
    * ``conditional``: a matched row takes the source row where
      ``condition(old, new)`` is true, with ``old`` and ``new`` struct columns
      of the two rows; false or NULL keeps the target row. New keys are inserted.

    ``source`` columns are aligned to ``target`` by name. With
    ``broadcast_source`` (for a source whose size the caller has checked), the
    source's keys are shipped to every task, so the target is never shuffled.
    """
    cols = target.columns
    src = source.select(*cols)
    src_keys = src.select(*keys)
    if broadcast_source:
        src_keys = F.broadcast(src_keys)
    if how == "update":
        return target.join(src_keys, keys, "left_anti").unionByName(src)
    if how == "ignore":
        return target.unionByName(src.join(target.select(*keys), keys, "left_anti"))
    if how != "conditional":
        raise ValueError(f"unknown merge mode: {how}")
    if condition is None:
        raise ValueError("a conditional merge needs a condition")
    old = target.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.struct(*cols).alias("_old"))
    new = src.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.struct(*cols).alias("_new"))
    joined = old.join(new, [f"_k_{k}" for k in keys], "full_outer")
    take_new = F.coalesce(condition(F.col("_old"), F.col("_new")), F.lit(False))
    pick = (
        F.when(F.col("_new").isNull(), F.col("_old"))
        .when(F.col("_old").isNull(), F.col("_new"))
        .when(take_new, F.col("_new"))
        .otherwise(F.col("_old"))
    )
    return joined.select(pick.alias("_row")).select("_row.*")


def delete_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is not true; a NULL predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def delete_null_rows(df: DataFrame, columns: list[str], conjunction: str = "or") -> DataFrame:
    """Rows kept after deleting those with NULL in any (``or``) or all (``and``) columns."""
    return df.filter(~null_test(columns, conjunction))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest by ``order``.

    Rows that tie on key and order must be identical copies; they collapse to
    one. Implemented as ``max_by`` over a struct, an aggregation with map-side
    partial results, so a key with many revisions or copies never gathers in
    one task's memory. The ordering is itself a struct, so a NULL order value
    sorts lowest instead of hiding its row: a key whose rows all lack an order
    value still keeps one of them.
    """
    cols = df.columns
    order_col = F.struct(*[F.col(c) for c in order])
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order_col).alias("_row"))
    return agg.select("_row.*")
