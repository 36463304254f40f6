"""Key and reference integrity checks, parent-change propagation and schema changes.

Parquet enforces no constraint, so the checks a database would apply at load
time run here as distributed jobs that return the offending values instead of
a yes or no. An empty result means the constraint holds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cleaning import null_test


def primary_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values with a NULL part (reason ``null``) or on several rows (``duplicate``).

    NULLs group as equal; ``n`` is the number of rows holding the value.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn(
            "reason",
            F.when(null_test(keys, "or"), F.lit("null")).when(F.col("n") > 1, F.lit("duplicate")),
        )
        .filter(F.col("reason").isNotNull())
    )


def unique_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``columns`` with no NULL part that occur on more than one row."""
    complete = df.filter(~null_test(columns, "or"))
    return complete.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, child_cols: list[str], parent_cols: list[str] | None = None
) -> DataFrame:
    """Distinct non-NULL child references with no parent row, with their row counts ``n``.

    The child is aggregated first (map-side partial counts), so the anti join
    sees each reference once, however many rows hold it.
    """
    parent_cols = parent_cols or child_cols
    refs = (
        child.filter(~null_test(child_cols, "or"))
        .groupBy(*child_cols)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]).distinct()
    return refs.join(parents, child_cols, "left_anti")


def cascade_delete(
    parent: DataFrame,
    child: DataFrame,
    doomed_parents: Column,
    parent_cols: list[str],
    child_cols: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Delete parents matching ``doomed_parents`` and, by cascade, their children.

    Returns the remaining parent rows and the remaining child rows. Children
    whose reference never had a parent are kept.
    """
    child_cols = child_cols or parent_cols
    gone = (
        parent.filter(F.coalesce(doomed_parents, F.lit(False)))
        .select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)])
        .distinct()
    )
    kept_parents = parent.filter(~F.coalesce(doomed_parents, F.lit(False)))
    kept_children = child.join(gone, child_cols, "left_anti")
    return kept_parents, kept_children


def set_null_on_parent_delete(
    parent: DataFrame, child: DataFrame, doomed_parents: Column, parent_cols: list[str],
    child_cols: list[str] | None = None,
) -> DataFrame:
    """Child rows after a parent delete with ``SET NULL``: orphaned references become NULL."""
    child_cols = child_cols or parent_cols
    gone = (
        parent.filter(F.coalesce(doomed_parents, F.lit(False)))
        .select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)])
        .distinct()
        .withColumn("_gone", F.lit(True))
    )
    flagged = child.join(gone, child_cols, "left")
    return flagged.select(
        *[
            F.when(F.col("_gone"), F.lit(None).cast(child.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in child_cols else F.col(c)
            for c in child.columns
        ]
    )


def restrict_parent_delete(
    parent: DataFrame, child: DataFrame, doomed_parents: Column, parent_cols: list[str],
    child_cols: list[str] | None = None,
) -> None:
    """Raise if a parent about to be deleted still has child rows (``RESTRICT``)."""
    child_cols = child_cols or parent_cols
    gone = parent.filter(F.coalesce(doomed_parents, F.lit(False))).select(
        *[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]
    )
    held = child.select(*child_cols).join(gone, child_cols, "left_semi").limit(1).collect()
    if held:
        raise RuntimeError(f"parent rows still referenced by child rows, e.g. {tuple(held[0])}")


def conform_schema(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    retype: Mapping[str, Column] | None = None,
    drop: list[str] | None = None,
    add: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One projection that renames, retypes, drops and adds columns.

    ``retype`` maps a column to the expression giving its new value (for
    example a parse of packed dates); ``add`` maps new column names to their
    expressions, appended after the existing columns. Callers that need a
    different column order select it afterwards.
    """
    rename = dict(rename or {})
    retype = dict(retype or {})
    drop = set(drop or [])
    add = dict(add or {})
    out: list[Column] = []
    for name in df.columns:
        if name in drop:
            continue
        expr = retype.get(name, F.col(name))
        out.append(expr.alias(rename.get(name, name)))
    for name, expr in add.items():
        out.append(expr.alias(name))
    return df.select(*out)


def table_differences(stored: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """(key, kind, changed_columns) for every record on which two tables of unique keys differ.

    ``kind`` is ``missing`` if only ``source`` has the record, ``extra`` if
    only ``stored`` has it and ``changed`` if both do; ``changed_columns``
    then lists the columns that differ, in table order. NULL equals NULL.
    """
    columns = [c for c in stored.columns if c != key]
    old = stored.select(key, F.struct(*columns).alias("old"))
    new = source.select(key, F.struct(*columns).alias("new"))
    changed = F.concat_ws(",", *(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns))
    kind = F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "extra").when(changed != "", "changed")
    compared = old.join(new, key, "full_outer").select(key, kind.alias("kind"), changed.alias("changed_columns"))
    return compared.where("kind is not null").withColumn("changed_columns", F.when(F.col("kind") == "changed", F.col("changed_columns")))
