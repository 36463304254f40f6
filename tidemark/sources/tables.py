"""Warehouse tables stored as Parquet directories, and the ways they change.

A :class:`Table` is a path plus a :class:`Layout`. The layout clusters rows for
lookups: rows are partitioned and sorted by the layout's columns before they
are written, so Parquet min/max statistics let date and entity filters skip
row groups, and an optional derived partition column (a year, for instance)
lets a keyed merge rewrite only the partitions it touches.

Every change is written in full beside the table before the table changes:

* ``create_table`` writes to a fresh staging folder, checks it, then renames
  the folder into place; nothing appears at the target if a check fails.
* ``replace_table``, ``upsert_table``, ``delete_from_table`` and
  ``append_to_table`` stage the new table, the changed partitions or the new
  files, rename the staged folder to ``<path>.__pending_<kind>``, and then move
  its parts into place one by one. If a run stops in between, the next run that
  looks at the table finds that folder and moves the rest first.

Nothing here deletes a path it did not create in the same run: folders that a
change replaces are moved to ``<path>.__retired_<id>``, for their owner to remove.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.functions.cleaning import null_test
from tidemark.operators.merge import merge_rows, require_unique_keys
from tidemark.sources import fs
from tidemark.sources.folder_notes import Notes, folders_that_may_hold, read_notes, write_notes


class TableExistsError(RuntimeError):
    """A first load found its target already present."""


class TableMissingError(RuntimeError):
    """An incremental job found no target to change."""


@dataclass(frozen=True)
class Layout:
    """Storage layout of a table.

    ``partition_col`` names a stored integer column derived from each row by
    ``partition_expr`` (for example the year of a date); it is written as a
    folder level and is not part of the table's own columns. ``sort_by`` lists
    the columns rows are clustered and sorted by inside each folder.
    """

    partition_col: str | None = None
    partition_expr: Callable[[], Column] | None = None
    sort_by: tuple[str, ...] = ()

    def with_partition(self, df: DataFrame) -> DataFrame:
        if self.partition_col is None:
            return df
        return df.withColumn(self.partition_col, self.partition_expr().cast("int"))


def by_year(date_col: str, *sort_by: str, name: str | None = None) -> Layout:
    """Folders by the year of ``date_col`` (NULL dates in a folder of their own)."""
    return Layout(
        partition_col=name or f"{date_col}_year",
        partition_expr=lambda: F.year(F.col(date_col)),
        sort_by=tuple(sort_by),
    )


def clustered(*sort_by: str) -> Layout:
    """No folders; files range-clustered and sorted by ``sort_by``."""
    return Layout(sort_by=tuple(sort_by))


@dataclass(frozen=True)
class Table:
    """``keys`` and ``mark``, the column that orders changes, are noted for each folder as it is written."""

    path: str
    layout: Layout = field(default_factory=Layout)
    keys: tuple[str, ...] = ()
    mark: str | None = None

    def exists(self, spark: SparkSession) -> bool:
        """Whether the table is there, once a change that an earlier run left unfinished is finished."""
        finish_change(spark, self)
        return fs.exists(spark, self.path)

    def read_stored(self, spark: SparkSession) -> DataFrame:
        """All stored columns, the layout's partition column included."""
        return spark.read.parquet(self.path)

    def notes(self, spark: SparkSession) -> Notes | None:
        return read_notes(spark, self.path, self.layout.partition_col) if self.keys and self.layout.partition_col else None

    def where_keys_may_be(self, spark: SparkSession, delta: DataFrame, keys: list[str]) -> DataFrame:
        """The stored rows of all folders that may hold a key of ``delta``."""
        stored = self.read_stored(spark)
        notes = self.notes(spark) if list(self.keys) == keys else None
        if notes is None:
            return stored
        wanted = delta.select(*(F.col(k).cast(stored.schema[k].dataType) for k in keys))
        return stored.where(self._folders(folders_that_may_hold(notes, wanted, keys)))

    def highest(self, spark: SparkSession, column: str) -> Any:
        """The greatest stored value of ``column``: noted for ``mark``, so that only folders without notes are read."""
        notes = self.notes(spark) if column == self.mark else None
        if notes is None:
            return self.read_stored(spark).agg(F.max(column)).first()[0]
        found = list(notes.marks.values())
        if unknown := notes.folders - notes.marks.keys():
            found += self.read_stored(spark).where(self._folders(unknown)).agg(F.max(column)).first()
        return max((m for m in found if m is not None), default=None)

    def _folders(self, names: Iterable[str]) -> Column:
        values = [n.split("=", 1)[1] for n in names]
        return _partition_filter(self.layout.partition_col, [None if v == NULL_PARTITION else int(v) for v in values])

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's own columns."""
        df = self.read_stored(spark)
        if self.layout.partition_col and self.layout.partition_col in df.columns:
            df = df.drop(self.layout.partition_col)
        return df


@dataclass(frozen=True)
class MergeResult:
    """What a keyed merge did: keys new to the table, and keys it already held."""

    inserted: int
    matched: int


# Most rows in one written file, so files stay a bounded size however large a load is.
MAX_RECORDS_PER_FILE = 5_000_000


def _write(df: DataFrame, path: str, layout: Layout, max_records: int | None = None) -> None:
    """Write rows laid out by ``layout``.

    Each task gets a range of all layout columns together and sorts it, so the files of
    a folder cover ranges that do not overlap and lookups skip all but one or two. A hot
    value of the first columns is split by the others. Spark samples the rows for the
    limits of the ranges, which runs the steps after the input's last shuffle twice.
    """
    out = layout.with_partition(df)
    order = ([layout.partition_col] if layout.partition_col else []) + list(layout.sort_by)
    if order:
        out = out.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = out.write.mode("errorifexists").option("maxRecordsPerFile", max_records or MAX_RECORDS_PER_FILE)
    if layout.partition_col:
        writer = writer.partitionBy(layout.partition_col)
    writer.parquet(path)


def observed(observation: Observation, name: str) -> int:
    """A count observed during a write that succeeded; 0 where Spark left the step out because it had no rows."""
    try:
        return int(observation.get[name] or 0)
    except Py4JJavaError:
        return 0


def _stage(spark: SparkSession, rows: DataFrame, table: Table, max_records: int | None = None) -> str:
    """Write ``rows`` and their notes to a new folder beside the table."""
    staging = fs.sibling(table.path, "staging")
    _write(rows, staging, table.layout, max_records)
    if table.keys and table.layout.partition_col:
        write_notes(spark, staging, table.layout.with_partition(rows).schema, table.layout.partition_col, list(table.keys), table.mark)
    return staging


# Folder name Spark gives the partition of NULL values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _ensure_readable(spark: SparkSession, df: DataFrame, path: str, layout: Layout) -> None:
    """Give an empty partitioned table a zero-row file, so its schema can be read.

    Spark writes no file for a partitioned write of no rows. A zero-row file in
    the NULL partition's folder carries the schema and adds no row.
    """
    if layout.partition_col is None:
        return
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        df.limit(0).write.mode("overwrite").parquet(f"{path}/{layout.partition_col}={NULL_PARTITION}")


def _read_plain(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    df = spark.read.parquet(path)
    if layout.partition_col and layout.partition_col in df.columns:
        df = df.drop(layout.partition_col)
    return df


def create_table(
    spark: SparkSession,
    df: DataFrame,
    table: Table,
    check: Callable[[DataFrame], None] | None = None,
    max_records_per_file: int | None = None,
) -> Table:
    """First load: fail if the target exists; stage, check, then publish by rename."""
    if table.exists(spark):
        raise TableExistsError(f"target already exists: {table.path}")
    staging = _stage(spark, df, table, max_records_per_file)
    _ensure_readable(spark, df, staging, table.layout)
    try:
        if check is not None:
            check(_read_plain(spark, staging, table.layout))
    except Exception:
        fs.delete_own(spark, staging)
        raise
    if table.exists(spark):
        fs.delete_own(spark, staging)
        raise TableExistsError(f"target appeared during the load: {table.path}")
    fs.rename(spark, staging, table.path)
    return table


#: What a staged change replaces or adds: the whole table, some of its partitions, or files.
_CHANGES = ("table", "partitions", "files")


def finish_change(spark: SparkSession, table: Table) -> list[str]:
    """Move what a staged change still holds into place; does nothing if there is none.

    A part that is still staged has not replaced its old version, so each step
    can be told from the folders alone and a change can be resumed at any step.
    Returns the staging folders left over, which hold no rows.
    """
    empty = []
    for kind in _CHANGES:
        pending = f"{table.path}.__pending_{kind}"
        if not fs.exists(spark, pending):
            continue
        retired = fs.sibling(table.path, "retired")
        if kind == "table":
            if fs.exists(spark, table.path):
                fs.rename(spark, table.path, retired)
            fs.rename(spark, pending, table.path)
        else:
            for name in fs.children(spark, pending):
                here, there = f"{pending}/{name}", f"{table.path}/{name}"
                if kind == "partitions":
                    if fs.exists(spark, there):
                        fs.make_folder(spark, retired)
                        fs.rename(spark, there, f"{retired}/{name}")
                    fs.rename(spark, here, there)
                elif table.layout.partition_col:
                    fs.make_folder(spark, there)
                    for part in fs.children(spark, here):
                        fs.rename(spark, f"{here}/{part}", f"{there}/{part}")
                else:
                    fs.rename(spark, here, there)
            empty.append(fs.sibling(table.path, "finished"))
            fs.rename(spark, pending, empty[-1])
        spark.catalog.refreshByPath(table.path)
    return empty


def _publish(spark: SparkSession, table: Table, staging: str, kind: str) -> None:
    """From here on the staged change counts: it will be finished even if this run stops."""
    fs.rename(spark, staging, f"{table.path}.__pending_{kind}")
    for folder in finish_change(spark, table):
        fs.delete_own(spark, folder)


def _publish_partitions(spark: SparkSession, table: Table, rows: DataFrame, affected: list) -> None:
    """Replace the ``affected`` partitions by ``rows``; one without rows gets an empty file."""
    staging, pcol = _stage(spark, rows, table), table.layout.partition_col
    names = {f"{pcol}={NULL_PARTITION if v is None else v}" for v in affected}
    for name in names - set(fs.children(spark, staging)):
        rows.limit(0).write.parquet(f"{staging}/{name}")
    _publish(spark, table, staging, "partitions")


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    table: Table,
    check: Callable[[DataFrame], None] | None = None,
) -> Table:
    """Full refresh: the target becomes exactly ``df``.

    The new rows are written once, beside the table, and checked; a failure
    while reading or converting the source, or a failed check, leaves the old
    target intact. The new folder then takes the old one's place. A change that an
    earlier run left unfinished is finished first, so it can't come back later.
    """
    finish_change(spark, table)
    staging = _stage(spark, df, table)
    _ensure_readable(spark, df, staging, table.layout)
    try:
        if check is not None:
            check(_read_plain(spark, staging, table.layout))
    except Exception:
        fs.delete_own(spark, staging)
        raise
    _publish(spark, table, staging, "table")
    return table


def _partition_filter(col: str, values: list) -> Column:
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def upsert_table(
    spark: SparkSession,
    table: Table,
    delta: DataFrame,
    keys: list[str],
    how: str = "update",
    condition: Callable[[Column, Column], Column] | None = None,
    delta_is_unique: bool = False,
) -> MergeResult:
    """Keyed merge of ``delta`` into an existing table.

    ``how`` is ``update`` (insert new keys, replace matches in full),
    ``ignore`` (insert new keys, keep matches) or ``conditional`` (replace a
    match only where ``condition(old, new)`` is true; a NULL result keeps the
    old row). ``delta`` must hold each key once and no NULL key part; this is
    checked; ``delta_is_unique`` says that the caller collapsed it to one row a key.

    Keys are looked up only in partitions whose notes say that they may hold
    one. Only partitions that receive delta rows or hold a matched key are
    rewritten; the rest of the table is untouched.
    """
    if not table.exists(spark):
        raise TableMissingError(f"target is missing: {table.path}")
    # The delta feeds several passes below; keep it after its first computation
    # so the source is read and converted once. Its lineage is short, so a lost
    # executor's blocks are simply recomputed.
    delta = delta.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _upsert_persisted(spark, table, delta, keys, how, condition, delta_is_unique)
    finally:
        delta.unpersist()


# Rows of a table up to which a merge reads all stored keys, as asking the folders' notes takes longer.
LOOKUP_ROWS = 1_000_000

# Largest merge source, in rows, whose keys are broadcast to every task of a merge.
BROADCAST_DELTA_ROWS = 2_000_000


def _upsert_persisted(spark, table, delta, keys, how, condition, delta_is_unique) -> MergeResult:
    if not delta_is_unique:
        require_unique_keys(delta, keys, what="merge source")
    layout = table.layout
    stored = table.read_stored(spark)
    # A small delta's keys go to every task, so the target's key column is
    # scanned in place and never shuffled; a large delta falls back to a
    # shuffle join.
    n_delta, n_null = delta.agg(F.count("*"), F.count_if(null_test(keys, "or"))).first()
    if n_null:
        require_unique_keys(delta, keys, what="merge source")
    small = n_delta <= BROADCAST_DELTA_ROWS

    if layout.partition_col is None:
        delta_keys = F.broadcast(delta.select(*keys)) if small else delta.select(*keys)
        matched = stored.join(delta_keys, keys, "left_semi").count()
        inserted = n_delta - matched
        merged = merge_rows(stored, delta, keys, how=how, condition=condition, broadcast_source=small)
        replace_table(spark, merged, table)
        return MergeResult(inserted=inserted, matched=matched)

    # One aggregation gives, per partition, its stored rows, how many of them
    # the delta matches, and how many delta rows land in it.
    pcol = layout.partition_col
    zero = F.lit(0).cast("long")
    hits = delta.select(*keys, F.lit(1).cast("long").alias("_hit"))
    notes = table.notes(spark)
    few = notes is not None and not notes.folders - notes.blocks.keys() and notes.rows <= LOOKUP_ROWS
    target_side = (
        (stored if few else table.where_keys_may_be(spark, delta, keys)).select(*keys, pcol)
        .join(F.broadcast(hits) if small else hits, keys, "left")
        .select(pcol, F.lit(1).cast("long").alias("n"), F.coalesce("_hit", zero).alias("hits"), zero.alias("d"))
    )
    delta_side = layout.with_partition(delta).select(
        pcol, zero.alias("n"), zero.alias("hits"), F.lit(1).cast("long").alias("d")
    )
    stats = (
        target_side.unionByName(delta_side)
        .groupBy(pcol)
        .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"), F.sum("d").alias("d"))
        .filter((F.col("hits") > 0) | (F.col("d") > 0))
        .collect()
    )
    matched = sum(r["hits"] for r in stats)
    inserted = sum(r["d"] for r in stats) - matched
    affected = [r[pcol] for r in stats]
    if not affected:
        return MergeResult(inserted=0, matched=0)
    scope = stored.filter(_partition_filter(pcol, affected)).drop(pcol)
    merged = merge_rows(scope, delta, keys, how=how, condition=condition, broadcast_source=small)
    _publish_partitions(spark, table, merged, affected)
    return MergeResult(inserted=inserted, matched=matched)


def delete_from_table(spark: SparkSession, table: Table, predicate: Column) -> int:
    """Delete rows where ``predicate`` is true; NULL keeps the row. Returns the count deleted.

    An unpartitioned table is rewritten through a staged copy, with the count
    observed while the copy is written. On a partitioned table one aggregation
    (reading only the partition column and the predicate's columns) finds the
    partitions holding deleted rows and their counts, and only those
    partitions are rewritten.
    """
    if not table.exists(spark):
        raise TableMissingError(f"target is missing: {table.path}")
    doomed = F.coalesce(predicate, F.lit(False))
    layout = table.layout
    stored = table.read_stored(spark)
    obs = Observation("deleted")
    if layout.partition_col is None:
        kept = (
            stored.observe(obs, F.sum(F.when(doomed, 1).otherwise(0)).alias("deleted"))
            .filter(~doomed)
        )
        replace_table(spark, kept, table)
        return observed(obs, "deleted")

    pcol = layout.partition_col
    stats = (
        stored.groupBy(pcol)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(doomed, 1).otherwise(0)).alias("gone"))
        .filter(F.col("gone") > 0)
        .collect()
    )
    if not stats:
        return 0
    deleted = sum(r["gone"] for r in stats)
    affected = [r[pcol] for r in stats]
    kept = stored.filter(_partition_filter(pcol, affected)).filter(~doomed).drop(pcol)
    _publish_partitions(spark, table, kept, affected)
    return deleted


def append_to_table(
    spark: SparkSession, table: Table, rows: DataFrame, max_records_per_file: int | None = None
) -> None:
    """Append rows; the caller is responsible for key collisions."""
    if not table.exists(spark):
        raise TableMissingError(f"target is missing: {table.path}")
    _publish(spark, table, _stage(spark, rows, table, max_records_per_file), "files")


def write_with_mode(spark: SparkSession, table: Table, rows: DataFrame, mode: str) -> str:
    """Write a batch to a table in one of Spark's save modes and say what happened.

    Returns ``written``, ``skipped`` (``ignore`` with an existing target) or
    ``error`` (``errorifexists`` with an existing target, which stays as it was).
    ``overwrite`` is staged so a failing batch cannot empty the target.
    """
    mode = mode.lower()
    if mode not in ("append", "overwrite", "errorifexists", "ignore"):
        raise ValueError(f"unknown save mode: {mode}")
    present = table.exists(spark)
    if mode == "append":
        if present:
            append_to_table(spark, table, rows)
        else:
            create_table(spark, rows, table)
        return "written"
    if mode == "overwrite":
        replace_table(spark, rows, table)
        return "written"
    if present:
        return "error" if mode == "errorifexists" else "skipped"
    try:
        create_table(spark, rows, table)
    except (TableExistsError, AnalysisException):
        return "error" if mode == "errorifexists" else "skipped"
    return "written"
