"""Maintenance jobs on stored tables: integrity reports, deletes, schema changes and codecs.

Functions that take a :class:`Table` change it where it is stored and return
how many rows that touched. The jobs over a folder of source tables store the
source first and change that copy, so the source stays as it was.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import fill_nulls as fill_nulls_op
from tidemark.functions.cleaning import null_test
from tidemark.functions.dates import (
    date_to_packed as date_to_packed_expr,
    day_back,
    day_start,
    format_day,
    packed_day_to_date,
    parse_day_text,
    timestamp_to_packed as timestamp_to_packed_expr,
)
from tidemark.operators.integrity import (
    conform_schema as conform_schema_op,
    foreign_key_violations,
    primary_key_violations,
    unique_violations,
)
from tidemark.operators.merge import require_unique_keys
from tidemark.plans.market import calendar_rows
from tidemark.sources.fs import scratch_path
from tidemark.sources.raw import read_source
from tidemark.sources.scan import range_pieces
from tidemark.sources.tables import Table, create_table, delete_from_table, observed, replace_table

log = logging.getLogger(__name__)

LEDGER_KEY = ["trade_date", "product_num", "subject_id"]
POSITION_NATURAL_KEY = [
    "trade_date", "product_num", "product_account_type", "exch_id", "stock_id", "bs_flag", "hedge_flag",
]


# --- integrity reports -----------------------------------------------------------


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL or repeated ledger keys ``(trade_date, product_num, subject_id)``, with counts."""
    return primary_key_violations(read_source(spark, base_dir, "fund_ledger"), LEDGER_KEY).select(
        *LEDGER_KEY, "n", "reason"
    )


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated complete natural keys of the holdings source, with counts."""
    return unique_violations(read_source(spark, base_dir, "fund_positions"), POSITION_NATURAL_KEY)


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fund numbers of holdings that have no fund in the fund master, with row counts."""
    return foreign_key_violations(
        read_source(spark, base_dir, "fund_positions"), read_source(spark, base_dir, "fund_products"),
        ["product_num"],
    ).select("product_num", "n")


# --- deletes ------------------------------------------------------------------------


def stored_copy(spark: SparkSession, base_dir: str, source: str) -> Table:
    """A source table stored as it is, ready to be changed."""
    return create_table(spark, read_source(spark, base_dir, source), Table(scratch_path(spark, source)))


def cascade_to_children(spark: SparkSession, table: Table, column: str, deleted_parents: DataFrame) -> int:
    """Delete the rows of a stored child table whose ``column`` names a deleted parent; return how many went.

    Rows without a parent stay. The count is observed while the remaining rows are written.
    """
    rows = table.read(spark)
    gone = deleted_parents.select(F.col(column), F.lit(True).alias("_gone")).distinct()
    flagged = rows.join(gone, column, "left").select(*rows.columns, F.col("_gone").isNotNull().alias("_gone"))
    counts = Observation("cascade")
    replace_table(spark, flagged.observe(counts, F.count_if("_gone").alias("deleted")).filter("not _gone").drop("_gone"), table)
    return observed(counts, "deleted")


def delete_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price rows without those of zero volume; NULL volume stays."""
    table = stored_copy(spark, base_dir, "eod_prices")
    log.info("deleted %d prices without volume", delete_from_table(spark, table, F.col("volume") == 0))
    return table.read(spark)


def delete_nulls(spark: SparkSession, base_dir: str, conjunction: str = "or") -> DataFrame:
    """Holdings without the rows whose hedge flag or close price is NULL."""
    table = stored_copy(spark, base_dir, "fund_positions")
    deleted = delete_from_table(spark, table, null_test(["hedge_flag", "close_price"], conjunction))
    log.info("deleted %d holdings with missing values", deleted)
    return table.read(spark)


def propagate_parent_change(spark: SparkSession, base_dir: str, closed_status: int = 4) -> DataFrame:
    """Delete funds with the closed status and, by cascade, their valuation rows.

    Valuations of fund numbers that never had a master row are kept.
    """
    closed = read_source(spark, base_dir, "fund_products").filter(F.col("product_status") == closed_status)
    table = stored_copy(spark, base_dir, "fund_valuations")
    log.info("cascade deleted %d valuation rows", cascade_to_children(spark, table, "product_num", closed))
    return table.read(spark)


# --- schema change --------------------------------------------------------------------


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fund master rewritten: a column renamed, two retyped, one dropped, one added."""
    table = stored_copy(spark, base_dir, "fund_products")
    products = table.read(spark)
    status = F.col("product_status")
    changed = conform_schema_op(
        products,
        rename={"product_full_name": "full_name"},
        retype={"open_date": packed_day_to_date("open_date"), "end_date": packed_day_to_date("end_date")},
        drop=["memo"],
        add={"is_active": F.when(status.isNull(), F.lit(None).cast("boolean")).otherwise(status.isin(1, 2))},
    ).select(
        "product_num", "product_id", "product_name", "full_name", "institution_id", "product_type",
        "open_date", "end_date", "currency_id_list", "exch_id_list", "product_status", "is_active",
        "input_time", "nav", "current_asset",
    )
    return replace_table(spark, changed, table).read(spark)


# --- cleaning and codecs ------------------------------------------------------------------


def fill_nulls(spark: SparkSession, base_dir: str, value: str = "NA") -> DataFrame:
    """Holdings with NULL hedge flag, stock name and suspension flag replaced by a text."""
    return fill_nulls_op(read_source(spark, base_dir, "fund_positions"), value, ["hedge_flag", "stock_name",
                                                                                 "suspended_flag"])


def temporal_to_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each security's listing date as ``yyyy/MM/dd`` text."""
    sec = read_source(spark, base_dir, "securities")
    return sec.select("object_id", format_day(parse_day_text("list_date"), "yyyy/MM/dd").alias("list_date_text"))


def timestamp_to_packed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct price modification time encoded as a ``yyyyMMddHHmmss`` integer."""
    prices = read_source(spark, base_dir, "eod_prices").select("object_id", "update_date").distinct()
    return prices.select("object_id", "update_date", timestamp_to_packed_expr("update_date").alias("packed"))


def date_to_packed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each calendar row's parsed day encoded as a ``yyyyMMdd`` integer."""
    return calendar_rows(spark, base_dir).select(
        "object_id", "trade_date", date_to_packed_expr("trade_date").alias("packed")
    )


def packed_day_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valuation days widened to the packed instant at midnight and narrowed back."""
    days = read_source(spark, base_dir, "fund_valuations").select("product_num", "trade_date").distinct()
    start = day_start("trade_date")
    return days.select("product_num", "trade_date", start.alias("day_start"), day_back(start).alias("day_back"))


# --- range-split scan -------------------------------------------------------------------

# Rows a range piece of the holdings source aims at.
SCAN_PIECE_ROWS = 1_000_000


def partitioned_scan(spark: SparkSession, base_dir: str, piece_rows: int = SCAN_PIECE_ROWS) -> DataFrame:
    """The holdings source split into disjoint ranges of trade date, each row tagged with its piece."""
    return range_pieces(read_source(spark, base_dir, "fund_positions"), "trade_date", piece_rows, "piece")


def execute_once(spark: SparkSession, table: Table, null_parts: list[str], key: list[str]) -> int:
    """Maintenance run on a stored table: delete rows with a NULL key part, then enforce the key.

    Returns how many rows were deleted. Raises :class:`KeyViolation`, changing
    nothing further, if the key is still repeated or NULL afterwards. Running
    it again deletes nothing.
    """
    require_unique_keys(table.read(spark).filter(~null_test(null_parts, "or")), key, what="stored table")
    deleted = delete_from_table(spark, table, null_test(null_parts, "or"))
    log.info("deleted %d rows with a NULL key part", deleted)
    return deleted


def carry_key_changes(spark: SparkSession, table: Table, column: str, changes: DataFrame, default: int = 0) -> tuple[int, int]:
    """Rewrite a stored child table after its parents' keys changed; return how many rows were renumbered and defaulted.

    ``changes`` (old, new) holds one row per changed parent; a NULL ``new``
    means that the parent is gone, and its rows take ``default``. All other
    rows stay, those without a parent included. Each row is judged once, by
    its key before the change.
    """
    rows = table.read(spark)
    joined = rows.join(changes.select(F.col("old").alias(column), F.col("new").alias("_new"), F.lit(True).alias("_changed")), column, "left")
    renumbered, defaulted = F.col("_new").isNotNull(), F.col("_changed").isNotNull() & F.col("_new").isNull()
    counts = Observation("key_changes")
    joined = joined.observe(counts, F.count_if(renumbered).alias("renumbered"), F.count_if(defaulted).alias("defaulted"))
    key = F.when(renumbered, F.col("_new")).when(defaulted, F.lit(default)).otherwise(F.col(column)).cast(rows.schema[column].dataType)
    replace_table(spark, joined.select(*(key.alias(c) if c == column else F.col(c) for c in rows.columns)), table)
    changed = observed(counts, "renumbered"), observed(counts, "defaulted")
    log.info("%s: renumbered %d rows, gave %d rows of removed parents the default", column, *changed)
    return changed
