"""Warehouse datasets: how each source becomes its keyed warehouse table.

A :class:`Dataset` names the source tables, the conversion from source rows
to warehouse rows, the key, how repeated rows collapse, and the storage
layout. The sync dataflows in :mod:`tidemark.plans.sync` run any dataset in
any of its refresh modes; nothing here reads or writes by itself.

Conversions are single projections of built-in column expressions, so the
whole conversion stays inside one whole-stage-codegen span.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from tidemark.functions.cleaning import restrict_domain
from tidemark.functions.dates import packed_day_to_date, packed_to_timestamp, parse_day_text
from tidemark.functions.keys import composite_key, key_part
from tidemark.operators.merge import delete_null_rows, latest_per_key
from tidemark.sources.tables import Layout, Table, by_year, clustered

Convert = Callable[[Mapping[str, DataFrame]], DataFrame]

_TS = TimestampNTZType()
_DATE = DateType()


@dataclass(frozen=True)
class Dataset:
    """A warehouse table and how it is derived from its sources.

    ``watermark`` is the column that orders changes (a modification time or a
    business date), ``source_watermark`` its name in the driving source when
    that differs; ``latest_by`` collapses revisions of one key to the
    greatest by those columns, otherwise exact copies collapse and two
    different rows with one key fail the load. A NULL key part fails the load
    too, unless ``drop_null_keys`` says that such rows are removed and counted.
    """

    name: str
    sources: tuple[str, ...]
    convert: Convert
    key: tuple[str, ...]
    layout: Layout = field(default_factory=Layout)
    watermark: str | None = None
    latest_by: tuple[str, ...] | None = None
    drop_null_keys: bool = False
    source_watermark: str | None = None

    @property
    def raw_watermark(self) -> str | None:
        """The driving source's column that orders changes, before conversion."""
        return self.source_watermark or self.watermark

    def table(self, path: str) -> Table:
        """The dataset's table at ``path``, with notes on its keys and watermark."""
        return Table(path, self.layout, self.key, self.watermark)

    def rows(self, sources: Mapping[str, DataFrame], null_keys: Observation | None = None, columns: tuple[str, ...] = ()) -> DataFrame:
        """Converted rows, one row per key (revisions collapsed); NULL keys are removed if the dataset says so.

        With ``null_keys``, the number of converted rows with a NULL key part
        is observed as ``removed`` while the rows are computed, without a pass
        of its own. ``columns`` keeps only these, the key and the order of
        revisions, so that scans and shuffles carry no others.
        """
        conv = self.convert(sources)
        if columns:
            conv = conv.select(*dict.fromkeys((*self.key, *columns, *(self.latest_by or ()))))
        if null_keys is not None:
            conv = conv.observe(null_keys, F.sum(F.when(self._null_key(), 1).otherwise(0)).alias("removed"))
        if self.latest_by:
            return latest_per_key(delete_null_rows(conv, list(self.key)) if self.drop_null_keys else conv, list(self.key), list(self.latest_by))
        # All columns but the key travel as one value: it is converted once and then copied and compared as bytes, not column by column.
        others = [c for c in conv.columns if c not in self.key]
        whole = conv.select(*self.key, *([F.struct(*others).alias("_others")] if others else []))
        if self.drop_null_keys:
            whole = delete_null_rows(whole, list(self.key))
        # Copies share their key: after a shuffle by it they are found in parts that fit in memory, not in each task's whole input.
        once = whole.repartition(*self.key).distinct()
        return once.select(*(c if c in self.key else F.col(f"_others.{c}") for c in conv.columns))

    def _null_key(self) -> Column:
        cond = F.lit(False)
        for k in self.key:
            cond = cond | F.col(k).isNull()
        return cond

    def null_key_rows(self, sources: Mapping[str, DataFrame]) -> DataFrame:
        """Converted rows whose key has a NULL part; they are removed from loads."""
        return self.convert(sources).filter(self._null_key())


def _one(sources: Mapping[str, DataFrame], name: str) -> DataFrame:
    return sources[name]


# --- funds -----------------------------------------------------------------

PRODUCT_COLUMNS = (
    "product_num", "product_id", "product_name", "product_full_name", "institution_id", "product_type",
    "open_date", "end_date", "currency_id_list", "exch_id_list", "product_status", "memo", "input_time",
    "nav", "current_asset",
)


def convert_products(sources: Mapping[str, DataFrame]) -> DataFrame:
    """The fund master as given: every column keeps its name, type and value."""
    return _one(sources, "fund_products").select(*PRODUCT_COLUMNS)


PRODUCTS = Dataset(
    name="products",
    sources=("fund_products",),
    convert=convert_products,
    key=("product_num",),
)


VALUATION_COLUMNS = (
    "object_id", "product_num", "product_id", "product_name", "trade_date", "is_fund_open_day",
    "assets_total_value", "net_value", "unit_net_value", "total_unit_net_value", "stock_value",
)


def convert_valuations(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Packed ``yyyyMMdd`` trade dates parsed; key ``product_num-yyyy-MM-dd``."""
    raw = _one(sources, "fund_valuations")
    day = packed_day_to_date("trade_date")
    replaced = {"trade_date": day}
    cols = [replaced.get(c, F.col(c)).alias(c) for c in VALUATION_COLUMNS[1:]]
    return raw.select(
        composite_key(F.col("product_num"), key_part(day, _DATE)).alias("object_id"), *cols
    )


VALUATIONS = Dataset(
    name="product_valuation",
    sources=("fund_valuations",),
    convert=convert_valuations,
    key=("object_id",),
    layout=by_year("trade_date", "trade_date", "product_num"),
    watermark="trade_date",
    drop_null_keys=True,
)


POSITION_COLUMNS = (
    "object_id", "trade_date", "product_num", "product_name", "product_account_type", "exch_id", "stock_id",
    "stock_name", "stock_type", "bs_flag", "hedge_flag", "suspended_flag", "previous_qty", "post_qty",
    "cost_price", "close_price", "stock_value", "today_pnl", "float_pnl",
)

# Suspension flags kept as given; any other value is replaced by the default.
SUSPENDED_FLAGS = ("F", "N", "T", "Y", "0")
SUSPENDED_DEFAULT = "0"

POSITION_KEY_PARTS = (
    "trade_date", "product_num", "product_account_type", "exch_id", "stock_id", "bs_flag", "hedge_flag",
)


def convert_positions(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Packed instants parsed, suspension flag cleaned, seven-part composite key."""
    raw = _one(sources, "fund_positions")
    ts = packed_to_timestamp("trade_date")
    replaced = {
        "trade_date": ts,
        "suspended_flag": restrict_domain("suspended_flag", SUSPENDED_FLAGS, SUSPENDED_DEFAULT),
    }
    parts = [key_part(ts, _TS) if p == "trade_date" else F.col(p) for p in POSITION_KEY_PARTS]
    return raw.select(
        composite_key(*parts).alias("object_id"),
        *[replaced.get(c, F.col(c)).alias(c) for c in POSITION_COLUMNS[1:]],
    )


LEDGER_COLUMNS = (
    "object_id", "accounting_period", "trade_date", "product_num", "subject_id", "subject_name",
    "previous_qty", "post_qty", "previous_amt", "post_amt", "debit_amt", "credit_amt", "asset_flag",
    "product_name", "nav", "post_asset",
)


def convert_ledger(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Ledger rows with parsed instants, the fund's current name, NAV and assets, and a key.

    The fund master is one row per fund and is joined by number; its values are
    the master's current ones, not as of the ledger row's date.
    """
    ledger = _one(sources, "fund_ledger").distinct()
    products = _one(sources, "fund_products").select(
        "product_num", "product_name", "nav", F.col("current_asset").alias("post_asset")
    )
    joined = ledger.join(products, "product_num", "left")
    ts = packed_to_timestamp("trade_date")
    return joined.select(
        composite_key(key_part(ts, _TS), F.col("product_num"), F.col("subject_id")).alias("object_id"),
        "accounting_period",
        ts.alias("trade_date"),
        *LEDGER_COLUMNS[3:],
    )


LEDGER = Dataset(
    name="product_ledger",
    sources=("fund_ledger", "fund_products"),
    convert=convert_ledger,
    key=("object_id",),
    layout=by_year("trade_date", "trade_date", "product_num"),
    watermark="trade_date",
    drop_null_keys=True,
)

POSITIONS = Dataset(
    name="product_positions",
    sources=("fund_positions",),
    convert=convert_positions,
    key=("object_id",),
    layout=by_year("trade_date", "trade_date", "product_num"),
    watermark="trade_date",
    drop_null_keys=True,
)


# --- market ----------------------------------------------------------------

PRICE_COLUMNS = (
    "object_id", "symbol", "trade_date", "currency", "pre_close", "open_price", "high_price", "low_price",
    "close_price", "pct_change", "volume", "amount", "adj_factor", "trade_status", "update_date",
)


def convert_prices(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Daily prices with ``yyyyMMdd`` trade dates parsed; all else passes through."""
    raw = _one(sources, "eod_prices")
    return raw.select(*[parse_day_text(c).alias(c) if c == "trade_date" else F.col(c) for c in PRICE_COLUMNS])


PRICES = Dataset(
    name="stock_prices",
    sources=("eod_prices",),
    convert=convert_prices,
    key=("object_id",),
    layout=by_year("trade_date", "symbol", "trade_date", name="trade_year"),
    watermark="update_date",
    latest_by=("update_date",),
)

INCOME_COLUMNS = (
    "object_id", "symbol", "ann_date", "report_period", "statement_type", "currency", "tot_oper_rev",
    "oper_rev", "oper_cost", "oper_profit", "tot_profit", "net_profit", "net_profit_parent", "eps_basic",
    "update_date",
)


def convert_income(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Income statements as given; announcement and period dates stay text."""
    return _one(sources, "income_statements").select(*INCOME_COLUMNS)


INCOME = Dataset(
    name="income",
    sources=("income_statements",),
    convert=convert_income,
    key=("object_id",),
    layout=Layout(
        partition_col="report_year",
        partition_expr=lambda: F.substring("report_period", 1, 4).cast("int"),
        sort_by=("report_period", "symbol"),
    ),
    watermark="update_date",
    latest_by=("update_date",),
)


CALENDAR_COLUMNS = ("object_id", "trade_date", "exchange", "update_date")


def convert_calendar(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Trading days per exchange with ``yyyyMMdd`` text parsed; bad dates become NULL."""
    raw = _one(sources, "trade_calendar")
    return raw.select("object_id", parse_day_text("trade_date").alias("trade_date"), "exchange", "update_date")


CALENDAR = Dataset(
    name="calendar",
    sources=("trade_calendar",),
    convert=convert_calendar,
    key=("object_id",),
    layout=clustered("exchange", "trade_date"),
    watermark="update_date",
)


SECURITY_INDUSTRY_COLUMNS = (
    "object_id", "object_id_security", "object_id_assignment", "object_id_industry", "symbol", "name",
    "company_name", "company_name_eng", "exchange", "list_board", "list_date", "delist_date", "industry_code",
    "entry_date", "remove_date", "cur_sign", "industry_name", "industry_level", "update_date",
)


def convert_security_industry(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Securities with their industry assignments and the industries' names and levels.

    Only complete matches are kept: a security without an assignment, or an
    assignment whose code is unknown, gives no row. Both joins are inner joins
    on exact text; the industry tree has a fixed, small size.
    """
    sec = _one(sources, "securities").alias("s")
    asg = _one(sources, "industry_assignments").distinct().alias("a")
    ind = _one(sources, "industry_codes").alias("i")
    j = sec.join(asg, F.col("s.symbol") == F.col("a.symbol")).join(
        ind, F.col("a.industry_code") == F.col("i.industry_code")
    )
    return j.select(
        composite_key("s.object_id", "a.object_id", "i.object_id").alias("object_id"),
        F.col("s.object_id").alias("object_id_security"),
        F.col("a.object_id").alias("object_id_assignment"),
        F.col("i.object_id").alias("object_id_industry"),
        F.col("s.symbol"), F.col("s.name"), F.col("s.company_name"), F.col("s.company_name_eng"),
        F.col("s.exchange"), F.col("s.list_board"),
        parse_day_text("s.list_date").alias("list_date"),
        parse_day_text("s.delist_date").alias("delist_date"),
        F.col("a.industry_code"),
        parse_day_text("a.entry_date").alias("entry_date"),
        parse_day_text("a.remove_date").alias("remove_date"),
        F.col("a.cur_sign"),
        F.col("i.industry_name"), F.col("i.industry_level"),
        F.col("s.update_date"),
    )


SECURITY_INDUSTRY = Dataset(
    name="security_industry",
    sources=("securities", "industry_assignments", "industry_codes"),
    convert=convert_security_industry,
    key=("object_id",),
    watermark="update_date",
)


SECURITY_SECTOR_COLUMNS = (
    "object_id", "object_id_security", "object_id_member", "object_id_industry", "symbol", "name", "exchange",
    "list_board", "list_date", "delist_date", "index_symbol", "entry_date", "remove_date", "cur_sign",
    "industry_code", "industry_name", "update_date",
)


def convert_security_sector(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Securities with the sector industry found through sector-index membership.

    A membership counts when its index tracks an industry (the industry's
    ``sector_index_symbol``); only complete matches are kept.
    """
    sec = _one(sources, "securities").alias("s")
    mem = _one(sources, "index_members").distinct().alias("m")
    ind = _one(sources, "industry_codes").filter(F.col("sector_index_symbol").isNotNull()).alias("i")
    j = sec.join(mem, F.col("s.symbol") == F.col("m.symbol")).join(
        ind, F.col("m.index_symbol") == F.col("i.sector_index_symbol")
    )
    return j.select(
        composite_key("s.object_id", "m.object_id", "i.object_id").alias("object_id"),
        F.col("s.object_id").alias("object_id_security"),
        F.col("m.object_id").alias("object_id_member"),
        F.col("i.object_id").alias("object_id_industry"),
        F.col("s.symbol"), F.col("s.name"), F.col("s.exchange"), F.col("s.list_board"),
        parse_day_text("s.list_date").alias("list_date"),
        parse_day_text("s.delist_date").alias("delist_date"),
        F.col("m.index_symbol"),
        parse_day_text("m.in_date").alias("entry_date"),
        parse_day_text("m.out_date").alias("remove_date"),
        F.col("m.cur_sign"),
        F.col("i.industry_code"), F.col("i.industry_name"),
        F.col("s.update_date"),
    )


SECURITY_SECTOR = Dataset(
    name="security_sector",
    sources=("securities", "index_members", "industry_codes"),
    convert=convert_security_sector,
    key=("object_id",),
    watermark="update_date",
)


INDEX_MEMBER_COLUMNS = (
    "object_id", "index_symbol", "symbol", "in_date", "out_date", "cur_sign", "update_date", "index_abbr",
    "index_name", "family", "exchange", "base_period", "base_point", "list_date", "weights_rule", "publisher",
    "index_intro", "expire_date", "description_update_date",
)


def index_members_converter(family: str | None) -> Convert:
    """Index constituents with each index's description; ``family`` limits the indexes.

    With no family every member is kept, described or not. With a family,
    members of indexes described as that family are kept. Descriptions are
    one row per index and the table has a fixed size.
    """

    def convert(sources: Mapping[str, DataFrame]) -> DataFrame:
        mem = _one(sources, "index_members").distinct().alias("m")
        desc = _one(sources, "index_descriptions")
        if family is not None:
            desc = desc.filter(F.col("family") == F.lit(family))
        d = desc.alias("d")
        how = "left" if family is None else "inner"
        j = mem.join(d, F.col("m.index_symbol") == F.col("d.index_symbol"), how)
        return j.select(
            F.col("m.object_id"), F.col("m.index_symbol"), F.col("m.symbol"),
            parse_day_text("m.in_date").alias("in_date"),
            parse_day_text("m.out_date").alias("out_date"),
            F.col("m.cur_sign"), F.col("m.update_date"),
            F.col("d.index_abbr"), F.col("d.index_name"), F.col("d.family"), F.col("d.exchange"),
            F.col("d.base_period"), F.col("d.base_point"), F.col("d.list_date"), F.col("d.weights_rule"),
            F.col("d.publisher"), F.col("d.index_intro"),
            parse_day_text("d.expire_date").alias("expire_date"),
            F.col("d.update_date").alias("description_update_date"),
        )

    return convert


def index_members_dataset(family: str | None) -> Dataset:
    return Dataset(
        name=f"{family}_index_members" if family else "index_members",
        sources=("index_members", "index_descriptions"),
        convert=index_members_converter(family),
        key=("object_id",),
        layout=clustered("index_symbol", "symbol"),
        watermark="update_date",
    )


INDEX_MEMBERS = index_members_dataset(None)
SECTOR_INDEX_MEMBERS = index_members_dataset("sector")
INDUSTRY_INDEX_MEMBERS = index_members_dataset("industry")
