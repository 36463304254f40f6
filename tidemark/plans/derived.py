"""Market datasets derived from daily prices and index memberships.

Where a vendor feed is missing or in doubt, market datasets can be computed
from the daily price table itself:

* trading halts: each run of consecutive halted price rows of a security;
* dividend and adjustment events: each day on which a security's cumulative
  adjustment factor changes;
* index levels: daily open, high, low and close of every index, equal-weighted
  over the members valid on the day and chain-linked from the index's base
  point.

Each is a ``Dataset`` (keyed by a record id, refreshed by modification time)
and loads with the same sync dataflows as a vendor table would. Their keys
are built from a non-NULL symbol and a parsed day, so loads skip the pass
that counts NULL keys; the key check on the staged rows still guards them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_day_text
from tidemark.functions.keys import composite_key
from tidemark.operators.merge import latest_per_key
from tidemark.operators.rolling import SeriesSums, count_term, sample_covariance, sample_variance, sum_term
from tidemark.plans.datasets import Dataset, convert_prices
from tidemark.sources.tables import by_year


def _latest_prices(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Latest revision of every price record with a parsed trade date."""
    rows = latest_per_key(convert_prices(sources), ["object_id"], ["update_date"])
    return rows.filter(F.col("trade_date").isNotNull())


def _day_text(col: str) -> F.Column:
    return F.date_format(F.col(col), "yyyyMMdd")


# --- trading halts ------------------------------------------------------------------

SUSPENSION_COLUMNS = (
    "object_id", "symbol", "suspend_date", "suspend_type", "resume_date", "reason", "suspend_days", "update_date",
)

# Price status marking a day without trading, and the halt type recorded for it.
HALTED_STATUS = "halted"
FULL_DAY_HALT = 1


def convert_suspensions(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per run of consecutive halted days of a security (dates as ``yyyyMMdd`` text).

    Runs are found with two row numbers over the security's priced days (all
    rows, and rows of the same halted state), whose difference is constant
    within a run. The resume date is the next priced day after the run, NULL
    while the halt lasts.
    """
    p = _latest_prices(sources).select("object_id", "symbol", "trade_date", "trade_status", "update_date")
    # One row per security and day: the latest modification, then the greatest record id, wins.
    day = p.groupBy("symbol", "trade_date").agg(
        F.max_by("trade_status", F.struct("update_date", "object_id")).alias("status"),
        F.max("update_date").alias("update_date"),
    )
    w = Window.partitionBy("symbol").orderBy("trade_date")
    halted = F.col("status") == F.lit(HALTED_STATUS)
    x = day.select(
        "symbol", "trade_date", "update_date", halted.alias("halted"),
        F.lead("trade_date").over(w).alias("next_day"),
        (F.row_number().over(w) - F.row_number().over(Window.partitionBy("symbol", halted).orderBy("trade_date")))
        .alias("run"),
    ).filter("halted")
    runs = x.groupBy("symbol", "run").agg(
        F.min("trade_date").alias("first_day"),
        F.max_by("next_day", "trade_date").alias("resume"),
        F.count(F.lit(1)).alias("days"),
        F.max("update_date").alias("update_date"),
    )
    return runs.select(
        composite_key("symbol", _day_text("first_day")).alias("object_id"),
        "symbol",
        _day_text("first_day").alias("suspend_date"),
        F.lit(FULL_DAY_HALT).alias("suspend_type"),
        _day_text("resume").alias("resume_date"),
        F.lit(HALTED_STATUS).alias("reason"),
        F.col("days").cast("int").alias("suspend_days"),
        "update_date",
    )


SUSPENSIONS = Dataset(
    name="stock_suspensions",
    sources=("eod_prices",),
    convert=convert_suspensions,
    key=("object_id",),
    watermark="update_date",
    drop_null_keys=False,
)


# --- dividends and adjustments ------------------------------------------------------------

DIVIDEND_COLUMNS = (
    "object_id", "symbol", "ex_date", "record_date", "event_type", "currency", "prev_close", "pre_close",
    "adj_factor_before", "adj_factor_after", "adj_ratio", "cash_equivalent", "status", "update_date",
)


def convert_dividends(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per day a security's cumulative adjustment factor changes.

    ``adj_ratio`` is the new factor over the old one; ``cash_equivalent`` is
    the per-share cash dividend that would cause that ratio at the previous
    close, ``prev_close * (1 - 1 / adj_ratio)``. The record date is the
    previous priced day. Days the source marks ``ex-dividend`` are type
    ``dividend``; other factor changes are type ``adjustment``.
    """
    p = _latest_prices(sources)
    day = p.groupBy("symbol", "trade_date").agg(
        F.max_by(F.struct("adj_factor", "close_price", "pre_close", "currency", "trade_status"),
                 F.struct("update_date", "object_id")).alias("r"),
        F.max("update_date").alias("update_date"),
    )
    w = Window.partitionBy("symbol").orderBy("trade_date")
    x = day.select(
        "symbol", "trade_date", "update_date",
        F.col("r.adj_factor").alias("adj"), F.col("r.pre_close").alias("pre_close"),
        F.col("r.currency").alias("currency"), F.col("r.trade_status").alias("status"),
        F.lag("r.adj_factor").over(w).alias("adj_before"),
        F.lag("r.close_price").over(w).alias("prev_close"),
        F.lag("trade_date").over(w).alias("record_day"),
    ).filter(F.col("adj_before").isNotNull() & (F.col("adj") != F.col("adj_before")))
    ratio = F.col("adj") / F.col("adj_before")
    return x.select(
        composite_key("symbol", _day_text("trade_date")).alias("object_id"),
        "symbol",
        _day_text("trade_date").alias("ex_date"),
        _day_text("record_day").alias("record_date"),
        F.when(F.col("status") == "ex-dividend", F.lit("dividend")).otherwise(F.lit("adjustment")).alias("event_type"),
        "currency",
        "prev_close",
        "pre_close",
        F.col("adj_before").alias("adj_factor_before"),
        F.col("adj").alias("adj_factor_after"),
        ratio.alias("adj_ratio"),
        F.round(F.col("prev_close").cast("double") * (F.lit(1.0) - F.lit(1.0) / ratio), 4).alias("cash_equivalent"),
        "status",
        "update_date",
    )


DIVIDENDS = Dataset(
    name="stock_dividends",
    sources=("eod_prices",),
    convert=convert_dividends,
    key=("object_id",),
    watermark="update_date",
    drop_null_keys=False,
)


# --- index levels ----------------------------------------------------------------------------

INDEX_PRICE_COLUMNS = (
    "object_id", "index_symbol", "security_id", "trade_date", "currency", "pre_close", "open_price", "high_price",
    "low_price", "close_price", "change", "pct_change", "volume", "amount", "update_date",
)
FAMILY_INDEX_PRICE_COLUMNS = tuple(c for c in INDEX_PRICE_COLUMNS if c != "security_id")


def index_levels(prices: DataFrame, members: DataFrame, descriptions: DataFrame, family: str | None = None) -> DataFrame:
    """Daily equal-weighted, chain-linked open, high, low and close of every index.

    Each member's day contributes its adjusted return and its open, high and
    low relative to its previous close; members count on days within their
    validity interval. The close level starts from the index's base point and
    compounds the mean member return (``exp`` of a running sum of
    ``log1p``), so a level needs no earlier level stored. Member rows are
    aggregated per index and day with map-side partial sums; a large index
    only adds rows to its own groups.
    """
    desc = descriptions if family is None else descriptions.filter(F.col("family") == F.lit(family))
    d = desc.select("index_symbol", F.col("object_id").alias("security_id"), "base_point")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    px = prices.groupBy("symbol", "trade_date").agg(
        F.max_by(
            F.struct("open_price", "high_price", "low_price", "close_price", "adj_factor", "currency", "volume", "amount"),
            F.struct("update_date", "object_id"),
        ).alias("r"),
        F.max("update_date").alias("update_date"),
    )
    adj_close = F.col("r.close_price").cast("double") * F.col("r.adj_factor")
    px = px.select(
        "symbol", "trade_date", "update_date", "r.*",
        adj_close.alias("adj_close"),
        F.lag(adj_close).over(w).alias("prev_adj_close"),
        F.lag("r.close_price").over(w).alias("prev_close"),
    )
    m = members.distinct().select(
        "index_symbol", "symbol",
        parse_day_text("in_date").alias("in_day"),
        F.col("out_date").alias("out_raw"),
        parse_day_text("out_date").alias("out_day"),
    ).filter(F.col("in_day").isNotNull()).join(d.select("index_symbol"), "index_symbol", "left_semi")
    j = px.join(m, "symbol").filter(
        (F.col("in_day") <= F.col("trade_date")) & (F.col("out_raw").isNull() | (F.col("out_day") > F.col("trade_date")))
    )
    prev = F.col("prev_close").cast("double")

    def rel(c: str) -> F.Column:
        return F.when(prev > 0, F.col(c).cast("double") / prev)

    daily = j.groupBy("index_symbol", "trade_date").agg(
        F.avg(F.when(F.col("prev_adj_close") > 0, F.col("adj_close") / F.col("prev_adj_close") - 1)).alias("ret"),
        F.avg(rel("open_price")).alias("open_rel"),
        F.avg(rel("high_price")).alias("high_rel"),
        F.avg(rel("low_price")).alias("low_rel"),
        F.min("currency").alias("currency"),
        F.sum("volume").alias("volume"),
        F.sum("amount").alias("amount"),
        F.max("update_date").alias("update_date"),
    ).join(d, "index_symbol")
    wi = Window.partitionBy("index_symbol").orderBy("trade_date")
    growth = F.exp(F.sum(F.log1p(F.coalesce(F.col("ret"), F.lit(0.0)))).over(wi.rowsBetween(Window.unboundedPreceding, 0)))
    level = F.col("base_point").cast("double") * growth
    staged = daily.select("*", level.alias("close_level"))
    staged = staged.select("*", F.coalesce(F.lag("close_level").over(wi), F.col("base_point").cast("double"))
                           .alias("pre_level"))

    def money(c: F.Column) -> F.Column:
        return F.round(c, 4).cast("decimal(20,4)")

    close = money(F.col("close_level"))
    pre = money(F.col("pre_level"))
    out = staged.select(
        composite_key("index_symbol", _day_text("trade_date")).alias("object_id"),
        "index_symbol",
        "security_id",
        "trade_date",
        "currency",
        pre.alias("pre_close"),
        money(F.col("pre_level") * F.coalesce("open_rel", F.lit(1.0))).alias("open_price"),
        money(F.col("pre_level") * F.coalesce("high_rel", F.lit(1.0))).alias("high_price"),
        money(F.col("pre_level") * F.coalesce("low_rel", F.lit(1.0))).alias("low_price"),
        close.alias("close_price"),
        (close - pre).alias("change"),
        F.when(F.col("pre_level") != 0, (F.col("close_level") / F.col("pre_level") - 1) * 100).alias("pct_change"),
        F.col("volume").cast("decimal(38,4)").alias("volume"),
        F.col("amount").cast("decimal(38,4)").alias("amount"),
        "update_date",
    )
    return out if family is None else out.drop("security_id")


def index_prices_converter(family: str | None):
    def convert(sources: Mapping[str, DataFrame]) -> DataFrame:
        return index_levels(_latest_prices(sources), sources["index_members"], sources["index_descriptions"], family)

    return convert


def index_prices_dataset(family: str | None) -> Dataset:
    return Dataset(
        name=f"{family}_index_prices" if family else "index_prices",
        sources=("eod_prices", "index_members", "index_descriptions"),
        convert=index_prices_converter(family),
        key=("object_id",),
        layout=by_year("trade_date", "index_symbol", "trade_date", name="trade_year"),
        watermark="update_date",
        drop_null_keys=False,
    )


INDEX_PRICES = index_prices_dataset(None)
SECTOR_INDEX_PRICES = index_prices_dataset("sector")
INDUSTRY_INDEX_PRICES = index_prices_dataset("industry")



# --- period returns, variance, alpha and beta -------------------------------------------------

# Row offsets of the period returns (a day, week, month, quarter, half year and year of
# trading days) and the window lengths of the variance and market-model figures.
RETURN_PERIODS = (1, 5, 20, 60, 120, 250)
VARIANCE_WINDOWS = (20, 60, 250)
BETA_WINDOWS = (60, 250)

STOCK_YIELD_COLUMNS = (
    ("object_id", "symbol", "trade_date", "adj_close")
    + tuple(f"ret_{k}d" for k in RETURN_PERIODS)
    + tuple(f"var_{k}d" for k in VARIANCE_WINDOWS)
    + tuple(f"beta_{k}d" for k in BETA_WINDOWS)
    + tuple(f"alpha_{k}d" for k in BETA_WINDOWS)
    + ("market_ret", "update_date")
)


def _stock_returns(sources: Mapping[str, DataFrame], periods: tuple[int, ...]) -> DataFrame:
    """Per stock and day: adjusted close and returns over ``periods`` rows (``ret_<k>d``)."""
    p = _latest_prices(sources)
    day = p.groupBy("symbol", "trade_date").agg(
        F.max_by(F.struct("close_price", "adj_factor"), F.struct("update_date", "object_id")).alias("r"),
        F.max("update_date").alias("update_date"),
    )
    w = Window.partitionBy("symbol").orderBy("trade_date")
    adj = (F.col("r.close_price").cast("double") * F.col("r.adj_factor")).alias("adj_close")
    x = day.select("symbol", "trade_date", "update_date", adj)

    def ret(k: int) -> F.Column:
        prev = F.lag("adj_close", k).over(w)
        return F.when(prev > 0, F.col("adj_close") / prev - 1)

    return x.select("*", *[ret(k).alias(f"ret_{k}d") for k in periods])


def market_returns(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per trading day: the equal-weighted mean daily return of all stocks (``market_ret``).

    One row per day, so the series stays small however many stocks there are.
    """
    return _stock_returns(sources, (1,)).groupBy("trade_date").agg(F.avg("ret_1d").alias("market_ret"))


def convert_stock_yield(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Period returns, return variances and market-model alpha and beta per stock and day.

    Returns use the adjusted close (close times cumulative adjustment factor).
    The market return of a day is the equal-weighted mean of all stocks'
    daily returns; beta over ``k`` rows is ``covar_samp(r, m) / var_samp(m)``
    over the days where both returns exist, and alpha the mean daily excess
    ``mean(r) - beta * mean(m)``. A figure needs ``k`` rows and two returns in
    its window. Window figures come from running sums, added stock by stock.
    """
    x = _stock_returns(sources, RETURN_PERIODS)
    market = x.groupBy("trade_date").agg(F.avg("ret_1d").alias("market_ret"))
    x = x.join(market, "trade_date", "left")
    w = Window.partitionBy("symbol").orderBy("trade_date")

    r, m = F.col("ret_1d"), F.col("market_ret")
    both = r.isNotNull() & m.isNotNull()
    pr, pm = F.when(both, r), F.when(both, m)
    sums = SeriesSums(["symbol"], ["trade_date"], VARIANCE_WINDOWS + BETA_WINDOWS)
    x = sums.add(x, {
        "n": count_term(r), "s": sum_term(r), "ss": sum_term(r * r),
        "np": count_term(pr), "sr": sum_term(pr), "sm": sum_term(pm), "smm": sum_term(pm * pm),
        "srm": sum_term(pr * pm),
    })
    figures = []
    for k in VARIANCE_WINDOWS:
        var = sample_variance(sums.last("n", k), sums.last("s", k), sums.last("ss", k))
        figures.append(F.when(sums.full(k), var).alias(f"var_{k}d"))
    betas, alphas = [], []
    for k in BETA_WINDOWS:
        n = sums.last("np", k)
        sr, sm = sums.last("sr", k), sums.last("sm", k)
        var_m = sample_variance(n, sm, sums.last("smm", k))
        cov = sample_covariance(n, sr, sm, sums.last("srm", k))
        ok = sums.full(k) & (var_m > 0)
        beta = F.when(ok, cov / var_m)
        betas.append(beta.alias(f"beta_{k}d"))
        alphas.append(F.when(ok, sr / n - beta * sm / n).alias(f"alpha_{k}d"))
    out = x.select("*", *figures, *betas, *alphas)
    return out.select(
        composite_key("symbol", _day_text("trade_date")).alias("object_id"), *STOCK_YIELD_COLUMNS[1:]
    )


STOCK_YIELD = Dataset(
    name="stock_yield",
    sources=("eod_prices",),
    convert=convert_stock_yield,
    key=("object_id",),
    layout=by_year("trade_date", "symbol", "trade_date", name="trade_year"),
    watermark="update_date",
    drop_null_keys=False,
)
