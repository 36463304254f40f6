"""Queries whose output is fixed by laws rather than values, checked on the test tables."""

import math
import pathlib
from collections import Counter, defaultdict

import pytest

from tests.compare import duck_rows
from tidemark.plans import maintenance, portfolio

SQL_DIR = pathlib.Path(portfolio.__file__).parent / "sql"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rate_quartiles_are_data_values_near_the_exact_rank(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    cols, rows = duck_rows((SQL_DIR / "net_value_change.sql").read_text(), data_dir)
    rates = defaultdict(list)
    for r in rows:
        rate = r[cols.index("chg_rate_d")]
        if rate is not None:
            rates[r[cols.index("product_num")]].append(rate)
    got = {r["product_num"]: r for r in portfolio.net_value_rate_quantiles(spark, data_dir).collect()}
    assert set(got) == set(rates)
    for fund, values in rates.items():
        data = sorted(values)
        n = len(data)
        assert got[fund]["n"] == n
        for p, q in ((0.25, got[fund]["q25"]), (0.5, got[fund]["q50"]), (0.75, got[fund]["q75"])):
            ranks = [i + 1 for i, v in enumerate(data) if v == q]
            assert ranks, (fund, p, q)
            assert min(abs(r - math.ceil(p * n)) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_partitioned_scan_keeps_every_row_in_ordered_pieces(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    source_cols, source = duck_rows("SELECT * FROM fund_positions", data_dir)
    got = maintenance.partitioned_scan(spark, data_dir, piece_rows=997).collect()
    assert Counter(tuple(r[c] for c in source_cols) for r in got) == Counter(source)
    pieces = sorted({r["piece"] for r in got})
    assert pieces == list(range(len(pieces))) and len(pieces) > 1
    spans = {}
    for r in got:
        if r["trade_date"] is not None:
            lo, hi = spans.get(r["piece"], (r["trade_date"], r["trade_date"]))
            spans[r["piece"]] = (min(lo, r["trade_date"]), max(hi, r["trade_date"]))
    ordered = [spans[p] for p in sorted(spans)]
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))
    nulls = {r["piece"] for r in got if r["trade_date"] is None}
    assert not nulls or (nulls == {pieces[-1]} and pieces[-1] not in spans)
