"""Helpers: run reference SQL on DuckDB and compare result rows with a Spark DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, (int, decimal.Decimal)):
        return (2, float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    return (4, str(v))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(a) == decimal.Decimal(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_rows_match(actual_cols, actual, expected_cols, expected, rel: float = 1e-9) -> None:
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=lambda r: tuple(_norm(v) for v in r))
    e_sorted = sorted(expected, key=lambda r: tuple(_norm(v) for v in r))
    for i, (ra, re_) in enumerate(zip(a_sorted, e_sorted)):
        for c, x, y in zip(actual_cols, ra, re_):
            assert _same(x, y, rel), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"


def assert_df_matches_sql(df, sql: str, data_dir: str, rel: float = 1e-9) -> None:
    cols, expected = duck_rows(sql, data_dir)
    actual = [tuple(r) for r in df.collect()]
    assert_rows_match(df.columns, actual, cols, expected, rel)
