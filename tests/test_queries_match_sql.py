"""Every query with reference SQL returns what the SQL states, on the test tables.

Keyed loads must fail, writing nothing, when two different rows share a key;
there the test checks that the result the SQL states does repeat a key.
"""

import pathlib
from collections import Counter

import pytest

from tidemark.operators.merge import KeyViolation
from tidemark.plans import crosschecks, loads, maintenance, market, portfolio
from tests.compare import assert_df_matches_sql, duck_rows

SQL_DIR = pathlib.Path(portfolio.__file__).parent / "sql"
MODULES = (portfolio, market, loads, maintenance, crosschecks,)


def _job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    sql = (SQL_DIR / f"{name}.sql").read_text()
    try:
        df = _job(name)(spark, data_dir)
    except KeyViolation:
        cols, rows = duck_rows(sql, data_dir)
        repeated = [k for k, n in Counter(r[0] for r in rows).items() if n > 1]
        assert repeated, f"{name} refused a load whose key {cols[0]} is unique"
        return
    assert_df_matches_sql(df, sql, data_dir)
