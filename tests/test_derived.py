"""Derived market datasets checked against brute-force computations on small rows."""

import datetime as dt
import decimal
import math

from pyspark.sql import functions as F

from tidemark.plans.derived import convert_dividends, convert_suspensions, index_levels

D = decimal.Decimal
PRICE_SCHEMA = (
    "object_id string, symbol string, trade_date string, currency string, pre_close decimal(20,4), "
    "open_price decimal(20,4), high_price decimal(20,4), low_price decimal(20,4), close_price decimal(20,4), "
    "pct_change double, volume decimal(20,4), amount decimal(20,4), adj_factor double, trade_status string, "
    "update_date timestamp_ntz"
)


def _price(oid, sym, day, close, status="trading", adj=1.0, upd=None, open_=None):
    c = D(close)
    o = D(open_) if open_ is not None else c
    return (oid, sym, day, "CNY", c, o, c + 1, c - 1, c, 0.0, D(100), D(1000), adj, status,
            upd or dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(hours=18))


def test_halts_are_runs_of_halted_days(spark):
    days = ["20230102", "20230103", "20230104", "20230105", "20230106", "20230109", "20230110"]
    status = ["trading", "halted", "halted", "trading", "halted", "halted", "halted"]
    rows = [_price(f"a{i}", "A.SHN", d, "10", s) for i, (d, s) in enumerate(zip(days, status))]
    # A repeated copy and a bad date must not change the runs.
    rows.append(rows[1])
    rows.append(_price("bad", "A.SHN", "2023-01-04", "10", "halted", upd=dt.datetime(2023, 1, 4, 18)))
    df = spark.createDataFrame(rows, PRICE_SCHEMA)
    got = sorted((r["suspend_date"], r["resume_date"], r["suspend_days"]) for r in convert_suspensions({"eod_prices": df}).collect())
    # Brute force: walk the priced days in order.
    expected, run = [], None
    for i, (d, s) in enumerate(zip(days, status)):
        if s == "halted" and run is None:
            run = [d, 0]
        if s == "halted":
            run[1] += 1
        if run is not None and (s != "halted" or i == len(days) - 1):
            expected.append((run[0], d if s != "halted" else None, run[1]))
            run = None
    assert got == sorted(expected)


def test_dividend_events_follow_factor_changes(spark):
    rows = [
        _price("a1", "A.SHN", "20230102", "10", adj=1.0),
        _price("a2", "A.SHN", "20230103", "11", status="ex-dividend", adj=1.1),
        _price("a3", "A.SHN", "20230104", "12", adj=1.1),
        _price("a4", "A.SHN", "20230105", "12", adj=1.2),
    ]
    df = spark.createDataFrame(rows, PRICE_SCHEMA)
    got = sorted((r["ex_date"], r["record_date"], r["event_type"], r["cash_equivalent"])
                 for r in convert_dividends({"eod_prices": df}).collect())
    assert [g[:3] for g in got] == [("20230103", "20230102", "dividend"), ("20230105", "20230104", "adjustment")]
    assert math.isclose(got[0][3], round(10 * (1 - 1 / 1.1), 4))
    assert math.isclose(got[1][3], round(12 * (1 - 1 / (1.2 / 1.1)), 4))


def test_index_levels_chain_equal_weighted_returns(spark):
    prices = spark.createDataFrame(
        [
            _price("a1", "A.SHN", "20230102", "10"), _price("a2", "A.SHN", "20230103", "11"),
            _price("a3", "A.SHN", "20230104", "11"),
            _price("b1", "B.SHN", "20230102", "20"), _price("b2", "B.SHN", "20230103", "18"),
            _price("b3", "B.SHN", "20230104", "27"),
        ],
        PRICE_SCHEMA,
    ).withColumn("trade_date", F.to_date("trade_date", "yyyyMMdd"))
    members = spark.createDataFrame(
        [("m1", "IX1", "A.SHN", "20220101", None, 1, dt.datetime(2022, 1, 1)),
         ("m2", "IX1", "B.SHN", "20220101", "20230104", 0, dt.datetime(2022, 1, 1))],
        "object_id string, index_symbol string, symbol string, in_date string, out_date string, cur_sign int, "
        "update_date timestamp_ntz",
    )
    desc = spark.createDataFrame([("d1", "IX1", "broad", D("100"))],
                                 "object_id string, index_symbol string, family string, base_point decimal(20,4)")
    got = {r["trade_date"].strftime("%Y%m%d"): r for r in index_levels(prices, members, desc).collect()}
    # Day 2: both members, returns +10% and -10%, mean 0. Day 3: only A (B left), return 0.
    assert got["20230102"]["close_price"] == D("100.0000")
    assert got["20230103"]["close_price"] == D("100.0000")
    assert got["20230104"]["close_price"] == D("100.0000")
    assert got["20230103"]["high_price"] == D(str(round(100 * ((12 / 10 + 19 / 20) / 2), 4)))


def test_stock_yield_matches_brute_force(spark):
    from tidemark.plans.derived import convert_stock_yield

    days = [dt.date(2022, 1, 3) + dt.timedelta(days=i) for i in range(70)]
    closes = {
        "A.SHN": [10 + ((i * 7) % 5) * 0.3 + i * 0.05 for i in range(70)],
        "B.SHN": [20 + ((i * 3) % 7) * 0.2 - i * 0.02 for i in range(70)],
    }
    rows = []
    for sym, series in closes.items():
        for i, (d, c) in enumerate(zip(days, series)):
            rows.append(_price(f"{sym}{i}", sym, d.strftime("%Y%m%d"), f"{c:.4f}"))
    got = {(r["symbol"], r["trade_date"]): r for r in convert_stock_yield({"eod_prices": spark.createDataFrame(rows, PRICE_SCHEMA)}).collect()}
    px = {s: [float(f"{c:.4f}") for c in v] for s, v in closes.items()}
    ret = {s: [None] + [v[i] / v[i - 1] - 1 for i in range(1, len(v))] for s, v in px.items()}
    mkt = [None] + [(ret["A.SHN"][i] + ret["B.SHN"][i]) / 2 for i in range(1, 70)]
    t = 65
    r = ret["A.SHN"][t - 59:t + 1]
    m = mkt[t - 59:t + 1]
    mr, mm = sum(r) / 60, sum(m) / 60
    cov = sum((a - mr) * (b - mm) for a, b in zip(r, m)) / 59
    var_m = sum((b - mm) ** 2 for b in m) / 59
    row = got[("A.SHN", days[t])]
    assert math.isclose(row["ret_5d"], px["A.SHN"][t] / px["A.SHN"][t - 5] - 1, rel_tol=1e-12)
    assert math.isclose(row["beta_60d"], cov / var_m, rel_tol=1e-9)
    assert math.isclose(row["alpha_60d"], mr - cov / var_m * mm, rel_tol=1e-7, abs_tol=1e-12)
    var20 = ret["A.SHN"][t - 19:t + 1]
    mean20 = sum(var20) / 20
    assert math.isclose(row["var_20d"], sum((a - mean20) ** 2 for a in var20) / 19, rel_tol=1e-9)
    assert got[("A.SHN", days[58])]["beta_60d"] is None
