import datetime as dt
import math

import numpy as np
import pytest

from candlewick.operators import exploration as ex
from tests.helpers import bars_df


def test_quartiles_skew_kurtosis_example(spark):
    b = bars_df(spark, {"A": [1, 2, 4, 8, 16, 3]})
    s = ex.price_summary(b).first()
    assert (s["q25"], s["q50"], s["q75"]) == (2.25, 3.5, 7.0)
    r = ex.return_stats(b.withColumnRenamed("close", "daily_return")).first()
    assert round(r["skew"], 6) == 1.600262 and round(r["kurt"], 6) == 2.33567


def test_constant_returns_give_zero_moments(spark):
    b = bars_df(spark, {"A": [0.0] * 5}).withColumnRenamed("close", "daily_return")
    r = ex.return_stats(b).first()
    assert r["skew"] == 0.0 and r["kurt"] == 0.0
    short = ex.return_stats(bars_df(spark, {"A": [0.1, 0.2]}).withColumnRenamed("close", "daily_return")).first()
    assert short["skew"] is None and short["kurt"] is None


def test_histogram_edges(spark):
    b = bars_df(spark, {"A": [0.0, 1.0, 0.5], "B": [2.0, 2.0]}).withColumnRenamed("close", "daily_return")
    got = {(r["symbol"], r["bin"]): (r["bin_low"], r["n"]) for r in ex.return_histogram(b).collect()}
    assert got[("A", 50)] == (pytest.approx(0.98), 1) and got[("A", 1)][1] == 1 and got[("A", 26)][1] == 1
    assert got[("B", 1)] == (2.0, 2)


def _symbols(spark, wl_id, syms, start=dt.date(2000, 1, 1), end=None):
    rows = [(wl_id, s, start, end) for s in syms]
    return spark.createDataFrame(rows, "watchlist_id long, symbol string, start_date date, end_date date")


def test_pair_correlation_matches_numpy_with_gaps_and_constant(spark):
    rng = np.random.default_rng(0)
    base = dt.date(2020, 1, 1)
    series = {"A": rng.normal(100, 5, 600), "B": rng.normal(50, 2, 600), "C": np.full(600, 7.0)}
    rows = []
    for s, vals in series.items():
        for i, v in enumerate(vals):
            if s == "B" and i % 3 == 0:
                continue
            rows.append((s, base + dt.timedelta(days=i), float(round(v, 2))))
    bars = spark.createDataFrame(rows, "symbol string, date date, close double")
    got = {(r["symbol_a"], r["symbol_b"]): r for r in ex.pair_correlation(_symbols(spark, 1, ["A", "B", "C"]),
                                                                           bars).collect()}
    a = {d: c for s, d, c in rows if s == "A"}
    b = {d: c for s, d, c in rows if s == "B"}
    shared = sorted(set(a) & set(b))
    want = np.corrcoef([a[d] for d in shared], [b[d] for d in shared])[0, 1]
    assert got[("A", "B")]["n_dates"] == len(shared)
    assert math.isclose(got[("A", "B")]["corr"], want, abs_tol=1e-9)
    assert got[("A", "C")]["corr"] is None and got[("B", "C")]["corr"] is None
    for block in (1, 2):  # lists longer than a block are compared block by block
        tiled = ex.pair_correlation(_symbols(spark, 1, ["A", "B", "C"]), bars, block).collect()
        assert {(r["symbol_a"], r["symbol_b"]): (r["n_dates"], r["corr"] and round(r["corr"], 9)) for r in tiled} == {
            pair: (r["n_dates"], r["corr"] and round(r["corr"], 9)) for pair, r in got.items()}


def test_pair_without_shared_dates(spark):
    bars = spark.createDataFrame([("A", dt.date(2020, 1, 1), 1.0), ("B", dt.date(2020, 1, 2), 2.0)],
                                 "symbol string, date date, close double")
    got = ex.pair_correlation(_symbols(spark, 1, ["B", "A"]), bars).collect()
    assert len(got) == 1 and got[0]["n_dates"] == 0 and got[0]["corr"] is None and got[0]["symbol_a"] == "A"


def test_approximate_quartiles_are_closes_within_one_percent_rank(spark):
    rng = np.random.default_rng(4)
    vals = np.round(rng.lognormal(3, 0.5, 5000), 2)
    b = bars_df(spark, {"A": list(vals)})
    s = ex.price_summary(b, approx_accuracy=10000).first()
    ordered = np.sort(vals)
    n = len(vals)
    for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        v = s[col]
        assert v in set(vals)
        lo, hi = np.searchsorted(ordered, v, "left"), np.searchsorted(ordered, v, "right") - 1
        exact_rank = q * n
        assert min(abs(lo - exact_rank), abs(hi - exact_rank), 0 if lo <= exact_rank <= hi else n) <= 0.01 * n
