"""Long windows, constant series, cache dates and date limits on small made-up bars."""

import math
import random

import pandas as pd

from candlewick.operators.exploration import _pair_sums
from candlewick.operators.indicators import rolling_moments
from candlewick.plans import score_reports
from candlewick.sources.csv_cache import parse_cache_lines
from tests.conftest import sf_dir, spark
from tests.helpers import bars_df


def test_long_window_forgets_a_bad_close(spark):
    r = random.Random(1)
    closes = [100 + r.random() for _ in range(700)]
    closes[130] = 1e9
    rows = rolling_moments(bars_df(spark, {"A": closes, "B": [5.0] * 300}), "close", 60, "w").orderBy("symbol", "date")
    found = rows.toPandas()
    a = found[found.symbol == "A"].reset_index(drop=True)
    for i in [1, 59, 60, 119, 120, 189, 190, 191, 250, 699]:
        assert a.w_n[i] == min(60, i + 1)
        exact = pd.Series(closes[max(0, i - 59):i + 1])
        assert math.isclose(a.w_mean[i], exact.mean(), rel_tol=1e-12)
        assert math.isclose(a.w_sd[i], exact.std(), rel_tol=1e-9)
    assert set(found[found.symbol == "B"].w_sd.dropna()) == {0.0}


def test_test_period_reads_no_older_bars(spark):
    plan = score_reports.test_rows(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2024-12-26)" in plan


def test_pair_sums_carry_ranges_over_shared_dates():
    day = pd.to_datetime(["2024-01-01", "2024-01-02", "2024-01-03"])
    rows = pd.DataFrame({"watchlist_id": 1, "k": 2, "date": [*day, *day[1:]], "idx": [0, 0, 0, 1, 1],
                         "x": [9.0, 4.0, 4.0, 1.0, 2.0]})
    pair = _pair_sums(rows).iloc[0]
    assert (pair.n, pair.x_lo, pair.x_hi, pair.y_lo, pair.y_hi) == (2, 4.0, 4.0, 1.0, 2.0)


def test_cache_dates_may_be_missing(spark):
    lines = [("data_cache/AB.csv", i + 1, line) for i, line in enumerate(
        ["Date,Open,High,Low,Close,Volume", ",1,2,0.5,1.5,10", "nan,1,2,0.5,1.5,10", "2024-01-02 00:00:00,1,2,,nan,10"])]
    rows = parse_cache_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string")).collect()
    assert sorted(str(r.date) for r in rows) == ["2024-01-02", "None", "None"]
