import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators import dataset as ds
from candlewick.operators import indicators as ind
from tests.helpers import approx_list, col_list, numbered


def test_sma_first_value_on_row_n(spark):
    df = ind.add_sma(numbered(spark, {"A": [10, 11, 12, 9]}), windows=(3,))
    assert approx_list(col_list(df, "sma_3")) == [None, None, 11.0, 10.666667]


def test_long_means_take_few_additions_and_no_row_outside_their_window(spark):
    closes = [1e15, *_walk(259, 3)]
    df = ind.add_sma(numbered(spark, {"A": closes, "B": _walk(30, 4)}), windows=(1, 7, 20, 50, 200))
    got = df.filter("symbol = 'A'").orderBy("date").collect()
    for n in (1, 7, 20, 50, 200):
        assert all(r[f"sma_{n}"] is None for r in got[:n - 1])
        assert all(math.isclose(got[k][f"sma_{n}"], math.fsum(closes[k - n + 1:k + 1]) / n, rel_tol=1e-14)
                   for k in range(n - 1, 260))
    assert df.filter("symbol = 'B' AND sma_50 IS NOT NULL").count() == 0
    frames = ind.add_features(numbered(spark, {"A": closes}))._jdf.queryExecution().optimizedPlan().toString()
    assert "RowFrame, -19," in frames and "RowFrame, -199," not in frames and "RowFrame, -49," not in frames


def test_daily_return_and_drawdown(spark):
    b = numbered(spark, {"A": [10, 11, 12, 9]})
    assert approx_list(col_list(ind.add_daily_return(b), "daily_return")) == [None, 0.1, 0.090909, -0.25]
    assert approx_list(col_list(ind.add_drawdown(b), "drawdown")) == [0.0, 0.0, 0.0, -0.25]


def test_ema_span_3(spark):
    df = ind.add_ema(numbered(spark, {"A": [10, 11, 12, 9]}), spans=(3,))
    assert approx_list(col_list(df, "ema_3")) == [10.0, 10.5, 11.25, 10.125]


def test_rsi_simple_cases(spark):
    rising = ind.add_rsi_simple(numbered(spark, {"A": list(range(1, 15))}))
    vals = col_list(rising, "rsi")
    assert vals[:13] == [None] * 13 and vals[13] == 100.0
    alt = ind.add_rsi_simple(numbered(spark, {"A": [10 + (i % 2) for i in range(14)]}))
    assert round(col_list(alt, "rsi")[13], 6) == 53.846154
    flat = ind.add_rsi_simple(numbered(spark, {"A": [5.0] * 250}))
    assert all(v is None for v in col_list(flat, "rsi"))


def test_flat_series_has_no_complete_feature_row(spark):
    assert ds.feature_rows(numbered(spark, {"A": [5.0] * 250})).count() == 0


def test_bollinger_sample_and_population(spark):
    b = numbered(spark, {"A": list(range(1, 21))})
    s = ind.add_bollinger(b).orderBy("date").collect()[-1]
    p = ind.add_bollinger(b, population=True).orderBy("date").collect()[-1]
    assert round(s["bb_middle"], 6) == 10.5 and round(s["bb_upper"], 6) == 22.33216
    assert round(p["bb_upper"], 6) == 22.032563
    first = ind.add_bollinger(b).orderBy("date").collect()[18]
    assert first["bb_middle"] is None


def test_features_need_200_bars(spark):
    assert ds.feature_rows(numbered(spark, {"A": [1.0 + 0.01 * i + (i % 3) * 0.05 for i in range(199)]})).count() == 0
    assert ds.feature_rows(numbered(spark, {"A": [1.0 + 0.01 * i + (i % 3) * 0.05 for i in range(200)]})).count() == 1


def test_forward_label_threshold_is_strict(spark):
    df = ind.add_forward_label(numbered(spark, {"A": [100, 103, 107]}), horizon=1)
    assert col_list(df, "target") == [0, 1]


def _walk(n, seed):
    rng = np.random.default_rng(seed)
    return list(np.round(100 * np.exp(np.cumsum(rng.normal(0, 0.02, n))), 2))


@pytest.mark.parametrize("alpha", [2 / 13, 2 / 27, 1 / 14, 0.9])
def test_blocked_ema_matches_recursion_on_long_series(spark, alpha):
    from pyspark.sql import functions as F

    from candlewick.functions.ema import with_ema
    closes = _walk(3000, 7)
    df = numbered(spark, {"A": closes}).withColumn("i", F.col("rn") - 1)
    got = col_list(with_ema(df, "close", alpha, "e", "i"), "e")
    want = pd.Series(closes).ewm(alpha=alpha, adjust=False).mean().tolist()
    assert max(abs(a - b) for a, b in zip(got, want)) < 1e-9


def test_macd_warm_matches_pandas(spark):
    closes = _walk(400, 3)
    df = ind.add_macd_warm(numbered(spark, {"A": closes}))
    rows = df.orderBy("date").collect()
    s = pd.Series(closes)
    line = s.ewm(span=12, adjust=False).mean() - s.ewm(span=26, adjust=False).mean()
    line[:25] = np.nan
    sig = line.iloc[25:].ewm(span=9, adjust=False).mean()
    assert rows[24]["macd"] is None and rows[25]["macd"] is not None
    assert rows[32]["macd_signal"] is None and rows[33]["macd_signal"] is not None
    for k in (25, 100, 399):
        assert math.isclose(rows[k]["macd"], line[k], abs_tol=1e-9)
    for k in (33, 200, 399):
        assert math.isclose(rows[k]["macd_signal"], sig[k], abs_tol=1e-9)


def test_symbols_do_not_affect_each_other_and_order_does_not_matter(spark):
    a, b = _walk(300, 1), _walk(260, 2)
    alone = ds.feature_rows(numbered(spark, {"A": a})).drop("rn")
    both = ds.feature_rows(numbered(spark, {"A": a, "B": b})).filter("symbol = 'A'").drop("rn")
    shuffled_input = numbered(spark, {"A": a, "B": b}).repartition(7).orderBy("close")
    shuffled = ds.feature_rows(shuffled_input).filter("symbol = 'A'").drop("rn")
    ref = sorted(tuple(r) for r in alone.collect())
    assert sorted(tuple(r) for r in both.collect()) == ref
    assert sorted(tuple(r) for r in shuffled.collect()) == ref


def test_later_bars_never_change_earlier_features(spark):
    a = _walk(320, 5)
    short = {r["date"]: r for r in ds.feature_rows(numbered(spark, {"A": a[:300]})).collect()}
    longer = {r["date"]: r for r in ds.feature_rows(numbered(spark, {"A": a})).collect()}
    for d, r in short.items():
        assert r == longer[d]


def test_feature_plan_has_one_exchange_and_no_python(spark):
    df = ds.feature_rows(numbered(spark, {"A": _walk(50, 1)}))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert plan.count("Sort [") <= 3
    assert "Python" not in plan and "ArrowEval" not in plan


def test_stored_bars_dedupe_before_the_symbol_shuffle(spark):
    import datetime as dt

    from candlewick.operators.bars import clean_bars
    from candlewick.schemas import BAR_STORE
    rows = [(i, "A", dt.date(2024, 1, 1), 1.0, 1.0, 1.0, float(i), None if i == 1 else 1.0, None)
            for i in range(5, 0, -1)]
    rows += [(9, "A", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, float("nan"), 1.0, None),
             (10, "A", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 0.0, 1.0, None)]
    bars = clean_bars(spark.createDataFrame(rows, BAR_STORE))
    assert [(r["date"], r["close"], r["volume"]) for r in bars.collect()] == [(dt.date(2024, 1, 1), 1.0, None)]
    plan = ind.add_features(bars.withColumn("rn", F.lit(1)))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in text and text.count("Exchange") <= 2


def test_running_sum_moments_match_sliding_frames_and_flat_windows(spark):
    closes = _walk(300, 9) + [50.0] * 300
    df = ind.add_daily_return(numbered(spark, {"A": closes, "B": _walk(280, 4)}))
    got = ind.rolling_moments(df, "daily_return", 252, "m").filter("symbol = 'A'").orderBy("date").collect()
    r = pd.Series(closes).pct_change()
    mean = r.rolling(252).mean()
    sd = r.rolling(252).std()
    for k in (252, 300, 400, 551):
        assert math.isclose(got[k]["m_mean"], mean[k], abs_tol=1e-12)
        assert math.isclose(got[k]["m_sd"], sd[k], rel_tol=1e-9, abs_tol=1e-15)
    assert got[599]["m_sd"] == 0.0
    sharpe = ind.add_rolling_sharpe(df).filter("symbol = 'A'").orderBy("date").collect()
    assert sharpe[251]["rolling_sharpe"] is None and sharpe[252]["rolling_sharpe"] is not None
    assert sharpe[599]["rolling_sharpe"] is None
