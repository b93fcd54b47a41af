import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.operators import sizing as sz
from tests.helpers import D0, bars_df


def _signals(spark, returns, symbol="A"):
    rows = [(symbol, dt.date(2025, 1, 1) + dt.timedelta(days=i), 0.6, r) for i, r in enumerate(returns)]
    return spark.createDataFrame(rows, "symbol string, date date, score double, future_return double")


def test_trade_drawdown_example(spark):
    rows = sz.add_trade_drawdown(_signals(spark, [-0.1, 0.3, -0.2])).orderBy("date").collect()
    assert [round(r["drawdown_pct"], 6) for r in rows] == [0.0, 0.0, -0.166667]
    assert rows[0]["peak"] == pytest.approx(-0.1)


def test_position_ordinal_by_symbol_code(spark):
    d = dt.date(2025, 1, 1)
    df = spark.createDataFrame([("B", d), ("A", d), ("C", d), ("A", dt.date(2025, 1, 2))], "symbol string, date date")
    got = {(r["symbol"], r["date"]): r["n_positions"] for r in sz.add_position_ordinal(df).collect()}
    assert got[("A", d)] == 1 and got[("B", d)] == 2 and got[("C", d)] == 3 and got[("A", dt.date(2025, 1, 2))] == 1


def test_allocate_clips_and_keeps_null(spark):
    df = spark.createDataFrame([(0.9, 0.1), (0.01, 0.1), (None, 0.1)], "s double, future_return double")
    rows = sz.allocate(df, "s").collect()
    assert [r["position_size"] for r in rows] == [0.25, 0.05, None]
    assert rows[0]["capital_allocated"] == 5000.0 and rows[0]["profit"] == pytest.approx(500.0)


def test_portfolio_summary_and_comparison(spark):
    df = sz.allocate(_signals(spark, [0.1, -0.05]).withColumn("s", F.lit(0.1)), "s")
    s = sz.portfolio_summary(df).first()
    assert s["n_trades"] == 2 and s["total_profit"] == pytest.approx(100.0) and s["win_rate"] == 0.5
    empty = sz.portfolio_summary(df.limit(0)).first()
    assert empty["n_trades"] == 0 and empty["total_profit"] is None
    c = sz.strategy_comparison(_signals(spark, [0.1, -0.05]), df).first()
    assert c["fixed_profit"] == pytest.approx(100.0) and c["profit_diff"] == pytest.approx(0.0)


def test_orders_use_only_trades_closed_by_the_day(spark):
    closes = {"A": [100, 110, 121, 110, 100, 90], "B": [10, 10, 10, 10, 10, 10]}
    bars = sz.close_after(bars_df(spark, closes), horizon=2)
    signals = bars.withColumn("score", F.lit(0.8))
    day = D0 + dt.timedelta(days=4)
    got = {r["symbol"]: r for r in sz.plan_orders(signals, day, n=2, min_trades=3).collect()}
    # A's trades end at +21 %, 0 % and -17.4 %; the latest two have no winner, so the size is the smallest.
    assert (got["A"]["n_closed"], got["A"]["position_size"], got["A"]["current_price"]) == (3, 0.05, 100.0)
    wider = {r["symbol"]: r for r in sz.plan_orders(signals, day, n=3, min_trades=4).collect()}
    loss = 1 - 100 / 121
    assert abs(wider["A"]["position_size"] - (0.5 * 0.21 - 0.5 * loss) / 0.21) < 1e-9
    assert wider["B"]["position_size"] == 0.05 and wider["B"]["capital_allocated"] == 1000.0
    first = sz.plan_orders(signals, D0).collect()
    assert [r["n_closed"] for r in first] == [0, 0]
