"""The replay in blocks equals a plain loop over all trades, and keeps the account's laws."""

import datetime as dt
import random

from candlewick.operators.cash_account import spend_cash

SCHEMA = "symbol string, date date, close_date date, score double, capital_allocated double, future_return double"


def plain_replay(trades, cash):
    found, open_trades = {}, []
    for symbol, date, close_date, _, capital, gain in sorted(trades, key=lambda t: (t[1], -t[3], t[0])):
        cash += sum(back for closes, back in open_trades if closes <= date)
        open_trades = [t for t in open_trades if t[0] > date]
        taken = cash >= capital
        if taken:
            cash -= capital
            open_trades.append((close_date, capital * (1 + gain)))
        found[symbol, date] = taken, round(cash, 6)
    return found


def test_blocks_equal_one_plain_loop(spark, tmp_path):
    r = random.Random(4)
    day = dt.date(2025, 1, 1)
    trades = [(f"S{s}", day + dt.timedelta(days=d), day + dt.timedelta(days=d + r.randint(2, 6)), r.randint(6, 9) / 10,
               r.uniform(1000, 5000), r.uniform(-0.3, 0.3)) for d in range(12) for s in range(r.randint(0, 7))]
    table = spark.createDataFrame(trades, SCHEMA).repartition(3)
    for rows_per_block in (1000, 9):
        folder = str(tmp_path / str(rows_per_block))
        got = spend_cash(table, folder, 9000.0, rows_per_block).collect()
        assert {(t["symbol"], t["date"]): (t["taken"], round(t["cash_after"], 6)) for t in got} == plain_replay(trades, 9000.0)
        assert all(t["cash_after"] >= 0 and (t["taken"] or t["profit"] == 0) for t in got)
    assert spend_cash(table.limit(0), str(tmp_path / "none"), 1.0).count() == 0
