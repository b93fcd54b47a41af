import datetime as dt

import pytest
from candlewick.operators import refresh as rf
from candlewick.schemas import BAR_EXTRACTS

NAN = float("nan")
T1, T2 = dt.datetime(2025, 1, 2, 10), dt.datetime(2025, 1, 3, 10)
D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)


def _extracts(spark, rows):
    full = [(e, f"landing/e{e}.csv", r, s, ts, o, h, lo, c, v) for e, r, s, ts, o, h, lo, c, v in rows]
    return spark.createDataFrame(full, BAR_EXTRACTS)


def _ts(d, hour=0):
    return dt.datetime(d.year, d.month, d.day, hour)


@pytest.fixture
def extracts(spark):
    return _extracts(spark, [
        (1, T1, " aapl\t", _ts(D1, 16), 1.0, 2.0, 0.5, 1.5, 100.0),       # first delivery of (AAPL, D1)
        (2, T2, "AAPL", _ts(D1), 9.0, 9.0, 9.0, 9.0, 900.0),              # later revision: never wins
        (1, T1, " MSFT ", _ts(D2, 5), 3.0, 3.0, 3.0, NAN, 10.0),      # NaN close: rejected
        (1, T1, "   ", _ts(D2), 1.0, 1.0, 1.0, 1.0, 1.0),                 # blank symbol: rejected
        (2, T2, "MSFT", _ts(D2), 4.0, 3.0, 5.0, 4.5, None),               # swapped high/low kept
        (3, T2, "IBM", _ts(D3), 2.0, 2.0, 2.0, 2.0, 7.0),
        (2, T2, "IBM", _ts(D3), 2.0, 2.0, 2.0, 2.0, NAN),                 # same time, smaller extract wins
        (2, T2, "IBM", _ts(D3), 2.0, 2.0, 2.0, 2.0, NAN),                 # whole-row repeat
        (4, T2, None, _ts(D3), 1.0, 1.0, 1.0, 0.0, 1.0),
    ])


def _bars(spark, rows):
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_merge_and_new_rows_example(spark):
    stored = _bars(spark, [("A", D1, 10.0), ("A", D2, 11.0)])
    new = _bars(spark, [("A", D2, 99.0), ("A", D3, 12.0)])
    merged = {r["date"]: (r["close"], r["source"]) for r in rf.merge_history(stored, new, ["close"]).collect()}
    assert merged == {D1: (10.0, "stored"), D2: (11.0, "stored"), D3: (12.0, "new")}
    assert [r["date"] for r in rf.new_rows_only(new, stored).collect()] == [D3]


def test_refresh_ranges(spark):
    listings = spark.createDataFrame([("A",), ("B",)], "symbol string")
    store = _bars(spark, [("A", D1, 1.0), ("A", D3, 1.0), ("C", D2, 1.0)])
    got = {r["symbol"]: r for r in rf.refresh_ranges(listings, store, D3).collect()}
    assert got["A"]["next_start"] == dt.date(2025, 1, 4) and got["A"]["up_to_date"] is True
    assert got["B"]["last_stored"] is None and got["B"]["next_start"] == dt.date(2020, 1, 1)
    assert "C" not in got
