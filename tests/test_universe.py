import datetime as dt

from candlewick.operators import universe as uv


def _wl(spark, rows):
    return spark.createDataFrame(rows, "watchlist_id long, symbols_text string, start_date date, end_date date, "
                                       "lookback_days int, as_of date")


def _bars(spark):
    rows = [(s, dt.date(2024, 1, d), float(d)) for s in ("AAA", "BBB") for d in range(1, 11) if not (s == "BBB" and d == 3)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_date_window_fixed_open_and_lookback(spark):
    wl = _wl(spark, [
        (1, "aaa", dt.date(2024, 1, 2), dt.date(2024, 1, 5), None, dt.date(2024, 1, 10)),
        (2, "aaa", dt.date(2024, 1, 8), None, None, dt.date(2024, 1, 10)),
        (3, "aaa", dt.date(2020, 1, 1), None, 3, dt.date(2024, 1, 10)),
    ])
    listings = spark.createDataFrame([("AAA",)], "symbol string")
    got = {}
    for r in uv.watchlist_bars(uv.known_symbols(wl, listings), _bars(spark)).collect():
        got.setdefault(r["watchlist_id"], []).append(r["date"].day)
    assert sorted(got[1]) == [2, 3, 4] and sorted(got[2]) == [8, 9, 10] and sorted(got[3]) == [7, 8, 9]


def test_bar_panel_aligns_sorted_symbols(spark):
    wl = _wl(spark, [(1, " bbb, aaa ,zzz", dt.date(2024, 1, 2), dt.date(2024, 1, 4), None, dt.date(2024, 1, 10))])
    listings = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    rows = {r["date"].day: r for r in uv.bar_panel(uv.known_symbols(wl, listings), _bars(spark)).collect()}
    assert rows[2]["symbols"] == ["AAA", "BBB"] and rows[2]["closes"] == [2.0, 2.0]
    assert rows[3]["closes"] == [3.0, None]
