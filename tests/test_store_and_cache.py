import datetime as dt
import os
import re

import pytest
from pyspark.sql import types as T

from candlewick.plans import refresh_job as rj
from candlewick.schemas import BAR_EXTRACTS, BAR_STORE, CACHE_LINES
from candlewick.sources import csv_cache
from candlewick.sources import price_store as ps


def _lines(spark):
    rows = [
        ("data_cache/AAA.csv", 1, "Date,Open,High,Low,Close,Volume,symbol"),
        ("data_cache/AAA.csv", 2, "2024-01-02,1,2,0.5,1.5,100,AAA"),
        ("data_cache/AAA.csv", 3, "2024-01-03 00:00:00,nan,2,0.5,,100,AAA"),
        ("data_cache/BBB.csv", 1, ",Date,Close,High,Low,Open,Volume\r"),
        ("data_cache/BBB.csv", 2, "0,2024-01-02,10,11,9,9.5,5\r"),
        ("data_cache/BBB.csv", 3, ""),
        ("data_cache/CCC.csv", 1, "Date,Close,High,Low,Open,Volume,symbol,bb_middle"),
    ]
    return spark.createDataFrame(rows, CACHE_LINES)


def test_cache_lines_matched_by_header(spark):
    got = {(r["symbol"], r["date"]): r for r in csv_cache.parse_cache_lines(_lines(spark)).collect()}
    assert set(got) == {("AAA", dt.date(2024, 1, 2)), ("AAA", dt.date(2024, 1, 3)), ("BBB", dt.date(2024, 1, 2))}
    b = got[("BBB", dt.date(2024, 1, 2))]
    assert (b["open"], b["high"], b["low"], b["close"], b["volume"]) == (9.5, 11.0, 9.0, 10.0, 5.0)
    a = got[("AAA", dt.date(2024, 1, 3))]
    assert a["open"] is None and a["close"] is None and a["high"] == 2.0


def test_cache_refresh_rewrites_only_symbols_with_new_bars(spark, tmp_path):
    folder = str(tmp_path / "cache")
    cached = csv_cache.first_per_date(csv_cache.parse_cache_lines(_lines(spark), keep_line_no=True))
    csv_cache.write_cache(cached, folder)
    bbb_files = sorted(os.listdir(os.path.join(folder, "symbol=BBB")))
    assert len([f for f in bbb_files if f.endswith(".csv")]) == 1
    new = spark.createDataFrame([("AAA", dt.date(2024, 1, 2), 7.0, 7.0, 7.0, 7.0, 7.0),
                                 ("AAA", dt.date(2024, 1, 4), 3.0, 3.0, 3.0, 3.0, 3.0)],
                                "symbol string, date date, open double, high double, low double, close double, "
                                "volume double")
    out = csv_cache.refresh_cache(spark, folder, new.repartition(2), str(tmp_path / "staging"))
    assert len([f for f in os.listdir(os.path.join(folder, "symbol=AAA")) if f.endswith(".csv")]) == 1
    got = {(r["symbol"], r["date"]): r["close"] for r in out.collect()}
    assert got[("AAA", dt.date(2024, 1, 2))] == 1.5 and got[("AAA", dt.date(2024, 1, 4))] == 3.0
    assert got[("BBB", dt.date(2024, 1, 2))] == 10.0
    assert sorted(os.listdir(os.path.join(folder, "symbol=BBB"))) == bbb_files


def _store(spark, path):
    rows = [(1, "A", dt.date(2025, 1, 1), 1.0, 1.0, 1.0, 10.0, 5.0, dt.datetime(2025, 1, 2)),
            (2, "A", dt.date(2025, 1, 1), 1.0, 1.0, 1.0, 11.0, 5.0, dt.datetime(2025, 1, 2)),
            (3, "B", dt.date(2025, 1, 1), 1.0, 1.0, 1.0, 20.0, None, dt.datetime(2025, 1, 2))]
    ps.create_prices(spark, path)
    ps.add_rows(spark, path, spark.createDataFrame(rows, BAR_STORE))


def test_create_evolve_append(spark, tmp_path):
    path = str(tmp_path / "prices")
    assert ps.create_prices(spark, path).count() == 0
    ps.add_rows(spark, path, spark.createDataFrame([(1, "A", dt.date(2025, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, None)], BAR_STORE))
    assert ps.create_prices(spark, path).count() == 1
    assert ps.create_prices(spark, path, replace=True).count() == 0

    store = str(tmp_path / "store")
    _store(spark, store)
    assert ps.evolve_prices(spark, store, {"rsi": T.DoubleType()}) == ["rsi"]
    assert ps.evolve_prices(spark, store, {"rsi": T.DoubleType()}) == []
    table = ps.scan_prices(spark, store)
    assert table.count() == 3 and table.filter("rsi is not null").count() == 0
    bars = spark.createDataFrame([("A", dt.date(2025, 1, 1), 1.0, 1.0, 1.0, 99.0, 1.0),
                                  ("A", dt.date(2025, 1, 2), 1.0, 1.0, 1.0, 12.0, 1.0)],
                                 "symbol string, date date, open double, high double, low double, close double, "
                                 "volume double")
    assert ps.append_prices(spark, store, bars) == 1
    assert ps.append_prices(spark, store, bars) == 0
    after = ps.scan_prices(spark, store)
    assert after.count() == 4 and after.select("id").distinct().count() == 4


def test_bars_that_the_caller_keeps_are_computed_once_for_several_appends(spark, tmp_path):
    row = lambda symbol, day: (symbol, dt.date(2025, 1, day), 1.0, 1.0, 1.0, 12.0, None)
    made = spark.createDataFrame([row("A", 1), row("A", 2), row("C", 2), row(None, 3)], (
        "symbol string, date date, open double, high double, low double, close double, volume double"))
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    bars = made.mapInArrow(counted, made.schema).persist()
    for name in ("one", "two"):
        _store(spark, str(tmp_path / name))
        assert [ps.append_prices(spark, str(tmp_path / name), b) for b in (bars, bars.filter("symbol = 'C'"))] == [3, 0]
    assert computed.value == 4 and bars.is_cached
    bars.unpersist()
    none = bars.limit(0)
    assert ps.append_prices(spark, str(tmp_path / "one"), none) == 0 and not none.is_cached


def _extract_rows(spark):
    rows = []
    for k, sym in enumerate(["A", "B", "C", "D", "E", "F"]):
        for d in range(1, 6):
            rows.append((100 + d, "f", dt.datetime(2025, 2, d), f" {sym.lower()} ", dt.datetime(2025, 1, d),
                         1.0, 1.0, 1.0, 10.0 + d + k, 1.0))
    rows.append((200, "f", dt.datetime(2025, 3, 1), None, dt.datetime(2025, 1, 9), 1.0, 1.0, 1.0, 1.0, 1.0))
    return spark.createDataFrame(rows, BAR_EXTRACTS)


def test_incremental_load_restart_equals_one_run(spark, tmp_path):
    extracts = _extract_rows(spark)
    listings = spark.createDataFrame([(s,) for s in "ABCDE"], "symbol string")
    results = []
    for mode in ("once", "restarted"):
        root = tmp_path / mode
        store = str(root / "store")
        _store(spark, store)
        work, rejects = str(root / "work"), str(root / "rejects")
        if mode == "restarted":
            for _ in range(2):
                rj.IncrementalLoad(spark, store, work, rejects, n_chunks=4).run(extracts, listings, max_chunks=1)
        load = rj.IncrementalLoad(spark, store, work, rejects, n_chunks=4)
        load.run(extracts, listings)
        assert load.finished() and load.counts() == {"appended": 23, "skipped": 7}
        rj.IncrementalLoad(spark, store, work, rejects, n_chunks=4).run(extracts, listings)
        results.append(sorted((r["symbol"], r["date"], r["close"]) for r in ps.scan_prices(spark, store).collect()))
        assert spark.read.parquet(rejects).count() == 1
    assert results[0] == results[1]
    a_dates = [d for s, d, _ in results[0] if s == "A"]
    assert a_dates == [dt.date(2025, 1, 1), dt.date(2025, 1, 1)] + [dt.date(2025, 1, d) for d in range(2, 6)]
    assert not any(s == "F" for s, _, _ in results[0])


def test_a_chunk_appended_but_not_recorded_is_not_appended_again(spark, tmp_path, monkeypatch):
    extracts = _extract_rows(spark)
    listings = spark.createDataFrame([(s,) for s in "ABCDE"], "symbol string")
    store, work = str(tmp_path / "store"), (str(tmp_path / "work"), str(tmp_path / "rejects"))
    _store(spark, store)
    add, added = ps.add_rows, []

    def add_and_stop(*args):
        add(*args)
        added.append(args)
        raise KeyboardInterrupt

    monkeypatch.setattr(ps, "add_rows", add_and_stop)
    with pytest.raises(KeyboardInterrupt):
        rj.IncrementalLoad(spark, store, *work, n_chunks=2).run(extracts, listings)
    monkeypatch.setattr(ps, "add_rows", add)
    rj.IncrementalLoad(spark, store, *work, n_chunks=2).run(extracts, listings)
    rows = ps.scan_prices(spark, store)
    assert rows.count() == 3 + 23 == rows.select("id").distinct().count()


def test_a_resumed_load_looks_for_its_rows_only_among_later_ids(spark, tmp_path, monkeypatch):
    extracts = _extract_rows(spark)
    listings = spark.createDataFrame([(s,) for s in "ABCDE"], "symbol string")
    store, work = str(tmp_path / "store"), (str(tmp_path / "work"), str(tmp_path / "rejects"))
    _store(spark, store)
    rj.IncrementalLoad(spark, store, *work, n_chunks=2).run(extracts, listings, max_chunks=1)
    add, plans = ps.add_rows, []

    def add_and_keep_plan(spark, path, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        add(spark, path, rows)

    monkeypatch.setattr(ps, "add_rows", add_and_keep_plan)
    load = rj.IncrementalLoad(spark, store, *work, n_chunks=2)
    load.run(extracts, listings)
    assert len(plans) == 1 and "LeftAnti" in plans[0] and re.search(r"id#\d+L >= 4\b", plans[0])
    stored = ps.scan_prices(spark, store)
    assert load.counts() == {"appended": 23, "skipped": 7} and stored.count() == 3 + 23
    assert load.first_id() == 4 and stored.filter(f"id >= {load.first_id()}").count() == 23


def test_a_load_without_new_bars_can_be_resumed(spark, tmp_path):
    listings = spark.createDataFrame([("A",)], "symbol string")
    old = _extract_rows(spark).filter("trim(symbol) = 'a' AND ts < '2025-01-02'")
    for name, extracts, skipped in (("none", old.limit(0), 0), ("stored", old.unionAll(old), 1)):
        store = str(tmp_path / name / "store")
        _store(spark, store)
        for chunks in (1, None):
            load = rj.IncrementalLoad(spark, store, str(tmp_path / name / "work"), str(tmp_path / name / "rejects"), n_chunks=2)
            assert load.run(extracts, listings, max_chunks=chunks).count() == 0
        assert load.finished() and load.counts() == {"appended": 0, "skipped": skipped} and load.first_id() is None
        assert ps.scan_prices(spark, store).count() == 3


def test_a_later_load_reads_only_its_months(spark, tmp_path):
    store = str(tmp_path / "store")
    _store(spark, store)
    ps.add_rows(spark, store, spark.createDataFrame([(9, "A", dt.date(2025, 3, 3), *[1.0] * 5, None)], BAR_STORE))
    late = ps.scan_prices(spark, store, dt.date(2025, 3, 1))
    assert [r["id"] for r in late.collect()] == [9] and "month" not in late.columns
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and ">= 202503" in plan


def test_cache_folder_of_real_files(spark, tmp_path):
    folder = tmp_path / "data_cache"
    folder.mkdir()
    (folder / "AAA.csv").write_text("Date,Open,High,Low,Close,Volume,symbol\n2024-01-02,1,2,0.5,1.5,100,AAA\n")
    (folder / "BBB.csv").write_text(",Date,Close,High,Low,Open,Volume\r\n0,2024-01-02,10,11,9,9.5,5\r\n\r\n")
    lines = csv_cache.read_cache_folder(spark, str(folder))
    got = {r["symbol"]: r for r in csv_cache.parse_cache_lines(lines).collect()}
    assert got["AAA"]["close"] == 1.5 and got["BBB"]["open"] == 9.5 and len(got) == 2


def test_build_session_settings(spark):
    from candlewick.session import build_session
    s = build_session()
    assert s.conf.get("spark.sql.session.timeZone") == "UTC"


def test_indicators_are_kept_for_appended_bars_without_a_join_over_the_history(spark):
    day = lambda i: dt.date(2024, 1, 1 + i)
    bar = lambda symbol, i, close: (symbol, day(i), close, close, close, close, 1.0)
    store = spark.createDataFrame([(n, *bar(*b), dt.datetime(2024, 2, 1)) for n, b in enumerate(
        [("A", 0, 10.0), ("A", 1, 20.0), ("B", 0, 7.0)])], BAR_STORE)
    appended = spark.createDataFrame([bar("A", 1, 99.0), bar("A", 2, 30.0), bar("C", 0, 5.0)], (
        "symbol string, date date, open double, high double, low double, close double, volume double"))
    found = rj.indicators_for_new(store, appended)
    got = {(r["symbol"], r["date"]): (r["close"], r["daily_return"]) for r in found.collect()}
    assert got == {("A", day(1)): (20.0, 1.0), ("A", day(2)): (30.0, 0.5), ("C", day(0)): (5.0, None)}
    after_windows = found._jdf.queryExecution().optimizedPlan().toString().split("Window")[0]
    assert "Join" not in after_windows
