"""Repair and correction of a stored price table, also after a stop between the two writes of a job."""

import datetime as dt

from candlewick.plans import upkeep_jobs as up
from candlewick.schemas import BAR_EXTRACTS, BAR_STORE
from candlewick.sources import versions

NAN = float("nan")
DAY, LOADED, LATER = dt.date(2024, 1, 2), dt.datetime(2024, 1, 3), dt.datetime(2024, 2, 1)


def bar(i, symbol, close, volume=5.0, day=DAY):
    return i, symbol, day, 1.0, 2.0, 0.5, close, volume, LOADED


def stored(spark, folder, rows):
    versions.publish(spark.createDataFrame(rows, BAR_STORE), folder)


def ids(df):
    return sorted(r["id"] for r in df.collect())


def stop(*args, **kwargs):
    raise InterruptedError


def test_repair_moves_each_bad_row_once(spark, tmp_path, monkeypatch):
    folder, quarantine = str(tmp_path / "prices"), str(tmp_path / "quarantine")
    stored(spark, folder, [bar(1, "A", NAN), bar(2, "A", 10.0, None), bar(3, "A", 11.0), bar(4, "A", 0.0),
                           bar(5, "B", None), bar(6, "a", 7.0), bar(7, "C", 8.0), bar(8, "C", 8.0)])
    with monkeypatch.context() as patch:
        patch.setattr(versions, "publish", stop)
        try:
            up.repair_prices(spark, folder, quarantine)
        except InterruptedError:
            pass
    assert ids(versions.current_rows(spark, folder)) == list(range(1, 9))
    assert up.repair_prices(spark, folder, quarantine) == 5
    assert up.repair_prices(spark, folder, quarantine) == 0
    assert ids(versions.current_rows(spark, folder)) == [2, 6, 7]
    assert {r["id"]: r["reason"] for r in up.read_side(spark, quarantine).collect()} == {
        1: "unusable", 3: "repeat", 4: "unusable", 5: "unusable", 8: "repeat"}
    assert ids(up.read_side(spark, quarantine)) == [1, 3, 4, 5, 8]
    assert len(versions.current_versions(spark, folder)) == 1


def delivery(extract_id, symbol, close, volume, received_at):
    return extract_id, "f", received_at, symbol, dt.datetime(2024, 1, 2, 16), 1.0, 2.0, 0.5, close, volume


def test_last_delivery_after_the_load_corrects_all_copies(spark, tmp_path, monkeypatch):
    folder, history = str(tmp_path / "prices"), str(tmp_path / "replaced")
    stored(spark, folder, [bar(1, "A", 10.0), bar(2, "A", 12.0, NAN), bar(3, "B", 20.0), bar(4, "C", 30.0),
                           bar(5, "A", 9.0, day=dt.date(2024, 1, 3))])
    extracts = spark.createDataFrame([
        delivery(1, "A", 11.0, 7.0, LATER), delivery(2, " a ", 12.0, None, LATER), delivery(3, "A", NAN, 9.0, LATER),
        delivery(4, "B", 21.0, 5.0, LOADED), delivery(5, "C", 30.0, 5.0, LATER)], BAR_EXTRACTS)
    with monkeypatch.context() as patch:
        patch.setattr(versions, "publish", stop)
        try:
            up.apply_corrections(spark, folder, extracts, history)
        except InterruptedError:
            pass
    got = up.apply_corrections(spark, folder, extracts, history)
    assert [(r["id"], r["close"], r["volume"], r["old_close"]) for r in got.collect()] == [(1, 12.0, 5.0, 10.0)]
    assert [r["symbol"] for r in up.changed_symbols(got).collect()] == ["A"]
    assert up.apply_corrections(spark, folder, extracts, history).isEmpty()
    assert {r["id"]: r["close"] for r in versions.current_rows(spark, folder).collect()} == {
        1: 12.0, 2: 12.0, 3: 20.0, 4: 30.0, 5: 9.0}
    assert ids(up.read_side(spark, history)) == [1]
    later = spark.createDataFrame([delivery(6, "B", 22.0, 5.0, LATER)], BAR_EXTRACTS)
    assert ids(up.apply_corrections(spark, folder, extracts.unionByName(later), history)) == [3]
