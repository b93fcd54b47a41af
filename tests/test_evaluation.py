import random

import pytest
from pyspark.sql import functions as F

from candlewick.operators import evaluation as ev
from candlewick.operators.scores import latest_scores, with_signal


def _scored(spark, pairs):
    return spark.createDataFrame([(int(y), float(s)) for y, s in pairs], "target int, score double")


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_example_with_tie(spark):
    row = ev.roc_auc_global(_scored(spark, [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)])).first()
    assert row["roc_auc"] == pytest.approx(0.875) and row["n_pos"] == 2 and row["n_neg"] == 2


def test_auc_matches_brute_force_with_many_ties(spark):
    rng = random.Random(3)
    pairs = [(rng.random() < 0.3, round(rng.random(), 2)) for _ in range(600)]
    pairs += [(1, 1.0), (0, 0.0), (1, 0.0), (0, 1.0)]
    got = ev.roc_auc_global(_scored(spark, pairs)).first()["roc_auc"]
    assert got == pytest.approx(brute_auc(pairs), abs=1e-12)


def test_binned_auc_is_close(spark):
    rng = random.Random(5)
    pairs = [(rng.random() < 0.4, rng.random() ** 2) for _ in range(2000)]
    got = ev.roc_auc_binned(_scored(spark, pairs)).first()["roc_auc"]
    assert abs(got - brute_auc(pairs)) < 0.002


def test_auc_null_with_one_class_and_empty(spark):
    assert ev.roc_auc_global(_scored(spark, [(1, 0.2), (1, 0.3)])).first()["roc_auc"] is None
    empty = ev.roc_auc_global(spark.createDataFrame([], "target int, score double")).first()
    assert empty["roc_auc"] is None and empty["n_pos"] == 0


def test_trade_stats_example(spark):
    df = spark.createDataFrame([(0.05,), (0.03,), (-0.02,)], "future_return double")
    r = ev.trade_stats(df).first()
    assert r["n_trades"] == 3 and r["n_winners"] == 1
    assert r["avg_return"] == pytest.approx(0.02) and r["median_return"] == pytest.approx(0.03)
    assert r["sharpe"] == pytest.approx(4.0, abs=1e-6)


def test_trade_stats_one_and_no_trades(spark):
    one = ev.trade_stats(spark.createDataFrame([(0.05,)], "future_return double")).first()
    assert one["sharpe"] == 0.0 and one["n_trades"] == 1
    none = ev.trade_stats(spark.createDataFrame([], "future_return double")).first()
    assert none["n_trades"] == 0 and none["avg_return"] == 0.0 and none["sharpe"] == 0.0


def test_threshold_inclusive_and_strict(spark):
    df = spark.createDataFrame([(0.5,)], "score double")
    assert with_signal(df).first()["prediction"] == 1
    assert with_signal(df, inclusive=False).first()["signal"] == "HOLD"


def test_classification_report_and_metrics(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)], "target int, prediction int")
    counts = ev.confusion_counts(df)
    m = ev.metrics_from_counts(counts).first()
    assert (m["tp"], m["fn"], m["tn"], m["fp"]) == (1, 1, 2, 1)
    assert m["accuracy"] == pytest.approx(0.6) and m["precision"] == pytest.approx(0.5)
    rep = {r["label"]: r for r in ev.class_report(counts).collect()}
    assert rep["Buy"]["support"] == 2 and rep["Don't Buy"]["recall"] == pytest.approx(2 / 3)
    assert rep["accuracy"]["precision"] is None and rep["accuracy"]["f1"] == pytest.approx(0.6)
    assert rep["weighted avg"]["f1"] == pytest.approx((2 * 0.5 + 3 * (2 * (2 / 3) * (2 / 3) / (4 / 3))) / 5)


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(0, 0)], "target int, prediction int")
    m = ev.metrics_from_counts(ev.confusion_counts(df)).first()
    assert m["precision"] == 0.0 and m["recall"] == 0.0 and m["f1"] == 0.0


def test_metrics_by_split_fills_missing_split(spark):
    df = spark.createDataFrame([("train", 1, 0.9, 1), ("train", 0, 0.2, 0)],
                               "split string, target int, score double, prediction int")
    rows = {r["metric"]: r for r in ev.metrics_by_split(df).collect()}
    assert rows["ROC AUC"]["train"] == 1.0 and rows["ROC AUC"]["test"] == 0.0
    assert rows["Accuracy"]["test"] == 0.0


def test_threshold_sweep_keeps_empty_thresholds(spark):
    df = spark.createDataFrame([(0.45, 0.05), (0.55, -0.01)], "score double, future_return double")
    rows = {r["threshold"]: r for r in ev.threshold_sweep(df, (0.4, 0.5, 0.9)).collect()}
    assert rows[0.4]["n_trades"] == 2 and rows[0.5]["n_trades"] == 1 and rows[0.9]["n_trades"] == 0
    assert rows[0.9]["win_rate"] == 0.0


def test_latest_scores_rescores_and_copies(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    d = dt.date(2025, 1, 1)
    rows = [(1, "gbt_v1", "A", d, 0.2, t1), (2, "gbt_v1", "A", d, 0.7, t2), (2, "gbt_v1", "A", d, 0.7, t2),
            (3, "gbt_v1", "B", d, None, t2), (4, "gbt_v1", "B", d, 0.4, t1), (5, "gbt_v2", "C", d, 0.9, t1),
            (6, "gbt_v1", "D", d, 0.1, t2), (7, "gbt_v1", "D", d, 0.3, t2)]
    df = spark.createDataFrame(rows, "score_id long, model_id string, symbol string, date date, score double, "
                                     "scored_at timestamp")
    got = {r["symbol"]: r["score"] for r in latest_scores(df).collect()}
    assert got == {"A": 0.7, "B": 0.4, "D": 0.3}


def test_confidence_bins(spark):
    from candlewick.operators.scores import confidence_bins
    df = spark.createDataFrame([(1.0, "BUY"), (0.0, "HOLD"), (0.05, "HOLD")], "confidence double, signal string")
    got = {(r["signal"], r["bin"]): r["n"] for r in confidence_bins(df).collect()}
    assert got == {("BUY", 20): 1, ("HOLD", 1): 1, ("HOLD", 2): 1}
    assert F is not None
