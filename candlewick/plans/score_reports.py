"""Evaluation of stored model scores as a classifier and as a trading rule.

Scores are de-duplicated per (symbol, date) and joined with each bar's
7-bar forward label; every metric below is one aggregation over that join.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators import evaluation as ev
from candlewick.operators import scores as sc
from candlewick.operators.dataset import TEST_START, TRAIN_END
from candlewick.plans.common import BARS_CTE, bars
from candlewick.schemas import PREDICTIONS
from candlewick.session import run_folder
from candlewick.sources import sinks
from candlewick.sources.tables import read_table


def scored(spark: SparkSession, data_dir: str, model_id: str = sc.DEFAULT_MODEL,
           start: dt.date | None = None) -> DataFrame:
    """Latest score per (symbol, date) with its forward label, from ``start`` on.

    A label looks only forward, so older bars are never read.
    """
    scores = sc.latest_scores(read_table(spark, data_dir, "signal_scores"), model_id)
    return sc.labelled_scores(scores, sc.bar_labels(bars(spark, data_dir, start)))


def test_rows(spark: SparkSession, data_dir: str, test_start: dt.date = TEST_START) -> DataFrame:
    return scored(spark, data_dir, start=test_start)


def threshold_signal(spark: SparkSession, data_dir: str, threshold: float = 0.5, inclusive: bool = True) -> DataFrame:
    s = sc.latest_scores(read_table(spark, data_dir, "signal_scores"))
    return (sc.with_signal(s, threshold=threshold, inclusive=inclusive)
                  .select("symbol", "date", "score", "prediction", "signal"))


def signal_filter(spark: SparkSession, data_dir: str, only_buys: bool = True, min_confidence: float = 0.0) -> DataFrame:
    s = sc.with_signal(sc.latest_scores(read_table(spark, data_dir, "signal_scores")))
    return sc.filter_signals(s, only_buys, min_confidence).select("symbol", "date", "score", "signal")


def _predicted_test(spark, data_dir):
    return sc.with_signal(test_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_counts(_predicted_test(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ev.metrics_from_counts(ev.confusion_counts(_predicted_test(spark, data_dir)))
    return m.select("accuracy", "precision", "recall", "f1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc_global(test_rows(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    return ev.roc_auc_binned(test_rows(spark, data_dir), bins=bins)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.class_report(ev.confusion_counts(_predicted_test(spark, data_dir)))


def metrics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five metrics for train and test, written as the model metrics table."""
    df = scored(spark, data_dir)
    split = (F.when(F.col("date") <= F.lit(TRAIN_END), "train")
             .when(F.col("date") >= F.lit(TEST_START), "test"))
    df = sc.with_signal(df.withColumn("split", split).filter(F.col("split").isNotNull()))
    table = ev.metrics_by_split(df)
    path = out_dir or os.path.join(run_folder(spark, "model_metrics"), "model_metrics")
    return sinks.save_and_reload(table, path)


def trading_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """The test period traded as 'buy when the score reaches the threshold', written as a table."""
    trades = test_rows(spark, data_dir).filter(F.col("score") >= threshold)
    table = ev.trade_stats(trades)
    path = out_dir or os.path.join(run_folder(spark, "trading_metrics"), "trading_metrics")
    return sinks.save_and_reload(table, path)


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds=(0.4, 0.5, 0.6)) -> DataFrame:
    return ev.threshold_sweep(test_rows(spark, data_dir), thresholds)


def model_comparison(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every scoring model on the test rows that all models have scored: classifier and trading metrics."""
    scores = sc.latest_scores_by_model(read_table(spark, data_dir, "signal_scores"))
    n_models = scores.agg(F.count_distinct("model_id").alias("n")).first()["n"]
    rows = sc.labelled_scores(scores, sc.bar_labels(bars(spark, data_dir, TEST_START)))
    in_all = F.count(F.lit(1)).over(Window.partitionBy("symbol", "date")) == n_models
    shared = rows.withColumn("__shared", in_all).filter("__shared").select("model_id", "score", "target",
                                                                          "future_return")
    shared = sc.with_signal(shared, threshold=threshold).persist()
    keys = ["model_id"]
    quality = ev.metrics_from_counts(ev.confusion_counts(shared, keys=keys))
    trades = ev.trade_stats(shared.filter(F.col("prediction") == 1), keys=keys, with_median=False)
    table = (quality.join(ev.roc_auc(shared, keys=keys).select("model_id", "roc_auc"), keys)
             .join(trades.select("model_id", "n_trades", "avg_return", "sharpe"), keys, "left"))
    return table.select(
        "model_id", (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_rows"), "accuracy", "precision",
        "recall", "f1", "roc_auc", F.coalesce("n_trades", F.lit(0)).cast("long").alias("n_trades"),
        F.coalesce("avg_return", F.lit(0.0)).alias("avg_return"), F.coalesce("sharpe", F.lit(0.0)).alias("sharpe"))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictions table: every labelled scored row, prediction = score > 0.5."""
    df = sc.with_signal(scored(spark, data_dir), inclusive=False)
    return df.select("symbol", "date", F.col("target").cast("int"), "future_return",
                     F.col("score").alias("pred_proba"), F.col("prediction").cast("int"))


def results_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the predictions table as CSV with a header and read it back losslessly."""
    path = out_dir or os.path.join(run_folder(spark, "predictions_csv"), "predictions")
    sinks.write_csv(predictions(spark, data_dir), path)
    return sinks.read_csv(spark, path, PREDICTIONS)


# Latest score per (symbol, date) of model gbt_v1 joined with each clean
# bar's 7-bar forward label, in DuckDB SQL.
SCORED_CTE = f"""
{BARS_CTE},
s AS (
  SELECT symbol, date, score FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, date ORDER BY scored_at DESC, score_id DESC) AS k
    FROM signal_scores WHERE model_id = 'gbt_v1' AND score IS NOT NULL AND isfinite(score)
  ) WHERE k = 1
),
lab AS (
  SELECT symbol, date, (LEAD(close, 7) OVER (PARTITION BY symbol ORDER BY date) - close) / close AS future_return
  FROM bars
),
sl AS (
  SELECT s.symbol, s.date, s.score, l.future_return, CAST(l.future_return > 0.03 AS INTEGER) AS target
  FROM s JOIN lab l ON l.symbol = s.symbol AND l.date = s.date WHERE l.future_return IS NOT NULL
),
te AS (SELECT *, CAST(score >= 0.5 AS INTEGER) AS prediction FROM sl WHERE date >= DATE '2024-12-26')"""

THRESHOLD_SIGNAL_SQL = f"""
WITH {SCORED_CTE}
SELECT symbol, date, score, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction,
  CASE WHEN score >= 0.5 THEN 'BUY' ELSE 'HOLD' END AS signal
FROM s
"""

SIGNAL_FILTER_SQL = f"""
WITH {SCORED_CTE}
SELECT symbol, date, score, 'BUY' AS signal FROM s WHERE score >= 0.5 AND score >= 0.0
"""

CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CTE}
SELECT COUNT(*) FILTER (WHERE target = 0 AND prediction = 0) AS tn,
  COUNT(*) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
  COUNT(*) FILTER (WHERE target = 1 AND prediction = 0) AS fn,
  COUNT(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp
FROM te
"""

_COUNTS = """
c AS (
  SELECT COUNT(*) FILTER (WHERE target = 0 AND prediction = 0) AS tn,
    COUNT(*) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
    COUNT(*) FILTER (WHERE target = 1 AND prediction = 0) AS fn,
    COUNT(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp
  FROM te
),
m AS (
  SELECT *, COALESCE((tp + tn) / NULLIF(tp + tn + fp + fn, 0), 0) AS accuracy,
    COALESCE(tp / NULLIF(tp + fp, 0), 0) AS p1, COALESCE(tp / NULLIF(tp + fn, 0), 0) AS r1,
    COALESCE(tn / NULLIF(tn + fn, 0), 0) AS p0, COALESCE(tn / NULLIF(tn + fp, 0), 0) AS r0
  FROM c
)"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {SCORED_CTE}, {_COUNTS}
SELECT accuracy AS accuracy, p1 AS precision, r1 AS recall,
  (COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0)) AS f1
FROM m
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORED_CTE}, {_COUNTS},
f AS (SELECT *, COALESCE(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f0, COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1,
        tn + fp AS s0, tp + fn AS s1 FROM m)
SELECT 'Don''t Buy' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT 'Buy', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, accuracy, s0 + s1 FROM f
UNION ALL SELECT 'macro avg', ((p0 + p1) / 2), ((r0 + r1) / 2), ((f0 + f1) / 2), s0 + s1 FROM f
UNION ALL SELECT 'weighted avg', (COALESCE((p0 * s0 + p1 * s1) / NULLIF(s0 + s1, 0), 0)),
  (COALESCE((r0 * s0 + r1 * s1) / NULLIF(s0 + s1, 0), 0)),
  (COALESCE((f0 * s0 + f1 * s1) / NULLIF(s0 + s1, 0), 0)), s0 + s1 FROM f
"""

# Exact AUC by brute force over all (positive, negative) pairs: the share of
# pairs where the positive scores higher, ties counting one half.
ROC_AUC_SQL = f"""
WITH {SCORED_CTE},
pos AS (SELECT score FROM te WHERE target = 1), neg AS (SELECT score FROM te WHERE target = 0),
cnt AS (SELECT (SELECT COUNT(*) FROM pos) AS n_pos, (SELECT COUNT(*) FROM neg) AS n_neg),
pairs AS (
  SELECT SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS u
  FROM pos p, neg n
)
SELECT (CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END) AS roc_auc, n_pos, n_neg
FROM cnt, pairs
"""

_TRADES = """
tr AS (SELECT future_return AS r FROM te WHERE score >= 0.5)"""

TRADING_METRICS_SQL = f"""
WITH {SCORED_CTE}, {_TRADES}
SELECT COUNT(r) AS n_trades, COUNT(*) FILTER (WHERE r > 0.03) AS n_winners,
  (COALESCE(COUNT(*) FILTER (WHERE r > 0.03) / NULLIF(COUNT(r), 0), 0)) AS win_rate,
  (COALESCE(AVG(r), 0)) AS avg_return, (COALESCE(QUANTILE_CONT(r, 0.5), 0)) AS median_return,
  (COALESCE(STDDEV_SAMP(r), 0)) AS std_return,
  (CASE WHEN STDDEV_SAMP(r) > 0 THEN AVG(r) / STDDEV_SAMP(r) * SQRT(52) ELSE 0 END) AS sharpe
FROM tr
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {SCORED_CTE},
t AS (SELECT UNNEST([0.4, 0.5, 0.6]) AS threshold)
SELECT CAST(t.threshold AS DOUBLE) AS threshold, COUNT(te.score) AS n_trades,
  (COALESCE(COUNT(*) FILTER (WHERE te.future_return > 0.03) / NULLIF(COUNT(te.score), 0), 0)) AS win_rate,
  (COALESCE(AVG(te.future_return), 0)) AS avg_return,
  (CASE WHEN STDDEV_SAMP(te.future_return) > 0 THEN AVG(te.future_return) / STDDEV_SAMP(te.future_return) * SQRT(52) ELSE 0 END) AS sharpe
FROM t LEFT JOIN te ON te.score >= t.threshold
GROUP BY t.threshold
"""

METRICS_REPORT_SQL = f"""
WITH {SCORED_CTE},
sp AS (
  SELECT *, CASE WHEN date <= DATE '2024-12-25' THEN 'train' ELSE 'test' END AS split,
    CAST(score >= 0.5 AS INTEGER) AS prediction
  FROM sl WHERE date <= DATE '2024-12-25' OR date >= DATE '2024-12-26'
),
names AS (SELECT UNNEST(['train', 'test']) AS split),
c AS (
  SELECT n.split,
    COUNT(sp.score) FILTER (WHERE target = 0 AND prediction = 0) AS tn,
    COUNT(sp.score) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
    COUNT(sp.score) FILTER (WHERE target = 1 AND prediction = 0) AS fn,
    COUNT(sp.score) FILTER (WHERE target = 1 AND prediction = 1) AS tp
  FROM names n LEFT JOIN sp ON sp.split = n.split GROUP BY n.split
),
auc AS (
  SELECT p.split, SUM(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END)
    / (COUNT(*)) AS a
  FROM sp p JOIN sp q ON p.split = q.split AND p.target = 1 AND q.target = 0 GROUP BY p.split
),
m AS (
  SELECT c.split, COALESCE((tp + tn) / NULLIF(tp + tn + fp + fn, 0), 0) AS acc,
    COALESCE(tp / NULLIF(tp + fp, 0), 0) AS p, COALESCE(tp / NULLIF(tp + fn, 0), 0) AS r, COALESCE(auc.a, 0) AS a
  FROM c LEFT JOIN auc ON auc.split = c.split
),
v AS (SELECT split, acc, p, r, COALESCE(2 * p * r / NULLIF(p + r, 0), 0) AS f, a FROM m)
SELECT metric, MAX(CASE WHEN split = 'train' THEN val END) AS train,
  MAX(CASE WHEN split = 'test' THEN val END) AS test
FROM (
  SELECT split, 'Accuracy' AS metric, acc AS val FROM v UNION ALL SELECT split, 'Precision', p FROM v
  UNION ALL SELECT split, 'Recall', r FROM v UNION ALL SELECT split, 'F1 Score', f FROM v
  UNION ALL SELECT split, 'ROC AUC', a FROM v
) GROUP BY metric
"""

RESULTS_CSV_SQL = f"""
WITH {SCORED_CTE}
SELECT symbol, date, target, future_return, score AS pred_proba, CAST(score > 0.5 AS INTEGER) AS prediction FROM sl
"""

MODEL_COMPARISON_SQL = f"""
WITH {SCORED_CTE},
every AS (
  SELECT model_id, symbol, date, score FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY model_id, symbol, date ORDER BY scored_at DESC, score_id DESC) AS k
    FROM signal_scores WHERE score IS NOT NULL AND isfinite(score)
  ) WHERE k = 1
),
r AS (
  SELECT model_id, score, future_return, future_return > 0.03 AS up, score >= 0.5 AS buy,
    COUNT(*) OVER (PARTITION BY symbol, date) AS n
  FROM every JOIN lab USING (symbol, date) WHERE future_return IS NOT NULL AND date >= DATE '2024-12-26'
),
c AS (SELECT * FROM r WHERE n = (SELECT COUNT(DISTINCT model_id) FROM every)),
m AS (
  SELECT model_id, COUNT(*) AS n_rows, AVG(CAST(up = buy AS DOUBLE)) AS accuracy,
    COALESCE(COUNT(*) FILTER (WHERE up AND buy) / NULLIF(COUNT(*) FILTER (WHERE buy), 0), 0) AS precision,
    COALESCE(COUNT(*) FILTER (WHERE up AND buy) / NULLIF(COUNT(*) FILTER (WHERE up), 0), 0) AS recall,
    COUNT(*) FILTER (WHERE buy) AS n_trades,
    COALESCE(AVG(future_return) FILTER (WHERE buy), 0) AS avg_return,
    STDDEV_SAMP(future_return) FILTER (WHERE buy) AS sd
  FROM c GROUP BY model_id
),
a AS (
  SELECT p.model_id, AVG(CASE WHEN p.score > q.score THEN 1 WHEN p.score = q.score THEN 0.5 ELSE 0 END) AS roc_auc
  FROM c p JOIN c q ON p.model_id = q.model_id AND p.up AND NOT q.up GROUP BY p.model_id
)
SELECT m.model_id, n_rows, accuracy, precision, recall,
  COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1, roc_auc, n_trades, avg_return,
  CASE WHEN sd > 0 THEN avg_return / sd * SQRT(52) ELSE 0 END AS sharpe
FROM m LEFT JOIN a USING (model_id)
"""
