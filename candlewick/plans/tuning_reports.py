"""Reports over logged hyper-parameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import tuning
from candlewick.sources.tables import read_table


def cv_leaderboard(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    return tuning.leaderboard(read_table(spark, data_dir, "tuning_trials"), top=top)


CV_LEADERBOARD_SQL = """
WITH last AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, candidate, fold ORDER BY finished_at DESC, trial_id DESC) AS k
    FROM tuning_trials WHERE status = 'ok'
  ) WHERE k = 1 AND fold IN (0, 1, 2)
),
per AS (
  SELECT run_id, candidate, AVG(test_auc) AS m, STDDEV_POP(test_auc) AS s, AVG(train_auc) AS tr,
    ANY_VALUE(params) FILTER (WHERE fold = 0) AS params
  FROM last GROUP BY run_id, candidate HAVING COUNT(DISTINCT fold) = 3
),
r AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY run_id ORDER BY m DESC) AS INTEGER) AS rank_test FROM per
),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY rank_test, candidate) AS kk FROM r)
SELECT run_id, candidate,
  {'n_estimators': params.n_estimators, 'max_depth': params.max_depth, 'learning_rate': params.learning_rate,
   'min_child_weight': params.min_child_weight, 'gamma': params.gamma, 'subsample': params.subsample,
   'colsample_bytree': params.colsample_bytree, 'reg_alpha': params.reg_alpha,
   'reg_lambda': params.reg_lambda} AS params,
  m AS mean_test_auc, s AS std_test_auc, tr AS mean_train_auc, rank_test
FROM k WHERE kk <= 5
"""
