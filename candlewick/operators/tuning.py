"""Hyper-parameter search logs: retries, complete candidates and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def leaderboard(trials: DataFrame, n_folds: int = 3, top: int = 5) -> DataFrame:
    """The ``top`` candidates of each run by mean fold test AUC.

    Per (run, candidate, fold) the latest successful attempt counts (ties:
    larger trial_id). Candidates need every fold. rank_test = 1 + candidates
    of the run with a higher mean; std is the population deviation.
    """
    ok = trials.filter(F.col("status") == "ok")
    last = (ok.groupBy("run_id", "candidate", "fold")
            .agg(F.max(F.struct("finished_at", "trial_id", "params", "train_auc", "test_auc")).alias("t"))
            .select("run_id", "candidate", "fold", "t.params", "t.train_auc", "t.test_auc"))
    folds = list(range(n_folds))
    per = (last.filter(F.col("fold").isin(folds))
           .groupBy("run_id", "candidate")
           .agg(F.count_distinct("fold").alias("__folds"), F.avg("test_auc").alias("mean_test_auc"),
                F.stddev_pop("test_auc").alias("std_test_auc"), F.avg("train_auc").alias("mean_train_auc"),
                F.max(F.when(F.col("fold") == 0, F.col("params"))).alias("params"))
           .filter(F.col("__folds") == n_folds))
    run = Window.partitionBy("run_id")
    ranked = per.withColumn("rank_test", F.rank().over(run.orderBy(F.desc("mean_test_auc"))).cast("int"))
    kept = ranked.withColumn("__k", F.row_number().over(run.orderBy("rank_test", "candidate"))).filter(
        F.col("__k") <= top)
    return kept.select("run_id", "candidate", "params", "mean_test_auc", "std_test_auc", "mean_train_auc", "rank_test")
