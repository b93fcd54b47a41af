"""Ranks and ROC AUC from ranges of scores, with crowded and repeated scores."""

import random

from pyspark.sql import functions as F

from candlewick.functions.ranges import with_range
from candlewick.operators import evaluation as ev
from candlewick.operators.scores import rank_by_confidence
from candlewick.operators.sizing import add_position_ordinal
from tests.test_evaluation import brute_auc


def crowded(n=3000):
    """Made-up labels and scores, all of which but two lie within 0.00007 of each other."""
    r = random.Random(1)
    drawn = [(int(r.random() < 0.4), r.random()) for _ in range(n)]
    return [(y, 0.50001 + 0.00007 * (s + y * 0.3)) for y, s in drawn] + [(0, 0.0), (1, 1.0)]


def test_crowded_scores_spread_over_ranges_and_keep_the_auc(spark):
    pairs = crowded()
    df = spark.createDataFrame(pairs, "target int, score double").repartition(5)
    sizes = with_range(df, "score", "r")[0].groupBy("r").count().agg(F.max("count")).first()[0]
    assert sizes < len(pairs) / 100
    assert abs(ev.roc_auc_global(df).first()["roc_auc"] - brute_auc(pairs)) < 1e-12
    assert abs(ev.roc_auc_binned(df).first()["roc_auc"] - brute_auc(pairs)) < 0.002
    assert abs(ev.roc_auc_binned(df.where("score = 1.0 OR score = 0.0")).first()["roc_auc"] - 1.0) < 1e-12
    assert ev.roc_auc_binned(df.limit(0)).first()["roc_auc"] is None


def test_ranks_with_many_equal_scores(spark):
    r = random.Random(2)
    names = [a + b + c for a in "ABZa" for b in ".AZ" for c in "ABCDEFGH"]
    rows = [(f"{name}{i}", r.choice([0.5, 0.5, 0.5, 1.0, 0.0, r.random()])) for name in names for i in range(6)]
    df = spark.createDataFrame(rows, "symbol string, confidence double").repartition(3)
    got = {x["symbol"]: x["rank"] for x in rank_by_confidence(df).collect()}
    assert got == {s: i + 1 for i, (s, _) in enumerate(sorted(rows, key=lambda x: (-x[1], x[0])))}
    assert rank_by_confidence(df.limit(0)).count() == 0
    plans = rank_by_confidence(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number() windowspecdefinition(__range" in plans


def test_place_among_the_signals_of_a_date(spark):
    rows = [(s, d) for d in ("2025-01-01", "2025-01-02") for s in ("B", "AB", "AC.L", "AB1", "Z", "a")]
    df = spark.createDataFrame(rows[:-2], "symbol string, date string").withColumn("date", F.to_date("date"))
    got = {(x["symbol"], str(x["date"])): x["n_positions"] for x in add_position_ordinal(df).collect()}
    assert got == {(s, d): 1 + sum(t < s and e == d for t, e in rows[:-2]) for s, d in rows[:-2]}
