"""Classifier and trading-rule evaluation as aggregations.

Everything here is a partial + final aggregate (map-side combine), so the
shuffled data is one small record per group and partition, whatever the
number of scored rows. The exact ROC AUC keeps that property by working on
distinct scores and prefix sums over ranges of scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.order_stats import exact_quantile
from candlewick.functions.ranges import with_range

WEEKLY_SHARPE = math.sqrt(52)
DAILY_SHARPE = math.sqrt(252)
METRIC_NAMES = ["Accuracy", "Precision", "Recall", "F1 Score", "ROC AUC"]


def threshold_flag(score: Column, threshold: float = 0.5, inclusive: bool = True) -> Column:
    """1 when the score reaches the threshold (strictly above if not inclusive)."""
    hit = score >= threshold if inclusive else score > threshold
    return F.when(hit, 1).otherwise(0)


def trade_stats(trades: DataFrame, ret: str = "future_return", keys: Sequence[str] = (),
                win_threshold: float = 0.03, annualise: float = WEEKLY_SHARPE, zeros_when_empty: bool = True,
                with_median: bool = True) -> DataFrame:
    """n_trades, n_winners, win_rate, avg/median/std of return and Sharpe.

    Sharpe = avg / std * ``annualise``, 0 unless std > 0. With no trades a
    global summary is all zeros; grouped summaries omit empty groups. Grouped
    medians use Spark's exact percentile per group (a symbol's trades are
    bounded by its trading days); the ungrouped median is found by
    ``exact_quantile``, which never gathers the column in one task.
    """
    r = F.col(ret)
    aggs = [F.count(r).alias("n_trades"), F.count_if(r > win_threshold).alias("n_winners"),
            F.avg(r).alias("avg_return")]
    if with_median and keys:
        aggs.append(F.percentile(r, 0.5).alias("median_return"))
    elif with_median:
        aggs.append(F.lit(exact_quantile(trades, ret, 0.5)).cast("double").alias("median_return"))
    aggs.append(F.stddev_samp(r).alias("std_return"))
    out = trades.groupBy(*keys).agg(*aggs)
    sd = F.col("std_return")
    out = (out.withColumn("win_rate", F.try_divide(F.col("n_winners"), F.col("n_trades")))
           .withColumn("sharpe", F.when(sd > 0, F.col("avg_return") / sd * annualise).otherwise(F.lit(0.0))))
    cols = [*keys, "n_trades", "n_winners", "win_rate", "avg_return"]
    cols += ["median_return"] if with_median else []
    cols += ["std_return", "sharpe"]
    out = out.select(*cols)
    if zeros_when_empty:
        out = out.na.fill(0.0, [c for c in cols if c not in keys and c not in ("n_trades", "n_winners")])
    return out


def confusion_counts(df: DataFrame, label: str = "target", pred: str = "prediction",
                     keys: Sequence[str] = ()) -> DataFrame:
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*keys).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; zero denominators give 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    z = F.lit(0.0)
    precision = F.coalesce(F.try_divide(tp, tp + fp), z)
    recall = F.coalesce(F.try_divide(tp, tp + fn), z)
    return (counts
            .withColumn("accuracy", F.coalesce(F.try_divide(tp + tn, tp + tn + fp + fn), z))
            .withColumn("precision", precision.cast("double"))
            .withColumn("recall", recall.cast("double"))
            .withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                      F.col("precision") + F.col("recall")), z)))


def score_counts(df: DataFrame, label: str = "target", score: str = "score", keys: Sequence[str] = (),
                 extra: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score (and ``extra`` columns), map-side combined."""
    s = F.col(score)
    return (df.filter(s.isNotNull() & F.col(label).isNotNull())
            .groupBy(*keys, *extra, score)
            .agg(F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) != 1).alias("__neg")))


def auc_from_counts(per: DataFrame, score: str = "score", keys: Sequence[str] = ()) -> DataFrame:
    """ROC AUC per ``keys`` from (score, __pos, __neg) rows with distinct scores per key.

    Negatives ranked below each score come from a running sum inside a range
    of scores plus the total of the ranges before it. Ranges hold about
    equally many distinct scores, however crowded these are. They are found
    in a pass of their own, so ``per`` should be persisted.
    """
    keys = list(keys)
    per, _ = with_range(per, score, "__bkt")
    inside = Window.partitionBy(*keys, "__bkt").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("__below", F.coalesce(F.sum("__neg").over(inside), F.lit(0)))
    buckets = per.groupBy(*keys, "__bkt").agg(F.sum("__neg").alias("__bneg"))
    earlier = Window.partitionBy(*keys).orderBy("__bkt").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("__off", F.coalesce(F.sum("__bneg").over(earlier), F.lit(0))).drop("__bneg")
    joined = per.join(buckets, [*keys, "__bkt"])
    wins = F.col("__pos") * (F.col("__off") + F.col("__below") + 0.5 * F.col("__neg"))
    out = joined.groupBy(*keys).agg(F.sum(wins).alias("__u"), F.sum("__pos").alias("n_pos"),
                                    F.sum("__neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("__u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return out.select(*keys, auc.alias("roc_auc"), F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
                      F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"))


def roc_auc(df: DataFrame, label: str = "target", score: str = "score", keys: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per ``keys``: P(score_pos > score_neg) + 0.5 P(tie).

    Rows collapse to distinct scores first (partial aggregation), so no step
    gathers the scored rows in one task. NULL when either class is absent;
    without keys the result is one row even for empty input.
    """
    return auc_from_counts(score_counts(df, label, score, keys).persist(), score, keys)


def roc_auc_global(df: DataFrame, label: str = "target", score: str = "score") -> DataFrame:
    """``roc_auc`` over all rows: exactly one row."""
    return roc_auc(df, label, score)


def roc_auc_binned(df: DataFrame, label: str = "target", score: str = "score", bins: int = 1000) -> DataFrame:
    """Approximate ROC AUC in one row: scores fall into ``bins`` bins of about equally many rows, treated as ties.

    The error is at most half the share of (positive, negative) pairs that
    share a bin without having the same score, about 1 / ``bins``.
    """
    binned, _ = with_range(df.filter(F.col(score).isNotNull()), score, "__bin", bins)
    per = score_counts(binned, label, "__bin")
    below = F.coalesce(F.sum("__neg").over(Window.orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = per.withColumn("__wins", F.col("__pos") * (below + 0.5 * F.col("__neg"))).agg(
        F.sum("__wins").alias("u"), F.sum("__pos").alias("pos"), F.sum("__neg").alias("neg"))
    return totals.select(F.when((F.col("pos") > 0) & (F.col("neg") > 0),
                                F.col("u") / (F.col("pos").cast("double") * F.col("neg"))).alias("roc_auc"))


def class_report(counts: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted means."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    z = F.lit(0.0)

    def prf(tp_, fp_, fn_):
        p = F.coalesce(F.try_divide(tp_, tp_ + fp_).cast("double"), z)
        r = F.coalesce(F.try_divide(tp_, tp_ + fn_).cast("double"), z)
        f = F.coalesce(F.try_divide(2 * p * r, p + r), z)
        return p, r, f

    p0, r0, f0 = prf(tn, fn, fp)
    p1, r1, f1 = prf(tp, fp, fn)
    s0, s1 = tn + fp, tp + fn
    total = s0 + s1
    acc = F.coalesce(F.try_divide(tp + tn, total).cast("double"), z)

    def w(a, b):
        return F.coalesce(F.try_divide(a * s0 + b * s1, total), z)

    def entry(label, p, r, f, support):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        support.cast("long").alias("support"))

    none = F.lit(None).cast("double")
    row = counts.select(F.array(
        entry("Don't Buy", p0, r0, f0, s0),
        entry("Buy", p1, r1, f1, s1),
        entry("accuracy", none, none, acc, total),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        entry("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), total),
    ).alias("rows"))
    return row.select(F.inline("rows"))


def metrics_by_split(scored: DataFrame, splits=("train", "test"), label: str = "target",
                     score: str = "score", pred: str = "prediction") -> DataFrame:
    """The five classifier metrics as rows, one column per split.

    One scan builds positive/negative counts per (split, prediction, score);
    the confusion counts and the AUC both derive from that small table.
    Missing splits and a missing class give zeros, as the saved metrics
    table expects.
    """
    spark = scored.sparkSession
    per = score_counts(scored, label, score, ["split"], [pred]).persist()
    p = F.col(pred)
    counts = per.groupBy("split").agg(
        F.sum(F.when(p == 0, F.col("__neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(p == 1, F.col("__neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(p == 0, F.col("__pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(p == 1, F.col("__pos")).otherwise(0)).alias("tp"))
    by_score = per.groupBy("split", score).agg(F.sum("__pos").alias("__pos"), F.sum("__neg").alias("__neg"))
    auc = auc_from_counts(by_score, score, ["split"]).select("split", "roc_auc")
    per_split = metrics_from_counts(counts).join(auc, "split", "left")
    names = spark.createDataFrame([(s,) for s in splits], "split string")
    per_split = F.broadcast(names).join(per_split, "split", "left")
    metric_cols = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    wide = per_split.groupBy().agg(*[
        F.coalesce(F.max(F.when(F.col("split") == s, F.col(c))), F.lit(0.0)).alias(f"{s}__{c}")
        for s in splits for c in metric_cols])
    rows = F.array(*[
        F.struct(F.lit(name).alias("metric"), *[F.col(f"{s}__{c}").cast("double").alias(s) for s in splits])
        for name, c in zip(METRIC_NAMES, metric_cols)])
    return wide.select(F.inline(rows))


def threshold_sweep(trades: DataFrame, thresholds=(0.4, 0.5, 0.6), score: str = "score",
                    ret: str = "future_return", win_threshold: float = 0.03,
                    annualise: float = WEEKLY_SHARPE) -> DataFrame:
    """Trading-rule metrics at each threshold from a single aggregation pass."""
    s, r = F.col(score), F.col(ret)
    aggs = []
    for i, t in enumerate(thresholds):
        hit = s >= t
        aggs += [F.count_if(hit).alias(f"n{i}"), F.count_if(hit & (r > win_threshold)).alias(f"w{i}"),
                 F.avg(F.when(hit, r)).alias(f"m{i}"), F.stddev_samp(F.when(hit, r)).alias(f"s{i}")]
    wide = trades.agg(*aggs)
    rows = []
    for i, t in enumerate(thresholds):
        n, m, sd = F.col(f"n{i}"), F.col(f"m{i}"), F.col(f"s{i}")
        rows.append(F.struct(
            F.lit(float(t)).alias("threshold"), n.alias("n_trades"),
            F.coalesce(F.try_divide(F.col(f"w{i}"), n).cast("double"), F.lit(0.0)).alias("win_rate"),
            F.coalesce(m, F.lit(0.0)).alias("avg_return"),
            F.when(sd > 0, m / sd * annualise).otherwise(F.lit(0.0)).alias("sharpe")))
    return wide.select(F.inline(F.array(*rows)))
