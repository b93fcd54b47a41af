"""The labelled training table and its splits.

Features and labels are computed over each symbol's full history in one
window plan; the time split filters afterwards so windows never see a cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import indicators as ind
from candlewick.schemas import FEATURE_COLUMNS

TRAIN_END = dt.date(2024, 12, 25)
TEST_START = dt.date(2024, 12, 26)


def complete(cols=FEATURE_COLUMNS) -> Column:
    """All ``cols`` defined: not NULL and not NaN (one SQL predicate)."""
    return F.expr(" AND ".join(f"(`{c}` IS NOT NULL AND NOT isnan(`{c}`))" for c in cols))


def feature_rows(bars: DataFrame, width: str = "relative") -> DataFrame:
    """Bars with the 17 features; only rows where all of them are defined."""
    return ind.add_features(bars, width=width).filter(complete())


def labelled_rows(bars: DataFrame, horizon: int = 7, threshold: float = 0.03) -> DataFrame:
    """Complete feature rows with their forward label.

    The horizon counts every clean bar, also those whose features are still
    incomplete, so the label is taken before the completeness filter. It comes
    before the features too, while the rows are narrow and still sorted by date.
    """
    df = ind.add_features(ind.add_forward_label(bars, horizon, threshold, keep_unlabelled=True))
    return df.filter(complete() & F.col("future_close").isNotNull())


def with_split(df: DataFrame, train_end=TRAIN_END, test_start=TEST_START) -> DataFrame:
    """split = 'train' up to ``train_end``, 'test' from ``test_start``; rows between dropped."""
    split = F.when(F.col("date") <= F.lit(train_end), "train").when(F.col("date") >= F.lit(test_start), "test")
    return df.withColumn("split", split).filter(F.col("split").isNotNull())


def feature_array(cols=FEATURE_COLUMNS) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def label_balance(labelled: DataFrame) -> DataFrame:
    per = labelled.groupBy("target").agg(F.count(F.lit(1)).alias("n_rows"))
    total = Window.partitionBy()
    return (per.withColumn("__all", F.sum("n_rows").over(total))
            .withColumn("share", F.col("n_rows") / F.col("__all"))
            .withColumn("buy_rate", F.sum(F.when(F.col("target") == 1, F.col("n_rows")).otherwise(0)).over(total)
                        / F.col("__all"))
            .drop("__all"))


def split_summary(split_rows: DataFrame) -> DataFrame:
    return split_rows.groupBy("split").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"), F.avg("target").alias("buy_rate"))


def class_weights(train: DataFrame) -> DataFrame:
    """scale_pos_weight = negatives / positives of the training rows."""
    return train.agg(F.count_if(F.col("target") == 0).alias("n_neg"),
                     F.count_if(F.col("target") == 1).alias("n_pos")).withColumn(
        "scale_pos_weight", F.try_divide(F.col("n_neg").cast("double"), F.col("n_pos")))


def fold_bounds(train: DataFrame, n_folds: int = 3) -> DataFrame:
    """Expanding walk-forward folds over the distinct training dates.

    With n distinct dates and t = n // (n_folds + 1), fold i tests the ranks
    n - (n_folds - i) t + 1 .. n - (n_folds - 1 - i) t and trains on all
    earlier ranks. Only the distinct dates are ranked: they are bounded by
    the calendar, so the single ordered window here stays small.
    """
    dates = train.select("date").distinct()
    ranked = (dates.withColumn("rk", F.row_number().over(Window.orderBy("date")))
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy())))
    k = n_folds
    x = (ranked.withColumn("fold", F.explode(F.array(*[F.lit(i) for i in range(k)])))
         .withColumn("t", F.floor(F.col("n") / (k + 1)))
         .filter(F.col("t") > 0)
         .withColumn("train_hi", F.col("n") - (k - F.col("fold")) * F.col("t"))
         .withColumn("test_hi", F.col("n") - (k - 1 - F.col("fold")) * F.col("t")))
    in_train = F.col("rk") <= F.col("train_hi")
    in_test = (F.col("rk") > F.col("train_hi")) & (F.col("rk") <= F.col("test_hi"))
    return x.groupBy(F.col("fold").cast("int").alias("fold")).agg(
        F.min(F.when(in_train, F.col("date"))).alias("train_first"),
        F.max(F.when(in_train, F.col("date"))).alias("train_last"),
        F.min(F.when(in_test, F.col("date"))).alias("test_first"),
        F.max(F.when(in_test, F.col("date"))).alias("test_last"))


def fold_rows(train: DataFrame, bounds: DataFrame, n_folds: int = 3) -> DataFrame:
    """Training rows tagged with each fold they belong to, as 'train' or 'test'.

    Each row is repeated once per fold id and joined on ``fold`` with the
    bounds table, which has at most ``n_folds`` rows and is broadcast.
    """
    b = F.broadcast(bounds.select("fold", "train_first", "train_last", "test_first", "test_last"))
    in_train = (F.col("date") >= F.col("train_first")) & (F.col("date") <= F.col("train_last"))
    in_test = (F.col("date") >= F.col("test_first")) & (F.col("date") <= F.col("test_last"))
    return (train.withColumn("fold", F.explode(F.array(*[F.lit(i) for i in range(n_folds)])))
            .join(b, "fold")
            .filter(in_train | in_test)
            .withColumn("part", F.when(in_train, "train").otherwise("test"))
            .drop("train_first", "train_last", "test_first", "test_last"))
