"""The labelled training table, its feature matrix and time splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import dataset as ds
from candlewick.plans.common import bars
from candlewick.plans.indicator_reports import EMA_RECURSIVE_CTE
from candlewick.schemas import FEATURE_COLUMNS


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.labelled_rows(bars(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.with_split(labelled(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 model features for every bar, complete rows only."""
    df = ds.feature_rows(bars(spark, data_dir))
    return df.select("symbol", "date", *FEATURE_COLUMNS)


def labelled_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows with their 7-bar forward label: the training table."""
    df = labelled(spark, data_dir)
    return df.select("symbol", "date", *FEATURE_COLUMNS, "future_close", "future_return", "target")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row's 17 features packed in model order."""
    df = labelled(spark, data_dir)
    return df.select("symbol", "date", ds.feature_array().alias("features"), "target")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("symbol", "date", "split", "target")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.label_balance(labelled(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.split_summary(split_rows(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_rows(spark, data_dir).filter(F.col("split") == "train")
    return ds.class_weights(train)


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three expanding folds over the training dates, with their row counts.

    Training rows are first counted per date (a partial aggregate); fold
    bounds and fold row counts then work on that per-date table, whose size
    is bounded by the calendar.
    """
    train = split_rows(spark, data_dir).filter(F.col("split") == "train")
    per_date = train.groupBy("date").agg(F.count(F.lit(1)).alias("n")).cache()
    bounds = ds.fold_bounds(per_date)
    counts = (ds.fold_rows(per_date, bounds).groupBy("fold")
              .agg(F.sum(F.when(F.col("part") == "train", F.col("n")).otherwise(0)).alias("train_rows"),
                   F.sum(F.when(F.col("part") == "test", F.col("n")).otherwise(0)).alias("test_rows")))
    return (bounds.join(counts, "fold", "left")
            .select("fold", "train_first", "train_last", "test_first", "test_last",
                    F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
                    F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows")))


# The 17 features and forward label of every clean bar, in DuckDB SQL.
LABELLED_CTE = f"""
{EMA_RECURSIVE_CTE},
base AS (
  SELECT b.*, r.e12 - r.e26 AS macd, r.sig AS macd_signal,
    close / LAG(close) OVER (PARTITION BY b.symbol ORDER BY date) - 1 AS daily_return,
    COALESCE(close - LAG(close) OVER (PARTITION BY b.symbol ORDER BY date), 0) AS chg,
    LEAD(close, 7) OVER (PARTITION BY b.symbol ORDER BY date) AS future_close
  FROM bars b JOIN rec r ON r.symbol = b.symbol AND r.rn = b.rn
),
w AS (
  SELECT *,
    CASE WHEN rn >= 20 THEN AVG(close) OVER w20 END AS sma_20,
    CASE WHEN rn >= 50 THEN AVG(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
    CASE WHEN rn >= 200 THEN AVG(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS sma_200,
    CASE WHEN COUNT(daily_return) OVER w20 >= 20 THEN STDDEV_SAMP(daily_return) OVER w20 END AS volatility,
    (close - MAX(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
      / MAX(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drawdown,
    CASE WHEN rn >= 14 THEN AVG(GREATEST(chg, 0)) OVER w14 END AS gain,
    CASE WHEN rn >= 14 THEN AVG(GREATEST(-chg, 0)) OVER w14 END AS loss,
    CASE WHEN rn >= 20 THEN STDDEV_SAMP(close) OVER w20 END AS sd20
  FROM base
  WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
feat AS (
  SELECT symbol, date, open, high, low, close, volume, sma_20, sma_50, sma_200, daily_return, volatility, drawdown,
    CASE WHEN loss = 0 THEN CASE WHEN gain > 0 THEN 100.0 END ELSE 100 - 100 / (1 + gain / loss) END AS rsi,
    macd, macd_signal, sma_20 + 2 * sd20 AS bb_upper, sma_20 - 2 * sd20 AS bb_lower,
    ((sma_20 + 2 * sd20) - (sma_20 - 2 * sd20)) / sma_20 AS bb_width,
    future_close, (future_close - close) / close AS future_return,
    CAST((future_close - close) / close > 0.03 AS INTEGER) AS target
  FROM w
),
complete AS (
  SELECT * FROM feat WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(volume)
    AND sma_200 IS NOT NULL AND daily_return IS NOT NULL AND volatility IS NOT NULL AND rsi IS NOT NULL
    AND bb_upper IS NOT NULL AND bb_width IS NOT NULL
),
labelled AS (SELECT * FROM complete WHERE future_close IS NOT NULL)"""

_FEATURES_ROUNDED = ", ".join(f"({c}) AS {c}" for c in FEATURE_COLUMNS)

FEATURE_TABLE_SQL = f"""
WITH RECURSIVE {LABELLED_CTE}
SELECT symbol, date, {_FEATURES_ROUNDED} FROM complete
"""

LABELLED_SET_SQL = f"""
WITH RECURSIVE {LABELLED_CTE}
SELECT symbol, date, {_FEATURES_ROUNDED}, future_close AS future_close,
  future_return AS future_return, target
FROM labelled
"""

FEATURE_MATRIX_SQL = f"""
WITH RECURSIVE {LABELLED_CTE}
SELECT symbol, date, [{", ".join(f"({c})" for c in FEATURE_COLUMNS)}] AS features, target FROM labelled
"""

TIME_SPLIT_SQL = f"""
WITH RECURSIVE {LABELLED_CTE}
SELECT symbol, date, CASE WHEN date <= DATE '2024-12-25' THEN 'train' ELSE 'test' END AS split, target
FROM labelled WHERE date <= DATE '2024-12-25' OR date >= DATE '2024-12-26'
"""

LABEL_BALANCE_SQL = f"""
WITH RECURSIVE {LABELLED_CTE}
SELECT target, COUNT(*) AS n_rows, (COUNT(*) / SUM(COUNT(*)) OVER ()) AS share,
  (SUM(SUM(target)) OVER () / SUM(COUNT(*)) OVER ()) AS buy_rate
FROM labelled GROUP BY target
"""

SPLIT_SUMMARY_SQL = f"""
WITH RECURSIVE {LABELLED_CTE},
s AS (SELECT *, CASE WHEN date <= DATE '2024-12-25' THEN 'train' WHEN date >= DATE '2024-12-26' THEN 'test' END AS split
      FROM labelled)
SELECT split, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS n_rows, AVG(target) AS buy_rate
FROM s WHERE split IS NOT NULL GROUP BY split
"""

CLASS_WEIGHTS_SQL = f"""
WITH RECURSIVE {LABELLED_CTE}
SELECT COUNT(*) FILTER (WHERE target = 0) AS n_neg, COUNT(*) FILTER (WHERE target = 1) AS n_pos,
  (COUNT(*) FILTER (WHERE target = 0) / NULLIF(COUNT(*) FILTER (WHERE target = 1), 0)) AS scale_pos_weight
FROM labelled WHERE date <= DATE '2024-12-25'
"""

WALK_FORWARD_FOLDS_SQL = f"""
WITH RECURSIVE {LABELLED_CTE},
tr AS (SELECT date FROM labelled WHERE date <= DATE '2024-12-25'),
d AS (SELECT date, ROW_NUMBER() OVER (ORDER BY date) AS rk, COUNT(*) OVER () AS n FROM (SELECT DISTINCT date FROM tr)),
f AS (
  SELECT fold, n, n // 4 AS t, n - (3 - fold) * (n // 4) AS train_hi, n - (2 - fold) * (n // 4) AS test_hi
  FROM (SELECT DISTINCT n FROM d), (SELECT UNNEST([0, 1, 2]) AS fold)
  WHERE n // 4 > 0
)
SELECT CAST(f.fold AS INTEGER) AS fold,
  (SELECT MIN(date) FROM d WHERE rk <= f.train_hi) AS train_first,
  (SELECT MAX(date) FROM d WHERE rk <= f.train_hi) AS train_last,
  (SELECT MIN(date) FROM d WHERE rk > f.train_hi AND rk <= f.test_hi) AS test_first,
  (SELECT MAX(date) FROM d WHERE rk > f.train_hi AND rk <= f.test_hi) AS test_last,
  (SELECT COUNT(*) FROM tr JOIN d USING (date) WHERE rk <= f.train_hi) AS train_rows,
  (SELECT COUNT(*) FROM tr JOIN d USING (date) WHERE rk > f.train_hi AND rk <= f.test_hi) AS test_rows
FROM f
"""
