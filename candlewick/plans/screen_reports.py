"""The latest-score screen: ranking, top buys, headline counts and histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import indicators as ind
from candlewick.operators import dataset as ds
from candlewick.operators import scores as sc
from candlewick.plans.common import BARS_CTE, bars
from candlewick.plans.dataset_reports import LABELLED_CTE
from candlewick.sources.tables import read_table


def score_screen(spark: SparkSession, data_dir: str, model_id: str = sc.DEFAULT_MODEL) -> DataFrame:
    return sc.screen(sc.latest_scores(read_table(spark, data_dir, "signal_scores"), model_id))


def ranked_signals(spark: SparkSession, data_dir: str, only_buys: bool = False, min_confidence: float = 0.0) -> DataFrame:
    s = sc.filter_signals(score_screen(spark, data_dir), only_buys, min_confidence, score="confidence")
    return sc.rank_by_confidence(s).select("symbol", "date", "confidence", "signal", "rank")


def top_buys(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    buys = score_screen(spark, data_dir).filter(F.col("signal") == "BUY")
    return sc.top_confidence(buys, k).select("symbol", "date", "confidence", "rank")


def signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, buys, mean confidence, confident rows and mean price change of the screen."""
    s = score_screen(spark, data_dir)
    change = (ind.add_daily_return(bars(spark, data_dir))
              .select("symbol", "date", (F.col("daily_return") * 100).alias("price_change_pct")))
    s = s.join(change, ["symbol", "date"], "left")
    n = F.count(F.lit(1))
    out = s.agg(n.alias("n_rows"), F.count_if(F.col("signal") == "BUY").alias("n_buys"),
                F.avg("confidence").alias("avg_confidence"),
                F.count_if(F.col("confidence") >= 0.7).alias("n_confident"),
                F.avg("price_change_pct").alias("avg_price_change_pct"))
    out = out.withColumn("buy_share", F.try_divide(F.col("n_buys").cast("double"), F.col("n_rows")))
    return out.select("n_rows", "n_buys", "buy_share", "avg_confidence", "n_confident",
                             "avg_price_change_pct")


def confidence_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return sc.confidence_bins(score_screen(spark, data_dir), bins)


def screen_with_fixed_scores(spark: SparkSession, data_dir: str, model_id: str = sc.DEFAULT_MODEL) -> DataFrame:
    """The screen of each symbol's latest complete feature row, by the score logged for exactly that day."""
    latest = sc.latest_feature_rows(ds.feature_rows(bars(spark, data_dir)))
    scores = sc.latest_scores(read_table(spark, data_dir, "signal_scores"), model_id)
    return sc.feature_screen(latest.join(scores.withColumnRenamed("score", "confidence"), ["symbol", "date"]))


# One score of model gbt_v1 per symbol and date (null scores dropped first).
SCORES_CTE = """
s AS (
  SELECT symbol, date, score FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, date ORDER BY scored_at DESC, score_id DESC) AS k
    FROM signal_scores WHERE model_id = 'gbt_v1' AND score IS NOT NULL AND isfinite(score)
  ) WHERE k = 1
)"""

# Each symbol's score on its latest scored date.
SCREEN_CTE = f"""
{BARS_CTE},
{SCORES_CTE},
scr AS (
  SELECT symbol, date, score AS confidence, CASE WHEN score >= 0.5 THEN 'BUY' ELSE 'HOLD' END AS signal
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date DESC) AS k FROM s) WHERE k = 1
)"""

RANKED_SIGNALS_SQL = f"""
WITH {SCREEN_CTE}
SELECT symbol, date, confidence, signal,
  CAST(ROW_NUMBER() OVER (ORDER BY confidence DESC, symbol) AS INTEGER) AS rank
FROM scr WHERE confidence >= 0.0
"""

TOP_BUYS_SQL = f"""
WITH {SCREEN_CTE}
SELECT * FROM (
  SELECT symbol, date, confidence, CAST(ROW_NUMBER() OVER (ORDER BY confidence DESC, symbol) AS INTEGER) AS rank
  FROM scr WHERE signal = 'BUY'
) WHERE rank <= 5
"""

SIGNAL_SUMMARY_SQL = f"""
WITH {SCREEN_CTE},
chg AS (SELECT symbol, date, (close / LAG(close) OVER (PARTITION BY symbol ORDER BY date) - 1) * 100 AS pc FROM bars)
SELECT COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE signal = 'BUY') AS n_buys,
  (COUNT(*) FILTER (WHERE signal = 'BUY') / NULLIF(COUNT(*), 0)) AS buy_share,
  AVG(confidence) AS avg_confidence, COUNT(*) FILTER (WHERE confidence >= 0.7) AS n_confident,
  AVG(pc) AS avg_price_change_pct
FROM scr LEFT JOIN chg USING (symbol, date)
"""

CONFIDENCE_HISTOGRAM_SQL = f"""
WITH {SCREEN_CTE},
b AS (SELECT signal, CAST(LEAST(FLOOR(confidence * 20) + 1, 20) AS INTEGER) AS bin FROM scr)
SELECT signal, bin, ((bin - 1) / 20) AS bin_low, COUNT(*) AS n FROM b GROUP BY signal, bin
"""

SCREEN_WITH_FIXED_SCORES_SQL = f"""
WITH RECURSIVE {LABELLED_CTE},
{SCORES_CTE},
c AS (
  SELECT *, LAG(close) OVER (PARTITION BY symbol ORDER BY date) AS before,
    LEAD(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date
  FROM complete
)
SELECT symbol, CASE WHEN score >= 0.5 THEN 'BUY' ELSE 'HOLD' END AS signal, score AS confidence,
  close AS current_price, (close / before - 1) * 100 AS price_change_pct, close * 1.03 AS target_price,
  rsi, macd, volatility, drawdown * 100 AS drawdown_pct, sma_20, sma_50
FROM c JOIN s USING (symbol, date) WHERE next_date IS NULL
"""
