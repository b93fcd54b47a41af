"""Per-symbol indicator reports over the stored price table.

Each job reads ``bar_store``, keeps one usable bar per (symbol, date) and
computes its indicator with windows partitioned by symbol, so the plan has a
single exchange on ``symbol`` however many indicators it derives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import indicators as ind
from candlewick.operators.evaluation import trade_stats
from candlewick.plans.common import BARS_CTE, bars


def oversold_backtest(spark: SparkSession, data_dir: str, rsi_below: float = 30.0, horizon: int = 7) -> DataFrame:
    """How buying whenever simple RSI is under ``rsi_below`` did over ``horizon`` bars, per symbol."""
    b = ind.add_rsi_simple(bars(spark, data_dir))
    b = ind.add_forward_label(b, horizon)
    trades = b.filter(F.col("rsi") < rsi_below)
    return trade_stats(trades, keys=["symbol"], zeros_when_empty=False)


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.add_sma(bars(spark, data_dir)).select("symbol", "date", "close", "sma_20", "sma_50", "sma_200")


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.add_daily_return(bars(spark, data_dir)).select("symbol", "date", "close", "daily_return")


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ind.add_volatility(ind.add_daily_return(bars(spark, data_dir)))
    return b.select("symbol", "date", "daily_return", "volatility")


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.add_drawdown(bars(spark, data_dir)).select("symbol", "date", "close", "peak", "drawdown")


def rsi_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.add_rsi_simple(bars(spark, data_dir)).select("symbol", "date", "rsi")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.add_ema(bars(spark, data_dir)).select("symbol", "date", "ema_12", "ema_26")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.add_macd(bars(spark, data_dir)).select("symbol", "date", "macd", "macd_signal")


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ind.add_bollinger(bars(spark, data_dir))
    return b.select("symbol", "date", "bb_middle", "bb_upper", "bb_lower", "bb_width")


def bollinger_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ind.add_bollinger(bars(spark, data_dir), population=True, width=None)
    return b.select("symbol", "date", "bb_middle", "bb_upper", "bb_lower")


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.add_rsi_wilder(bars(spark, data_dir)).select("symbol", "date", "rsi_wilder")


def macd_warm(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ind.add_macd_warm(bars(spark, data_dir))
    return b.select("symbol", "date", "macd", "macd_signal", "macd_diff")


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ind.add_rolling_sharpe(ind.add_daily_return(bars(spark, data_dir)))
    return b.select("symbol", "date", "rolling_sharpe")


def forward_label(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ind.add_forward_label(bars(spark, data_dir))
    return b.select("symbol", "date", "close", "future_close", "future_return", "target")


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's last bar with the exploration view's RSI, MACD and EMAs, and its RSI zone."""
    b = ind.add_rsi_wilder(bars(spark, data_dir), keep_block=True)
    b = ind.add_macd_warm(b, keep_emas=True)
    fields = ["date", "rsi_wilder", "macd", "macd_signal", "ema_12", "ema_26"]
    last = b.groupBy("symbol").agg(F.max_by(F.struct(*fields), "date").alias("l")).select("symbol", "l.*")
    r = F.col("rsi_wilder")
    zone = F.when(r > 70, "Overbought").when(r < 30, "Oversold").otherwise("Neutral")
    return last.withColumn("zone", zone)


OVERSOLD_BACKTEST_SQL = f"""
WITH {BARS_CTE},
d AS (
  SELECT *, COALESCE(close - LAG(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS chg FROM bars
),
g AS (
  SELECT *,
    CASE WHEN COUNT(chg) OVER w >= 14 THEN AVG(GREATEST(chg, 0)) OVER w END AS gain,
    CASE WHEN COUNT(chg) OVER w >= 14 THEN AVG(GREATEST(-chg, 0)) OVER w END AS loss,
    LEAD(close, 7) OVER (PARTITION BY symbol ORDER BY date) AS future_close
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
t AS (
  SELECT symbol, (future_close - close) / close AS r,
    CASE WHEN loss = 0 THEN CASE WHEN gain > 0 THEN 100.0 END ELSE 100 - 100 / (1 + gain / loss) END AS rsi
  FROM g WHERE future_close IS NOT NULL
)
SELECT symbol, COUNT(*) AS n_trades, CAST(SUM(CASE WHEN r > 0.03 THEN 1 ELSE 0 END) AS BIGINT) AS n_winners,
  (SUM(CASE WHEN r > 0.03 THEN 1 ELSE 0 END) / COUNT(*)) AS win_rate,
  AVG(r) AS avg_return, QUANTILE_CONT(r, 0.5) AS median_return,
  STDDEV_SAMP(r) AS std_return,
  (CASE WHEN STDDEV_SAMP(r) > 0 THEN AVG(r) / STDDEV_SAMP(r) * SQRT(52) ELSE 0 END) AS sharpe
FROM t WHERE rsi < 30 GROUP BY symbol
"""

SMA_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, date, close,
  (CASE WHEN rn >= 20 THEN AVG(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END) AS sma_20,
  (CASE WHEN rn >= 50 THEN AVG(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END) AS sma_50,
  (CASE WHEN rn >= 200 THEN AVG(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END) AS sma_200
FROM bars
"""

DAILY_RETURN_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, date, close, (close / LAG(close) OVER (PARTITION BY symbol ORDER BY date) - 1) AS daily_return
FROM bars
"""

VOLATILITY_SQL = f"""
WITH {BARS_CTE},
r AS (SELECT *, close / LAG(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS daily_return FROM bars)
SELECT symbol, date, daily_return AS daily_return,
  (CASE WHEN COUNT(daily_return) OVER w >= 20 THEN STDDEV_SAMP(daily_return) OVER w END) AS volatility
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

DRAWDOWN_SQL = f"""
WITH {BARS_CTE},
p AS (SELECT *, MAX(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM bars)
SELECT symbol, date, close, peak, ((close - peak) / peak) AS drawdown FROM p
"""

RSI_SIMPLE_SQL = f"""
WITH {BARS_CTE},
d AS (SELECT *, COALESCE(close - LAG(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS chg FROM bars),
g AS (
  SELECT *,
    CASE WHEN COUNT(chg) OVER w >= 14 THEN AVG(GREATEST(chg, 0)) OVER w END AS gain,
    CASE WHEN COUNT(chg) OVER w >= 14 THEN AVG(GREATEST(-chg, 0)) OVER w END AS loss
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date,
  (CASE WHEN loss = 0 THEN CASE WHEN gain > 0 THEN 100.0 END ELSE 100 - 100 / (1 + gain / loss) END) AS rsi
FROM g
"""

# Recursive EMAs in DuckDB, independent of the blocked window method:
# spans 12 and 26 of close, the span-9 signal of their difference, and the
# Wilder (alpha 1/14) averages of gains and losses, all seeded on row 1.
EMA_RECURSIVE_CTE = f"""
{BARS_CTE},
chg AS (
  SELECT *, COALESCE(close - LAG(close) OVER (PARTITION BY symbol ORDER BY date), 0) AS d FROM bars
),
rec AS (
  SELECT symbol, rn, close AS e12, close AS e26, 0.0::DOUBLE AS sig, GREATEST(d, 0) AS wg, GREATEST(-d, 0) AS wl
  FROM chg WHERE rn = 1
  UNION ALL
  SELECT c.symbol, c.rn,
    (1 - 2.0 / 13) * r.e12 + 2.0 / 13 * c.close,
    (1 - 2.0 / 27) * r.e26 + 2.0 / 27 * c.close,
    (1 - 2.0 / 10) * r.sig + 2.0 / 10 * (((1 - 2.0 / 13) * r.e12 + 2.0 / 13 * c.close) - ((1 - 2.0 / 27) * r.e26 + 2.0 / 27 * c.close)),
    (1 - 1.0 / 14) * r.wg + 1.0 / 14 * GREATEST(c.d, 0),
    (1 - 1.0 / 14) * r.wl + 1.0 / 14 * GREATEST(-c.d, 0)
  FROM rec r JOIN chg c ON c.symbol = r.symbol AND c.rn = r.rn + 1
)"""

EMA_SQL = f"""
WITH RECURSIVE {EMA_RECURSIVE_CTE}
SELECT b.symbol, b.date, e12 AS ema_12, e26 AS ema_26
FROM bars b JOIN rec r ON r.symbol = b.symbol AND r.rn = b.rn
"""

MACD_SQL = f"""
WITH RECURSIVE {EMA_RECURSIVE_CTE}
SELECT b.symbol, b.date, (e12 - e26) AS macd, sig AS macd_signal
FROM bars b JOIN rec r ON r.symbol = b.symbol AND r.rn = b.rn
"""

RSI_WILDER_SQL = f"""
WITH RECURSIVE {EMA_RECURSIVE_CTE}
SELECT b.symbol, b.date,
  (CASE WHEN b.rn >= 14 THEN CASE WHEN wl = 0 THEN 100.0 ELSE 100 - 100 / (1 + wg / wl) END END) AS rsi_wilder
FROM bars b JOIN rec r ON r.symbol = b.symbol AND r.rn = b.rn
"""

# MACD 12/26/9 with warm-up: the signal recursion starts on row 26.
MACD_WARM_RECURSIVE_CTE = f"""
{EMA_RECURSIVE_CTE},
w AS (
  SELECT r.symbol, r.rn, r.e12, r.e26, r.wg, r.wl, b.date, CASE WHEN r.rn >= 26 THEN r.e12 - r.e26 END AS m
  FROM rec r JOIN bars b ON b.symbol = r.symbol AND b.rn = r.rn
),
s AS (
  SELECT symbol, rn, m AS sig FROM w WHERE rn = 26
  UNION ALL
  SELECT w.symbol, w.rn, (1 - 2.0 / 10) * s.sig + 2.0 / 10 * w.m
  FROM s JOIN w ON w.symbol = s.symbol AND w.rn = s.rn + 1
)"""

MACD_WARM_SQL = f"""
WITH RECURSIVE {MACD_WARM_RECURSIVE_CTE}
SELECT w.symbol, w.date, w.m AS macd,
  (CASE WHEN w.rn >= 34 THEN s.sig END) AS macd_signal,
  (CASE WHEN w.rn >= 34 THEN w.m - s.sig END) AS macd_diff
FROM w LEFT JOIN s ON s.symbol = w.symbol AND s.rn = w.rn
"""

LATEST_INDICATORS_SQL = f"""
WITH RECURSIVE {MACD_WARM_RECURSIVE_CTE},
x AS (
  SELECT w.symbol, w.date,
    CASE WHEN w.rn >= 14 THEN CASE WHEN wl = 0 THEN 100.0 ELSE 100 - 100 / (1 + wg / wl) END END AS rsi_wilder,
    w.m AS macd, CASE WHEN w.rn >= 34 THEN s.sig END AS macd_signal, w.e12 AS ema_12, w.e26 AS ema_26,
    ROW_NUMBER() OVER (PARTITION BY w.symbol ORDER BY w.date DESC) AS k
  FROM w LEFT JOIN s ON s.symbol = w.symbol AND s.rn = w.rn
)
SELECT symbol, date, rsi_wilder AS rsi_wilder, macd AS macd, macd_signal AS macd_signal,
  ema_12 AS ema_12, ema_26 AS ema_26,
  CASE WHEN rsi_wilder > 70 THEN 'Overbought' WHEN rsi_wilder < 30 THEN 'Oversold' ELSE 'Neutral' END AS zone
FROM x WHERE k = 1
"""

BOLLINGER_SQL = f"""
WITH {BARS_CTE},
s AS (
  SELECT symbol, date,
    CASE WHEN COUNT(close) OVER w >= 20 THEN AVG(close) OVER w END AS mid,
    CASE WHEN COUNT(close) OVER w >= 20 THEN STDDEV_SAMP(close) OVER w END AS sd
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, mid AS bb_middle, (mid + 2 * sd) AS bb_upper, (mid - 2 * sd) AS bb_lower,
  (((mid + 2 * sd) - (mid - 2 * sd)) / mid) AS bb_width
FROM s
"""

BOLLINGER_POP_SQL = f"""
WITH {BARS_CTE},
s AS (
  SELECT symbol, date,
    CASE WHEN COUNT(close) OVER w >= 20 THEN AVG(close) OVER w END AS mid,
    CASE WHEN COUNT(close) OVER w >= 20 THEN STDDEV_POP(close) OVER w END AS sd
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, mid AS bb_middle, (mid + 2 * sd) AS bb_upper, (mid - 2 * sd) AS bb_lower
FROM s
"""

ROLLING_SHARPE_SQL = f"""
WITH {BARS_CTE},
r AS (SELECT *, close / LAG(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret FROM bars),
s AS (
  SELECT symbol, date,
    CASE WHEN COUNT(ret) OVER w >= 252 THEN AVG(ret - 0.037 / 252) OVER w END AS m,
    CASE WHEN COUNT(ret) OVER w >= 252 THEN STDDEV_SAMP(ret) OVER w END AS sd
  FROM r WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, (m / NULLIF(sd, 0) * SQRT(252)) AS rolling_sharpe FROM s
"""

FORWARD_LABEL_SQL = f"""
WITH {BARS_CTE},
f AS (SELECT *, LEAD(close, 7) OVER (PARTITION BY symbol ORDER BY date) AS future_close FROM bars)
SELECT symbol, date, close, future_close, ((future_close - close) / close) AS future_return,
  CAST((future_close - close) / close > 0.03 AS INTEGER) AS target
FROM f WHERE future_close IS NOT NULL
"""
