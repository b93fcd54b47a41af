"""Exploration views: close statistics, return moments, histograms and watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import exploration as ex
from candlewick.operators import indicators as ind
from candlewick.operators import universe as uv
from candlewick.operators.bars import clean_bars
from candlewick.plans.common import BARS_CTE, bars
from candlewick.sources.tables import read_table


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.price_summary(clean_bars(read_table(spark, data_dir, "bar_store")))


def approx_price_summary(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """As price_summary, with approximate quartiles (rank error at most n / accuracy)."""
    return ex.price_summary(clean_bars(read_table(spark, data_dir, "bar_store")), approx_accuracy=accuracy)


def return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.return_stats(ind.add_daily_return(bars(spark, data_dir)))


def return_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return ex.return_histogram(ind.add_daily_return(bars(spark, data_dir)), bins=bins)


def _known(spark, data_dir):
    return uv.known_symbols(read_table(spark, data_dir, "watchlists"), read_table(spark, data_dir, "listings"))


def watchlist_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = uv.watchlist_entries(read_table(spark, data_dir, "watchlists"))
    return uv.flag_known(entries, read_table(spark, data_dir, "listings"))


def universe_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    b = clean_bars(read_table(spark, data_dir, "bar_store"))
    out = uv.watchlist_bars(_known(spark, data_dir), b)
    return out.select("watchlist_id", "symbol", "date", "open", "high", "low", "close", "volume")


def price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    b = clean_bars(read_table(spark, data_dir, "bar_store"))
    return uv.bar_panel(_known(spark, data_dir), b)


def volume_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """As price_panel, with traded volumes: a date with a bar but no volume stays, with a null."""
    b = clean_bars(read_table(spark, data_dir, "bar_store"))
    return uv.bar_panel(_known(spark, data_dir), b, "volume", "volumes")


def price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    b = clean_bars(read_table(spark, data_dir, "bar_store"))
    return ex.pair_correlation(_known(spark, data_dir), b)


PRICE_SUMMARY_SQL = f"""
WITH {BARS_CTE}
SELECT symbol, COUNT(close) AS n, AVG(close) AS mean, STDDEV_SAMP(close) AS std,
  MIN(close) AS min, QUANTILE_CONT(close, 0.25) AS q25, QUANTILE_CONT(close, 0.5) AS q50,
  QUANTILE_CONT(close, 0.75) AS q75, MAX(close) AS max
FROM bars GROUP BY symbol
"""

RETURN_STATS_SQL = f"""
WITH {BARS_CTE},
r AS (SELECT symbol, close / LAG(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r FROM bars)
SELECT symbol, COUNT(r) AS n, (AVG(r) * 252) AS ann_mean, (STDDEV_SAMP(r) * SQRT(252)) AS ann_vol,
  (CASE WHEN COUNT(r) < 3 THEN NULL WHEN STDDEV_SAMP(r) = 0 THEN 0 ELSE SKEWNESS(r) END) AS skew,
  (CASE WHEN COUNT(r) < 4 THEN NULL WHEN STDDEV_SAMP(r) = 0 THEN 0 ELSE KURTOSIS(r) END) AS kurt
FROM r GROUP BY symbol
"""

RETURN_HISTOGRAM_SQL = f"""
WITH {BARS_CTE},
r AS (SELECT symbol, close / LAG(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r FROM bars),
b AS (SELECT symbol, r, MIN(r) OVER (PARTITION BY symbol) AS lo, MAX(r) OVER (PARTITION BY symbol) AS hi FROM r WHERE r IS NOT NULL),
c AS (SELECT symbol, lo, hi, CAST(CASE WHEN hi = lo THEN 1 ELSE LEAST(FLOOR((r - lo) / (hi - lo) * 50) + 1, 50) END AS INTEGER) AS bin FROM b)
SELECT symbol, bin, (ANY_VALUE(lo) + (bin - 1) * (ANY_VALUE(hi) - ANY_VALUE(lo)) / 50) AS bin_low, COUNT(*) AS n
FROM c GROUP BY symbol, bin
"""

# Watchlist entries: split on commas, stripped of Unicode white space,
# upper-cased, empty entries dropped, repeats once.
WATCHLIST_ENTRIES_CTE = r"""
entries AS (
  SELECT DISTINCT watchlist_id, e AS symbol FROM (
    SELECT watchlist_id,
      UPPER(REGEXP_REPLACE(UNNEST(STRING_SPLIT(symbols_text, ',')),
        '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS e
    FROM watchlists
  ) WHERE e <> ''
),
known AS (
  SELECT e.watchlist_id, e.symbol, w.start_date, w.end_date, w.lookback_days, w.as_of
  FROM entries e JOIN watchlists w USING (watchlist_id)
  WHERE e.symbol IN (SELECT symbol FROM listings)
)"""

WATCHLIST_SYMBOLS_SQL = f"""
WITH {WATCHLIST_ENTRIES_CTE}
SELECT watchlist_id, symbol, symbol IN (SELECT symbol FROM listings WHERE symbol IS NOT NULL) AS known FROM entries
"""

UNIVERSE_FILTER_SQL = f"""
WITH {BARS_CTE}, {WATCHLIST_ENTRIES_CTE}
SELECT k.watchlist_id, b.symbol, b.date, b.open, b.high, b.low, b.close, b.volume
FROM known k JOIN bars b ON b.symbol = k.symbol
WHERE CASE WHEN k.lookback_days IS NULL
  THEN b.date >= k.start_date AND (k.end_date IS NULL OR b.date < k.end_date)
  ELSE b.date >= k.as_of - k.lookback_days * INTERVAL 1 DAY AND b.date < k.as_of END
"""

PRICE_PANEL_SQL = f"""
WITH {BARS_CTE}, {WATCHLIST_ENTRIES_CTE},
lists AS (SELECT watchlist_id, LIST_SORT(LIST(symbol)) AS symbols FROM known GROUP BY watchlist_id),
inrange AS (
  SELECT k.watchlist_id, b.date, b.symbol, b.close FROM known k JOIN bars b ON b.symbol = k.symbol
  WHERE b.date >= k.start_date AND (k.end_date IS NULL OR b.date < k.end_date)
),
d AS (SELECT DISTINCT watchlist_id, date FROM inrange),
cells AS (
  SELECT d.watchlist_id, d.date, l.symbols, s.pos, s.symbol
  FROM d JOIN lists l USING (watchlist_id), UNNEST(l.symbols) WITH ORDINALITY AS s(symbol, pos)
)
SELECT c.watchlist_id, c.date, ANY_VALUE(c.symbols) AS symbols,
  LIST(i.close ORDER BY c.pos) AS closes
FROM cells c LEFT JOIN inrange i ON i.watchlist_id = c.watchlist_id AND i.date = c.date AND i.symbol = c.symbol
GROUP BY c.watchlist_id, c.date
"""

VOLUME_PANEL_SQL = PRICE_PANEL_SQL.replace("b.close", "b.volume").replace("i.close", "i.volume").replace(
    "AS closes", "AS volumes")

PRICE_CORRELATION_SQL = f"""
WITH {BARS_CTE}, {WATCHLIST_ENTRIES_CTE},
inrange AS (
  SELECT k.watchlist_id, b.date, b.symbol, b.close FROM known k JOIN bars b ON b.symbol = k.symbol
  WHERE b.date >= k.start_date AND (k.end_date IS NULL OR b.date < k.end_date)
),
pairs AS (
  SELECT a.watchlist_id, a.symbol AS symbol_a, b.symbol AS symbol_b FROM known a JOIN known b
  ON a.watchlist_id = b.watchlist_id AND a.symbol < b.symbol
),
joined AS (
  SELECT p.watchlist_id, p.symbol_a, p.symbol_b, x.close AS xa, y.close AS xb
  FROM pairs p JOIN inrange x ON x.watchlist_id = p.watchlist_id AND x.symbol = p.symbol_a
  JOIN inrange y ON y.watchlist_id = p.watchlist_id AND y.symbol = p.symbol_b AND y.date = x.date
),
agg AS (
  SELECT watchlist_id, symbol_a, symbol_b, COUNT(*) AS n,
    CASE WHEN COUNT(*) >= 2 AND VAR_SAMP(xa) > 0 AND VAR_SAMP(xb) > 0 THEN CORR(xa, xb) END AS c
  FROM joined GROUP BY ALL
)
SELECT p.watchlist_id, p.symbol_a, p.symbol_b, a.c AS corr, COALESCE(a.n, 0) AS n_dates
FROM pairs p LEFT JOIN agg a USING (watchlist_id, symbol_a, symbol_b)
"""
