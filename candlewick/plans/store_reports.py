"""Reading the per-symbol CSV cache and the stored price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import refresh
from candlewick.sources import csv_cache
from candlewick.sources import price_store as ps
from candlewick.sources.tables import read_table, table_path


def bars_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars from the cache files, columns matched by each file's header."""
    return csv_cache.parse_cache_lines(read_table(spark, data_dir, "cache_lines"))


def cache_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar on which the CSV cache and the stored price table disagree, for symbols that are cached."""
    parsed = csv_cache.parse_cache_lines(read_table(spark, data_dir, "cache_lines"), keep_line_no=True)
    cached = csv_cache.first_per_date(parsed.filter(F.col("date").isNotNull()))
    store = read_table(spark, data_dir, "bar_store").join(cached.select("symbol").distinct(), "symbol", "left_semi")
    return refresh.disagreements(cached, refresh.first_stored(store))


def prices_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored price row, read with the table's declared schema."""
    return read_table(spark, data_dir, "bar_store")


def prices_create(spark: SparkSession, data_dir: str, replace: bool = False) -> DataFrame:
    """Create the price table if absent (drop and recreate only when ``replace``); return its rows."""
    return ps.create_prices(spark, table_path(data_dir, "bar_store"), replace)


# Typed bars of the CSV cache, columns matched by header name per file.
CACHE_BARS_CTE = r"""
cl AS (SELECT file_name, line_no, REGEXP_REPLACE(line, '\r$', '') AS line FROM cache_lines),
h AS (SELECT file_name, STRING_SPLIT(line, ',') AS hdr FROM cl WHERE line_no = 1),
d AS (SELECT cl.file_name, cl.line_no, STRING_SPLIT(cl.line, ',') AS f, h.hdr
      FROM cl JOIN h USING (file_name) WHERE cl.line_no > 1 AND cl.line <> ''),
v AS (
  SELECT file_name, line_no, REGEXP_EXTRACT(file_name, 'data_cache/(.*)\.csv$', 1) AS symbol,
    CASE WHEN LIST_POSITION(hdr, 'Date') > 0 THEN f[LIST_POSITION(hdr, 'Date')] END AS d_,
    CASE WHEN LIST_POSITION(hdr, 'Open') > 0 THEN f[LIST_POSITION(hdr, 'Open')] END AS o_,
    CASE WHEN LIST_POSITION(hdr, 'High') > 0 THEN f[LIST_POSITION(hdr, 'High')] END AS h_,
    CASE WHEN LIST_POSITION(hdr, 'Low') > 0 THEN f[LIST_POSITION(hdr, 'Low')] END AS l_,
    CASE WHEN LIST_POSITION(hdr, 'Close') > 0 THEN f[LIST_POSITION(hdr, 'Close')] END AS c_,
    CASE WHEN LIST_POSITION(hdr, 'Volume') > 0 THEN f[LIST_POSITION(hdr, 'Volume')] END AS v_
  FROM d
),
cache_bars AS (
  SELECT file_name, line_no, symbol, TRY_CAST(SUBSTR(TRIM(d_), 1, 10) AS DATE) AS date,
    CASE WHEN TRIM(o_) = '' OR LOWER(TRIM(o_)) = 'nan' THEN NULL ELSE TRY_CAST(TRIM(o_) AS DOUBLE) END AS open,
    CASE WHEN TRIM(h_) = '' OR LOWER(TRIM(h_)) = 'nan' THEN NULL ELSE TRY_CAST(TRIM(h_) AS DOUBLE) END AS high,
    CASE WHEN TRIM(l_) = '' OR LOWER(TRIM(l_)) = 'nan' THEN NULL ELSE TRY_CAST(TRIM(l_) AS DOUBLE) END AS low,
    CASE WHEN TRIM(c_) = '' OR LOWER(TRIM(c_)) = 'nan' THEN NULL ELSE TRY_CAST(TRIM(c_) AS DOUBLE) END AS close,
    CASE WHEN TRIM(v_) = '' OR LOWER(TRIM(v_)) = 'nan' THEN NULL ELSE TRY_CAST(TRIM(v_) AS DOUBLE) END AS volume
  FROM v
)"""

BARS_CSV_SCAN_SQL = f"""
WITH {CACHE_BARS_CTE}
SELECT symbol, date, open AS open, high AS high, low AS low, close AS close,
  volume AS volume
FROM cache_bars
"""

PRICES_SCAN_SQL = "SELECT id, symbol, date, open, high, low, close, volume, loaded_at FROM bar_store"

PRICES_CREATE_SQL = PRICES_SCAN_SQL

CACHE_RECONCILIATION_SQL = f"""
WITH {CACHE_BARS_CTE},
c AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, date ORDER BY line_no) AS k
                 FROM cache_bars WHERE date IS NOT NULL) WHERE k = 1
),
s AS (
  SELECT symbol, date, {", ".join(f"CASE WHEN NOT isnan({x}) THEN {x} END AS {x}"
                                  for x in ("open", "high", "low", "close", "volume"))}
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, date ORDER BY id) AS k FROM bar_store
        WHERE symbol IN (SELECT symbol FROM c)) WHERE k = 1
)
SELECT COALESCE(c.symbol, s.symbol) AS symbol, COALESCE(c.date, s.date) AS date,
  CASE WHEN s.symbol IS NULL THEN 'missing_in_store' WHEN c.symbol IS NULL THEN 'missing_in_cache'
    ELSE 'different' END AS problem, c.close AS cached_close, s.close AS stored_close
FROM c FULL JOIN s ON c.symbol = s.symbol AND c.date = s.date
WHERE c.symbol IS NULL OR s.symbol IS NULL OR (c.open, c.high, c.low, c.close, c.volume)
  IS DISTINCT FROM (s.open, s.high, s.low, s.close, s.volume)
"""
