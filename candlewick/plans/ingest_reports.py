"""Reading landed vendor extracts into clean bars, and the refresh joins."""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import extracts as ext
from candlewick.operators import refresh as rf
from candlewick.operators.bars import clean_bars
from candlewick.plans.common import BARS_CTE
from candlewick.schemas import BAR_COLUMNS
from candlewick.session import run_folder
from candlewick.sources import sinks
from candlewick.sources.tables import read_table

log = logging.getLogger(__name__)
AS_OF = dt.date(2025, 6, 30)


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return ext.with_validation(read_table(spark, data_dir, "bar_extracts"))


def incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """First valid delivery of every (symbol, date) in the landed extracts."""
    return ext.first_deliveries(validated(spark, data_dir))


def bars_ingest(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Clean typed bars from the extracts; invalid rows go to the quarantine table."""
    v = validated(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    path = rejects_dir or os.path.join(run_folder(spark, "bar_rejects"), "rejects")
    sinks.write_parquet(ext.rejects(v), path)
    return ext.first_deliveries(v)


def bar_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine table of invalid extract rows, written and read back."""
    path = out_dir or os.path.join(run_folder(spark, "bar_rejects"), "rejects")
    return sinks.save_and_reload(ext.rejects(validated(spark, data_dir)), path)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return ext.conform(read_table(spark, data_dir, "bar_extracts"))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "bar_extracts")
    v = ext.with_validation(raw)
    return ext.quality_report(raw, v, ext.first_deliveries(v, with_source=True))


def new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming bars not yet stored; the number of skipped (already stored) bars is logged."""
    marked = rf.mark_stored(incoming(spark, data_dir), read_table(spark, data_dir, "bar_store")).persist(
        StorageLevel.MEMORY_AND_DISK)
    counts = marked.agg(F.count_if("stored").alias("skipped"), F.count_if(~F.col("stored")).alias("new")).first()
    log.info("new bars: %d, skipped (already stored): %d", counts["new"], counts["skipped"])
    return marked.filter(~F.col("stored")).select("symbol", "date", *BAR_COLUMNS)


def merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = rf.first_stored(read_table(spark, data_dir, "bar_store"))
    return rf.merge_history(stored, incoming(spark, data_dir))


def bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """History coverage of each listed symbol in the stored table, to spot missing or halted stretches."""
    return rf.bar_coverage(read_table(spark, data_dir, "listings"),
                           clean_bars(read_table(spark, data_dir, "bar_store")))


def refresh_ranges(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rf.refresh_ranges(read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "bar_store"), as_of)


# Conformed extract rows, validity and the first valid delivery per
# (symbol, date), in DuckDB SQL.
EXTRACTS_CTE = r"""
conf AS (
  SELECT extract_id, received_at, symbol AS raw_symbol, ts,
    UPPER(REGEXP_REPLACE(symbol, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS symbol,
    CAST(ts AS DATE) AS date,
    CASE WHEN NOT isfinite(open) AND abs(open) <> 'inf'::DOUBLE THEN NULL ELSE open END AS open, CASE WHEN NOT isfinite(high) AND abs(high) <> 'inf'::DOUBLE THEN NULL ELSE high END AS high,
    CASE WHEN NOT isfinite(low) AND abs(low) <> 'inf'::DOUBLE THEN NULL ELSE low END AS low, CASE WHEN NOT isfinite(close) AND abs(close) <> 'inf'::DOUBLE THEN NULL ELSE close END AS close,
    CASE WHEN NOT isfinite(volume) AND abs(volume) <> 'inf'::DOUBLE THEN NULL ELSE volume END AS volume
  FROM bar_extracts
),
val AS (
  SELECT *, CASE WHEN symbol IS NULL OR symbol = '' THEN 'missing_symbol'
                 WHEN close IS NULL OR close <= 0 THEN 'bad_close' END AS reason
  FROM conf
),
win AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, date ORDER BY received_at, extract_id,
      open NULLS LAST, high NULLS LAST, low NULLS LAST, close NULLS LAST, volume NULLS LAST) AS k
    FROM val WHERE reason IS NULL
  ) WHERE k = 1
)"""

BARS_INGEST_SQL = f"""
WITH {EXTRACTS_CTE}
SELECT symbol, date, open, high, low, close, volume FROM win
"""

BAR_REJECTS_SQL = f"""
WITH {EXTRACTS_CTE}
SELECT extract_id, raw_symbol AS symbol, ts, reason FROM val WHERE reason IS NOT NULL
"""

CONFORM_SCHEMA_SQL = f"""
WITH {EXTRACTS_CTE}
SELECT symbol, date, open, high, low, close, volume FROM conf
"""

BAR_QUALITY_REPORT_SQL = f"""
WITH {EXTRACTS_CTE},
r AS (SELECT extract_id, COUNT(*) AS n_rows FROM bar_extracts GROUP BY extract_id),
d AS (SELECT extract_id, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM bar_extracts) GROUP BY extract_id),
i AS (SELECT extract_id, COUNT(*) AS n_invalid FROM val WHERE reason IS NOT NULL GROUP BY extract_id),
f AS (SELECT extract_id, COUNT(*) AS n_first FROM win GROUP BY extract_id)
SELECT r.extract_id, r.n_rows, r.n_rows - d.n_distinct AS n_repeats, COALESCE(i.n_invalid, 0) AS n_invalid,
  COALESCE(f.n_first, 0) AS n_first
FROM r JOIN d USING (extract_id) LEFT JOIN i USING (extract_id) LEFT JOIN f USING (extract_id)
"""

NEW_ROWS_ONLY_SQL = f"""
WITH {EXTRACTS_CTE}
SELECT symbol, date, open, high, low, close, volume FROM win w
WHERE NOT EXISTS (SELECT 1 FROM bar_store s WHERE s.symbol = w.symbol AND s.date = w.date)
"""

MERGE_HISTORY_SQL = f"""
WITH {EXTRACTS_CTE},
st AS (
  SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, date ORDER BY id) AS k FROM bar_store) WHERE k = 1
)
SELECT symbol, date, open, high, low, close, volume, 'stored' AS source FROM st
UNION ALL
SELECT symbol, date, open, high, low, close, volume, 'new' FROM win w
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.symbol = w.symbol AND st.date = w.date)
"""

REFRESH_RANGES_SQL = """
WITH last AS (SELECT symbol, MAX(date) AS last_stored FROM bar_store GROUP BY symbol),
l AS (SELECT DISTINCT symbol FROM listings)
SELECT l.symbol, last.last_stored, COALESCE(CAST(last.last_stored + INTERVAL 1 DAY AS DATE), DATE '2020-01-01') AS next_start,
  COALESCE(CAST(last.last_stored + INTERVAL 1 DAY AS DATE), DATE '2020-01-01') > DATE '2025-06-30' AS up_to_date
FROM l LEFT JOIN last USING (symbol)
"""

BAR_COVERAGE_SQL = f"""
WITH {BARS_CTE},
l AS (SELECT symbol, ANY_VALUE(listed_on) AS listed_on, ANY_VALUE(delisted_on) AS delisted_on FROM listings GROUP BY symbol),
g AS (SELECT symbol, date, date - LAG(date) OVER (PARTITION BY symbol ORDER BY date) AS gap FROM bars)
SELECT l.symbol, COUNT(g.date) AS n_bars, MIN(g.date) AS first_date, MAX(g.date) AS last_date,
  CAST(MAX(g.gap) AS INTEGER) AS max_gap_days,
  COUNT(*) FILTER (WHERE g.date < l.listed_on OR g.date >= l.delisted_on) AS n_outside_listing
FROM l LEFT JOIN g ON g.symbol = l.symbol GROUP BY l.symbol
"""
