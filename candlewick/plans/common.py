"""Inputs shared by the report jobs, read from a folder of landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.bars import clean_bars, number_bars
from candlewick.sources.tables import read_table

def bars(spark: SparkSession, data_dir: str, start: dt.date | None = None) -> DataFrame:
    """Clean, numbered bars of the stored price table, from ``start`` on."""
    stored = read_table(spark, data_dir, "bar_store")
    return number_bars(clean_bars(stored.where(F.col("date") >= F.lit(start)) if start else stored))


# Clean bars of the price table in DuckDB SQL: usable close, smallest id per
# (symbol, date), bars numbered by date within the symbol.
BARS_CTE = """
bars AS (
  SELECT symbol, date, open, high, low, close, volume,
         ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date) AS rn
  FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, date ORDER BY id) AS k
    FROM bar_store
    WHERE close IS NOT NULL AND isfinite(close) AND close > 0 AND symbol IS NOT NULL AND date IS NOT NULL
  ) WHERE k = 1
)"""
