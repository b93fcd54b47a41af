"""Filling the derived columns of a stored price table: indicators and news sentiment.

Both jobs write only symbols whose values change, each run as one new version
of the table (``sources.versions``). A run that was stopped left no trace in
the table, and a run with nothing to change writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.numeric import nan_to_null
from candlewick.operators import indicators as ind
from candlewick.operators import sentiment as st
from candlewick.operators.bars import clean_bars, number_bars
from candlewick.schemas import INDICATOR_COLUMNS
from candlewick.sources import versions


def backfill_indicators(spark: SparkSession, folder: str) -> bool:
    """Recompute every indicator of the symbols with a bar that changed after its indicators were stored.

    Rows without a usable close, and repeated bars, get null indicators. Returns whether anything was stale.
    """
    table = versions.current_rows(spark, folder)
    stale = F.col("computed_at").isNull() | (F.col("computed_at") < F.col("changed_at"))
    symbols = table.filter(stale).select("symbol").distinct()
    if symbols.isEmpty():
        return False
    rows = table.join(symbols, "symbol", "left_semi")
    features = ind.add_features(number_bars(clean_bars(rows, extra=("id",))))
    renewed = (rows.drop(*INDICATOR_COLUMNS)
               .join(features.select("id", *[nan_to_null(c).alias(c) for c in INDICATOR_COLUMNS]), "id", "left")
               .withColumn("computed_at", F.greatest(F.current_timestamp(), "changed_at")))
    versions.publish(renewed.select(table.columns), folder)
    return True


def backfill_sentiment(spark: SparkSession, folder: str, news: DataFrame, lexicon: DataFrame) -> bool:
    """Set every bar's sentiment to that of the news known on its date. Returns whether any score changed."""
    table = versions.current_rows(spark, folder)
    known = st.sentiment_by_date(table.select("symbol", "date"), news, lexicon)
    scored = table.join(known.withColumnRenamed("sentiment_score", "__new"), ["symbol", "date"], "left").persist()
    # A mean may differ in its last digits between runs; that is no change.
    moved = F.coalesce(F.abs(F.col("__new") - F.col("sentiment_score")) > 1e-12, F.lit(True))
    symbols = scored.filter(moved).select("symbol").distinct()
    changed = not symbols.isEmpty()
    if changed:
        rows = scored.join(symbols, "symbol", "left_semi").withColumn("sentiment_score", F.col("__new"))
        versions.publish(rows.select(table.columns), folder)
    scored.unpersist()
    return changed
