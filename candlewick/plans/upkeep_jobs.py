"""Upkeep of a stored price table: cleaning it for good, and applying the vendor's later corrections.

The table is kept in versions (``sources.versions``). Both jobs first write what
leaves the table (quarantined rows, replaced values) to a side table, under the
name of the table's state at that time, and then publish the new version. A job
that was stopped in between finds its side rows and goes on from them, so each
row is moved and each value replaced once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.numeric import nan_to_null
from candlewick.operators import extracts as ext
from candlewick.operators.bars import with_problem
from candlewick.schemas import BAR_COLUMNS
from candlewick.sources import price_store as ps
from candlewick.sources import versions


def _side_rows(spark: SparkSession, folder: str, side: str, rows: DataFrame) -> DataFrame:
    """``rows`` as written to ``side``, or those of a run that was stopped before it changed the table."""
    place = f"{side}/{versions.state(spark, folder)}"
    for found in ps.finished_folders(spark, f"{place}/*"):
        waiting = spark.read.parquet(found)
        if not waiting.isEmpty():
            return waiting
    path = f"{place}/attempt={uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def read_side(spark: SparkSession, side: str) -> DataFrame | None:
    """All rows of a side table, or None before the first."""
    found = ps.finished_folders(spark, f"{side}/*/*")
    return spark.read.parquet(*found) if found else None


def repair_prices(spark: SparkSession, folder: str, quarantine: str) -> int:
    """Move unusable and repeated bars to ``quarantine`` and publish the rest as one whole version.

    Quarantined rows are unchanged but for a column ``reason``. Returns how many
    were moved; if none, nothing is published.
    """
    table = versions.current_rows(spark, folder)
    moved = _side_rows(spark, folder, quarantine, with_problem(table).filter(F.col("reason").isNotNull()))
    n = moved.count()
    if n:
        versions.publish(table.join(moved.select("id"), "id", "left_anti").select(table.columns), folder, whole=True)
    return n


def corrected_bars(store: DataFrame, extracts: DataFrame) -> DataFrame:
    """Stored rows that the vendor's last delivery changes: ``id``, key, corrected values and ``old_<column>``.

    Only deliveries received after the row was loaded count. A null in them keeps the stored value; a stored NaN
    counts as null.
    """
    last = ext.latest_deliveries(ext.with_validation(extracts)).select(
        "symbol", "date", "received_at", F.struct(*BAR_COLUMNS).alias("__new"))
    old = store.select("id", "symbol", "date", "loaded_at", *[nan_to_null(c).alias(f"old_{c}") for c in BAR_COLUMNS])
    both = old.join(last, ["symbol", "date"]).filter(F.col("loaded_at") < F.col("received_at"))
    values = [F.coalesce(f"__new.{c}", f"old_{c}").alias(c) for c in BAR_COLUMNS]
    rows = both.select("id", "symbol", "date", *values, *[f"old_{c}" for c in BAR_COLUMNS])
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in BAR_COLUMNS]
    return rows.filter(~F.array_min(F.array(*same)))


def apply_corrections(spark: SparkSession, folder: str, extracts: DataFrame, history: str) -> DataFrame:
    """Correct the stored bars and keep the replaced values in ``history``; returns the corrected rows.

    Only the symbols of those rows are written anew; they are also the ones whose indicators need recomputing
    (``changed_symbols``). A second run with the same deliveries corrects nothing.
    """
    table = versions.current_rows(spark, folder)
    changed = _side_rows(spark, folder, history, corrected_bars(table, extracts))
    symbols = changed_symbols(changed)
    if not symbols.isEmpty():
        new = changed.select("id", F.struct(*BAR_COLUMNS).alias("__new"))
        rows = table.join(symbols, "symbol", "left_semi").join(new, "id", "left")
        versions.publish(rows.select(*[
            F.when(F.col("__new").isNotNull(), F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) if c in BAR_COLUMNS
            else F.col(c) for c in table.columns]), folder)
    return changed


def changed_symbols(corrected: DataFrame) -> DataFrame:
    """The symbols whose indicators need recomputing after a correction."""
    return corrected.select("symbol").distinct()
