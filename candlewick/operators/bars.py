"""Clean bars from the stored price table.

Every per-symbol computation starts here: rows with a usable close, one row
per (symbol, date), numbered by date within the symbol. Windows count bars,
not calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.schemas import BAR_COLUMNS

def by_symbol() -> Window:
    """A symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("date")


def valid_close(col: str = "close"):
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def clean_bars(store: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Stored rows with a usable close, one per (symbol, date), smallest id kept.

    The choice is a ``min_by(column, id)`` aggregate per column on (symbol,
    date) (ids are unique, so all columns come from the same row). It runs
    as a hash aggregate combined map-side: repeated copies of a key collapse
    before the shuffle, however many there are. After this step a symbol holds at most one row
    per trading day, which bounds every per-symbol window partition by the
    calendar, not by volume or by how often a bar was stored.
    """
    cols = [*BAR_COLUMNS, *extra]
    best = (store
            .filter(valid_close() & F.col("symbol").isNotNull() & F.col("date").isNotNull())
            .groupBy("symbol", "date")
            .agg(*[F.min_by(c, "id").alias(c) for c in cols]))
    return best.select("symbol", "date", *cols)


def with_problem(store: DataFrame) -> DataFrame:
    """Stored rows with ``reason``: 'unusable' without a usable close, 'repeat' of a usable bar with a smaller id, or null."""
    first = store.filter(valid_close()).groupBy("symbol", "date").agg(F.min("id").alias("__first"))
    reason = F.when(~valid_close(), "unusable").when(F.col("id") != F.col("__first"), "repeat")
    return store.join(first, ["symbol", "date"], "left").select(*store.columns, reason.alias("reason"))


def number_bars(bars: DataFrame, col: str = "rn") -> DataFrame:
    """Add the 1-based bar number of each row within its symbol."""
    return bars.withColumn(col, F.row_number().over(by_symbol()))
