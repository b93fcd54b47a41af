"""Incremental loading of new bars into the stored price table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numeric import nan_to_null
from candlewick.schemas import BAR_COLUMNS

HISTORY_START = dt.date(2020, 1, 1)


def stored_keys(store: DataFrame) -> DataFrame:
    return store.select("symbol", "date").distinct()


def new_rows_only(incoming: DataFrame, store: DataFrame) -> DataFrame:
    """Incoming bars whose (symbol, date) is not stored at all (anti-join)."""
    return incoming.join(stored_keys(store), ["symbol", "date"], "left_anti")


def mark_stored(incoming: DataFrame, store: DataFrame) -> DataFrame:
    """Incoming bars with ``stored``: whether the key already exists."""
    keys = stored_keys(store).withColumn("stored", F.lit(True))
    return (incoming.join(keys, ["symbol", "date"], "left")
            .withColumn("stored", F.coalesce("stored", F.lit(False))))


def first_stored(store: DataFrame) -> DataFrame:
    """One stored row per (symbol, date): the smallest id (ids are unique).

    A hash aggregate of ``min_by`` per column, combined map-side.
    """
    cols = [c for c in store.columns if c not in ("symbol", "date", "id")]
    return store.groupBy("symbol", "date").agg(F.min("id").alias("id"), *[F.min_by(c, "id").alias(c) for c in cols])


def disagreements(cached: DataFrame, stored: DataFrame) -> DataFrame:
    """(symbol, date) keys whose bars differ between two tables that hold each key once; NaN counts as null."""
    def side(bars: DataFrame, name: str) -> DataFrame:
        return bars.select("symbol", "date", F.struct(*[nan_to_null(c).alias(c) for c in BAR_COLUMNS]).alias(name))

    both = side(cached, "cached").join(side(stored, "stored"), ["symbol", "date"], "full")
    problem = (F.when(F.col("stored").isNull(), "missing_in_store").when(F.col("cached").isNull(), "missing_in_cache")
               .when(~F.col("cached").eqNullSafe(F.col("stored")), "different"))
    return (both.select("symbol", "date", problem.alias("problem"), F.col("cached.close").alias("cached_close"),
                        F.col("stored.close").alias("stored_close"))
            .filter(F.col("problem").isNotNull()))


def merge_history(stored: DataFrame, new: DataFrame, columns=BAR_COLUMNS) -> DataFrame:
    """Union by name, one row per (symbol, date), the stored row winning."""
    s = stored.select("symbol", "date", *[c for c in columns if c in stored.columns]).withColumn("source", F.lit("stored"))
    n = (new_rows_only(new, stored).select("symbol", "date", *[c for c in columns if c in new.columns])
         .withColumn("source", F.lit("new")))
    merged = s.unionByName(n, allowMissingColumns=True)
    return merged.select("symbol", "date", *[F.col(c).cast("double").alias(c) for c in columns], "source")


def refresh_ranges(listings: DataFrame, store: DataFrame, as_of: dt.date,
                   default_start: dt.date = HISTORY_START) -> DataFrame:
    """Per listed symbol: last stored date, next start date and whether it is up to date."""
    last = store.groupBy("symbol").agg(F.max("date").alias("last_stored"))
    out = listings.select("symbol").distinct().join(last, "symbol", "left")
    nxt = F.coalesce(F.date_add("last_stored", 1), F.lit(default_start))
    return out.select("symbol", "last_stored", nxt.alias("next_start"), (nxt > F.lit(as_of)).alias("up_to_date"))


def loadable(winners: DataFrame, listings: DataFrame, store: DataFrame,
             default_start: dt.date = HISTORY_START) -> DataFrame:
    """First deliveries of listed symbols dated on or after their next start."""
    starts = refresh_ranges(listings, store, dt.date.max, default_start).select("symbol", "next_start")
    return (winners.join(starts, "symbol")
            .filter(F.col("date") >= F.col("next_start"))
            .drop("next_start"))


def bar_coverage(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """Per listed symbol: stored bars, date span, longest gap and bars outside the listing.

    The gap is the largest number of calendar days between consecutive
    bars; bars dated before ``listed_on`` or on/after ``delisted_on`` count
    as outside the listing.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    gaps = bars.select("symbol", "date").withColumn("__gap", F.datediff("date", F.lag("date").over(w)))
    lst = listings.select("symbol", "listed_on", "delisted_on").dropDuplicates(["symbol"])
    joined = lst.join(gaps, "symbol", "left")
    outside = (F.col("date") < F.col("listed_on")) | (F.col("date") >= F.col("delisted_on"))
    return joined.groupBy("symbol").agg(
        F.count("date").alias("n_bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max("__gap").cast("int").alias("max_gap_days"), F.count_if(outside).alias("n_outside_listing"))
