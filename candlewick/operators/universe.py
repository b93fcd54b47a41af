"""Watchlists: typed symbol lists resolved against the listed universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numeric import nan_to_null
from candlewick.functions.text import split_symbol_list


def watchlist_entries(watchlists: DataFrame) -> DataFrame:
    """One row per (watchlist_id, symbol): entries stripped, upper-cased, de-duplicated."""
    return (watchlists.select("watchlist_id", F.explode(split_symbol_list("symbols_text")).alias("symbol"))
            .distinct())


def flag_known(entries: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``known``: whether the entry equals a listed symbol."""
    listed = listings.select("symbol").distinct().withColumn("known", F.lit(True))
    return (entries.join(listed, "symbol", "left")
            .select("watchlist_id", "symbol", F.coalesce("known", F.lit(False)).alias("known")))


def known_symbols(watchlists: DataFrame, listings: DataFrame) -> DataFrame:
    """The listed entries of each watchlist, with the request's date fields."""
    listed = listings.select("symbol").distinct()
    entries = watchlist_entries(watchlists).join(listed, "symbol", "left_semi")
    return entries.join(watchlists.drop("symbols_text"), "watchlist_id")


def in_window(start: str = "start_date", end: str = "end_date", lookback: str | None = "lookback_days",
              as_of: str = "as_of", date: str = "date"):
    """start <= date < end (open-ended when end is null), or the lookback window before as_of."""
    d = F.col(date)
    fixed = (d >= F.col(start)) & (F.col(end).isNull() | (d < F.col(end)))
    if lookback is None:
        return fixed
    back = (d >= F.date_sub(F.col(as_of), F.col(lookback))) & (d < F.col(as_of))
    return F.when(F.col(lookback).isNull(), fixed).otherwise(back)


def watchlist_bars(symbols: DataFrame, bars: DataFrame, use_lookback: bool = True) -> DataFrame:
    """Each watchlist's bars: an equi-join on symbol, then the request's date window."""
    cond = in_window(lookback="lookback_days" if use_lookback else None)
    return symbols.join(bars, "symbol").filter(cond)


def lookback_windows(symbols: DataFrame, default_days: int = 365) -> DataFrame:
    """Each watchlist's symbols with the lookback window before ``as_of``: first_day <= date < end_day."""
    first = F.date_sub("as_of", F.coalesce("lookback_days", F.lit(default_days)))
    return symbols.select("watchlist_id", "symbol", first.alias("first_day"), F.col("as_of").alias("end_day")).distinct()


def symbol_index(symbols: DataFrame) -> DataFrame:
    """Each watchlist's known symbols sorted by code point, with their 0-based position."""
    lists = symbols.groupBy("watchlist_id").agg(F.array_sort(F.collect_set("symbol")).alias("symbols"))
    return lists.select("watchlist_id", "symbols", F.posexplode("symbols").alias("idx", "symbol"))


def bar_panel(symbols: DataFrame, bars: DataFrame, column: str = "close", out: str = "closes") -> DataFrame:
    """Date x symbol panel of one bar column per watchlist, as aligned arrays.

    A panel row gathers at most one value per listed symbol of the
    watchlist, so the per-(watchlist, date) group is bounded by the list.
    """
    idx = symbol_index(symbols)
    rows = (idx.join(symbols.select("watchlist_id", "symbol", "start_date", "end_date"), ["watchlist_id", "symbol"])
            .join(bars.select("symbol", "date", nan_to_null(column).alias("value")), "symbol")
            .filter(in_window(lookback=None)))
    panel = rows.groupBy("watchlist_id", "date").agg(
        F.first("symbols").alias("symbols"),
        F.map_from_entries(F.collect_list(F.struct("idx", "value"))).alias("__m"))
    values = F.transform(F.col("symbols"), lambda s, i: F.element_at(F.col("__m"), i.cast("int")))
    return panel.select("watchlist_id", "date", "symbols", values.alias(out))
