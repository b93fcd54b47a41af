"""An account that can spend only the cash it has.

Whether a trade is taken depends on all trades before it, so the trades are
replayed in order. They are sorted and stored in blocks of a set size; one task
at a time streams through a block and hands on the cash and what open trades
will pay back on each date. No task holds more than one batch of trades.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.sources.price_store import write_once


def _in_turn() -> list:
    return [F.asc("date"), F.desc("score"), F.asc("symbol")]


def replay(batches: Iterator[pd.DataFrame], cash: float, due: dict[dt.date, float]) -> Iterator[pd.DataFrame]:
    """Trades in their turn with ``taken``, ``profit`` and ``cash_after``; ``due`` is what each date pays back."""
    due = dict(due)
    for batch in batches:
        taken, after = [], []
        today = None
        for date, closes, capital, gain in zip(
                batch["date"], batch["close_date"], batch["capital_allocated"], batch["future_return"]):
            if date != today:
                today = date
                for day in sorted(d for d in due if d <= date):
                    cash += due.pop(day)
            taken.append(cash >= capital)
            if taken[-1]:
                cash -= capital
                due[closes] = due.get(closes, 0.0) + capital + capital * gain
            after.append(cash)
        yield batch.assign(taken=taken, cash_after=after, profit=(
            batch["capital_allocated"] * batch["future_return"]).where(pd.Series(taken, batch.index, dtype=bool), 0.0))


def spend_cash(trades: DataFrame, folder: str, cash: float, rows_per_block: int = 5_000_000) -> DataFrame:
    """Replay ``trades`` from ``cash``, on each date by score, highest first, then by symbol.

    A trade is taken if the cash covers its ``capital_allocated``; else it is skipped for good. On its ``close_date``
    it pays back the capital with its profit, before that day's trades have their turn. Blocks are written under
    ``folder``, and a replay that was stopped goes on after its last full block.
    """
    spark = trades.sparkSession
    columns = ["symbol", "date", "close_date", "score", "capital_allocated", "future_return"]
    found = spark.read.parquet(write_once(trades.select(columns), f"{folder}/trades"))
    n_blocks = max(1, math.ceil(found.count() / rows_per_block))
    ranged = found.repartitionByRange(n_blocks, *_in_turn()).withColumn("block", F.spark_partition_id())
    blocks = spark.read.parquet(write_once(ranged, f"{folder}/blocks"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema) + (
        ", taken boolean, cash_after double, profit double")
    due: dict[dt.date, float] = {}
    done = []
    for block in range(n_blocks):
        state = cash, due

        def run(batches: Iterator[pd.DataFrame], state=state) -> Iterator[pd.DataFrame]:
            return replay(batches, *state)

        rows = blocks.filter(F.col("block") == block).drop("block").coalesce(1).sortWithinPartitions(*_in_turn())
        done.append(write_once(rows.mapInPandas(run, schema), f"{folder}/replayed/{block:06d}"))
        if block + 1 < n_blocks:
            replayed = spark.read.parquet(done[-1])
            last = replayed.orderBy(F.desc("date"), F.asc("score"), F.desc("symbol")).first()
            if last:
                cash = last["cash_after"]
                due = {day: amount for day, amount in due.items() if day > last["date"]}
                # One row per calendar day.
                for r in replayed.filter(F.col("taken") & (F.col("close_date") > F.lit(last["date"]))).groupBy(
                        "close_date").agg(F.sum(F.col("capital_allocated") + F.col("profit")).alias("back")).collect():
                    due[r["close_date"]] = due.get(r["close_date"], 0.0) + r["back"]
    return spark.read.parquet(*done)
