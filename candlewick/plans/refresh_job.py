"""The incremental bar load: extracts to new rows of the stored price table.

A load first writes its plan (the complete rows to append, tagged with a chunk
of symbols) to durable storage, then appends one chunk at a time and records
each finished chunk in a progress log. The stored keys are read once, for the
plan. A stopped load started again with the same work folder reuses the plan and
its figures and skips what was appended, so no bar is appended twice or lost.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.ml import classifier as clf
from candlewick.operators import dataset as ds
from candlewick.operators import extracts as ext
from candlewick.operators import indicators as ind
from candlewick.operators import refresh as rf
from candlewick.operators import scores as sc
from candlewick.operators import sizing as sz
from candlewick.operators.bars import clean_bars, number_bars
from candlewick.schemas import BAR_COLUMNS, INDICATOR_COLUMNS
from candlewick.sources import price_store as ps

log = logging.getLogger(__name__)
PROGRESS_SCHEMA = "chunk INT, finished_at TIMESTAMP"
FIGURES_SCHEMA = "n LONG, date DATE, id LONG"


class IncrementalLoad:
    """One restartable load of ``extracts`` into the table at ``store_path``."""

    def __init__(self, spark: SparkSession, store_path: str, work_dir: str, rejects_path: str, n_chunks: int = 8,
                 default_start: dt.date = rf.HISTORY_START):
        self.spark = spark
        self.store_path = store_path
        self.plan_path = os.path.join(work_dir, "plan")
        self.winners_path = os.path.join(work_dir, "winners")
        self.progress_path = os.path.join(work_dir, "progress")
        self.rejects_path = os.path.join(rejects_path, f"load={os.path.basename(os.path.normpath(work_dir))}")
        self.n_chunks = n_chunks
        self.default_start = default_start

    def plan(self, extracts: DataFrame, listings: DataFrame, transform=None) -> DataFrame:
        """The durable plan; written on the first run and reused after a restart once it is complete."""
        done = ps.finished_folders(self.spark, f"{self.plan_path}/*")
        if not done:
            winners = self.spark.read.parquet(
                ps.write_once(ext.first_deliveries(ext.with_validation(extracts)), self.winners_path))
            first = self._figures(self.winners_path)["date"]
            # A symbol without stored bars from that date on has its next start before it.
            since = first if first and first >= self.default_start else None
            rows = rf.loadable(winners, listings, ps.scan_prices(self.spark, self.store_path, since), self.default_start)
            if transform is not None:
                rows = transform(rows)
            rows = ps.with_ids(rows, ps.scan_prices(self.spark, self.store_path)).withColumn(
                "chunk", F.pmod(F.hash("symbol"), F.lit(self.n_chunks)).cast("int"))
            done = [ps.write_once(rows, self.plan_path)]
        ps.write_once(ext.rejects(ext.with_validation(extracts)), self.rejects_path)
        return self.spark.read.parquet(done[0])

    def done_chunks(self) -> set[int]:
        if not ps.path_exists(self.spark, self.progress_path):
            return set()
        return {r["chunk"] for r in self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path)
                .select("chunk").distinct().collect()}

    def _figures(self, path: str) -> dict:
        """Number of rows written to ``path``, their first date and smallest id; read from the rows once, then kept."""
        kept, written = (ps.finished_folders(self.spark, f"{p}/*") for p in (f"{path}_figures", path))
        if not written:
            return {"n": 0}
        if not kept:
            rows = self.spark.read.parquet(written[0])
            kept = [ps.write_once(rows.agg(F.count(F.lit(1)).alias("n"), *[
                F.min(c).alias(c) for c in ("date", "id") if c in rows.columns]), f"{path}_figures")]
        return self.spark.read.schema(FIGURES_SCHEMA).parquet(kept[0]).first().asDict()

    def counts(self) -> dict[str, int]:
        """Valid bars of the extracts that the load appends, and those that it skips: stored, too old or not listed."""
        delivered, appended = (self._figures(path)["n"] for path in (self.winners_path, self.plan_path))
        return {"appended": appended, "skipped": delivered - appended}

    def first_id(self) -> int | None:
        """Smallest id of the appended rows, above those of all rows stored before; null if there are none."""
        return self._figures(self.plan_path).get("id")

    def run(self, extracts: DataFrame, listings: DataFrame, max_chunks: int | None = None,
            transform=None) -> DataFrame:
        """Append the remaining chunks (at most ``max_chunks`` in this call).

        ``transform`` may add columns (such as indicators) to the rows when
        they are planned. Returns the planned rows.
        """
        resumed = bool(ps.finished_folders(self.spark, f"{self.plan_path}/*"))
        plan = self.plan(extracts, listings, transform)
        done = self.done_chunks()
        todo = [c for c in range(self.n_chunks) if c not in done]
        for i, c in enumerate(todo[:max_chunks]):
            rows = plan.filter(F.col("chunk") == c).drop("chunk")
            if resumed and i == 0:
                # The run before may have stopped between appending this chunk and recording it.
                # Only files written since the plan hold its ids, so the others are skipped by their statistics.
                first = self._figures(self.plan_path)
                added = ps.scan_prices(self.spark, self.store_path, first["date"]).filter(F.col("id") >= F.lit(first["id"]))
                rows = rows.join(added.select("id"), "id", "left_anti")
            ps.add_rows(self.spark, self.store_path, rows)
            self.spark.createDataFrame([(c, dt.datetime.now(dt.timezone.utc))], PROGRESS_SCHEMA) \
                .write.mode("append").parquet(self.progress_path)
            done.add(c)
        if todo:
            log.info("load: %s, chunks done %d/%d", self.counts(), len(done), self.n_chunks)
        return plan.drop("chunk")

    def finished(self) -> bool:
        return len(self.done_chunks()) == self.n_chunks


def indicators_for_new(store: DataFrame, appended: DataFrame) -> DataFrame:
    """The stored indicators of appended bars over each symbol's merged history.

    Only symbols with appended bars are recomputed: their stored history is
    picked by a semi-join before the window plan. Appended bars are marked there
    too, so that no indicators of the whole history are shuffled to pick theirs.
    """
    keys, bars_cols = ["symbol", "date"], ["symbol", "date", *BAR_COLUMNS]
    stored = clean_bars(store).join(appended.select("symbol").distinct(), "symbol", "left_semi")
    new = appended.join(stored.select(*keys), keys, "left_anti").select(
        *bars_cols, F.expr("symbol IS NOT NULL AND date IS NOT NULL").alias("__appended"))
    marks = appended.select(*keys).distinct().withColumn("__appended", F.lit(True))
    history = stored.select(*bars_cols).join(marks, keys, "left").unionByName(new)
    return ind.add_features(number_bars(history)).filter("__appended").select(*bars_cols, *INDICATOR_COLUMNS)


def with_indicators(spark: SparkSession, store_path: str):
    """A transform of planned rows that adds indicators computed over the stored history."""
    def add(rows: DataFrame) -> DataFrame:
        return indicators_for_new(ps.scan_prices(spark, store_path), rows)
    return add


def load_and_screen(load: IncrementalLoad, extracts: DataFrame, listings: DataFrame, model, screen_path: str) -> DataFrame:
    """Append the new bars, then screen every symbol on its updated history with ``model``.

    The screen is written once under ``screen_path``; a rerun of the same load returns it unchanged.
    """
    load.run(extracts, listings)
    history = number_bars(clean_bars(ps.scan_prices(load.spark, load.store_path)))
    latest = sc.latest_feature_rows(ds.feature_rows(history))
    screen = sc.feature_screen(clf.score(model, latest, "confidence"), ("symbol", "date"))
    return load.spark.read.parquet(ps.write_once(screen, screen_path))


def load_and_plan(load: IncrementalLoad, extracts: DataFrame, listings: DataFrame, scores: DataFrame, orders_path: str,
                  as_of: dt.date | None = None, model_id: str = sc.DEFAULT_MODEL) -> DataFrame:
    """Append the new bars, then write the orders for the buy signals of ``as_of``, the latest scored date by default.

    The orders are written once under ``orders_path``; a rerun of the same load returns them unchanged.
    """
    load.run(extracts, listings)
    latest = sc.latest_scores(scores, model_id)
    as_of = as_of or latest.agg(F.max("date").alias("d")).first()["d"]
    start = min(ds.TEST_START, as_of or ds.TEST_START)
    signals = sz.buy_signals(latest, start).filter(
        (F.col("date") >= F.lit(ds.TEST_START)) | (F.col("date") == F.lit(as_of)))
    # A trade needs only bars from its signal on.
    recent = clean_bars(ps.scan_prices(load.spark, load.store_path, start))
    orders = sz.plan_orders(signals.join(sz.close_after(recent), ["symbol", "date"]), as_of)
    return load.spark.read.parquet(ps.write_once(orders, orders_path))
