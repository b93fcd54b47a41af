"""Training, tuning, saving and scoring the buy-signal classifier.

The labelled table is computed and stored once; every fit reads the stored rows. Saved models live in versioned folders under the shared
folder and are found again through a small registry table, so scoring jobs
never depend on a path chosen by hand and never overwrite an older model.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.ml import classifier as clf
from candlewick.ml import search
from candlewick.ml.boosting import BoostParams, Fit, add_probability, fit_models
from candlewick.operators import dataset as ds
from candlewick.operators import evaluation as ev
from candlewick.operators import scores as sc
from candlewick.operators import universe as uv
from candlewick.operators.bars import by_symbol, clean_bars, number_bars
from candlewick.plans.common import bars
from candlewick.schemas import BAR_COLUMNS, FEATURE_COLUMNS
from candlewick.session import run_folder, shared_dir
from candlewick.sources import price_store as ps
from candlewick.sources import sinks
from candlewick.sources.tables import read_table

log = logging.getLogger(__name__)
#: The classifier that the training job saved, and the one that other jobs fit while there is none.
MODEL_NAME = "buy_signal_classifier"
STAND_IN = "stand_in_classifier"


def model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with their split, computed once per job.

    The rows are checkpointed to the shared folder: every fit of a search
    reads them, and a lost executor re-reads the checkpoint instead of
    replaying the feature plan.
    """
    shared_dir(spark)
    df = ds.with_split(ds.labelled_rows(bars(spark, data_dir)))
    cols = ["symbol", "date", *FEATURE_COLUMNS, "future_return", "target", "split"]
    return df.select(*cols).checkpoint(eager=True)


def _registry(spark) -> str:
    return os.path.join(shared_dir(spark), "models", "registry")


def _models(spark) -> str:
    return os.path.join(shared_dir(spark), "models", MODEL_NAME)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weighted classifier fitted on the training period, scoring the test period."""
    data = model_data(spark, data_dir)
    model = clf.fit(data.filter(F.col("split") == "train"))
    test = data.filter(F.col("split") == "test")
    return clf.score(model, test).select("symbol", "date", "target", "pred_proba")


def importance_table(spark: SparkSession, rows: list[tuple[str, float]]) -> DataFrame:
    """Features with their importances, ranked; ties by name."""
    df = spark.createDataFrame(rows, "feature STRING, importance DOUBLE")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 features ranked by the fitted classifier's importance (summing to 1)."""
    data = model_data(spark, data_dir)
    model = clf.fit(data.filter(F.col("split") == "train"))
    return importance_table(spark, clf.feature_importances(model))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, load in a fresh job and score the test period with both models."""
    data = model_data(spark, data_dir)
    model = clf.fit(data.filter(F.col("split") == "train"))
    path = clf.save(spark, model, run_folder(spark, "model_roundtrip"))
    loaded = clf.load(spark, path)
    if loaded.features != FEATURE_COLUMNS:
        raise ValueError("saved model lost its feature list")
    test = data.filter(F.col("split") == "test")
    before = clf.score(model, test, "score_before").select("symbol", "date", "score_before")
    after = clf.score(loaded, test, "score_after").select("symbol", "date", "score_after")
    return before.join(after, ["symbol", "date"])


def _bounds(train: DataFrame) -> list:
    return ds.fold_bounds(train).orderBy("fold").collect()


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-time AUC of a classifier fitted on each walk-forward fold."""
    train = model_data(spark, data_dir).filter(F.col("split") == "train")
    per_date = train.groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.sum("target").alias("n_pos"))
    in_train = F.col("part") == "train"
    counts = (ds.fold_rows(per_date, ds.fold_bounds(per_date)).groupBy("fold")
              .agg(F.sum(F.when(in_train, F.col("n")).otherwise(0)).cast("long").alias("train_rows"),
                   F.sum(F.when(in_train, F.col("n_pos")).otherwise(0)).cast("long").alias("train_pos"),
                   F.sum(F.when(in_train, 0).otherwise(F.col("n"))).cast("long").alias("test_rows"))
              .orderBy("fold").collect())
    folds = dict(enumerate(_bounds(train)))
    fits = [Fit(clf.DEFAULT_PARAMS, folds[i]["train_last"],
                (r["train_rows"] - r["train_pos"]) / r["train_pos"] if r["train_pos"] else 1.0)
            for i, r in enumerate(counts)]
    models = next(fit_models(train, fits, FEATURE_COLUMNS, clf.SEED)) if fits else {}
    aucs = search.fold_aucs(train, models, folds)
    return spark.createDataFrame([(r["fold"], r["train_rows"], r["test_rows"], aucs.get((i, True)))
                                  for i, r in enumerate(counts)],
                                 "fold INT, train_rows BIGINT, test_rows BIGINT, auc DOUBLE")


def rolling_retrain_backtest(spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2022, 1, 1),
                             params: BoostParams = clf.DEFAULT_PARAMS) -> DataFrame:
    """Each quarter traded with a classifier that learned only from labels known before it began.

    A label is known on the date of the bar that decides it. All quarters' classifiers are fitted together.
    """
    shared_dir(spark)
    known = bars(spark, data_dir).withColumn("known_on", F.lead("date", 7).over(by_symbol()))
    data = (ds.labelled_rows(known).withColumn("quarter_start", F.to_date(F.date_trunc("quarter", "date")))
            .select("symbol", "date", *FEATURE_COLUMNS, "future_return", "target", "known_on", "quarter_start")
            .checkpoint())
    # Both lists are as long as the calendar at most.
    quarters = [r[0] for r in data.filter(F.col("date") >= F.lit(first_day)).select("quarter_start").distinct()
                .orderBy("quarter_start").collect()]
    labels = data.groupBy("known_on").agg(F.count(F.lit(1)).alias("n"), F.sum("target").alias("pos")).collect()
    learned = {q: (sum(r["n"] for r in labels if r["known_on"] < q), sum(r["pos"] for r in labels if r["known_on"] < q))
               for q in quarters}
    quarters = [q for q in quarters if 0 < learned[q][1] < learned[q][0]]
    schema = ("quarter_start DATE, train_rows BIGINT, test_rows BIGINT, buy_rate DOUBLE, market_return DOUBLE, "
              "roc_auc DOUBLE, n_trades BIGINT, win_rate DOUBLE, avg_return DOUBLE")
    if not quarters:
        return spark.createDataFrame([], schema)
    fits = [Fit(params, q - dt.timedelta(days=1), (learned[q][0] - learned[q][1]) / learned[q][1]) for q in quarters]
    models = next(fit_models(data, fits, FEATURE_COLUMNS, clf.SEED, known="known_on"))
    table = spark.createDataFrame([(q, i, learned[q][0]) for i, q in enumerate(quarters)],
                                  "quarter_start DATE, model INT, train_rows BIGINT")
    scored = add_probability(models, data.filter(F.col("date") >= F.lit(first_day))
                             .join(F.broadcast(table), "quarter_start"), "score", F.col("model"))
    preds = sinks.save_and_reload(
        scored.select("symbol", "date", "quarter_start", "train_rows", "target", "future_return", "score"),
        os.path.join(run_folder(spark, "rolling_retrain_backtest"), "predictions"))
    trade = F.col("score") >= 0.5
    summary = preds.groupBy("quarter_start", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg("target").alias("buy_rate"),
        F.avg("future_return").alias("market_return"), F.count_if(trade).alias("n_trades"),
        F.coalesce(F.avg(F.when(trade, F.col("target"))), F.lit(0.0)).alias("win_rate"),
        F.coalesce(F.avg(F.when(trade, F.col("future_return"))), F.lit(0.0)).alias("avg_return"))
    aucs = ev.roc_auc(preds, keys=["quarter_start"]).select("quarter_start", "roc_auc")
    return summary.join(aucs, "quarter_start").select(*[c.split()[0] for c in schema.split(", ")])


SEARCH_SCHEMA = (f"candidate INT, params {search.PARAMS}, mean_test_auc DOUBLE, std_test_auc DOUBLE, "
                 "mean_train_auc DOUBLE, rank_test INT")


def tune(spark: SparkSession, data: DataFrame, folder: str, candidates: list[BoostParams]):
    """Random search over walk-forward folds, then a refit of the best on all training rows.

    Fits and the refit model are kept in ``folder``: started again with it, a
    stopped search takes up what is missing. Returns the result table, the best candidate and its model.
    """
    train = data.filter(F.col("split") == "train")
    weight = clf.positive_weight(train)
    trials = search.TrialLog(spark, os.path.join(folder, "trials"))
    for n in search.run_trials(train, _bounds(train), candidates, weight, trials):
        log.info("%d fits finished", n)
    summary = search.summarise(trials.rows(), candidates)
    table = spark.createDataFrame(
        [(r["candidate"], dataclasses.astuple(r["params"]), r["mean_test_auc"], r["std_test_auc"],
          r["mean_train_auc"], r["rank_test"]) for r in summary], SEARCH_SCHEMA)
    best = search.best_candidate(summary)
    kept = ps.finished_folders(spark, f"{folder}/best_model/*")
    if not kept:
        model = clf.fit(train, best["params"], weight)
        kept = [ps.write_once(model.table(spark), f"{folder}/best_model")]
    return table, best, clf.load(spark, kept[0])


def random_search(spark: SparkSession, data_dir: str, candidates: list[BoostParams] | None = None) -> DataFrame:
    """One row per candidate with its fold AUCs and rank; the refit best model is kept."""
    data = model_data(spark, data_dir)
    table, best, model = tune(spark, data, run_folder(spark, "random_search"), candidates or search.draw_candidates())
    path = clf.save(spark, model, _models(spark))
    clf.register(spark, _registry(spark), STAND_IN, clf.data_key(data_dir), path)
    log.info("best candidate %s saved to %s", best["candidate"], path)
    return table


def split_metrics(model, data: DataFrame) -> DataFrame:
    scored = sc.with_signal(clf.score(model, data, "score"))
    return ev.metrics_by_split(scored)


def training_job(spark: SparkSession, data_dir: str, candidates: list[BoostParams] | None = None,
                 folder: str | None = None) -> DataFrame:
    """Label, split, tune, refit, evaluate and save the classifier with its reports.

    Everything is written to ``folder``, a new one unless given. A job that was
    stopped goes on where it was when it is started again with the same folder.
    """
    out = folder or run_folder(spark, "training_job")
    if not ps.finished_folders(spark, f"{out}/labelled/*"):
        ps.write_once(model_data(spark, data_dir), f"{out}/labelled")
    data = spark.read.parquet(ps.finished_folders(spark, f"{out}/labelled/*")[0])
    table, best, model = tune(spark, data, out, candidates or search.draw_candidates())
    path = clf.save(spark, model, _models(spark))
    clf.register(spark, _registry(spark), MODEL_NAME, clf.data_key(data_dir), path)
    sinks.write_parquet(table, os.path.join(out, "tuning_results"))
    sinks.write_parquet(importance_table(spark, clf.feature_importances(model)), os.path.join(out, "feature_importance"))
    test_scores = clf.score(model, data.filter(F.col("split") == "test"), "score")
    trades = test_scores.filter(F.col("score") >= 0.5)
    sinks.write_parquet(ev.trade_stats(trades), os.path.join(out, "trading_metrics"))
    return sinks.save_and_reload(split_metrics(model, data), os.path.join(out, "model_metrics"))


def saved_model(spark: SparkSession, data_dir: str, data: DataFrame | None = None):
    """The training job's latest classifier for this data, else a stand-in, which is fitted and saved if need be.

    The labelled rows (``data``, if the caller has them already) are only read for that fit.
    """
    path = (clf.latest(spark, _registry(spark), MODEL_NAME, clf.data_key(data_dir))
            or clf.latest(spark, _registry(spark), STAND_IN, clf.data_key(data_dir)))
    if path is None:
        rows = data if data is not None else model_data(spark, data_dir)
        model = clf.fit(rows.filter(F.col("split") == "train"))
        path = clf.save(spark, model, _models(spark))
        clf.register(spark, _registry(spark), STAND_IN, clf.data_key(data_dir), path)
        log.warning("no saved classifier for %s; fitted and saved %s", data_dir, path)
    return clf.load(spark, path)


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test period with the saved model into the predictions table."""
    model = saved_model(spark, data_dir)
    data = ds.with_split(ds.labelled_rows(bars(spark, data_dir)))
    scored = clf.score(model, data.filter(F.col("split") == "test"))
    preds = scored.select("symbol", "date", "target", "future_return", "pred_proba",
                          (F.col("pred_proba") > 0.5).cast("int").alias("prediction"))
    path = os.path.join(run_folder(spark, "batch_predict"), "predictions")
    return sinks.save_and_reload(preds, path)


def evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved model, score both periods and write the metric tables."""
    data = model_data(spark, data_dir)
    model = saved_model(spark, data_dir, data)
    out = run_folder(spark, "evaluation_job")
    test_scores = clf.score(model, data.filter(F.col("split") == "test"), "score")
    sinks.write_parquet(ev.trade_stats(test_scores.filter(F.col("score") >= 0.5)),
                        os.path.join(out, "trading_metrics"))
    return sinks.save_and_reload(split_metrics(model, data), os.path.join(out, "model_metrics"))


def signal_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol's latest complete feature row into a BUY/HOLD screen."""
    latest = sc.latest_feature_rows(ds.feature_rows(bars(spark, data_dir)))
    return sc.feature_screen(clf.score(saved_model(spark, data_dir), latest, "confidence"))


def watchlist_screen(spark: SparkSession, data_dir: str, threshold: float = 0.5, only_buys: bool = False,
                     min_confidence: float = 0.0) -> DataFrame:
    """Screen each watchlist's own symbols on the bars of its lookback window alone.

    Watchlists that ask for the same symbol over the same days share one series of features.
    """
    listings, store = read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "bar_store")
    asked = uv.lookback_windows(uv.known_symbols(read_table(spark, data_dir, "watchlists"), listings))
    asked = asked.withColumn("series", F.concat_ws("|", "first_day", "end_day", "symbol"))
    series = asked.select("series", "symbol", "first_day", "end_day").distinct()
    cut = (series.join(clean_bars(store), "symbol")
           .filter((F.col("date") >= F.col("first_day")) & (F.col("date") < F.col("end_day")))
           .select(F.col("series").alias("symbol"), "date", *BAR_COLUMNS))
    latest = sc.latest_feature_rows(ds.feature_rows(number_bars(cut)))
    scored = clf.score(saved_model(spark, data_dir), latest, "confidence").withColumnRenamed("symbol", "series")
    rows = asked.select("watchlist_id", "symbol", "series").join(scored, "series")
    screen = sc.feature_screen(rows, ("watchlist_id", "symbol", "date"), threshold)
    return sc.filter_signals(screen, only_buys, min_confidence, "confidence")
