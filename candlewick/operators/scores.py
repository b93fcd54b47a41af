"""Model scores: de-duplication, thresholds, the latest-bar screen and labels.

Rescored and re-landed rows collapse with a ``max(struct(...))`` aggregate,
which Spark combines map-side, so a heavily rescored symbol costs one small
record per partition in the shuffle instead of all its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.ranges import number_rows, with_range
from candlewick.operators import indicators as ind
from candlewick.operators.evaluation import threshold_flag

DEFAULT_MODEL = "gbt_v1"


def latest_scores_by_model(scores: DataFrame) -> DataFrame:
    """One score per (model_id, symbol, date): latest scored_at, then larger score_id.

    Rows with a null (or NaN) score are dropped before the choice.
    """
    s = F.col("score")
    return (scores.filter(s.isNotNull() & ~F.isnan(s))
            .groupBy("model_id", "symbol", "date")
            .agg(F.max(F.struct("scored_at", "score_id", "score")).alias("__s"))
            .select("model_id", "symbol", "date", F.col("__s.score").alias("score")))


def latest_scores(scores: DataFrame, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """One score of ``model_id`` per (symbol, date), chosen as in ``latest_scores_by_model``."""
    return latest_scores_by_model(scores.filter(F.col("model_id") == model_id)).drop("model_id")


def with_signal(df: DataFrame, score: str = "score", threshold: float = 0.5, inclusive: bool = True) -> DataFrame:
    """prediction 0/1 and signal BUY/HOLD at ``threshold``."""
    p = threshold_flag(F.col(score), threshold, inclusive)
    return df.withColumn("prediction", p).withColumn("signal", F.when(p == 1, "BUY").otherwise("HOLD"))


def filter_signals(df: DataFrame, only_buys: bool = True, min_confidence: float = 0.0,
                   score: str = "score") -> DataFrame:
    out = df.filter(F.col(score) >= min_confidence)
    return out.filter(F.col("signal") == "BUY") if only_buys else out


def bar_labels(bars: DataFrame, horizon: int = 7, threshold: float = 0.03) -> DataFrame:
    """Forward label of every clean bar that has one."""
    return ind.add_forward_label(bars, horizon, threshold).select("symbol", "date", "future_return", "target")


def labelled_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Scored rows that have a forward label (inner equi-join on symbol and date)."""
    return scores.join(labels, ["symbol", "date"])


def screen(scores: DataFrame) -> DataFrame:
    """Each symbol's score on its latest scored date, as confidence and signal."""
    latest = (scores.groupBy("symbol").agg(F.max_by(F.struct("date", "score"), "date").alias("__l"))
              .select("symbol", F.col("__l.date").alias("date"), F.col("__l.score").alias("confidence")))
    return with_signal(latest, "confidence").drop("prediction")


def latest_feature_rows(features: DataFrame) -> DataFrame:
    """Each symbol's last row, with the close of the row before it as ``previous_close``."""
    w = ind.by_symbol()
    return (features.withColumns({"previous_close": F.lag("close").over(w), "__next": F.lead("date").over(w)})
            .filter(F.col("__next").isNull()).drop("__next"))


def feature_screen(rows: DataFrame, keys: tuple[str, ...] = ("symbol",), threshold: float = 0.5) -> DataFrame:
    """The BUY/HOLD screen of ``latest_feature_rows`` that carry a ``confidence``."""
    return rows.select(
        *keys, F.when(F.col("confidence") >= threshold, "BUY").otherwise("HOLD").alias("signal"), "confidence",
        F.col("close").alias("current_price"),
        ((F.col("close") / F.col("previous_close") - 1) * 100).alias("price_change_pct"),
        (F.col("close") * 1.03).alias("target_price"), "rsi", "macd", "volatility",
        (F.col("drawdown") * 100).alias("drawdown_pct"), "sma_20", "sma_50")


def rank_by_confidence(df: DataFrame) -> DataFrame:
    """rank 1..n by confidence descending, ties by symbol; no window holds all rows.

    Rows are numbered within ranges of the confidence. A confidence that very many
    rows share has a range of its own, which is split by the first letters of the symbols.
    """
    ranged, frequent = with_range(df, "confidence", "__range")
    ranged = (ranged.withColumn("__letters", F.when(F.col("__range").isin(frequent), first_letters()).otherwise(""))
              .withColumn("__range", -F.col("__range")))
    return number_rows(ranged, "rank", [F.desc("confidence"), F.asc("symbol")], ["__range", "__letters"]).drop(
        "__range", "__letters")


def first_letters() -> Column:
    """A symbol's first two letters, in whose order the symbols are too."""
    return F.substring("symbol", 1, 2)


def top_confidence(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most confident rows (distributed top-k), ranked 1..k."""
    order = [F.desc("confidence"), F.asc("symbol")]
    return df.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def confidence_bins(df: DataFrame, bins: int = 20) -> DataFrame:
    b = F.least(F.floor(F.col("confidence") * bins) + 1, F.lit(bins)).cast("int")
    return (df.withColumn("bin", b).groupBy("signal", "bin").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("bin_low", (F.col("bin") - 1) / bins)
            .select("signal", "bin", "bin_low", "n"))
