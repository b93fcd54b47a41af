"""Exploratory statistics of closes and daily returns per symbol."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numeric import clip
from candlewick.functions.shipping import ship_by_value
from candlewick.operators.universe import in_window, symbol_index

ship_by_value(__name__)


def price_summary(bars: DataFrame, col: str = "close", approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per symbol.

    Quartiles interpolate linearly between order statistics (exact); with
    ``approx_accuracy`` they are greenwald-khanna estimates whose rank error
    is at most n / accuracy, for very long histories.
    """
    x = F.col(col)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = (F.percentile_approx(x, probs, approx_accuracy) if approx_accuracy else F.percentile(x, probs))
    out = bars.groupBy("symbol").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
        q.alias("__q"), F.max(x).alias("max"))
    return out.select("symbol", "n", "mean", "std", "min", F.col("__q")[0].cast("double").alias("q25"),
                      F.col("__q")[1].cast("double").alias("q50"), F.col("__q")[2].cast("double").alias("q75"), "max")


def return_stats(returns: DataFrame, ret: str = "daily_return", periods: int = 252) -> DataFrame:
    """Annualised mean and volatility, bias-corrected skewness and excess kurtosis.

    Spark's ``skewness``/``kurtosis`` are population moments; the sample
    corrections are G1 = g1 sqrt(n(n-1))/(n-2) and
    G2 = ((n+1) g2 + 6)(n-1)/((n-2)(n-3)). A constant series gives 0.
    """
    r = F.col(ret)
    agg = returns.groupBy("symbol").agg(
        F.count(r).alias("n"), F.avg(r).alias("__m"), F.stddev_samp(r).alias("__s"),
        F.skewness(r).alias("__g1"), F.kurtosis(r).alias("__g2"))
    n = F.col("n").cast("double")
    flat = F.col("__s") == 0
    skew = F.when(n < 3, None).when(flat, 0.0).otherwise(
        F.col("__g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n < 4, None).when(flat, 0.0).otherwise(
        ((n + 1) * F.col("__g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return agg.select("symbol", "n", (F.col("__m") * periods).alias("ann_mean"),
                      (F.col("__s") * math.sqrt(periods)).alias("ann_vol"),
                      skew.cast("double").alias("skew"), kurt.cast("double").alias("kurt"))


def return_histogram(returns: DataFrame, ret: str = "daily_return", bins: int = 50) -> DataFrame:
    """Counts of each symbol's returns in ``bins`` equal bins over its own range."""
    r = F.col(ret)
    whole = Window.partitionBy("symbol")
    df = (returns.filter(r.isNotNull())
          .withColumn("__lo", F.min(r).over(whole)).withColumn("__hi", F.max(r).over(whole)))
    span = F.col("__hi") - F.col("__lo")
    b = F.when(span == 0, F.lit(1)).otherwise(
        F.least(F.floor((r - F.col("__lo")) / span * bins) + 1, F.lit(bins))).cast("int")
    out = df.withColumn("bin", b).groupBy("symbol", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.first("__lo").alias("__lo"), F.first("__hi").alias("__hi"))
    return out.select("symbol", "bin", (F.col("__lo") + (F.col("bin") - 1) * (F.col("__hi") - F.col("__lo")) / bins)
                      .alias("bin_low"), "n")


_PAIR_SCHEMA = ("watchlist_id long, i int, j int, n long, sx double, sy double, sxx double, syy double, "
                "sxy double, x_lo double, x_hi double, y_lo double, y_hi double")


#: Symbols in a block; a task compares two blocks over a year, however long the list is.
BLOCK = 64


def _pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Partial co-moment sums of the symbol pairs of two blocks over a year's dates.

    Works on dates x symbols matrices and emits one row per pair, never one
    per pair and date. Rows without blocks are those of one block with all ``k`` symbols.
    """
    one = pdf.iloc[0]
    wl, a, b = (int(one.get(c, 0)) for c in ("watchlist_id", "block_a", "block_b"))
    size = int(one["size"] if "size" in pdf else one["k"])
    dates, d_idx = np.unique(pdf["date"].to_numpy(), return_inverse=True)

    def matrix(block: int) -> tuple[np.ndarray, np.ndarray]:
        x, m = np.zeros((len(dates), size)), np.zeros((len(dates), size))
        rows = np.flatnonzero(pdf["idx"].to_numpy() // size == block)
        at = d_idx[rows], pdf["idx"].to_numpy()[rows] % size
        x[at], m[at] = pdf["x"].to_numpy()[rows], 1.0
        return x, m

    (x, mx), (y, my) = matrix(a), matrix(b)
    n = mx.T @ my
    i, j = np.nonzero(n)
    i, j = (v[a * size + i < b * size + j] for v in (i, j))
    both = (mx[:, i] * my[:, j]) > 0
    ranges = {name: limit(np.where(both, v, empty), axis=0) for name, v, limit, empty in (
        ("x_lo", x[:, i], np.min, np.inf), ("x_hi", x[:, i], np.max, -np.inf),
        ("y_lo", y[:, j], np.min, np.inf), ("y_hi", y[:, j], np.max, -np.inf))}
    return pd.DataFrame({
        "watchlist_id": wl, "i": (a * size + i).astype("int32"), "j": (b * size + j).astype("int32"),
        "n": n[i, j].astype("int64"), "sx": (x.T @ my)[i, j], "sy": (mx.T @ y)[i, j], "sxx": ((x * x).T @ my)[i, j],
        "syy": (mx.T @ (y * y))[i, j], "sxy": (x.T @ y)[i, j], **ranges})


def pair_correlation(symbols: DataFrame, bars: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pearson correlation of closes for every pair of a watchlist's symbols.

    Bars are grouped by watchlist, year and two blocks of its symbols; each
    group turns into partial co-moment sums (small matrix products), and a
    Spark aggregation adds the partials per pair. Closes are shifted by the
    symbol's first close in range so the sums stay well conditioned and a
    series that is constant on the shared dates is told by its range there.
    """
    idx = symbol_index(symbols)
    k = idx.groupBy("watchlist_id").agg(F.count(F.lit(1)).alias("k"))
    rows = (idx.join(symbols.select("watchlist_id", "symbol", "start_date", "end_date"), ["watchlist_id", "symbol"])
            .join(bars.select("symbol", "date", "close"), "symbol")
            .filter(in_window(lookback=None)))
    shift = Window.partitionBy("watchlist_id", "symbol")
    rows = (rows.withColumn("x", F.col("close") - F.min_by("close", "date").over(shift))
            .join(k, "watchlist_id")
            .withColumns({"own": F.floor(F.col("idx") / block), "size": F.lit(block)})
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.floor((F.col("k") - 1) / block)))))
    rows = rows.select("watchlist_id", F.year("date").alias("yr"), "date", "idx", "x", "size",
                       F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"))
    partial = rows.groupBy("watchlist_id", "yr", "block_a", "block_b").applyInPandas(_pair_sums, _PAIR_SCHEMA)
    sums = partial.groupBy("watchlist_id", "i", "j").agg(*[F.sum(c).alias(c) for c in
                                                           ("n", "sx", "sy", "sxx", "syy", "sxy")],
                                                         *[F.min(c).alias(c) for c in ("x_lo", "y_lo")],
                                                         *[F.max(c).alias(c) for c in ("x_hi", "y_hi")])
    n = F.col("n").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    corr = F.when(F.expr("n >= 2 AND x_lo < x_hi AND y_lo < y_hi") & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    lists = idx.select("watchlist_id", "symbols").distinct()
    pair_list = F.flatten(F.transform(F.col("symbols"), lambda a, i: F.transform(
        F.slice(F.col("symbols"), i + 2, F.greatest(F.size("symbols") - i - 1, F.lit(1))),
        lambda b, j: F.struct(i.alias("i"), (i + 1 + j).alias("j"), a.alias("symbol_a"), b.alias("symbol_b")))))
    pairs = (lists.select("watchlist_id", F.explode(pair_list).alias("p"))
             .select("watchlist_id", "p.*").filter(F.col("j") < F.lit(2147483647)))
    out = pairs.join(sums, ["watchlist_id", "i", "j"], "left")
    return out.select("watchlist_id", "symbol_a", "symbol_b",
                      clip(corr, -1.0, 1.0).alias("corr"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_dates"))
