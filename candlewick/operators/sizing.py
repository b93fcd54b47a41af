"""Position sizing of buy signals.

Signals are numbered per symbol by date; every rolling feature is a window
over a symbol's signals (at most one per trading day), so no window partition
grows with history volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numeric import clip
from candlewick.functions.ranges import number_rows
from candlewick.operators.scores import first_letters

PORTFOLIO_VALUE = 20000.0
SIZE_MIN, SIZE_MAX = 0.05, 0.25


def by_signal() -> Window:
    return Window.partitionBy("symbol").orderBy("date")


def to_date() -> Window:
    return by_signal().rowsBetween(Window.unboundedPreceding, 0)


def buy_signals(scored: DataFrame, start, threshold: float = 0.5) -> DataFrame:
    """Labelled scored rows from ``start`` with score strictly above ``threshold``."""
    return scored.filter((F.col("date") >= F.lit(start)) & (F.col("score") > threshold))


def add_recent_stats(df: DataFrame, n: int = 20, min_signals: int = 5, ret: str = "future_return") -> DataFrame:
    """recent_win_rate and recent_volatility over a symbol's last ``n`` signals.

    Both include the current signal's own outcome (look-ahead), and stay NULL
    until the symbol has ``min_signals`` signals.
    """
    w = by_signal().rowsBetween(-(n - 1), 0)
    r = F.col(ret)
    enough = F.count(r).over(w) >= min_signals
    return (df.withColumn("recent_win_rate", F.when(enough, F.avg((r > 0).cast("double")).over(w)))
            .withColumn("recent_volatility", F.when(enough, F.stddev_samp(r).over(w))))


def add_trade_drawdown(df: DataFrame, ret: str = "future_return") -> DataFrame:
    """Running sum of trade returns, its running peak and the drawdown from it."""
    return (df.withColumn("cumulative_return", F.sum(ret).over(to_date()))
            .withColumn("peak", F.max("cumulative_return").over(to_date()))
            .withColumn("drawdown_pct", (F.col("cumulative_return") - F.col("peak")) / (F.abs(F.col("peak")) + 1)))


def add_position_ordinal(df: DataFrame) -> DataFrame:
    """n_positions: the symbol's place among the date's signals, by symbol code.

    Signals are numbered within the symbols that start with the same letters, so no window holds a whole date.
    """
    lettered = df.withColumn("__letters", first_letters())
    return number_rows(lettered, "n_positions", [F.asc("symbol")], ["__letters"], ["date"]).select(
        *[c for c in df.columns if c != "n_positions"], "n_positions")


def add_kelly_size(df: DataFrame, ret: str = "future_return", n: int = 20, min_signals: int = 5,
                   default_p: float = 0.5, default_win: float = 0.01, default_loss: float = -0.01) -> DataFrame:
    """(p W - (1 - p) |L|) / W clipped to 5%..25%.

    p is the recent win rate (``default_p`` with too few signals); W and L are
    the symbol's mean winning and losing return, given to every row.
    """
    r = F.col(ret)
    w = by_signal().rowsBetween(-(n - 1), 0)
    p = F.when(F.count(r).over(w) >= min_signals, F.avg((r > 0).cast("double")).over(w)).otherwise(default_p)
    win = F.coalesce(F.avg(F.when(r > 0, r)).over(Window.partitionBy("symbol")), F.lit(default_win))
    loss = F.coalesce(F.avg(F.when(r < 0, r)).over(Window.partitionBy("symbol")), F.lit(default_loss))
    df = df.withColumn("__p", p).withColumn("__w", win).withColumn("__l", loss)
    kelly = (F.col("__p") * F.col("__w") - (1 - F.col("__p")) * F.abs(F.col("__l"))) / F.col("__w")
    return df.withColumn("kelly_size", clip(kelly, SIZE_MIN, SIZE_MAX)).drop("__p", "__w", "__l")


def allocate(df: DataFrame, size: str, value: float = PORTFOLIO_VALUE, ret: str = "future_return") -> DataFrame:
    """position_size = size clipped to 5%..25%; capital and profit without compounding."""
    return (df.withColumn("position_size", clip(F.col(size), SIZE_MIN, SIZE_MAX))
            .withColumn("capital_allocated", value * F.col("position_size"))
            .withColumn("profit", F.col("capital_allocated") * F.col(ret)))


def daily_account(trades: DataFrame, value: float = PORTFOLIO_VALUE) -> DataFrame:
    """One row per day on which a trade opens (``date``) or closes (``closes_on``), with the running account.

    Trades are summed per day before the unpartitioned windows, which hold at most one row per calendar day.
    """
    capital = F.col("capital_allocated")
    opened = trades.select("date", F.lit(1).alias("opened"), F.lit(0).alias("closed"), capital.alias("capital"),
                           F.lit(0.0).alias("profit"))
    closed = trades.select(F.col("closes_on").alias("date"), F.lit(0).alias("opened"), F.lit(1).alias("closed"),
                           (-capital).alias("capital"), "profit")
    days = opened.unionByName(closed).groupBy("date").agg(
        F.sum("opened").alias("n_opened"), F.sum("closed").alias("n_closed"), F.sum("capital").alias("__capital"),
        F.sum("profit").alias("profit_booked"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumns({
        "open_positions": F.sum(F.col("n_opened") - F.col("n_closed")).over(so_far),
        "__capital": F.sum("__capital").over(so_far),
        "equity": value + F.sum("profit_booked").over(so_far)})
    days = days.withColumn("__peak", F.greatest(F.max("equity").over(so_far), F.lit(value)))
    return days.select(
        "date", "n_opened", "n_closed", "open_positions",
        F.when(F.col("open_positions") > 0, F.col("__capital")).otherwise(0.0).alias("capital_in_use"),
        "profit_booked", "equity", ((F.col("equity") - F.col("__peak")) / F.col("__peak")).alias("drawdown_pct"))


def sharpe(profit: str = "profit", annualise: float = math.sqrt(252)):
    sd = F.stddev_samp(profit)
    return F.when(sd != 0, F.avg(profit) / sd * annualise)


def portfolio_summary(sized: DataFrame, value: float = PORTFOLIO_VALUE, ret: str = "future_return") -> DataFrame:
    n = F.count(F.lit(1))
    return sized.agg(
        F.sum("profit").alias("total_profit"), (F.sum("profit") / value).alias("total_return"),
        sharpe().alias("sharpe"), F.avg("position_size").alias("avg_position"),
        F.when(n > 0, F.count_if(F.col(ret) > 0) / n).alias("win_rate"), n.alias("n_trades"))


def strategy_comparison(signals: DataFrame, sized: DataFrame, value: float = PORTFOLIO_VALUE,
                        fixed_fraction: float = 0.10, ret: str = "future_return") -> DataFrame:
    """Fixed stake on every signal against dynamic sizing; diffs are dynamic minus fixed.

    Both trade sets are tagged, unioned and summarised by one aggregation.
    """
    stake = value * fixed_fraction
    fixed = signals.select(F.lit("fixed").alias("__s"), (F.col(ret) * stake).alias("__p"), F.col(ret).alias("__r"))
    dynamic = sized.select(F.lit("dynamic").alias("__s"), F.col("profit").alias("__p"), F.col(ret).alias("__r"))
    both = fixed.unionByName(dynamic)

    def on(tag, c):
        return F.when(F.col("__s") == tag, F.col(c))

    aggs = []
    for tag in ("fixed", "dynamic"):
        p = on(tag, "__p")
        n = F.count(p)
        sd = F.stddev_samp(p)
        aggs += [F.sum(p).alias(f"{tag}_profit"), (F.sum(p) / value).alias(f"{tag}_return"),
                 F.when(sd != 0, F.avg(p) / sd * math.sqrt(252)).alias(f"{tag}_sharpe"),
                 n.alias(f"{tag}_trades")]
    aggs.append(F.when(F.count(on("fixed", "__p")) > 0,
                       F.count_if((F.col("__r") > 0) & (F.col("__s") == "fixed")) / F.count(on("fixed", "__p")))
                .alias("fixed_win_rate"))
    out = both.agg(*aggs)
    return out.select(
        "fixed_profit", "fixed_return", "fixed_sharpe", "fixed_win_rate", "fixed_trades",
        "dynamic_profit", "dynamic_return", "dynamic_sharpe", "dynamic_trades",
        (F.col("dynamic_profit") - F.col("fixed_profit")).alias("profit_diff"),
        (F.col("dynamic_return") - F.col("fixed_return")).alias("return_diff"),
        (F.col("dynamic_sharpe") - F.col("fixed_sharpe")).alias("sharpe_diff"))


def close_after(bars: DataFrame, horizon: int = 7) -> DataFrame:
    """Each bar's key and close with the date and close of the symbol's ``horizon``-th later bar."""
    w = by_signal()
    return bars.select("symbol", "date", "close", F.lead("date", horizon).over(w).alias("close_date"),
                       F.lead("close", horizon).over(w).alias("close_then"))


def plan_orders(signals: DataFrame, as_of, n: int = 20, min_trades: int = 5, default_p: float = 0.5,
                default_win: float = 0.01, default_loss: float = -0.01, value: float = PORTFOLIO_VALUE) -> DataFrame:
    """Orders for the signals of the date ``as_of``, sized only by trades that were closed by then.

    ``signals`` carry the columns of ``close_after``. The size is the one of ``add_kelly_size`` with the win rate of
    the symbol's latest ``n`` closed trades.
    """
    closed = signals.filter(F.col("close_date") <= F.lit(as_of)).withColumns({
        "__r": (F.col("close_then") - F.col("close")) / F.col("close"),
        "__latest": F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("date")))})
    r = F.col("__r")
    record = closed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_closed"), F.avg(F.when(r > 0, r)).alias("__win"), F.avg(F.when(r < 0, r)).alias("__loss"),
        F.avg(F.when(F.col("__latest") <= n, (r > 0).cast("double"))).alias("__p"))
    orders = signals.filter(F.col("date") == F.lit(as_of)).join(record, "symbol", "left")
    count = F.coalesce("n_closed", F.lit(0))
    p = F.when(count >= min_trades, F.col("__p")).otherwise(default_p)
    win, loss = F.coalesce("__win", F.lit(default_win)), F.coalesce("__loss", F.lit(default_loss))
    size = clip((p * win - (1 - p) * F.abs(loss)) / win, SIZE_MIN, SIZE_MAX)
    return orders.select(
        "symbol", "date", "score", F.col("close").alias("current_price"), (F.col("close") * 1.03).alias("target_price"),
        count.cast("long").alias("n_closed"), size.alias("position_size"), (value * size).alias("capital_allocated"))
