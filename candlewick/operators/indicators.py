"""Technical indicators over each symbol's bars.

All windows partition by ``symbol`` and order by ``date``; Spark runs them
in one exchange and a few local sorts. Rolling statistics are NULL until the
frame holds its full length (pandas semantics), which is why each one is
guarded by a count over the same frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.ema import block_length, span_alpha, with_emas
from candlewick.operators.bars import by_symbol

TRADING_DAYS = 252


def frame(n: int) -> Window:
    return by_symbol().rowsBetween(-(n - 1), 0)


def cumulative() -> Window:
    return by_symbol().rowsBetween(Window.unboundedPreceding, 0)


def rolling(fn, x: Column | str, n: int, min_rows: int | None = None) -> Column:
    """``fn(x)`` over the last ``n`` rows, NULL until ``min_rows`` non-null values.

    ``fn`` is a SQL aggregate name (or a pyspark function, for Column input)
    and ``x`` a SQL expression; the whole guarded window is one expression.
    """
    m = min_rows or n
    if isinstance(fn, str) and isinstance(x, str):
        w = f"(PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        return F.expr(f"CASE WHEN count({x}) OVER {w} >= {m} THEN {fn}({x}) OVER {w} END")
    w = frame(n)
    return F.when(F.count(x).over(w) >= m, fn(x).over(w))


def rolling_moments(df: DataFrame, x: str, n: int, prefix: str) -> DataFrame:
    """Count, mean and sample deviation of ``x`` over each row's last ``n`` rows.

    A bounded ROWS frame makes Spark re-aggregate the whole frame for every
    row (O(n) per row). Here the rows of a symbol are cut into blocks of ``n``,
    so every window is the end of one block and the start of the next. Running
    aggregates from either side of a block give both parts (O(1) per row), and
    a window never depends on values outside it. Adds ``<prefix>_n``,
    ``<prefix>_mean`` and ``<prefix>_sd``; the deviation of equal values is exactly 0.
    """
    t = f"__{prefix}"
    df = df.withColumn(f"{t}_row", F.expr("row_number() OVER (PARTITION BY symbol ORDER BY date) - 1"))
    df = df.withColumn(f"{t}_block", F.expr(f"cast(floor(`{t}_row` / {n}) AS int)"))
    parts = {"n": "count", "m": "avg", "v": "var_pop", "lo": "min", "hi": "max"}
    for side, order in (("a", "date DESC"), ("b", "date")):
        w = f"(PARTITION BY symbol, `{t}_block` ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        df = df.withColumn(f"{t}_{side}", F.expr(
            "struct(" + ", ".join(f"{fn}(`{x}`) OVER {w} AS {k}" for k, fn in parts.items()) + ")"))
    before = f"lag(`{t}_a`, {n - 1}) OVER (PARTITION BY symbol ORDER BY date)"
    df = df.withColumn(f"{t}_a", F.expr(f"CASE WHEN `{t}_row` % {n} != {n - 1} THEN {before} END"))
    a, b = f"`{t}_a`", f"`{t}_b`"
    df = df.withColumn(f"{prefix}_n", F.expr(f"coalesce({a}.n, 0) + {b}.n"))
    total = f"`{prefix}_n`"
    mean = f"(coalesce({a}.n * {a}.m, 0) + coalesce({b}.n * {b}.m, 0)) / {total}"
    spread = (f"coalesce({a}.n * {a}.v, 0) + coalesce({b}.n * {b}.v, 0) + coalesce({a}.n * {b}.n / {total} "
              f"* ({a}.m - {b}.m) * ({a}.m - {b}.m), 0)")
    flat = f"least({a}.lo, {b}.lo) = greatest({a}.hi, {b}.hi)"
    return df.withColumns({
        f"{prefix}_mean": F.expr(f"CASE WHEN {total} > 0 THEN {mean} END"),
        f"{prefix}_sd": F.expr(f"CASE WHEN {total} > 1 THEN CASE WHEN {flat} THEN 0D "
                               f"ELSE sqrt(({spread}) / ({total} - 1)) END END"),
    }).drop(*[f"{t}_{k}" for k in ("row", "block", "a", "b")])


def add_sma(df: DataFrame, windows=(20, 50, 200), col: str = "close") -> DataFrame:
    """Mean of the last n closes, NULL until n bars exist.

    A bounded ROWS frame would add up all n closes for every row. Here sums of a few neighbouring rows are added up
    to longer ones (5, 25, 50, 200), which takes few additions a row; a mean never depends on rows outside its window.
    """
    sums, steps = {1: f"CAST(`{col}` AS DOUBLE)"}, []
    for n in windows:
        size, step = 1, 0
        while size < n:
            times = next((k for k in (5, 4, 3, 2) if n // size % k == 0), n // size)
            if size * times not in sums:
                before = [f"lag({sums[size]}, {k * size}) OVER (PARTITION BY symbol ORDER BY date)"
                          for k in range(1, times)]
                steps += [{}] * (step == len(steps))
                steps[step] = steps[step] | {f"__sum_{size * times}": F.expr(" + ".join([sums[size], *before]))}
                sums[size * times] = f"`__sum_{size * times}`"
            size, step = size * times, step + 1
    for columns in steps:
        df = df.withColumns(columns)
    return df.withColumns({f"sma_{n}": F.expr(f"{sums[n]} / {n}") for n in windows}).drop(
        *[name for columns in steps for name in columns])


def add_daily_return(df: DataFrame, col: str = "close", out: str = "daily_return") -> DataFrame:
    """close / previous bar's close - 1; NULL on a symbol's first bar."""
    return df.withColumn(out, F.try_divide(F.col(col), F.lag(col).over(by_symbol())) - 1)


def add_volatility(df: DataFrame, n: int = 20, ret: str = "daily_return") -> DataFrame:
    """Sample deviation of the last ``n`` returns (not annualised)."""
    return df.withColumn("volatility", rolling(F.stddev_samp, F.col(ret), n))


def add_drawdown(df: DataFrame, col: str = "close") -> DataFrame:
    peak = F.max(col).over(cumulative())
    return df.withColumn("peak", peak).withColumn("drawdown", (F.col(col) - F.col("peak")) / F.col("peak"))


def _price_change(col: str) -> Column:
    return F.coalesce(F.col(col) - F.lag(col).over(by_symbol()), F.lit(0.0))


def rsi_from_means(g: Column, loss: Column) -> Column:
    """100 - 100 / (1 + G/L); L = 0 gives 100 when G > 0, else NULL."""
    return F.when(loss == 0, F.when(g > 0, F.lit(100.0))).otherwise(100 - 100 / (1 + g / loss))


def add_rsi_simple(df: DataFrame, n: int = 14, col: str = "close", out: str = "rsi") -> DataFrame:
    """RSI from ``n``-row simple means of gains and losses; row 1 counts as no change."""
    d = _price_change(col)
    g = rolling(F.avg, F.greatest(d, F.lit(0.0)), n)
    loss = rolling(F.avg, F.greatest(-d, F.lit(0.0)), n)
    return (df.withColumn("__g", g).withColumn("__l", loss)
            .withColumn(out, rsi_from_means(F.col("__g"), F.col("__l")))
            .drop("__g", "__l"))


# One block length for every EMA of a series (the longest any default alpha
# needs: Wilder's 1/14), so all EMA windows share one block column and sort.
EMA_BLOCK = block_length(1.0 / 14)


def _ema_block(alphas) -> int:
    return max([EMA_BLOCK] + [block_length(a) for a in alphas if a < 1.0])


def _shared_emas(df: DataFrame, specs, index: str, position: str, block: int) -> DataFrame:
    return with_emas(df, specs, index, block=block, block_col="__blk", position=position)


def add_ema(df: DataFrame, spans=(12, 26), col: str = "close", rn: str = "rn", keep_block: bool = False) -> DataFrame:
    """EMAs with y1 = x1 and no warm-up, one column ``ema_<span>`` each."""
    block = _ema_block([span_alpha(s) for s in spans])
    df = df.withColumn("__i", F.col(rn) - 1)
    df = _shared_emas(df, [(col, span_alpha(s), f"ema_{s}") for s in spans], "__i", "__i", block).drop("__i")
    return df if keep_block else df.drop("__blk")


def add_macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, col: str = "close",
             rn: str = "rn", keep_emas: bool = False, keep_block: bool = False) -> DataFrame:
    """MACD line and signal without warm-up: both 0 on a symbol's first bar."""
    block = _ema_block([span_alpha(s) for s in (fast, slow, signal)])
    df = df.withColumn("__i", F.col(rn) - 1)
    df = _shared_emas(df, [(col, span_alpha(fast), f"ema_{fast}"), (col, span_alpha(slow), f"ema_{slow}")],
                      "__i", "__i", block)
    df = df.withColumn("macd", F.col(f"ema_{fast}") - F.col(f"ema_{slow}"))
    df = _shared_emas(df, [("macd", span_alpha(signal), "macd_signal")], "__i", "__i", block).drop("__i")
    df = df if keep_emas else df.drop(f"ema_{fast}", f"ema_{slow}")
    return df if keep_block else df.drop("__blk")


def add_bollinger(df: DataFrame, n: int = 20, k: float = 2.0, col: str = "close", population: bool = False,
                  width: str | None = "relative") -> DataFrame:
    """Bands at ``k`` deviations around the ``n``-bar mean.

    ``population`` picks the deviation divisor (n instead of n - 1);
    ``width`` is ``relative`` ((upper - lower) / middle), ``absolute`` or None.
    """
    sd = F.stddev_pop if population else F.stddev_samp
    df = (df.withColumn("bb_middle", rolling(F.avg, F.col(col), n))
          .withColumn("__sd", rolling(sd, F.col(col), n))
          .withColumn("bb_upper", F.col("bb_middle") + k * F.col("__sd"))
          .withColumn("bb_lower", F.col("bb_middle") - k * F.col("__sd"))
          .drop("__sd"))
    if width == "relative":
        df = df.withColumn("bb_width", F.try_divide(F.col("bb_upper") - F.col("bb_lower"), F.col("bb_middle")))
    elif width == "absolute":
        df = df.withColumn("bb_width", F.col("bb_upper") - F.col("bb_lower"))
    return df


def add_rsi_wilder(df: DataFrame, n: int = 14, col: str = "close", rn: str = "rn",
                   out: str = "rsi_wilder", keep_block: bool = False) -> DataFrame:
    """RSI whose gain and loss averages are EMAs with alpha 1/n starting at 0."""
    d = _price_change(col)
    block = _ema_block([1.0 / n])
    df = df.withColumns({"__gain": F.greatest(d, F.lit(0.0)), "__loss": F.greatest(-d, F.lit(0.0)),
                         "__i": F.col(rn) - 1})
    df = _shared_emas(df, [("__gain", 1.0 / n, "__G"), ("__loss", 1.0 / n, "__L")], "__i", "__i", block)
    rsi = F.when(F.col("__L") == 0, F.lit(100.0)).otherwise(100 - 100 / (1 + F.col("__G") / F.col("__L")))
    df = df.withColumn(out, F.when(F.col(rn) >= n, rsi)).drop("__gain", "__loss", "__i", "__G", "__L")
    return df if keep_block else df.drop("__blk")


def add_macd_warm(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, col: str = "close",
                  rn: str = "rn", keep_emas: bool = False, keep_block: bool = False) -> DataFrame:
    """MACD with warm-up: the line from bar ``slow``, the signal seeded there and
    shown from bar ``slow + signal - 1``; ``macd_diff`` = line - signal."""
    block = _ema_block([span_alpha(s) for s in (fast, slow, signal)])
    df = df.withColumns({"__i": F.col(rn) - 1, "__s": F.col(rn) - slow})
    df = _shared_emas(df, [(col, span_alpha(fast), f"ema_{fast}"), (col, span_alpha(slow), f"ema_{slow}")],
                      "__i", "__i", block)
    df = df.withColumn("macd", F.when(F.col(rn) >= slow, F.col(f"ema_{fast}") - F.col(f"ema_{slow}")))
    df = _shared_emas(df, [("macd", span_alpha(signal), "macd_signal")], "__s", "__i", block)
    df = (df.withColumn("macd_signal", F.when(F.col(rn) >= slow + signal - 1, F.col("macd_signal")))
          .withColumn("macd_diff", F.col("macd") - F.col("macd_signal"))
          .drop("__i", "__s"))
    df = df if keep_emas else df.drop(f"ema_{fast}", f"ema_{slow}")
    return df if keep_block else df.drop("__blk")


def add_rolling_sharpe(df: DataFrame, n: int = TRADING_DAYS, risk_free: float = 0.037,
                       ret: str = "daily_return") -> DataFrame:
    """mean(r - rf/252) / std(r) * sqrt(252) over the last ``n`` returns; NULL when std is 0."""
    df = rolling_moments(df, ret, n, "__rs")
    sharpe = (f"CASE WHEN `__rs_n` >= {n} AND `__rs_sd` <> 0 "
              f"THEN (`__rs_mean` - {risk_free / TRADING_DAYS!r}) / `__rs_sd` * sqrt({TRADING_DAYS}) END")
    return df.withColumn("rolling_sharpe", F.expr(sharpe)).drop("__rs_n", "__rs_mean", "__rs_sd")


def add_forward_label(df: DataFrame, horizon: int = 7, threshold: float = 0.03, col: str = "close",
                      keep_unlabelled: bool = False) -> DataFrame:
    """future_close ``horizon`` bars ahead, its return and target = return > threshold."""
    df = (df.withColumn("future_close", F.lead(col, horizon).over(by_symbol()))
          .withColumn("future_return", (F.col("future_close") - F.col(col)) / F.col(col))
          .withColumn("target", (F.col("future_return") > threshold).cast("int")))
    return df if keep_unlabelled else df.filter(F.col("future_close").isNotNull())


def add_features(df: DataFrame, rn: str = "rn", width: str = "relative") -> DataFrame:
    """The 17 model features over full history (bars must carry ``rn``).

    Independent window columns are added in one projection each step, so
    the analysed plan stays shallow; Spark still fuses all frames that share
    the symbol/date ordering into a few window operators over one exchange.
    """
    chg = "coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY date), 0D)"
    df = add_sma(df)
    df = df.withColumns({
        "daily_return": F.expr("try_divide(close, lag(close) OVER (PARTITION BY symbol ORDER BY date)) - 1"),
        "__peak": F.expr("max(close) OVER (PARTITION BY symbol ORDER BY date "
                         "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"),
        "__chg": F.expr(chg),
        "__sd": rolling("stddev_samp", "close", 20),
        "__i": F.expr(f"`{rn}` - 1"),
    })
    df = df.withColumns({
        "__g": rolling("avg", "greatest(__chg, 0D)", 14),
        "__l": rolling("avg", "greatest(-__chg, 0D)", 14),
        "volatility": rolling("stddev_samp", "daily_return", 20),
        "drawdown": F.expr("(close - __peak) / __peak"),
        "bb_upper": F.expr("sma_20 + 2 * __sd"),
        "bb_lower": F.expr("sma_20 - 2 * __sd"),
    })
    bb_width = "try_divide(bb_upper - bb_lower, sma_20)" if width == "relative" else "bb_upper - bb_lower"
    df = df.withColumns({
        "rsi": F.expr("CASE WHEN __l = 0 THEN CASE WHEN __g > 0 THEN 100D END "
                      "ELSE 100 - 100 / (1 + __g / __l) END"),
        "bb_width": F.expr(bb_width),
    })
    alphas = [span_alpha(12), span_alpha(26), span_alpha(9)]
    block = _ema_block(alphas)
    df = _shared_emas(df, [("close", alphas[0], "__e12"), ("close", alphas[1], "__e26")], "__i", "__i", block)
    df = df.withColumn("macd", F.expr("__e12 - __e26"))
    df = _shared_emas(df, [("macd", alphas[2], "macd_signal")], "__i", "__i", block)
    return df.drop("__peak", "__chg", "__g", "__l", "__sd", "__i", "__e12", "__e26", "__blk")
