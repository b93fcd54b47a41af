"""Exponential moving averages as Spark window expressions.

Spark SQL has no recursive window. The recursion
``y[0] = x[0]; y[i] = (1 - a) * y[i-1] + a * x[i]`` unrolls to
``y[i] = sum(u[k] * r**(i-k))`` with ``r = 1 - a``, ``u[0] = x[0]`` and
``u[k] = a * x[k]``. Computing that sum directly overflows on long series, so
rows are cut into blocks of ``B`` rows:

1. ``local`` is the in-block sum, a running sum of ``u * r**-j`` scaled by
   ``r**j`` (``j`` = offset in the block, so the scale stays below e**20);
2. each block's last row carries ``end = local + r**B * local(previous end)``,
   the full value up to that row, dropping terms below ``r**(2B)``;
3. ``y = local + r**(j+1) * end`` of the previous block.

``B`` is chosen so ``r**(2B)`` is under double precision. Every step is a
window partitioned by the series key, so the whole recursion runs inside the
shuffle that already groups a symbol's rows, with no Python and no
per-symbol collect.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_length(alpha: float) -> int:
    r = 1.0 - alpha
    return max(1, int(math.ceil(20.0 / -math.log(r))))


def with_emas(df: DataFrame, specs: Sequence[tuple[str | Column, float, str]], index: str,
              keys: Sequence[str] = ("symbol",), block: int | None = None, block_col: str | None = None,
              position: str | None = None) -> DataFrame:
    """Add one EMA column per ``(value, alpha, out)`` along 0-based ``index`` per ``keys``.

    Rows whose ``index`` is negative or NULL are outside the series and get
    NULL; the series starts (``y = x``) on the row with index 0. All EMAs
    share four projections written as SQL expressions, which keeps both the
    analysed plan and the number of driver-to-JVM calls small.

    With ``block`` and ``block_col`` every EMA uses one block length and one
    block column (kept in the output for later calls), so all their windows
    share a single sort order. ``block`` must be at least the largest
    ``block_length`` of the alphas involved. ``position`` (a 0-based row
    position shared by all series of a key) lays the blocks out, so series
    that start on later rows (``index`` 0 there) can share the block column;
    rows before a series starts contribute nothing to it.
    """
    i = f"`{index}`"
    pos = f"`{position}`" if position else i
    inside = f"({i} IS NOT NULL AND {i} >= 0)"
    part = ", ".join(f"`{k}`" for k in keys)
    steps: list[dict[str, Column]] = [{}, {}, {}, {}]
    temps: list[str] = []
    for n, (value, alpha, out) in enumerate(specs):
        if not 0.0 < alpha <= 1.0:
            raise ValueError("alpha must be in (0, 1]")
        if isinstance(value, str):
            x = f"`{value}`"
        else:
            x = f"`__{out}_x`"
            df = df.withColumn(f"__{out}_x", value)
            temps.append(f"__{out}_x")
        if alpha == 1.0:
            steps[3][out] = F.expr(f"CASE WHEN {inside} THEN {x} END")
            continue
        r = repr(1.0 - alpha)
        b = block if block else block_length(alpha)
        if b < block_length(alpha):
            raise ValueError("block shorter than this alpha needs")
        rb = repr((1.0 - alpha) ** b)
        blk = block_col or f"__{out}_blk"
        j, loc, end = (f"__{out}_{t}" for t in ("j", "loc", "end"))
        temps += [j, loc, end] + ([] if block_col else [blk])
        order = f"ORDER BY `{blk}`, {pos}"
        in_block = f"(PARTITION BY {part}, `{blk}` ORDER BY {pos} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        series = f"(PARTITION BY {part} {order})"
        before = f"(PARTITION BY {part} {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        u = f"(CASE WHEN {i} = 0 THEN {x} ELSE {alpha!r} * {x} END)"
        if blk not in df.columns and blk not in steps[0]:
            if position:
                steps[0][blk] = F.expr(f"CAST(floor({pos} / {b}) AS BIGINT)")
            else:
                steps[0][blk] = F.expr(f"CAST(CASE WHEN {inside} THEN floor({i} / {b}) ELSE -1 END AS BIGINT)")
        steps[1][j] = F.expr(f"{pos} - `{blk}` * {b}")
        steps[1][loc] = F.expr(
            f"CASE WHEN {inside} THEN pow({r}, {pos} - `{blk}` * {b}) * "
            f"sum(CASE WHEN {inside} THEN {u} * pow({r}, -({pos} - `{blk}` * {b})) END) OVER {in_block} END")
        steps[2][end] = F.expr(
            f"CASE WHEN `{j}` = {b - 1} THEN coalesce(`{loc}`, 0D) + {rb} * "
            f"coalesce(lag(`{loc}`, {b}) OVER {series}, 0D) END")
        steps[3][out] = F.expr(
            f"CASE WHEN {inside} THEN `{loc}` + pow({r}, `{j}` + 1) * "
            f"coalesce(last(`{end}`, true) OVER {before}, 0D) END")
    for cols in steps:
        if cols:
            df = df.withColumns(cols)
    return df.drop(*temps)


def with_ema(df: DataFrame, value: str | Column, alpha: float, out: str, index: str,
             keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add column ``out``: the EMA of ``value`` along 0-based ``index`` per ``keys``."""
    return with_emas(df, [(value, alpha, out)], index, keys)


def span_alpha(span: float) -> float:
    """Smoothing factor of a span-``s`` EMA: 2 / (s + 1)."""
    return 2.0 / (span + 1.0)
