"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import stored


def contract(links: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the same ids, with one per id and partition: to the smallest id it reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root: dict[int, int] = {}

        def find(x: int) -> int:
            while (up := root.setdefault(x, x)) != x:
                root[x] = x = root[up]
            return x

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = find(a), find(b)
                root[max(a, b)] = min(a, b)
        rows = [(x, find(x)) for x in list(root)]
        rows = [(x, to) for x, to in rows if x != to]
        for low in range(0, len(rows), 100_000):
            part = rows[low:low + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)], ["a", "b"])

    return links.select("a", "b").mapInArrow(run, "a bigint, b bigint")


def _to_smallest(links: DataFrame) -> DataFrame:
    """Move every id's larger neighbours to the smallest id among the neighbours and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    moved = both.join(least, "a").where("b > a").selectExpr("b as a", "least(a, least) as b")
    lower = moved.groupBy("a").agg(F.min("b").alias("least"))
    return moved.join(lower, "a").select(F.explode(F.expr(
        "array(struct(a, least as b), struct(greatest(b, least) as a, least as b))")).alias("x")).select("x.*").where(
        "a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every id that has a link.

    Each step hangs ids below the smallest neighbour they know, so the longest
    path shrinks quickly; it ends when a step changes nothing. Links stay in
    tables of the shared folder all along.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(contract(links), "links")
    before, after = None, mark(now)
    while after != before and after[0]:
        now, before = stored(_to_smallest(now), "links"), after
        after = mark(now)
    return now.selectExpr("a as id", "b as component_id").unionByName(
        now.selectExpr("b as id", "b as component_id").distinct())
