"""Splitting an ordered column into ranges that hold about equally many rows.

Running sums and row numbers over all rows then need no window over all of
them: they are taken inside each range, and the totals of earlier ranges are added.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1000


def with_range(df: DataFrame, column: str, out: str, ranges: int = RANGES) -> tuple[DataFrame, list[int]]:
    """``df`` with the number of each value's range as ``out``, and the ranges that hold a single, frequent value.

    The cut points come from a mergeable quantile sketch, so crowded values spread over many ranges.
    """
    points = df.approxQuantile(column, [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    cuts, frequent = sorted(set(points)) or [0.0], []
    repeated = {a for a, b in zip(points, points[1:]) if a == b}
    cuts = sorted({*cuts, *[math.nextafter(value, math.inf) for value in repeated]})
    frequent = [i + 1 for i, value in enumerate(cuts) if value in repeated]
    bucketizer = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=column, outputCol=out)
    return bucketizer.transform(df).withColumn(out, F.col(out).cast("int")), frequent


def number_rows(df: DataFrame, out: str, order: Sequence[Column], ranges: Sequence[str],
                keys: Sequence[str] = ()) -> DataFrame:
    """``df`` with row numbers from 1 within ``keys``, in ``order``.

    ``ranges`` are columns that split the rows of a key in the same order; a
    window holds no more than one range. Keys and ranges must not be null.
    """
    groups = [*keys, *ranges]
    earlier = Window.partitionBy(*keys).orderBy(*ranges).rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__rows"))
              .withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0))).drop("__rows"))
    inside = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return (df.withColumn(out, inside).join(before, groups)
            .withColumn(out, (F.col(out) + F.col("__before")).cast("int")).drop("__before"))
