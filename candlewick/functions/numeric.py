"""Numeric helpers: NaN handling and guarded clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so comparisons such as ``x > 0.03`` stay false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def clip(col: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (``least``/``greatest`` skip NULLs)."""
    return F.when(col.isNotNull(), F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))
