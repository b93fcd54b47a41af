"""String expressions shared by the symbol, watchlist and news jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII controls, the
# information separators, NEL and all Unicode space separators.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
_EDGES = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGES, "")


def clean_symbol(col: Column | str) -> Column:
    """Strip and upper-case a typed or delivered symbol; empty becomes null."""
    s = F.upper(strip_unicode(col))
    return F.when(s != "", s)


def split_symbol_list(col: Column | str) -> Column:
    """Comma-separated list to an array of clean, distinct, non-empty symbols."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.transform(F.split(c, ","), lambda p: F.upper(strip_unicode(p)))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))
