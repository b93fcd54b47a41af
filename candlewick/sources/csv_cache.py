"""Per-symbol CSV bar caches whose files disagree on column order.

Each file's first line names its columns; the parser matches columns by
header name per file, so files with a leading index column, a different
order or extra columns all read into the same typed bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.schemas import BARS

CACHE_PREFIX = "data_cache/"
HEADER_NAMES = {"date": "Date", "open": "Open", "high": "High", "low": "Low", "close": "Close", "volume": "Volume"}


def symbol_from_file(col: str = "file_name"):
    """The text between 'data_cache/' and '.csv' in the file path."""
    return F.regexp_extract(F.col(col), r"data_cache/(.*)\.csv$", 1)


def _number(field):
    v = F.trim(field)
    return F.when((v == "") | (F.lower(v) == "nan"), None).otherwise(v.try_cast("double"))


def parse_cache_lines(lines: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """Typed bars from (file_name, line_no, line) rows; one row per data line.

    A trailing carriage return is removed, line 1 is the header, empty lines
    are skipped, empty fields and 'nan' read as NULL. The header table has
    one row per file and joins back on file_name. ``keep_line_no`` keeps
    each row's line number (for first-line-wins de-duplication).
    """
    clean = lines.select("file_name", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    headers = clean.filter(F.col("line_no") == 1).select("file_name", F.split("line", ",", -1).alias("__h"))
    data = clean.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(headers, "file_name").withColumn("__f", F.split("line", ",", -1))

    def field(name):
        pos = F.array_position(F.col("__h"), F.lit(name))
        return F.when(pos > 0, F.try_element_at(F.col("__f"), pos.cast("int")))

    day = F.substring(F.trim(field(HEADER_NAMES["date"])), 1, 10)
    date = F.to_date(F.when(~F.lower(day).isin("", "nan"), day))
    return joined.select(
        symbol_from_file().alias("symbol"), date.alias("date"),
        *[_number(field(HEADER_NAMES[c])).alias(c) for c in ("open", "high", "low", "close", "volume")],
        *(["line_no"] if keep_line_no else []))


def read_cache_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) rows from real cache files under ``folder``.

    Each file is read whole (a cache file holds one symbol's daily bars, so
    its size is bounded by the calendar) and split into numbered lines.
    """
    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), "value")
    lines = files.select(
        F.concat(F.lit(CACHE_PREFIX), F.regexp_extract("path", r"([^/]+)$", 1)).alias("file_name"),
        F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line").filter(
        ~((F.col("line") == "") & (F.col("line_no") > 1)))


def first_per_date(bars: DataFrame, order_col: str = "line_no") -> DataFrame:
    """One cached bar per (symbol, date): the first line wins."""
    best = bars.groupBy("symbol", "date").agg(F.min(F.struct(order_col, *[c for c in bars.columns
                                                                         if c not in ("symbol", "date", order_col)]))
                                              .alias("__b"))
    return best.select("symbol", "date", *[F.col(f"__b.{c}").alias(c) for c in ("open", "high", "low", "close",
                                                                                 "volume")])


def write_cache(df: DataFrame, folder: str) -> None:
    """Write bars as one CSV folder per symbol, replacing only the symbols present in ``df``.

    A symbol's bars meet in one task first, so its folder holds one file, in order of date. With dynamic partition overwrite, symbols absent from ``df`` keep their
    files untouched.
    """
    (df.select("date", "open", "high", "low", "close", "volume", "symbol")
     .repartition("symbol").sortWithinPartitions("symbol", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).partitionBy("symbol").csv(folder))


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The cache written by ``write_cache``, read with an explicit schema."""
    schema = BARS
    return (spark.read.schema(schema).option("header", True).csv(folder)
            .select("symbol", "date", "open", "high", "low", "close", "volume"))


def refresh_cache(spark: SparkSession, folder: str, new_bars: DataFrame, staging: str) -> DataFrame:
    """Merge new bars into the cache, the cached row winning on a shared date.

    Only symbols with new bars are rewritten; every other symbol's files stay
    as they are. The merged rows are first materialised under ``staging`` (a
    new folder), so the overwrite never reads the files it replaces.
    Returns the cache read back.
    """
    cached = read_cache(spark, folder)
    touched = new_bars.select("symbol").distinct()
    old = cached.join(touched, "symbol", "left_semi")
    fresh = new_bars.join(cached.select("symbol", "date"), ["symbol", "date"], "left_anti")
    merged = old.unionByName(fresh.select(*old.columns))
    merged.write.parquet(staging)
    write_cache(spark.read.schema(BARS).parquet(staging), folder)
    return read_cache(spark, folder)
