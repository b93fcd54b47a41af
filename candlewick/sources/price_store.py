"""The stored price table: create, scan, evolve and append, on a Parquet path.

Its files are kept by month of the bars, so a job that names a first date reads
only the months from there on. Stored rows are never rewritten. Appends only add (symbol, date) keys the
table does not hold yet, so a rerun of the same input writes nothing.
Schema changes add columns by appending a schema-only file; readers merge
schemas, so older files read NULL in the new columns.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.schemas import BAR_COLUMNS, BAR_STORE


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write came to its end, in order of their names."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(mark)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def write_once(df: DataFrame, folder: str) -> str:
    """Write ``df`` to a new folder inside ``folder``, unless an earlier attempt is there in full; returns the full one.

    What a stopped attempt left behind stays where it is and is never read.
    """
    done = finished_folders(df.sparkSession, f"{folder}/*")
    if not done:
        df.write.parquet(f"{folder}/attempt={uuid.uuid4().hex}")
        done = finished_folders(df.sparkSession, f"{folder}/*")
    return done[0]


MONTH = "month"


def _is_monthly(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{MONTH}=0")


def create_prices(spark: SparkSession, path: str, replace: bool = False,
                  schema: T.StructType = BAR_STORE) -> DataFrame:
    """Create the table empty if absent; drop and recreate it only when ``replace``."""
    empty = spark.createDataFrame([], schema)
    if replace and path_exists(spark, path):
        # An overwrite of no rows by month removes all months.
        empty.withColumn(MONTH, F.lit(0)).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            MONTH).parquet(path)
    if replace or not path_exists(spark, path):
        # Month 0 holds no bars, only files that declare columns.
        empty.write.mode("append").parquet(f"{path}/{MONTH}=0")
    return scan_prices(spark, path)


def scan_prices(spark: SparkSession, path: str, since: dt.date | None = None) -> DataFrame:
    """Stored rows, from ``since`` on if given, with the table's (merged) schema; no order implied."""
    table = spark.read.option("mergeSchema", True).parquet(path)
    if since:
        table = table.filter(F.col("date") >= F.lit(since))
        if MONTH in table.columns:
            table = table.filter(F.col(MONTH) >= since.year * 100 + since.month)
    return table.drop(MONTH)


def add_rows(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append complete rows. Those of a month are brought together first, so each write adds few files."""
    if not _is_monthly(spark, path):
        rows.write.mode("append").parquet(path)
        return
    monthly = rows.withColumn(MONTH, F.year("date") * 100 + F.month("date"))
    monthly.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(path)


def evolve_prices(spark: SparkSession, path: str, columns: dict[str, T.DataType]) -> list[str]:
    """Add ``columns`` that the table lacks; present columns keep their values.

    Returns the names added (none on a second run).
    """
    current = scan_prices(spark, path).schema
    missing = [n for n in columns if n not in current.fieldNames()]
    if missing:
        evolved = T.StructType(current.fields + [T.StructField(n, columns[n]) for n in missing])
        home = f"{path}/{MONTH}=0" if _is_monthly(spark, path) else path
        spark.createDataFrame([], evolved).write.mode("append").parquet(home)
    return missing


def with_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` with all columns of the table ``stored`` and ids above its largest one."""
    top = stored.agg(F.max("id").alias("m")).first()["m"] or 0
    extra = [c for c in stored.columns if c not in ("id", "symbol", "date", *BAR_COLUMNS, "loaded_at")]
    return rows.select(
        (F.lit(top + 1) + F.monotonically_increasing_id()).alias("id"), "symbol", "date",
        *[F.col(c).cast("double") for c in BAR_COLUMNS], F.current_timestamp().alias("loaded_at"),
        *[(F.col(c) if c in rows.columns else F.lit(None)).cast(stored.schema[c].dataType).alias(c) for c in extra])


def append_prices(spark: SparkSession, path: str, bars: DataFrame) -> int:
    """Append the bars whose (symbol, date) the table does not hold; returns rows appended.

    New rows get fresh ids above the table's largest id. Empty input and
    reruns append nothing. Stored keys are read from the first month of ``bars`` on.
    ``bars`` that the caller has persisted stay so, for another use.
    """
    held = bars.is_cached
    if not held:
        bars.persist()
    since = bars.agg(F.min("date").alias("d")).first()["d"]
    n = 0
    if since is not None:
        keys = scan_prices(spark, path, since).select("symbol", "date").distinct()
        new = bars.join(keys, ["symbol", "date"], "left_anti").persist()
        n = new.count()
        if n:
            add_rows(spark, path, with_ids(new, scan_prices(spark, path)))
        new.unpersist()
    if not held:
        bars.unpersist()
    return n
