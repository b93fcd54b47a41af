"""A stored Parquet table whose rows are replaced symbol by symbol, or all at once.

Every change writes the full rows of the changed symbols, or the whole table,
as one new version; nothing stored is rewritten. A symbol's current rows are
those of the newest complete version that holds it, and a whole version ends
the use of all before it. A write that was stopped is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources.price_store import finished_folders

WHOLE = "-whole"


def current_versions(spark: SparkSession, folder: str) -> list[str]:
    """The folders that the table is read from: the last whole version and those after it."""
    found = finished_folders(spark, f"{folder}/version=*")
    whole = [i for i, name in enumerate(found) if name.endswith(WHOLE)]
    return found[whole[-1]:] if whole else found


def state(spark: SparkSession, folder: str) -> str:
    """A name for the table as it stands, which changes with each new version."""
    return current_versions(spark, folder)[-1].rsplit("=", 1)[-1]


def publish(rows: DataFrame, folder: str, whole: bool = False) -> None:
    """Make ``rows`` the current rows of every symbol they hold, or, if ``whole``, the table's only rows."""
    number = len(finished_folders(rows.sparkSession, f"{folder}/version=*"))
    rows.write.parquet(f"{folder}/version=v{number:09d}-{uuid.uuid4().hex}{WHOLE if whole else ''}")


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The table as it stands."""
    versions = current_versions(spark, folder)
    rows = spark.read.option("basePath", folder).parquet(*versions)
    if len(versions) > 1:
        newest = rows.groupBy("symbol").agg(F.max("version").alias("version"))
        rows = rows.join(newest, ["symbol", "version"], "left_semi")
    return rows.drop("version")
