"""Readers for the landed Parquet tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candlewick.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    A declared schema skips footer inference on every file and keeps column
    types stable when a delivery drifts.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
