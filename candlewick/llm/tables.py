"""Reading the text tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import run_folder
from candlewick.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps start from the files, so a lost executor costs no more than
    the tasks it was running. The folder stays after the run.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_facts(rows: DataFrame, facts: DataFrame, on: list[str], how: str = "inner", most: int = 1000) -> DataFrame:
    """``rows`` with the columns of ``facts``, without bringing all rows of a frequent key to one task.

    ``facts`` has one row for each key, with ``n``, the number of ``rows`` that hold it. No more than ``most`` keys
    can hold over one ``most``-th of the rows each, so their facts are broadcast; the other keys are joined by a
    shuffle. Both tables are read twice and should be stored ones. ``how`` is inner or left.
    """
    limit = rows.count() // most
    frequent = F.broadcast(facts.where(F.col("n") > limit))
    others = rows.join(frequent.select(on), on, "left_anti").join(facts.where(F.col("n") <= limit), on, how)
    return rows.join(frequent, on).unionByName(others)
