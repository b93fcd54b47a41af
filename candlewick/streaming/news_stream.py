"""Per-symbol news sentiment maintained as fetches arrive on a stream.

Each micro-batch scores the latest fetch of its own symbols, with the same
joins as the batch job, and writes only these. A symbol's sentiment is that of
its newest fetch in all batches, so a late, older fetch never replaces a newer one.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import sentiment as st
from candlewick.schemas import NEWS_FEED
from candlewick.sources.price_store import finished_folders, write_once


def latest_sentiment(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For each symbol of ``news`` the key of its latest fetch, that fetch's mean article polarity and article count."""
    fetches = st.latest_fetches(news).select("symbol", "fetched_at", "fetch_id", "news")
    means = st.symbol_sentiment(st.polarity(st.usable_texts(fetches, "symbol"), lexicon), fetches)
    return fetches.drop("news").join(means, "symbol")


def start_news_sentiment(spark: SparkSession, landing: str, lexicon: DataFrame, out_path: str, checkpoint: str,
                         files_per_batch: int = 1, available_now: bool = True, merge_every: int = 100) -> StreamingQuery:
    """Start the sentiment stream over the files that land in ``landing``.

    Each batch writes its symbols to a folder of its own under ``out_path``.
    Every ``merge_every`` batches the whole table is written too, so readers never need more batches than that.
    """
    stream = spark.readStream.schema(NEWS_FEED).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def write_batch(news: DataFrame, batch: int) -> None:
        write_once(latest_sentiment(news, lexicon), os.path.join(out_path, f"batch={batch:012d}"))
        if (batch + 1) % merge_every == 0:
            write_once(_newest(spark, out_path), os.path.join(out_path, f"merged={batch:012d}"))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _newest(spark: SparkSession, out_path: str) -> DataFrame:
    """Each symbol's row with the latest fetch, from the last merged table and the batches after it."""
    number = lambda folder: int(re.search(r"=(\d+)/", folder)[1])
    merged = finished_folders(spark, f"{out_path}/merged=*/*")[-1:]
    batches = [f for f in finished_folders(spark, f"{out_path}/batch=*/*") if not merged or number(f) > number(merged[0])]
    rows = spark.read.parquet(*merged, *batches)
    best = rows.groupBy("symbol").agg(F.max(F.struct("fetched_at", "fetch_id", "sentiment_score", "n_articles")).alias("b"))
    return best.select("symbol", "b.*")


def current_sentiment(spark: SparkSession, out_path: str) -> DataFrame:
    """Sentiment and number of articles of every symbol seen so far."""
    return _newest(spark, out_path).select("symbol", "sentiment_score", "n_articles")
