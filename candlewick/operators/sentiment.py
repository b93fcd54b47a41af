"""News sentiment: flatten fetched news, build article texts, score them with a lexicon.

Only each symbol's latest fetch counts. It is found with an aggregate over
(symbol, fetched_at, fetch_id), which never moves the news arrays, and the
winning fetches are then picked by a join on fetch_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.text import strip_unicode

MAX_ARTICLES = 10
MIN_CHARS = 20
NEGATION_FACTOR = -0.5
WORD_PATTERN = r"\p{L}+"


def normalised(news: DataFrame) -> DataFrame:
    return news.withColumn("symbol", F.upper(strip_unicode("symbol")))


def articles(news: DataFrame) -> DataFrame:
    """One row per element of every fetch's news array, pos 1-based in vendor order."""
    n = normalised(news)
    return (n.select("fetch_id", "symbol", "fetched_at", F.posexplode("news").alias("pos", "a"))
            .select("fetch_id", "symbol", "fetched_at", (F.col("pos") + 1).cast("int").alias("pos"),
                    F.col("a.content.title").alias("title"), F.col("a.content.summary").alias("summary"),
                    F.col("a.content.pub_at").alias("pub_at")))


def latest_fetches(news: DataFrame) -> DataFrame:
    """Each symbol's latest fetch: latest fetched_at, ties the larger fetch_id."""
    n = normalised(news)
    latest = (n.groupBy("symbol").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("__l"))
              .select(F.col("__l.fetch_id").alias("fetch_id")))
    return n.join(latest, "fetch_id", "left_semi")


def article_texts(news: DataFrame, max_articles: int = MAX_ARTICLES, min_chars: int = MIN_CHARS) -> DataFrame:
    """Usable texts of the first ``max_articles`` articles of each symbol's latest fetch.

    text = title + ' ' + summary (missing parts empty), stripped; kept when
    it has at least ``min_chars`` characters.
    """
    return usable_texts(latest_fetches(news), "symbol", max_articles, min_chars)


def usable_texts(fetches: DataFrame, key: str, max_articles: int = MAX_ARTICLES,
                 min_chars: int = MIN_CHARS) -> DataFrame:
    """The texts of ``article_texts`` for fetches that ``key`` tells apart."""
    exploded = fetches.select(key, F.posexplode(F.slice("news", 1, max_articles)).alias("pos", "a"))
    text = strip_unicode(F.concat(F.coalesce(F.col("a.content.title"), F.lit("")), F.lit(" "),
                                  F.coalesce(F.col("a.content.summary"), F.lit(""))))
    return (exploded.select(key, (F.col("pos") + 1).cast("int").alias("pos"), text.alias("text"))
            .filter(F.length("text") >= min_chars))


def polarity(texts: DataFrame, lexicon: DataFrame, keys=("symbol", "pos")) -> DataFrame:
    """Mean lexicon polarity of each text's words; 0.0 when no word matches.

    Words are maximal runs of letters in the lower-cased text. A word right
    after a negator counts ``NEGATION_FACTOR`` times its polarity. Words are
    exploded with their predecessor and joined to the lexicon, whatever its
    size; texts without a match stay, so each text is built only once.
    """
    keys = list(keys)
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    pairs = F.transform(F.col("__w"), lambda w, i: F.struct(
        w.alias("word"), F.when(i > 0, F.element_at(F.col("__w"), i)).alias("prev")))
    exploded = (texts.select(*keys, words.alias("__w"))
                .select(*keys, F.explode_outer(pairs).alias("p"))
                .select(*keys, "p.word", "p.prev"))
    lex = lexicon.filter(F.col("kind") == "word").select("word", "polarity")
    neg = lexicon.filter(F.col("kind") == "negator").select(F.col("word").alias("prev")).distinct() \
        .withColumn("__neg", F.lit(True))
    scored = (exploded.join(lex, "word", "left").join(neg, "prev", "left")
              .withColumn("__c", F.when(F.col("__neg"), F.col("polarity") * NEGATION_FACTOR)
                          .otherwise(F.col("polarity"))))
    return scored.groupBy(*keys).agg(F.coalesce(F.avg("__c"), F.lit(0.0)).alias("polarity"))


def symbol_sentiment(article_polarity: DataFrame, universe: DataFrame) -> DataFrame:
    """Mean article polarity per universe symbol; 0.0 and 0 articles without any."""
    per = article_polarity.groupBy("symbol").agg(F.avg("polarity").alias("__s"),
                                                  F.count(F.lit(1)).alias("__n"))
    return (universe.select("symbol").distinct().join(per, "symbol", "left")
            .select("symbol", F.coalesce("__s", F.lit(0.0)).alias("sentiment_score"),
                    F.coalesce("__n", F.lit(0)).cast("long").alias("n_articles")))


def sentiment_by_date(days: DataFrame, news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per distinct (symbol, date) of ``days``, the sentiment of the latest fetch up to the end of that UTC day.

    0.0 without a fetch or a usable article. Fetches are reduced to one per
    symbol and day first, so a symbol's timeline is bounded by the calendar,
    and each fetch in use is scored once, however many days it serves.
    """
    fetches = normalised(news)
    day = F.expr("date_from_unix_date(cast(unix_micros(fetched_at) div 86400000000 AS int))")
    per_day = (fetches.groupBy("symbol", day.alias("date"))
               .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("__fetch")))
    asked = days.select("symbol", "date").distinct().withColumn("__asked", F.lit(True))
    so_far = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    used = (per_day.join(asked, ["symbol", "date"], "full")
            .withColumn("fetch_id", F.max("__fetch").over(so_far)["fetch_id"])
            .filter("__asked").select("symbol", "date", "fetch_id"))
    texts = usable_texts(fetches.join(used.select("fetch_id").distinct(), "fetch_id", "left_semi"), "fetch_id")
    means = (polarity(texts, lexicon, ("fetch_id", "pos")).groupBy("fetch_id")
             .agg(F.avg("polarity").alias("sentiment_score")))
    return (used.join(means, "fetch_id", "left")
            .select("symbol", "date", F.coalesce("sentiment_score", F.lit(0.0)).alias("sentiment_score")))
