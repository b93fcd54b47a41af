"""News sentiment per symbol from the fetched news feed and a word lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import sentiment as st
from candlewick.sources.tables import read_table


def news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.articles(read_table(spark, data_dir, "news_feed"))


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.article_texts(read_table(spark, data_dir, "news_feed"))


def article_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = st.article_texts(read_table(spark, data_dir, "news_feed"))
    return st.polarity(texts, read_table(spark, data_dir, "lexicon"))


def symbol_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = st.article_texts(read_table(spark, data_dir, "news_feed"))
    pol = st.polarity(texts, read_table(spark, data_dir, "lexicon"))
    return st.symbol_sentiment(pol, read_table(spark, data_dir, "listings"))


NEWS_ARTICLES_SQL = r"""
WITH n AS (
  SELECT fetch_id, UPPER(REGEXP_REPLACE(symbol, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS symbol,
    fetched_at, news FROM news_feed
),
e AS (SELECT fetch_id, symbol, fetched_at, news, generate_subscripts(news, 1) AS pos FROM n)
SELECT fetch_id, symbol, fetched_at, CAST(pos AS INTEGER) AS pos, news[pos].content.title AS title,
  news[pos].content.summary AS summary, news[pos].content.pub_at AS pub_at
FROM e
"""

# Usable article texts of each symbol's latest fetch, in DuckDB SQL.
ARTICLE_TEXT_CTE = r"""
n AS (
  SELECT fetch_id, UPPER(REGEXP_REPLACE(symbol, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS symbol,
    fetched_at, news FROM news_feed
),
latest AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) AS k FROM n)
  WHERE k = 1
),
e AS (SELECT symbol, news, generate_subscripts(news, 1) AS pos FROM latest),
t AS (
  SELECT symbol, CAST(pos AS INTEGER) AS pos,
    REGEXP_REPLACE(COALESCE(news[pos].content.title, '') || ' ' || COALESCE(news[pos].content.summary, ''),
      '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS text
  FROM e WHERE pos <= 10
),
texts AS (SELECT * FROM t WHERE LENGTH(text) >= 20),
w AS (SELECT symbol, pos, words, generate_subscripts(words, 1) AS i
      FROM (SELECT symbol, pos, REGEXP_EXTRACT_ALL(LOWER(text), '\p{L}+') AS words FROM texts)),
c AS (
  SELECT w.symbol, w.pos,
    l.polarity * CASE WHEN w.i > 1 AND w.words[w.i - 1] IN (SELECT word FROM lexicon WHERE kind = 'negator') THEN -0.5 ELSE 1 END AS contrib
  FROM w JOIN lexicon l ON l.word = w.words[w.i] AND l.kind = 'word'
),
pol AS (
  SELECT t.symbol, t.pos, COALESCE(AVG(c.contrib), 0.0) AS polarity
  FROM texts t LEFT JOIN c ON c.symbol = t.symbol AND c.pos = t.pos GROUP BY t.symbol, t.pos
)"""

ARTICLE_TEXT_SQL = f"""
WITH {ARTICLE_TEXT_CTE}
SELECT symbol, pos, text FROM texts
"""

ARTICLE_POLARITY_SQL = f"""
WITH {ARTICLE_TEXT_CTE}
SELECT symbol, pos, polarity AS polarity FROM pol
"""

SYMBOL_SENTIMENT_SQL = f"""
WITH {ARTICLE_TEXT_CTE},
per AS (SELECT symbol, AVG(polarity) AS s, COUNT(*) AS n FROM pol GROUP BY symbol)
SELECT l.symbol, COALESCE(per.s, 0.0) AS sentiment_score, COALESCE(per.n, 0) AS n_articles
FROM (SELECT DISTINCT symbol FROM listings) l LEFT JOIN per USING (symbol)
"""
