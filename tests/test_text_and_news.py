import datetime as dt

import pytest

from candlewick.functions.text import clean_symbol, split_symbol_list, strip_unicode
from candlewick.operators import sentiment as st
from candlewick.operators import universe as uv
from candlewick.schemas import LEXICON, NEWS_FEED
from candlewick.sources.price_store import finished_folders
from candlewick.streaming import news_stream


def test_strip_and_split(spark):
    df = spark.createDataFrame([("  ab\t\n",), (" ,x12q, ABC ,abc, ,",)], "s string")
    rows = df.select(strip_unicode("s").alias("t"), clean_symbol("s").alias("c"),
                     split_symbol_list("s").alias("l")).collect()
    assert rows[0]["t"] == "ab" and rows[0]["c"] == "AB"
    assert rows[1]["l"] == ["X12Q", "ABC"]


def test_watchlist_known_flags(spark):
    wl = spark.createDataFrame([(1, " aapl ,MSFT,\tzzz, "), (2, " , ")], "watchlist_id long, symbols_text string")
    listings = spark.createDataFrame([("AAPL",), ("MSFT",)], "symbol string")
    got = {(r["watchlist_id"], r["symbol"]): r["known"] for r in uv.flag_known(uv.watchlist_entries(wl), listings).collect()}
    assert got == {(1, "AAPL"): True, (1, "MSFT"): True, (1, "ZZZ"): False}


# The news texts below are made up for the test.
def _news(spark):
    def art(title, summary):
        return {"content": {"title": title, "summary": summary, "pub_at": None}}
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    eleven = [art("filler headline", "nothing to see here at all")] * 10 + [art("Strong gain", "record rally")]
    rows = [
        (1, " abc", t0, [art("Old news", "strong strong strong strong gain")]),
        (2, "ABC", t1, [art("A 19 characters tex", None), art("Not strong results", "weak demand"),
                        None, art("Twenty characters ok", "")]),
        (3, "XYZ", t1, eleven),
        (4, "EMPTY", t1, None),
    ]
    return spark.createDataFrame(rows, NEWS_FEED)


def _lexicon(spark):
    rows = [("strong", 0.8, "word"), ("weak", -0.4, "word"), ("gain", 0.3, "word"), ("not", None, "negator")]
    return spark.createDataFrame(rows, LEXICON)


def test_article_texts_latest_fetch_and_length(spark):
    got = sorted((r["symbol"], r["pos"], r["text"]) for r in st.article_texts(_news(spark)).collect())
    assert ("ABC", 4, "Twenty characters ok") in got
    assert all(p != 1 for s, p, _ in got if s == "ABC")
    assert [p for s, p, _ in got if s == "XYZ"] == list(range(1, 11))


def test_polarity_with_negation(spark):
    texts = st.article_texts(_news(spark))
    pol = {(r["symbol"], r["pos"]): r["polarity"] for r in st.polarity(texts, _lexicon(spark)).collect()}
    assert pol[("ABC", 2)] == pytest.approx((0.8 * -0.5 + -0.4) / 2)
    assert pol[("ABC", 4)] == 0.0


def test_symbol_sentiment_defaults(spark):
    texts = st.article_texts(_news(spark))
    universe = spark.createDataFrame([("ABC",), ("NONE",)], "symbol string")
    got = {r["symbol"]: r for r in st.symbol_sentiment(st.polarity(texts, _lexicon(spark)), universe).collect()}
    assert got["NONE"]["sentiment_score"] == 0.0 and got["NONE"]["n_articles"] == 0
    assert got["ABC"]["n_articles"] == 2


def test_stream_writes_only_the_symbols_of_a_batch(spark, tmp_path):
    news = _news(spark).collect()
    many = spark.range(250_000).selectExpr("concat('w', id) AS word", "0.1D AS polarity", "'word' AS kind")
    lexicon = _lexicon(spark).unionByName(many).persist()
    landing, out = tmp_path / "landing", str(tmp_path / "out")

    def run(number, rows):
        spark.createDataFrame(rows, NEWS_FEED).coalesce(1).write.parquet(str(landing / f"p{number}"))
        news_stream.start_news_sentiment(spark, str(landing / "p*"), lexicon, out, str(tmp_path / "checkpoint"),
                                         merge_every=2).awaitTermination()

    run(0, news[1:2])
    run(1, news[2:])
    run(2, news[:1])  # an older fetch of the first symbol
    seen = [{r["symbol"] for r in spark.read.parquet(f).collect()}
            for f in finished_folders(spark, f"{out}/batch=*/*")]
    assert seen == [{"ABC"}, {"XYZ", "EMPTY"}, {"ABC"}]
    assert len(finished_folders(spark, f"{out}/merged=*/*")) == 1
    result = lambda df: {r["symbol"]: (round(r["sentiment_score"], 9), r["n_articles"]) for r in df.collect()}
    whole = st.symbol_sentiment(st.polarity(st.article_texts(_news(spark)), lexicon),
                                st.normalised(_news(spark)).select("symbol"))
    assert result(news_stream.current_sentiment(spark, out)) == result(whole)
