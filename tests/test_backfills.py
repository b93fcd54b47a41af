"""Stored indicators and sentiment: only changed symbols are written, and a second run writes nothing."""

import datetime as dt

from candlewick.plans.backfill_jobs import backfill_indicators, backfill_sentiment
from candlewick.schemas import INDICATOR_STORE, NEWS_FEED
from candlewick.sources import versions

T0, T1 = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)


def _row(i, symbol, day, close, computed_at, changed_at=T0):
    bars = [close] * 4 + [1.0]
    return (i, symbol, dt.date(2024, 1, 1) + dt.timedelta(days=day), *bars, changed_at, *[-1.0] * 12, None, computed_at)


def _news(fetch_id, symbol, day, title):
    """One invented news fetch with a single article."""
    return (fetch_id, symbol, dt.datetime(2024, 1, 1 + day, 23, 59), [((title, None, None),)])


def test_only_symbols_with_changed_bars_get_new_indicators(spark, tmp_path):
    rows = [_row(i, "OLD", i, 10.0 + i, T1) for i in range(3)]
    rows += [_row(10 + i, "NEW", i, 10.0 * (i + 1), T1 if i else None) for i in range(3)]
    rows += [_row(20, "NEW", 2, 99.0, T1), _row(21, "NEW", 3, float("nan"), T1)]
    folder = str(tmp_path / "table")
    versions.publish(spark.createDataFrame(rows, INDICATOR_STORE), folder)
    (tmp_path / "table" / "version=v000000001-stopped").mkdir()
    assert backfill_indicators(spark, folder)
    assert not backfill_indicators(spark, folder)
    got = {r["id"]: r["daily_return"] for r in versions.current_rows(spark, folder).collect()}
    assert got == {0: -1.0, 1: -1.0, 2: -1.0, 10: None, 11: 1.0, 12: 0.5, 20: None, 21: None}


def test_sentiment_uses_the_news_known_on_each_date(spark, tmp_path):
    folder = str(tmp_path / "table")
    rows = [_row(i, "AB", i, 10.0, T1) for i in range(4)] + [_row(9, "CD", 0, 10.0, T1)]
    versions.publish(spark.createDataFrame(rows, INDICATOR_STORE), folder)
    news = spark.createDataFrame([_news(1, " ab", 1, "good good good good good"), _news(2, "AB", 3, "bad bad bad bad bad bad"),
                                  _news(3, "AB", 5, "good news of a later day")], NEWS_FEED)
    lexicon = spark.createDataFrame([("good", 0.5, "word"), ("bad", -0.5, "word")], "word string, polarity double, kind string")
    assert backfill_sentiment(spark, folder, news, lexicon)
    assert not backfill_sentiment(spark, folder, news, lexicon)
    got = {r["id"]: r["sentiment_score"] for r in versions.current_rows(spark, folder).collect()}
    assert got == {0: 0.0, 1: 0.5, 2: 0.5, 3: -0.5, 9: 0.0}
