"""Explicit schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

D = T.DoubleType()

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]

# The 17 model features, in the order the classifier sees them.
FEATURE_COLUMNS = [
    "open", "high", "low", "close", "volume", "sma_20", "sma_50", "sma_200", "daily_return", "volatility",
    "drawdown", "rsi", "macd", "macd_signal", "bb_upper", "bb_lower", "bb_width",
]

# Indicator columns stored next to the bars in the price table.
INDICATOR_COLUMNS = FEATURE_COLUMNS[5:]

BAR_EXTRACTS = T.StructType([
    T.StructField("extract_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
] + [T.StructField(c, D) for c in BAR_COLUMNS])

BAR_STORE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
] + [T.StructField(c, D) for c in BAR_COLUMNS] + [
    T.StructField("loaded_at", T.TimestampType()),
])

# A price table that also keeps each bar's indicators and news sentiment.
INDICATOR_STORE = T.StructType(BAR_STORE.fields[:-1] + [T.StructField("changed_at", T.TimestampType())] + [
    T.StructField(c, D) for c in [*INDICATOR_COLUMNS, "sentiment_score"]] + [
    T.StructField("computed_at", T.TimestampType()),
])

BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
] + [T.StructField(c, D) for c in BAR_COLUMNS])

CACHE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LISTINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

WATCHLISTS = T.StructType([
    T.StructField("watchlist_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("symbols_text", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("lookback_days", T.IntegerType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("created_at", T.TimestampType()),
])

ARTICLE = T.StructType([
    T.StructField("content", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("pub_at", T.TimestampType()),
    ])),
])

NEWS_FEED = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("news", T.ArrayType(ARTICLE)),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("polarity", D),
    T.StructField("kind", T.StringType()),
])

SIGNAL_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("score", D),
    T.StructField("scored_at", T.TimestampType()),
])

TRIAL_PARAMS = T.StructType([
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", D),
    T.StructField("min_child_weight", T.IntegerType()),
    T.StructField("gamma", D),
    T.StructField("subsample", D),
    T.StructField("colsample_bytree", D),
    T.StructField("reg_alpha", D),
    T.StructField("reg_lambda", D),
])

TUNING_TRIALS = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("candidate", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("params", TRIAL_PARAMS),
    T.StructField("train_auc", D),
    T.StructField("test_auc", D),
    T.StructField("status", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])

PREDICTIONS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("future_return", D),
    T.StructField("pred_proba", D),
    T.StructField("prediction", T.IntegerType()),
])

TABLES = {
    "bar_extracts": BAR_EXTRACTS,
    "bar_store": BAR_STORE,
    "indicator_store": INDICATOR_STORE,
    "cache_lines": CACHE_LINES,
    "listings": LISTINGS,
    "watchlists": WATCHLISTS,
    "news_feed": NEWS_FEED,
    "lexicon": LEXICON,
    "signal_scores": SIGNAL_SCORES,
    "tuning_trials": TUNING_TRIALS,
}
