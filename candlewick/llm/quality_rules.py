"""Quality rules whose limits follow from each language's and source's own documents.

The documents of every language and source are summed up in mergeable quantile
sketches. A document is rejected if one of its rates lies far above what is
usual for its group. Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import stored

SPACE = r"[\\x20\\x09-\\x0D]"
WORD = r"[^\\x20\\x09-\\x0D]+"

#: Rates that mark junk when they are high, each with the least distance from the median that counts:
#: where nearly all documents have the same rate, a small difference is no sign of junk.
RATES = {
    "symbols_per_word": ("n_symbols / n_words", 0.2),
    "duplicate_line_share": ("n_dup_lines / n_lines", 0.35),
    "repeated_word_share": ("n_repeat_words / n_words", 0.35),
    "capital_share": ("n_capitals / word_chars", 0.05),
    "word_length": ("word_chars / n_words", 2.0),
}
#: How many distances between the quartiles a usual rate may lie above the upper one.
SPREADS = 4
#: With this many documents, a source's own limit counts half and its language's the other half.
HALF_OWN = 200
#: Most groups whose limits (about 100 bytes each) are sent to every task; with more, the join shuffles.
SENT_GROUPS = 100_000


def windows(words: str) -> str:
    """SQL for a hash of each three words in a row of the array ``words``."""
    return f"""
      CASE WHEN size({words}) < 4 THEN array() ELSE
        transform(slice({words}, 1, size({words}) - 2),
                  (x, i) -> xxhash64(x, get({words}, i + 1), get({words}, i + 2))) END"""


def repeated_words(hashes: str) -> str:
    """SQL for the number of words in windows that occur twice or more among the window ``hashes``.

    Most texts repeat no window, which their distinct count tells. Otherwise
    each window becomes one number, its hash above its position, so one sort
    brings equal windows together. The words that repeated windows cover are
    counted from the gaps between their sorted positions.
    """
    bits = f"cast(ceil(log2(size({hashes}) + 1)) as int)"
    return f"""
      CASE WHEN size(array_distinct({hashes})) = size({hashes}) THEN 0L ELSE
        aggregate(array(sort_array(transform({hashes}, (x, i) -> shiftleft(x, {bits}) | i))), 0L, (_, keyed) ->
          aggregate(array(sort_array(filter(transform(keyed, (x, i) ->
              IF(shiftright(x, {bits}) = shiftright(get(keyed, i - 1), {bits})
                 OR shiftright(x, {bits}) = shiftright(get(keyed, i + 1), {bits}),
                 x & (shiftleft(1L, {bits}) - 1), -1L)), x -> x >= 0))), 0L, (_, at) ->
            aggregate(transform(at, (x, i) -> least(3L, coalesce(get(at, i + 1) - x, 3L))), 0L, (a, b) -> a + b)))
      END"""


def text_statistics(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Counts of words, symbols, capitals, duplicate lines and repeated words for every document.

    The columns ``carry`` come along in the struct ``row``.
    """
    text = "coalesce(text, '')"
    counted = docs.select(
        F.struct(*carry).alias("row"), "lang", "source",
        F.expr(f"regexp_extract_all({text}, '{WORD}', 0)").alias("words"),
        F.expr(f"length(regexp_replace({text}, '{SPACE}+', ''))").alias("word_chars"),
        F.expr(f"length(regexp_replace({text}, '[^#*$%&|<>]+', ''))").alias("n_symbols"),
        F.expr(f"length(regexp_replace({text}, '[^\\\\p{{Lu}}]+', ''))").alias("n_capitals"),
        F.expr(f"filter(split({text}, '\\n'), x -> x rlike '{WORD}')").alias("lines"),
    ).select("*", F.expr(windows("words")).alias("hashes"))
    counts = {"n_words": "size(words)", "word_chars": "word_chars", "n_symbols": "n_symbols",
              "n_dup_lines": "size(lines) - size(array_distinct(lines))", "n_repeat_words": repeated_words("hashes"),
              "n_lines": "size(lines)", "n_capitals": "n_capitals"}
    return counted.select("row", "lang", "source",
                          *[F.expr(f"cast({sql} as bigint)").alias(name) for name, sql in counts.items()])


def group_limits(rated: DataFrame) -> DataFrame:
    """The highest rates accepted for each language and source.

    A group's fence is its upper quartile plus ``SPREADS`` times the distance
    between its quartiles. A language's fence is that of all its documents or
    the middle one of its sources' fences, whichever is lower, so neither one
    large source of junk nor many small ones move it. A source's limit moves
    from its language's towards its own the more documents it has, but up by
    no more than the language's lies above the median.
    """
    groups = rated.where("NOT base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(rate).alias(rate) for rate in RATES])

    def quantile(sketch: str, at: float) -> Column:
        return F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(at))

    def fence(sketch: str, least: float) -> Column:
        upper = quantile(sketch, 0.75)
        return F.greatest(upper + SPREADS * (upper - quantile(sketch, 0.25)), quantile(sketch, 0.5) + least)

    groups = groups.select("*", *[fence(rate, least).alias(f"own_{rate}") for rate, (_, least) in RATES.items()])
    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(rate).alias(f"all_{rate}") for rate in RATES],
        *[F.kll_sketch_agg_double(f"own_{rate}").alias(f"fences_{rate}") for rate in RATES])

    def limit(rate: str, least: float) -> Column:
        common = F.least(fence(f"all_{rate}", least), quantile(f"fences_{rate}", 0.5))
        room = F.greatest(common - quantile(f"all_{rate}", 0.5), F.lit(0.0))
        return common + F.col("n") / (F.col("n") + HALF_OWN) * F.least(F.col(f"own_{rate}") - common, room)

    return groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *[limit(rate, least).alias(f"max_{rate}") for rate, (_, least) in RATES.items()])


def judge_documents(docs: DataFrame, carry: list[str]) -> DataFrame:
    """The columns ``carry`` of every document with its statistics and whether it is kept.

    ``docs`` has ``text``, ``lang`` and ``source``, which may all be null; a
    null text counts as empty, and null languages and sources are groups of
    their own. ``base_failed`` marks texts of fewer than 50 words and those
    in which more than half of the words are in repeated windows; they are
    never kept. Others are kept unless a rate passes its group's limit.
    Repeated rows are judged one by one. Where a carried column has the name
    of a statistic, the statistic is left out.
    """
    rated = text_statistics(docs, carry).withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    rated = stored(rated.withColumns({rate: F.expr(sql.replace("/ ", "/ greatest(1, ") + ")")
                                      for rate, (sql, _) in RATES.items()}), "text_statistics")
    fine = " AND ".join(f"{rate} <= max_{rate}" for rate in RATES)
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *RATES]
    limits = stored(group_limits(rated), "quality_limits")
    limits = F.broadcast(limits) if limits.count() <= SENT_GROUPS else limits
    return rated.join(limits, same, "left").withColumn(
        "kept", F.expr(f"NOT base_failed AND coalesce({fine}, true)")).select(
        "row.*", *[name for name in names if name not in carry])


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    fields = [f"c{i}" for i in range(len(docs.columns))]
    named = docs.select("text", "lang", "source", F.struct(*[F.col(c).alias(f) for c, f in zip(docs.columns, fields)])
                        .alias("document"))
    return judge_documents(named, ["document"]).where("kept").select(
        *[F.col("document")[f].alias(c) for c, f in zip(docs.columns, fields)])
