"""A quality classifier: boosted trees over statistics of a text.

Trees are grown on histograms of binned statistics and kept as flat arrays, a
complete binary tree each, so numpy walks all rows of a batch down a tree at
once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes whose shares in a text are statistics.
CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "spaces": b" \t\r\x0b\x0c", "lines": b"\n",
    "stops": b".,;:?!'\"()-", "exclamations": b"!", "symbols": b"#*$%&|<>@^~_=+\\{}[]/", "other": bytes(range(128, 256)),
}
STATISTICS = [*CLASSES, "log_bytes", "word_length", "distinct_words", "repeated_next", "compressed"]
_MEMBER = np.array([[b in members for members in CLASSES.values()] for b in range(256)], np.float64)


def text_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; a null text counts as empty."""
    data = (text or "").encode("utf-8")
    words = data.split()
    size, n = max(1, len(data)), max(1, len(words))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _MEMBER / size
    return [*shares, np.log2(size), sum(map(len, words)) / n, len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, len(zlib.compress(data, 1)) / size]


@dataclass
class Trees:
    """Boosted trees as arrays: node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``."""

    start: float
    feature: np.ndarray
    above: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, each = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, above, value in zip(self.feature, self.above, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[each, feature[node]] > above[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, least: float = 5.0, smooth: float = 1.0) -> Trees:
    """Boosted trees for 0/1 labels, each level grown from histograms of gradients."""
    n, width = rows.shape
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    total, inner = np.full(n, np.log(share / (1 - share))), (1 << depth) - 1
    model = Trees(float(total[0]), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)))
    for tree in range(trees):
        guess = 1 / (1 + np.exp(-total))
        gradient, weight, node = labels - guess, guess * (1 - guess), np.zeros(n, np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            sums = np.stack([[np.bincount((node - first) * bins + binned[:, f], x, count * bins).reshape(count, bins)
                              for f in range(width)] for x in (gradient, weight)]).cumsum(axis=3)
            (g, h), (all_g, all_h) = sums, sums[:, :, :, -1:]
            gain = g ** 2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g ** 2 / (all_h + smooth)
            gain = np.where((h >= least) & (all_h - h >= least), gain, 0)
            for at in range(count):
                f, b = np.unravel_index(gain[:, at].argmax(), (width, bins))
                if gain[f, at, b] > 1e-9:
                    model.feature[tree, first + at], model.above[tree, first + at] = f, cuts[f][b]
            node = 2 * node + 1 + (rows[np.arange(n), model.feature[tree, node]] > model.above[tree, node])
        leaf = node - inner
        model.value[tree] = rate * np.bincount(leaf, gradient, inner + 1) / (
            np.bincount(leaf, weight, inner + 1) + smooth)
        total += model.value[tree][leaf]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Trees | None:
    """Learn ``quality`` (1 good, 0 bad) from about ``most_rows`` labelled documents, picked by a hash of their id.

    That many ids are broadcast to the documents, and only their statistics
    reach the driver. Rows without a label are ignored; returns None if there is none.
    """
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(text) for text in texts])

    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    share = min(1.0, most_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    table = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        statistics("text").alias("row"), "quality").toArrow()
    if not len(table):
        return None
    rows = table["row"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    order = np.lexsort(rows.T)
    return fit_trees(rows[order], table["quality"].to_numpy()[order].astype(np.float64))


def score_quality(docs: DataFrame, model: Trees | None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good, from its whole text alone.

    Null texts are scored as empty ones. Without a model every score is 0.5. An existing column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model) if model else None)

    @F.pandas_udf("double")
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trees = Trees(**shared.value) if shared.value else None
        for texts in columns:
            rows = np.array([text_statistics(text) for text in texts]).reshape(-1, len(STATISTICS))
            yield pd.Series(trees.score(rows) if trees else np.full(len(texts), 0.5))

    return docs.withColumn("score", score("text"))
