"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts up to three bytes long with the
counts of what followed them. A byte's code length comes from the longest
context that was seen with it; each shorter context that has to be used
instead adds the code length of an escape. The language whose frozen counts
encode a text in the fewest bits is its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
PAD = b"\n\n\n"
BLOCK = 1 << 20
LETTER = regex.compile(r"\p{L}")


@dataclass
class ContextTrees:
    """Code lengths of all languages, laid out for table look-ups.

    ``symbol`` maps a byte to its column; ``pairs[a, b]`` is the context node
    of byte ``a`` after ``b``, ``triples[node, c]`` the one with ``c`` before
    them, and ``bits[node, symbol]`` the code lengths, one for each language.
    """

    languages: list[str]
    symbol: np.ndarray
    pairs: np.ndarray
    triples: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits for each text and language; a text starts behind three line breaks."""
        data = np.frombuffer(PAD + PAD.join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        starts = np.cumsum(sizes + len(PAD)) - sizes
        edges = np.stack([starts, starts + sizes], axis=1).ravel()
        total = np.zeros((len(edges) + 1, len(self.languages)))
        symbols, count = self.symbol[data], self.bits.shape[1]
        flat = self.bits.reshape(-1, len(self.languages))
        for low in range(len(PAD), len(data), BLOCK):
            high = min(low + BLOCK, len(data))
            one, two, three = (symbols[low - k:high - k] for k in (1, 2, 3))
            node = self.triples[self.pairs[one, two], three]
            bits = flat[node * count + symbols[low:high]]
            first = np.searchsorted(edges, low, side="right")
            inner = edges[first:np.searchsorted(edges, high, side="left")]
            cuts, owner = np.unique(np.concatenate([[low], inner])[::-1], return_index=True)
            owner = first + len(inner) - owner
            total[owner] += np.add.reduceat(bits, cuts - low, axis=0, dtype=np.float64)
        return total[1::2]


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each run of four bytes occurs in the texts of each language, in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[bytes]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, []).append(text.lower().encode("utf-8"))
            for lang, texts in by_language.items():
                b = np.frombuffer(PAD + PAD.join(texts), np.uint8).astype(np.uint32)
                grams, counts = np.unique(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams.astype(np.int64),
                                                  "n": counts.astype(np.int64)})

    counts = docs.select("text", "lang").mapInArrow(run, "lang string, gram bigint, n bigint")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_trees(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray,
                least: int = 8) -> ContextTrees:
    """Context trees from four-byte counts; contexts seen fewer than ``least`` times are cut off."""
    parts = [(gram >> shift & 255).astype(np.int64) for shift in (24, 16, 8, 0)]
    used = np.unique(parts[3])
    symbol = np.zeros(256, np.int32)
    symbol[used] = np.arange(1, len(used) + 1)
    c, b, a, s = (symbol[p].astype(np.int64) for p in parts)
    count, k = len(used) + 1, len(languages)

    def level(parent_rows: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
        """The rows of longer contexts: an escape to the parent's row unless the symbol was seen."""
        seen = np.bincount((node * count + s) * k + lang, n, nodes * count * k).reshape(nodes, count, k)
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            return np.where(seen > 0, -np.log2(seen / (total + kinds)), escape + parent_rows).astype(np.float32)

    def kept(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of contexts seen often enough, and for each count its context's place among them."""
        keys, place = np.unique(key, return_inverse=True)
        often = np.bincount(place, n) >= least
        return keys[often], (np.cumsum(often) - 1)[place], often[place]

    def grow(parent_rows: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nonlocal c, b, a, s, lang, n
        keys, place, often = kept(key)
        whole = (c, b, a, s, lang, n)
        c, b, a, s, lang, n, place = (x[often] for x in (*whole, place))
        rows = level(parent_rows(keys), place, len(keys)) if len(keys) else np.zeros((0, count, k), np.float32)
        c, b, a, s, lang, n = whole
        return keys, rows

    root = level(np.full((1, count, k), 8.0), np.zeros(len(s), np.int64), 1)
    ones, one_rows = grow(lambda keys: np.repeat(root, len(keys), axis=0), a)
    node_of_one = np.zeros(count, np.int64)
    node_of_one[ones] = 1 + np.arange(len(ones))
    rows = np.concatenate([root, one_rows])
    twos, two_rows = grow(lambda keys: rows[node_of_one[keys // count]], a * count + b)
    pairs = np.repeat(node_of_one[:, None], count, axis=1)
    pairs.ravel()[twos] = len(rows) + np.arange(len(twos))
    rows = np.concatenate([rows, two_rows])
    key = pairs[a, b] * count + c
    threes, three_rows = grow(lambda keys: rows[keys // count], key)
    triples = np.repeat(np.arange(len(rows))[:, None], count, axis=1)
    triples.ravel()[threes] = len(rows) + np.arange(len(threes))
    return ContextTrees(languages, symbol, pairs.astype(np.int32), triples.astype(np.int32),
                        np.concatenate([rows, three_rows]))


def fit_languages(docs: DataFrame, rows_per_language: int = 2000) -> ContextTrees | None:
    """Learn from the rows of ``docs`` that have a text and a ``lang``.

    At most about ``rows_per_language`` rows of each language are read, picked by
    a hash of the text; that bounds the counts that reach the driver. Returns None without any such row.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))])
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    table = gram_counts(picked).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    place = {lang: i for i, lang in enumerate(languages)}
    order = np.array([place[x] for x in table["lang"].to_pylist()], np.int64)
    return build_trees(languages, order, table["gram"].to_numpy(), table["n"].to_numpy())


def predict_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the winner among all languages' likelihoods.

    Only ``text`` is read. A text that is null or has no letter, or any text
    when there is nothing learned, gives ``und`` and score 0. Existing
    columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(trees) if trees else None)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = ContextTrees(**shared.value) if shared.value else None
        for column in texts:
            found = [(UNKNOWN, 0.0)] * len(column)
            lettered = [i for i, t in enumerate(column) if t and LETTER.search(t)] if model else []
            for low in range(0, len(lettered), 500):
                part = lettered[low:low + 500]
                bits = model.code_lengths([column.iloc[i].lower().encode("utf-8") for i in part])
                best = bits.argmin(axis=1)
                score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                for i, at, value in zip(part, best, score):
                    found[i] = (model.languages[at], float(value))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    predict = predict.asNondeterministic()
    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "_predicted")]
    return docs.select(*rest, predict("text").alias("_predicted")).select(*rest, "_predicted.*")
