"""Near-duplicate documents: MinHash bands propose pairs, sequential Bayesian tests prune them, full sets decide.

Documents with equal shingle sets are one class from the start, so copies
never meet each other. Of the other documents that share a band, each is first
compared with the smallest id of the band. That joins most near copies into
components, and only pairs that are still in different components are compared
afterwards, block against block inside tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import components
from candlewick.llm.tables import join_facts, stored

BANDS, ROWS = 28, 5
HASHES = BANDS * ROWS
#: Signature values compared before each decision.
STEP = 20
#: Chance to prune a pair that is similar enough.
MISS = 1e-7
#: Ids of one band that are compared inside one task.
BLOCK = 400
_ODD = np.random.default_rng(7).integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; fewer words are one run, none give an empty set."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ h[i:len(h) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` % of their union."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, a row for each."""
    out = np.empty((len(sets), HASHES), np.uint32)
    low = 0
    while low < len(sets):
        high, total = low + 1, len(sets[low])
        while high < len(sets) and total + len(sets[high]) <= 65_536:
            total += len(sets[high])
            high += 1
        values = np.concatenate(sets[low:high])
        starts = np.cumsum([0, *map(len, sets[low:high - 1])])
        for k in range(HASHES):
            out[low:high, k] = np.minimum.reduceat(values * _ODD[k] >> np.uint64(32), starts)
        low = high
    return out


def fewest_matches(similarity: float, miss: float = MISS) -> list[tuple[int, int]]:
    """(values compared, matches needed to go on) for each step of the test.

    With every similarity equally likely beforehand, ``m`` matches among ``n``
    values leave the chance P(Binomial(n + 1, similarity) <= m) that a pair
    is similar enough. A pair is pruned where that falls below ``miss``.
    """
    limits = []
    for n in range(STEP, HASHES + 1, STEP):
        below, m = 0.0, 0
        while (below := below + math.comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)) < miss:
            m += 1
        limits.append((n, m))
    return limits


def unpruned(left: np.ndarray, right: np.ndarray, limits: list[tuple[int, int]]) -> np.ndarray:
    """Which pairs of signature rows pass every step; each step looks only at the pairs left."""
    alive, matches, low = np.arange(len(left)), np.zeros(len(left), np.int64), 0
    for n, least in limits:
        matches = matches + (left[alive, low:n] == right[alive, low:n]).sum(axis=1)
        alive, matches, low = alive[matches >= least], matches[matches >= least], n
    return alive


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """Set size, set digest, one byte of each MinHash value and the band keys of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                sets = [shingles(text.as_py(), size) for text in part.column(1)]
                filled = [i for i, s in enumerate(sets) if len(s)]
                sketch, bands = [None] * len(sets), [None] * len(sets)
                if filled:
                    values = signatures([sets[i] for i in filled])
                    for i, row in zip(filled, values):
                        sketch[i] = (row & 255).astype(np.uint8).tobytes()
                        bands[i] = [xxhash.xxh3_64_intdigest(row[k * ROWS:(k + 1) * ROWS].tobytes(), seed=k) - (1 << 63)
                                    for k in range(BANDS)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0), "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                                       pa.binary()),
                    "sketch": pa.array(sketch, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, digest binary, sketch binary, bands array<bigint>")


def _rows(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, HASHES)


def _prune(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) that their signatures do not rule out."""
    limits = fewest_matches(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                left, right = _rows(batch.column(2).to_pylist()), _rows(batch.column(3).to_pylist())
                yield batch.select([0, 1]).take(pa.array(unpruned(left, right, limits)))

    both = pairs.join(sketches.selectExpr("doc_id as a", "sketch as sketch_a"), "a").join(
        sketches.selectExpr("doc_id as b", "sketch as sketch_b"), "b")
    return both.select("a", "b", "sketch_a", "sketch_b").mapInArrow(run, "a bigint, b bigint")


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple = (None, None)
        for batch in batches:
            linked = []
            for i, (a, text_a, text_b) in enumerate(zip(batch.column(0), batch.column(2), batch.column(3))):
                if last[0] != (a := a.as_py()):
                    last = (a, shingles(text_a.as_py(), size))
                if similar(last[1], shingles(text_b.as_py(), size), percent):
                    linked.append(i)
            yield batch.select([0, 1]).take(pa.array(linked, pa.int64()))

    both = pairs.join(texts.selectExpr("doc_id as b", "text as text_b"), "b").join(
        texts.selectExpr("doc_id as a", "text as text_a"), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def _across_components(shared: DataFrame, known: DataFrame, mates: DataFrame, size: int, percent: int) -> DataFrame:
    """Links of a band's ids that are in different components so far.

    A band's ids are dealt to blocks of about ``BLOCK``, and each two blocks
    meet in one task. A pair is looked at in the first band that it shares.
    Pairs that the links found in the task connect already are skipped, so no more
    links than ids leave it.
    """
    limits = fewest_matches(percent / 100)
    placed = shared.join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))
    mixed = placed.groupBy("band").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"),
                                       F.count("*").alias("n")).where("low != high AND n > 2").select("band", "n")
    dealt = placed.join(mixed, "band").withColumn("blocks", F.expr(f"cast(ceil(n / {BLOCK}) as int)")).withColumn(
        "block", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)")).withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)")))
    tiles = dealt.select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block",
                         "doc_id", "component_id").join(mates, "doc_id")

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        ids, component, rows = tile.doc_id.to_numpy(), tile.component_id.to_numpy().copy(), _rows(tile.sketch)
        bands, here = np.stack(tile.bands.to_numpy()), tile.band.iloc[0]
        same_block = tile.i.iloc[0] == tile.j.iloc[0]
        first = np.arange(len(tile)) if same_block else np.flatnonzero(tile.block == tile.i)
        second = first if same_block else np.flatnonzero(tile.block == tile.j)
        sets: dict[int, np.ndarray] = {}
        found = []
        for x in first:
            others = second[(component[second] != component[x]) & ((ids[second] > ids[x]) | (not same_block))]
            equal = bands[others] == bands[x]
            others = others[bands[x][equal.argmax(axis=1)] == here]
            for y in others[unpruned(np.broadcast_to(rows[x], (len(others), HASHES)), rows[others], limits)]:
                if component[x] != component[y]:
                    for z in (x, y):
                        if z not in sets:
                            sets[z] = shingles(tile.text.iloc[z], size)
                    if similar(sets[x], sets[y], percent):
                        found.append((ids[x], ids[y]))
                        component[component == component[y]] = component[x]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return tiles.groupBy("band", "i", "j").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that links of at least ``percent`` % shared shingles hold together.

    ``docs`` has unique ``doc_id`` and ``text``; other columns are ignored.
    Words are split at ASCII white space and compared with A-Z in lower
    case; a text of fewer than ``size`` words is one shingle, and one without
    words links with nothing. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept``, which is true for that id.
    """
    all_docs = stored(sketch_documents(docs, size), "sketches")
    classes = stored(all_docs.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("n")), "classes")
    firsts = all_docs.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    shared = stored(banded.join(pivots.select("band", "pivot"), "band"), "bands")
    ids = shared.select("doc_id").distinct()
    mates = stored(all_docs.select("doc_id", "sketch", "bands").join(ids, "doc_id").join(
        docs.select("doc_id", "text"), "doc_id"), "band_mates")

    to_pivot = shared.where("pivot != doc_id").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(_confirm(_prune(to_pivot, mates, percent / 100), mates, size, percent), "links")
    links = links.unionByName(stored(_across_components(shared, components(links), mates, size, percent), "links"))

    groups = components(links).withColumnRenamed("id", "class_id")
    known = stored(classes.join(groups, "class_id", "left"), "classes")
    found = join_facts(all_docs.select("doc_id", "n_shingles", "digest"), known, ["digest"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "class_id", "doc_id").alias("component_id")
                        ).withColumn("kept", F.expr("doc_id = component_id"))
