"""Removal of long passages that occur more than once in a corpus.

Every stretch of ``length`` bytes is filed under its anchor, the short gram in
it with the smallest hash, so equal stretches meet under one key wherever they
are. Neighbouring stretches with the same anchor form a region. A region that
occurs twice as a whole is repeated throughout. Regions that share an anchor but differ are put into a
run-length index, which gives each position's longest match elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import join_facts, stored

GRAM = 32
#: Windows looked at in one go; longer texts take several turns.
TURN = 1 << 20
#: Bytes of regions that are indexed together; the regions of one key always are.
INDEXED = 128 << 10
#: Differing regions of one key above which single windows are counted instead of indexed.
MANY = 20_000
#: The two halves of a region's digest; as numbers they can be aggregated by hash.
DIGEST = ["digest_high", "digest_low"]
_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_BASE = int(_RANDOM.integers(1, 1 << 62)) * 2 + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


def powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class RollingHash:
    """Hashes of any stretch of a byte string from running sums, modulo 2**64."""

    def __init__(self):
        self.up, self.down = powers(_BASE, 1 << 16), powers(pow(_BASE, -1, 1 << 64), 1 << 16)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            self.up, self.down = powers(_BASE, 2 * len(data)), powers(pow(_BASE, -1, 1 << 64), 2 * len(data))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * self.up[:len(data)])])

    def of(self, sums: np.ndarray, start, stop) -> np.ndarray:
        x = (sums[stop] - sums[start]) * self.down[start]
        x = (x ^ x >> np.uint64(32)) * _MIX
        return x ^ x >> np.uint64(29)


def anchors(data: np.ndarray, length: int, rolling: RollingHash) -> tuple[np.ndarray, ...]:
    """Key, both halves of the bytes' 128-bit digest, first and last window start of each region of ``data``."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 5
    sums, width, found, view = rolling.sums(data), length - GRAM + 1, [], memoryview(data)
    for low in range(0, len(data) - length + 1, TURN):
        high = min(low + TURN, len(data) - length + 1)
        at = np.arange(low, high + width - 1)
        grams = rolling.of(sums, at, at + GRAM)
        least = grams & ~np.uint64((1 << 24) - 1) | np.arange(len(at), dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        least = np.minimum(least[:high - low], least[width - span:width - span + high - low])
        place = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        last = np.concatenate([first[1:], [high - low]]) - 1
        place = place[first]
        digests = b"".join([xxhash.xxh3_128_digest(view[a:b]) for a, b in zip(
            (low + first).tolist(), (low + last + length).tolist())])
        high_half, low_half = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        found.append((grams[place].view(np.int64), high_half, low_half, low + first, low + last))
    return tuple(np.concatenate(x) for x in zip(*found))


def longest_elsewhere(regions: list[bytes], rolling: RollingHash) -> list[np.ndarray]:
    """For each position of each region, the length of its longest match at any other position.

    The suffixes of all regions are sorted, by ranks of stretches that double
    in length. Where the sorted suffixes' preceding bytes (the Burrows-Wheeler
    transform) change, a run ends, and only there matches with the neighbour
    are measured. Inside a run a match is one shorter than that of the position
    before it, so the sampled lengths are streamed along the text.
    """
    sizes = np.array([len(r) for r in regions])
    data = np.frombuffer(b"\0".join(regions) + b"\0", np.uint8)
    starts, n = np.cumsum(sizes + 1) - sizes - 1, len(data)
    owner = np.repeat(np.arange(len(regions)), sizes + 1)
    left = (starts + sizes)[owner] - np.arange(n)
    used, code = np.unique(data, return_inverse=True)
    bits, room = int(len(used)).bit_length(), int(len(regions)).bit_length()
    span = (63 - room) // bits
    padded, key = np.concatenate([code + 1, np.zeros(span, np.int64)]), np.zeros(n, np.int64)
    for i in range(span):
        key = key << bits | np.where(left > i, padded[i:i + n], 0)
    key = key << room | np.where(left < span, owner + 1, 0)
    rank, tied = np.zeros(n, np.int64), np.arange(n)
    while len(tied):
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        group, place = rank[tied], np.arange(len(tied))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        in_group = place - np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, place, 0))
        rank[tied] = group + in_group[np.maximum.accumulate(np.where(new, place, 0))]
        tied = tied[~(new & np.append(new[1:], True))]
        key = rank[tied] * n + rank[np.minimum(tied + span, n - 1)]
        span *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)

    before = np.where(np.isin(order, starts), -1 - order, data[order - 1].astype(np.int64))
    run = np.flatnonzero(before[1:] != before[:-1])
    one, two = order[run], order[run + 1]
    sums = rolling.sums(data)
    low, high = np.zeros(len(run), np.int64), np.minimum(left[one], left[two])
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = rolling.of(sums, one, one + middle) == rolling.of(sums, two, two + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)

    longest = np.zeros(n, np.int64)
    for sampled, ends in ((two, order[0]), (one, order[-1])):
        length = np.full(n, -1)
        length[sampled], length[ends] = low, 0
        last = np.maximum.accumulate(np.where(length >= 0, np.arange(n), 0))
        longest = np.maximum(longest, length[last] - (np.arange(n) - last))
    return [longest[a:a + size] for a, size in zip(starts, sizes)]


def _anchor_table(docs: DataFrame, length: int) -> DataFrame:
    names = ["key", *DIGEST, "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [anchors(np.frombuffer((text.as_py() or "").encode("utf-8"), np.uint8), length, rolling)
                         for text in part.column(1)]
                ids = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": ids} | {name: np.concatenate(x) for name, x in zip(names, zip(*found))})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, key bigint, digest_high bigint, digest_low bigint, low bigint, high bigint")


def _region_bytes(docs: DataFrame, regions: DataFrame, length: int) -> DataFrame:
    """The bytes of each region; for the keys of very many regions, a digest of each window instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, wanted in zip(*(batch.column(i) for i in range(3))):
                data, rows = text.as_py().encode("utf-8"), []
                for r in wanted.as_py():
                    if r["many"]:
                        rows += [(None, p, xxhash.xxh3_128_digest(data[p:p + length]))
                                 for p in range(r["low"], r["high"] + 1)]
                    else:
                        rows.append((r["key"], r["low"], data[r["low"]:r["high"] + length]))
                key, low, part = zip(*rows)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([doc_id.as_py()] * len(rows), pa.int64()), "key": pa.array(key, pa.int64()),
                    "low": pa.array(low, pa.int64()), "part": pa.array(part, pa.binary())})

    wanted = regions.groupBy("doc_id").agg(F.collect_list(F.struct("key", "low", "high", "many")).alias("wanted"))
    return docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        run, "doc_id bigint, key bigint, low bigint, part binary")


def _indexed_repeats(regions: DataFrame, length: int) -> DataFrame:
    """Stretches (``doc_id``, ``start``, ``stop``) of regions that an index of the regions of their keys repeats."""

    def marks(rows: list[tuple], rolling: RollingHash) -> pa.RecordBatch:
        found = []
        for (doc_id, _, low, _), longest in zip(rows, longest_elsewhere([r[3] for r in rows], rolling)):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], longest >= length, [0]])))
            found += [(doc_id, low + a, low + b - 1 + length) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else
                                          [pa.array([], pa.int64())] * 3, ["doc_id", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, rows, size = RollingHash(), [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= INDEXED and row[1] != rows[-1][1]:
                    yield marks(rows, rolling)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield marks(rows, rolling)

    return regions.repartition("key").sortWithinPartitions("key").mapInArrow(
        run, "doc_id bigint, start bigint, stop bigint")


def repeated_stretches(docs: DataFrame, length: int = 200) -> DataFrame:
    """All stretches of texts that consist of ``length``-byte strings occurring elsewhere; they may overlap."""
    found = stored(_anchor_table(docs, length), "anchors")
    differ = " OR ".join(f"min({half}) != max({half})" for half in DIGEST)
    keys = stored(found.groupBy("key").agg(F.count("*").alias("n"), F.expr(differ).alias("mixed")).where("n > 1"), "keys")
    shared = stored(join_facts(found, keys, ["key"]).drop("n"), "shared_anchors")
    kinds = stored(shared.where("mixed").groupBy("key", *DIGEST).agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first")), "regions_of_keys")
    many = kinds.groupBy("key").agg(F.count("*").alias("n")).withColumn("many", F.col("n") > MANY)
    facts = stored(join_facts(kinds.withColumnRenamed("n", "copies"), many, ["key"]).drop("n").withColumnRenamed(
        "copies", "n"), "regions_of_keys")
    mixed = stored(join_facts(shared.where("mixed"), facts, ["key", *DIGEST]), "mixed_anchors")
    whole = shared.where("NOT mixed").select("doc_id", "low", "high").unionByName(
        mixed.where("n > 1").select("doc_id", "low", "high"))
    single = mixed.where("n = 1").unionByName(
        mixed.where("n > 1 AND doc_id = first").dropDuplicates(["key", *DIGEST]))
    parts = stored(_region_bytes(docs, single, length), "regions")
    windows = parts.where("key IS NULL")
    twice = windows.groupBy("part").agg(F.count("*").alias("n")).where("n > 1").select("part")
    return whole.selectExpr("doc_id", "low AS start", f"high + {length} AS stop").unionByName(
        _indexed_repeats(parts.where("key IS NOT NULL"), length)).unionByName(
        windows.join(twice, "part").selectExpr("doc_id", "low AS start", f"low + {length} AS stop"))


def remaining(data: bytes, stretches: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of ``data`` without the stretches, and the maximal runs removed."""
    spans: list[list[int]] = []
    for start, stop in sorted(stretches):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    edges = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), [tuple(s) for s in spans]


def _with_stretches(docs: DataFrame, length: int) -> DataFrame:
    found = repeated_stretches(docs, length).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("_stretches"))
    return docs.join(found, "doc_id", "left")


def removal_report(docs: DataFrame, length: int = 200) -> DataFrame:
    """How much of each text repeats elsewhere, with a digest of what remains.

    ``docs`` has unique ``doc_id`` and ``text``; other columns are ignored. Texts are taken as UTF-8
    bytes, a null text as empty. Every byte that a ``length``-byte string
    covers which also starts anywhere else is removed. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_sha256``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch.column(i) for i in range(3))):
                data = (text.as_py() or "").encode("utf-8")
                kept, spans = remaining(data, [(f["start"], f["stop"]) for f in found.as_py() or []])
                rows.append((doc_id.as_py(), len(data), len(data) - len(kept), len(spans),
                             hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))),
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_stretches(docs.select("doc_id", "text"), length).select("doc_id", "text", "_stretches").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated stretches cut out of ``text``; all rows and other columns stay as they are.

    Bytes of a character that was cut in two are dropped. A text without repeats, null included, stays unchanged.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, stretches: pd.Series) -> pd.Series:
        return pd.Series([t if found is None else remaining(
            t.encode("utf-8"), [(f["start"], f["stop"]) for f in found])[0].decode("utf-8", "ignore")
            for t, found in zip(texts, stretches)], dtype=object)

    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = _with_stretches(docs.select("doc_id", "text", F.struct(*rest).alias("rest") if rest else F.lit(0).alias("rest")),
                            length)
    return found.select(*[cut("text", "_stretches").alias(c) if c == "text" else F.col("rest")[c].alias(c) if c in rest
                          else F.col(c) for c in docs.columns])
