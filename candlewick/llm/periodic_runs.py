"""Stretches of a text that repeat with a period, such as a phrase written again and again.

Two suffix trees, of the words and of their reversal, tell in constant time how
far two places agree forwards and backwards. The shortest period of a run is
the length of a Lyndon word in it, so every word position offers two
candidates, one for each order of the alphabet, which are extended both ways.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_GAPS = "\t\n\v\f\r"
GRAM = 9
REPORT = ("n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, runs_sha256 string, "
          "collapsed_sha256 string")


def words_of(text: str | None) -> list[str]:
    """What stands between spaces, tabs and line breaks; other white space is part of a word."""
    for gap in WORD_GAPS:
        text = text.replace(gap, " ") if text else ""
    return [w for w in text.split(" ") if w]


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of symbols from 1 up, which symbol 0 closes.

    ``rank`` orders the suffixes, and ``back_rank`` orders them by the reversed
    alphabet; in both, a suffix comes after those that start it.
    """

    def __init__(self, symbols: list[int]):
        s, base = [*symbols, 0], max(symbols, default=0) + 1
        n = len(s)
        start, stop, link, depth, edges, leaves = [0], [0], [0], [0], {}, []
        node = edge = length = waiting = 0
        for i, symbol in enumerate(s):
            last = 0
            waiting += 1
            while waiting:
                if not length:
                    edge = i
                key = node * base + s[edge]
                child = edges.get(key)
                if child is None:
                    parent = node
                else:
                    first = start[child]
                    span = min(stop[child], i + 1) - first
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if s[first + length] == symbol:
                        length += 1
                        if last:
                            link[last] = node
                        break
                    parent = len(start)
                    start.append(first)
                    stop.append(first + length)
                    link.append(0)
                    depth.append(depth[node] + length)
                    edges[key] = parent
                    start[child] = first + length
                    edges[parent * base + s[first + length]] = child
                    key = parent * base + symbol
                if last:
                    link[last] = parent
                last = parent if child is not None else 0
                edges[key] = len(start)
                depth.append(n - len(leaves))
                leaves.append(len(start))
                start.append(i)
                stop.append(n)
                link.append(0)
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        child = np.fromiter(edges.values(), np.int64, len(edges))
        parent, first = np.divmod(keys, base)
        self.leaves, count = np.array(leaves[:-1], np.int64), len(start)
        tour = self._tour(parent, first, child, count)
        above = np.zeros(count, np.int64)
        above[child] = np.array(depth, np.int64)[parent]
        self.place = np.empty(count, np.int64)
        self.place[tour] = np.arange(count)
        self.rank = self.place[self.leaves]
        back = np.empty(count, np.int64)
        back[self._tour(parent, np.where(first > 0, base - first, 0), child, count)] = np.arange(count)
        self.back_rank = back[self.leaves]
        self.least = [above[tour].astype(np.int32)]
        while 2 << (len(self.least) - 1) <= count:
            half, row = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(row[:-half], row[half:]))

    @staticmethod
    def _tour(parent: np.ndarray, first: np.ndarray, child: np.ndarray, count: int) -> np.ndarray:
        """All nodes in the order of a walk that enters the children of a node by ``first``."""
        order = np.lexsort((-first, parent))
        ends = np.searchsorted(parent[order], np.arange(count + 1)).tolist()
        below, stack, tour = child[order].tolist(), [0], []
        while stack:
            node = stack.pop()
            tour.append(node)
            low, high = ends[node], ends[node + 1]
            if low < high:
                stack += below[low:high]
        return np.array(tour, np.int64)

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` (never the same) start with in common.

        That is the depth of their lowest common ancestor: the least depth
        from which the walk enters a node on its way from one leaf to the other.
        """
        one, two = self.rank[a], self.rank[b]
        low, high = np.minimum(one, two) + 1, np.maximum(one, two) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            row = self.least[k]
            found[at] = np.minimum(row[low[at]], row[high[at] - (1 << int(k))])
        return found


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix, the next one that is smaller: its longest Lyndon word ends there."""
    ranks, found, open_ = rank.tolist(), [len(rank)] * len(rank), []
    for i, r in enumerate(ranks):
        while open_ and ranks[open_[-1]] > r:
            found[open_.pop()] = i
        open_.append(i)
    return np.array(found, np.int64)


def find_runs(symbols: list[int], least: int = 24, times: int = 3) -> np.ndarray:
    """All runs as rows (start, length, period), by start and period.

    A run has a smallest period, is at least ``least`` long and ``times``
    periods, and cannot be extended on either side.
    """
    n = len(symbols)
    if n < least:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(symbols)
    at = np.tile(np.arange(n), 2)
    root = np.concatenate([_next_smaller(tree.rank), _next_smaller(tree.back_rank)])
    fits = (root < n) & (times * (root - at) <= n)
    at, root = at[fits], root[fits]
    after = tree.agree(at, root)
    del tree
    before, inner = np.zeros(len(at), np.int64), np.flatnonzero(at > 0)
    if len(inner):
        before[inner] = SuffixTree(symbols[::-1]).agree(n - at[inner], n - root[inner])
    period = root - at
    length = before + period + after
    long = length >= np.maximum(least, times * period)
    found = np.unique(np.stack([at - before, period, length], axis=1)[long], axis=0)
    return found.reshape(-1, 3)[:, [0, 2, 1]]


def repeated_stretches(words: list[str], least: int = 24) -> list[tuple[int, int]]:
    """Stretches whose words all lie in a run of nine words that the text holds twice.

    With ``least`` of 24 and three periods, each run lies within one of them:
    each of its words is in nine words that recur a period later or earlier within the run.
    """
    n = len(words) - GRAM + 1
    if len(words) < least:
        return []
    codes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    grams = codes[:n].copy()
    for k in range(1, GRAM):
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams += codes[k:n + k]
    order = np.argsort(grams)
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(same):
        return []
    steps = np.zeros(len(words) + 1, np.int64)
    twice = np.unique(np.concatenate([order[same], order[same + 1]]))
    steps[twice] += 1
    steps[twice + GRAM] -= 1
    covered = np.concatenate([[0], np.cumsum(steps[:-1]) > 0, [0]])
    edges = np.flatnonzero(np.diff(covered))
    return [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= least]


def text_runs(words: list[str]) -> np.ndarray:
    """The runs of a text, as ``find_runs`` gives them for its words."""
    found = []
    for low, high in repeated_stretches(words):
        numbers: dict[str, int] = {}
        runs = find_runs([numbers.setdefault(w, len(numbers) + 1) for w in words[low:high]])
        found.append(runs + [low, 0, 0])
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def collapse(words: list[str], runs: np.ndarray) -> list[str]:
    """``words`` with only the first period of each run."""
    if not len(runs):
        return words
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]


def _collapsed(text: str | None) -> tuple:
    words = words_of(text)
    runs = text_runs(words)
    return (" ".join(collapse(words, runs)) if len(runs) else text,
            [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()])


def _report(text: str | None) -> tuple:
    words = words_of(text)
    runs = text_runs(words)
    best = (None,) * 4
    for start, length, period in runs.tolist():
        if best[0] is None or length * best[2] > best[1] * period:
            best = start, length, period, 1000 * length // period
    listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs.tolist())
    return (len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(),
            hashlib.sha256(" ".join(collapse(words, runs)).encode()).hexdigest())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with every run in ``text`` cut to its first period, and ``runs`` as (start, length, period).

    Texts with a run come back as words with single spaces between them, all
    others unchanged, null included. A column named ``runs`` is replaced.
    """
    @F.pandas_udf("text string, runs array<struct<start: bigint, length: bigint, period: bigint>>")
    def collapsed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_collapsed(t) for t in texts], columns=["text", "runs"])

    rest = F.struct(*[c for c in docs.columns if c not in ("text", "runs")])
    return docs.select(rest.alias("row"), collapsed("text").alias("found")).select("row.*", "found.*")


def report_runs(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text): how many runs it has, the one with most periods, and digests.

    Of equally many periods the earliest run counts, then the one with the
    shorter period. ``runs_sha256`` covers all runs and ``collapsed_sha256``
    the text that ``collapse_runs`` leaves, with single spaces. A null text has no words.
    """
    @F.pandas_udf(REPORT)
    def report(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_report(t) for t in texts], columns=names)

    names = [field.split()[0] for field in REPORT.split(", ")]
    return docs.select("doc_id", report("text").alias("found")).select("doc_id", "found.*")
