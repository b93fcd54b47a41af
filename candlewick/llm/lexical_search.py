"""The best documents for each of many queries, by the words they share.

Within a block of documents, those that hold the same of a query's terms have
the same presence mask. A mask's terms, each at its highest share in the block,
bound the score of every document under it, so masks are worked through from
the highest bound down until none can reach the results found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import stored

#: Bytes that belong to terms stay, A-Z as a-z; all others, ASCII signs and spaces, separate terms.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
TERMS = "doc_id bigint, n bigint, terms array<int>, counts array<int>"


def terms_of(text: str | None) -> list[bytes]:
    """Stretches of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return text.encode().translate(FOLD).split() if text else []


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and those of the vocabulary with their counts; none for documents without terms."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            ids, sizes, ends, terms, counts = [], [], [0], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = terms_of(text)
                if words:
                    found = Counter(map(number, words))
                    found.pop(None, None)
                    ids.append(doc)
                    sizes.append(len(words))
                    terms += found.keys()
                    counts += found.values()
                    ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32()))
                     for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "n", "terms", "counts"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, TERMS)


class Block:
    """Documents of one batch, with the places and counts of each term."""

    def __init__(self, batch: pa.RecordBatch, n_docs: int, n_terms: int):
        terms, counts = batch.column(2), batch.column(3)
        self.ids = batch.column(0).to_numpy()
        self.length = 50 + 50 * batch.column(1).to_numpy() * n_docs // n_terms
        held = terms.flatten().to_numpy()
        doc = np.repeat(np.arange(len(self.ids)), np.diff(terms.offsets.to_numpy()))
        order = np.argsort(held, kind="stable")
        self.terms, self.first = np.unique(held[order], return_index=True)
        self.last = np.append(self.first[1:], len(held))
        self.doc, self.count = doc[order], counts.flatten().to_numpy()[order].astype(np.int64)
        self.most = np.maximum.reduceat(self.count, self.first) if len(held) else self.first

    def best(self, query: np.ndarray, weight: np.ndarray, k: int, found: np.ndarray) -> np.ndarray:
        """``found``, the (score, document) rows of earlier blocks, best first, with this block's merged in."""
        at = np.searchsorted(self.terms, query)
        here = np.flatnonzero(at < len(self.terms))
        here = here[self.terms[at[here]] == query[here]]
        at, weight = at[here], weight[here]
        places = [self.doc[self.first[t]:self.last[t]] for t in at]
        counts = [self.count[self.first[t]:self.last[t]] for t in at]
        caps = weight * (10**9 * self.most[at] // (1000 * self.most[at] + 20 * self.length.min()))
        group = np.zeros(len(self.ids), np.int64)
        bound = np.zeros(1, np.int64)
        for low in range(0, len(at), 32):
            mask = np.zeros(len(self.ids), np.int64)
            for bit, docs in enumerate(places[low:low + 32]):
                mask[docs] |= 1 << bit
            keys, first, group = np.unique(group << 32 | mask, return_index=True, return_inverse=True)
            bound = bound[keys >> 32]
            for bit, cap in enumerate(caps[low:low + 32]):
                bound = bound + (keys >> bit & 1) * cap
        by_group = np.argsort(-bound[group], kind="stable")
        bounds = bound[group][by_group]
        done, step = 0, 4 * k
        while done < len(by_group) and bounds[done] > 0 and (len(found) < k or bounds[done] >= found[k - 1, 0]):
            # All documents of the last mask come along.
            end = int(np.searchsorted(-bounds, -bounds[min(done + step, len(bounds)) - 1], side="right"))
            docs = np.sort(by_group[done:end])
            score = np.zeros(len(docs), np.int64)
            for w, held, count in zip(weight, places, counts):
                place = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                tf = np.where(held[place] == docs, count[place], 0)
                score += w * (10**9 * tf // (1000 * tf + 20 * self.length[docs]))
            rows = np.concatenate([found, np.stack([score, self.ids[docs]], axis=1)[score > 0]])
            found = rows[np.lexsort((rows[:, 1], -rows[:, 0]))][:k]
            done, step = end, 2 * step
        return found


def _search(items: list[Row], docs: DataFrame, k: int) -> DataFrame:
    """The best ``k`` documents for each of a few items: (item_id, doc_id, score), more than once ``k`` rows an item."""
    vocabulary: dict[bytes, int] = {}
    queries = [np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(r.text)}), np.int64)
               for r in items]
    table = stored(count_terms(docs, vocabulary), "lexical_search")
    size = table.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, df in table.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * size.docs + 2) / (2 * df + 1)))
    shared = docs.sparkSession.sparkContext.broadcast(([r.item_id for r in items], queries, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, weight = shared.value
        found = [np.zeros((0, 2), np.int64)] * len(ids)
        for batch in batches:
            if batch.num_rows:
                block = Block(batch, size.docs, size.terms)
                found = [block.best(q, weight[q], k, rows) for q, rows in zip(queries, found)]
        for item, rows in zip(ids, found):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(rows), pa.int64()), pa.array(rows[:, 1]),
                                              pa.array(rows[:, 0])], ["item_id", "doc_id", "score"])

    return table.mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 50, block_chars: int = 4_000_000) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for each item (item_id, text), best first.

    A term counts by its rarity and, with falling gain, by how often a document
    of average length holds it. Equal scores rank by ``doc_id``; documents
    that share no telling term with an item are left out, as are rows without a ``doc_id``. Rows of
    one ``item_id`` are one item. Items are searched in blocks of about ``block_chars`` characters, so what
    tasks are sent stays small.
    """
    texts = items.groupBy("item_id").agg(F.concat_ws("\n", F.sort_array(F.collect_set("text"))).alias("text"))
    found, block, held = [], [], 0
    for item in texts.orderBy("item_id").toLocalIterator():
        block.append(item)
        held += len(item.text)
        if held >= block_chars:
            found.append(_search(block, docs, k))
            block, held = [], 0
    if block or not found:
        found.append(_search(block, docs, k))
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionAll(more)
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
