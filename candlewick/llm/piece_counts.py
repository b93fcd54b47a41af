"""Word-piece counts by a longest-match automaton that never builds a piece.

The vocabulary is a trie. When a word cannot go on at a node, the longest
piece found so far and any that must follow are given off, and matching goes
on at the node of what is left over. Both this failure link and the number of
pieces given off are worked out once for each node, so every byte of a word is
read once.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm.byte_pairs import Memo, printable_bytes
from candlewick.llm.token_cache import built_once, share_file

#: Follows the last byte of a word, so pieces can be tied to a word's end.
END = b" "
WORD_END = "</w>"


class PieceCounter:
    """Counts the pieces of words when the longest piece is taken each time."""

    def __init__(self, pieces: Iterable[bytes]):
        self.child: dict[int, int] = {}
        whole, parents = [False], [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                edge = node << 8 | byte
                if edge not in self.child:
                    self.child[edge] = len(whole)
                    whole.append(False)
                    parents.append((node, byte))
                node = self.child[edge]
            whole[node] = bool(piece)
        below: dict[int, list[int]] = {}
        for node in range(1, len(parents)):
            below.setdefault(parents[node][0], []).append(node)
        self.fail, self.given_off = [-1] * len(whole), [0] * len(whole)
        queue = deque(below.get(0, []))
        while queue:
            node = queue.popleft()
            queue.extend(below.get(node, []))
            if whole[node]:
                self.fail[node], self.given_off[node] = 0, 1
                continue
            parent, byte = parents[node]
            at, count = self.fail[parent], self.given_off[parent]
            while at >= 0 and (at << 8 | byte) not in self.child:
                count += self.given_off[at]
                at = self.fail[at]
            if at >= 0:
                self.fail[node], self.given_off[node] = self.child[at << 8 | byte], count

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; 0 if they cannot cover it."""
        node = total = 0
        for byte in word:
            while (after := self.child.get(node << 8 | byte)) is None:
                total += self.given_off[node]
                node = self.fail[node]
                if node < 0:
                    return 0
            node = after
        while node > 0:
            total += self.given_off[node]
            node = self.fail[node]
        return total if node == 0 else 0


def read_pieces(data: bytes) -> list[bytes]:
    """Pieces of a tokenizer's JSON file in which ``</w>`` marks the end of a word."""
    byte_of = printable_bytes()
    parsed = json.loads(data)
    special = {t["content"] for t in parsed.get("added_tokens", [])}
    return [bytes(byte_of[c] for c in piece.removesuffix(WORD_END)) + END * piece.endswith(WORD_END)
            for piece in parsed["model"]["vocab"] if piece not in special]


def count_pieces(docs: DataFrame, tokenizer_file: bytes) -> DataFrame:
    """Words and word pieces of every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    what white space separates, in lower case. A word that pieces cannot
    cover counts as one piece and in ``n_unknown``. A null or empty text has no words.
    Returns ``doc_id``, ``n_words``, ``n_pieces`` and ``n_unknown``.
    """
    shared = share_file(docs.sparkSession.sparkContext, tokenizer_file)

    def counts(data: bytes) -> Memo:
        counter = PieceCounter(read_pieces(data))
        return Memo(lambda word: counter.count(word.encode("utf-8") + END), most=1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = built_once(shared, counts)
        for batch in batches:
            words, pieces, unknown = [], [], []
            for text in batch.column(1):
                found = [known[word] for word in (text.as_py() or "").lower().split()]
                words.append(len(found))
                unknown.append(found.count(0))
                pieces.append(sum(found) + unknown[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (words, pieces, unknown))],
                ["doc_id", "n_words", "n_pieces", "n_unknown"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_pieces bigint, n_unknown bigint")
