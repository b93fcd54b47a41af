"""Byte-level BPE by a table of last tokens, one for each prefix.

The encoding of every prefix of a byte string ends in exactly one token, and
that token follows the last token of the shorter prefix before it. So one
left-to-right pass over the prefixes finds the encoding: of the vocabulary's
tokens that end at a position, take the one that stays apart from the token
before it when both are encoded together. Appending bytes extends the table,
and after an edit only the entries near it are worked out again.
"""

from __future__ import annotations

import base64
import hashlib
import json
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from candlewick.llm.token_cache import ChunkIds, built_once, share_file

#: How a text is cut before its pieces are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 62


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token ranks from the lines ``<base64 token> <rank>`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def printable_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    return {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


def read_vocabulary(data: bytes) -> dict[bytes, int]:
    """Token ranks from a tokenizer's JSON file whose tokens spell each byte as one printable character."""
    byte_of = printable_bytes()
    parsed = json.loads(data)
    special = {t["content"] for t in parsed.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): rank for token, rank in parsed["model"]["vocab"].items()
            if token not in special}


class Memo(dict):
    """A dictionary that works out a missing value from its key and starts afresh when it holds ``most``."""

    def __init__(self, make: Callable, most: int = 2_000_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.make(key)
        return value


class PrefixEncoder:
    """Encodes byte strings by a vocabulary in which every single byte is a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.edges: dict[bytes, tuple[list, list]] = {}
        self.follow = Memo(lambda first: Memo(lambda second: self._stay_apart(first, second)))

    def _edges(self, token: bytes) -> tuple[list, list]:
        """The parts at the token's left and right end while it is merged, each with the rank that ends it."""
        if (found := self.edges.get(token)) is None:
            parts = [token[i:i + 1] for i in range(len(token))]
            left, right = [[parts[0], NEVER]], [[parts[-1], NEVER]]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
                if rank == NEVER:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                if i == 0:
                    left[-1][1] = rank
                    left.append([parts[0], NEVER])
                if i == len(parts) - 1:
                    right[-1][1] = rank
                    right.append([parts[-1], NEVER])
            if len(parts) > 1:
                left, right = [], []
            found = self.edges[token] = (left, right)
        return found

    def _stay_apart(self, first: bytes, second: bytes) -> bool:
        """Whether encoding ``first + second`` gives these two tokens; for no ``first``, whether ``second`` stays whole."""
        starts = self._edges(second)[0]
        if not first or not starts:
            return bool(starts)
        ends = self._edges(first)[1]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            across = self.ranks.get(a + b, NEVER)
            if across < a_until and across <= b_until and across != NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def extend(self, data: bytes, lasts: list[int], upto: int | None = None) -> None:
        """Append to ``lasts`` (the length of each prefix's last token, 0 first) the entries up to ``upto``."""
        ranks, longest, follow = self.ranks, self.longest, self.follow
        after = [follow[data[i - n:i]] for i, n in enumerate(lasts)]
        for end in range(len(lasts), (len(data) if upto is None else upto) + 1):
            for start in range(max(0, end - longest), end):
                token = data[start:end]
                if token in ranks and after[start][token]:
                    lasts.append(end - start)
                    after.append(follow[token])
                    break

    def replace(self, data: bytes, lasts: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Data and table after ``data[start:stop]`` became ``new``.

        Entries before the edit stay. Behind it, entries are worked out until
        as many in a row as the longest token has bytes equal the old ones;
        from there on every later entry depends on equal bytes and entries.
        """
        edited, table = data[:start] + new + data[stop:], lasts[:start + 1]
        shift, same = len(new) - (stop - start), 0
        while len(table) <= len(edited):
            self.extend(edited, table, len(table))
            old = len(table) - 1 - shift
            same = same + 1 if old > stop and lasts[old] == table[-1] else 0
            if same > self.longest and old > stop + 2 * self.longest:
                return edited, table + lasts[old + 1:]
        return edited, table

    def tokens(self, data: bytes, lasts: list[int]) -> list[int]:
        """Token ids read back from the table's last entry."""
        out, end = [], len(data)
        while end:
            out.append(self.ranks[data[end - lasts[end]:end]])
            end -= lasts[end]
        return out[::-1]

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks and self._edges(data)[0]:
            return [self.ranks[data]]
        lasts = [0]
        self.extend(data, lasts)
        return self.tokens(data, lasts)


def text_encoder(ranks: dict[bytes, int]) -> ChunkIds:
    """An encoder of whole texts: every match of the split pattern is encoded separately."""
    encoder, cut = PrefixEncoder(ranks), regex.compile(SPLIT_PATTERN)
    pieces: dict[str, bytes] = {}

    def encode(text: str) -> bytes:
        out = []
        for piece in cut.findall(text):
            if (ids := pieces.get(piece)) is None:
                if len(pieces) >= 500_000:
                    pieces.clear()
                    encoder.follow.clear()
                ids = pieces[piece] = array("I", encoder.encode(piece.encode("utf-8"))).tobytes()
            out.append(ids)
        return b"".join(out)

    return ChunkIds(encode)


def encode_texts(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Token ids of every text and the bytes that they decode to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has no tokens. Returns ``doc_id``, ``n_tokens``, ``ids`` (the
    ids as little-endian unsigned 32-bit integers) and ``decoded`` (bytes).
    """
    return _coded(docs, rank_file, "doc_id bigint, n_tokens bigint, ids binary, decoded binary", lambda x: x)


def encode_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """As ``encode_texts``, with SHA-256 digests in place of ids and bytes, which then never leave the task."""
    return _coded(docs, rank_file, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                  lambda x: hashlib.sha256(x).hexdigest())


def _coded(docs: DataFrame, rank_file: bytes, schema: str, output) -> DataFrame:
    shared = share_file(docs.sparkSession.sparkContext, rank_file)
    third, fourth = [part.split()[0] for part in schema.split(", ")[2:]]

    def tables(data: bytes) -> tuple[ChunkIds, dict[int, bytes]]:
        ranks = read_ranks(data)
        return text_encoder(ranks), {rank: token for token, rank in ranks.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, token_of = built_once(shared, tables)
        for batch in batches:
            counts, ids_out, bytes_out = [], [], []
            for text in batch.column(1):
                ids = known.of_text(text.as_py() or "")
                counts.append(len(ids) // 4)
                ids_out.append(output(ids))
                bytes_out.append(output(b"".join(map(token_of.__getitem__, array("I", ids)))))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_tokens": pa.array(counts, pa.int64()),
                                              third: ids_out, fourth: bytes_out})

    return docs.select("doc_id", "text").mapInArrow(run, schema)
