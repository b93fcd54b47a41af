"""Packing documents into training sequences of balanced attention cost.

A piece of ``n`` tokens costs ``n + quadratic * n**2``: a part for each token
and a part for attention inside the piece. Documents are taken by falling
length and each goes to the cheapest sequence that still has room for it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from candlewick.llm.byte_pairs import SPLIT_PATTERN, read_vocabulary
from candlewick.llm.token_cache import ChunkIds, built_once, share_file

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, " \
         "offset bigint"


def balance(lengths: np.ndarray, size: int, quadratic: float, last: bool = True) -> list[tuple[int, int, int, int]]:
    """Pieces (document, start, length, sequence) that fill every sequence.

    Whole stretches of ``size`` tokens are sequences of their own. The
    remainders share sequences of ``size`` tokens and, for what is left at
    the end, sequences whose lengths are powers of two, so nothing is padded.
    A document that fits nowhere is cut over the sequences with most room.
    Unless these are the ``last`` documents, the pieces left at the end get
    the sequence -1 instead; they are fewer than ``size`` tokens.
    """
    pieces, sequence = [], 0
    for doc in np.flatnonzero(lengths >= size):
        for start in range(0, int(lengths[doc]) // size * size, size):
            pieces.append((int(doc), start, size, sequence))
            sequence += 1
    rest = lengths % size
    total = int(rest.sum())
    full, over = divmod(total, size)
    short = [1 << b for b in range(over.bit_length()) if over >> b & 1] if last else [over] * (over > 0)
    room = np.array([size] * full + short, np.int64)
    cost, late = np.zeros(len(room)), []

    def put(doc: int, start: int, length: int, at: int) -> None:
        pieces.append((doc, start, length, sequence + at if last or at < full else -1))
        room[at] -= length
        cost[at] += length + quadratic * length * length

    for doc in np.argsort(-rest, kind="stable"):
        length = int(rest[doc])
        if not length:
            break
        at = int(np.where(room >= length, cost, np.inf).argmin())
        if room[at] >= length:
            put(int(doc), int(lengths[doc]) - length, length, at)
        else:
            late.append(int(doc))
    for doc in late:
        start, end = int(lengths[doc] - rest[doc]), int(lengths[doc])
        while start < end:
            at = int(room.argmax())
            length = min(end - start, int(room[at]))
            put(doc, start, length, at)
            start += length
    return pieces


def pack(docs: DataFrame, tokenizer_file: bytes, size: int = 1024, end_id: int = 0,
         quadratic: float = 1 / 4096) -> DataFrame:
    """Cut every document's tokens into pieces and place them in sequences of at most ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A
    document is its text's token ids followed by ``end_id``; a null or empty
    text is ``end_id`` alone. Documents are packed with those of the same
    partition, a batch of rows at a time. What does not fill a sequence waits
    for the next batch, so only a partition's end has short sequences, packing
    needs no shuffle and no step sees much more than a batch. Returns a row for each piece: ``start`` and ``length`` in the
    document, the CRC-32 of its ids, the document's token count, and its
    sequence and ``offset`` there. Sequence ids carry the partition's number;
    write the result before reading it more than once.
    """
    shared = share_file(docs.sparkSession.sparkContext, tokenizer_file)

    def encoder(data: bytes) -> ChunkIds:
        encoding = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=read_vocabulary(data),
                                     special_tokens={})
        return ChunkIds(lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = built_once(shared, encoder)
        last = np.array([end_id], "<u4").tobytes()
        sequences = TaskContext.get().partitionId() << 36
        waiting: list[tuple[int, int, bytes, int]] = []  # document, start in it, ids, the document's token count
        for batch in chain(batches, [None]):
            parts, waiting = waiting, []
            if batch is not None:
                ids = [known.of_text(text.as_py() or "") + last for text in batch.column(1)]
                parts += [(doc_id, 0, x, len(x) // 4) for doc_id, x in zip(batch.column(0).to_pylist(), ids)]
            filled: dict[int, int] = {}
            out = []
            for part, start, length, sequence in balance(
                    np.array([len(p[2]) // 4 for p in parts], np.int64), size, quadratic, batch is None):
                doc_id, before, data, doc_tokens = parts[part]
                data = data[4 * start:4 * (start + length)]
                if sequence < 0:
                    waiting.append((doc_id, before + start, data, doc_tokens))
                    continue
                offset = filled.get(sequence, 0)
                filled[sequence] = offset + length
                out.append((doc_id, before + start, length, zlib.crc32(data), doc_tokens, sequences + sequence, offset))
            sequences += len(filled)
            names = [column.split()[0] for column in PIECES.split(", ")]
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
