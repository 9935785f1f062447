"""Packing of documents into fixed-length training sequences.

Documents are placed online with bounded space: each partition keeps a fixed
number of open sequences. A document goes, whole, into the open sequence that
it fills best. When it fits none, it is cut to fill the fullest one exactly,
which is emitted and replaced by an empty one, and the rest is placed again. At
the end the open sequences are merged by cutting, and the one that stays partly
filled is cut into lengths that are powers of two, which need no padding. So no
sequence holds padding, few documents are cut, and no row leaves its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tokens import encoder, text_slices

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SEQUENCES_PER_PARTITION = 2**33  # sequence ids are the partition's number times this, plus a counter

Piece = tuple[int, int, int, int]  # document, first id, number of ids, where in the sequence


class Packer:
    """Packs documents of given lengths; emits lists of pieces, one list for each sequence."""

    def __init__(self, length: int, open_sequences: int):
        self.length = length
        self.room = np.full(open_sequences, length)
        self.pieces: list[list[Piece]] = [[] for _ in range(open_sequences)]

    def _put(self, at: int, doc: int, start: int, n: int) -> None:
        self.pieces[at].append((doc, start, n, self.length - int(self.room[at])))
        self.room[at] -= n

    def _take(self, at: int) -> list[Piece]:
        full, self.pieces[at], self.room[at] = self.pieces[at], [], self.length
        return full

    def add(self, doc: int, n: int) -> Iterator[list[Piece]]:
        start = 0
        while n - start >= self.length:  # whole sequences of one document
            yield [(doc, start, self.length, 0)]
            start += self.length
        while start < n:
            left = n - start
            fits = np.where(self.room >= left, self.room, self.length + 1)
            at = int(fits.argmin())
            if fits[at] > self.length:
                at = int(self.room.argmin())
                left = int(self.room[at])
            self._put(at, doc, start, left)
            start += left
            if self.room[at] == 0:
                yield self._take(at)

    def finish(self) -> Iterator[list[Piece]]:
        """Merge what the open sequences hold, without padding."""
        rest = [(doc, start, n) for held in self.pieces for doc, start, n, _ in held]
        left = sum(n for _, _, n in rest)
        at, used = 0, 0
        while left:
            size = min(self.length, 1 << (left.bit_length() - 1))
            sequence, filled = [], 0
            while filled < size:
                doc, start, n = rest[at]
                n = min(n - used, size - filled)
                sequence.append((doc, start + used, n, filled))
                filled, used = filled + n, used + n
                if used == rest[at][2]:
                    at, used = at + 1, 0
            yield sequence
            left -= size


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, open_sequences: int = 64) -> DataFrame:
    """Pieces of documents that make up sequences of ``length`` (a power of two) ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every
    row is a document: its text's ids, none for NULL, and the end id. Repeated
    rows are packed each for itself. A piece has the document's id, where it
    starts there and its length in ids, the document's number of ids, its
    sequence, its offset in it, and the ids as little-endian unsigned 32-bit
    integers. An empty table gives no pieces.
    """
    fields = [("doc_id", pa.int64()), *((k, pa.int64()) for k in ("start", "length", "doc_tokens", "sequence_id", "offset")), ("ids", pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        packer = Packer(length, open_sequences)
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        held: dict[int, list] = {}  # documents with ids not yet emitted: id, ids, ids left
        rows: list[tuple] = []
        waiting = 0

        def emit(pieces: list[Piece]) -> None:
            nonlocal sequence, waiting
            for doc, start, n, offset in pieces:
                doc_id, ids, _ = held[doc]
                data = ids[start : start + n].astype("<u4").tobytes()
                rows.append((doc_id, start, n, len(ids), sequence, offset, data))
                held[doc][2] -= n
                if not held[doc][2]:
                    del held[doc]
                waiting += n
            sequence += 1

        def batch_of_rows() -> pa.RecordBatch:
            nonlocal rows, waiting
            columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
            done = pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], schema=pa.schema(fields))
            rows, waiting = [], 0
            return done

        number = 0
        for batch in batches:
            for part in text_slices(batch, "text", 100_000):  # words just split are still in the processor's cache
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, data in zip(part.column("doc_id").to_pylist(), enc.encode(texts), strict=True):
                    ids = np.append(np.frombuffer(data, enc.dtype), np.array(end_id, enc.dtype))
                    held[number] = [doc_id, ids, len(ids)]
                    for pieces in packer.add(number, len(ids)):
                        emit(pieces)
                    number += 1
                    if waiting >= 1_000_000:
                        yield batch_of_rows()
        for pieces in packer.finish():
            emit(pieces)
        yield batch_of_rows()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)
