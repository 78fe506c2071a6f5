"""Packing of documents into training sequences by the sum-of-squares rule.

Every task packs the documents it reads, one after another. A document longer
than a sequence first fills whole sequences; what is left goes where the sum
of squares of the level counts becomes smallest, a level being the number of
ids in a partly filled sequence. That rule keeps all levels about equally
common, so a fitting gap is there for most lengths. Sequences still open at
the end, or when more than ``MOST_OPEN`` of them would fill a task's memory,
are closed by laying their pieces end to end and cutting at sequence ends, so
each task leaves at most one sequence partly filled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.pieces import PieceEncoder, library_encoder
from marketlens.llm.token_files import encoder

MOST_OPEN = 2048
#: finished sequences that a task holds before it hands them on, and documents it reads at a time
MOST_CLOSED = 1024
ROWS = 1000

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)

#: doc_id, start in the document, its ids, ids of the whole document
Piece = tuple[int | None, int, np.ndarray, int]


class SumOfSquares:
    """Open sequences of ``capacity`` ids by level; ``closed`` collects finished ones."""

    def __init__(self, capacity: int, most_open: int = MOST_OPEN):
        self.capacity = capacity
        self.most_open = most_open
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]
        self.closed: list[list[Piece]] = []

    def level_for(self, size: int) -> int:
        """The level (0: a new sequence) whose use gives the smallest sum of squares; ties go to the fuller one."""
        room = self.capacity - size
        levels = np.flatnonzero(self.counts[1 : room + 1]) + 1
        if not len(levels):
            return 0
        # one fewer at the old level, one more at the new one; a full sequence counts nowhere
        after = np.where(levels == room, 0, 2 * self.counts[levels + size] + 1)
        change = after - 2 * self.counts[levels] + 1
        best = len(levels) - 1 - int(np.argmin(change[::-1]))
        fresh = 0 if size == self.capacity else 2 * self.counts[size] + 1
        return int(levels[best]) if change[best] <= fresh else 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.capacity * self.capacity
        for at in range(0, whole, self.capacity):
            self.closed.append([(doc_id, at, ids[at : at + self.capacity], len(ids))])
        size = len(ids) - whole
        if not size:
            return
        level = self.level_for(size)
        sequence = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        sequence.append((doc_id, whole, ids[whole:], len(ids)))
        if level + size == self.capacity:
            self.closed.append(sequence)
        else:
            self.open[level + size].append(sequence)
            self.counts[level + size] += 1
            if self.counts.sum() > self.most_open:
                self.close_open()

    def close_open(self) -> None:
        """Lays the pieces of all open sequences end to end, fullest first, and cuts them at sequence ends."""
        pieces = [p for level in reversed(self.open) for sequence in level for p in sequence]
        self.open = [[] for _ in range(self.capacity + 1)]
        self.counts[:] = 0
        sequence, room = [], self.capacity
        for doc_id, start, ids, total in pieces:
            while len(ids):
                sequence.append((doc_id, start, ids[:room], total))
                start, took = start + room, len(ids[:room])
                ids, room = ids[room:], room - took
                if not room:
                    self.closed.append(sequence)
                    sequence, room = [], self.capacity
        if sequence:
            self.closed.append(sequence)


def pack_batches(batches: Iterable[pa.RecordBatch], pieces: PieceEncoder, end_id: int, capacity: int, next_id: int) -> Iterator[pa.RecordBatch]:
    """Packs one task's documents; sequences are numbered from ``next_id`` and handed on about ``MOST_CLOSED`` at a time."""
    packer = SumOfSquares(capacity)
    end = np.array([end_id], "<u4").tobytes()
    names = [c.split()[0] for c in PIECES.split(", ")]

    def rows() -> pa.RecordBatch:
        nonlocal next_id
        out = []
        for sequence in packer.closed:
            offset = 0
            for doc_id, start, ids, total in sequence:
                out.append((doc_id, start, len(ids), ids.tobytes(), total, next_id, offset))
                offset += len(ids)
            next_id += 1
        packer.closed = []
        columns = zip(*out) if out else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names=names)

    for batch in batches:
        # neither all texts nor all ids of a batch stand in memory
        for a in range(0, batch.num_rows, ROWS):
            part = batch.slice(a, ROWS)
            for doc_id, ids in zip(part["doc_id"].to_pylist(), pieces.encode(part["text"].to_pylist())):
                packer.add(doc_id, np.frombuffer(ids + end, "<u4"))
                if len(packer.closed) >= MOST_CLOSED:
                    yield rows()
    packer.close_open()
    yield rows()


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, remember: int | None = None) -> DataFrame:
    """Packs ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start (its document's ids before it),
    length, ids (32-bit little-endian), doc_tokens (with the end id),
    sequence_id and offset in the sequence. Each id lies in exactly one piece.
    A null text is empty: one piece with the end id. Rows with equal or null
    doc_id are documents of their own. Workers keep what they learn of
    the tokenizer for all their tasks; with ``remember`` they keep up to so many
    pieces of text, and none beyond a task. An empty table gives no rows; other
    columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pieces = encoder(tokenizer) if remember is None else library_encoder(tokenizer, remember)
        yield from pack_batches(batches, pieces, end_id, capacity, TaskContext.get().partitionId() << 33)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
