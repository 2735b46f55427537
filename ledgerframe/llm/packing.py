"""Packing of tokenised documents into training sequences of equal length.

Each partition packs its documents as they come and keeps only a fixed number of open windows. A
piece goes into the window that it fills best; if it fits into none, the fullest window is topped up
with the piece's beginning and closed. The windows still open at the end of the partitions are
merged in a second, small step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.token_ids import encoder
from ledgerframe.session import materialize

COLUMNS = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
SCHEMA = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
          "sequence_id long, offset long")
# Partitions whose open windows are merged together, and the bits that count within one of them.
_TOGETHER = 16
_BITS = 36


class Packer:
    """Online best-fit packing with at most ``windows`` open sequences.

    A piece is (doc_id, start, ids as bytes, tokens of the document); ``closed`` gathers finished
    sequences as lists of pieces.
    """

    def __init__(self, capacity: int, windows: int):
        self.capacity, self.windows = capacity, windows
        self.open: list[list[tuple]] = []
        self.room: list[int] = []
        self.closed: list[list[tuple]] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        """Pack one document; whole windows of a long one close at once."""
        total, start = len(ids) // 4, 0
        while total - start >= self.capacity:
            self.closed.append([(doc_id, start, ids[4 * start:4 * (start + self.capacity)], total)])
            start += self.capacity
        while start < total:
            size = total - start
            fits = [(room, i) for i, room in enumerate(self.room) if room >= size]
            if not fits and len(self.open) < self.windows:
                self.open.append([])
                self.room.append(self.capacity)
                fits = [(self.capacity, len(self.open) - 1)]
            room, i = min(fits) if fits else min((r, i) for i, r in enumerate(self.room))
            size = min(size, room)
            self.open[i].append((doc_id, start, ids[4 * start:4 * (start + size)], total))
            self.room[i] -= size
            start += size
            if not self.room[i]:
                self.closed.append(self.open.pop(i))
                self.room.pop(i)


def merged(pieces: Iterator[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Full sequences from the pieces of open windows, cutting where one is full.

    What remains is shorter than a sequence and is cut into lengths that are powers of two, which
    need no padding.
    """
    sequence, room = [], capacity
    for doc_id, start, ids, total in pieces:
        while ids:
            part, ids = ids[:4 * room], ids[4 * room:]
            sequence.append((doc_id, start, part, total))
            start += len(part) // 4
            room -= len(part) // 4
            if not room:
                yield sequence
                sequence, room = [], capacity
    left = capacity - room
    if left and left & (left - 1):
        largest = 1 << (left.bit_length() - 1)
        yield from merged(iter(sequence), largest)
    elif left:
        yield sequence


def _rows(sequences: list[list[tuple]], first_id: int | None) -> dict[str, list]:
    out: dict[str, list] = {name: [] for name in COLUMNS}
    for number, sequence in enumerate(sequences):
        offset = 0
        for doc_id, start, ids, total in sequence:
            length = len(ids) // 4
            row = (doc_id, start, length, ids, total,
                   None if first_id is None else first_id + number, offset)
            for name, value in zip(COLUMNS, row):
                out[name].append(value)
            offset += length
    return out


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096,
         windows: int = 16) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start (the document's ids before it), length, tokens (its
    ids as little-endian unsigned 32-bit integers), doc_tokens (ids of the document with
    ``end_id``), sequence_id and offset. Every id lies in exactly one piece, and the pieces of a
    sequence follow each other without a gap. A missing text counts as empty and gives only
    ``end_id``; an empty table gives no rows; other columns are not read.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer), Packer(capacity, windows)
        end = np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        done = part << _BITS
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                some = batch.slice(lo, 500)
                for doc_id, ids in zip(some.column(0).to_pylist(),
                                       encode(some.column(1).to_pylist())):
                    packer.add(doc_id, ids + end)
                yield pa.RecordBatch.from_pydict(
                    _rows(packer.closed, done) | {"part": [part] * sum(map(len, packer.closed))},
                    schema=arrow)
                done += len(packer.closed)
                packer.closed = []
        yield pa.RecordBatch.from_pydict(
            _rows(packer.open, None) | {"part": [part] * sum(map(len, packer.open))}, schema=arrow)

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["part", "doc_id", "start"])
        whole = list(merged(zip(pieces["doc_id"], pieces["start"], pieces["tokens"],
                                pieces["doc_tokens"]), capacity))
        first = (1 << 62) + (int(pieces["part"].iloc[0]) // _TOGETHER << _BITS)
        return pd.DataFrame(_rows(whole, first))

    arrow = pa.schema([(n, pa.binary() if n == "tokens" else pa.int64()) for n in COLUMNS]
                      + [("part", pa.int64())])
    filled = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                         .mapInArrow(fill, SCHEMA + ", part long"), "packed")
    still_open = filled.where(F.col("sequence_id").isNull())
    # At most ``windows`` sequences of each of 16 partitions meet in one group.
    rest = (still_open.groupBy(F.floor(F.col("part") / _TOGETHER).alias("_group"))
            .applyInPandas(merge, SCHEMA))
    return filled.where(F.col("sequence_id").isNotNull()).select(*COLUMNS).unionByName(rest)
