"""Packing texts into token sequences of one length, with harmonic classes.

A piece of ``n`` ids belongs to class ``capacity // n``: that many pieces of its class fill a
sequence. Every task fills the sequences of each class on its own, a fixed number of pieces
each, so nothing is shuffled and no two tasks need to agree.

Long texts are cut. Whole sequences come off first, then pieces of a half, a quarter, and so on
of the capacity, down to ``SMALLEST``. These fill their classes without a gap; only the rest of a
text, shorter than that, can leave one. At the end of a task the pieces of unfilled sequences
are put together, longest first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlog.llm.frames import NO_ID, id_or_sentinel
from adlog.llm.tokens import encoded_slices, vocabulary_text

CAPACITY = 1024
SMALLEST = 64

_PIECE = "id long, start long, length long, doc_tokens long, sequence long, offset long, ids binary"


def cut(sizes: np.ndarray, capacity: int = CAPACITY, smallest: int = SMALLEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of texts of these sizes, in order: the text's index, the piece's start in it, its length."""
    owner = [np.repeat(np.arange(len(sizes)), sizes // capacity)]
    length = [np.full(len(owner[0]), capacity)]
    rest, part = sizes % capacity, capacity // 2
    while part >= smallest:
        has = np.flatnonzero(rest >= part)
        owner.append(has)
        length.append(np.full(len(has), part))
        rest[has] -= part
        part //= 2
    # What a capacity that is no power of two leaves over goes with the rest: it is below twice the last part.
    has = np.flatnonzero(rest)
    owner, length = np.concatenate([*owner, has]), np.concatenate([*length, rest[has]])
    order = np.argsort(owner, kind="stable")
    owner, length = owner[order], length[order]
    ends = np.cumsum(length)
    return owner, ends - length - (np.cumsum(sizes) - sizes)[owner], length


class _Bins:
    """The sequences of one task; pieces wait until enough of their class are there."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.made = 0
        self.waiting: dict[int, list[tuple[np.ndarray, ...]]] = {}

    def place(self, rows: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, ...]]:
        """Pieces ``(length, ...)`` whose sequences are full, with number and offset of the sequence."""
        kind = self.capacity // rows[0]
        for k in np.unique(kind):
            own = tuple(x[kind == k] for x in rows)
            if k in self.waiting:
                own = tuple(np.concatenate(x) for x in zip(self.waiting.pop(k), own, strict=True))
            full = len(own[0]) // k * k
            if full < len(own[0]):
                self.waiting[int(k)] = tuple(x[full:] for x in own)
            if full:
                grid = own[0][:full].reshape(-1, k)
                yield *(x[:full] for x in own), np.repeat(self.made + np.arange(len(grid)), k), (np.cumsum(grid, 1) - grid).ravel()
                self.made += len(grid)

    def rest(self) -> Iterator[tuple[np.ndarray, ...]]:
        """The pieces still waiting: fewer than a sequence holds of each class, so few in all."""
        if not self.waiting:
            return
        rows = tuple(np.concatenate(x) for x in zip(*self.waiting.values(), strict=True))
        order = np.argsort(-rows[0], kind="stable")
        rows = tuple(x[order] for x in rows)
        sequence, offset, filled = [], [], []
        for size in rows[0].tolist():
            at = next((i for i, used in enumerate(filled) if used + size <= self.capacity), len(filled))
            if at == len(filled):
                filled.append(0)
            sequence.append(self.made + at)
            offset.append(filled[at])
            filled[at] += size
        yield *rows, np.array(sequence), np.array(offset)


def _packed(vocabulary: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batch_of(length, doc, start, total, ids, sequence, offset) -> pa.RecordBatch:
        columns = [doc, start, length, total, sequence, offset]
        return pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int64)) for x in columns), pa.array(ids, pa.binary())], [x.split()[0] for x in _PIECE.split(", ")])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, task = _Bins(capacity), 0
        for batch, ids, first in encoded_slices(batches, vocabulary):
            task = batch.column("task")[0].as_py() << 33
            sizes = np.diff(first)
            owner, start, length = cut(sizes, capacity)
            data, at = ids.astype("<u4").tobytes(), (first[owner] + start) * 4
            texts = np.array([data[a:b] for a, b in zip(at.tolist(), (at + length * 4).tolist(), strict=True)], object)
            rows = (length, batch.column("id").to_numpy()[owner], start, sizes[owner], texts)
            for *placed, sequence, offset in bins.place(rows):
                yield batch_of(*placed, sequence + task, offset)
        for *placed, sequence, offset in bins.rest():
            yield batch_of(*placed, sequence + task, offset)

    return of


def pack(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Every text's ids in pieces, dealt to sequences of at most ``capacity`` ids.

    One row per piece: ``doc_id``; ``start``, its document's ids before it; ``length``;
    ``doc_tokens``, the document's ids with the end id; ``sequence_id`` and ``offset``, its place;
    ``ids`` as little-endian unsigned 32-bit numbers. A sequence's pieces follow one another from
    offset 0 without a gap. ``vocabulary`` is the path of a tokenizer file, read on the driver.

    Null and empty texts have the end id alone. Null and repeated doc_ids stay as they are.
    """
    rows = docs.select(id_or_sentinel().alias("id"), "text", F.spark_partition_id().alias("task"))
    pieces = rows.mapInArrow(_packed(vocabulary_text(vocabulary), capacity), _PIECE)
    real_id = F.when(F.col("id") != F.lit(NO_ID), F.col("id"))
    return pieces.select(real_id.alias("doc_id"), "start", "length", "doc_tokens", F.col("sequence").alias("sequence_id"), "offset", "ids")
