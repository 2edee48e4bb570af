"""Packed token-id matrices for training: best-fit-decreasing within blocks of documents.

Each task packs its own documents, one bounded block after the other, so neither the
driver nor a single task ever holds the corpus. Documents longer than a row are split
without losing an id.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import bpe

SCHEMA = "ids array<int>, cu_seqlens array<int>, position_ids array<int>, doc_ids array<long>, doc_starts array<int>"


class Rooms:
    """Rows with free room, found by a segment tree over the amounts of room."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the smallest room of at least ``least``."""
        node = least + self.leaves
        while not self.filled[node]:
            # Up until a right neighbour exists, then on to it.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of at most ``capacity``, each a list of indexes into ``lengths``."""
    rooms, rows = Rooms(capacity), []
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = rooms.take(lengths[index])
        if found is None:
            found = capacity, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(index)
        if room > lengths[index]:
            rooms.add(room - lengths[index], row)
    return rows


def packed_matrices(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 50256,
    block_ids: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row of the id matrix per result row.

    ``ids`` has ``capacity`` token ids, filled up with ``end_id`` after the last document.
    ``cu_seqlens`` has the ends of the row's segments, from 0 on, as attention kernels take
    them; ``position_ids`` start again at 0 with each segment. ``doc_ids`` and ``doc_starts``
    say which ids of which document a segment has. Every document ends with ``end_id``;
    a null text has no other id. Ids of documents may be null or repeated.
    """
    sent = docs.sparkSession.sparkContext.broadcast(bpe.read_vocabulary(tokenizer_path))

    def rows_of(pieces: list[tuple[int | None, int, np.ndarray]]) -> pa.RecordBatch:
        rows = best_fit_decreasing([len(ids) for _, _, ids in pieces], capacity)
        ids = np.full((len(rows), capacity), end_id, np.int32)
        positions = np.zeros((len(rows), capacity), np.int32)
        ends, owners, starts = [], [], []
        for row, inside in enumerate(rows):
            at, cuts = 0, [0]
            for doc_id, start, part in (pieces[i] for i in inside):
                ids[row, at : at + len(part)] = part
                positions[row, at : at + len(part)] = np.arange(len(part))
                at += len(part)
                cuts.append(at)
            positions[row, at:] = np.arange(capacity - at)
            ends.append(cuts)
            owners.append([pieces[i][0] for i in inside])
            starts.append([pieces[i][1] for i in inside])
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * capacity)
        return pa.RecordBatch.from_arrays(
            [
                pa.ListArray.from_arrays(offsets, pa.array(ids.ravel())),
                pa.array(ends, pa.list_(pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(positions.ravel())),
                pa.array(owners, pa.list_(pa.int64())),
                pa.array(starts, pa.list_(pa.int32())),
            ],
            names=[c.split()[0] for c in SCHEMA.split(", ")],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, pieces, held = bpe.load(sent.value), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = array("I", encoding.encode_ordinary(text.as_py() or ""))
                ids.append(end_id)
                ids = np.frombuffer(ids, np.uint32)
                pieces += [(doc_id.as_py(), start, ids[start : start + capacity]) for start in range(0, len(ids), capacity)]
                held += len(ids)
                if held >= block_ids:
                    yield rows_of(pieces)
                    pieces, held = [], 0
        if pieces:
            yield rows_of(pieces)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, SCHEMA)
