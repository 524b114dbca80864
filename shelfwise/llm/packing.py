"""Packing of token ids into rows of one length for training.

Each task packs what it reads, block by block, so nothing is shuffled: pieces
go from longest to shortest into the row with the least room that still holds
them. Texts longer than a row are cut into pieces; no token is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfwise.llm.bpe import Encoder, _vocabulary, vocabulary_path
from shelfwise.llm.shared import text_slices

PACKED = """pack_id long, n_tokens int, token_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"""


class RoomTree:
    """Which amounts of room some row has left, as a binary tree of flags."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(largest + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of ``least`` or more."""
        node = least + self.leaves
        while not self.used[node]:
            while node & 1:  # a right child: go up until there is something to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.used[node] = 0
            node >>= 1
            while node and not (self.used[2 * node] or self.used[2 * node + 1]):
                self.used[node] = 0
                node >>= 1
        return room, row


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of piece numbers, filled best-fit-decreasing."""
    tree, rows = RoomTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        found = tree.take(size)
        if found is None:
            found = capacity, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(piece)
        if room > size:
            tree.add(room - size, row)
    return rows


def pack_block(doc_ids: list, ids: np.ndarray, ends: np.ndarray, capacity: int, pad_id: int, first: int) -> pa.RecordBatch:
    """Pack documents whose ids lie one after another in ``ids``."""
    starts = ends[:-1]
    pieces = -(-(ends[1:] - starts) // capacity)
    doc = np.repeat(np.arange(len(doc_ids)), pieces)
    offset = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    length = np.minimum(ends[1:][doc] - starts[doc] - offset, capacity)
    rows = best_fit(length, capacity)
    matrix = np.full((len(rows), capacity), pad_id, dtype="<i4")
    positions = np.zeros((len(rows), capacity), dtype="<i4")
    begin = starts[doc] + offset
    for row, members in enumerate(rows):
        at = 0
        for p in members:
            n = length[p]
            matrix[row, at : at + n] = ids[begin[p] : begin[p] + n]
            positions[row, at : at + n] = np.arange(n)
            at += n
    cuts = [np.cumsum([0, *length[members]]).tolist() for members in rows]
    return pa.record_batch(
        {
            "pack_id": pa.array(range(first, first + len(rows)), pa.int64()),
            "n_tokens": pa.array([c[-1] for c in cuts], pa.int32()),
            "token_ids": pa.array([r.tobytes() for r in matrix], pa.binary()),
            "position_ids": pa.array([r.tobytes() for r in positions], pa.binary()),
            "cu_seqlens": pa.array(cuts, pa.list_(pa.int32())),
            "doc_ids": pa.array([[doc_ids[doc[p]] for p in members] for members in rows], pa.list_(pa.int64())),
            "doc_offsets": pa.array([offset[members].tolist() for members in rows], pa.list_(pa.int64())),
        }
    )


def pack_documents(
    docs: DataFrame, vocabulary_file: str | None = None, capacity: int = 2048, pad_id: int = 0, block_tokens: int = 2_000_000
) -> DataFrame:
    """Rows of ``capacity`` token ids that hold all texts of ``docs`` (doc_id, text).

    ``token_ids`` and ``position_ids`` are little-endian 32-bit integers, so the
    column is an id matrix (see :func:`id_matrix`); positions start at 0 in each
    segment, ``cu_seqlens`` holds the segments' borders, and ``doc_ids`` with
    ``doc_offsets`` tell where each segment comes from. ``pad_id`` fills the
    room behind ``n_tokens``. A null or empty text has no token and so no
    segment. ``block_tokens`` is how much a task packs at a time.
    """
    with open(vocabulary_file or vocabulary_path(), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())  # one file of fixed size

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_vocabulary(vocabulary.value))
        first = TaskContext.get().partitionId() << 33
        doc_ids: list = []
        held: list[pa.ListArray] = []

        def packed() -> pa.RecordBatch:
            nonlocal first
            ends = np.cumsum([0, *np.concatenate([np.diff(x.offsets) for x in held])])
            out = pack_block(doc_ids, np.concatenate([x.values for x in held]), ends, capacity, pad_id, first)
            first += len(out)
            doc_ids.clear()
            held.clear()
            return out

        for batch in batches:
            for part in text_slices(batch):
                held.append(encoder.encode(part.column("text").to_pylist()))
                doc_ids.extend(part.column("doc_id").to_pylist())
                if sum(len(x.values) for x in held) >= block_tokens:
                    yield packed()
        if held:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)


def id_matrix(rows: pa.Table, column: str = "token_ids") -> np.ndarray:
    """The packed rows' ids (or positions) as a matrix."""
    return np.stack([np.frombuffer(x, "<i4") for x in rows[column].to_pylist()])
