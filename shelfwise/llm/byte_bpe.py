"""Byte-level byte-pair encoding with rank files, and decoding.

A text is split into pieces by a pattern, and each piece is merged on its own:
again and again the leftmost pair of neighbouring tokens whose joint bytes have
the lowest rank becomes one token, until no pair has a rank. A segment tree over
the piece's byte positions holds the pairs' ranks, so a merge costs a logarithmic
number of steps however long the piece is.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfwise.llm.shared import text_slices

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space before a space: there a piece may hold several of them.
SPACED = re.compile(r"\s ")
# A task keeps the ids of pieces up to this many bytes in total, and then starts anew.
REMEMBERED_BYTES = 150_000_000
# Larger than any rank beside any position.
NO_PAIR = 1 << 60


def ranks_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=2)
def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file's lines (base64, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    size, rank_of = len(piece), ranks.get
    bits = (size - 1).bit_length()
    leaves = 1 << bits
    # A token is known by its first byte: where it ends, and where the one before it starts.
    end = list(range(1, size + 2))
    before = list(range(-1, size))
    # A leaf holds the rank of the token at its position and the next one, above
    # the position, so that the smallest value is the leftmost of the best pairs.
    pairs = [rank_of(piece[i : i + 2]) for i in range(size - 1)]
    row = [NO_PAIR if rank is None else rank << bits | i for i, rank in enumerate(pairs)]
    row += [NO_PAIR] * (leaves - len(row))
    tree = row
    while len(row) > 1:
        row = list(map(min, row[::2], row[1::2]))
        tree = row + tree
    tree = [NO_PAIR, *tree]
    while (best := tree[1]) != NO_PAIR:
        first = best & leaves - 1
        gone = end[first]
        last = end[first] = end[gone]
        before[last] = first
        _put(tree, leaves + gone, NO_PAIR)
        for at in (first, before[first]):
            if at >= 0:
                then = end[at]
                rank = rank_of(piece[at : end[then]]) if then < size else None
                _put(tree, leaves + at, NO_PAIR if rank is None else rank << bits | at)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


def _put(tree: list[int], node: int, value: int) -> None:
    """Set a leaf and the minima above it, as far up as they change."""
    while node and tree[node] != value:
        tree[node] = value
        other = tree[node ^ 1]
        if other < value:
            value = other
        node >>= 1


class Merger:
    """Merges many pieces at once, each in a segment tree of its own."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def ids(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's ids as little-endian unsigned 32-bit integers. Pieces of up
        to 64 bytes take each step together with others of like length."""
        out = [b""] * len(pieces)
        groups: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks or len(piece) > 64:
                out[i] = np.array(merge(piece, self.ranks), "<u4").tobytes()
            else:
                groups.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for bits, group in groups.items():
            for at in range(0, len(group), 8192):
                part = group[at : at + 8192]
                for i, ids in zip(part, self._together([pieces[i] for i in part], bits), strict=True):
                    out[i] = ids
        return out

    def _together(self, pieces: list[bytes], bits: int) -> list[bytes]:
        """As :func:`merge`, with one row of each array for each piece."""
        count, leaves = len(pieces), 1 << bits
        width = leaves + 2  # a token past the last one, and one that stands before the first
        ids = np.full((count, width), -1, np.int64)
        sizes = np.fromiter(map(len, pieces), np.int64, count)
        ids[np.arange(width) < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        end = np.tile(np.arange(1, width + 1).clip(max=leaves), (count, 1))
        before = np.tile(np.arange(-1, width - 1), (count, 1))
        before[:, 0] = leaves + 1
        tree = np.full((count, 2 * leaves), NO_PAIR)
        tree[:, leaves:] = self._pair(ids[:, :leaves], ids[:, 1 : leaves + 1], np.arange(leaves), bits)
        for level in range(bits - 1, -1, -1):
            below = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
        flat_ids, flat_end, flat_before, flat_tree = ids.ravel(), end.ravel(), before.ravel(), tree.ravel()
        rows = np.arange(count)
        while True:
            best = flat_tree[rows * (2 * leaves) + 1]
            rows, best = rows[best < NO_PAIR], best[best < NO_PAIR]
            if not len(rows):
                break
            row = rows * width
            first = best & leaves - 1
            gone = flat_end[row + first]
            last = flat_end[row + gone]
            left = flat_before[row + first]
            flat_ids[row + first] = best >> bits
            flat_ids[row + gone] = -1
            flat_end[row + first] = last
            flat_before[row + last] = first
            mine = flat_ids[row + first]
            to_right = self._pair(mine, flat_ids[row + last], first, bits)
            to_left = self._pair(flat_ids[row + left], mine, left, bits)
            # A first token has none before it: its own leaf is then set twice.
            none = left > leaves
            node = leaves + np.stack([gone, first, np.where(none, first, left)])
            root = rows * (2 * leaves)
            flat_tree[root + node] = np.stack([np.full(len(rows), NO_PAIR), to_right, np.where(none, to_right, to_left)])
            for _ in range(bits):
                node >>= 1
                below = root + 2 * node
                flat_tree[root + node] = np.minimum(flat_tree[below], flat_tree[below + 1])
        kept = ids >= 0
        flat, ends = ids[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _pair(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, bits: int) -> np.ndarray:
        """The leaf of each pair of ids; ids of -1 never join."""
        pair = left << 32 | right
        found = np.searchsorted(self.pairs, pair).clip(max=len(self.pairs) - 1)
        return np.where((self.pairs[found] == pair) & (left >= 0), self.joined[found] << bits | at, NO_PAIR)


class Encoder:
    """Turns texts into ids and back, remembering what it has merged."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger = Merger(ranks)
        self.known: dict[str, bytes] = {}
        # What stands between two spaces, and its ids with the first space in front.
        self.spaced: dict[str, bytes] = {}
        self.room = REMEMBERED_BYTES
        names = {i: token for token, i in ranks.items()}
        self.names = pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.binary())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if self.room < 0:
            self.known, self.spaced, self.room = {}, {}, REMEMBERED_BYTES
        split = [self._parts(text or "") for text in texts]
        self._learn(set().union(*(pieces for pieces, _ in split)), set().union(*(runs for _, runs in split)))
        piece, run = self.known.__getitem__, self.spaced.__getitem__
        return [b"".join([*map(piece, pieces), *map(run, runs)]) for pieces, runs in split]

    def _parts(self, text: str) -> tuple[list[str], list[str]]:
        """The text's first pieces, and the rest of it as runs that follow a space.

        No piece spans a space that follows a visible character, so such runs can
        be remembered whole. A text with more white space is cut into pieces."""
        if SPACED.search(text):
            return PIECES.findall(text), []
        first, *runs = text.split(" ")
        return PIECES.findall(first), runs

    def _learn(self, pieces: set[str], runs: set[str]) -> None:
        split = {run: PIECES.findall(" " + run) for run in runs - self.spaced.keys()}
        new = list(pieces.union(*split.values()) - self.known.keys())
        self.known.update(zip(new, self.merger.ids([piece.encode() for piece in new]), strict=True))
        ids = self.known.__getitem__
        self.spaced.update((run, b"".join(map(ids, pieces))) for run, pieces in split.items())
        self.room -= sum(map(len, new)) * 5 + 200 * (len(new) + len(split))

    def decode(self, rows: list[bytes]) -> pa.Array:
        """The bytes that each row's ids stand for."""
        ends = np.cumsum([0, *map(len, rows)]) // 4
        tokens = self.names.take(pa.array(np.frombuffer(b"".join(rows), "<u4")))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), b"")


def encode_documents(docs: DataFrame, ranks_file: str | None = None, decode: bool = True) -> DataFrame:
    """Add ``n_tokens`` (long), ``ids`` (binary, little-endian unsigned 32-bit
    integers, as training loaders map them) and, with ``decode``, ``decoded``
    (binary, the bytes that the ids stand for) to ``docs``.

    Null and empty texts have no ids and
    decode to no bytes. Earlier columns of these names are replaced; all other
    columns and all rows stay as they are, repeated rows included.
    """
    with open(ranks_file or ranks_path(), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # one file of fixed size
    docs = docs.drop("n_tokens", "ids", "decoded")
    added = StructType.fromDDL("n_tokens long, ids binary" + ", decoded binary" * decode)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(ranks.value))
        for batch in batches:
            for part in text_slices(batch):
                ids = encoder.encode(part.column("text").to_pylist())
                more = [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
                if decode:
                    more.append(encoder.decode(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, *more], [*part.schema.names, *added.names])

    return docs.mapInArrow(encode, StructType([*docs.schema, *added]))
