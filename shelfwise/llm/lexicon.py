"""A minimal acyclic transducer from words to token ids.

Words that share endings share states. Every edge carries how many words sort
before those that take it, so the sum along a path is the word's rank, and the
rank points at the word's ids. All tables lie in one flat integer array that
tasks map into memory instead of loading.
"""

from __future__ import annotations

import io

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The transducer of ``entries`` as the contents of a .npy file."""
    words = sorted(w for w in entries if w)
    nodes: list[tuple[dict[int, int], bool]] = []
    known: dict[tuple, int] = {}

    def settle(edges: dict[int, int], final: bool) -> int:
        """The state with these edges; equal states are one."""
        sign = (final, *edges.items())
        if sign not in known:
            known[sign] = len(nodes)
            nodes.append((edges, final))
        return known[sign]

    # The path of the last word, still open: each state's edges and finality.
    path: list[list] = [[{}, False]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            edges, final = path.pop()
            path[-1][0][last[len(path) - 1]] = settle(edges, final)

    for word in words:
        same = 0
        while same < min(len(word), len(last)) and word[same] == last[same]:
            same += 1
        close(same)
        path.extend([{}, False] for _ in word[same:])
        path[-1][1] = True
        last = word
    close(0)
    root = settle(*path[0])

    below = np.zeros(len(nodes), dtype=np.int64)  # words that can be read from a state
    keys, targets, skips = [], [], []
    for state, (edges, final) in enumerate(nodes):  # targets are settled before their sources
        count = int(final)
        for byte, target in edges.items():
            keys.append(state * 256 + byte)
            targets.append(target)
            skips.append(count)
            count += int(below[target])
        below[state] = count
    ids = [entries[w] for w in words]
    starts = np.cumsum([0, *map(len, ids)])
    parts = [keys, targets, skips, [final for _, final in nodes], starts, [i for x in ids for i in x]]
    flat = np.concatenate([[root], list(map(len, parts)), *parts]).astype(np.int64)
    np.save(out := io.BytesIO(), flat)
    return out.getvalue()


class Lexicon:
    """Looks up many words at a time in a compiled transducer."""

    def __init__(self, path: str):
        flat = np.asarray(np.load(path, mmap_mode="r"))  # still the mapped file
        self.root = int(flat[0])
        cuts = 7 + np.cumsum([0, *flat[1:7]])
        self.keys, self.targets, self.skips, self.final, self.starts, self.ids = (
            flat[a:b] for a, b in zip(cuts, cuts[1:], strict=False)
        )

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """Each word's ids, or None for words that the lexicon lacks."""
        if not words or not len(self.keys):
            return [None] * len(words)
        size = np.fromiter(map(len, words), np.int64, len(words))
        at = np.cumsum(size) - size
        text = np.frombuffer(b"".join(words), np.uint8)
        state = np.full(len(words), self.root)
        rank = np.zeros(len(words), dtype=np.int64)
        live = np.flatnonzero(size)
        state[size == 0] = -1
        step = 0
        while len(live):
            key = state[live] * 256 + text[at[live] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[edge] == key
            state[live[~found]] = -1
            live, edge = live[found], edge[found]
            state[live] = self.targets[edge]
            rank[live] += self.skips[edge]
            step += 1
            live = live[size[live] > step]
        whole = (state >= 0) & (self.final[state] == 1)
        return [self.ids[self.starts[r] : self.starts[r + 1]] if ok else None for r, ok in zip(rank, whole, strict=True)]
