"""Language identification by a linear-chain conditional random field.

Every word gets a probability for each language from its affixes, its letter
n-grams and a lexicon of known words, and from its neighbours through learned
transitions, so text that switches languages is labelled piece by piece. A
text's language is the one that holds the largest share of its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.shared import text_slices

BUCKETS = 1 << 18
# The chain runs over this many words; a longer text is several chains.
CHAIN = 64
# Longer words, such as lines of a script without spaces, are cut into pieces.
PIECE = 40
REMEMBERED_WORDS = 400_000
UNKNOWN = "und"
PREDICTED = "lang_pred string, lang_score double, lang_spans array<struct<first_word:int,lang:string>>"


@dataclass(frozen=True)
class Model:
    labels: list[str]
    weights: np.ndarray  # hashed feature x label
    transitions: np.ndarray  # label x next label
    lexicon: frozenset[str]


def pieces(text: str) -> tuple[list[str], np.ndarray]:
    """A text's words in pieces of up to PIECE characters, and each one's word."""
    words = text.split()
    if max(map(len, words), default=0) <= PIECE:
        return words, np.arange(len(words))
    number = np.repeat(np.arange(len(words)), [-(-len(w) // PIECE) for w in words])
    return [w[i : i + PIECE] for w in words for i in range(0, len(w), PIECE)], number


def features(word: str, lexicon: frozenset[str]) -> list[int]:
    """Hashed features of a word; none if it has no letter."""
    core = word.lower().strip(".,;:!?'()[]|\"")
    if not any(map(str.isalpha, core)):
        return []
    raw = b"<" + core.encode() + b">"
    found = [raw[i : i + n] for n in (2, 3, 4) for i in range(len(raw) - n + 1)]
    found += [b"p" + raw[1:3], b"p" + raw[1:4], b"s" + raw[-3:-1], b"s" + raw[-4:-1], b"all"]
    if core in lexicon:
        found.append(b"w" + raw)
    return [crc32(f) & (BUCKETS - 1) for f in found]


def emissions(words: list[list[int]], weights: np.ndarray) -> np.ndarray:
    """The summed weights of each word's features."""
    out = np.zeros((len(words), weights.shape[1]), np.float32)
    size = np.fromiter(map(len, words), np.int64, len(words))
    if size.any():
        rows = weights[np.fromiter((f for w in words for f in w), np.int64, int(size.sum()))]
        starts = (np.cumsum(size) - size)[size > 0]
        out[size > 0] = np.add.reduceat(rows, starts)
    return out


def marginals(scores: np.ndarray, length: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` is place x chain x label. Returns each word's label probabilities
    and the expected number of each transition."""
    places, chains, labels = scores.shape
    step = np.exp(transitions - transitions.max())
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    inside = np.arange(places)[:, None] < length
    ahead = np.empty_like(local)
    ahead[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        now = (ahead[t - 1] @ step) * local[t]
        now /= now.sum(axis=1, keepdims=True)
        ahead[t] = np.where(inside[t, :, None], now, ahead[t - 1])
    back = np.ones((chains, labels), local.dtype)
    out = np.empty_like(local)
    moves = np.zeros((labels, labels))
    for t in range(places - 1, -1, -1):
        both = ahead[t] * back
        out[t] = both / both.sum(axis=1, keepdims=True)
        if t:
            onward = local[t] * back
            pairs = ahead[t - 1][:, :, None] * step * onward[:, None, :]
            moves += (pairs / pairs.sum(axis=(1, 2), keepdims=True) * inside[t][:, None, None]).sum(axis=0)
            earlier = onward @ step.T
            back = np.where(inside[t][:, None], earlier / earlier.sum(axis=1, keepdims=True), back)
    return out, moves


def fit(texts: list[tuple[str, str]], epochs: int = 3, rate: float = 0.3, batch: int = 128, seed: int = 0) -> Model:
    """Learn a model from (text, language) pairs by gradient steps on the chains'
    likelihood. A third of the chains change over to another text half-way, so
    that the transitions know switches."""
    rng = np.random.default_rng(seed)
    labels = sorted({lang for _, lang in texts})
    counts = Counter(w.lower().strip(".,") for text, _ in texts for w in pieces(text)[0])
    lexicon = frozenset(w for w, n in counts.items() if n >= 5)
    words: dict[str, int] = {}
    chains = []
    for text, lang in texts:
        numbers = [words.setdefault(w, len(words)) for w in pieces(text)[0]]
        chains += [(numbers[i : i + CHAIN], labels.index(lang)) for i in range(0, len(numbers), CHAIN)]
    known = [features(w, lexicon) for w in words]
    model = Model(labels, np.zeros((BUCKETS, len(labels)), np.float32), np.zeros((len(labels), len(labels))), lexicon)
    seen, moved = np.full(model.weights.shape, 1e-2, np.float32), np.full(model.transitions.shape, 1e-2)
    for _ in range(epochs if chains else 0):
        order = rng.permutation(len(chains))
        for first in range(0, len(order), batch):
            picked = [chains[i] for i in order[first : first + batch]]
            size = np.zeros(len(picked), np.int64)
            ids, truth = np.zeros((CHAIN, len(picked)), np.int64), np.zeros((CHAIN, len(picked)), np.int64)
            for c, (numbers, label) in enumerate(picked):
                other, then = picked[c - 1]
                half = len(numbers) // 2 if c % 3 == 0 else len(numbers)
                joined = numbers[:half] + other[half : half + CHAIN // 2] * (c % 3 == 0)
                size[c] = len(joined)
                ids[: len(joined), c] = joined
                truth[:half, c], truth[half:, c] = label, then
            inside = np.arange(CHAIN)[:, None] < size
            own, at = np.unique(ids, return_inverse=True)
            held = [known[w] for w in own]
            scores = emissions(held, model.weights)[at.reshape(ids.shape)]
            chance, moves = marginals(scores, size, model.transitions)
            error = -chance
            np.put_along_axis(error, truth[:, :, None], np.take_along_axis(error, truth[:, :, None], 2) + 1, 2)
            error *= inside[:, :, None] / len(picked)
            flat = np.fromiter((f for w in held for f in w), np.int64)
            owner = np.repeat(np.arange(len(held)), [len(w) for w in held])
            touched, place = np.unique(flat, return_inverse=True)
            for label in range(len(labels)):
                by_word = np.bincount(at.ravel(), error[:, :, label].ravel(), len(held))
                slope = np.bincount(place, by_word[owner], len(touched))
                seen[touched, label] += slope**2
                model.weights[touched, label] += rate * slope / np.sqrt(seen[touched, label])
            steps = inside[1:]
            real = np.zeros_like(moves)
            np.add.at(real, (truth[:-1][steps], truth[1:][steps]), 1)
            slope = (real - moves) / len(picked)
            moved += slope**2
            model.transitions[...] += rate * slope / np.sqrt(moved)
    return model


def learn(docs: DataFrame, texts_per_language: int = 100, longest: int = 20_000) -> Model:
    """Fit a model on a sample of ``docs`` (doc_id, text, lang), drawn by a hash of
    doc_id: about ``texts_per_language`` texts of each language, and of a longer text
    a piece of ``longest`` characters. Both bound what the driver holds."""
    usable = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    wanted = F.lit(False)
    for lang, n in counts.items():
        wanted |= (F.col("lang") == lang) & (draw < int((1 << 30) * min(1.0, texts_per_language / n)))
    spare = F.greatest(F.char_length("text") - longest, F.lit(0))
    piece = F.substring("text", (draw % (spare + 1) + 1).cast("int"), F.lit(longest)).alias("text")
    drawn = usable.where(wanted).select(piece, "lang").limit(2 * texts_per_language * max(1, len(counts)))
    return fit(sorted((r.text, r.lang) for r in drawn.collect()))


class Tagger:
    """Labels the words of texts, remembering the scores of words it has met."""

    def __init__(self, model: Model):
        self.model = model
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.labels)), np.float32)
        self.spoken = np.zeros(0, bool)

    def _learn(self, words: set[str]) -> None:
        if len(self.places) > REMEMBERED_WORDS:
            self.places.clear()
            self.scores, self.spoken = self.scores[:0], self.spoken[:0]
        new = list(words - self.places.keys())
        known = [features(w, self.model.lexicon) for w in new]
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
        self.scores = np.concatenate([self.scores, emissions(known, self.model.weights)])
        self.spoken = np.concatenate([self.spoken, np.fromiter(map(bool, known), bool, len(known))])

    def tag(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of PREDICTED for each text."""
        cut = [pieces(t or "") for t in texts]
        split = [words for words, _ in cut]
        self._learn({w for words in split for w in words})
        size = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter((self.places[w] for part in split for w in part), np.int64, int(size.sum()))
        doc = np.repeat(np.arange(len(split)), size)
        place = np.arange(len(words)) - np.repeat(np.cumsum(size) - size, size)
        chain = np.cumsum(place % CHAIN == 0) - 1
        length = np.bincount(chain, minlength=1) if len(words) else np.zeros(0, np.int64)
        names = self.model.labels
        shares = np.zeros((len(split), len(names)))
        number = np.concatenate([np.zeros(0, np.int64), *(n for _, n in cut)])
        first = np.flatnonzero((place == 0) | (number != np.roll(number, 1)))  # each word's first piece
        best = np.zeros(len(first), np.int64)
        spoken = self.spoken[words]
        if names:
            scores = np.zeros((CHAIN, len(length), len(names)), np.float32)
            scores[place % CHAIN, chain] = self.scores[words]
            if len(length):
                chance = marginals(scores, length, self.model.transitions.astype(np.float32))[0][place % CHAIN, chain]
                best = np.add.reduceat(chance, first).argmax(axis=1)
                for label in range(len(names)):
                    shares[:, label] = np.bincount(doc, chance[:, label] * spoken, len(split))
        count = np.bincount(doc, spoken, len(split))
        sure = (count > 0) & bool(names)
        top = shares.argmax(axis=1) if names else np.zeros(len(split), np.int64)
        score = np.where(sure, shares.max(axis=1, initial=0) / count.clip(min=1), 0).clip(0, 1)
        # A span starts where a text does or the label changes.
        starts = np.flatnonzero((place[first] == 0) | (best != np.roll(best, 1))) if names else np.zeros(0, np.int64)
        ends = np.searchsorted(doc[first][starts], np.arange(len(split) + 1))
        names = pa.array([*names, UNKNOWN])
        spans = pa.StructArray.from_arrays([pa.array(number[first][starts], pa.int32()), names.take(pa.array(best[starts]))], ["first_word", "lang"])
        return [names.take(pa.array(np.where(sure, top, len(names) - 1))), pa.array(score), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)]


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Add to ``docs`` each text's language ``lang_pred``, the share of its words
    that speaks for it as ``lang_score`` (0 to 1), and ``lang_spans``, the words
    at which the language changes.

    A null text, or one without a letter, is ``und`` with a score of 0. Earlier
    columns of these names are replaced; nothing but the text is looked at.
    """
    added = StructType.fromDDL(PREDICTED)
    docs = docs.drop(*added.names)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(shared.value)
        for batch in batches:
            for part in text_slices(batch):
                tagged = tagger.tag(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, *tagged], [*part.schema.names, *added.names])

    return docs.mapInArrow(tag, StructType([*docs.schema, *added]))
