"""Phrases whose words occur together more often than apart.

Phrases are counted in stripes: each prefix keys a counter of the words that
follow it. A task sends whole stripes, which are merged word by word, and the
merged stripes tell everything that follows: how often a prefix is extended,
how often its parts occur, and how much of a phrase a longer one explains.

Phrases grow by one word at a time. A phrase can only be frequent if the one
without its last and the one without its first word are, so others are left out
before the shuffle. A filter of bounded size tells them apart; it may let some
through, which the counts then reject, but never holds back a frequent one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.shared import HashFilter, ship_filter, text_slices, written

# A-Z in lower case, tabs as spaces, and one mark for all that ends a piece.
PIECE_END = b"."
NORMAL = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r",
    b"abcdefghijklmnopqrstuvwxyz " + PIECE_END * 10,
)
# A task counts this many words at a time.
BUFFERED_WORDS = 2_500_000
# Stripes of prefixes that make up a thousandth of all words (so at most a
# thousand prefixes) are dealt in this many slices by the word that follows.
FREQUENT_SHARE = 1_000
SLICES = 256


class Shorter(NamedTuple):
    """What a task needs to know of the frequent phrases of one word less."""

    filter: HashFilter
    hot: np.ndarray  # hashes of the most frequent ones


def _turned(hashes: np.ndarray, by: int) -> np.ndarray:
    return hashes << np.uint64(by) | hashes >> np.uint64(64 - by) if by else hashes


def _phrase_hash(lang: Column, words: Column, size: int) -> Column:
    """The hash of a phrase of ``size`` words, as :meth:`PhraseCounter.hashes` has it."""

    def turned(value: Column, by: int) -> Column:
        return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, 64 - by)) if by else value

    mixed = turned(F.xxhash64(lang), 57)
    for i in range(size):
        mixed = mixed.bitwiseXOR(turned(F.xxhash64(words[i]), 13 * i))
    return mixed


class PhraseCounter:
    """Counts the phrases of ``size`` words in one task's texts."""

    def __init__(self, size: int, shorter: Shorter | None):
        self.size, self.shorter = size, shorter
        self.filter = shorter.filter.open() if shorter else None
        self._start()

    def _start(self) -> None:
        self.number: defaultdict = defaultdict(count().__next__)
        self.number[PIECE_END]  # is 0
        self.langs: defaultdict = defaultdict(count().__next__)
        self.words: list[np.ndarray] = []
        self.lang: list[tuple[int, int]] = []
        self.buffered = 0

    def add(self, lang: str, text: str) -> None:
        words = text.encode().translate(NORMAL).replace(PIECE_END, b" . ").split()
        words.append(PIECE_END)
        self.words.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
        self.lang.append((self.langs[lang], len(words)))
        self.buffered += len(words)

    def hashes(self, words: np.ndarray, lang: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """The hash of the phrase of ``size`` words that starts at each place."""
        mixed = self.lang_hash[lang[at]]
        for i in range(size):
            mixed = mixed ^ _turned(self.word_hash[words[at + i]], 13 * i)
        return mixed

    def _may_be_frequent(self, hashes: np.ndarray) -> np.ndarray:
        return self.shorter.filter.holds(self.filter, hashes)

    def stripes(self) -> pa.RecordBatch:
        """One row for each prefix (or slice of it) of the buffered texts; then start anew."""
        words = np.concatenate(self.words)
        lang = np.repeat(*np.array(self.lang, np.int32).T)
        names = list(self.number)
        self.word_hash = np.array([xxhash.xxh64_intdigest(w, 42) for w in names], np.uint64)
        self.lang_hash = _turned(np.array([xxhash.xxh64_intdigest(x, 42) for x in self.langs], np.uint64), 57)
        inside = words != 0
        starts = inside[: len(words) - self.size + 1].copy()
        for i in range(1, self.size):
            starts &= inside[i : len(inside) - self.size + 1 + i]
        at = np.flatnonzero(starts)
        follower = self.size - 1
        sliced = np.ones(len(at), bool)
        if self.shorter:
            prefixes = self.hashes(words, lang, at, follower)
            kept = self._may_be_frequent(prefixes)
            at, prefixes = at[kept], prefixes[kept]
            kept = self._may_be_frequent(self.hashes(words, lang, at + 1, follower))
            at, sliced = at[kept], np.isin(prefixes[kept], self.shorter.hot)
        part = np.where(sliced, self.word_hash[words[at + follower]] % np.uint64(SLICES), 0).astype(np.int64)
        # Number the prefixes, then the slices in them, then count each one's followers.
        code = lang[at].astype(np.int64)
        for i in range(follower):
            code = np.unique(code * len(names) + words[at + i], return_inverse=True)[1]
        code = (code * SLICES + part) * len(names) + words[at + follower]
        found, example, times = np.unique(code, return_index=True, return_counts=True)
        stripe = found // len(names)
        first = np.flatnonzero(np.diff(stripe, prepend=-1))
        at, part = at[example[first]], part[example[first]]
        text = pa.array(names, pa.binary()).cast(pa.string())
        prefix = [text.take(pa.array(words[at + i])) for i in range(follower)]
        offsets = pa.array(np.append(first, len(found)), pa.int32())
        out = pa.record_batch({
            "lang": pa.array(list(self.langs), pa.string()).take(pa.array(lang[at])),
            "prefix": pc.binary_join_element_wise(*prefix, " ") if prefix else pa.array([""] * len(at), pa.string()),
            "slice": pa.array(part, pa.int32()),
            "next": pa.ListArray.from_arrays(offsets, text.take(pa.array(found % len(names)))),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64())),
        })
        self._start()
        return out


def count_phrases(texts: DataFrame, size: int, shorter: Shorter | None) -> DataFrame:
    """lang, prefix, next and n for the phrases of ``size`` words in ``texts``
    (lang, text) whose parts may be frequent."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(size, shorter)
        for batch in batches:
            for part in text_slices(batch):
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                    counter.add(lang, text)
                if counter.buffered >= BUFFERED_WORDS:
                    yield counter.stripes()
        if counter.buffered:
            yield counter.stripes()

    stripes = texts.mapInArrow(count_batches, "lang string, prefix string, slice int, next array<string>, times array<long>")
    key = ["lang", "prefix", "slice"]
    # Stripes are shuffled whole and merged where they meet.
    met = stripes.repartition(*key).select(*key, F.inline(F.arrays_zip("next", "times")))
    return met.groupBy(*key, "next").agg(F.sum("times").alias("n")).drop("slice")


def _frequent(phrases: DataFrame, size: int, total: int) -> Shorter:
    """What tasks need to know of the frequent ``phrases`` of ``size`` words."""
    hashed = phrases.select("n", _phrase_hash(F.col("lang"), F.split("phrase", " "), size).alias("h"))
    hot = hashed.where(F.col("n") * FREQUENT_SHARE >= total).select("h").toArrow()["h"].to_numpy().view(np.uint64)
    return Shorter(ship_filter(hashed.select("h"), "phrases"), hot)


def collocations(docs: DataFrame, longest: int = 4, min_count: int = 30, explained: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language, of 2 to ``longest`` words that stand
    together in one piece of text at least ``min_count`` times.

    A phrase's score is floor(2,000,000 * a / (l + r)): a counts the phrase, l and r
    its two parts, at the cut where the score is lowest (of equals, the first). A
    phrase is left out if a longer frequent one that contains it has ``explained``
    percent of its count. Equal scores are ordered by a, then by phrase.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    Null texts hold no words; a null language is ``und``. Other columns of ``docs``
    are ignored, repeated rows all count, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = written(count_phrases(texts, 1, None), "phrases")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    sizes = []
    for size in range(1, longest + 1):
        counted = words if size == 1 else count_phrases(texts, size, shorter)
        phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "next")
        frequent = counted.where(F.col("n") >= min_count).select("lang", "prefix", phrase.alias("phrase"), F.lit(size).alias("words"), "n")
        sizes.append(written(frequent, "phrases"))
        shorter = _frequent(sizes[-1], size, total) if size < longest else None
    phrases = sizes[0]
    for more in sizes[1:]:
        phrases = phrases.union(more)

    # A phrase inside a longer one is also inside one of a single word more, which is no rarer.
    without_first = F.substring("phrase", F.locate(" ", F.col("phrase")) + 1, F.length("phrase"))
    longer = phrases.where("words > 2").select("lang", "n", F.explode(F.array("prefix", without_first)).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    candidates = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    own = candidates.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < explained * F.col("a"), F.lit(True)))

    parts = phrases.where(F.col("words") < longest)
    cuts = own.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).select("lang", "phrase", "a", F.struct(score, "k", "l", "r").alias("cut"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
