"""Byte-pair encoding and decoding of whole texts.

The corpus's frequent words are encoded once and compiled into a transducer
(``lexicon``) that every task maps into memory. A word outside it is merged
pair by pair as the vocabulary's merge ranks say, which gives the same ids.
The vocabulary file is one of the tokenizers library: byte-level symbols, a
word-end mark, lower-cased text, white space dropped.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.lexicon import Lexicon, compile_lexicon
from shelfwise.llm.shared import ship_file, text_slices

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# str.split() also splits at these four separators, which the vocabulary keeps.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACE = re.compile("[^\\S\x1c-\x1f]+")
# A task keeps the ids of this many distinct words at most, and then starts anew.
REMEMBERED_WORDS = 400_000
# Larger than any id; and the rank of two tokens that never join.
PAIR_BASE = 1 << 24
NO_PAIR = 1 << 40


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Encodes single words exactly as the vocabulary file's merges say."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.text, ids, end = text, model["vocab"], model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.bytes = {c: b for b, c in enumerate(symbols)}
        self.first = np.array([ids[c] for c in symbols])
        self.last = np.array([ids[c + end] for c in symbols])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.joined = np.array([ids[a + b] for a, b in merges])
        pairs = np.array([ids[a] * PAIR_BASE + ids[b] for a, b in merges])
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        names = {i: t for t, i in (ids | self.special).items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        self._library = None

    def words(self, chunk: str) -> list[str]:
        """The normalized words of a run of text without white space."""
        # Below U+0300 text is composed already; U+0130 alone gains a mark in lower case.
        if chunk.isascii() or (max(chunk) < "\u0300" and "\u0130" not in chunk):
            if chunk.isalpha():
                return [chunk.lower()]
            if chunk[:-1].isalpha() and chunk[-1] in ".,":
                return [chunk[:-1].lower(), chunk[-1]]
            return WORDS.findall(chunk.lower())
        if self._library is None:  # rarer scripts: the library's own Unicode tables decide
            from tokenizers import Tokenizer

            self._library = Tokenizer.from_str(self.text)
        pieces = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(chunk))
        return [bytes(self.bytes[c] for c in piece).decode() for piece, _ in pieces]

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """Each word's ids: join its best-ranked pair of neighbours until none is left.

        Words of like length take each step together, those of over 32 bytes alone."""
        raw = [w.encode() for w in words]
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        order = np.argsort(size, kind="stable")
        long = int((size <= 32).sum())
        for group in [*(order[i : min(i + 4096, long)] for i in range(0, long, 4096)), *order[long:, None]]:
            for i, ids in zip(group, self._merge_together([raw[i] for i in group], size[group]), strict=True):
                out[i] = ids
        return out

    def _merge_together(self, raw: list[bytes], size: np.ndarray) -> list[np.ndarray]:
        n, width = len(raw), int(size.max()) + 1
        ids = np.full((n, width), -1, np.int64)
        filled = np.arange(width) < size[:, None]
        ids[filled] = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        rows = np.arange(n)
        ids[rows, size - 1] = self.last[np.frombuffer(bytes(w[-1] for w in raw), np.uint8)]
        after = np.tile(np.arange(1, width + 1), (n, 1)).clip(max=width - 1)
        before = np.tile(np.arange(-1, width - 1), (n, 1)).clip(min=0)
        rank = np.full((n, width), NO_PAIR)
        rank[:, :-1] = self._rank(ids[:, :-1], ids[:, 1:])
        while True:
            at = (rank if len(rows) == n else rank[rows]).argmin(axis=1)
            best = rank[rows, at]
            live = best < NO_PAIR
            rows, at, best = rows[live], at[live], best[live]
            if not len(rows):
                break
            gone = after[rows, at]
            then = after[rows, gone]
            ids[rows, at] = self.joined[best]
            ids[rows, gone] = -1
            rank[rows, gone] = NO_PAIR
            after[rows, at] = then
            before[rows, then] = at
            rank[rows, at] = self._rank(ids[rows, at], ids[rows, then])
            left = before[rows, at]
            rank[rows, left] = np.where(left < at, self._rank(ids[rows, left], ids[rows, at]), rank[rows, left])
        kept = ids >= 0
        flat, ends = ids[kept].astype(np.int32), np.cumsum(kept.sum(axis=1)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, NO_PAIR for those that never join."""
        pair = left * PAIR_BASE + right
        at = np.searchsorted(self.pairs, pair).clip(max=len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[at] == pair), self.pair_ranks[at], NO_PAIR)


@lru_cache(maxsize=2)
def _vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


class Encoder:
    """Turns texts into ids with a vocabulary and, if given, a lexicon."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.known: dict[str, bytes] = {}
        self.word_ids: dict[str, bytes] = {}

    def _learn(self, chunks: set[str]) -> None:
        """Remember the ids of runs of text between white space."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.word_ids.clear()
        chunks = chunks - self.known.keys()
        split = [(c, self.vocabulary.words(c)) for c in chunks]
        new = list({w for _, words in split for w in words} - self.word_ids.keys())
        found = self.lexicon.find([w.encode() for w in new]) if self.lexicon else [None] * len(new)
        unseen = [w for w, ids in zip(new, found, strict=True) if ids is None]
        self.word_ids.update((w, ids.astype(np.int32).tobytes()) for w, ids in zip(new, found, strict=True) if ids is not None)
        self.word_ids.update((w, ids.tobytes()) for w, ids in zip(unseen, self.vocabulary.merge(unseen), strict=True))
        of = self.word_ids
        self.known.update((c, of[words[0]] if len(words) == 1 else b"".join([of[w] for w in words])) for c, words in split)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """One list of ids for each text; null gives an empty list."""
        split = [self._split(t) if t else [] for t in texts]
        self._learn({w for words in split for w in words} - self.vocabulary.special.keys())
        known = self.known
        if any("<|" in t for t in texts if t):
            known = known | {t: np.int32(i).tobytes() for t, i in self.vocabulary.special.items()}
        rows = [b"".join([known[w] for w in words]) for words in split]
        ends = np.cumsum([0, *map(len, rows)]) // 4
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    def _split(self, text: str) -> list[str]:
        special = self.vocabulary.specials
        if special is not None and "<|" in text:
            return [w for i, part in enumerate(special.split(text)) for w in ([part] if i % 2 else split_space(part))]
        return split_space(text)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The ids' tokens with a space between them, as the library joins them."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.vocabulary.names.take(ids.values)), " ")


def split_space(text: str) -> list[str]:
    if SEPARATORS.search(text):
        return [w for w in SPACE.split(text) if w]
    return text.split()


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, size: int) -> list[str]:
    """The ``size`` most frequent normalized words of all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = _vocabulary(shared.value).words
        seen: Counter = Counter()

        def told() -> pa.RecordBatch:
            words: Counter = Counter()
            for chunk, n in seen.items():
                for word in split(chunk):
                    words[word] += n
            seen.clear()
            return pa.record_batch({"word": pa.array(words.keys(), pa.string()), "n": pa.array(words.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                seen.update(split_space(text.as_py() or ""))
                if len(seen) > REMEMBERED_WORDS:
                    yield told()
        yield told()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


def build_lexicon(docs: DataFrame, vocabulary_file: str, size: int = 65_536) -> str:
    """Compile the corpus's ``size`` most frequent words and ship the result to
    the executors; ``size`` bounds what passes through the driver."""
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = _vocabulary(f.read())
    words = frequent_words(docs, vocabulary, size)
    ids = vocabulary.merge(words)
    return ship_file(docs.sparkSession, "lexicon", compile_lexicon({w.encode(): i for w, i in zip(words, ids, strict=True)}))


def encode_documents(docs: DataFrame, vocabulary_file: str | None = None, lexicon: str | None = None, decode: bool = True) -> DataFrame:
    """Add ``token_ids`` (array<int>) and, with ``decode``, ``decoded`` (string) to ``docs``.

    ``lexicon`` is a name from :func:`build_lexicon`; the ids are the same
    without one. Null and empty texts give no ids and an empty decoded text.
    Earlier columns of the two names are replaced; all others stay.
    """
    spark: SparkSession = docs.sparkSession
    with open(vocabulary_file or vocabulary_path(), encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())  # one file of fixed size
    docs = docs.drop("token_ids", "decoded")
    added = StructType.fromDDL("token_ids array<int>" + ", decoded string" * decode)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_vocabulary(vocabulary.value), Lexicon(SparkFiles.get(lexicon)) if lexicon else None)
        for batch in batches:
            for part in text_slices(batch):
                ids = encoder.encode(part.column("text").to_pylist())
                more = [ids, encoder.decode(ids)] if decode else [ids]
                yield pa.RecordBatch.from_arrays([*part.columns, *more], [*part.schema.names, *added.names])

    return docs.mapInArrow(encode, StructType([*docs.schema, *added]))
