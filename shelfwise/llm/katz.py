"""Scores of texts under a word bigram model with Katz backoff.

Words become 64-bit hashes once. Counts are kept in tables partitioned by hash:
words first, then pairs by both of their words, so that a frequent word's pairs
are spread over all partitions. Each partition adds up what it holds of a history;
the few sums together normalise it exactly. Partitions exchange packed arrays, a
row for each block of texts, not a row for each word.

A pair seen ``c`` times after ``h`` has the probability ``d(c) * c / count(h)``
with the Good-Turing discount ``d``; what the discounts leave is spread over all
other words by their own, likewise discounted, probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import text_slices, written

# The end of a text, as a hash that no word has in common with it.
END = np.uint64(xxhash.xxh64_intdigest(b" end"))
# Counts up to this one are discounted.
RARE = 5


def discounts(times: np.ndarray) -> np.ndarray:
    """The Good-Turing factor for each count from 0 to RARE; ``times[r]`` is how
    many items were counted r times, up to RARE + 1. Where too few items were
    counted for a factor between 0 and 1, half a count is taken off."""
    out = np.ones(RARE + 1)
    end = (RARE + 1) * times[RARE + 1] / max(times[1], 1)
    for r in range(1, RARE + 1):
        moved = (r + 1) * times[r + 1] / max(times[r], 1) / r
        factor = (moved - end) / (1 - end) if end < 1 else 0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


def _factor(counts: np.ndarray, by_count: np.ndarray) -> np.ndarray:
    return np.where(counts <= RARE, by_count[np.minimum(counts, RARE)], 1.0)


def _times(counts: np.ndarray) -> np.ndarray:
    return np.bincount(counts[(counts > 0) & (counts <= RARE + 1)], minlength=RARE + 2)


def _packed(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on: the high bytes,
    mostly zero, then take hardly any room."""
    data = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8)
    return zstandard.compress(np.ascontiguousarray(data.T), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(data.T).view(kind).reshape(-1)


def _read(column: pa.Array, kind: type) -> list[np.ndarray]:
    return [_unpacked(x, kind) for x in column.to_pylist()]


def _parts(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)


def _pair_parts(history: np.ndarray, word: np.ndarray, parts: int) -> np.ndarray:
    mixed = history.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)
    return _parts(mixed * np.uint64(0xC2B2AE3D27D4EB4F), parts)


def _dealt(part: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each part and the places of its entries."""
    order = np.argsort(part, kind="stable")
    return [(int(part[at[0]]), at) for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(at)]


def _answered(answers: list[dict], name: str, part: np.ndarray, kind: type) -> np.ndarray:
    """What the parts answered, in the order of the entries that were dealt to them."""
    out = np.empty(len(part), kind)
    out[np.argsort(part, kind="stable")] = np.concatenate([_unpacked(a[name], kind) for a in sorted(answers, key=lambda a: a["part"])])
    return out


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts as numbers, a row for about 8 million characters: block, the number
    of its first text; words, the distinct hashes; code, each token's place among
    them; ends, each text's last token; trains, whether a text is learned from."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in text_slices(batch, chars=8_000_000):
                split = pc.ascii_split_whitespace(pc.fill_null(pc.ascii_lower(part.column("text")), ""))
                text, coded = np.asarray(pc.list_parent_indices(split)), split.flatten().dictionary_encode()
                names = coded.dictionary.to_pylist()
                known = np.fromiter((xxhash.xxh64_intdigest(w.encode()) for w in names), np.uint64, len(names))
                real = np.array([w != "" for w in names], bool)
                number = np.asarray(coded.indices)
                keep = real[number]
                size = np.bincount(text[keep], minlength=len(part)) + 1
                ends = np.cumsum(size)
                code = np.full(int(ends[-1]), len(known), np.int32)
                inner = np.ones(len(code), bool)
                inner[ends - 1] = False
                code[inner] = number[keep]
                yield pa.record_batch(
                    {
                        "block": [block],
                        "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        "trains": [_packed(np.asarray(part.column("trains").cast("int8")))],
                        "words": [_packed(np.append(known, END))],
                        "code": [_packed(code)],
                        "ends": [_packed(ends.astype(np.int64))],
                    }
                )
                block += len(part)

    schema = "block long, doc_ids array<long>, trains binary, words binary, code binary, ends binary"
    return docs.select(F.col("doc_id").cast("long"), "text", "trains").mapInArrow(encode, schema)


def _count_words(blocks: DataFrame, parts: int) -> DataFrame:
    """Training counts of every block's words and a number from 1 for each word, as
    (block, part, counts, ids); the first row of a part also has total, known and
    times for the part's words."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [_read(batch.column(n), k) for n, k in (("trains", np.int8), ("words", np.uint64), ("code", np.int32), ("ends", np.int64))]
            for block, trains, words, code, ends in zip(batch.column("block").to_pylist(), *columns, strict=True):
                counts = np.bincount(code, np.repeat(trains, np.diff(ends, prepend=0)), len(words)).astype(np.int64)
                part = _parts(words, parts)
                for p in np.unique(part).tolist():
                    own = part == p
                    yield pa.record_batch({"part": [p], "block": [block], "words": [_packed(words[own])], "counts": [_packed(counts[own])]})

    def count(rows: pa.Table) -> pa.Table:
        words, counts = _read(rows["words"], np.uint64), _read(rows["counts"], np.int64)
        known, place = np.unique(np.concatenate(words), return_inverse=True)
        total = np.zeros(len(known), np.int64)
        np.add.at(total, place, np.concatenate(counts))
        cuts = np.cumsum([len(w) for w in words])[:-1]
        first = np.arange(len(rows)) == 0
        times = _times(total)
        return pa.table(
            {
                "block": rows["block"],
                "part": rows["part"],
                "counts": pa.array([_packed(c) for c in np.split(total[place], cuts)], pa.binary()),
                "ids": pa.array([_packed(i) for i in np.split(1 + place * parts + rows["part"][0].as_py(), cuts)], pa.binary()),
                "total": pa.array(first * total.sum()),
                "known": pa.array(first * (total > 0).sum()),
                "times": pa.array([times.tolist() if f else [0] * len(times) for f in first], pa.list_(pa.int64())),
            }
        )

    asked = blocks.mapInArrow(ask, "part long, block long, words binary, counts binary")
    return asked.groupBy("part").applyInArrow(count, "block long, part long, counts binary, ids binary, total long, known long, times array<long>")


def score_texts(docs: DataFrame, trains: str, part_bytes: int = 32 << 20) -> DataFrame:
    """Base-10 log probabilities of all texts of ``docs`` (doc_id, text), learned
    from the rows for which the column ``trains`` is true.

    Tokens are words between ASCII white space, A-Z lower-cased, and then an end;
    a null or empty text is just an end. Returns doc_id, trains, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (add-one unigrams) and
    score (the backoff model), a row for each row of ``docs``. Words that training
    lacks share one probability. ``part_bytes`` of text make a table partition.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col(trains), F.lit(False)).alias("trains"))
    parts = max(1, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes)
    blocks = written(_blocks(docs), "blocks")
    counted = written(_count_words(blocks, parts), "words")
    sums = counted.agg(F.sum("total"), F.sum("known"), *(F.sum(F.get("times", F.lit(r))) for r in range(RARE + 2))).first()
    total, known = sums[0] or 0, sums[1] or 0
    times = np.array([x or 0 for x in sums[2:]])
    by_count = discounts(times)
    left = float((times[1 : RARE + 1] * np.arange(1, RARE + 1) * (1 - by_count[1:])).sum())
    spare = left or 1.0  # without rare words, one more token stands for all new ones
    mass = total + (spare if not left else 0.0)

    def word_chance(counts: np.ndarray) -> np.ndarray:
        """The probability of words with these training counts; of 0, that of all new words."""
        return np.where(counts > 0, _factor(counts, by_count) * counts, spare) / mass

    def collected(answers: DataFrame, name: str) -> DataFrame:
        return answers.groupBy("block").agg(F.collect_list(F.struct(*(c for c in answers.columns if c != "block"))).alias(name))

    whole = blocks.join(collected(counted.select("block", "part", "counts", "ids"), "answers"), "block")

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each block with its words' parts and counts, its tokens and texts' ends,
        and its distinct pairs: history, word, part and each token's place among them.
        The end of a text is also the history of the next one's first word."""
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                part = _parts(_unpacked(row["words"], np.uint64), parts)
                ids, counts = (_answered(row["answers"], n, part, np.int64) for n in ("ids", "counts"))
                code = _unpacked(row["code"], np.int32)
                pair, place = np.unique(np.roll(code, 1).astype(np.int64) * len(ids) + code, return_inverse=True)
                history, word = np.divmod(pair, len(ids))
                pairs = history, word, _pair_parts(ids[history], ids[word], parts), place
                yield row, part, ids, counts, code, _unpacked(row["ends"], np.int64), pairs

    names = ("history", "word", "uses", "learned")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's distinct pairs, for every partition, with the word's own count."""
        for row, _, ids, counts, _, ends, (history, word, part, place) in told(batches):
            trains = np.repeat(_unpacked(row["trains"], np.int8), np.diff(ends, prepend=0))
            learned = np.bincount(place, trains, len(word)).astype(np.int64)
            for p, at in _dealt(part):
                columns = ids[history[at]], ids[word[at]], counts[word[at]], learned[at]
                yield pa.record_batch({"part": [p], "block": [row["block"]], **{n: [_packed(c)] for n, c in zip(names, columns, strict=True)}})

    def count(rows: pa.Table) -> pa.Table:
        """A row for each block with its pairs' counts, the first also with the counts
        of counts; then rows with the histories' sums, for the parts of these words."""
        history, word, uses, learned = (np.concatenate(_read(rows[n], np.int64)) for n in names)
        order, new, counts = pair_counts(history, word, learned)
        each = np.empty(len(order), np.int64)
        each[order] = counts[np.cumsum(new) - 1]
        each = np.split(each, np.cumsum([len(_unpacked(x, np.int64)) for x in rows["learned"].to_pylist()])[:-1])
        own, sums, mass = history_sums(history[order][new], counts, word_chance(uses[order][new]))
        dealt = _dealt((own - 1) % parts)
        blank, none = [None] * len(rows), [None] * len(dealt)
        return pa.table(
            {
                "part": rows["part"].to_pylist() + [p for p, _ in dealt],
                "block": pa.array(rows["block"].to_pylist() + none, pa.int64()),
                "counts": pa.array([_packed(c) for c in each] + none, pa.binary()),
                "history": pa.array(blank + [_packed(own[at]) for _, at in dealt], pa.binary()),
                "sums": pa.array(blank + [_packed(sums[:, at]) for _, at in dealt], pa.binary()),
                "mass": pa.array(blank + [_packed(mass[at]) for _, at in dealt], pa.binary()),
                "times": pa.array([_times(counts).tolist()] + (blank + none)[1:], pa.list_(pa.int64())),
            }
        )

    def weigh(asked: pa.Table, found: pa.Table) -> pa.Table:
        """The totals and backoff weights of each block's words as histories."""
        ids = _read(asked["ids"], np.int64)
        history = np.concatenate([np.zeros(0, np.int64), *_read(found["history"], np.int64)])
        sums = np.concatenate([np.zeros((RARE + 1, 0), np.int64), *(x.reshape(RARE + 1, -1) for x in _read(found["sums"], np.int64))], axis=1)
        mass = np.concatenate([np.zeros(0), *_read(found["mass"], np.float64)])
        cuts = np.cumsum([len(i) for i in ids])[:-1]
        total, backoff = (np.split(x, cuts) for x in history_weights(np.concatenate(ids), history, sums, mass, pair_discounts))
        packed = {"total": [_packed(t) for t in total], "backoff": [_packed(b) for b in backoff]}
        return pa.table({"block": asked["block"], "part": asked["part"], **packed})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, part, _, counts, code, ends, (history, word, pair_part, place) in told(batches):
            learned = _answered(row["pairs"], "counts", pair_part, np.int64)
            weights = (_answered(row["histories"], n, part, k)[history] for n, k in (("total", np.int64), ("backoff", np.float64)))
            chance = _log_chance(learned, word_chance(counts)[word], *weights, pair_discounts)
            starts = np.concatenate([[0], ends[:-1]])
            plain = np.log10((counts + 1) / (total + known + 1))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "trains": pa.array(_unpacked(row["trains"], np.int8) > 0),
                    "n_tokens": ends - starts,
                    "n_known": np.add.reduceat((counts > 0)[code].astype(np.int64), starts),
                    "train_tokens": np.full(len(ends), total, np.int64),
                    "base_score": np.add.reduceat(plain[code], starts),
                    "score": np.add.reduceat(chance[place], starts),
                }
            )

    asked = whole.mapInArrow(ask, "part long, block long, " + ", ".join(f"{n} binary" for n in names))
    table = "part long, block long, counts binary, history binary, sums binary, mass binary, times array<long>"
    stored = written(asked.groupBy("part").applyInArrow(count, table), "pairs")
    sums = stored.agg(*(F.sum(F.get("times", F.lit(r))) for r in range(RARE + 2))).first()
    pair_discounts = discounts(np.array([x or 0 for x in sums]))
    found = stored.where("history IS NOT NULL").select("part", "history", "sums", "mass")
    words = counted.select("part", "block", "ids").groupBy("part")
    weights = words.cogroup(found.groupBy("part")).applyInArrow(weigh, "block long, part long, total binary, backoff binary")
    counts = stored.where("block IS NOT NULL").select("block", "part", "counts")
    return (
        whole.join(collected(counts, "pairs"), "block")
        .join(collected(weights, "histories"), "block")
        .mapInArrow(score, "doc_id long, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )


def pair_counts(history: np.ndarray, word: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the entries by history and word, which of them begin a pair,
    and how often each pair was learned."""
    order = np.lexsort((word, history))
    h, w = history[order], word[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (w[1:] != w[:-1])
    return order, new, np.bincount(np.cumsum(new) - 1, learned[order]).astype(np.int64)


def history_sums(history: np.ndarray, count: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What some distinct pairs add to their histories' weights: the histories;
    the pairs' total count and how many were counted 1 to RARE times; and the own
    probability of the words that were seen. Sums of separate pairs add up."""
    seen = count > 0
    own, at = np.unique(history[seen], return_inverse=True)
    count = count[seen]
    sums = [np.bincount(at, count, len(own)), *(np.bincount(at, count == r, len(own)) for r in range(1, RARE + 1))]
    return own, np.array(sums).astype(np.int64), np.bincount(at, chance[seen], len(own))


def history_weights(asked: np.ndarray, history: np.ndarray, sums: np.ndarray, mass: np.ndarray, by_count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The total and the backoff weight of each history in ``asked``, from all that
    :func:`history_sums` found; ``by_count`` are the pairs' discounts."""
    known, at = np.unique(np.concatenate([asked, history]), return_inverse=True)
    own = at[len(asked) :]
    total, *times = (np.bincount(own, x, len(known)).astype(np.int64) for x in sums)
    spare = sum(r * (1 - by_count[r]) * n for r, n in enumerate(times, 1))
    full = spare == 0  # nothing was discounted: one more token stands for all others
    total = total + full
    # A history that training lacks has no count of its own: all falls to the word.
    rest = (1 - np.bincount(own, mass, len(known))).clip(min=1e-12)
    return total[at[: len(asked)]], (np.where(full, 1.0, spare) / total / rest)[at[: len(asked)]]


def _log_chance(count: np.ndarray, own: np.ndarray, total: np.ndarray, backoff: np.ndarray, by_count: np.ndarray) -> np.ndarray:
    return np.log10(np.where(count > 0, _factor(count, by_count) * count / total, backoff * own))


def pair_scores(history: np.ndarray, word: np.ndarray, chance: np.ndarray, learned: np.ndarray, by_count: np.ndarray) -> np.ndarray:
    """log10 of P(word | history) for each entry of a table that is held in one
    place. Entries may repeat a pair; its count is the sum of ``learned``. All
    entries of a history must be there; ``chance`` is the word's own probability,
    ``by_count`` the pairs' discounts."""
    order, new, count = pair_counts(history, word, learned)
    h, own = history[order][new], chance[order][new].astype(np.float64)
    out = np.empty(len(order))
    out[order] = _log_chance(count, own, *history_weights(h, *history_sums(h, count, own), by_count), by_count)[np.cumsum(new) - 1]
    return out
