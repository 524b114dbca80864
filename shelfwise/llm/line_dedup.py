"""Removal of lines that an earlier line of the corpus nearly repeats.

An exact set-similarity join over the lines' word shingles. With all shingles in one
order, two lines that are similar enough must share one of their first few. The order
of their hashes will do while few lines share each. Lines that share one with a crowd
are paired anew, with their shingles ordered from rare to common. Pairs pass a length,
a positional and a bitmap filter, and the Jaccard similarity of the rest is verified
on all their shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import remove, written

LINE = ["doc_id", "line"]
# 128 bits of a line: each shingle flips one. Lines whose bits differ in n places
# differ in n shingles at least.
BITS = ["low", "high"]
# So much room that a rounded product never asks for a shingle too many.
SLACK = 1e-9
SPACE = r"\s\x1c-\x1f"


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, line (from 0) and text of all lines that have a word."""
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
    return lines.where(F.col("text").rlike(f"(?U)[^{SPACE}]"))


def _with_shingles(lines: DataFrame, width: int) -> DataFrame:
    """``lines`` with ``all``, the sorted hashes of their distinct runs of ``width``
    words, in lower case, instead of the text. A line of fewer words is one run."""
    others = [c for c in lines.columns if c != "text"]
    # Spark splits at a single character much faster than at a pattern. Most
    # characters are from " " to "~", and are passed over at the first test.
    spaced = F.regexp_replace(F.lower("text"), f"(?U)[[^ -~]&&[{SPACE}]]", " ")
    split = lines.select(*others, F.array_remove(F.split(spaced, " "), "").alias("words"))
    hashed = split.select(*others, F.transform("words", lambda word: F.xxhash64(word)).alias("words"))
    runs = F.greatest(F.size("words") - (width - 1), F.lit(1))
    zipped = hashed.select(*others, F.arrays_zip(*[F.slice("words", i + 1, runs).alias(f"w{i}") for i in range(width)]).alias("runs"))
    # A column used twice is computed first, in compiled code; within transform it wouldn't be.
    hashes = F.when(F.size("runs") > 0, F.transform("runs", lambda run: F.xxhash64(*[run[f"w{i}"] for i in range(width)])))
    return zipped.select(*others, F.sort_array(F.array_distinct(hashes)).alias("all"))


def _first(hashes: Column, share: float) -> Column:
    """As many of a line's shingles as can be absent from a line of similarity
    ``share``, and one more."""
    size = F.size(hashes)
    return F.slice(hashes, F.lit(1), (size - F.ceil(size * share - SLACK) + 1).cast("int"))


def _bits(hashes: Column) -> list[Column]:
    """The line's ``BITS``. The sign of a hash says in which of both it flips one."""

    def flipped(negative: bool) -> Column:
        def flip(bits: Column, h: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))
            return F.when((h < 0) == F.lit(negative), bits.bitwiseXOR(bit)).otherwise(bits)

        return F.aggregate(hashes, F.lit(0).cast("long"), flip)

    return [flipped(negative).alias(name) for name, negative in zip(BITS, (True, False), strict=True)]


def _texts(places: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``LINE`` and ``all`` shingles of the lines at ``places``, which are read again."""
    places = written(places.select(*LINE).distinct(), "places")
    held = _lines(docs.join(places.select("doc_id").distinct(), "doc_id", "left_semi")).join(places, LINE, "left_semi")
    shingles = written(_with_shingles(held, width), "shingles")
    remove(places)
    return shingles


def _from_rare_to_common(lines: DataFrame, share: float) -> DataFrame:
    """A row for each of the first shingles of ``lines`` by their counts that several
    of them have: ``LINE``, ``size``, ``BITS``, ``at``, ``h`` and ``n`` as in :func:`_entries`."""
    each = lines.select(*LINE, F.explode("all").alias("h"))
    counts = each.groupBy("h").agg(F.count("*").alias("n"))
    ordered = each.join(counts, "h").groupBy(*LINE).agg(F.sort_array(F.collect_list(F.struct("n", "h"))).alias("all"))
    first = ordered.select(*LINE, F.size("all").alias("size"), *_bits(F.col("all.h")), _first(F.col("all"), share).alias("set"))
    return first.select(*LINE, "size", *BITS, F.posexplode("set").alias("at", "x")).select(*LINE, "size", *BITS, "at", "x.h", "x.n").where("n > 1")


def _may_be_in(hashes: DataFrame, value: Column | None = None, most_bits: int = 27) -> Column:
    """Whether ``value``, or else column ``h``, may be in column ``h`` of ``hashes``: never
    false for one of them, and never null.
    A bit set of at most 2 ** ``most_bits`` bits (16 MB) that Spark sends to all tasks."""
    bits = min(max((32 * hashes.count()).bit_length(), 16), most_bits)

    def place(h: Column) -> tuple[Column, Column]:
        slot = F.shiftrightunsigned(h, 64 - bits)
        return F.shiftrightunsigned(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))

    word, bit = place(F.col("h"))
    found = hashes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("set")).toArrow()
    filled = np.zeros(1 << bits - 6, np.int64)
    filled[found["word"].to_numpy()] = found["set"].to_numpy()
    row = pa.table({"filled": pa.ListArray.from_arrays(pa.array([0, len(filled)], pa.int32()), pa.array(filled))})
    word, bit = place(F.col("h") if value is None else value)
    return F.coalesce(F.get(hashes.sparkSession.createDataFrame(row).scalar(), word.cast("int")).bitwiseAND(bit) != 0, F.lit(False))


def _kinds(lines: DataFrame) -> DataFrame:
    """The first of all ``lines`` of equal sets, and ``n``, how many there are."""
    counts = lines.groupBy("size", "key").agg(F.count("*").alias("n"))
    copied = written(counts.where("n > 1").select(F.col("key").alias("h")), "copied")
    # Most lines have no equal, and need not be shuffled with their sets.
    may_have_equals = _may_be_in(copied, F.col("key"))
    alone = lines.where(~may_have_equals).withColumn("n", F.lit(1).cast("long"))
    others = lines.where(may_have_equals).groupBy("size", "key").agg(F.min(F.struct(*LINE, *BITS, "set")).alias("first"), F.count("*").alias("n"))
    kinds = written(alone.unionByName(others.select("size", "key", "n", "first.*")), "kinds")
    remove(copied)
    return kinds


def _entries(kinds: DataFrame, docs: DataFrame, share: float, width: int, crowd: int) -> DataFrame:
    """A row for each of a line's first shingles that is among the first of another:
    ``LINE``, ``size``, how many shingles the line has, its ``BITS``, ``at``, the
    shingle's place in the line's order, ``h``, and ``n``: no more rows have that h."""
    # Most shingles occur once, and are left out of all that follows.
    counts = kinds.select(F.explode("set").alias("h")).groupBy("h").agg(F.count("*").alias("n"))
    shared = written(counts.where("n > 1"), "shared")
    each = kinds.select(*LINE, "size", *BITS, F.posexplode("set").alias("at", "h"))
    entries = written(each.where(_may_be_in(shared)).join(shared, "h").select(*LINE, "size", *BITS, "at", "h", "n"), "entries")
    # Lines that are similar and share a crowded shingle are both among these.
    crowded = _texts(entries.where(F.col("n") > crowd), docs, width)
    # Another hash, since their shingles have another order.
    again = _from_rare_to_common(crowded, share).withColumn("h", F.xxhash64("h"))
    both = written(entries.where(F.col("n") <= crowd).unionByName(again), "entries")
    remove(shared, entries, crowded)
    return both


def _candidates(later: DataFrame, earlier: DataFrame, share: float) -> DataFrame:
    """Pairs (a before b) that share a prefix shingle and could be similar."""
    a, b = F.col("a.size"), F.col("b.size")
    needed = F.ceil((a + b) * (share / (1 + share)) - SLACK)
    left = F.least(a - F.col("a.at"), b - F.col("b.at"))
    unlike = sum(F.bit_count(F.col(f"a.{x}").bitwiseXOR(F.col(f"b.{x}"))) for x in BITS)
    return (
        later.select("h", F.struct(*LINE, "size", "at", *BITS).alias("b"))
        .join(earlier.select("h", F.struct(*LINE, "size", "at", *BITS).alias("a")), "h")
        .where(F.struct("a.doc_id", "a.line") < F.struct("b.doc_id", "b.line"))
        .where((F.least(a, b) >= F.greatest(a, b) * share - SLACK) & (left >= needed))
        .where(unlike <= a + b - 2 * needed)
        .select(F.struct("a.doc_id", "a.line").alias("a"), F.struct("b.doc_id", "b.line").alias("b"))
        .distinct()
    )


def _similar(pairs: DataFrame, docs: DataFrame, share: float, width: int) -> DataFrame:
    """doc_id and line of each b that is similar to some a, with the earliest such a."""
    pairs = written(pairs, "pairs")
    shingles = _texts(pairs.select("a.*").union(pairs.select("b.*")), docs, width)
    held = shingles.select(F.struct(*LINE).alias("place"), "all")
    both = pairs.join(held.select(F.col("place").alias("a"), F.col("all").alias("x")), "a")
    both = both.join(held.select(F.col("place").alias("b"), F.col("all").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    alike = both.where(common >= (F.size("x") + F.size("y") - common) * share - SLACK)
    near = written(alike.groupBy("b").agg(F.min("a").alias("like")).select("b.doc_id", "b.line", "like"), "near")
    remove(pairs, shingles)
    return near


def repeated_lines(docs: DataFrame, share: float = 0.8, width: int = 5, crowd: int = 1000) -> DataFrame:
    """Lines for which an earlier line, by doc_id and place, has a Jaccard
    similarity of ``share`` or more over shingles of ``width`` words: doc_id,
    line (from 0), like_doc_id and like_line, such an earlier line.

    A line of fewer words is one shingle, so it repeats only lines of the same
    words; a line without a word is never a repeat. Rows without a
    doc_id or a text have no lines here. A doc_id should name one row.
    ``crowd`` affects the speed only: lines that share one of their first shingles
    with more than so many others have them ordered by their counts.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    hashed = _with_shingles(_lines(docs), width)
    every = F.col("all")
    lines = hashed.select(*LINE, F.size(every).alias("size"), F.xxhash64(every).alias("key"), *_bits(every), _first(every, share).alias("set"))
    lines = written(lines, "lines")
    # Lines of equal sets act as one, their first.
    kinds = _kinds(lines)
    keys = written(lines.select(*LINE, "size", "key"), "keys")
    remove(lines)
    # Of a pair that isn't equal, the smaller set has 1 / (1 - share) shingles or more, less one.
    unequal = kinds.where(F.col("size") + 1 >= 1 / (1 - share) - SLACK if share < 1 else F.lit(False))
    entries = _entries(unequal, docs, share, width, crowd)
    # Most repeats resemble the first line that has their shingle; only lines
    # that don't are compared with all others.
    heads = entries.groupBy("h").agg(F.min(F.struct(*LINE, "size", "at", *BITS)).alias("x")).select("h", "x.*")
    near = _similar(_candidates(entries, heads, share), docs, share, width)
    # Where only two lines have a shingle, the second has been compared with the first.
    several = entries.where("n > 2")
    open_lines = several.join(near.select(*LINE), LINE, "left_anti")
    others = _similar(_candidates(open_lines, several, share), docs, share, width)
    remove(entries)
    like = near.union(others).select(*LINE, "like")
    # Only kinds of several lines, or like an earlier one, have repeats.
    repeats = kinds.select("size", "key", "n", *LINE).join(like, LINE, "left").where("n > 1 or like is not null")
    repeats = repeats.select("size", "key", F.struct(*LINE).alias("first"), "like")
    earlier = F.coalesce("like", F.when(F.struct(*LINE) != F.col("first"), F.col("first")))
    found = (
        keys.join(repeats, ["size", "key"])
        .select(*LINE, earlier.alias("like"))
        .where(F.col("like").isNotNull())
        .select(*LINE, F.col("like.doc_id").alias("like_doc_id"), F.col("like.line").alias("like_line"))
    )
    found = written(found, "found")
    remove(keys, kinds, near, others)
    return found


def drop_repeated_lines(docs: DataFrame, share: float = 0.8, width: int = 5) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds, and with
    ``removed_lines`` and ``repeated_from``, the doc_ids that hold the earlier
    lines. Every row stays, if need be with an empty text; a null text stays null."""
    found = repeated_lines(docs, share, width)
    gone = written(
        found.groupBy("doc_id").agg(F.collect_set("line").alias("_gone"), F.collect_set("like_doc_id").alias("repeated_from")), "removed"
    )
    remove(found)
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    text = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    docs = docs.drop("removed_lines", "repeated_from")
    # The texts of documents that lose no line need not be shuffled.
    may_lose = _may_be_in(gone.select(F.xxhash64("doc_id").alias("h")), F.xxhash64(F.col("doc_id").cast("long")))
    whole = docs.where(~may_lose)
    return (
        docs.where(may_lose)
        .join(gone, "doc_id", "left")
        .unionByName(whole, allowMissingColumns=True)
        .withColumn("_lines", F.when(F.col("_gone").isNotNull(), lines))
        .withColumn("text", F.when(F.col("_gone").isNotNull(), text).otherwise(F.col("text")))
        .withColumn("removed_lines", F.coalesce(F.size("_gone"), F.lit(0)))
        .withColumn("repeated_from", F.coalesce("repeated_from", F.array().cast("array<bigint>")))
        .drop("_gone", "_lines")
    )
