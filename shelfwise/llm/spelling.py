"""Spelling variants: groups of words that differ by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such an edit spares one of the two halves of a word, and one half of
the half that it hits. So a word is cut into two chunks, and each of these in
two again; the part that the edit may have hit is left out, and the rest is
looked up among the pieces that other words hold at the same places, or one
place further on after an insertion. Pairs found this way are then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import written

LETTERS = "[a-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs in all texts,
    with A-Z in lower case, for words of enough letters and occurrences.

    Null and empty texts hold no words. Columns other than ``text`` are ignored."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).where(F.char_length("word") >= min_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _without_quarter(word: Column, letters: Column, shift: int) -> Column:
    """For each quarter of a word of ``letters`` letters, what stands before and
    after it. With ``shift`` 1 the quarter holds one letter more."""
    rows = []
    for i in range(4):
        start, end = ((letters * j / 4).cast("int") for j in (i, i + 1))
        before, after = F.substring(word, F.lit(1), start), F.substring(word, end + 1 + shift, letters)
        rows.append(F.struct(start.alias("start"), F.xxhash64(letters, F.lit(i), before, after).alias("rest")))
    return F.array(*rows)


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words (distinct ``word``, with ``n``) that one letter tells
    apart, each once: word, n, other, other_n. The longer word is the other."""
    letters = F.char_length("word")
    chunks = words.select("word", "n", F.inline(_without_quarter(F.col("word"), letters, 0)))
    same = chunks.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "rest", F.lit(0).alias("longer"))
    longer = words.select(
        F.col("word").alias("other"),
        F.col("n").alias("other_n"),
        F.explode(_without_quarter(F.col("word"), letters - 1, 1).getField("rest")).alias("rest"),
        F.lit(1).alias("longer"),
    )
    found = chunks.join(same.union(longer), "rest").where("longer = 1 or word < other")
    near = found.where(F.levenshtein("word", "other", 1) == 1)
    # A letter inserted between two quarters leaves both out in turn: keep the first.
    tails = F.substring("word", F.col("start") + 1, F.char_length("word")), F.substring("other", F.col("start") + 1 + F.col("longer"), F.char_length("other"))
    return near.where((F.col("start") == 0) | (tails[0] != tails[1])).select("word", "n", "other", "other_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends, for
    all rows of ``forms`` (distinct word, form), which must not run in circles.

    Each round doubles the steps that every word has taken."""
    steps = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        taken = written(steps.join(onward, "root", "left"), "forms")
        steps = taken.select("word", F.coalesce("further", "root").alias("root"))
        if taken.where("further is not null").isEmpty():
            return steps


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word's usual form: of all near words the one that occurs most (of
    equals, the first in code-point order), if it occurs at least ``times`` (2 or
    more) as often as the word itself.

    ``words`` holds distinct ``word`` with their counts ``n``; the result adds
    form and form_n (null without such a form), n_near, the number of near words,
    and root, where following forms from word to word ends (the word itself if it
    has no form). Without words it is empty.
    """
    words = written(words.select("word", "n"), "words")
    pairs = near_pairs(words)
    ways = F.array(
        F.struct("word", F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")).alias("near")),
        F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("less"), F.col("word").alias("form")).alias("near")),
    )
    near = pairs.select(F.inline(ways)).groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    found = written(found, "variants")
    roots = last_forms(found.where("form is not null"))
    rooted = found.join(roots, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
