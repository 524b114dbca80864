"""Spelling variants and phrases against plain versions over all pairs and runs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import collocations, spelling
from tests.llm.conftest import frame


def one_letter_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))) for _ in range(400)}
    words |= {"x" * 30_000, "x" * 29_999, "x" * 14_000 + "y" + "x" * 15_999, "chainaa", "chainab", "chainbb", "chaincbb"}
    counts = {w: rng.choice([1, 2, 2, 3, 5, 9, 20]) for w in sorted(words)}
    counts |= {"chainaa": 1, "chainab": 2, "chainbb": 4, "chaincbb": 8}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(counts) and set(rows) == plain_variants(counts)
    assert {r[2] for r in rows if r[0].startswith("chain")} == {"chaincbb"}


def test_words_are_runs_of_latin_letters(spark):
    docs = frame(spark, ["Étude étude ÉTUDE; don't", "Étude-Words words_WORDS9words", None, "", "中文 words", "étudé"] * 2)
    found = {r.word: r.n for r in spelling.count_words(docs, min_letters=5, min_count=3).collect()}
    # Only A-Z is lower-cased, so the accented capital stays a letter of its own.
    assert found == {"Étude": 6, "words": 10}


def test_no_words_have_no_variants(spark):
    assert spelling.group_variants(spelling.count_words(frame(spark, [None, "a b"]))).count() == 0


LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows: list[tuple], least: int, top: int) -> set[tuple]:
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                found[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            longer[i : i + size]
            for longer, b in frequent.items()
            for size in range(2, len(longer))
            for i in range(len(longer) - size + 1)
            if 100 * b >= 80 * f[longer[i : i + size]]
        }
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("buffered", [500, 2_500_000])
def test_phrases_equal_a_plain_count(spark, texts, monkeypatch, buffered):
    monkeypatch.setattr(collocations, "BUFFERED_WORDS", buffered)
    monkeypatch.setattr(collocations, "FREQUENT_SHARE", 20)
    rng = random.Random(4)
    made = [" ".join(rng.choice(["New", "york", "city\t", "a.", "a", "É", "　", "hall,", "x\x0by"]) for _ in range(120)) for _ in range(60)]
    rows = [(rng.choice([None, "en", "fr"]), text) for text in made + texts]
    docs = spark.createDataFrame([(lang, t, 1, "extra") for lang, t in rows], "lang string, text string, n int, phrase string")
    found = collocations.collocations(docs.repartition(3), min_count=10, top=50).collect()
    want = plain_phrases(rows, 10, 50)
    assert len(found) == len(want) > 100 and {tuple(r) for r in found} == want


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(frame(spark, ["a b"]).limit(0)).count() == 0
    assert collocations.collocations(frame(spark, [None, "", "once only"])).count() == 0
