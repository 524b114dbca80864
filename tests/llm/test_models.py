"""Language labels by held-out accuracy; backoff scores by sums and a plain count."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import jobs, katz, language
from tests.conftest import tables_dir
from tests.llm.conftest import frame


def test_held_out_languages(spark):
    folder = tables_dir("sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang", "text")
    found = jobs.document_languages(spark, folder).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL AND lang_pred != 'und'")
    rows = found.select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 100


def test_texts_that_switch_languages_are_labelled_in_pieces():
    one, two = "the cat and the dog with them ", "der hund und die katze mit ihnen "
    model = language.fit([(one * 10, "en"), (two * 10, "de")] * 40)
    spans = language.Tagger(model).tag([one * 3 + two * 3])[2].to_pylist()[0]
    assert [s["lang"] for s in spans] == ["en", "de"]
    assert abs(spans[1]["first_word"] - 21) <= 1


def test_text_without_spaces_counts_as_a_whole():
    one, two = "thecatandthedogwiththem", "derhundunddiekatzemitihnen"
    model = language.fit([(one * 10, "en"), (two * 10, "de")] * 40)
    lang, score, spans = language.Tagger(model).tag([one * 2 + two * 20, f"{one * 9} {two * 9}"])
    assert lang[0].as_py() == "de" and 0.8 < score[0].as_py() < 1
    assert spans.to_pylist()[1] == [{"first_word": 0, "lang": "en"}, {"first_word": 1, "lang": "de"}]


def test_languages_of_long_texts_are_learned(spark):
    one, two = "the cat and the dog with them ", "le chat et le chien avec eux "
    rows = [(i, one * 20, "en") for i in range(40)] + [(100 + i, two * 1000, "fr") for i in range(30)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), longest=2_000)
    found = language.identify_languages(frame(spark, [two * 3, two * 1000, one * 3]), model).orderBy("doc_id")
    assert [r.lang_pred for r in found.collect()] == ["fr", "fr", "en"]


def test_texts_without_letters_have_no_language(spark, docs):
    model = language.fit([("some words here", "en"), ("andere worte hier", "de")] * 5)
    odd = frame(spark, [None, "", " ", "123 !?", "words"])
    assert [r.lang_pred for r in language.identify_languages(odd, model).orderBy("doc_id").collect()][:4] == ["und"] * 4
    rows = language.identify_languages(docs, model).collect()
    assert all(0 <= r.lang_score <= 1 for r in rows) and len(rows) == docs.count()
    untaught = language.learn(odd)
    assert {r.lang_pred for r in language.identify_languages(odd, untaught).collect()} == {"und"}


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def test_base_scores_equal_a_plain_count(docs, texts):
    learned = {i for i in range(1, len(texts) + 1) if i % 3}
    count = Counter(t for i in learned for t in tokens(texts[i - 1]))
    total = sum(count.values())
    rows = katz.score_texts(docs.withColumn("trains", F.col("doc_id") % 3 != 0), "trains", part_bytes=20_000).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id - 1])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in own))
        assert r.score < 0


def test_scores_do_not_depend_on_the_number_of_partitions(docs):
    marked = docs.withColumn("trains", F.col("doc_id") % 3 != 0)
    one, many = ({r.doc_id: r.score for r in katz.score_texts(marked, "trains", part_bytes=n).collect()} for n in (1 << 30, 5_000))
    assert one == pytest.approx(many, rel=1e-5)


def plain_scores(texts: list[str | None], learned: set[int]) -> list[float]:
    """Every text's score from counts in dictionaries."""
    own = [tokens(t) for t in texts]
    words = Counter(t for i in learned for t in own[i])
    pairs = Counter(p for i in learned for p in zip([None, *own[i]], own[i], strict=False))
    of_word, of_pair = (katz.discounts(np.bincount([min(n, 7) for n in c.values()], minlength=8)[:7]) for c in (words, pairs))

    def kept(n: int, by_count: np.ndarray) -> float:
        return n * by_count[n] if n <= katz.RARE else n

    spare = sum(words.values()) - sum(kept(n, of_word) for n in words.values())
    chance = {w: kept(n, of_word) / sum(words.values()) for w, n in words.items()}
    total, left, seen = Counter(), Counter(), Counter()
    for (h, w), n in pairs.items():
        total[h] += n
        left[h] += n - kept(n, of_pair)
        seen[h] += chance[w]

    def score(h, w) -> float:
        full = left[h] < 1e-9
        if n := pairs[h, w]:
            return math.log10(kept(n, of_pair) / (total[h] + full))
        return math.log10((1 if full else left[h]) / (total[h] + full) / (1 - seen[h]) * chance.get(w, spare / sum(words.values())))

    return [sum(score(h, w) for h, w in zip([None, *t], t, strict=False)) for t in own]


def test_a_frequent_history_is_spread_and_scored_exactly(spark, monkeypatch):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"the w{int(n)}" for n in rng.zipf(1.3, 400) % 20_000) for _ in range(60)]
    tables = {}
    stored = katz.written
    monkeypatch.setattr(katz, "written", lambda df, label: tables.setdefault(label, stored(df, label)))
    marked = frame(spark, texts).withColumn("trains", F.col("doc_id") % 3 != 0)
    scores = {r.doc_id: r.score for r in katz.score_texts(marked, "trains", part_bytes=10_000).collect()}
    want = plain_scores(texts, {i for i in range(len(texts)) if (i + 1) % 3})
    assert scores == pytest.approx(dict(enumerate(want, 1)), rel=1e-6)
    size = F.length(F.to_json(F.struct("*")))
    largest, every = tables["pairs"].agg(F.max(size), F.sum(size)).first()
    assert largest < every / 10


def test_the_words_after_a_history_sum_to_one():
    rng = np.random.default_rng(0)
    chance = rng.dirichlet(np.ones(50))
    history, word = np.repeat([7, 9], 50), np.tile(np.arange(50), 2)
    learned = np.where(rng.random(100) < 0.4, rng.integers(1, 9, 100), 0)
    scores = 10 ** katz.pair_scores(history, word, np.tile(chance, 2), learned, katz.discounts(np.bincount(learned, minlength=9)[:7]))
    assert scores[:50].sum() == pytest.approx(1) and scores[50:].sum() == pytest.approx(1)


def test_scoring_an_empty_table(spark):
    assert katz.score_texts(frame(spark, ["x"]).limit(0).withColumn("trains", F.lit(True)), "trains").count() == 0
    alone = katz.score_texts(frame(spark, ["x y", None]).withColumn("trains", F.lit(None).cast("boolean")), "trains")
    assert [r.n_known for r in alone.collect()] == [0, 0]
