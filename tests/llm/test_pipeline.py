"""The whole preparation of a small corpus, document by document."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from tests.llm.conftest import made_up_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prepare(spark, texts: dict[int, tuple], items: list[str]) -> dict:
    folder = tempfile.mkdtemp(prefix="shelfwise-corpus-")
    rows = [(i, text, lang, None, len(text or "")) for i, (text, lang) in texts.items()]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}


def test_each_stage_takes_what_it_should(spark):
    rng = random.Random(11)
    clean = {i: made_up_text(rng, 60, 3) for i in range(30)}
    shared, item = made_up_text(rng, 40), made_up_text(rng, 30)
    texts = {i: (text, "en" if i % 2 else None) for i, text in clean.items()}
    texts |= {
        50: (clean[3], "en"),  # an exact copy
        51: (f"{made_up_text(rng, 80)} {item} {made_up_text(rng, 80)}", "en"),  # holds a benchmark item
        52: (None, "en"),
        53: ("", None),
        54: ("12 34 !?", "en"),
        55: (f"{made_up_text(rng, 90)}\n{shared}", "en"),
        56: (f"{made_up_text(rng, 90)}\n{shared}", None),  # repeats a line
    }
    found = prepare(spark, texts, [item])
    assert set(clean) | {55, 56} <= set(found)
    assert not {51, 52, 53, 54} & set(found)
    assert 50 not in found or found[50].text == ""  # its lines are repeats
    assert {found[i].text for i in clean} == set(clean.values())
    assert found[55].text == texts[55][0] and found[56].text == texts[56][0].split("\n")[0]
    assert found[56].n_chars == len(found[56].text)
    assert all(r.lang == "en" and len(r.token_ids) > 0 for r in found.values() if r.text)


def test_a_corpus_without_languages_stays(spark):
    rng = random.Random(12)
    texts = {i: (made_up_text(rng, 50), None) for i in range(20)} | {30: ("123", None)}
    assert set(prepare(spark, texts, ["none of these words"])) == set(range(20))
    assert prepare(spark, {1: (None, None)}, ["x"]) == {}
