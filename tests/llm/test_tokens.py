"""Encoding against the vocabulary's own library, and packing as a round trip."""

from __future__ import annotations

import os

import numpy as np
import pytest

from shelfwise.llm import bpe, packing
from tests.conftest import tables_dir
from tests.llm.conftest import frame

ODD = [
    "It's DON'T we'll  x's 12345 3.14 !!! ...",
    "a\x1cb\x1dc \x85d　e \x00f",
    "été ｆｕｌｌ ǅ İstanbul ß ŉ ½ ²",
    "<|endoftext|> and <|startoftext|>x <|other|>",
    "中文字符 עברית हिन्दी 👩‍👩‍👧 ​z",
    "antidisestablishmentarianism" * 40,
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_ids_and_decoded_text_equal_the_librarys(spark, texts, library):
    real = [r.text for r in spark.read.parquet(os.path.join(tables_dir("sf0.001"), "documents.parquet")).collect()]
    docs = frame(spark, texts + ODD + real)
    lexicon = bpe.build_lexicon(docs, bpe.vocabulary_path(), size=500)
    for name in (lexicon, None):
        for r in bpe.encode_documents(docs, lexicon=name).collect():
            ids = library.encode(r.text or "", add_special_tokens=False).ids
            assert r.token_ids == ids, r.text
            assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_an_empty_table_has_no_ids(spark):
    empty = frame(spark, ["x"]).limit(0)
    assert bpe.encode_documents(empty, lexicon=bpe.build_lexicon(empty, bpe.vocabulary_path())).count() == 0
    assert packing.pack_documents(empty).count() == 0


def test_packed_rows_hold_every_token_once(docs):
    want = {r.doc_id: r.token_ids for r in bpe.encode_documents(docs).collect() if r.token_ids}
    rows = packing.pack_documents(docs, capacity=256, pad_id=-1).toArrow()
    ids, positions = packing.id_matrix(rows), packing.id_matrix(rows, "position_ids")
    parts = {}
    for i, row in enumerate(rows.select(["n_tokens", "cu_seqlens", "doc_ids", "doc_offsets"]).to_pylist()):
        cuts = row["cu_seqlens"]
        assert cuts[-1] == row["n_tokens"] <= 256 and (ids[i, cuts[-1] :] == -1).all()
        for a, b, doc, at in zip(cuts, cuts[1:], row["doc_ids"], row["doc_offsets"], strict=False):
            parts[doc, at] = ids[i, a:b].tolist()
            assert positions[i, a:b].tolist() == list(range(b - a))
    found: dict = {}
    for (doc, at), part in sorted(parts.items()):
        assert len(found.setdefault(doc, [])) == at
        found[doc] += part
    assert found == want


def test_best_fit_takes_the_tightest_row():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 65, 300)
    room, want = [], []
    for piece in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[piece]]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 64) - lengths[piece])
    rows = packing.best_fit(lengths, 64)
    want = sorted(room)
    assert sorted(64 - int(lengths[r].sum()) for r in rows) == want
    assert sorted(p for r in rows for p in r) == list(range(300))
