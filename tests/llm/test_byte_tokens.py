"""Byte-level encoding against the library that the rank files are made for."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import byte_bpe, jobs
from tests.conftest import tables_dir
from tests.llm.conftest import frame

ODD = [
    "It's DON'T we'll  x's 12345 3.14 !!! ...",
    " leading,  two  spaces \n and\n\n lines \t\n end \n",
    " ",
    "   ",
    "\x1c\x1d \x85　e \x00f",
    "<|endoftext|> is ordinary text",
    "中文字符 עברית हिन्दी 👩‍👩‍👧 ​z",
    "a" * 65 + " " + "ab" * 40,
]


@pytest.fixture(scope="module")
def library():
    import tiktoken

    with open(byte_bpe.ranks_path(), "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    return tiktoken.Encoding("own", pat_str=byte_bpe.PIECES.pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, texts, library):
    rng = random.Random(2)
    long_run = "".join(rng.choice("etaoinshr") for _ in range(30_000))
    mixed = ["".join(rng.choice("the inéß中🙂\n 12'sx") for _ in range(rng.randrange(200))) for _ in range(300)]
    docs = frame(spark, texts + ODD + mixed + [long_run]).withColumn("ids", F.lit("an earlier column"))
    rows = byte_bpe.encode_documents(docs).collect()
    assert len(rows) == len(texts + ODD + mixed) + 1
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == library.encode_ordinary(r.text or ""), r.text
        assert r.n_tokens == len(ids) and bytes(r.decoded) == (r.text or "").encode()
        assert r.line == "extra"


def test_pieces_merged_together_equal_those_merged_alone(library):
    rng = random.Random(3)
    ranks = library._mergeable_ranks
    pieces = ["".join(rng.choice("abcdet éß") for _ in range(rng.randrange(1, 40))).encode() for _ in range(3000)]
    together = byte_bpe.Merger(ranks).ids(pieces)
    assert [np.frombuffer(t, "<u4").tolist() for t in together] == [byte_bpe.merge(p, ranks) for p in pieces]


def test_forgetting_pieces_changes_nothing(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 2_000)
    encoder = byte_bpe.Encoder(library._mergeable_ranks)
    for text in ODD * 2:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_digests_of_a_table(spark, library):
    folder = tables_dir("odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in jobs.encode_corpus_bytes(spark, folder).collect():
        ids = np.array(library.encode_ordinary(texts[r.doc_id]), "<u4")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_an_empty_table_has_no_ids(spark):
    assert byte_bpe.encode_documents(frame(spark, ["x"]).limit(0)).count() == 0
