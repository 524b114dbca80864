"""Exact vector search against all products, and shards as a permutation."""

from __future__ import annotations

import math
import random

import pytest

from shelfwise.llm import sharding, topk
from tests.llm.conftest import frame


@pytest.mark.parametrize("shard_rows", [40, 10_000])
def test_top_products_equal_a_full_search(spark, shard_rows):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) * (1 + i % 7) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[i - 300][1]) for i in range(300, 320)]  # equal vectors tie
    rows += [(400, None), (401, [None] * 8), (402, [math.nan] * 8), (403, [math.inf] * 8), (404, [0.0] * 8), (405, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = topk.whole_vectors(table)
    whole = {r.vec_id: r.vec for r in vectors.collect()}
    assert not {400, 401, 402, 403} & whole.keys()
    assert all(whole[i] == [math.floor(1024 * x) for x in r.embedding] for i, r in ((r.vec_id, r) for r in table.collect()) if i in whole)
    found = topk.top_inner_products(vectors.where("vec_id % 5 = 0"), vectors, k=10, shard_rows=shard_rows, query_rows=30, guides=20)
    got: dict = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    for q in (i for i in whole if i % 5 == 0 and i != 405):
        scores = [(sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q and len(v) == 8]
        assert got[q] == sorted(scores, key=lambda x: (-x[0], x[1]))[:10]


def test_no_vectors(spark):
    none = topk.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert topk.top_inner_products(none, none).count() == 0


def test_shards_hold_every_row_once_in_equal_numbers(spark, docs, texts):
    rows = sharding.shard_in_scratch(docs, shards=7, bucket_bytes=30_000).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts, 1)) and len(rows) == len(texts)
    slots: dict = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shard_in_scratch(docs.repartition(5), shards=7, bucket_bytes=30_000).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_few_or_no_rows(spark):
    assert sharding.shard_in_scratch(frame(spark, ["x"]).limit(0)).count() == 0
    assert sharding.shard_in_scratch(frame(spark, [None, "x"]), shards=24).count() == 2


def test_shards_keep_columns_of_any_name(spark, docs):
    named = docs.withColumns({"bucket": docs.doc_id * 2, "slot": docs.doc_id})
    rows = sharding.shard_in_scratch(named, shards=3).collect()
    assert all(r.bucket == 2 * r.doc_id for r in rows) and len(rows) == docs.count()
