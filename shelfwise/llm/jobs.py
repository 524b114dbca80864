"""Corpus jobs: each reads whole tables from a folder and returns a table."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, byte_bpe, collocations, decontaminate, katz, language, line_dedup, packing, pii, sharding, simhash, topk
from shelfwise.llm.shared import written


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests:
    doc_id, n_tokens, ids_sha256, decoded_sha256."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    vocabulary = bpe.vocabulary_path()
    encoded = bpe.encode_documents(docs, vocabulary, bpe.build_lexicon(docs, vocabulary))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def encode_corpus_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level token ids of every document and the bytes they decode to, as
    digests: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    encoded = byte_bpe.encode_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in rows of 2,048 ids for training; the columns
    are those of :func:`shelfwise.llm.packing.pack_documents`."""
    return packing.pack_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash (16 hexadecimal digits) and the smallest doc_id
    among its near-duplicates: doc_id, fingerprint, component_id."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lands when the corpus is shuffled into 24 shards of
    equal row counts: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    placed = sharding.shard_in_scratch(_table(spark, tables_dir, "documents").select("doc_id", "text"), shards=24)
    text = F.coalesce(F.col("text"), F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest whole-number inner product for every
    hundredth vector, among all others: query_id, rank, vec_id, score."""
    vectors = written(topk.whole_vectors(_table(spark, tables_dir, "embeddings")), "vectors")
    return topk.top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the
    labelled ones: doc_id, held_out, lang_pred, score, lang_spans."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    model = language.learn(docs.where(~F.col("held_out")))
    found = language.identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_spans")


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by
    pseudonyms: the columns of documents and n_replaced. Without a ``key`` each
    run draws its own; give the same one to link values across runs."""
    return pii.pseudonymize(_table(spark, tables_dir, "documents"), key or secrets.token_hex(32))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under a backoff model of six sevenths
    of them: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = _table(spark, tables_dir, "documents").withColumn("trains", ~held_out)
    scored = katz.score_texts(docs, "trains")
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), *scored.columns[2:])


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold 80% or more of a benchmark item: doc_id, item_id, containment."""
    return decontaminate.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier line nearly repeats, with
    removed_lines and repeated_from, the documents that hold the earlier ones."""
    return line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most:
    lang, rank, phrase, a, l, r, n, score."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
