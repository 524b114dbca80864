"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator over a ``documents`` table (doc_id, text, lang,
source, n_chars) or a vector table; ``jobs`` applies them to whole tables.
"""
