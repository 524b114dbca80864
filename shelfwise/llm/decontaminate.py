"""Documents that contain benchmark items, however long the documents are.

Items are partitioned by size, since size decides how many of an item's
shingles a document may lack and still contain it. An item's MinHash sketch
holds one shingle more than that: its shingles with the smallest hashes. So a
document that contains the item shares at least one with the sketch, and none
is missed. Candidates are then verified on all of the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import written
from shelfwise.llm.shingles import shingle_rows, words_of


def contaminated(docs: DataFrame, items: DataFrame, share: float = 0.8, width: int = 5) -> DataFrame:
    """Which documents hold ``share`` or more of an item's distinct shingles:
    doc_id, item_id, containment.

    ``docs`` has doc_id and text, ``items`` item_id and text. Shingles have
    ``width`` words; an item of fewer words is one shingle, itself. Items without
    words are never found, and neither are documents without words or doc_id.
    Items of equal text are found together, a row each.
    """
    items = items.where(F.size(words_of(F.col("text"))) > 0).select("item_id", F.array_join(words_of(F.col("text")), " ").alias("text"))
    kinds = written(items.groupBy("text").agg(F.collect_set("item_id").alias("items")).withColumn("kind", F.xxhash64("text")), "items")
    short = F.least(F.size(words_of(F.col("text"))), F.lit(width))
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    found = None
    for size in sorted(r[0] for r in kinds.select(short).distinct().collect()):
        part = _contained(docs, kinds.where(short == size), share, size)
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.select("doc_id", F.lit(0).cast("long").alias("kind"), F.lit(0.0).alias("containment")).limit(0)
    named = found.join(kinds.select("kind", "items"), "kind")
    return named.select("doc_id", F.explode("items").alias("item_id"), "containment")


def _contained(docs: DataFrame, kinds: DataFrame, share: float, width: int) -> DataFrame:
    """doc_id, kind and containment, for items whose shingles have ``width`` words."""
    words = [f"w{i}" for i in range(width)]
    pieces = written(shingle_rows(kinds, "text", width, "kind").distinct(), "item-shingles")
    # An item of n shingles may lack n - ceil(share * n) of them.
    sketches = (
        pieces.groupBy("kind")
        .agg(F.array_sort(F.collect_set("h")).alias("hashes"), F.count("*").alias("size"))
        .select("kind", "size", F.explode(F.slice("hashes", 1, (F.col("size") - F.ceil(F.col("size") * share - 1e-9) + 1).cast("int"))).alias("h"))
    )
    sketches = written(sketches, "sketches")
    candidates = written(shingle_rows(docs, "text", width, "doc_id").join(sketches, "h").select("doc_id", "kind", "size").distinct(), "candidates")
    suspects = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    return (
        shingle_rows(suspects, "text", width, "doc_id")
        .join(pieces.drop("h"), words)
        .select("doc_id", "kind", *words)
        .distinct()
        .groupBy("doc_id", "kind")
        .agg(F.count("*").alias("held"))
        .join(candidates, ["doc_id", "kind"])
        .select("doc_id", "kind", (F.col("held") / F.col("size")).alias("containment"))
        .where(F.col("containment") >= share - 1e-9)
    )
