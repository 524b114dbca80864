"""Near-duplicate documents by the Hamming distance of their SimHashes.

Links are found by the generalised pigeonhole principle: the 64 bits are dealt
into parts, correlated bits together, and part ``i`` gets a threshold ``t_i``
with ``sum(t_i) = distance - parts + 1``. Two fingerprints within the distance
then agree up to ``t_i`` bits in at least one part (a threshold of -1 switches
a part off). A dynamic program picks the thresholds that promise the fewest
candidates. Where very many fingerprints share a part's value, they are linked
through the fingerprints one flip away instead, which needs no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.shared import written

BITS = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats counted; 0 without words."""
    parts = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not parts:
        return 0
    shingles = zip(*(parts[i:] for i in range(words)), strict=False) if len(parts) >= words else [parts]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), 42) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.uint64)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[i : i + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and ``bits``, the fingerprint as a signed 64-bit integer."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(signed, "doc_id long, bits long")


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of like size, each grown from one bit by the
    bits that correlate most with those it has."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)).clip(min=1e-9)
    like = np.abs(centred.T @ centred / spread / spread[:, None])
    free, out = list(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [free.pop(0)]
        while len(group) < -(-(len(free) + len(group)) // left):
            best = max(free, key=lambda b: like[b, group].sum())
            free.remove(best)
            group.append(best)
        out.append(sorted(group))
    return out


def allot(costs: np.ndarray, total: int) -> tuple[float, list[int]]:
    """Thresholds (from -1) of the least summed cost whose sum is ``total``;
    ``costs[i, t + 1]`` is the cost of threshold ``t`` in part ``i``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(row, start=-1):
                if spent + t not in step or cost + more < step[spent + t][0]:
                    step[spent + t] = cost + more, [*chosen, t]
        best = step
    return best[total]


def plan_parts(sample: np.ndarray, rows: int, distance: int) -> list[tuple[int, int]]:
    """(bit mask, threshold) of each part to probe, by the estimated number of
    probes and candidates among ``rows`` fingerprints like those of ``sample``."""
    plans = []
    few = sample[:2048]
    for parts in range(1, distance + 2):
        masks = [sum(1 << b for b in group) for group in group_bits(sample, parts)]
        costs = np.zeros((parts, distance + 2))
        for i, mask in enumerate(masks):
            part = few & np.uint64(mask)
            apart = np.bitwise_count(part[:, None] ^ part)
            width, probes, chance = mask.bit_count(), 0.0, 1.0
            for t in range(distance + 1):
                probes += chance
                chance *= (width - t) / (t + 1)
                near = ((apart <= t).sum() - len(few)) / max(1, len(few) * (len(few) - 1))
                costs[i, t + 1] = rows * (probes + rows * max(near, probes / 2.0**width))
        cost, thresholds = allot(costs, distance - parts + 1)
        plans.append((cost, [(m, t) for m, t in zip(masks, thresholds, strict=True) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flips(mask: int, most: int):
    """An array column with every way to flip up to ``most`` bits of ``mask``."""
    places = [1 << b for b in range(BITS) if mask >> b & 1]
    ways = [sum(c) for n in range(most + 1) for c in combinations(places, n)]
    return F.array(*(F.lit(_signed(w)) for w in ways))


def link_fingerprints(prints: DataFrame, distance: int = 2, crowd: int = 64, sample_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (node, bits; no value of bits
    twice) within ``distance`` bits of each other, directly or through others.

    ``sample_rows`` fingerprints decide the plan, never the result. Values that
    over ``crowd`` fingerprints share are crowded: their members are linked by
    common neighbours at half the distance, which is exact for an even
    ``distance`` and complete, if verified, for an odd one.
    """
    rows = prints.count()
    picked = prints.orderBy(F.xxhash64("bits"), "bits").limit(sample_rows).select("bits").collect()
    if rows < 2:
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    plan = plan_parts(np.array([r.bits for r in picked], np.int64).view(np.uint64), rows, distance)
    part = F.array(*(F.struct(F.lit(i).alias("part"), F.lit(_signed(m)).alias("mask")) for i, (m, _) in enumerate(plan)))
    values = prints.select("node", "bits", F.explode(part).alias("p")).select(
        "node", "bits", "p.part", F.col("bits").bitwiseAND(F.col("p.mask")).alias("value")
    )
    crowded = written(values.groupBy("part", "value").count().where(F.col("count") > crowd).select("part", "value"), "crowded")
    sparse = written(values.join(crowded, ["part", "value"], "left_anti"), "values")
    probes = None
    for i, (mask, threshold) in enumerate(plan):
        own = sparse.where(F.col("part") == i)
        if threshold:
            every = values.where(F.col("part") == i)
            own = every.select("node", "bits", "part", F.explode(_flips(mask, threshold)).alias("flip"), "value").select(
                "node", "bits", "part", F.col("value").bitwiseXOR(F.col("flip")).alias("value")
            )
        probes = own if probes is None else probes.unionByName(own)
    near = (
        probes.select("part", "value", F.col("node").alias("a"), F.col("bits").alias("x"))
        .join(sparse.select("part", "value", F.col("node").alias("b"), F.col("bits").alias("y")), ["part", "value"])
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= distance))
        .select("a", "b")
    )
    if crowded.isEmpty():
        return near
    # Fingerprints within 2r bits share a fingerprint at most r bits from both.
    # Each such middle has at most 1 + 64 + ... neighbours, so no group grows.
    reach = (distance + 1) // 2
    packed = values.join(crowded, ["part", "value"], "left_semi")
    for i, (mask, threshold) in ((i, p) for i, p in enumerate(plan) if p[1]):  # those whose probes lead into a crowded value
        packed = packed.unionByName(
            values.where(F.col("part") == i)
            .select("node", "bits", "part", F.explode(_flips(mask, threshold)).alias("flip"), "value")
            .select("node", "bits", "part", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
            .join(crowded, ["part", "value"], "left_semi")
        )
    middles = (
        packed.select("node", "bits")
        .distinct()
        .select("node", "bits", F.explode(_flips((1 << BITS) - 1, reach)).alias("flip"))
        .select("node", "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("middle"))
    )
    if distance % 2 == 0:
        stars = middles.groupBy("middle").agg(F.min("node").alias("a"), F.collect_set("node").alias("others"))
        return near.union(stars.where(F.size("others") > 1).select("a", F.explode("others").alias("b")).where("a != b"))
    pairs = middles.groupBy("middle").agg(F.collect_set(F.struct("node", "bits")).alias("m")).where(F.size("m") > 1)
    pairs = pairs.select("m", F.explode("m").alias("x")).select("x", F.explode("m").alias("y"))
    close = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= distance
    return near.union(pairs.where((F.col("x.node") < F.col("y.node")) & close).select("x.node", "y.node"))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """doc_id, ``bits`` (the fingerprint) and ``component_id`` for each row of
    ``docs`` (doc_id, text): the smallest doc_id that is reachable over links of
    up to ``distance`` differing bits.

    Null and empty texts have the fingerprint 0, which links like any other.
    Rows that repeat stay repeated; a row without a doc_id gets its component's.
    """
    prints = written(add_fingerprints(docs, words), "fingerprints")
    distinct = written(prints.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"), "distinct")
    components = connected_components(link_fingerprints(distinct, distance))
    named = written(
        distinct.join(components, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id")), "named"
    )
    return prints.join(named, "bits", "left").select("doc_id", "bits", "component_id")
