"""Exact search for the vectors with the highest inner products.

The vectors are dealt into shards, each with a ball tree. A query visits a
tree's nodes by the highest inner product that their ball allows and stops when
that falls below the query's current k-th score. The k-th scores travel: a first
search over the longest vectors gives every shard a bound to start from.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.shared import written

FOUND = "query_id long, vec_id long, score long"
LEAF = 64
LONG = np.iinfo(np.int64)


class BallTree:
    """Vectors split by their two farthest corners into nested balls."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.nodes: list[tuple[int, int, int, int]] = []  # first row, end row, children or -1
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self._split(vectors, 0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]
        self.centre, self.radius = np.array(self.centres), np.array(self.radii)

    def _split(self, vectors: np.ndarray, first: int, end: int) -> None:
        work = [(first, end, -1, 0)]
        while work:
            first, end, parent, side = work.pop()
            rows = vectors[self.order[first:end]]
            centre = rows.mean(axis=0)
            away = np.linalg.norm(rows - centre, axis=1)
            node = len(self.nodes)
            self.nodes.append((first, end, -1, -1))
            self.centres.append(centre)
            self.radii.append(float(away.max()))
            if parent >= 0:
                a, b, *children = self.nodes[parent]
                children[side] = node
                self.nodes[parent] = (a, b, *children)
            if end - first > LEAF and self.radii[-1] > 0:
                one = rows[away.argmax()]
                other = rows[np.linalg.norm(rows - one, axis=1).argmax()]
                along = np.argsort(rows @ (other - one), kind="stable")
                self.order[first:end] = self.order[first:end][along]
                middle = (first + end) // 2
                work += [(first, middle, node, 0), (middle, end, node, 1)]

    def search(self, query_id: int, query: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
        """Up to ``k`` (score, -id) of at least ``least``, the query's own row left out."""
        bounds = self.centre @ query + self.radius * np.linalg.norm(query)
        bounds += np.abs(bounds) * 1e-9 + 1e-3  # never below the true bound
        bounds = bounds.tolist()
        open_nodes, best = [(-bounds[0], 0)], []
        while open_nodes and -open_nodes[0][0] >= least:
            node = heapq.heappop(open_nodes)[1]
            first, end, left, right = self.nodes[node]
            if left >= 0:
                for child in (left, right):
                    if bounds[child] >= least:
                        heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            scores = inner(self.vectors[first:end], query)
            for i in np.flatnonzero(scores >= least).tolist():
                if self.ids[first + i] != query_id:
                    item = int(scores[i]), -int(self.ids[first + i])
                    if len(best) < k:
                        heapq.heappush(best, item)
                    else:
                        heapq.heappushpop(best, item)
            if len(best) == k:
                least = max(least, best[0][0])
        return best


def inner(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers without rounding; beyond 64 bits, the nearest long."""
    if np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * len(query) < 2.0**53:
        return (vectors @ query).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(v, query, strict=True)) for v in vectors]
    return np.array([min(max(x, LONG.min), LONG.max) for x in exact], np.int64)


def whole_vectors(table: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id, vec (each component times ``scale``, rounded down) and its ``dim``,
    without vectors that are null or hold a null or non-finite component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return table.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: _floor(x.cast("double") * scale)).alias("vec"),
        F.size("embedding").alias("dim"),
    )


def _floor(x):
    """floor() as a double, which holds whole numbers that no long can."""
    down = F.rint(x)
    return F.when(down > x, down - 1).otherwise(down)


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vec"].combine_chunks()
    return np.asarray(vectors.flatten(), np.float64).reshape(len(table), -1)


def _dealt(table: DataFrame, column: str, n: int, salt: int) -> DataFrame:
    """Give each vector one of ``n`` values by its id."""
    return table.withColumn(column, F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(n)).cast("int"))


def _repeated(table: DataFrame, column: str, n: int) -> DataFrame:
    """Give each vector all of ``n`` values, a row each."""
    return table.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10, shard_rows: int = 16_384, query_rows: int = 4096, guides: int = 2048
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query:
    query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.

    Both tables hold vec_id, vec and dim (see :func:`whole_vectors`). A query
    meets vectors of its own dimension, never the row of its own id; with fewer
    than ``k`` of them it gets them all. A task holds ``shard_rows`` vectors and
    ``query_rows`` queries or so; the ``guides`` longest vectors only supply the
    starting bounds.
    """
    spark = vectors.sparkSession
    length = F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x)
    longest = vectors.orderBy(length.desc(), "vec_id").limit(guides).collect()
    by_dim = {}
    for row in longest:
        by_dim.setdefault(row.dim, []).append(row)
    guide = spark.sparkContext.broadcast(
        {d: (np.array([r.vec_id for r in rows]), np.array([r.vec for r in rows]).reshape(len(rows), d)) for d, rows in by_dim.items()}
    )

    def bound(batches):
        for batch in batches:
            least = np.full(len(batch), LONG.min)
            dims, ids = np.asarray(batch.column("dim")), np.asarray(batch.column("vec_id"))
            for i, vec in enumerate(batch.column("vec")):
                known, rows = guide.value.get(dims[i], (np.zeros(0, np.int64), np.zeros((0, dims[i]))))
                scores = np.sort(inner(rows, np.array(vec.as_py(), np.float64))[known != ids[i]])
                if len(scores) >= k:
                    least[i] = scores[-k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], [*batch.schema.names, "least"])

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            tree = BallTree(np.asarray(held["vec_id"]), _matrix(held))
            for i, q, least in zip(asked["vec_id"].to_pylist(), _matrix(asked), asked["least"].to_pylist(), strict=True):
                found += [(i, -other, score) for score, other in tree.search(i, q, k, least)]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({n: pa.array(c) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    asked = written(queries.select("vec_id", "vec", "dim").mapInArrow(bound, "vec_id long, vec array<double>, dim int, least long"), "queries")
    asked = _repeated(_dealt(asked, "block", blocks, 1), "shard", shards)
    held = _repeated(_dealt(vectors.select("vec_id", "vec", "dim"), "shard", shards, 2), "block", blocks)
    keys = ["dim", "shard", "block"]
    found = asked.groupBy(keys).cogroup(held.groupBy(keys)).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
