"""Exact top-k search by inner product over vectors of integers.

Vectors are dealt into shards and queries into blocks, each of bounded size;
every pair of a shard and a block is one task's work. A shard is searched
through a ball tree: each node holds a centre and a radius, which bound the
inner product of any query with any vector inside. A query goes down the child
with the higher bound first and leaves out nodes that can't beat its k-th best
score so far. That score is shared between shards: every query first searches
one shard, and starts in all the others from what it found there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.plans.outputs import new_output_dir, write_table
from batchlens.sources.tables import read_table

LOWEST = int(np.iinfo(np.int64).min)
HITS = "query_id long, vec_id long, score long"


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products of rows that hold integers as doubles.

    Products beyond the range of a long become its nearest value.
    """
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(queries).dot(whole(vectors).T), LOWEST, -(LOWEST + 1)).astype(np.int64)


class BallTree:
    """Nested balls around the vectors of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 512):
        self.centre = vectors.mean(axis=0)
        self.radius = float(np.sqrt(((vectors - self.centre) ** 2).sum(axis=1).max()))
        self.ids, self.vectors, self.children = ids, vectors, ()
        if len(ids) > leaf:
            widest = np.argmax(vectors.max(axis=0) - vectors.min(axis=0))
            order = np.argsort(vectors[:, widest], kind="stable")
            halves = order[: len(ids) // 2], order[len(ids) // 2 :]
            self.children = tuple(BallTree(ids[h], vectors[h], leaf) for h in halves)

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """No vector inside has a higher inner product; rounding is allowed for."""
        reach = norms * (np.linalg.norm(self.centre) + self.radius)
        return queries @ self.centre + norms * self.radius + 1e-9 * reach + 1e-6


class Search:
    """The best ``k`` hits so far of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.linalg.norm(queries, axis=1)
        self.kth = floor.copy()
        self.hits = [np.empty(0, np.int64)] * 3

    def visit(self, node: BallTree, active: np.ndarray, bounds: np.ndarray) -> None:
        """Search ``node`` for the ``active`` queries that could still gain from it."""
        active = active[bounds >= self.kth[active]]
        if not len(active):
            return
        if not node.children:
            self._score(node, active)
            return
        left, right = node.children
        to_left, to_right = (c.bound(self.queries[active], self.norms[active]) for c in node.children)
        first = to_left >= to_right
        self.visit(left, active[first], to_left[first])
        self.visit(right, active, to_right)
        self.visit(left, active[~first], to_left[~first])

    def _score(self, leaf: BallTree, active: np.ndarray) -> None:
        scores = inner_products(self.queries[active], leaf.vectors)
        good = (scores >= self.kth[active][:, None]) & (self.ids[active][:, None] != leaf.ids)
        row, col = np.nonzero(good)
        query = np.concatenate([self.hits[0], active[row]])
        vec = np.concatenate([self.hits[1], leaf.ids[col]])
        score = np.concatenate([self.hits[2], scores[row, col]])
        order = np.lexsort((vec, ~score, query))  # ~x falls as x rises, and never overflows
        query, vec, score = query[order], vec[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == self.k - 1
        self.kth[query[full]] = np.maximum(self.kth[query[full]], score[full])
        self.hits = [x[rank < self.k] for x in (query, vec, score)]


def _matrix(column: pd.Series, scale: float) -> np.ndarray:
    return np.floor(scale * np.stack(column.to_numpy()))


def _search_shards(vectors: DataFrame, queries: DataFrame, k: int, scale: float) -> DataFrame:
    """Hits of ``queries`` in the ``vectors`` of the same cell."""
    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
        tree = BallTree(rows["vec_id"].to_numpy(), _matrix(rows["vector"], scale))
        floor = asked["floor"].to_numpy(np.int64)
        found = Search(asked["vec_id"].to_numpy(), _matrix(asked["vector"], scale), floor, k)
        everyone = np.arange(len(asked))
        found.visit(tree, everyone, tree.bound(found.queries, found.norms))
        query, vec, score = found.hits
        return pd.DataFrame({"query_id": found.ids[query], "vec_id": vec, "score": score})

    cell = ["length", "shard", "block"]
    return vectors.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInPandas(search, HITS)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 64.0,
    shard_rows: int = 8192,
    block_rows: int = 4096,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables hold ``id_col`` and ``vector_col``. Each component x counts as
    floor(scale * x), so scores are exact integers. A query never finds the
    row with its own id; equal scores go to the smaller id. Columns:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Rows take no part if their id or vector is NULL or the vector is empty or
    holds a NULL or non-finite component. Vectors of different lengths don't
    meet. Of rows that repeat an id, the one with the greatest vector counts.
    A query with fewer than ``k`` others gets them all; empty tables give no
    rows.
    """
    spark = vectors.sparkSession

    def whole(table: DataFrame) -> DataFrame:
        x = F.col("vector")
        finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return (
            table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite)
            .groupBy("vec_id").agg(F.max("vector").alias("vector"))
            .select("vec_id", F.size("vector").alias("length"), "vector")
        )

    vectors = write_table(whole(vectors), new_output_dir(spark, "search_vectors"))
    queries = write_table(whole(queries), new_output_dir(spark, "search_queries"))
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))

    def dealt(column: str, parts: int):
        return F.pmod(F.xxhash64(F.lit(column), "vec_id"), F.lit(parts)).cast("int").alias(column)

    def every(column: str, parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(column)

    cells = vectors.select("*", dealt("shard", shards)).select("*", every("block", blocks))
    asked = queries.select("*", dealt("block", blocks))
    pilot = _search_shards(cells, asked.select("*", dealt("shard", shards), F.lit(LOWEST).alias("floor")), k, scale)
    floors = pilot.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth")
    )
    asked = asked.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("kth", F.lit(LOWEST))).drop("kth")
    hits = _search_shards(cells, asked.select("*", every("shard", shards)), k, scale)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches in ``embeddings`` of every row whose id divides by 20."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return top_inner_products(embeddings, embeddings.filter(F.col("vec_id") % 20 == 0))


#: The same result as :func:`nearest_embeddings`.
NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS x
  FROM embeddings
  WHERE len(embedding) > 0
    AND len(list_filter(embedding, lambda x: x IS NOT NULL AND isfinite(x))) = len(embedding)
), s AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.x, c.x)::BIGINT AS score
  FROM v q JOIN v c ON q.vec_id <> c.vec_id
  WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER best AS rank, vec_id, score
FROM s
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""
