"""Exact search for the k largest inner products with k-d trees.

Vectors are dealt into shards, and a tree with tight bounding boxes is built
over each.  A query visits boxes in the order of the largest score that a box
allows and stops when no box can improve its k-th result.  Every query first
searches one home shard; the k-th score found there goes with it to all other
shards, so that most of their boxes are never opened.  Queries travel in blocks,
so a task holds one shard and one block at a time.

Defined results: components are scaled to whole numbers and scores are exact
below 2**53; vectors that are NULL or hold NULL or non-finite components take no
part; vectors are compared with those of the same length; equal scores are
ordered by the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapkit.llm.common import load
from swapkit.sources.store import cut_lineage

LEAF_ROWS = 128
SHARD_ROWS = 20_000
QUERY_BLOCK = 2_000


class BoxTree:
    """Median splits along the widest side, a tight box for every node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.first_id: list[int] = []
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray] = []
        self._add(np.arange(len(ids)))
        self.lows, self.highs = np.array(self.low), np.array(self.high)

    def _add(self, rows: np.ndarray) -> int:
        node, points = len(self.rows), self.vectors[rows]
        low, high = points.min(axis=0), points.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.first_id.append(int(self.ids[rows].min()))
        self.children.append(None)
        self.rows.append(rows)
        if len(rows) > LEAF_ROWS and (high > low).any():
            side = points[:, np.argmax(high - low)]
            order = np.argsort(side, kind="stable")
            half = len(rows) // 2
            left = self._add(rows[order[:half]])
            self.children[node] = (left, self._add(rows[order[half:]]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest score that each node allows for each query."""
        return np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, at_least: float) -> list[tuple[float, int]]:
        """The k best (score, -id) at or above ``at_least``, best first."""
        best: list[tuple[float, int]] = []
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if -bound < at_least or (len(best) == k and -bound < best[0][0]):
                break
            if len(best) == k and (-bound, -self.first_id[node]) < best[0]:
                continue  # at best a tie with a larger id
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            rows = self.rows[node]
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            floor = best[0][0] if len(best) == k else at_least
            good = np.flatnonzero((scores >= floor) & (ids != query_id))
            good = good[np.lexsort((ids[good], -scores[good]))[:k]]
            for found in zip(scores[good].tolist(), (-ids[good]).tolist()):
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return sorted(best, reverse=True)


def _search_shard(k: int, shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    found: list[tuple[int, int, int]] = []
    if len(shard) and len(queries):
        tree = BoxTree(shard["id"].to_numpy(), np.array(shard["vector"].tolist(), dtype=np.float64))
        points = np.array(queries["vector"].tolist(), dtype=np.float64)
        bounds = tree.bounds(points)
        for i, (query_id, at_least) in enumerate(zip(queries["id"], queries["at_least"])):
            at_least = -math.inf if pd.isna(at_least) else at_least
            for score, other in tree.search(query_id, points[i], bounds[i], k, at_least):
                found.append((query_id, -other, int(score)))
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def _search(shards: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``queries`` name the shard that each of their blocks visits."""
    visits = queries.select(
        F.col("size").alias("of_size"), F.col("shard").alias("of_shard"), F.col("block").alias("for_block")
    ).distinct()
    rows = shards.join(visits, (F.col("size") == F.col("of_size")) & (F.col("shard") == F.col("of_shard")))
    rows = rows.select("id", "vector", "of_size", "of_shard", "for_block")
    return rows.groupBy("of_size", "of_shard", "for_block").cogroup(
        queries.groupBy("size", "shard", "block")
    ).applyInPandas(
        lambda shard, block: _search_shard(k, shard, block), "query_id long, vec_id long, score long"
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` highest inner products of
    each query with the vectors of any other id."""

    def scaled(df: DataFrame) -> DataFrame:
        usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
        return (
            df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & usable)
            .select("id", F.size("vector").alias("size"), F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
        )

    candidates = cut_lineage(scaled(vectors))
    n_shards = max(1, -(-candidates.count() // SHARD_ROWS))
    dealt = scaled(queries)
    n_blocks = max(1, -(-dealt.count() // QUERY_BLOCK))
    shards = candidates.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int"))
    blocks = dealt.withColumn("block", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(n_blocks)).cast("int"))

    home = F.pmod(F.col("block"), F.lit(n_shards)).cast("int")
    first = cut_lineage(
        _search(shards, blocks.withColumn("shard", home).withColumn("at_least", F.lit(None).cast("double")), k)
    )
    kth = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("kth"))
    kth = kth.where(F.col("found") >= k).select(F.col("query_id").alias("id"), F.col("kth").cast("double").alias("at_least"))
    others = F.array_remove(F.sequence(F.lit(0), F.lit(n_shards - 1)), home)
    rest = _search(shards, blocks.join(kth, "id", "left").withColumn("shard", F.explode(others)), k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.unionByName(rest)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners of every hundredth embedding among all others."""
    vectors = load(spark, data_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
