"""Exact top-k inner products with KD-trees over shards of the vectors.

Each shard of bounded size becomes a KD-tree: the points are split at the median of
the widest dimension, and every node keeps the tight bounding box of its points.  A
query visits nodes best first.  The largest inner product it can have with a box
bounds what the node may hold, and the search ends when no bound beats the query's
k-th best score.  Queries come in blocks of bounded size; a first look at a few
vectors gives each query a score to beat in every shard.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from shelftrack.tables import read_table

LEAF_POINTS = 128


class KdTree:
    """Tree over integer points held as doubles, which keep their products exact."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.arange(len(ids))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        lows, highs = [], []
        todo = [(0, len(ids), -1, 0)]
        while todo:
            start, end, parent, side = todo.pop()
            node = len(self.spans)
            inside = points[order[start:end]]
            low, high = inside.min(axis=0), inside.max(axis=0)
            self.spans.append((start, end))
            self.children.append(None)
            lows.append(low)
            highs.append(high)
            if parent >= 0:
                other = self.children[parent]
                self.children[parent] = (node, other[1]) if side == 0 else (other[0] if other else -1, node)
            if end - start > LEAF_POINTS:
                axis = int(np.argmax(high - low))
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(inside[:, axis], middle)]
                self.children[node] = (-1, -1)
                todo += [(start, start + middle, node, 0), (start + middle, end, node, 1)]
        self.ids, self.points = ids[order], points[order]
        self.lows, self.highs = np.array(lows), np.array(highs)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
        """Yield ``(query id, vector id, score)`` of each query's best ``k`` here that reach its floor."""
        bounds = np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T
        for query_id, query, bound, floor in zip(query_ids, queries, bounds, floors):
            best: list[tuple[float, int]] = []  # (score, -vector id), worst first
            frontier = [(-bound[0], 0)]
            while frontier:
                reach, node = heapq.heappop(frontier)
                worst = max(floor, best[0][0]) if len(best) == k else floor
                if -reach < worst:
                    break
                if self.children[node]:
                    for child in self.children[node]:
                        if bound[child] >= worst:
                            heapq.heappush(frontier, (-bound[child], child))
                    continue
                start, end = self.spans[node]
                scores = self.points[start:end] @ query
                for at in np.flatnonzero(scores >= worst):
                    found = (float(scores[at]), -int(self.ids[start + at]))
                    if found[1] == -query_id:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
            for score, negative_id in best:
                yield int(query_id), -negative_id, int(score)


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector`` with components ``floor(scale * x)``.

    Rows without id, without vector, or with a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        .alias("vector"))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_points: int = 8192,
                       query_block: int = 8192) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, by exact search.

    Both inputs have ``vec_id`` and ``vector`` of one length.  A query never finds rows of
    its own id; ties go to the smaller id; a repeated row can be found as often as it
    occurs.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    n_shards = max(1, math.ceil(vectors.count() / shard_points))
    n_blocks = max(1, math.ceil(queries.count() / query_block))
    shards = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)))
    first_look = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(2048).collect()
    found = None
    for block in range(n_blocks):
        rows = queries.where(F.pmod(F.hash("vec_id"), F.lit(n_blocks)) == block).distinct().collect()
        if not rows:
            continue
        query_ids = np.array([r.vec_id for r in rows])
        points = np.array([r.vector for r in rows])
        floors = _kth_scores(query_ids, points, first_look, k)
        shared = spark.sparkContext.broadcast((query_ids, points, floors))
        part = shards.groupBy("shard").applyInPandas(_shard_search(shared, k),
                                                     "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _shard_search(shared: Broadcast, k: int):
    def search(group: pd.DataFrame) -> pd.DataFrame:
        tree = KdTree(group["vec_id"].to_numpy(), np.stack(group["vector"].to_numpy()))
        return pd.DataFrame(tree.search(*shared.value, k), columns=["query_id", "vec_id", "score"])
    return search


def _kth_scores(query_ids: np.ndarray, points: np.ndarray, rows: list, k: int) -> np.ndarray:
    """Each query's k-th best score among ``rows``: no lower score can be in its result."""
    scores = points @ np.array([r.vector for r in rows]).T
    scores[query_ids[:, None] == np.array([r.vec_id for r in rows])] = -np.inf
    if len(rows) < k:
        return np.full(len(points), -np.inf)
    return np.partition(scores, -k, axis=1)[:, -k]


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, over all vectors, of every vector whose id is divisible by 50."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
