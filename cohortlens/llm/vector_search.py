"""Exact nearest vectors by inner product, with a KD-tree per shard.

Candidates are dealt into shards of bounded size and queries into blocks.  For
every shard and block, one task builds a KD-tree over the shard (median splits,
tight bounding boxes) and answers the block's queries best box first: a box is
skipped once its upper bound is below the k-th best score found so far.  A
first pass over one shard per block gives that bound to the search of the
other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortlens.session import ship_to_workers
from cohortlens.sources.store import materialize

NEIGHBOURS = 10
SCALE = 1024

SHARD_VECTORS = 20_000
BLOCK_QUERIES = 2_000
LEAF_VECTORS = 128


class KDTree:
    """Boxes over the rows of ``vectors``; ``ids`` break ties between equal scores."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray | None] = []
        self._grow(np.arange(len(ids)))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, rows: np.ndarray) -> int:
        inside = self.vectors[rows]
        node = len(self.rows)
        self.low.append(inside.min(axis=0))
        self.high.append(inside.max(axis=0))
        self.children.append(None)
        self.rows.append(rows)
        widest = int((self.high[node] - self.low[node]).argmax()) if inside.shape[1] else 0
        if len(rows) > LEAF_VECTORS and self.high[node][widest] > self.low[node][widest]:
            half = np.argpartition(inside[:, widest], len(rows) // 2)
            self.rows[node] = None
            left = self._grow(np.sort(rows[half[: len(rows) // 2]]))
            self.children[node] = (left, self._grow(np.sort(rows[half[len(rows) // 2 :]])))
        return node

    def search(self, query: np.ndarray, own: int, k: int, least: float) -> list[tuple[float, int]]:
        """The ``k`` best (score, id) of at least ``least``, without rows of id ``own``."""
        bounds = np.maximum(query * self.low, query * self.high).sum(axis=1)
        scores, ids = np.zeros(0), np.zeros(0, np.int64)
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < least:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            rows = self.rows[node]
            found = self.vectors[rows] @ query
            kept = (found >= least) & (self.ids[rows] != own)
            if not kept.any():
                continue
            scores, ids = np.concatenate([scores, found[kept]]), np.concatenate([ids, self.ids[rows][kept]])
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
            if len(scores) == k:
                least = max(least, scores[-1])
        return list(zip(scores.tolist(), ids.tolist()))


def _search_shards(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Answers of each query from each (``shard``, ``block``) that both sides name."""

    def answer(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(shard) and len(block):
            tree = KDTree(shard["vec_id"].to_numpy(np.int64), np.floor(np.stack(shard["vector"]).astype(float) * SCALE))
            for query, vector, least in zip(block["query_id"], block["point"], block["least"]):
                point = np.floor(np.asarray(vector, float) * SCALE)
                rows += [(query, v, int(s)) for s, v in tree.search(point, query, k, least)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    keys = ["shard", "block", "size"]
    grouped = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys))
    return grouped.applyInPandas(answer, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    ranked = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def nearest_vectors(
    vectors: DataFrame,
    is_query,
    k: int = NEIGHBOURS,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) that meets ``is_query``, its
    ``k`` highest integer inner products with the other rows: ``query_id``, ``rank``
    (from 1), ``vec_id``, ``score``.  Ties go to the smaller ``vec_id``.

    Components are scaled by 1024 and rounded down.  Rows with a null id, a null vector or
    a null or non-finite component take no part, and vectors are compared only with those
    of their own length.  Rows that repeat an id are candidates as often as they occur but
    one query, and never candidates of their own id.
    """
    ship_to_workers(vectors.sparkSession)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(True))
    )
    rows = rows.select("vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("size"))
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("point"))
    queries = queries.select(F.col("vec_id").alias("query_id"), "point", F.size("point").alias("size"))
    shards = max(1, -(-rows.count() // shard_vectors))
    blocks = max(1, -(-queries.count() // block_queries))
    deal = lambda column, parts: F.pmod(F.xxhash64(column, F.lit("deal")), F.lit(parts)).cast("int")
    queries = queries.withColumn("block", deal("query_id", blocks))
    candidates = rows.withColumn("shard", deal("vec_id", shards))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    home = F.pmod(F.col("block"), F.lit(shards))
    spread = candidates.withColumn("block", every_block)
    first = _search_shards(
        spread.where(F.col("shard") == home),
        queries.select("*", home.alias("shard"), F.lit(float("-inf")).alias("least")),
        k,
    )
    found = materialize(_best(first, k), "nearest-in-first-shard")
    if shards > 1:
        least = found.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
        bounded = queries.join(least, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        bounded = bounded.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        rest = _search_shards(spread.where(F.col("shard") != home), bounded.where(F.col("shard") != home), k)
        found = _best(found.drop("rank").unionByName(rest), k)
    return found.select("query_id", "rank", "vec_id", "score")
