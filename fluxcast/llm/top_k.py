"""Exact search for the largest inner products, with one KD-tree per shard.

Vectors are dealt into shards, queries into blocks.  A tree splits its shard at the median of the
widest dimension and keeps a tight bounding box per node; the box bounds the inner product that
any vector inside can have with a query.  The most promising node is opened first, for all
queries of a block whose k-th score it can still beat.  Every query first searches its own shard;
the k-th score found there goes along to all other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.tables import read, store

SHARD_ROWS = 16_384
QUERY_ROWS = 1_024
LEAF_ROWS = 512
_FOUND = "query_id long, vec_id long, score long"


class Tree:
    """Median splits of a set of vectors; each node holds a slice of ``order`` and its box."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.order = vectors, np.arange(len(vectors))
        self.nodes: list[tuple[int, int, np.ndarray, np.ndarray, int]] = []
        self._split(0, len(vectors))

    def _split(self, low: int, high: int) -> int:
        rows = self.order[low:high]
        inside = self.vectors[rows]
        least, most = inside.min(axis=0), inside.max(axis=0)
        place = len(self.nodes)
        self.nodes.append((low, high, least, most, 0))
        wide = int(np.argmax(most - least))
        if high - low > LEAF_ROWS and most[wide] > least[wide]:
            middle = (high - low) // 2
            self.order[low:high] = rows[np.argpartition(inside[:, wide], middle)]
            self._split(low, low + middle)
            self.nodes[place] = (low, high, least, most, self._split(low + middle, high))
        return place


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    starts = np.flatnonzero(np.concatenate([[True], query[order][1:] != query[order][:-1]])) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k]


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
    """Query id, vector id and score of each query's ``k`` highest inner products of at least ``floor``.

    A vector with the query's own id is passed over.
    """
    tree = Tree(vectors)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    top = np.full((len(queries), k), -np.inf)
    top[:, 0] = floor
    kth = floor.astype(np.float64).copy()
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    everyone = np.arange(len(queries))
    heap = [(-np.inf, 0, everyone, np.full(len(queries), np.inf))]
    while heap:
        _, node, active, bound = heapq.heappop(heap)
        active = active[bound >= kth[active]]
        if not len(active):
            continue
        low, high, _, _, right = tree.nodes[node]
        if right:
            for child in (node + 1, right):
                least, most = tree.nodes[child][2:4]
                limit = up[active] @ most + down[active] @ least
                heapq.heappush(heap, (-float(limit.max()), child, active, limit))
            continue
        for start in range(low, high, LEAF_ROWS):
            rows = tree.order[start:min(high, start + LEAF_ROWS)]
            scores = queries[active] @ vectors[rows].T
            scores[query_ids[active][:, None] == ids[rows][None, :]] = -np.inf
            better = np.concatenate([top[active], scores], axis=1)
            top[active] = np.partition(better, better.shape[1] - k, axis=1)[:, -k:]
            kth[active] = np.maximum(kth[active], top[active].min(axis=1))
            q, at = np.nonzero((scores >= kth[active][:, None]) & (scores > -np.inf))
            held = [np.concatenate(x) for x in zip(held, (active[q], ids[rows[at]], scores[q, at]))]
            if len(held[0]) > 8 * k * len(queries):
                best = _best(*held, k)
                held = [x[best] for x in held]
    best = _best(*held, k)
    return query_ids[held[0][best]], held[1][best], held[2][best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width))
    for row, vector in enumerate(column):
        values = vector.values.to_numpy()
        out[row, :len(values)] = values
    return out


def _search_shards(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``points`` and ``queries`` meet by (shard, block)."""
    def run(key, left, right):
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        width = max(len(v) for t in (left, right) for v in t["vector"])
        floor = right["floor"].to_numpy() if "floor" in right.column_names else np.full(len(right), -np.inf)
        found = search(left["vec_id"].to_numpy(), _matrix(left["vector"], width),
                       right["vec_id"].to_numpy(), _matrix(right["vector"], width), floor, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (x.astype(np.int64) for x in found))))

    queries = queries.select(*(F.col(c).alias(c) for c in queries.columns))
    return points.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(run, _FOUND)


def top_inner_products(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: each query's ``k`` highest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers as doubles; scores are exact up to 2^53.
    ``is_query`` is a condition on ``vec_id``.  Candidates are all vectors but the query's own;
    with fewer than ``k`` all are returned.  Ties go to the smaller vec_id.  Rows without vec_id
    or vector take no part; rows that repeat a vec_id count once, with the smallest vector.
    Vectors of different lengths are compared as if filled up with zeros.
    """
    rows = vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = store(rows, "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = -(-total // SHARD_ROWS) or 1, -(-asked // QUERY_ROWS) or 1
    points = rows.withColumn("shard", F.expr(f"pmod(xxhash64(vec_id), {shards})"))
    queries = points.where(is_query)
    home = store(_search_shards(points.withColumn("block", F.lit(0)), queries.withColumn("block", F.lit(0)), k), "own-shard")
    found = home
    if shards > 1:
        floors = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        away = (queries.withColumnRenamed("shard", "own").join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
                .withColumn("floor", F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf"))))
                .withColumn("block", F.expr(f"pmod(xxhash64(vec_id, 1), {blocks})"))
                .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).where("shard <> own"))
        spread = points.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        found = home.union(_search_shards(spread, away, k))
    ranked = found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return embeddings.where(F.col("embedding").isNotNull() & sound).select("vec_id", whole.alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    return top_inner_products(whole_vectors(read(spark, folder, "embeddings")), F.col("vec_id") % 20 == 0, 20)
