"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Vectors lie in trees that split many ways at once.  A node has several split points, every vector
goes to the nearest one, and each split point keeps the least and greatest distance to every
sibling subtree.  A score window around an anchor is a ring of distances, so a subtree whose range
the ring cannot meet is passed over; the leaves are compared exactly.

The uppermost node is shared: it deals the vectors into areas, and an anchor is only sent to areas
that its ring can meet.  Large areas, such as copies of one vector, are cut into pieces.

To make inner products and distances interchangeable, every vector gets one more coordinate that
brings all of them to the same length; anchors have 0 there.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.tables import read, store

PIECE_ROWS = 32_768
REQUEST_ROWS = 32_768
LEAF_ROWS = 256
#: Requests compared with a leaf at a time; it bounds memory and changes no result.
SLICE_ROWS = 8_192
SPLITS = 12
#: Split points of the shared node, at most; with more rows the areas are cut into more pieces.
AREAS = 512
_FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def lift(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more coordinate, so that all have the given length."""
    rest = np.maximum(length**2 - np.square(vectors).sum(axis=1), 0)
    return np.concatenate([vectors, np.sqrt(rest)[:, None]], axis=1)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Distance of every row of ``left`` to every row of ``right``."""
    squares = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1) - 2 * left @ right.T
    return np.sqrt(np.maximum(squares, 0))


def spread_points(sample: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` different rows of ``sample``, each as far as possible from those before."""
    chosen, away = [0], distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(most, len(sample)) and away.max() > 1e-4 * (1 + np.abs(sample).max()):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


@dataclass
class Node:
    """Split points, and the least and greatest distance of split point i to subtree j."""

    points: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def open(self, anchors: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """For each anchor and subtree: can the subtree hold a vector between ``near`` and ``far``?"""
        away = distances(anchors, self.points)
        slack = 1e-6 * (1 + np.abs(self.points).max() + np.abs(far))
        alive = np.ones(away.shape, dtype=bool)
        for i in range(len(self.points)):
            reach, inner = away[:, i] + far + slack, np.maximum(away[:, i] - far, near - away[:, i]) - slack
            alive &= (self.least[i] <= reach[:, None]) & (self.most[i] >= inner[:, None])
        return alive


def ranges(points: np.ndarray, nearest: np.ndarray, away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest distance of every split point to the vectors of every subtree."""
    least, most = np.full((2, len(points), len(points)), np.inf) * np.array([1, -1])[:, None, None]
    for child in np.unique(nearest):
        inside = away[nearest == child]
        least[:, child], most[:, child] = inside.min(axis=0), inside.max(axis=0)
    return least, most


class Tree:
    """Nodes over the rows of one piece; an inner node lists its subtrees, a leaf its rows."""

    def __init__(self, vectors: np.ndarray, length: float):
        self.lifted = lift(vectors, length)
        self.root = self._split(np.arange(len(vectors)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        inside = self.lifted[rows]
        points = spread_points(inside[:: max(1, len(rows) // (20 * SPLITS))], SPLITS)
        if len(points) < 2:
            return rows
        away = distances(inside, points)
        nearest = away.argmin(axis=1)
        children = [rows[nearest == k] for k in range(len(points))]
        if max(map(len, children)) == len(rows):
            return rows
        return Node(points, *ranges(points, nearest, away)), [self._split(c) if len(c) else c for c in children]


def rings(anchors: np.ndarray, low: np.ndarray, high: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
    """The distances that scores from ``low`` to ``high`` stand for."""
    squares = np.square(anchors).sum(axis=1) + length**2
    return np.sqrt(np.maximum(squares - 2 * high, 0)), np.sqrt(np.maximum(squares - 2 * low, 0))


def _first(request: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each request, ties to the smaller id."""
    order = np.lexsort((ids, -scores, request))
    sorted_requests = request[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_requests, sorted_requests)
    return order[rank < k]


def search(points: dict[str, np.ndarray], asked: dict[str, np.ndarray], k: int, same_label: bool, length: float):
    """Request number, vector id and score of each request's ``k`` highest scores inside its window.

    ``points`` has ids, labels and vectors; ``asked`` has the same of the anchors, with the lowest
    and highest score allowed.  An anchor never meets itself.
    """
    tree = Tree(points["vectors"], length)
    anchors = np.concatenate([asked["vectors"], np.zeros((len(asked["vectors"]), 1))], axis=1)
    floor = asked["low"].astype(np.float64).copy()
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    stack = [(tree.root, np.arange(len(anchors)))]
    while stack:
        node, active = stack.pop()
        if not len(active) or not len(node):
            continue
        if isinstance(node, tuple):
            split, children = node
            alive = split.open(anchors[active], *rings(anchors[active], floor[active], asked["high"][active], length))
            for child in np.argsort(alive.sum(axis=0), kind="stable"):
                stack.append((children[child], active[alive[:, child]]))
            continue
        for start, first in product(range(0, len(node), LEAF_ROWS), range(0, len(active), SLICE_ROWS)):
            rows, some = node[start:start + LEAF_ROWS], active[first:first + SLICE_ROWS]
            different, of = np.unique(asked["ids"][some], return_index=True, return_inverse=True)[1:]
            scores = (asked["vectors"][some[different]] @ points["vectors"][rows].T)[of]
            fits = (scores >= floor[some][:, None]) & (scores <= asked["high"][some][:, None])
            fits &= (asked["labels"][some][:, None] == points["labels"][rows]) == same_label
            fits &= asked["ids"][some][:, None] != points["ids"][rows]
            request, at = np.nonzero(fits)
            if not len(request):
                continue
            found = (some[request], points["ids"][rows[at]], scores[request, at])
            held = [np.concatenate(x) for x in zip(held, found)]
            best = _first(*held, k)
            held = [x[best] for x in held]
            full = np.flatnonzero(np.bincount(held[0], minlength=len(anchors)) >= k)
            last = np.searchsorted(held[0], full, side="right") - 1
            floor[full] = np.maximum(floor[full], held[2][last])
    return held


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width))
    for row, vector in enumerate(column):
        values = vector.values.to_numpy()
        out[row, :len(values)] = values
    return out


class Areas:
    """All vectors, dealt into areas around shared split points and stored in pieces of bounded size."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        rows = store(rows, "vectors")
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        count, longest, self.width = rows.agg(F.count("*"), F.max(squares), F.max(F.size("vector"))).first()
        self.length, self.width = float(np.sqrt(longest or 0)), self.width or 0
        wanted = min(AREAS, -(-count // PIECE_ROWS) or 1)
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * wanted).select("vector").toArrow()
        points = spread_points(lift(_matrix(sample["vector"], self.width), self.length), wanted) if count else np.zeros((1, self.width + 1))
        width, length = self.width, self.length

        def deal(batches):
            for batch in batches:
                away = distances(lift(_matrix(batch["vector"], width), length), points)
                yield batch.append_column("area", pa.array(away.argmin(axis=1)))

        def measure(batches):
            least, most = np.full((2, len(points), len(points)), np.inf) * np.array([1, -1])[:, None, None]
            rows_in = np.zeros(len(points), np.int64)
            for batch in batches:
                vectors, area = lift(_matrix(batch["vector"], width), length), batch["area"].to_numpy()
                low, high = ranges(points, area, distances(vectors, points))
                least, most = np.minimum(least, low), np.maximum(most, high)
                rows_in += np.bincount(area, minlength=len(points))
            for area in np.flatnonzero(rows_in):
                yield pa.RecordBatch.from_pydict({
                    "area": np.full(len(points), area), "point": np.arange(len(points)), "least": least[:, area],
                    "most": most[:, area], "rows": np.full(len(points), rows_in[area])})

        dealt = store(rows.mapInArrow(deal, f"{_columns(rows)}, area long"), "areas")
        measured = (dealt.select("vector", "area").mapInArrow(measure, "area long, point long, least double, most double, rows long")
                    .groupBy("area", "point").agg(F.min("least").alias("least"), F.max("most").alias("most"), F.sum("rows").alias("rows")).toArrow())
        least, most = np.full((2, len(points), len(points)), np.inf) * np.array([1, -1])[:, None, None]
        place = measured["point"].to_numpy(), measured["area"].to_numpy()
        least[place], most[place] = measured["least"].to_numpy(), measured["most"].to_numpy()
        self.node = Node(points, least, most)
        self.pieces = np.zeros(len(points), np.int64)
        self.pieces[place[1]] = -(-measured["rows"].to_numpy() // PIECE_ROWS)
        cut = spark.createDataFrame([(k, int(n)) for k, n in enumerate(self.pieces)], "area long, pieces long")
        self.rows = dealt.join(F.broadcast(cut), "area").withColumn("piece", F.expr("pmod(xxhash64(vec_id), pieces)")).drop("pieces")

    def search(self, requests: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` highest scores inside the window of each request, as ``_FOUND`` with ``rank``.

        A request has an anchor's row of ``rows``, a ``positive_id`` and the scores ``low`` and
        ``high``.  It first looks through the anchor's own piece; where that gives ``k`` results,
        the last one is the least that any other piece has to offer.
        """
        requests = store(requests, "requests")
        blocks = -(-requests.count() // REQUEST_ROWS) or 1
        near = requests.withColumn("block", F.expr(f"pmod(xxhash64(vec_id, 1), {blocks})"))
        own = store(self._meet(near, k, same_label, blocks), "own-piece")
        last = own.groupBy("anchor_id", "positive_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("last"))
        near = (near.withColumn("anchor_id", F.col("vec_id")).join(last, ["anchor_id", "positive_id"], "left")
                .withColumn("low", F.greatest("low", "last")).drop("anchor_id", "last"))
        node, pieces, width, length = self.node, self.pieces, self.width, self.length

        def route(batches):
            for batch in batches:
                anchors = np.concatenate([_matrix(batch["vector"], width), np.zeros((len(batch), 1))], axis=1)
                alive = node.open(anchors, *rings(anchors, batch["low"].to_numpy(), batch["high"].to_numpy(), length))
                for area in np.flatnonzero(alive.any(axis=0) & (pieces > 0)):
                    for piece in range(pieces[area]):
                        home = (batch["area"].to_numpy() == area) & (batch["piece"].to_numpy() == piece)
                        sent = batch.filter(pa.array(alive[:, area] & ~home))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(sent), {"area": area, "piece": piece}[name])) if name in ("area", "piece") else sent[name]
                             for name in sent.schema.names], sent.schema.names)

        found = own.union(self._meet(near.mapInArrow(route, near.schema), k, same_label, blocks))
        rank = F.expr("row_number() over (partition by anchor_id, positive_id order by score desc, vec_id)")
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    def _meet(self, requests: DataFrame, k: int, same_label: bool, blocks: int) -> DataFrame:
        """Requests and rows of the same piece, one block of requests at a time."""
        width, length = self.width, self.length

        def run(_, rows, asked):
            if not len(rows) or not len(asked):
                return pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "positive_id", "vec_id", "score")})
            points, anchors = ({"ids": t["vec_id"].to_numpy(), "labels": t["label"].to_numpy(), "vectors": _matrix(t["vector"], width)}
                               for t in (rows, asked))
            request, ids, scores = search(points, anchors | {n: asked[n].to_numpy() for n in ("low", "high")}, k, same_label, length)
            return pa.table({"anchor_id": anchors["ids"][request], "positive_id": asked["positive_id"].to_numpy()[request],
                             "vec_id": ids, "score": scores.astype(np.int64)})

        key = ["area", "piece", "block"]
        wanted = requests.select(*key).distinct()
        rows = self.rows.join(wanted, ["area", "piece"]) if blocks > 1 else self.rows.withColumn("block", F.lit(0).cast("long"))
        requests = requests.select(*(F.col(c).alias(c) for c in requests.columns))
        return rows.groupBy(*key).cogroup(requests.groupBy(*key)).applyInArrow(run, _FOUND)


def _columns(rows: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)


def mine(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, whole numbers as doubles; scores are inner
    products, exact up to 2^53.  Each anchor's positives are its ``positives`` best rows of the same
    label; each positive gets the ``negatives`` best rows of other labels that score between
    ``low`` and ``high`` percent of it, ``rank`` counting from 1.  Ties go to the smaller vec_id, and
    with fewer rows all are returned.  A positive that scores below 0 has no negatives.

    Rows with a null id, label or vector take no part, a repeated vec_id counts once, shorter
    vectors count as filled up with zeros, and other columns are ignored.  An empty table gives none.
    """
    rows = (vectors.where("vec_id is not null and label is not null and vector is not null").groupBy("vec_id")
            .agg(F.min(F.struct("vector", "label")).alias("row")).select("vec_id", F.col("row.label").cast("long").alias("label"), "row.vector"))
    areas = Areas(rows)
    anchors = areas.rows.where(is_anchor)
    limit = areas.length**2 + 1
    everything = anchors.withColumns({"positive_id": F.col("vec_id"), "low": F.lit(-limit), "high": F.lit(limit)})
    best = store(areas.search(everything, positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = best.where("positive_score >= 0").select(
        F.col("anchor_id").alias("vec_id"), "positive_id",
        F.expr(f"cast(({low} * positive_score + 99) div 100 as double)").alias("low"),
        F.expr(f"cast({high} * positive_score div 100 as double)").alias("high"))
    found = areas.search(anchors.join(windows, "vec_id"), negatives, False)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with a seventh of the labels moved on by one.

    The moved labels stand for wrong ones: they put near neighbours among the negatives.
    Embeddings that are null or hold a null, NaN or infinite component take no part.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & sound)
    return mine(rows.select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 100 == 0)
