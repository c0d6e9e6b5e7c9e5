"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Every partition keeps the eigenvalues and eigenvectors of its vectors' scatter and brings them up
to date one centred vector at a time: the new eigenvalues are the roots of a secular equation, and
directions that the vector doesn't touch are left out of it (deflation).  The spectra of partitions
are combined in the same way, eigenvector by eigenvector.  A last pass over all vectors projects
them on the directions found and corrects what rounding has left (Rayleigh-Ritz).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.tables import read, store

#: Spectra of partitions are first combined in so many groups, then all at once.
GROUPS = 64
_EPS = np.finfo(float).eps


def _secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(squares / (poles - x)) = 0``, one above each pole.

    Returns the index of the pole that each root is measured from, and its distance to it: a root
    close to a pole keeps all its digits.
    """
    count = len(poles)
    nodes = np.append(poles, poles[-1] + squares.sum() * (1 + 4 * _EPS))
    gaps = np.diff(nodes)
    middle = 1 + (squares / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    base = np.arange(count) + ((middle < 0) & (np.arange(count) < count - 1))
    away = poles - poles[base][:, None]
    left, right = nodes[:-1] - poles[base], nodes[1:] - poles[base]
    low, high = np.where(middle < 0, left + gaps / 2, left), np.where(middle < 0, right, left + gaps / 2)
    shift = (low + high) / 2
    below = np.arange(count) <= np.arange(count)[:, None]
    for _ in range(80):
        part = squares / (away - shift[:, None])
        value = 1 + part.sum(axis=1)
        low, high = np.where(value < 0, shift, low), np.where(value < 0, high, shift)
        slopes = part / (away - shift[:, None])
        before = (slopes * below).sum(axis=1)
        slope = slopes.sum(axis=1)
        # Both neighbouring poles stay in the model of the equation, so a step solves a quadratic.
        a, b = left - shift, right - shift
        free = value - a * before - b * (slope - before)
        linear, constant = (a + b) * value - a * b * slope, a * b * value
        root = np.sqrt(np.maximum(linear**2 - 4 * constant * free, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(linear <= 0, (linear - root) / (2 * free), 2 * constant / (linear + root))
        new = shift + step
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done = (np.abs(new - shift) <= 4 * _EPS * np.abs(new)) | (np.abs(value) <= 2 * count * _EPS * (1 + np.abs(part).sum(axis=1)))
        shift = np.where(done, shift, new)
        if done.all():
            break
    return base, shift


def add_vector(values: np.ndarray, vectors: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of a symmetric matrix after ``new`` times itself is added."""
    weights = new @ vectors
    size = float(weights @ weights)
    if size == 0:
        return values, vectors
    small = 8 * _EPS * (max(values[-1], 0) + size)
    active = np.abs(weights) * np.sqrt(size) > small
    places = np.flatnonzero(active)
    close = np.flatnonzero(np.diff(values[places]) <= small)
    if len(close):
        vectors = vectors.copy()
    for k in close:
        # Turn the plane of two equal eigenvalues so that the vector touches only the second.
        i, j = places[k], places[k + 1]
        length = np.hypot(weights[i], weights[j])
        c, s = weights[j] / length, weights[i] / length
        vectors[:, [i, j]] = vectors[:, [i, j]] @ np.array([[c, s], [-s, c]])
        weights[i], weights[j], active[i] = 0, length, False
    places = np.flatnonzero(active)
    poles, part = values[places], weights[places]
    base, shift = _secular_roots(poles, part**2)
    away = (poles - poles[base][:, None]) - shift[:, None]
    # Weights for which the computed roots are exact keep the new eigenvectors orthogonal.
    order = np.arange(len(places))
    others = poles[np.minimum(order[:, None] + (order[:, None] >= order), len(places) - 1)] - poles
    others[-1] = 1
    exact = np.sqrt(np.abs(np.prod(-away / others, axis=0))) * np.where(part < 0, -1, 1)
    turned = exact / away
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[places] = poles[base] + shift
    vectors[:, places] = vectors[:, places] @ turned.T
    rising = np.argsort(values, kind="stable")
    return values[rising], vectors[:, rising]


def _matrix(column, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width), np.int64)
    for row, vector in enumerate(column):
        entries = vector.values.to_numpy()
        out[row, :len(entries)] = entries
    return out


def _spectrum(vectors, width: int) -> pa.RecordBatch:
    """The scatter of some vectors, as eigenvectors scaled by the roots of their eigenvalues."""
    values, directions = np.zeros(width), np.eye(width)
    for vector in vectors:
        values, directions = add_vector(values, directions, vector)
    scaled = (directions * np.sqrt(np.maximum(values, 0))).T[values > 0]
    return pa.RecordBatch.from_pydict({"part": pa.nulls(len(scaled), pa.int64()).fill_null(0), "direction": list(scaled)},
                                      pa.schema([("part", pa.int64()), ("direction", pa.list_(pa.float64()))]))


@dataclass
class Whitening:
    """Exact sums and count of the fitted vectors, and their covariance's eigenvalues and eigenvectors."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def centre(self, whole: np.ndarray) -> np.ndarray:
        """Count times the distance to the mean, exact."""
        return whole * self.count - self.sums


def fit(vectors: DataFrame) -> Whitening:
    """Eigenvalues (falling) and unit eigenvectors of the covariance of column ``vector``, divisor n.

    ``vector`` holds whole numbers, so sums are exact.  Null vectors are passed over, shorter ones
    count as filled up with zeros.  Directions without variance are left out; an empty table has none.
    The work per vector grows with the cube of its length, and the driver receives that length squared.
    """
    rows = vectors.where("vector is not null").select("vector")
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 0
    sums = np.zeros(width, np.int64)
    for place, total in rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect():
        sums[place] = total
    plain = Whitening(count, sums, np.zeros(0), np.zeros((width, 0)))
    if not width:
        return plain

    def follow(batches):
        centred = (row for batch in batches for row in plain.centre(_matrix(batch["vector"], width)) / count)
        yield _spectrum(centred, width)

    def combine(table):
        return pa.Table.from_batches([_spectrum(np.array(table["direction"].to_pylist()), width)])

    scheme = "part long, direction array<double>"
    spectra = rows.mapInArrow(follow, scheme).withColumn("part", F.spark_partition_id().cast("long") % GROUPS)
    for key in (F.col("part"), F.lit(0)):
        spectra = spectra.groupBy(key.alias("group")).applyInArrow(combine, scheme)
    found = np.array(spectra.select("direction").toArrow()["direction"].to_pylist()).reshape(-1, width)
    basis = np.linalg.qr(found[np.argsort(-np.square(found).sum(axis=1))].T)[0]

    def project(batches):
        total = np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            inside = (plain.centre(_matrix(batch["vector"], width)) / count) @ basis
            total += inside.T @ inside
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

    scatter = np.zeros(basis.shape[1]**2)
    for place, total in rows.mapInArrow(project, "place long, total double").groupBy("place").agg(F.sum("total")).collect():
        scatter[place] = total
    scatter = scatter.reshape((basis.shape[1],) * 2) / count
    values, turned = np.linalg.eigh((scatter + scatter.T) / 2)
    kept = np.flatnonzero(values > 1e-12 * max(values.max(initial=0), 0))[::-1]
    return Whitening(count, sums, values[kept], basis @ turned[:, kept])


def whiten(vectors: DataFrame, model: Whitening, components: int) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened``: the first components of every vector, at unit variance.

    ``deviation`` is the exact sum over dimensions of (n * x - sum)^2, null beyond the range of a long.
    Null vectors are passed over; there are fewer components if the fitted vectors vary in fewer directions.
    """
    scaled = model.vectors[:, :components] / np.sqrt(model.values[:components])
    width = len(model.sums)

    def run(batches):
        for batch in batches:
            away = model.centre(_matrix(batch["vector"], width))
            squares = [sum(int(x) ** 2 for x in row) for row in away]
            yield pa.RecordBatch.from_pydict(
                {"vec_id": batch["vec_id"], "deviation": pa.array([s if s < 2**63 else None for s in squares], pa.int64()),
                 "whitened": pa.array(list(away / max(model.count, 1) @ scaled), pa.list_(pa.float64()))})

    return (vectors.where("vector is not null").select("vec_id", "vector")
            .mapInArrow(run, "vec_id long, deviation long, whitened array<double>"))


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """The largest absolute entry of the whitened components' covariance minus the identity."""
    part = [F.col("whitened")[k] for k in range(components)]
    pairs = [F.abs(F.covar_pop(part[i], part[j]) - int(i == j)) for i in range(components) for j in range(i + 1)]
    return whitened.agg(F.greatest(*pairs, F.lit(0.0))).first()[0] if pairs else None


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """The first whitened components of all embeddings, one row each, with figures of the fit.

    Embeddings that are null or hold a null, NaN or infinite entry are left out; the others are
    taken as whole 1024ths.  ``explained`` is a component's share of all variance.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long") + 100_000)
    vectors = read(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & sound).select("vec_id", whole.alias("vector"))
    model = fit(vectors)
    found = min(components, len(model.values))
    rows = store(whiten(vectors, model, components), "whitened")
    shares = F.array(*(F.lit(float(v / model.values.sum())) for v in model.values[:found])).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    shares[F.col("place")].alias("explained"), F.lit(identity_error(rows, found)).cast("double").alias("identity_error")))
