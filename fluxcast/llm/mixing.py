"""Mixing a corpus to target weights of domains that documents belong to in part.

A classifier gives each document a chance for each domain.  The rate at which a document is
taken is fitted so that the expected tokens of each domain meet their targets: projected-gradient
least squares, one sum over the corpus a step.  All documents with the same chances have the same
rate, so a step only moves one weight per domain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxcast.llm.shingles import text_blocks, text_bytes, word_bounds
from fluxcast.llm.subwords import Classifier
from fluxcast.llm.tables import read, set_aside, store
from fluxcast.llm.toxicity import fit_labels

#: Chances are rounded to this step, so that equal ones can be summed first.
CHANCE_STEP = 1000
#: Share of all tokens that each domain of the ``quality`` label should have: 0 is poor, 1 is good.
QUALITY_WEIGHTS = (0.08, 0.92)


def memberships(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with ``tokens`` (words of the whole text) and ``chances``, in thousandths, one per domain."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    docs = docs.drop("tokens", "chances")

    def run(batches):
        for batch in text_blocks(batches, "text"):
            tokens = np.diff(word_bounds(*text_bytes(batch["text"]))[2])
            chances = np.rint(shared.value.predict(batch["text"]) * CHANCE_STEP).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tokens), pa.array(list(chances), pa.list_(pa.int32()))],
                [*batch.schema.names, "tokens", "chances"])

    return docs.mapInArrow(run, T.StructType([
        *docs.schema.fields, T.StructField("tokens", T.LongType()), T.StructField("chances", T.ArrayType(T.IntegerType()))]))


def _rate(weights: np.ndarray, most: float):
    """The rate of a row with ``chances``: 1 moved by the weights, held between 0 and ``most``."""
    moved = sum((F.col("chances")[k] * (float(w) / CHANCE_STEP) for k, w in enumerate(weights)), F.lit(1.0))
    return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), moved))


def fit_rates(members: DataFrame, shares: tuple[float, ...], most: float = 1.0, steps: int = 100, close: float = 1e-4) -> np.ndarray:
    """One weight per domain, such that the rates bring the domains' expected tokens to ``shares``.

    The total is the largest for which no domain needs more tokens than it has, times ``most``.
    Fitting ends when every domain is within ``close`` of the total or, where the bounds of the
    rates keep its target out of reach, no longer moves; after ``steps`` steps at the latest.
    """
    domains = range(len(shares))
    cells = store(members.groupBy("chances").agg(F.sum("tokens").alias("tokens")), "chances").coalesce(8)

    def sums(value):
        row = cells.agg(*(F.sum(F.col("tokens") * F.col("chances")[k] / CHANCE_STEP * value(k)) for k in domains)).first()
        return np.array([x or 0.0 for x in row])

    has = sums(lambda k: F.lit(1.0))
    weights, shares = np.zeros(len(shares)), np.array(shares) / sum(shares)
    if not has.all():
        return weights
    target = shares * most * min(has[shares > 0] / shares[shares > 0])
    slope = sums(lambda k: sum((F.col("chances")[j] for j in domains), F.lit(0)) / CHANCE_STEP)
    gap = None
    for _ in range(steps):
        last, gap = gap, sums(lambda k: _rate(weights, most)) - target
        if np.abs(gap if last is None else np.minimum(np.abs(gap), np.abs(gap - last) * 10)).max() <= close * target.sum():
            break
        weights -= gap / slope
    return weights


def mix(docs: DataFrame, classifier: Classifier, shares: tuple[float, ...], most: float = 1.0,
        without: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``tokens``, ``chances``, ``rate`` and ``copies``, but not the columns ``without``.

    ``copies`` is how often the mixture takes the document: its rate, rounded up or down by a hash
    of id and text, so that a rerun decides alike.  With ``most`` = 1 no document is repeated.  A null
    or blank text has no tokens and the chances of the classifier's shares.  If a domain has no
    tokens at all, every rate is 1.  Columns of these names are replaced.
    """
    draw = F.expr("pmod(xxhash64(doc_id, text), 1000003) / 1000003D")
    members = store(memberships(docs, classifier).withColumn("mixture_draw", draw).drop(*without), "memberships")
    weights = fit_rates(members.select("chances", "tokens"), shares, most)
    return (members.withColumn("rate", _rate(weights, most))
            .withColumn("copies", F.floor(F.col("rate") + F.col("mixture_draw")).cast("int")).drop("mixture_draw"))


def take_mixture(docs: DataFrame, classifier: Classifier, shares: tuple[float, ...] = QUALITY_WEIGHTS) -> DataFrame:
    """The documents that the mixture takes, none more than once; all columns stay as they are."""
    rows, restore = set_aside(docs, "doc_id", "text")
    return restore(mix(rows, classifier, shares).where("copies > 0"))


def quality_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and copies of every document in a mixture of good and poor text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    classifier = fit_labels(docs, read(spark, folder, "labels"), "quality")
    return mix(docs, classifier, QUALITY_WEIGHTS, without=("text",))
