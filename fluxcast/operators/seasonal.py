"""Seasonal levels: what a customer takes in an ordinary month, and one yearly curve for all.

Volumes differ by orders of magnitude between customers and now and then jump by as much, so means
and squared errors follow a few rows. Here a customer's level is the median of its volumes with the
curve taken out, and the curve is a robust regression of volume / level on the time of year. Both
are fitted in turn; each turn is a few aggregates, and the curve has three numbers.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxcast.operators import linear
from fluxcast.session import materialize

#: Volumes beyond this multiple of the level count as this multiple.
MOST = 20.0
#: Deviations from the curve beyond this share of the level count linearly, not squared.
THRESHOLD = 0.5
_ANGLE = 2 * math.pi / 12


def curve(coefficients: np.ndarray, period: str = "period") -> Column:
    """Share of the level that a month takes; never below a twentieth."""
    flat, cosine, sine = map(float, coefficients)
    return F.greatest(F.lit(flat) + cosine * F.cos(F.col(period) * _ANGLE) + sine * F.sin(F.col(period) * _ANGLE), F.lit(0.05))


def fit(known: DataFrame, turns: int = 3) -> tuple[np.ndarray, DataFrame]:
    """Curve and levels (``customer_id, level``) of labelled rows (``customer_id, period, volume``)."""
    rows = materialize(known.where("volume is not null").select(
        "customer_id", "period", "volume", F.cos(F.col("period") * _ANGLE).alias("cosine"), F.sin(F.col("period") * _ANGLE).alias("sine")))
    coefficients = np.array([1.0, 0.0, 0.0])
    if rows.isEmpty():
        return coefficients, rows.select("customer_id", F.col("volume").alias("level"))

    def levels() -> DataFrame:
        return rows.groupBy("customer_id").agg(F.median(F.col("volume") / curve(coefficients)).alias("level"))

    for _ in range(turns):
        share = F.least(F.col("volume") / F.greatest("level", F.lit(1.0)), F.lit(MOST))
        shares = rows.join(levels(), "customer_id").select("cosine", "sine", share.alias("share"))
        coefficients, _ = linear.huber(shares, ["cosine", "sine"], "share", THRESHOLD, 0.0, rel_tol=1e-4)
    return coefficients, materialize(levels())


def forecast(rows: DataFrame, coefficients: np.ndarray, levels: DataFrame) -> DataFrame:
    """``rows`` with ``prediction``: the customer's level times the curve, null for unknown customers."""
    return (rows.join(levels, "customer_id", "left")
            .withColumn("prediction", F.col("level") * curve(coefficients)).drop("level"))
