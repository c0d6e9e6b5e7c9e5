"""Model selection on Spark ML: cross-validation, out-of-fold predictions and stacking.

Every fit is an ``pyspark.ml`` estimator over the whole training table (rows stay on the
executors); the driver only holds fitted models and per-fold scores.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def impute_zero(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Missing standardized features become 0, the training mean."""
    return df.na.fill(0.0, subset=list(features))


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def out_of_fold(make: Callable[[], Estimator], table: DataFrame, features: Sequence[str], label: str,
                id_col: str, fold_col: str = "fold", score: DataFrame | None = None,
                score_id: str | None = None, parallelism: int = 5) -> tuple[DataFrame, DataFrame | None]:
    """Out-of-fold predictions: each row predicted by the model fitted on the other folds.

    Returns (id, fold, prediction) for the training rows and, with ``score``, (id, prediction)
    for the scoring rows as the mean of all fold models. Null scoring features are imputed by 0.
    """
    data = assemble(table, features).select(id_col, fold_col, label, "features").cache()
    folds = sorted(r[0] for r in data.select(fold_col).distinct().collect())
    scored = assemble(impute_zero(score, features), features).select(score_id, "features").cache() \
        if score is not None else None
    def fit(f):
        est = make().setFeaturesCol("features").setLabelCol(label).setPredictionCol("prediction")
        return est.fit(data.where(F.col(fold_col) != f))

    # Fold models are independent Spark jobs; submitting them from several driver threads lets
    # the scheduler run them side by side, as CrossValidator does with ``parallelism``.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(folds)))) as pool:
        fitted = list(pool.map(fit, folds))
    oof_parts, score_parts = [], []
    for f, model in zip(folds, fitted):
        oof_parts.append(model.transform(data.where(F.col(fold_col) == f)).select(
            id_col, fold_col, F.col("prediction").cast("double").alias("prediction")))
        if scored is not None:
            score_parts.append(model.transform(scored).select(score_id, F.col("prediction").alias("p")))
    oof = oof_parts[0]
    for p in oof_parts[1:]:
        oof = oof.unionByName(p)
    if scored is None:
        return oof, None
    sp = score_parts[0]
    for p in score_parts[1:]:
        sp = sp.unionByName(p)
    return oof, sp.groupBy(score_id).agg(F.avg("p").alias("prediction"))


def fold_mse(oof: DataFrame, table: DataFrame, label: str, id_col: str, fold_col: str = "fold") -> DataFrame:
    """(fold, rows, mse) of out-of-fold predictions."""
    j = oof.join(table.select(id_col, label), id_col)
    return j.groupBy(fold_col).agg(F.count(F.lit(1)).alias("rows"),
                                   F.avg(F.pow(F.col(label) - F.col("prediction"), 2)).alias("mse"))
