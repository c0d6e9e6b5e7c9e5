"""Power models: linear fits from Gram statistics, cross-validation, tuning and elimination."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxcast.functions.scalars import clip
from fluxcast.operators import linear, neighbours, selection
from fluxcast.operators.metrics import metric_columns
from fluxcast.plans import power
from fluxcast.plans.power import FEATURES
from fluxcast.session import materialize, work_path
from fluxcast.sources.tables import SENSORS

TERM_SCHEMA = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
# Clamp of the linear scoring submission.
LINEAR_CLIP = (10200.0, 10600.0)
# Penalties tried by the ridge grid search.
RIDGE_GRID = [0.01, 0.1, 1.0, 10.0, 100.0]


def _terms(spark: SparkSession, coef: np.ndarray, features, intercept: bool = True) -> DataFrame:
    rows = ([("intercept", float(coef[0]))] if intercept else []) + [
        (f, float(c)) for f, c in zip(features, coef[1:])]
    return spark.createDataFrame(rows, TERM_SCHEMA)


def model_tables(spark: SparkSession, folder: str, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """The training table (see ``training_table``) and the scoring rows, standardized alike."""
    train, score = power.standardized(spark, folder)
    return materialize(power.with_folds(train, k)), score


def training_table(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Training rows T with standardized features and contiguous folds, written once for repeated fits."""
    return model_tables(spark, folder, k)[0]


def fold_grams(spark: SparkSession, folder: str, k: int = 5) -> dict:
    return linear.gram(training_table(spark, folder, k), FEATURES, "power", by="fold")


def linear_fit(spark: SparkSession, folder: str) -> np.ndarray:
    train, _ = power.standardized(spark, folder)
    return linear.solve_least_squares(linear.total(linear.gram(train, FEATURES, "power")))


def linear_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of power on the seven standardized features with intercept: (term, coefficient)."""
    return _terms(spark, linear_fit(spark, folder), FEATURES)


def ridge_fit(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Ridge without intercept: minimise sum (power - z.b)^2 + alpha*|b|^2."""
    train, _ = power.standardized(spark, folder)
    g = linear.total(linear.gram(train, FEATURES, "power"))
    return _terms(spark, linear.solve_least_squares(g, intercept=False, l2=alpha), FEATURES, intercept=False)


def elastic_net_fit(spark: SparkSession, folder: str, alpha: float = 0.01, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic net with alpha 0.01 and L1 share 0.5, solved exactly from the Gram statistics."""
    train, _ = power.standardized(spark, folder)
    g = linear.total(linear.gram(train, FEATURES, "power"))
    return _terms(spark, linear.elastic_net(g, alpha, l1_ratio), FEATURES)


def penalized_linear_fit(spark: SparkSession, folder: str, delta: float = 0.1, l2: float = 0.01) -> DataFrame:
    """Huber-loss linear fit (delta 0.1) with an L2 penalty 0.01, by reweighted least squares."""
    train, _ = power.standardized(spark, folder)
    coef, _ = linear.huber(train, FEATURES, "power", delta, l2)
    return _terms(spark, coef, FEATURES)


def power_linear_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout rmse and r2 of the global mean and of least squares on the five raw sensors."""
    split = power.stratified_split(power.clean_readings(spark, folder)).cache()
    train = split.where(F.col("part") == "train")
    coef = linear.solve_least_squares(linear.total(linear.gram(train, SENSORS, "power")))
    mean = train.agg(F.avg("power")).collect()[0][0]
    preds = split.select("part", "power", F.lit(mean).alias("p_mean"),
                         linear.predict_expr(coef, SENSORS).alias("p_linear"))
    out = None
    for model, col in (("global_mean", "p_mean"), ("linear", "p_linear")):
        m = preds.groupBy("part").agg(*metric_columns("power", col)).select(
            F.lit(model).alias("model"), "part", "rows", "rmse", "r2")
        out = m if out is None else out.unionByName(m)
    return out


def score_requests_clipped(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares scores of the scoring readings, raw and clamped to [10200, 10600]."""
    coef = linear_fit(spark, folder)
    _, score = power.standardized(spark, folder)
    raw = linear.predict_expr(coef, FEATURES)
    return score.select("request_id", raw.alias("raw"), clip(raw, *LINEAR_CLIP).alias("prediction"))


def _fold_scores(grams: dict, fit) -> list[tuple[int, float, float]]:
    whole = linear.total(grams)
    out = []
    for fold in sorted(grams):
        coef = fit(whole - grams[fold])
        out.append((int(fold), grams[fold].n, linear.mse(grams[fold], coef)))
    return out


def linear_cv_scores(spark: SparkSession, folder: str) -> list[tuple[int, float, float]]:
    """(fold, rows, mse) of least squares with intercept fitted on the other folds."""
    return _fold_scores(fold_grams(spark, folder), linear.solve_least_squares)


def grid_search_models(spark: SparkSession, folder: str, grid=RIDGE_GRID, save_to: str | None = None) -> DataFrame:
    """Five-fold scores of ridge without intercept for each penalty; the best is refit on all rows
    and saved (coefficients as Parquet) under ``save_to`` or the shared work folder."""
    grams = fold_grams(spark, folder)
    rows = []
    for alpha in grid:
        scores = [m for _, _, m in _fold_scores(grams, lambda g, a=alpha: linear.solve_least_squares(g, False, a))]
        mean = float(np.mean(scores))
        rows.append((float(alpha), mean, float(np.sqrt(mean)), float(np.sqrt(np.std(scores)))))
    best = min(rows, key=lambda r: (r[1], r[0]))
    refit = linear.solve_least_squares(linear.total(grams), False, best[0])
    model = _terms(spark, refit, FEATURES, intercept=False).withColumn("alpha", F.lit(best[0]))
    model.write.mode("errorifexists").parquet(save_to or work_path(spark, "ridge_model"))
    schema = "alpha double, mean_mse double, cv_rmse double, spread double, best boolean"
    return spark.createDataFrame([(*r, r is best) for r in rows], schema)


def eliminate_features_power(spark: SparkSession, folder: str) -> DataFrame:
    """Recursive feature elimination with five-fold scores for least squares on the seven features."""
    grams = fold_grams(spark, folder)
    whole = linear.total(grams)
    order = list(range(len(FEATURES)))
    per_count: dict[int, list[float]] = {}
    for fold in sorted(grams):
        for kept, score in linear.eliminate(whole - grams[fold], grams[fold], order):
            per_count.setdefault(len(kept), []).append(score)
    kept_all = {len(k): k for k, _ in linear.eliminate(whole, None, order)}
    means = {c: float(np.mean(v)) for c, v in per_count.items()}
    chosen = min(means, key=lambda c: (means[c], c))
    rows = [(c, means[c], float(np.sqrt(means[c])), c == chosen, [FEATURES[i] for i in sorted(kept_all[c])])
            for c in sorted(means)]
    schema = "features int, mean_mse double, cv_rmse double, chosen boolean, kept array<string>"
    return spark.createDataFrame(rows, schema)


# --- Tree ensembles, out-of-fold predictions and stacking ---------------------------------------


def _stored_oof(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """(reading_id, fold, prediction) of one base model, from the resumable meta-feature store."""
    from fluxcast.plans.stacking import meta_features
    meta = meta_features(spark, folder, [model])
    return meta.where(F.col("side") == "train").select(
        F.col("id").alias("reading_id"), "fold", "prediction")


def decision_tree_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold power forecast of one regression tree (depth 5, at least 50 rows per leaf)."""
    return _stored_oof(spark, folder, "tree")


def random_forest_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold power forecast of a forest of 1000 bootstrap trees with leaf size 6."""
    return _stored_oof(spark, folder, "forest")


def bagged_trees_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold power forecast of 100 bagged trees using every feature at each split."""
    return _stored_oof(spark, folder, "bagged")


def randomized_trees_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold power forecast of 100 randomized trees without bootstrap."""
    return _stored_oof(spark, folder, "randomized")


def boosted_trees_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold power forecast of gradient boosting: 100 rounds, rate 0.1, depth 3."""
    return _stored_oof(spark, folder, "boosted")


def rbf_regression_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold power forecast of a Huber regression on 100 random Fourier features that
    approximate the RBF kernel exp(-0.01*|z - z'|^2)."""
    return _stored_oof(spark, folder, "rbf")


def mlp_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold power forecast of a dense ReLU network (32 and 16 units) over ten contiguous
    folds, with early stopping on each model's validation fold (patience 2, at most 100 epochs)."""
    return _stored_oof(spark, folder, "mlp")


def adaboost_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold power forecast of AdaBoost.R2: 300 rounds of depth-3 regression trees,
    learning rate 0.01, square loss; each prediction is the weighted median of the trees."""
    return _stored_oof(spark, folder, "adaboost")


def cross_validate_models(spark: SparkSession, folder: str, trees=("tree", "forest", "boosted")) -> DataFrame:
    """(model, fold, rows, mse) of five-fold cross-validation for each named model.

    'linear' is scored exactly from per-fold Gram statistics; the tree models by the out-of-fold
    predictions that their own jobs store.
    """
    table = training_table(spark, folder)
    lin = [("linear", f, int(n), m) for f, n, m in _fold_scores(
        linear.gram(table, FEATURES, "power", by="fold"), linear.solve_least_squares)]
    out = spark.createDataFrame(lin, "model string, fold int, rows bigint, mse double")
    from fluxcast.plans.stacking import meta_features
    stored = meta_features(spark, folder, trees).where("side = 'train'").withColumnRenamed("id", "reading_id")
    for name in trees:
        scores = selection.fold_mse(stored.where(F.col("model") == name), table, "power", "reading_id")
        out = out.unionByName(scores.select(F.lit(name).alias("model"), F.col("fold").cast("int"), "rows", "mse"))
    return out


def summarize_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard of the cross-validated models: cv_rmse, spread and rank."""
    from fluxcast.operators.metrics import summarize_folds as leaderboard
    return leaderboard(cross_validate_models(spark, folder)).select("model", "folds", "cv_rmse", "spread", "rank")


#: Schemes of the nearest-neighbour forecast: how many neighbours, and whether 1/distance weighs them.
KNN_SCHEMES = {"k8_uniform": (8, False), "k50_distance": (50, True)}


def knn_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold nearest-neighbour power forecasts on standardized features: the mean of the
    8 nearest readings of other folds ('k8_uniform') and the 1/distance-weighted mean of the 50
    nearest ('k50_distance'); exact, ties to the lower reading_id."""
    found = materialize(neighbours.nearest(training_table(spark, folder), FEATURES, "power", "reading_id", "fold", 50))
    parts = [neighbours.forecast(found, k, weighted).select(F.lit(scheme).alias("scheme"), F.col("id").alias("reading_id"), "fold", "prediction")
             for scheme, (k, weighted) in KNN_SCHEMES.items()]
    return parts[0].unionByName(parts[1])
