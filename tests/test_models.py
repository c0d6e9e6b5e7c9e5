"""Model jobs against independent NumPy computations and the invariants the project relies on."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fluxcast.operators import linear
from fluxcast.plans import models, power
from fluxcast.plans.power import FEATURES


@pytest.fixture(scope="module")
def design(spark, sf_small):
    train, _ = power.standardized(spark, sf_small)
    table = power.with_folds(train).select("reading_id", "fold", "power", *FEATURES).toPandas()
    table = table.sort_values("reading_id")
    z = table[FEATURES].to_numpy(float)
    return table, z, table["power"].to_numpy(float)


def test_least_squares_matches_numpy(spark, sf_small, design):
    _, z, y = design
    x = np.column_stack([np.ones(len(y)), z])
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    got = dict(models.linear_regression_fit(spark, sf_small).collect())
    fitted = x @ np.array([got["intercept"]] + [got[f] for f in FEATURES])
    assert np.allclose(fitted, x @ expected, atol=1e-6)


def test_ridge_matches_closed_form(spark, sf_small, design):
    _, z, y = design
    expected = np.linalg.solve(z.T @ z + np.eye(z.shape[1]), z.T @ y)
    got = dict(models.ridge_fit(spark, sf_small).collect())
    assert np.allclose([got[f] for f in FEATURES], expected, rtol=1e-7, atol=1e-7)


def test_elastic_net_is_optimal(spark, sf_small, design):
    _, z, y = design
    n = len(y)
    x = np.column_stack([np.ones(n), z])

    def objective(c):
        return ((y - x @ c) ** 2).sum() / (2 * n) + 0.01 * (0.5 * np.abs(c[1:]).sum() + 0.25 * (c[1:] ** 2).sum())

    got = dict(models.elastic_net_fit(spark, sf_small).collect())
    c = np.array([got["intercept"]] + [got[f] for f in FEATURES])
    base = objective(c)
    for i in range(len(c)):
        for step in (1e-3, -1e-3):
            assert objective(c + step * np.eye(len(c))[i]) >= base - 1e-9


def test_huber_objective_not_above_numpy_irls(spark, sf_small, design):
    _, z, y = design
    n = len(y)
    x = np.column_stack([np.ones(n), z])

    def objective(c):
        r = np.abs(y - x @ c)
        return np.where(r <= 0.1, r * r / 2, 0.1 * r - 0.005).mean() + 0.005 * (c[1:] ** 2).sum()

    c = np.linalg.lstsq(x, y, rcond=None)[0]
    for _ in range(500):
        r = y - x @ c
        w = np.where(np.abs(r) <= 0.1, 1.0, 0.1 / np.maximum(np.abs(r), 1e-12))
        a = (x.T * w) @ x / n
        a[1:, 1:] += 0.01 * np.eye(z.shape[1])
        c = np.linalg.solve(a, (x.T * w) @ y / n)
    got = dict(models.penalized_linear_fit(spark, sf_small).collect())
    mine = objective(np.array([got["intercept"]] + [got[f] for f in FEATURES]))
    assert mine <= objective(c) * (1 + 1e-4)


def test_fold_scores_from_gram_match_direct_fits(spark, sf_small, design):
    table, z, y = design
    x = np.column_stack([np.ones(len(y)), z])
    scores = dict((f, m) for f, _, m in models.linear_cv_scores(spark, sf_small))
    for f, m in scores.items():
        held = (table["fold"] == f).to_numpy()
        coef = np.linalg.lstsq(x[~held], y[~held], rcond=None)[0]
        assert np.isclose(m, np.mean((y[held] - x[held] @ coef) ** 2), rtol=1e-6)


def test_tree_beats_fold_mean(spark, sf_small, design):
    table = design[0]
    oof = models.decision_tree_out_of_fold(spark, sf_small).toPandas().merge(table, on=["reading_id", "fold"])
    base = []
    for f in oof["fold"].unique():
        other = table[table["fold"] != f]["power"].mean()
        base.append(((oof[oof["fold"] == f]["power"] - other) ** 2).to_numpy())
    base_rmse = np.sqrt(np.concatenate(base).mean())
    rmse = np.sqrt(((oof["power"] - oof["prediction"]) ** 2).mean())
    assert rmse < base_rmse
    assert oof["prediction"].between(table["power"].min(), table["power"].max()).all()


def test_splits_are_disjoint_and_complete(spark, sf_small):
    split = power.split_stratified(spark, sf_small)
    assert split.count() == split.select("reading_id").distinct().count()
    shuffles = power.shuffle_splits(spark, sf_small)
    per = shuffles.groupBy("split", "part").count().collect()
    n = power.training_rows(spark, sf_small).count()
    for s in range(5):
        counts = {r["part"]: r["count"] for r in per if r["split"] == s}
        assert sum(counts.values()) == n
        assert counts["train"] == int(np.floor(n * 6 / 10 + 0.5))


def test_gram_subtraction_equals_refit(spark):
    df = spark.createDataFrame([(float(i), float(i % 3), float(2 * i + 1), i % 2) for i in range(20)],
                               "a double, b double, y double, fold int")
    grams = linear.gram(df, ["a", "b"], "y", by="fold")
    whole = linear.total(grams)
    direct = linear.gram(df.where(F.col("fold") == 0), ["a", "b"], "y")[None]
    diff = whole - grams[1]
    assert np.allclose(diff.xtx, direct.xtx) and np.allclose(diff.xty, direct.xty)


def test_knn_is_exact(spark, sf_small, design):
    table, z, y = design
    table = table.reset_index(drop=True)
    ids, fold = table["reading_id"].to_numpy(), table["fold"].to_numpy()
    got = {(r["scheme"], r["reading_id"]): r["prediction"] for r in models.knn_out_of_fold(spark, sf_small).collect()}
    for i in range(len(table)):
        d2 = ((z - z[i]) ** 2).sum(1)
        cand = np.where(fold != fold[i])[0]
        order = cand[np.lexsort((ids[cand], d2[cand]))]
        assert np.isclose(got[("k8_uniform", ids[i])], y[order[:8]].mean())
        d = np.sqrt(d2[order[:50]])
        sel = y[order[:50]]
        expected = sel[d == 0].mean() if (d == 0).any() else (sel / d).sum() / (1 / d).sum()
        assert np.isclose(got[("k50_distance", ids[i])], expected)


def test_nonnegative_weights_are_the_best_of_all_subsets(spark):
    """Made-up forecasts that are much alike, one of them misleading and one constant."""
    draw = np.random.default_rng(4)
    y = 10_700 + 60 * draw.standard_normal(400)
    x = np.column_stack([y + 40 * draw.standard_normal(400), y + 50 * draw.standard_normal(400), 21_400 - y + 9 * draw.standard_normal(400), np.full(400, 5.0)])
    rows = spark.createDataFrame(np.column_stack([x, y]).tolist(), "a double, b double, c double, d double, y double")
    got = linear.solve_nonnegative(linear.total(linear.gram(rows, list("abcd"), "y")))

    best = np.inf
    for chosen in ([], [0], [1], [2], [0, 1], [0, 2], [1, 2], [0, 1, 2]):
        design = np.column_stack([np.ones(400), x[:, chosen]])
        coef = np.linalg.lstsq(design, y, rcond=None)[0]
        if (coef[1:] >= 0).all():
            best = min(best, ((y - design @ coef) ** 2).sum())
    assert (got[1:] >= 0).all() and got[3] == got[4] == 0
    assert ((y - got[0] - x @ got[1:]) ** 2).sum() == pytest.approx(best, rel=1e-6)
