"""AdaBoost.R2 fold models against a direct NumPy implementation of the same algorithm."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fluxcast.operators import boosting, forests


def _tree(x, y, w, thresholds, depth):
    """Exhaustive weighted regression tree: every (feature, threshold) split, x <= t goes left."""
    s, wt = float(np.sum(w * y)), float(np.sum(w))
    if depth == 0:
        v = s / wt
        return lambda q: np.full(len(q), v)
    sse = float(np.sum(w * y * y)) - s * s / wt
    best, choice = -np.inf, None
    for f, ts in enumerate(thresholds):
        for t in ts:
            left = x[:, f] <= t
            if left.all() or not left.any():
                continue
            wl, sl = w[left].sum(), (w * y)[left].sum()
            wr, sr = wt - wl, s - sl
            gain = sl * sl / wl + sr * sr / wr - s * s / wt
            if gain > best:
                best, choice = gain, (f, t, left)
    if choice is None or sse <= 0 or best <= 1e-9 * sse:
        return _tree(x, y, w, thresholds, 0)
    f, t, left = choice
    lo = _tree(x[left], y[left], w[left], thresholds, depth - 1)
    hi = _tree(x[~left], y[~left], w[~left], thresholds, depth - 1)

    def predict(q):
        out = np.empty(len(q))
        m = q[:, f] <= t
        if m.any():
            out[m] = lo(q[m])
        if (~m).any():
            out[~m] = hi(q[~m])
        return out
    return predict


def _adaboost(x, y, thresholds, rounds, rate):
    w = np.ones(len(y))
    trees = []
    for _ in range(rounds):
        tree = _tree(x, y, w, thresholds, 3)
        e = np.abs(y - tree(x))
        if e.max() == 0:
            trees.append((tree, 1.0))
            break
        ehat = (e / e.max()) ** 2
        err = np.sum(w * ehat) / np.sum(w)
        if err >= 0.5:
            if not trees:
                trees.append((tree, 1.0))
            break
        beta = err / (1 - err)
        trees.append((tree, rate * np.log(1 / beta)))
        w = w * beta ** ((1 - ehat) * rate)
    return trees


def _median(trees, q):
    out = []
    preds = np.stack([t(q) for t, _ in trees], axis=1)
    weights = np.array([wt for _, wt in trees])
    for row in preds:
        order = np.argsort(row, kind="stable")
        cdf = np.cumsum(weights[order])
        out.append(row[order[np.nonzero(cdf >= 0.5 * cdf[-1])[0][0]]])
    return np.array(out)


@pytest.fixture(scope="module")
def readings():
    rng = np.random.default_rng(7)
    n = 240
    x = rng.normal(size=(n, 3))
    x[:, 2] = np.round(x[:, 2])  # a coarse, heavily tied feature
    y = 100 + 20 * np.sin(x[:, 0]) + 10 * (x[:, 1] > 0.3) + rng.normal(0, 2, n)
    y[17] = 400.0  # made-up outlier reading
    frame = pd.DataFrame({"reading_id": np.arange(n), "fold": np.arange(n) % 3,
                          "a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "power": y})
    dupes = frame.iloc[:5].copy()
    dupes["reading_id"] += 1000  # repeated readings under new ids
    return pd.concat([frame, dupes], ignore_index=True)


def test_fold_models_match_direct_adaboost(spark, readings):
    df = spark.createDataFrame(readings)
    feats = ["a", "b", "c"]
    models, y_mean, thresholds = boosting.fit_fold_models(df, feats, "power", "fold", rounds=12,
                                                          rate=0.5, n_bins=12, checkpoint_every=5)
    got = boosting.predict(df, feats, "reading_id", models, y_mean, thresholds, "fold").toPandas()
    got = got.set_index("reading_id")["prediction"]
    x, y = readings[feats].to_numpy(float), readings["power"].to_numpy(float)
    assert y_mean == pytest.approx(y.mean())
    for f in range(3):
        train, held = readings["fold"].to_numpy() != f, readings["fold"].to_numpy() == f
        trees = _adaboost(x[train], y[train] - y_mean, thresholds, 12, 0.5)
        assert len(trees) == len(models[f])
        expected = _median(trees, x[held]) + y_mean
        ids = readings["reading_id"].to_numpy()[held]
        assert np.allclose(got.loc[ids].to_numpy(), expected, rtol=0, atol=1e-6)


def test_gradient_boosting_matches_direct_trees(spark, readings):
    """All fold models grow together, and each equals trees grown one after the other on its own rows."""
    feats, fold = ["a", "b", "c"], readings["fold"].to_numpy()
    x, y = readings[feats].to_numpy(float), readings["power"].to_numpy(float)
    grown, thresholds, mean = boosting.fit_gradient(spark.createDataFrame(readings), feats, "power", rounds=5, rate=0.2, bins=12)
    got = forests.predict(spark.createDataFrame(readings), feats, ["reading_id"], grown, thresholds, mean, "fold").toPandas()
    got = got.set_index("reading_id")["prediction"]
    for f in range(3):
        train, forecast = fold != f, np.full(len(y), mean)
        for step in (1.0, 0.4, 0.4, 0.4, 0.4):
            left = (y - forecast)[train]
            forecast = forecast + step * _tree(x[train], left, np.ones(len(left)), thresholds, 3)(x)
        assert np.allclose(got.loc[readings["reading_id"][~train]], forecast[~train], rtol=0, atol=1e-6)


def test_adaboost_counts_unchanged_trees_once(spark, monkeypatch):
    """Two clear steps in the labels give every round the same splits, which one pass confirms."""
    passes, count = [], boosting.Boosting.count
    monkeypatch.setattr(boosting.Boosting, "count", lambda self, *a: passes.append(1) or count(self, *a))
    n = np.arange(400)
    rows = pd.DataFrame({"fold": n % 2, "a": (n // 2 % 2).astype(float), "power": 10.0 * (n // 2 % 2) + (n // 4 % 5 == 0)})
    models, _, _ = boosting.fit_fold_models(spark.createDataFrame(rows), ["a"], "power", rounds=10)
    assert [len(trees) for trees in models.values()] == [10, 10]
    assert len(passes) < 15


def test_weighted_median_picks_half_weight():
    preds = np.array([[3.0, 1.0, 2.0], [5.0, 5.0, 1.0]])
    weights = np.array([0.2, 0.3, 0.5])
    # Row 1 sorted: 1 (0.3), 2 (0.5) reaches half; row 2 sorted: 1 (0.5) reaches half.
    assert boosting.weighted_median(preds, weights).tolist() == [2.0, 1.0]


def test_adaboost_beats_fold_mean(spark, sf_small):
    from fluxcast.plans import models, power
    table = power.with_folds(power.training_rows(spark, sf_small)).select(
        "reading_id", "fold", "power").toPandas()
    oof = models.adaboost_out_of_fold(spark, sf_small).toPandas()
    assert len(oof) == len(table) == oof["reading_id"].nunique()
    oof = oof.merge(table, on=["reading_id", "fold"])
    base = []
    for f in oof["fold"].unique():
        other = table[table["fold"] != f]["power"].mean()
        base.append(((oof[oof["fold"] == f]["power"] - other) ** 2).to_numpy())
    rmse = np.sqrt(((oof["power"] - oof["prediction"]) ** 2).mean())
    assert rmse < np.sqrt(np.concatenate(base).mean())
    assert np.isfinite(oof["prediction"]).all()
    assert oof["prediction"].between(table["power"].min(), table["power"].max()).all()
