"""Forests that grow for all folds at once, against trees split by hand and the mean of the other folds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fluxcast.operators import forests


@pytest.fixture(scope="module")
def frame():
    draw = np.random.default_rng(7)
    x = draw.integers(0, 12, (900, 3)).astype(float)
    y = 10_000 + 30 * x[:, 0] + 50 * (x[:, 1] > 6) * (x[:, 0] > 4) + draw.normal(0, 5, 900)
    return pd.DataFrame({"id": np.arange(900), "fold": np.arange(900) % 3, "a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y})


def grow(x, y, rows, depth, min_leaf):
    """Forecast of each row by a tree grown on ``rows``, which tries every value of every column."""
    def split(all_rows, own, left):
        best = None
        for k in range(x.shape[1]) if left else ():
            for limit in np.unique(x[own, k])[:-1]:
                low, high = own[x[own, k] <= limit], own[x[own, k] > limit]
                if min(len(low), len(high)) >= min_leaf:
                    error = len(low) * y[low].var() + len(high) * y[high].var()
                    if best is None or error < best[0] - 1e-6:
                        best = error, x[:, k] <= limit, low, high
        if best is None:
            out[all_rows] = y[own].mean()
        else:
            split(all_rows & best[1], best[2], left - 1)
            split(all_rows & ~best[1], best[3], left - 1)

    out = np.empty(len(y))
    split(np.ones(len(y), bool), rows, depth)
    return out


@pytest.mark.parametrize("block_rows", [1 << 20, 200])
def test_a_tree_on_all_rows_splits_where_the_error_falls_most(spark, frame, monkeypatch, block_rows):
    monkeypatch.setattr(forests, "BLOCK_ROWS", block_rows)
    table, names = spark.createDataFrame(frame), ["a", "b", "c"]
    learn = {0: [1, 2], 1: [0, 2], 2: [0, 1]}
    fitted = forests.fit(table, names, "y", "fold", learn, forests.Forest(1, 3, 3, min_leaf=20, bootstrap=False, bins=64))
    got = forests.predict(table, names, ["id"], *fitted, "fold").toPandas().set_index("id")["prediction"].sort_index()
    x, y, fold = frame[names].to_numpy(), frame["y"].to_numpy(), frame["fold"].to_numpy()
    grown = [grow(x, y, np.flatnonzero(fold != k), 3, 20) for k in range(3)]
    assert np.allclose(got, np.choose(fold, grown))
    whole = forests.predict(table, names, ["id"], *fitted).toPandas().set_index("id")["prediction"].sort_index()
    assert np.allclose(whole, np.mean(grown, axis=0))


def test_a_thousand_trees_a_fold_take_as_many_jobs_as_one(spark, frame):
    table, learn = spark.createDataFrame(frame), {0: [1, 2], 1: [0, 2], 2: [0, 1]}
    jobs = []
    for trees in (1, 1000):
        spark.sparkContext.setJobGroup(f"forest-{trees}", "")
        fitted = forests.fit(table, ["a", "b", "c"], "y", "fold", learn, forests.Forest(trees, 4, 1, min_leaf=6))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"forest-{trees}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]
    got = forests.predict(table, ["a", "b", "c"], ["id"], *fitted, "fold").toPandas().merge(frame, on="id")
    assert len(got) == 900 and got["prediction"].between(frame["y"].min(), frame["y"].max()).all()
    assert ((got["prediction"] - got["y"]) ** 2).mean() < 0.3 * frame["y"].var()
