"""Tuning and feature elimination by cross-validation, for any kind of regression model.

A model is anything with ``fit(rows)`` that gives something with ``transform`` (adding column
``prediction``) and ``save``: a ``pyspark.ml`` estimator, or a class like ``ElasticNet`` below. Fits
of different folds and settings are independent Spark jobs and run side by side.

A ``Forest`` or ``Gradient`` is a model, too. Its rows are packed once, and the fits of all folds then
grow in the same passes over them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.operators import boosting, forests, linear
from fluxcast.operators.boosting import Gradient
from fluxcast.operators.forests import Forest
from fluxcast.operators.selection import assemble


@dataclass(frozen=True)
class LinearFit:
    """Intercept and coefficients of a linear model."""

    coefficients: np.ndarray
    features: Sequence[str]

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("prediction", linear.predict_expr(self.coefficients, self.features))

    def save(self, path: str) -> None:
        """Write (term, coefficient) as a Parquet table."""
        terms = list(zip(["intercept", *self.features], map(float, self.coefficients)))
        SparkSession.active().createDataFrame(terms, "term string, coefficient double").write.parquet(path)


@dataclass(frozen=True)
class ElasticNet:
    """Elastic net solved from the Gram matrix of the rows, which one pass over them gives."""

    alpha: float
    features: Sequence[str]
    label: str
    l1_ratio: float = 0.5

    def fit(self, rows: DataFrame) -> LinearFit:
        sums = linear.total(linear.gram(rows, self.features, self.label))
        return LinearFit(linear.elastic_net(sums, self.alpha, self.l1_ratio), self.features)


@dataclass(frozen=True)
class Search:
    """A kind of model: how to make it for a setting, and the settings to try.

    A ``Forest`` or ``Gradient`` also needs the ``features``; all its settings share the number of bins.
    """

    make: Callable[[float], object]
    grid: Sequence[float]
    features: Sequence[str] = ()


@dataclass(frozen=True)
class Score:
    """Fold errors of one setting of a model; ``best`` marks the lowest mean, ties to the smaller setting."""

    model: str
    setting: float
    errors: Sequence[float]
    best: bool


def mean_squared_error(model, rows: DataFrame, label: str) -> float:
    return model.transform(rows).agg(F.avg(F.pow(F.col(label) - F.col("prediction"), 2))).first()[0]


def folds_of(rows: DataFrame, fold: str) -> list:
    return sorted(r[0] for r in rows.select(fold).distinct().collect())


def tune(searches: dict[str, Search], rows: DataFrame, label: str, fold: str, save_to: str, parallelism: int = 8) -> list[Score]:
    """Cross-validate every setting of every model; the best of each is refitted on all rows and saved.

    Saved models lie in ``save_to``, one folder per model.
    """
    folds = folds_of(rows, fold)

    def error(task):
        name, setting, held_out = task
        model = searches[name].make(setting).fit(rows.where(F.col(fold) != held_out))
        return mean_squared_error(model, rows.where(F.col(fold) == held_out), label)

    def choose(found):
        return min(found, key=lambda s: (np.mean(found[s]), s))

    def search_trees(name):
        models = {s: searches[name].make(s) for s in searches[name].grid}
        trees = FoldTrees(next(iter(models.values())), rows, searches[name].features, label, fold)
        errors = {s: trees.errors(trees.fit(model, folds)) for s, model in models.items()}
        found = {s: [errors[s][k] for k in folds] for s in models}
        forests.save(trees.fit(models[choose(found)], [None])[None], trees.features, trees.packed.thresholds, trees.packed.mean, f"{save_to}/{name}")
        trees.close()
        return found

    grown = [name for name, search in searches.items() if isinstance(search.make(search.grid[0]), (Forest, Gradient))]
    others = [name for name in searches if name not in grown]
    tasks = [(name, setting, k) for name in others for setting in searches[name].grid for k in folds]
    with ThreadPoolExecutor(parallelism) as pool:
        found_trees = pool.map(search_trees, grown)
        errors = dict(zip(tasks, pool.map(error, tasks)))
        scores = {name: {s: [errors[name, s, k] for k in folds] for s in searches[name].grid} for name in others}
        list(pool.map(lambda name: searches[name].make(choose(scores[name])).fit(rows).save(f"{save_to}/{name}"), others))
        scores |= dict(zip(grown, found_trees))
    scores = {name: scores[name] for name in searches}
    best = {name: choose(found) for name, found in scores.items()}
    return [Score(name, s, e, s == best[name]) for name, found in scores.items() for s, e in found.items()]


class FoldTrees:
    """Rows packed once, on which forests or boosted trees are fitted for many folds side by side.

    A fit is named after the fold that it leaves out; the one named None learns from all rows.
    """

    def __init__(self, model: Forest | Gradient, rows: DataFrame, features: Sequence[str], label: str, fold: str):
        self.rows, self.features, self.label, self.fold = rows, list(features), label, fold
        self.boosted = isinstance(model, Gradient)
        self.packed = (boosting.fold_rows(rows, features, label, fold, model.bins, whole=True) if self.boosted
                       else forests.pack(rows, features, label, fold, model.bins))
        self.folds = self.packed.folds if self.boosted else self.packed.keys

    def fit(self, model: Forest | Gradient, left_out: Sequence, use: dict | None = None) -> dict[object, forests.Trees]:
        """One fit per fold left out, on the features ``use`` (by place) of each."""
        if not self.boosted:
            return forests.grow(self.packed, {k: [f for f in self.folds if f != k] for k in left_out}, model, use)
        self.packed.close()
        self.packed.restart()
        return boosting.boost(self.packed, model, left_out, use)

    def errors(self, fitted: dict[object, forests.Trees]) -> dict[object, float]:
        """Mean squared error of each fit on the fold that it left out."""
        own = {k: trees for k, trees in fitted.items() if k is not None}
        held_out = self.rows.where(F.col(self.fold).isin(list(own)))
        found = forests.predict(held_out, self.features, [self.fold, self.label], own, self.packed.thresholds, self.packed.mean, self.fold)
        return dict(found.groupBy(self.fold).agg(F.avg(F.pow(F.col(self.label) - F.col("prediction"), 2))).collect())

    def close(self) -> None:
        if self.boosted:
            self.packed.close()


def eliminate_trees(model: Forest | Gradient, rows: DataFrame, features: Sequence[str], label: str, fold: str,
                    left_out: Sequence | None = None) -> dict[object, list[tuple[list[str], float | None]]]:
    """Drop the feature least important to a tree model, refit, and so on down to one.

    Every fold left out (by default each, and None for none) has its own elimination, and all go on side by side.
    Returns the steps of each: the features left, and the error on the fold left out. Of equally unimportant features the last one goes.
    """
    trees = FoldTrees(model, rows, features, label, fold)
    left = {k: list(range(len(features))) for k in (left_out or [*trees.folds, None])}
    steps = {k: [] for k in left}
    for _ in features:
        fitted = trees.fit(model, list(left), left)
        errors = trees.errors(fitted)
        for k, own in left.items():
            steps[k].append(([features[place] for place in own], errors.get(k)))
            own.remove(max(own, key=lambda place: (-fitted[k].importance[place], place)))
    trees.close()
    return steps


def eliminate(make: Callable[[], object], rows: DataFrame, features: Sequence[str], label: str, fold: str,
              parallelism: int = 8) -> tuple[dict[int, list[float]], dict[int, list[str]]]:
    """Drop the feature least important to a tree model, refit, and so on down to one.

    Returns the held-out error of every fold per number of features, and the features that are left
    at each number when eliminating on all rows. Of equally unimportant features the last one goes.
    """
    if isinstance(make(), (Forest, Gradient)):
        steps = eliminate_trees(make(), rows, features, label, fold)
        whole = steps.pop(None)
        return _by_count(whole, [steps[k] for k in sorted(steps)])

    def run(held_out):
        train = rows if held_out is None else rows.where(F.col(fold) != held_out)
        left, steps = list(features), []
        while left:
            model = make().setFeaturesCol("chosen").setLabelCol(label).fit(assemble(train, left, "chosen"))
            test = None if held_out is None else assemble(rows.where(F.col(fold) == held_out), left, "chosen")
            steps.append((list(left), None if test is None else mean_squared_error(model, test, label)))
            weights = model.featureImportances.toArray()
            del left[max(range(len(left)), key=lambda k: (-weights[k], k))]
        return steps

    with ThreadPoolExecutor(parallelism) as pool:
        whole, *parts = pool.map(run, [None, *folds_of(rows, fold)])
    return _by_count(whole, parts)


def _by_count(whole: list, parts: list[list]) -> tuple[dict[int, list[float]], dict[int, list[str]]]:
    """Errors of the folds' steps, and the features of the steps on all rows, per number of features."""
    errors = {len(left): [steps[place][1] for steps in parts] for place, (left, _) in enumerate(whole)}
    return errors, {len(left): left for left, _ in whole}
