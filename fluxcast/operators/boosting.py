"""Boosted regression trees of depth 3, many models at once: gradient boosting and AdaBoost.R2 (Drucker 1997).

One model per fold learns from the rows of the other folds, and all of them grow together. The features
are cut into bins once. Rows stay on the executors as blocks of small integers, with one
number per model: what is left to explain (gradient boosting) or the row's weight (AdaBoost). In a pass
over them tasks add up labels per (model, node, feature, bin). The driver only sees these sums, whose size
doesn't depend on the number of rows, and picks the splits.

Gradient boosting takes one pass per level. AdaBoost's weights change little from round to round, and so do
its trees: a pass counts the lowest level below the splits of the last tree, which gives the levels above it
too, and what lies below a split that has changed is counted again. Models don't wait for each other.

AdaBoost fits its trees on the weights directly rather than on a resample drawn with them, so results
are deterministic. A model predicts the weighted median of its trees' predictions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from fluxcast.operators.forests import Trees, bin_features, outline, reach
from fluxcast.session import materialize

DEPTH = 3
INNER = (1 << DEPTH) - 1
#: Rows of a block, which is read and counted as a whole.
BLOCK_ROWS = 1 << 17
#: Rows of a partition at most; with fewer rows there is one partition per core.
PARTITION_ROWS = 1 << 23


@dataclass
class Tree:
    """Complete binary tree in level order: node i splits on ``feature[i]`` (-1: no split, all
    rows go left) at bin ``cut[i]`` (bins <= cut go left); ``value`` holds the leaves' labels, and
    ``gain[i]`` the squared error that node i's split takes away."""
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    gain: np.ndarray = field(default_factory=lambda: np.zeros(INNER))

    @classmethod
    def whole(cls) -> Tree:
        return cls(np.full(INNER, -1), np.zeros(INNER, np.int64), np.zeros(INNER + 1))

    def forecast(self, x: np.ndarray) -> np.ndarray:
        """Label of the leaf that each row reaches; ``x`` is (features, rows)."""
        return self.value.take(reach(x, self.feature, self.cut, DEPTH))


@dataclass(frozen=True)
class Gradient:
    """How gradient boosting on squared error is done."""

    rounds: int = 100
    rate: float = 0.1
    bins: int = 64


class Boosting:
    """Rows of several models that are boosted together.

    There is one model per fold, which learns from the rows of the others; with ``whole`` one more learns from all rows. A block is ``x, y, ends, own``: bins (features, rows),
    labels without their mean, ascending within each fold, where the folds' rows end, and one number per model and row.
    """

    def __init__(self, df: DataFrame, features: Sequence[str], label: str, fold: str, bins: int, start, checkpoint_every: int,
                 whole: bool = False):
        feats = list(features)
        count, self.mean, self.folds, self.thresholds = outline(df, feats, label, fold, bins)
        self.bins, self.width, self.every = max(map(len, self.thresholds)) + 1, len(feats), checkpoint_every
        folds, thresholds, mean, models = self.folds, self.thresholds, self.mean, len(self.folds) + whole
        self.models = models

        def block(parts):
            x, y, code = (np.concatenate(column) for column in zip(*parts))
            order = np.lexsort((y, code))
            ends = np.searchsorted(code[order], np.arange(len(folds) + 1))
            return pd.DataFrame({"x": [np.ascontiguousarray(x[order].T).tobytes()], "y": [y[order].tobytes()], "ends": [ends.tolist()]})

        def pack(batches):
            parts, size = [], 0
            for b in batches:
                parts.append((bin_features(b[feats].to_numpy(float), thresholds).astype(np.uint8), b[label].to_numpy(float) - mean, np.searchsorted(folds, b[fold])))
                size += len(b)
                if size >= BLOCK_ROWS:
                    yield block(parts)
                    parts, size = [], 0
            if size:
                yield block(parts)

        def unpack(row):
            y = np.frombuffer(row.y)
            return np.frombuffer(row.x, np.uint8).reshape(-1, len(y)), y, row.ends, start(y, models)

        spread = max(df.sparkSession.sparkContext.defaultParallelism, -(-count // PARTITION_ROWS))
        packed = df.select(*feats, label, fold).repartition(spread).mapInPandas(pack, "x binary, y binary, ends array<long>")
        self.packed, self.unpack = materialize(packed), unpack
        self.restart()

    def restart(self) -> None:
        """Give all models the numbers that they began with."""
        self.blocks: RDD = self.packed.rdd.map(self.unpack).persist(StorageLevel.MEMORY_AND_DISK)
        self.old: RDD | None = None
        self.steps = 0

    def update(self, change) -> None:
        """New numbers of all models: ``change(x, y, own)``. They are computed by the next pass."""
        self.steps += 1
        self.old = self.blocks
        self.blocks = self.blocks.map(lambda b: (b[0], b[1], b[2], change(b[0], b[1], b[3]))).persist(StorageLevel.MEMORY_AND_DISK)
        if self.steps % self.every == 0:
            self.blocks.checkpoint()

    def count(self, trees: Mapping[int, Tree], level: int, weighted: bool, use: Mapping[int, Sequence[int]] | None = None) -> tuple[dict, dict]:
        """Sums of a level of each model's tree, in one pass: weights and weighted labels per (feature, node, bin), and
        weighted squared labels per node. ``use`` has the features, by place, that each model may split on.

        With ``weighted``, a row's number is its weight, and the second result has the smallest and largest label of
        each leaf, as (2, leaves) with the smallest negated. Otherwise it is the label, and rows count alike.
        """
        bins, use = self.bins, use or dict.fromkeys(trees, range(self.width))

        def merge(found, more):
            for m, (sums, squares) in more[0].items():
                found[0][m] = (found[0][m][0] + sums, found[0][m][1] + squares) if m in found[0] else (sums, squares)
            for m, ends in more[1].items():
                found[1][m] = np.maximum(found[1][m], ends) if m in found[1] else ends
            return found

        def add_up(x, y, own, m):
            nodes = 1 << level
            place = reach(x, trees[m].feature, trees[m].cut, level)
            labels, weights = (own * y, own) if weighted else (own, None)
            sums, squares = np.zeros((2, len(use[m]), nodes * bins)), np.bincount(place, labels * (y if weighted else own), nodes)
            place *= bins
            for k, feature in enumerate(use[m]):
                cell = place + x[feature]
                sums[0, k], sums[1, k] = np.bincount(cell, weights, nodes * bins), np.bincount(cell, labels, nodes * bins)
            return sums, squares

        def span(x, y, m):
            """Labels ascend within a fold, so the ends of a leaf are its first and last row."""
            leaf, out = reach(x, trees[m].feature, trees[m].cut, DEPTH).astype(np.uint8), np.full((2, INNER + 1), -np.inf)
            for k in range(INNER + 1):
                here = leaf == k
                if here.any():
                    out[:, k] = -y[here.argmax()], y[len(y) - 1 - here[::-1].argmax()]
            return out

        def run(blocks):
            found = {}, {}
            for x, y, ends, own in blocks:
                for m in trees:
                    for f in range(len(ends) - 1):
                        rows = slice(ends[f], ends[f + 1])
                        if f != m and rows.start < rows.stop:
                            part = x[:, rows], y[rows]
                            merge(found, ({m: add_up(*part, own[m, rows], m)}, {m: span(*part, m)} if weighted else {}))
            return [found]

        # A model without any row to learn from has sums of zero.
        found = ({m: (np.zeros((2, len(use[m]), bins << level)), np.zeros(1 << level)) for m in trees},
                 {m: np.full((2, INNER + 1), -np.inf) for m in trees})
        for part in self.blocks.mapPartitions(run).collect():
            merge(found, part)
        if self.old is not None:
            self.old.unpersist()
            self.old = None
        return found

    def close(self) -> None:
        self.blocks.unpersist()


def split(tree: Tree, level: int, sums: np.ndarray, squares: np.ndarray, use: Sequence[int] | None = None) -> tuple[bool, float]:
    """Split a level's nodes where that lowers the weighted squared error most, and set the labels below it.

    Nodes stay whole when no split has rows on both sides and lowers the error. ``sums`` and ``squares`` are those
    of ``Boosting.count`` for this level or one below it, for the features ``use``. Returns whether the tree had these splits before, and how much error they take away.
    """
    nodes, below = 1 << level, len(squares) >> level
    bins = sums.shape[-1] // len(squares)
    w, s = sums.reshape(2, -1, nodes, below, bins).sum(axis=3).transpose(0, 2, 1, 3)
    squares = squares.reshape(nodes, below).sum(axis=1)
    feature, cut, best = np.full(nodes, -1), np.zeros(nodes, np.int64), np.zeros(nodes)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = np.where(w[:, 0].sum(axis=-1) > 0, s[:, 0].sum(axis=-1) / w[:, 0].sum(axis=-1), 0.0)
        values = np.stack([mean, np.zeros(nodes)], axis=1)
        if bins > 1:
            wl, sl = (np.cumsum(a, axis=-1)[..., :-1] for a in (w, s))
            wt, st = (a.sum(axis=-1, keepdims=True) for a in (w, s))
            wr, sr = wt - wl, st - sl
            # A side without rows can differ from 0 by rounding.
            ok = np.minimum(wl, wr) > 1e-13 * wt
            gain = np.where(ok, sl * sl / wl + sr * sr / wr - st * st / wt, -np.inf).reshape(nodes, -1)
            error, node, pick = squares - mean * st[:, 0, 0], np.arange(nodes), gain.argmax(axis=1)
            good = (gain[node, pick] > 1e-9 * np.maximum(error, 0.0)) & (error > 0)
            k, place = np.divmod(pick, bins - 1)
            feature, cut, best = np.where(good, k if use is None else np.asarray(use)[k], -1), np.where(good, place, 0), np.where(good, gain[node, pick], 0.0)
            sides = np.stack([sl[node, k, place] / wl[node, k, place], sr[node, k, place] / wr[node, k, place]], axis=1)
            values = np.where(good[:, None], sides, values)
    here = slice(nodes - 1, 2 * nodes - 1)
    same = np.array_equal(tree.feature[here], feature) and np.array_equal(tree.cut[here], cut)
    tree.feature[here], tree.cut[here], tree.gain[here], tree.value = feature, cut, best, values.ravel()
    return same, float(best.sum())


def fit_gradient(df: DataFrame, features: Sequence[str], label: str, fold_col: str = "fold", rounds: int = 100, rate: float = 0.1,
                 bins: int = 64, checkpoint_every: int = 25) -> tuple[dict[int, Trees], list, float]:
    """Gradient boosting on squared error: one model per fold on the other folds' rows.

    Returns forests for ``forests.predict`` with the bins' thresholds and the mean label. The first tree counts in
    full; later ones follow the gradient, which is twice what is left to explain, times ``rate``.
    """
    rows = fold_rows(df, features, label, fold_col, bins, checkpoint_every)
    fitted = boost(rows, Gradient(rounds, rate, bins))
    rows.close()
    return fitted, rows.thresholds, rows.mean


def fold_rows(df: DataFrame, features: Sequence[str], label: str, fold_col: str, bins: int = 64, checkpoint_every: int = 25, whole: bool = False) -> Boosting:
    """Rows for ``boost``, where every model starts with the labels left to explain."""
    return Boosting(df, features, label, fold_col, bins, lambda y, models: np.tile(y, (models, 1)), checkpoint_every, whole)


def boost(rows: Boosting, model: Gradient, left_out: Sequence | None = None, use: Mapping[int, Sequence[int]] | None = None) -> dict[int, Trees]:
    """Boost the models of ``rows`` that are named by the folds ``left_out`` (default: all), each on its features ``use``.

    The model that learns from all rows is named None.
    """
    names, rate, grown = [*rows.folds, None][:rows.models], model.rate, []
    use = {m: use[name] if use else range(rows.width) for m, name in enumerate(names) if left_out is None or name in left_out}

    def explain(x, own, trees):
        own = own.copy()
        for m, tree in trees.items():
            own[m] -= tree.forecast(x)
        return own

    for t in range(model.rounds):
        trees = {m: Tree.whole() for m in use}
        for level in range(DEPTH):
            found, _ = rows.count(trees, level, False, use)
            for m, tree in trees.items():
                split(tree, level, *found[m], use[m])
        for tree in trees.values():
            tree.value = tree.value * (2 * rate if t else 1.0)
        grown.append(trees)
        if t + 1 < model.rounds:
            rows.update(lambda x, y, own, trees=trees: explain(x, own, trees))

    def forest(m):
        own = [trees[m] for trees in grown]
        importance = np.zeros(rows.width)
        for tree in own:
            np.add.at(importance, tree.feature, tree.gain)
        # A forest forecasts the mean of its trees, boosted trees add up.
        return Trees(np.stack([t.feature for t in own]), np.stack([t.cut for t in own]), np.stack([t.value for t in own]) * len(own), importance)

    return {names[m]: forest(m) for m in use}


def fit_fold_models(df: DataFrame, features: Sequence[str], label: str, fold_col: str = "fold",
                    rounds: int = 300, rate: float = 0.01, n_bins: int = 64,
                    checkpoint_every: int = 25) -> tuple[dict, float, list]:
    """Boost one AdaBoost.R2 model per fold on the other folds' rows.

    Returns ({fold: [(tree, weight), ...]}, label mean, thresholds); tree values are centred on
    that mean and split on bins of the thresholds.
    Thresholds are ``n_bins`` quantiles of each feature over all training rows.
    """
    rows = Boosting(df, features, label, fold_col, n_bins, lambda y, models: np.ones((models, len(y))), checkpoint_every)
    models = {m: [] for m in range(len(rows.folds))}
    trees = {m: Tree.whole() for m in models} if rounds > 0 else {}
    level, error, total = dict.fromkeys(models, 0), {}, {}
    while trees:
        found, ends = rows.count(trees, DEPTH - 1, True)
        steps = {}
        for m, tree in list(trees.items()):
            (sums, squares), same = found[m], True
            while same and level[m] < DEPTH:
                if level[m] == 0:
                    total[m] = sums[0, 0].sum()
                    error[m] = squares.sum() - sums[1, 0].sum() ** 2 / max(total[m], 1e-300)
                same, gain = split(tree, level[m], sums, squares)
                error[m] -= gain
                level[m] += 1
            if not same:
                continue
            largest = max(np.max(ends[m] + [[1], [-1]] * tree.value), 0.0)
            err = error[m] / (largest ** 2 * total[m]) if largest > 0 else 0.0
            done = Tree(tree.feature.copy(), tree.cut.copy(), tree.value)
            if 0 < err < 0.5:
                beta = err / (1.0 - err)
                models[m].append((done, rate * np.log(1.0 / beta)))
                steps[m] = done, largest, rate * np.log(beta), total[m]
            elif err <= 0 or not models[m]:
                models[m].append((done, 1.0))
            level[m] = 0
            if m not in steps or len(models[m]) == rounds:
                del trees[m]

        def reweigh(x, y, own, steps=steps):
            """Square loss: w *= beta^((1 - (e/e_max)^2) * rate); weights are kept near a total of 1."""
            own = own.copy()
            for m, (tree, most, step, weight) in steps.items():
                own[m] *= np.exp((1.0 - ((y - tree.forecast(x)) / most) ** 2) * step) / weight
            return own

        if steps and trees:
            rows.update(reweigh)
    rows.close()
    return {rows.folds[m]: found for m, found in models.items()}, rows.mean, rows.thresholds


def weighted_median(preds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per row (axis 0), the prediction at which the sorted trees' cumulative weight first
    reaches half the total; ``preds`` is (rows, trees)."""
    order = np.argsort(preds, axis=1, kind="stable")
    cdf = np.cumsum(weights[order], axis=1)
    pick = np.argmax(cdf >= 0.5 * cdf[:, -1:], axis=1)
    rows = np.arange(len(preds))
    return preds[rows, order[rows, pick]]


def predict_rows(x: np.ndarray, trees, thresholds) -> np.ndarray:
    """Weighted-median prediction (centred) of one model's trees for the rows ``x``."""
    bins = np.ascontiguousarray(bin_features(x, thresholds).astype(np.uint8).T)
    preds = np.stack([t.forecast(bins) for t, _ in trees], axis=1)
    return weighted_median(preds, np.array([w for _, w in trees]))


def predict(df: DataFrame, features: Sequence[str], id_col: str, models: dict, y_mean: float,
            thresholds, fold_col: str | None = None) -> DataFrame:
    """(id, prediction): each row by its own fold's model with ``fold_col``, else the mean of all."""
    feats = list(features)

    def run(batches):
        for pdf in batches:
            x = pdf[feats].to_numpy(float)
            if fold_col:
                pred = np.zeros(len(x))
                fold = pdf[fold_col].to_numpy()
                for f, trees in models.items():
                    m = fold == f
                    if m.any():
                        pred[m] = predict_rows(x[m], trees, thresholds)
            else:
                pred = np.mean([predict_rows(x, trees, thresholds) for trees in models.values()], axis=0)
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), "prediction": pred + y_mean})

    cols = [id_col, *feats] + ([fold_col] if fold_col else [])
    return df.select(*cols).mapInPandas(run, f"{id_col} long, prediction double")
