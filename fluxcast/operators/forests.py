"""Forests of regression trees for many folds at once, grown level by level over packed rows.

The features are cut into bins once and the rows are packed into blocks of small integers. Every
level of all trees is then one Spark job: tasks add up the labels per (tree, node, feature, bin) of
their block, the sums of a tree's blocks meet in one group, and that group picks the best split of
each node. The driver only holds the trees. A task counts the trees of its share one after the
other, so it never holds the sums of many.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.session import materialize

SEED = 2018
#: Rows per block, and rows that are counted at a time, so that they stay in the processor's cache.
BLOCK_ROWS, CHUNK_ROWS = 1 << 20, 1 << 16
#: How often a row is drawn for a bootstrap sample (Poisson with mean 1), by a random 16-bit number.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1.0) / np.array([1, 1, 2, 6, 24, 120, 720, 5040])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


@dataclass(frozen=True)
class Forest:
    """How trees are grown: each split considers ``tried`` randomly drawn features, or that share of them if it is below 1."""

    trees: int
    depth: int
    tried: float
    min_leaf: int = 1
    bootstrap: bool = True
    bins: int = 32

    def draws(self, features: int) -> int:
        """How many of ``features`` a split considers."""
        return min(features, int(np.ceil(self.tried * features)) if self.tried < 1 else int(self.tried))


@dataclass
class Trees:
    """Complete binary trees in level order, one per row: node i splits on ``feature[i]`` (-1: not at
    all, rows go left), bins up to ``cut[i]`` go left; ``value`` holds the forecasts of the lowest level.
    ``importance`` is how much of the squared error each feature's splits take away."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    importance: np.ndarray | None = None


@dataclass(frozen=True)
class Packed:
    """Blocks of binned rows, their features, the bins' thresholds, the mean label and the values of the key."""

    blocks: DataFrame
    features: list[str]
    thresholds: list
    mean: float
    keys: list
    bins: int


def bin_features(x: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Bin of each value: the number of thresholds below it, so x <= t_b lies in bins 0..b."""
    return np.stack([np.searchsorted(t, x[:, j], side="left") for j, t in enumerate(thresholds)], axis=1)


def outline(df: DataFrame, features: Sequence[str], label: str, key: str, bins: int) -> tuple[int, float, list, list]:
    """Number of rows, mean label, values of ``key``, and each feature's thresholds at ``bins`` quantiles."""
    rows, mean = df.agg(F.count("*"), F.avg(label)).first()
    keys = sorted(r[0] for r in df.select(key).distinct().collect())
    return rows, float(mean or 0.0), keys, [
        np.unique(np.asarray(t, float)) for t in df.approxQuantile(list(features), [k / bins for k in range(1, bins)], 1e-3)]


def reach(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Node, within its level, that each row reaches after ``levels`` levels; ``x`` is (features, rows)."""
    rows, flat, place = np.arange(x.shape[1]), x.ravel(), np.zeros(x.shape[1], np.intp)
    start = np.maximum(feature, 0).astype(np.intp) * x.shape[1]
    cut = np.where(feature < 0, 255, cut).astype(np.uint8)
    for level in range(levels):
        here = slice((1 << level) - 1, (2 << level) - 1)
        at = start[here].take(place, mode="clip")
        at += rows
        right = flat.take(at, mode="clip") > cut[here].take(place, mode="clip")
        place += place
        place += right
    return place


def _tried(tree: int, level: int, among: np.ndarray, tried: int) -> np.ndarray:
    """(nodes, tried): the features that each node of a level may split on, drawn from ``among``."""
    if tried >= len(among):
        return np.broadcast_to(among, (1 << level, len(among)))
    draw = np.random.default_rng([SEED, tree, level]).random((1 << level, len(among)))
    return among[np.argsort(draw, axis=1)[:, :tried]]


def _sums(x: np.ndarray, y: np.ndarray, place: np.ndarray, weight: np.ndarray, tried: np.ndarray, bins: int) -> np.ndarray:
    """(2, tried, nodes, bins): rows and sum of labels of every cell."""
    nodes, count = tried.shape
    size, rows, base, flat = nodes * bins, np.arange(x.shape[1]), place * bins, x.ravel()
    out, labels = np.empty((2, count, size)), weight * y
    for k in range(count):
        own = x[tried[0, k]]
        if (tried[:, k] != tried[0, k]).any():
            at = (tried[:, k] * x.shape[1]).take(place, mode="clip")
            at += rows
            own = flat.take(at, mode="clip")
        cell = base + own
        out[0, k], out[1, k] = np.bincount(cell, weight, size), np.bincount(cell, labels, size)
    return out.reshape(2, count, nodes, bins)


def _choose(sums: np.ndarray, tried: np.ndarray, min_leaf: int) -> tuple[np.ndarray, ...]:
    """Feature, cut, mean label left and right, own mean label and gain of the split that lowers each node's squared error most."""
    n, s = np.cumsum(sums, axis=-1).transpose(0, 2, 1, 3)
    total, label = n[:, :1, -1:], s[:, :1, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        right, rest = total - n, label - s
        gain = np.where((n >= min_leaf) & (right >= min_leaf), s * s / n + rest * rest / right - label * label / total, 0.0)
        flat = gain.reshape(len(gain), -1)
        best = flat.argmax(axis=1)
        node, (k, cut) = np.arange(len(gain)), np.divmod(best, n.shape[-1])
        mean = np.nan_to_num(label / total)[:, 0, 0]
        split = flat[node, best] > 1e-12 * np.abs(mean * label[:, 0, 0])
        sides = (s[node, k, cut] / n[node, k, cut], rest[node, k, cut] / right[node, k, cut])
    return (np.where(split, tried[node, k], -1).astype(np.int8), cut.astype(np.uint8), *(np.where(split, side, np.nan) for side in sides), mean,
            np.where(split, flat[node, best], 0.0))


def pack(df: DataFrame, features: Sequence[str], label: str, key: str, bins: int) -> Packed:
    """Rows as blocks of bins, written once for any number of forests.

    Few blocks are repeated, so that every core can count a share of the trees.
    """
    feats = list(features)
    rows, mean, keys, thresholds = outline(df, feats, label, key, bins)

    def run(batches):
        parts = [(bin_features(b[feats].to_numpy(float), thresholds).astype(np.uint8), b[label].to_numpy(float) - mean,
                  np.searchsorted(keys, b[key]).astype(np.int16)) for b in batches]
        if parts:
            x, y, code = (np.concatenate(column) for column in zip(*parts))
            yield pd.DataFrame({"x": [np.ascontiguousarray(x.T).tobytes()], "y": [y.tobytes()], "code": [code.tobytes()]})

    blocks = max(1, -(-rows // BLOCK_ROWS))
    packed = df.select(*feats, F.col(label).cast("double").alias(label), key).repartition(blocks).mapInPandas(run, "x binary, y binary, code binary")
    packed = materialize(packed.withColumn("block", F.spark_partition_id()))
    split = max(1, -(-3 * df.sparkSession.sparkContext.defaultParallelism // blocks))
    tasks = packed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(split - 1)))).withColumn("shares", F.lit(split))
    return Packed(materialize(tasks.repartitionByRange(blocks * split, "block", "share")), feats, thresholds, mean, keys, bins)


def fit(df: DataFrame, features: Sequence[str], label: str, key: str, learn: Mapping[int, Sequence], forest: Forest) -> tuple[dict[int, Trees], list, float]:
    """One forest per entry of ``learn``, from the rows whose ``key`` is among its values.

    Returns the forests, the thresholds of the bins, and the mean label, which their forecasts leave out.
    """
    packed = pack(df, features, label, key, forest.bins)
    return grow(packed, learn, forest), packed.thresholds, packed.mean


def grow(packed: Packed, learn: Mapping[int, Sequence], forest: Forest, use: Mapping[int, Sequence[int]] | None = None) -> dict[int, Trees]:
    """The forests of ``fit`` on packed rows. ``use`` names the features, by place, that each forest may split on, equally many for all."""
    names, width, blocks, keys, bins = list(learn), len(packed.features), packed.blocks, packed.keys, packed.bins
    among = [np.asarray(use[name] if use else range(width)) for name in names]
    draws = forest.draws(len(among[0]))
    member = np.array([[k in set(learn[name]) for k in keys] for name in names])
    count = len(names) * forest.trees
    feature, cut = np.full((count, (1 << forest.depth) - 1), -1, np.int8), np.zeros((count, (1 << forest.depth) - 1), np.uint8)
    value, importance = np.zeros((count, 1)), np.zeros((count, width))
    for level in range(forest.depth):
        nodes = 1 << level
        # Trees whose sums are added up together: about 4 MB a block.
        lot = max(1, (1 << 18) // (nodes * draws * bins))

        def add_up(batches):
            for batch in batches:
                for block in batch.itertuples():
                    y, code = np.frombuffer(block.y), np.frombuffer(block.code, np.int16)
                    x = np.frombuffer(block.x, np.uint8).reshape(width, -1)
                    for model in range(len(names)):
                        used = np.flatnonzero(member[model][code])
                        xm, ym = x[:, used], y[used]
                        for tree in range(model * forest.trees + block.share, (model + 1) * forest.trees, block.shares):
                            tried, sums = _tried(tree, level, among[model], draws), 0.0
                            draw = np.random.default_rng([SEED, tree, block.block])
                            for start in range(0, len(ym), CHUNK_ROWS):
                                xc, yc = xm[:, start:start + CHUNK_ROWS], ym[start:start + CHUNK_ROWS]
                                weight = np.ones(len(yc))
                                if forest.bootstrap:
                                    weight = DRAWS.take(draw.integers(0, 1 << 16, len(yc), np.uint16), mode="clip")
                                    drawn = np.flatnonzero(weight)
                                    xc, yc, weight = (a.take(drawn, axis=-1, mode="clip") for a in (xc, yc, weight))
                                sums = sums + _sums(np.ascontiguousarray(xc), yc, reach(xc, feature[tree], cut[tree], level), weight, tried, bins)
                            if len(ym):
                                yield pd.DataFrame({"lot": [tree // lot], "tree": [tree], "sums": [sums.tobytes()]})

        def choose(parts):
            out = []
            for tree, own in parts.groupby("tree")["sums"]:
                sums = sum(np.frombuffer(part) for part in own).reshape(2, draws, 1 << level, bins)
                out.append((tree, *(a.tobytes() for a in _choose(sums, _tried(tree, level, among[tree // forest.trees], draws), forest.min_leaf))))
            return pd.DataFrame(out, columns=["tree", "feature", "cut", "low", "high", "mean", "gain"])

        found = blocks.mapInPandas(add_up, "lot long, tree long, sums binary").groupBy("lot").applyInPandas(
            choose, "tree long, feature binary, cut binary, low binary, high binary, mean binary, gain binary").toPandas()
        sides = np.full((count, nodes, 2), np.nan)
        for row in found.itertuples():
            feature[row.tree, nodes - 1:2 * nodes - 1] = np.frombuffer(row.feature, np.int8)
            cut[row.tree, nodes - 1:2 * nodes - 1] = np.frombuffer(row.cut, np.uint8)
            sides[row.tree] = np.stack([np.frombuffer(row.low), np.frombuffer(row.high)], axis=1)
            np.add.at(importance[row.tree], feature[row.tree, nodes - 1:2 * nodes - 1], np.frombuffer(row.gain))
            if level == 0:
                value[row.tree] = np.frombuffer(row.mean)
        value = np.where(np.isnan(sides), value[:, :, None], sides).reshape(count, 2 * nodes)
    own = {name: slice(k * forest.trees, (k + 1) * forest.trees) for k, name in enumerate(names)}
    # Every tree counts alike.
    importance /= np.maximum(importance.sum(axis=1, keepdims=True), 1e-300)
    return {name: Trees(feature[part], cut[part], value[part], importance[part].mean(axis=0)) for name, part in own.items()}


def predict(df: DataFrame, features: Sequence[str], keep: Sequence[str], forests: Mapping[int, Trees], thresholds: Sequence[np.ndarray],
            mean: float, key: str | None = None) -> DataFrame:
    """The columns ``keep`` and ``prediction``: each row by the forest of its ``key``, or without one by the mean of all forests."""
    feats = list(features)
    shared = df.sparkSession.sparkContext.broadcast(dict(forests))

    def average(x, trees):
        levels = int(np.log2(trees.value.shape[1]))
        return sum(v.take(reach(x, f, c, levels)) for f, c, v in zip(trees.feature, trees.cut, trees.value)) / len(trees.value)

    def run(batches):
        for pdf in batches:
            x = np.ascontiguousarray(bin_features(pdf[feats].to_numpy(float), thresholds).astype(np.uint8).T)
            if key is None:
                found = sum(average(x, trees) for trees in shared.value.values()) / len(shared.value)
            else:
                found = np.zeros(len(pdf))
                for name, rows in pdf.groupby(key).indices.items():
                    found[rows] = average(x[:, rows], shared.value[name])
            yield pdf[list(keep)].assign(prediction=found + mean)

    schema = ", ".join(f"{name} {kind}" for name, kind in df.select(*keep).dtypes)
    return df.select(*dict.fromkeys([*keep, *([key] if key else []), *feats])).mapInPandas(run, f"{schema}, prediction double")


def save(trees: Trees, features: Sequence[str], thresholds: Sequence[np.ndarray], mean: float, path: str) -> None:
    """Write a forest as a Parquet table with one row per tree, in level order of its nodes.

    Rows with ``feature <= limit`` go left; a node without a feature sends all rows left. ``value`` are the forecasts
    of the lowest level, and the forest's forecast is the mean of its trees.
    """
    rows = []
    for k, (feature, cut, value) in enumerate(zip(trees.feature, trees.cut, trees.value)):
        nodes = [(None, None) if f < 0 else (features[f], float(thresholds[f][c])) for f, c in zip(feature, cut)]
        rows.append((k, [f for f, _ in nodes], [limit for _, limit in nodes], (value + mean).tolist()))
    SparkSession.active().createDataFrame(rows, "tree int, feature array<string>, limit array<double>, value array<double>").write.parquet(path)
