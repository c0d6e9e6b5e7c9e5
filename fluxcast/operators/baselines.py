"""Naive forecasts: global mean, entity mean or median, and persistence ("same as k months ago")."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.operators.metrics import _sq_err


def global_mean(train: DataFrame, target: str) -> DataFrame:
    """One-row table holding the mean of ``target``."""
    return train.agg(F.avg(target).alias("__mean"))


def predict_global_mean(train: DataFrame, test: DataFrame, target: str,
                        out: str = "prediction") -> DataFrame:
    """Every test row gets the training mean (a scalar subquery, computed once)."""
    return test.withColumn(out, global_mean(train, target).select("__mean").scalar())


def predict_group_stat(train: DataFrame, test: DataFrame, by: str, target: str, stat: str = "mean",
                       fallback_global: bool = False, out: str = "prediction") -> DataFrame:
    """Per-entity mean or median of the training target; unseen entities stay null unless
    ``fallback_global``, then they take the global training mean."""
    agg = F.avg(target) if stat == "mean" else F.median(target)
    stats = train.groupBy(by).agg(agg.alias("__stat"))
    res = test.join(stats, by, "left")
    pred = F.col("__stat")
    if fallback_global:
        pred = F.coalesce(pred, global_mean(train, target).select("__mean").scalar())
    return res.withColumn(out, pred).drop("__stat")


def backtest_persistence(labelled: DataFrame, target: str = "volume", lags: Sequence[int] = (1, 2),
                         fill_lags: Sequence[int] = (1,), by: str = "market_domain",
                         id_col: str = "customer_id", period_col: str = "period") -> DataFrame:
    """Score "same as k periods earlier" per lag and group, plus one overall row per lag.

    The forecast is the target exactly k periods earlier (a skipped period gives none). For lags
    in ``fill_lags`` a missing forecast takes the entity's mean over all its labelled rows; for
    other lags such rows are not scored. Output: lag, <by>, rows, rmse, where a null <by> is the
    overall row (rows with a null <by> count only there).
    """
    w = Window.partitionBy(id_col).orderBy(period_col)
    entity_mean = F.avg(target).over(Window.partitionBy(id_col))
    per_lag = []
    for k in lags:
        lagged = F.max(target).over(w.rangeBetween(-k, -k))
        f = F.coalesce(lagged, entity_mean) if k in fill_lags else lagged
        per_lag.append(f.alias(f"__f{k}"))
    forecasts = [F.struct(F.lit(k).alias("lag"), F.col(f"__f{k}").alias("forecast")) for k in lags]
    scored = (labelled.select(by, target, *per_lag)
              .select(by, target, F.explode(F.array(*forecasts)).alias("__f"))
              .select(by, target, F.col("__f.lag").alias("lag"), F.col("__f.forecast").alias("forecast"))
              .where(F.col("forecast").isNotNull()))
    out = scored.rollup("lag", by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(_sq_err(target, "forecast"))).alias("rmse"),
        F.grouping(by).alias("__g_by"), F.grouping("lag").alias("__g_lag"))
    out = out.where((F.col("__g_lag") == 0) & ((F.col("__g_by") == 1) | F.col(by).isNotNull()))
    return out.select(F.col("lag").cast("int").alias("lag"), by, "rows", "rmse")
