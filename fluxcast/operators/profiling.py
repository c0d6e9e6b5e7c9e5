"""Profiles and the numbers behind the project's charts, each as one or two aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxcast.operators.quantiles import exact_percentiles

# Quartile names and their fractions, as box plots and summaries report them.
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Values that one task tells apart, at most about; it bounds the task's memory and changes no result.
VALUES_PER_TASK = 1_000_000


def _num(c: str) -> Column:
    return F.col(c).cast("double")


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "column_name",
         value: str = "value", cast: str | None = None) -> DataFrame:
    """Wide to long: one row per input row and column in ``cols``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("n"),
                               (F.col(c).cast(cast) if cast else F.col(c)).alias("v")) for c in cols])
    return (df.select(*ids, F.explode(pairs).alias("__p"))
            .select(*ids, F.col("__p.n").alias(name), F.col("__p.v").alias(value)))


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "attribute") -> DataFrame:
    """Frequency of each non-null value of each column, the value as text: (attribute, value, rows)."""
    long = melt(df, [], cols, name, "value", "string").where(F.col("value").isNotNull())
    return long.groupBy(name, "value").agg(F.count(F.lit(1)).alias("rows"))


def check_dependency(df: DataFrame, id_col: str, attrs: Sequence[str]) -> DataFrame:
    """Entities whose supposedly fixed attribute takes more than one non-null value (as text)."""
    long = melt(df.where(F.col(id_col).isNotNull()), [id_col], attrs, "attribute", "value", "string")
    counts = long.where(F.col("value").isNotNull()).groupBy("attribute", id_col).agg(
        F.count_distinct("value").alias("values"))
    return counts.where(F.col("values") > 1)


def _present(field: T.StructField) -> Column:
    """The column with NaN as null."""
    c = F.col(field.name)
    return F.when(~F.isnan(c), c) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else c


def distinct_counts(df: DataFrame) -> DataFrame:
    """``column_name`` and ``distinct_values``, exact, of each column that has a value.

    Every batch of rows passes on each of its values once, so a frequent value is no burden, and the
    values are dealt over as many tasks as their number needs.
    """
    def values_of(fields: list[T.StructField]) -> DataFrame:
        def found(batches):
            for batch in batches:
                for place, column in enumerate(batch.columns):
                    values = pc.drop_null(pc.unique(column))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), place, np.int32)), values], ["place", "value"])

        # Adding 0 turns -0.0 into 0.0, which is equal to it.
        floats = isinstance(fields[0].dataType, (T.DoubleType, T.FloatType))
        columns = [(_present(f) + F.lit(0).cast(f.dataType) if floats else F.col(f.name)).alias(f.name) for f in fields]
        schema = T.StructType([T.StructField("place", T.IntegerType()), T.StructField("value", fields[0].dataType)])
        # Two parts at least, so that this is a stage of its own and no task tells values of several types apart.
        counts = df.select(*columns).mapInArrow(found, schema).repartition(
            2 + rows * len(fields) // VALUES_PER_TASK, "place", "value").distinct().groupBy("place").agg(F.count("*").alias("distinct_values"))
        return counts.select(F.array(*(F.lit(f.name) for f in fields))[F.col("place")].alias("column_name"), "distinct_values")

    rows, kinds = df.count(), {}
    for field in df.schema.fields:
        kinds.setdefault(field.dataType, []).append(field)
    return reduce(DataFrame.unionByName, map(values_of, kinds.values()))


def profile(df: DataFrame, table_name: str, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Row count and, per column, its Spark type, nulls (NaN counted as null) and distinct values.

    ``approx`` uses HyperLogLog++ sketches (``approx_count_distinct``), which one pass merges
    instead of shuffling all values.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(_present(f).isNull()).alias(f"n__{f.name}"))
        if approx:
            aggs.append(F.approx_count_distinct(_present(f), rsd).alias(f"d__{f.name}"))
    parts = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               F.lit(f.dataType.simpleString()).alias("data_type"),
                               F.col(f"n__{f.name}").cast("long").alias("nulls"),
                               *([F.col(f"d__{f.name}").cast("long").alias("distinct_values")] if approx else []))
                      for f in df.schema.fields])
    out = df.agg(*aggs).select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("rows"), F.explode(parts).alias("__p")).select(
        "table_name", "rows", "__p.*")
    if not approx:
        out = out.join(distinct_counts(df), "column_name", "left").withColumn("distinct_values", F.coalesce("distinct_values", F.lit(0)).cast("long"))
    return out.select("table_name", "column_name", "data_type", "rows", "nulls", "distinct_values")


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, linearly interpolated quartiles and max of each column."""
    long = melt(df, [], cols, "column_name", "value", "double").where(F.col("value").isNotNull())
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    # A column is one group of all its rows: its quartiles are found by counting, not by
    # collecting its values in one task.
    q = exact_percentiles(long, ["column_name"], "value", QUARTILES).drop("rows")
    return basic.join(q, "column_name").select(
        "column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max")


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson r over rows where both exist; null when either side is constant or n < 2."""
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x.cast("double"))
    yy = F.when(both, y.cast("double"))
    sx, sy = F.stddev_samp(xx), F.stddev_samp(yy)
    return F.when((F.count(xx) >= 2) & (sx > 0) & (sy > 0),
                  F.try_divide(F.covar_samp(xx, yy), sx * sy))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """r for every ordered pair (a, b) of ``cols``, a = b included, from one aggregate."""
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(pearson(F.col(a), F.col(b)).alias(f"r__{a}__{b}"))
            pairs.append((a, b))
    wide = df.agg(*aggs)
    entries = []
    for a, b in pairs:
        entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"r__{a}__{b}").alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(f"r__{a}__{b}").alias("r")))
    return wide.select(F.explode(F.array(*entries)).alias("__e")).select("__e.a", "__e.b", "__e.r")


def linear_trend(df: DataFrame, x: str, y: str, group: str | None = None,
                 count_name: str = "rows") -> DataFrame:
    """Least-squares line y = intercept + slope*x and r2, per group (non-null) and overall."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xx, yy = F.when(both, _num(x)), F.when(both, _num(y))
    n = F.count(xx)
    vx, vy = F.var_pop(xx), F.var_pop(yy)
    slope = F.when((n >= 2) & (vx > 0), F.try_divide(F.covar_pop(xx, yy), vx))
    aggs = [n.alias(count_name), slope.alias("slope"),
            F.when((n >= 2) & (vx > 0), F.avg(yy) - slope * F.avg(xx)).alias("intercept"),
            F.when((n >= 2) & (vx > 0) & (vy > 0),
                   F.pow(F.try_divide(F.covar_pop(xx, yy), F.sqrt(vx * vy)), 2)).alias("r2")]
    if group is None:
        return df.agg(*aggs)
    out = df.rollup(group).agg(*aggs, F.grouping(group).alias("__g"))
    return out.where((F.col("__g") == 1) | F.col(group).isNotNull()).drop("__g")


def equal_width_bins(values: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins over its min..max per ``by`` group.

    Bin i holds lo_i <= x < hi_i (the last bin also the maximum); empty bins are listed. If all
    values are equal there is one bin of width 0. Returns by..., bin, lo, hi, rows, total, width.
    """
    by = list(by)
    v = values.where(F.col(value).isNotNull())
    stats = v.groupBy(*by).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"),
                               F.count(F.lit(1)).alias("total"))
    stats = stats.withColumn("width", (F.col("__hi") - F.col("__lo")) / bins)
    nb = F.when(F.col("width") > 0, F.lit(bins)).otherwise(F.lit(1))
    grid = stats.select(*by, "__lo", "__hi", "total", "width",
                        F.explode(F.sequence(F.lit(0), nb - 1)).alias("bin"))
    idx = F.when(F.col("width") > 0,
                 F.least(F.floor((F.col(value) - F.col("__lo")) / F.col("width")), F.lit(bins - 1))
                 ).otherwise(F.lit(0)).cast("int")
    if by:
        joined = v.join(stats, by, "inner")
    else:
        # One group: its bounds are scalar subqueries, computed once, with no join.
        joined = v.select(value, *[stats.select(c).scalar().alias(c) for c in ("__lo", "width")])
    counts = joined.select(*by, idx.alias("bin")).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("rows"))
    out = grid.join(counts, by + ["bin"], "left")
    return out.select(*by, "bin",
                      (F.col("__lo") + F.col("bin") * F.col("width")).alias("lo"),
                      (F.col("__lo") + (F.col("bin") + 1) * F.col("width")).alias("hi"),
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "total", "width")


def box_stats(long: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of ``value`` per key group.

    Quartiles are found by counting (``exact_percentiles``), so a hot group is never held in one
    task; rows are joined back to their group's fences to find the whiskers and count outliers
    in a second aggregate.
    """
    keys = list(keys)
    v = long.where(F.col(value).isNotNull())
    q = exact_percentiles(v, keys, value, QUARTILES)
    q = (q.withColumn("__lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
         .withColumn("__hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    j = v.join(q.select(*keys, "__lo", "__hi"), keys, "inner")
    w = j.groupBy(*keys).agg(
        F.min(F.when(F.col(value) >= F.col("__lo"), F.col(value))).alias("low_whisker"),
        F.max(F.when(F.col(value) <= F.col("__hi"), F.col(value))).alias("high_whisker"),
        F.count_if((F.col(value) < F.col("__lo")) | (F.col(value) > F.col("__hi"))).alias("outliers"))
    return q.join(w, keys, "inner").select(*keys, "rows", "q1", "median", "q3", "low_whisker",
                                           "high_whisker", "outliers")
