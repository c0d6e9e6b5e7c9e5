"""Exact percentiles per group without holding a group's values in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in one task, so a
hot group of continuous readings (one plant, one gas type) is bounded by that task's memory.
Here the values at the needed ranks are found by counting instead:

1. Values are counted per (group, value): partial aggregation turns a value repeated in a third
   of the rows into one row.
2. Each wanted rank starts in the interval [-inf, +inf] of its group. An interval holding more
   than ``max_distinct`` distinct values is cut into ``fanout`` equal-width buckets between its
   smallest and largest value; bucket counts (one row per bucket) and their running totals give
   the bucket that holds the rank, which becomes the rank's next interval. Every cut keeps the
   smallest and the largest value apart, so intervals shrink at each level.
3. Once an interval is small, a window over its distinct values (at most ``max_distinct`` rows)
   with running counts picks the value at the rank.

Counts are exact at every step, so the result is exact; the buckets only bound the work. The
percentile interpolates linearly between the two closest ranks, as Spark's ``percentile`` does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.operators.ordering import _null_safe_join
from fluxcast.session import materialize

IV = ["__a", "__b"]


def _resolve_ranks(counted: DataFrame, keys: list[str], ranks: DataFrame, fanout: int,
                   max_distinct: int, max_levels: int, held: list) -> DataFrame:
    """(keys, __rank, __value): the value at each 0-based rank of its group's sorted values.

    Per-level interval statistics are cached and appended to ``held`` for the caller to release.
    """
    pending = ranks.select(*keys, "__rank", F.lit(float("-inf")).alias("__a"),
                           F.lit(float("inf")).alias("__b"), F.lit(0).cast("long").alias("__base"))
    found = []
    for level in range(max_levels + 1):
        intervals = pending.select(*keys, *IV).distinct()
        cand = _null_safe_join(counted, intervals, keys, "inner").where(
            (F.col("__v") >= F.col("__a")) & (F.col("__v") <= F.col("__b")))
        stats = cand.groupBy(*keys, *IV).agg(F.count(F.lit(1)).alias("__d"),
                                             F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
        stats = stats.cache()
        held.append(stats)
        last = level == max_levels
        small = stats if last else stats.where(F.col("__d") <= max_distinct)
        inside = _null_safe_join(cand, small.select(*keys, *IV), keys + IV, "inner")
        w = Window.partitionBy(*keys, *IV).orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
        inside = inside.withColumn("__before", F.coalesce(F.sum("__c").over(w), F.lit(0)))
        start = F.col("__base") + F.col("__before")
        picked = _null_safe_join(pending, inside, keys + IV, "inner").where(
            (F.col("__rank") >= start) & (F.col("__rank") < start + F.col("__c")))
        found.append(picked.select(*keys, "__rank", F.col("__v").alias("__value")))
        big = stats.where(F.col("__d") > max_distinct)
        if last or big.isEmpty():
            break
        cut = _null_safe_join(cand, big.select(*keys, *IV, "__lo", "__hi"), keys + IV, "inner")
        width = (F.col("__hi") - F.col("__lo")) / fanout
        bucket = F.least(F.floor((F.col("__v") - F.col("__lo")) / width), F.lit(fanout - 1))
        buckets = cut.groupBy(*keys, *IV, bucket.alias("__k")).agg(
            F.sum("__c").alias("__kc"), F.min("__v").alias("__ka"), F.max("__v").alias("__kb"))
        wb = Window.partitionBy(*keys, *IV).orderBy("__k").rowsBetween(Window.unboundedPreceding, -1)
        buckets = buckets.withColumn("__kbefore", F.coalesce(F.sum("__kc").over(wb), F.lit(0)))
        start = F.col("__base") + F.col("__kbefore")
        moved = _null_safe_join(pending, buckets, keys + IV, "inner").where(
            (F.col("__rank") >= start) & (F.col("__rank") < start + F.col("__kc")))
        # A checkpoint, not a cache: it also cuts the plan, which would otherwise nest every
        # earlier level several times.
        pending = materialize(moved.select(*keys, "__rank", F.col("__ka").alias("__a"),
                                           F.col("__kb").alias("__b"), start.cast("long").alias("__base")))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float],
                      fanout: int = 1024, max_distinct: int = 200_000, max_levels: int = 8) -> DataFrame:
    """One row per group of ``keys`` (null is a group value) with non-null ``value``s: a column
    per name in ``probs`` holding that exact percentile, and ``rows``, the non-null count.

    Matches Spark's ``percentile``: at position p * (n - 1) it interpolates linearly between the
    values at the two closest ranks. No task holds more than ``max_distinct`` values of a group
    unless ``max_levels`` cuts did not suffice.
    """
    keys = list(keys)
    whole = not keys
    base = df.withColumn("__all", F.lit(0)) if whole else df
    keys = ["__all"] if whole else keys
    counted = materialize(base.where(F.col(value).isNotNull())
                          .groupBy(*keys, F.col(value).cast("double").alias("__v"))
                          .agg(F.count(F.lit(1)).alias("__c")))
    totals = counted.groupBy(*keys).agg(F.sum("__c").alias("rows"))
    wanted = None
    for name, p in probs.items():
        pos = (F.col("rows") - 1) * F.lit(float(p))
        part = totals.select(*keys, "rows", F.lit(name).alias("__name"), pos.alias("__pos"),
                             F.floor(pos).cast("long").alias("__lo"), F.ceil(pos).cast("long").alias("__hi"))
        wanted = part if wanted is None else wanted.unionByName(part)
    ranks = (wanted.select(*keys, F.col("__lo").alias("__rank"))
             .unionByName(wanted.select(*keys, F.col("__hi").alias("__rank"))).distinct())
    held = []
    values = materialize(_resolve_ranks(counted, keys, ranks, fanout, max_distinct, max_levels, held))
    for table in held:
        table.unpersist()
    lo = values.select(*keys, F.col("__rank").alias("__lo"), F.col("__value").alias("__vlo"))
    hi = values.select(*keys, F.col("__rank").alias("__hi"), F.col("__value").alias("__vhi"))
    j = _null_safe_join(_null_safe_join(wanted, lo, keys + ["__lo"], "inner"), hi, keys + ["__hi"], "inner")
    interp = F.when(F.col("__lo") == F.col("__hi"), F.col("__vlo")).otherwise(
        (F.col("__hi") - F.col("__pos")) * F.col("__vlo") + (F.col("__pos") - F.col("__lo")) * F.col("__vhi"))
    out = (j.groupBy(*keys, "rows").pivot("__name", list(probs))
           .agg(F.first(interp)))
    return out.drop("__all") if whole else out
