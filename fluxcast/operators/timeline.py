"""Values measured at uneven times: use per calendar month, and gaps filled along straight lines.

A source may hold a large share of all readings, so no window spans more than one source and day;
what lies before or after comes from a table with one row per source and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.functions.scalars import wall_seconds
from fluxcast.operators.ordering import ordered_prefix
from fluxcast.operators.sensors import time_levels
from fluxcast.session import materialize


def monthly_use(rows: DataFrame, value: str, by: str = "plant_id", ts: str = "ts") -> DataFrame:
    """``by``, ``month``, ``readings``, ``hours`` and ``energy``: an hourly rate added up per calendar month.

    The rate of a source at a time is the mean of its readings there, and follows a straight line
    between two successive times. Only months with time between its first and last reading appear.
    Rows without time or value are ignored.
    """
    known = rows.where(F.col(ts).isNotNull() & F.col(value).isNotNull())
    points = known.groupBy(by, ts).agg(F.avg(value).alias("rate"), F.count("*").alias("readings"))
    points = ordered_prefix(points, [ts], time_levels(ts), [by]).select(by, ts, "rate", "readings", "position")
    points = materialize(points.withColumn("at", wall_seconds(ts)))
    later = points.select(by, (F.col("position") - 1).alias("position"), F.col("at").alias("end"), F.col(ts).alias("end_ts"), F.col("rate").alias("end_rate"))
    months = F.sequence(F.trunc(ts, "month"), F.trunc("end_ts", "month"), F.expr("interval 1 month"))
    spans = points.join(later, [by, "position"]).withColumn("month", F.explode(months))
    start = F.greatest("at", wall_seconds("month"))
    stop = F.least("end", wall_seconds(F.add_months("month", 1)))
    middle = (start + stop) / 2 - F.col("at")
    rate = F.col("rate") + (F.col("end_rate") - F.col("rate")) * middle / (F.col("end") - F.col("at"))
    used = spans.select(by, "month", F.lit(0).cast("long").alias("readings"), (stop - start).alias("seconds"), (rate * (stop - start) / 3600).alias("energy"))
    counted = points.select(by, F.trunc(ts, "month").alias("month"), "readings", F.lit(0).cast("long").alias("seconds"), F.lit(0.0).alias("energy"))
    return (used.unionByName(counted).groupBy(by, "month")
            .agg(F.sum("readings").alias("readings"), (F.sum("seconds") / 3600).alias("hours"), F.sum("energy").alias("energy"))
            .where("hours > 0"))


def present(column: str) -> Column:
    """The value of a column, with NaN as null."""
    return F.when(~F.isnan(column), F.col(column))


def fill_gaps(asked: DataFrame, known: DataFrame, columns: Sequence[str], by: str = "plant_id", ts: str = "ts") -> DataFrame:
    """``asked`` with missing ``columns`` filled from its own and the ``known`` values of the same source.

    A missing value (null or NaN) becomes the mean value at the same time, else the value on the
    straight line between the nearest times before and after, else that of the only such time. It
    is null if the source has no value or the row no time. ``filled`` names the filled columns in
    alphabetical order. Other values and columns stay as they are.
    """
    values = [present(c).alias(c) for c in columns]
    points = (asked.select(by, ts, *values).unionByName(known.select(by, ts, *values)).where(F.col(ts).isNotNull())
              .groupBy(by, ts).agg(*(F.avg(c).alias(c) for c in columns))
              .withColumn("day", F.to_date(ts)).withColumn("at", wall_seconds(ts)))
    points = materialize(points)

    def mark(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct("at", c))

    days = points.groupBy(by, "day").agg(*(F.min(mark(c)).alias(f"first_{c}") for c in columns), *(F.max(mark(c)).alias(f"last_{c}") for c in columns))
    along = Window.partitionBy(by).orderBy("day")
    earlier, later = along.rowsBetween(Window.unboundedPreceding, -1), along.rowsBetween(1, Window.unboundedFollowing)
    days = days.select(by, "day", *(F.last(f"last_{c}", True).over(earlier).alias(f"day_before_{c}") for c in columns),
                       *(F.first(f"first_{c}", True).over(later).alias(f"day_after_{c}") for c in columns))
    # Both windows run forward in time order, one from each end, so that each is a running value.
    onward = Window.partitionBy(by, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy(by, "day").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    near = points.select(by, ts, "day", "at", *(F.last(mark(c), True).over(onward).alias(f"before_{c}") for c in columns),
                         *(F.last(mark(c), True).over(backward).alias(f"after_{c}") for c in columns)).join(days, [by, "day"])

    def line(c: str) -> Column:
        before, after = (F.coalesce(f"{side}_{c}", f"day_{side}_{c}") for side in ("before", "after"))
        span, rise = after["at"] - before["at"], after[c] - before[c]
        between = F.when(span > 0, before[c] + rise * (F.col("at") - before["at"]) / span)
        return F.coalesce(between, before[c], after[c])

    lines = near.select(F.col(by).alias("source"), F.col(ts).alias("moment"), F.struct(*(line(c).alias(c) for c in columns)).alias("line"))
    joined = asked.join(lines, (F.col(by) == F.col("source")) & (F.col(ts) == F.col("moment")), "left")
    filled = F.array_compact(F.array(*(F.when(present(c).isNull() & F.col("line")[c].isNotNull(), F.lit(c)) for c in sorted(columns))))
    new = {c: F.coalesce(present(c), F.col("line")[c]).alias(c) for c in columns}
    return joined.select(*(new.get(c, F.col(c)) for c in asked.columns), filled.alias("filled"))
