"""Global statistics as scalar subqueries.

``scalars(df, mean=F.avg("x"))["mean"]`` is a Column usable in any expression over another
DataFrame. Catalyst runs each aggregate once (scalar subqueries over the same plan are merged)
and inlines the result, so attaching a global mean needs neither a join nor a shuffle of rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalars(df: DataFrame, **aggs: Column) -> dict[str, Column]:
    """One scalar-subquery Column per named aggregate over ``df``."""
    return {name: df.select(expr.alias(name)).scalar() for name, expr in aggs.items()}


def log_counts(what: str, counts: DataFrame) -> None:
    """Log a small table of counts, such as the rows that each cleaning rule dropped."""
    logging.getLogger("fluxcast").info("%s: %s", what, [tuple(row) for row in counts.collect()])


def sum_vectors(parts: DataFrame, key: str, column: str) -> dict:
    """The element-wise sum of an array column per ``key``, added up on the executors."""
    cells = parts.select(key, F.posexplode(column).alias("place", "x")).groupBy(key, "place").agg(F.sum("x").alias("x"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "x")))
    return {row[0]: [cell["x"] for cell in row[1]] for row in cells.groupBy(key).agg(ordered).collect()}
