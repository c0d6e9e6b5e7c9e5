"""Row positions and running totals in a given order, without a single-task window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row to one task, and a window
partitioned by a hot key (one plant, one gas type) moves that key's rows to one task. Here the
order is cut into nested buckets whose keys never decrease along the order:

* rows are numbered inside their finest bucket (a small window partition),
* bucket sizes and sums are aggregated (partial aggregation, one row per bucket),
* each bucket's offset inside its parent bucket is a running total over the bucket table,
* the offsets are joined back and added up.

The only windows run over bucket tables whose size the caller bounds by choosing the buckets
(for example one row per plant and minute), never over the raw rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    how: str = "left") -> DataFrame:
    """Join on ``keys`` treating null as an ordinary value (``<=>``); keeps one copy of each key."""
    if not keys:
        raise ValueError("a join needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__op_r_{k}")
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__op_r_{k}"))
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__op_r_{k}" for k in keys])


def ordered_prefix(df: DataFrame, order_by: Sequence[Column | str],
                   levels: Sequence[Column | str],
                   partition_by: Sequence[str] = (),
                   values: Mapping[str, Column | str] | None = None,
                   position_col: str = "position") -> DataFrame:
    """Add the 0-based position of each row and, per value, the total over earlier rows.

    ``order_by`` sorts rows inside ``partition_by`` (ascending, nulls first) and must be unique
    within a partition. ``levels`` are bucket expressions, coarsest first, each non-decreasing
    along that order; they bound how many rows any one task windows over. For each name in
    ``values`` the column ``prior_<name>`` holds the sum of that value over earlier rows
    (0 for the first row) and ``prior_count_<name>`` the number of earlier non-null values.
    """
    values = dict(values or {})
    part = list(partition_by)
    bcols = [f"__op_b{i}" for i in range(len(levels))]
    work = df
    for name, expr in zip(bcols, levels):
        work = work.withColumn(name, _c(expr))
    vcols = {}
    for name, expr in values.items():
        vcols[name] = f"__op_v_{name}"
        work = work.withColumn(vcols[name], _c(expr))

    # Finest level: a window per finest bucket, small by construction.
    w_row = (Window.partitionBy(*[F.col(c) for c in part + bcols])
             .orderBy(*[_c(o).asc_nulls_first() for o in order_by]))
    before = w_row.rowsBetween(Window.unboundedPreceding, -1)
    work = work.withColumn("__op_pos", F.row_number().over(w_row) - 1)
    for name, vc in vcols.items():
        work = (work.withColumn(f"__op_ps_{name}", F.coalesce(F.sum(vc).over(before), F.lit(0.0)))
                .withColumn(f"__op_pc_{name}", F.count(vc).over(before)))

    # Each coarser level: per-bucket totals, then the offset of each bucket inside its parent.
    offsets = None
    for depth in range(len(bcols), 0, -1):
        keys = part + bcols[:depth]
        aggs = [F.count(F.lit(1)).alias("__op_n")]
        for name, vc in vcols.items():
            aggs += [F.sum(vc).alias(f"__op_s_{name}"), F.count(vc).alias(f"__op_c_{name}")]
        totals = work.groupBy(*keys).agg(*aggs)
        parent = part + bcols[:depth - 1]
        w_b = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        w_b = w_b.orderBy(F.col(bcols[depth - 1]).asc_nulls_first()).rowsBetween(
            Window.unboundedPreceding, -1)
        level = totals.select(
            *keys,
            F.coalesce(F.sum("__op_n").over(w_b), F.lit(0)).alias(f"__op_o{depth}"),
            *[F.coalesce(F.sum(f"__op_s_{name}").over(w_b), F.lit(0.0)).alias(f"__op_os{depth}_{name}")
              for name in vcols],
            *[F.coalesce(F.sum(f"__op_c_{name}").over(w_b), F.lit(0)).alias(f"__op_oc{depth}_{name}")
              for name in vcols],
        )
        offsets = level if offsets is None else _null_safe_join(offsets, level, keys, "left")
    if offsets is not None:
        work = _null_safe_join(work, offsets, part + bcols, "left")
    depths = range(1, len(bcols) + 1)
    pos = F.col("__op_pos")
    for d in depths:
        pos = pos + F.col(f"__op_o{d}")
    out = work.withColumn(position_col, pos.cast("long"))
    for name in vcols:
        s = F.col(f"__op_ps_{name}")
        c = F.col(f"__op_pc_{name}")
        for d in depths:
            s = s + F.col(f"__op_os{d}_{name}")
            c = c + F.col(f"__op_oc{d}_{name}")
        out = out.withColumn(f"prior_{name}", s.cast("double")).withColumn(
            f"prior_count_{name}", c.cast("long"))
    drop = [c for c in out.columns if c.startswith("__op_")]
    return out.drop(*drop)


def add_row_index(df: DataFrame, order_by: Sequence[Column | str],
                  levels: Sequence[Column | str], partition_by: Sequence[str] = (),
                  name: str = "row_index") -> DataFrame:
    """Number rows from 0 in ``order_by`` order (within ``partition_by``), bucketed by ``levels``."""
    return ordered_prefix(df, order_by, levels, partition_by, None, name)


def slice_rows(df: DataFrame, index_col: str, start: int = 0, stop: int | None = None) -> DataFrame:
    """Rows whose index lies in [start, stop): head, skip-first and positional ranges."""
    cond = F.col(index_col) >= start
    if stop is not None:
        cond = cond & (F.col(index_col) < stop)
    return df.where(cond)


def top_k_groups(df: DataFrame, by: str, k: int, ascending: bool = True,
                 count_col: str = "rows") -> DataFrame:
    """The ``k`` groups with the fewest (or most) rows, ties to the lower key, ranked from 1.

    The group count is a partial aggregate; the final top-k keeps only ``k`` rows per task.
    """
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias(count_col))
    order = F.col(count_col).asc() if ascending else F.col(count_col).desc()
    top = counts.orderBy(order, F.col(by).asc()).limit(k)
    w = Window.orderBy(order, F.col(by).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
