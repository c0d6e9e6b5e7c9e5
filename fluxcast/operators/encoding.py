"""Target encodings, label and one-hot codes, and feature scaling.

Category statistics are aggregated once per (column, value[, fold]) and joined back; partial
aggregation keeps hot categories (a gas type shared by a third of the rows) from reaching one
task, and the joins are to aggregate tables that adaptive execution broadcasts when small.
Null is an ordinary category value: joins on it use null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.operators.ordering import _null_safe_join, add_row_index, ordered_prefix
from fluxcast.operators.profiling import melt

# Columns of the demand panel that are target-encoded, in the project's order.
ENCODED_COLUMNS = ["gas", "market_domain", "zip_code", "customer_id", "period"]
SCHEMES = ["kfold", "loo", "smoothed", "expanding"]
# Categories with at least this share of all rows count as frequent: one in so many.
FREQUENT = 10_000
# Customers per block when numbering rows in (customer_id, period) order.
CUSTOMER_BLOCK = 4096


def contiguous_fold(index: Column | str, n: Column | str | int, k: int) -> Column:
    """Fold of a 0-based row index: k contiguous blocks, the first ``n mod k`` one row larger."""
    idx = F.col(index) if isinstance(index, str) else index
    n = F.col(n) if isinstance(n, str) else (F.lit(n) if isinstance(n, int) else n)
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return F.when(idx < big, F.floor(idx / (q + 1))).otherwise(
        r + F.floor((idx - big) / F.greatest(q, F.lit(1)))).cast("int")


def customer_order_levels(id_col: str = "customer_id") -> list[Column]:
    """Bucket levels for numbering rows in (customer, period) order: id blocks, then customers."""
    return [F.floor(F.col(id_col) / CUSTOMER_BLOCK), F.col(id_col)]


def with_folds(df: DataFrame, k: int = 5, id_col: str = "customer_id",
               period_col: str = "period") -> DataFrame:
    """Rows numbered from 0 in (id, period) order and cut into k contiguous folds."""
    idx = add_row_index(df, [id_col, period_col], customer_order_levels(id_col), (), "row_index")
    n = df.select(F.count(F.lit(1))).scalar()
    return idx.withColumn("fold", contiguous_fold("row_index", n, k))


def global_target_mean(df: DataFrame, target: str) -> DataFrame:
    """One-row table with ``__g``, the mean target."""
    return df.agg(F.avg(target).alias("__g"))


def long_categories(df: DataFrame, keep: Sequence[str], cols: Sequence[str] = ENCODED_COLUMNS) -> DataFrame:
    """One row per input row and category column: keep..., column_name, key (value as text)."""
    return melt(df, list(keep), cols, "column_name", "key", "string")


def category_stats(long: DataFrame, target: str, by_fold: bool = False) -> DataFrame:
    """Target sum ``S`` and count ``N`` per (column_name, key[, fold])."""
    keys = ["column_name", "key"] + (["fold"] if by_fold else [])
    return long.groupBy(*keys).agg(F.sum(target).alias("S"), F.count(target).alias("N"))


def join_statistics(long: DataFrame, stats: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """``long`` with the statistics of each row's category, whose ``count`` column tells its rows.

    Categories that hold at least one in ``FREQUENT`` of all rows, so ``FREQUENT`` at most, are
    broadcast; their rows are then spread evenly, and only those of rarer categories meet by key.
    """
    values = [c for c in stats.columns if c not in keys]
    frequent = F.col(count) * FREQUENT >= stats.select(F.sum(count)).scalar()
    known = stats.where(frequent).select(*keys, *(F.col(c).alias(f"__often_{c}") for c in values))
    rows = _null_safe_join(long, F.broadcast(known), keys, "left")
    spread = F.when(F.col(f"__often_{count}").isNotNull(), 1 + F.pmod(F.xxhash64(*long.columns), F.lit(FREQUENT)))
    rows = rows.withColumn("__spread", F.coalesce(spread, F.lit(0).cast("long")))
    rare = stats.where(~frequent).withColumn("__spread", F.lit(0).cast("long"))
    found = _null_safe_join(rows, rare, [*keys, "__spread"], "left")
    return found.select(*long.columns, *(F.coalesce(f"__often_{c}", c).alias(c) for c in values))


def with_fold_totals(long: DataFrame, target: str, g: DataFrame) -> DataFrame:
    """``long`` with its category's target sum and count, in all (S, N) and in the row's fold (S_f, N_f), and ``__g``."""
    per_fold = category_stats(long, target, True)
    w = Window.partitionBy("column_name", "key")
    stats = per_fold.select("column_name", "key", "fold",
                            F.col("S").alias("S_f"), F.col("N").alias("N_f"),
                            F.sum("S").over(w).alias("S"), F.sum("N").over(w).alias("N"))
    return join_statistics(long, stats, ["column_name", "key", "fold"], "N_f").withColumn("__g", g.select("__g").scalar())


def _with_category_totals(long: DataFrame, target: str, g: DataFrame) -> DataFrame:
    stats = category_stats(long, target, False)
    return join_statistics(long, stats, ["column_name", "key"], "N").withColumn("__g", g.select("__g").scalar())


def kfold_value() -> Column:
    """Mean target of the category in the other folds, else the global mean."""
    others = F.col("N") - F.col("N_f")
    return F.when(others > 0, (F.col("S") - F.col("S_f")) / others).otherwise(F.col("__g"))


def leave_one_out_value(target: str) -> Column:
    """Mean target of the category's other rows, else the global mean."""
    return F.when(F.col("N") > 1, (F.col("S") - F.col(target)) / (F.col("N") - 1)).otherwise(F.col("__g"))


def smoothed_value(alpha: float) -> Column:
    """Mean target of the category, drawn to the global mean with the weight of ``alpha`` rows."""
    return (F.col("S") + F.lit(alpha) * F.col("__g")) / (F.col("N") + F.lit(alpha))


def encode_kfold(long: DataFrame, target: str, g: DataFrame) -> DataFrame:
    """Mean target of the same category in the other folds, else the global mean ``g``.

    ``long`` needs column_name, key, fold and the target.
    """
    return with_fold_totals(long, target, g).withColumn("value", kfold_value()).drop("S_f", "N_f", "S", "N", "__g")


def encode_leave_one_out(long: DataFrame, target: str, g: DataFrame) -> DataFrame:
    """(S - y) / (N - 1) over the category's rows, or ``g`` when the row is alone."""
    return _with_category_totals(long, target, g).withColumn("value", leave_one_out_value(target)).drop("S", "N", "__g")


def encode_smoothed(long: DataFrame, target: str, g: DataFrame, alpha: float = 50.0) -> DataFrame:
    """(S + alpha*g) / (N + alpha), the row's own label included."""
    return _with_category_totals(long, target, g).withColumn("value", smoothed_value(alpha)).drop("S", "N", "__g")


def running_totals(long: DataFrame, target: str, id_col: str = "customer_id",
                   period_col: str = "period") -> DataFrame:
    """prior_sum and prior_count of the target over earlier rows of the same category, in
    (id, period) order. Bucketed by id blocks, so a hot category never sits in one window."""
    out = ordered_prefix(long, [id_col, period_col], customer_order_levels(id_col),
                         ["column_name", "key"], {"t": F.col(target)}, "__pos")
    return (out.withColumnRenamed("prior_t", "prior_sum")
            .withColumnRenamed("prior_count_t", "prior_count").drop("__pos"))


def encode_expanding(long: DataFrame, target: str, g: DataFrame, id_col: str = "customer_id",
                     period_col: str = "period") -> DataFrame:
    """Mean target of the category's earlier rows, or ``g`` for its first row."""
    rt = running_totals(long, target, id_col, period_col).withColumn("__g", g.select("__g").scalar())
    value = F.when(F.col("prior_count") > 0, F.col("prior_sum") / F.col("prior_count")).otherwise(F.col("__g"))
    return rt.withColumn("value", value).drop("__g")


def apply_encoding(rows_long: DataFrame, train_long: DataFrame, target: str, g: DataFrame) -> DataFrame:
    """Training mean target of each row's category (null-safe), or ``g`` for unseen categories."""
    stats = category_stats(train_long, target, False)
    j = join_statistics(rows_long, stats, ["column_name", "key"], "N").withColumn("__g", g.select("__g").scalar())
    value = F.when(F.col("N") > 0, F.col("S") / F.col("N")).otherwise(F.col("__g"))
    return j.withColumn("value", value).drop("S", "N", "__g")


def select_best(scores: DataFrame, order: Sequence[str] = SCHEMES) -> DataFrame:
    """Mark, per column_name, the scheme with the highest non-null r (ties in ``order``)."""
    rank_of = F.create_map(*[x for i, s in enumerate(order) for x in (F.lit(s), F.lit(i))])
    w = Window.partitionBy("column_name").orderBy(
        F.col("r").isNull().asc(), F.col("r").desc(), rank_of[F.col("scheme")].asc())
    return scores.withColumn("chosen", F.row_number().over(w) == 1)


def label_vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values per column, coded 0..n-1 in code-point order."""
    long = melt(df, [], cols, "column_name", "value", "string").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return long.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def unseen_values(df: DataFrame, vocab: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values of ``df`` outside the vocabulary: (column_name, value, rows)."""
    long = melt(df, [], cols, "column_name", "value", "string").where(F.col("value").isNotNull())
    missing = long.join(vocab.select("column_name", "value"), ["column_name", "value"], "left_anti")
    return missing.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def one_hot(long: DataFrame, vocab: DataFrame) -> DataFrame:
    """``indicators``: one 0/1 entry per vocabulary value in code order for each row's ``value``.

    The row's code comes from a join with the vocabulary and the array is generated from the
    vocabulary size, so no vocabulary is ever collected; null or unseen values give all zeros.
    """
    sizes = vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("__size"))
    j = (long.join(vocab, ["column_name", "value"], "left").join(sizes, "column_name", "left"))
    size = F.coalesce(F.col("__size"), F.lit(0))
    arr = F.when(size > 0, F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda i: F.when(F.col("code").isNotNull() & (i == F.col("code")), 1).otherwise(0))
    ).otherwise(F.array().cast("array<int>"))
    return j.withColumn("indicators", arr.cast("array<int>")).drop("__size", "code")


def standardize_stats(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: mean and population deviation of each column (a zero deviation becomes 1)."""
    aggs = []
    for c in cols:
        s = F.stddev_pop(c)
        aggs += [F.avg(c).alias(f"__m_{c}"),
                 F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s).alias(f"__s_{c}")]
    return train.agg(*aggs)


def standardize(df: DataFrame, stats: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """z = (x - mean) / deviation with training ``stats``; null stays null."""
    j = df
    for c in cols:
        m, s = stats.select(f"__m_{c}").scalar(), stats.select(f"__s_{c}").scalar()
        j = j.withColumn(c + suffix, (F.col(c) - m) / s)
    return j


def scale_min_max(df: DataFrame, col: str) -> DataFrame:
    """scaled = (x - min) / w and restored = scaled*w + min, w = max - min (1 if that is 0)."""
    lo = df.select(F.min(col)).scalar()
    hi = df.select(F.max(col)).scalar()
    w = F.when((hi - lo) == 0, F.lit(1.0)).otherwise(hi - lo)
    j = df.withColumn("scaled", (F.col(col) - lo) / w)
    return j.withColumn("restored", F.col("scaled") * w + lo)
