"""Customer demand jobs: the typed panel, its profiles, encodings, splits and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.operators import baselines, encoding, profiling
from fluxcast.operators import panel as P
from fluxcast.operators.metrics import regression_metrics
from fluxcast.operators.quantiles import exact_percentiles
from fluxcast.operators.stats import log_counts
from fluxcast.session import materialize, work_path
from fluxcast.sources.tables import read_table


def load_demand(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The raw history and request exports, read with their declared schemas."""
    return read_table(spark, folder, "demand_history"), read_table(spark, folder, "demand_requests")


def demand_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The typed panel of both exports (see ``operators.panel.prepare_panel``)."""
    history, requests = load_demand(spark, folder)
    return P.prepare_panel(history, requests)


def prepare_demand_panel(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Raw history and requests to one monthly panel keyed by (customer_id, period).

    Columns: customer_id, period, gas, market_domain, sales, zip_code, requested, in_requests,
    volume. The panel is written to ``out_path`` or below the shared work folder and returned as
    written; unusable history rows are counted in the log.
    """
    path = out_path or work_path(spark, "demand_panel")
    demand_panel(spark, folder).write.parquet(path)
    log_counts("history rows dropped", demand_drop_report(spark, folder))
    return spark.read.parquet(path)


def demand_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """History rows dropped while typing the panel: (reason, rows)."""
    history, _ = load_demand(spark, folder)
    return P.history_drop_report(history)


def demand_persistence_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of "same as k months earlier" (k = 1, 2) per market and overall on labelled rows.

    Lag 1 falls back to the customer's mean volume; lag-2 rows without a forecast are skipped.
    """
    lab = P.labelled(demand_panel(spark, folder))
    return baselines.backtest_persistence(lab, "volume", (1, 2), (1,), "market_domain")


# --- Panel shape -------------------------------------------------------------------------------

def densify_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every month between each customer's first and last month; ``filled`` marks added rows."""
    return P.densify(demand_panel(spark, folder))


def volume_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Volume exactly k calendar months earlier, k = 1..9, for each panel row."""
    lagged = P.add_lags(demand_panel(spark, folder), ["volume"], range(1, 10), name="lag_{k}")
    return lagged.select("customer_id", "period", *[f"lag_{k}" for k in range(1, 10)])


def filled_panel(spark: SparkSession, folder: str, limit: int = 19) -> DataFrame:
    """The densified panel with ``volume_filled``: the latest observed volume at most 19 months back."""
    return P.forward_fill(P.densify(demand_panel(spark, folder)), "volume", limit)


def forward_fill_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Missing monthly volume filled from at most 19 months back; fills never chain."""
    return filled_panel(spark, folder).select("customer_id", "period", "volume_filled")


def sequence_windows(spark: SparkSession, folder: str, steps: int = 9) -> DataFrame:
    """Nine steps of [volume_filled, sales] before each month (period >= 9), oldest first."""
    return P.sequence_windows(filled_panel(spark, folder), ["volume_filled", "sales"], steps)


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: months present, first and last month, span and missing months."""
    return P.panel_coverage(demand_panel(spark, folder))


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of panel coverage against the calendar 0..26."""
    return P.coverage_summary(P.panel_coverage(demand_panel(spark, folder)), 0, 26)


# --- Profiles ----------------------------------------------------------------------------------

def customer_totals(panel: DataFrame) -> DataFrame:
    """Per customer with a labelled row: labelled months, total volume and attributes."""
    return P.labelled(panel).groupBy("customer_id").agg(
        *[F.min(a).alias(a) for a in P.ATTRIBUTES],
        F.count(F.lit(1)).alias("months"), F.sum("volume").alias("total_volume"))


def customer_volume_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total labelled volume per customer joined to its attributes."""
    return customer_totals(demand_panel(spark, folder)).select(
        "customer_id", "gas", "market_domain", "sales", "zip_code", "months", "total_volume")


def sales_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of customer total volume on sales, per market and overall."""
    totals = customer_totals(demand_panel(spark, folder))
    return profiling.linear_trend(totals, "sales", "total_volume", "market_domain", "customers").select(
        "market_domain", "customers", "slope", "intercept", "r2")


def volume_group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, count, mean, median, min and max of volume per (market, gas) and overall."""
    lab = P.labelled(demand_panel(spark, folder))
    out = lab.groupingSets([["market_domain", "gas"], []], "market_domain", "gas").agg(
        F.sum("volume").alias("total"), F.count(F.lit(1)).alias("rows"), F.avg("volume").alias("mean"),
        F.min("volume").alias("min"), F.max("volume").alias("max"), F.grouping_id().alias("__g"))
    out = out.where((F.col("__g") > 0) | (F.col("market_domain").isNotNull() & F.col("gas").isNotNull()))
    # Medians by exact counting: a (market, gas) pair may hold a third of all rows.
    half = {"median": 0.5}
    pair_median = exact_percentiles(lab, ["market_domain", "gas"], "volume", half).drop("rows")
    overall = exact_percentiles(lab, [], "volume", half).select("median").scalar()
    pairs = out.where(F.col("__g") == 0).join(pair_median, ["market_domain", "gas"], "left")
    whole = out.where(F.col("__g") > 0).withColumn("median", overall)
    return pairs.unionByName(whole).select("market_domain", "gas", "total", "rows", "mean", "median", "min", "max")


def volume_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of monthly volume per market and per gas."""
    lab = P.labelled(demand_panel(spark, folder))
    long = profiling.melt(lab, ["volume"], ["market_domain", "gas"], "attribute", "value", "string")
    return profiling.box_stats(long.where(F.col("value").isNotNull()), ["attribute", "value"], "volume")


def volume_histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Counts and density of volume in 20 equal-width bins, plain and of ln(1 + volume)."""
    lab = P.labelled(demand_panel(spark, folder))
    vals = lab.select(F.explode(F.array(
        F.struct(F.lit("linear").alias("scale"), F.col("volume").alias("x")),
        F.struct(F.lit("log").alias("scale"), F.log1p("volume").alias("x")))).alias("__s")).select(
        "__s.scale", "__s.x")
    h = profiling.equal_width_bins(vals, "x", bins, ["scale"])
    return h.select("scale", "bin", "lo", "hi", "rows",
                    F.when(F.col("width") > 0, F.col("rows") / (F.col("total") * F.col("width"))).alias("density"))


def attribute_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per non-null value of gas, market_domain, zip_code and month in the raw history."""
    history, _ = load_demand(spark, folder)
    return profiling.value_counts(history, ["gas", "market_domain", "zip_code", "month"])


def check_attribute_dependency(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose gas, market, sales text or ZIP code takes more than one value."""
    history, _ = load_demand(spark, folder)
    return profiling.check_dependency(history, "customer_id",
                                      ["gas", "market_domain", "sales_cr", "zip_code"]).select(
        "attribute", "customer_id", "values")


def customer_key_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Customers only in the history, only in the requests, or in both, with row counts."""
    history, requests = load_demand(spark, folder)
    tagged = history.select("customer_id", F.lit(1).alias("h"), F.lit(0).alias("r")).unionByName(
        requests.select("customer_id", F.lit(0).alias("h"), F.lit(1).alias("r")))
    counts = tagged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("h").cast("long").alias("history_rows"), F.sum("r").cast("long").alias("request_rows"))
    side = (F.when(F.col("request_rows") == 0, F.lit("history_only"))
            .when(F.col("history_rows") == 0, F.lit("requests_only")).otherwise(F.lit("both")))
    return counts.select("customer_id", side.alias("side"), "history_rows", "request_rows")


def sparsest_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k customers with the fewest panel months, and the ZIP code mode of each export."""
    from fluxcast.operators.ordering import top_k_groups
    history, requests = load_demand(spark, folder)
    sparse = top_k_groups(demand_panel(spark, folder), "customer_id", k, True).select(
        F.lit("sparse").alias("kind"), "rank", F.col("customer_id").cast("string").alias("value"), "rows")
    modes = []
    for kind, table in (("zip_mode_history", history), ("zip_mode_requests", requests)):
        modes.append(P.most_frequent(table, "zip_code").select(
            F.lit(kind).alias("kind"), F.lit(1).alias("rank"),
            F.col("zip_code").cast("string").alias("value"), "rows"))
    return sparse.unionByName(modes[0]).unionByName(modes[1])


# --- Splits and simple forecasts ---------------------------------------------------------------

def split_panel(spark: SparkSession, folder: str, cutoff: int = 19) -> DataFrame:
    """Densified rows split into 'train' (before the cutoff, or a train-only customer) and 'test'
    (volume removed). A customer is train-only when it never occurs in the requests."""
    _, requests = load_demand(spark, folder)
    dense = P.densify(demand_panel(spark, folder))
    asked = requests.select("customer_id").distinct().withColumn("__asked", F.lit(True))
    j = dense.join(asked, "customer_id", "left")
    is_train = (F.col("period") < cutoff) | F.col("__asked").isNull()
    return j.select("customer_id", "period",
                    F.when(is_train, F.lit("train")).otherwise(F.lit("test")).alias("part"),
                    F.when(is_train, F.col("volume")).alias("volume"))


def time_split(panel: DataFrame, train_end: int = 13, valid_end: int = 18) -> DataFrame:
    """Labelled rows tagged 'train' up to ``train_end`` and 'valid' up to ``valid_end``."""
    lab = P.labelled(panel)
    part = (F.when(F.col("period") <= train_end, F.lit("train"))
            .when(F.col("period") <= valid_end, F.lit("valid")))
    return lab.withColumn("part", part).where(F.col("part").isNotNull())


def split_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows: 'train' up to month 13, 'valid' for months 14..18."""
    return time_split(demand_panel(spark, folder)).select("customer_id", "period", "part")


def customer_mean_median_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE on months 14..18 of the global mean, customer mean and customer median of months <= 13."""
    parts = time_split(demand_panel(spark, folder))
    train = parts.where(F.col("part") == "train")
    valid = parts.where(F.col("part") == "valid")
    g = baselines.predict_global_mean(train, valid, "volume", "p_global")
    mean = baselines.predict_group_stat(train, valid, "customer_id", "volume", "mean", False, "p_mean")
    med = baselines.predict_group_stat(train, valid, "customer_id", "volume", "median", True, "p_median")
    scored = []
    for method, df, col in (("global_mean", g, "p_global"), ("customer_mean", mean, "p_mean"),
                            ("customer_median", med, "p_median")):
        scored.append(regression_metrics(df, "volume", col).select(
            F.lit(method).alias("method"), "rows", "rmse"))
    return scored[0].unionByName(scored[1]).unionByName(scored[2])


def scale_volume_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled volume scaled to [0, 1] by the labelled min and max, and mapped back."""
    lab = P.labelled(demand_panel(spark, folder))
    return encoding.scale_min_max(lab, "volume").select("customer_id", "period", "scaled", "restored")


# --- Target encodings --------------------------------------------------------------------------

def encoding_input(spark: SparkSession, folder: str, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Labelled rows with contiguous folds in long form per encoded column, and the global mean."""
    lab = P.labelled(demand_panel(spark, folder))
    folded = encoding.with_folds(lab, k)
    long = encoding.long_categories(folded, ["customer_id", "period", "fold", "volume"])
    return long, encoding.global_target_mean(lab, "volume")


def encode_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled row and category column: mean volume of that category in the other four folds."""
    long, g = encoding_input(spark, folder)
    return encoding.encode_kfold(long, "volume", g).select(
        "customer_id", "period", "column_name", "fold", "value")


def encode_leave_one_out(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled row and category column: mean volume of the category's other rows."""
    long, g = encoding_input(spark, folder)
    return encoding.encode_leave_one_out(long, "volume", g).select(
        "customer_id", "period", "column_name", "value")


def encode_smoothed(spark: SparkSession, folder: str, alpha: float = 50.0) -> DataFrame:
    """Per labelled row and category column: category mean shrunk toward the global mean (weight 50)."""
    long, g = encoding_input(spark, folder)
    return encoding.encode_smoothed(long, "volume", g, alpha).select(
        "customer_id", "period", "column_name", "value")


def running_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of earlier labelled volume of the same category in (customer, month) order."""
    long, _ = encoding_input(spark, folder)
    return encoding.running_totals(long, "volume").select(
        "customer_id", "period", "column_name", "prior_sum", "prior_count")


def encode_expanding(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled row and category column: mean volume of the category's earlier rows."""
    long, g = encoding_input(spark, folder)
    return encoding.encode_expanding(long, "volume", g).select(
        "customer_id", "period", "column_name", "value")


def all_encodings(long: DataFrame, g: DataFrame, alpha: float = 50.0) -> DataFrame:
    """The four schemes stacked: customer_id, period, column_name, scheme, value, volume."""
    keys = ["customer_id", "period", "column_name", "volume"]
    values = {"kfold": encoding.kfold_value(), "loo": encoding.leave_one_out_value("volume"), "smoothed": encoding.smoothed_value(alpha)}
    # One join with the sums per fold serves three schemes.
    three = F.explode(F.array(*(F.struct(F.lit(name).alias("scheme"), value.alias("value")) for name, value in values.items())))
    means = encoding.with_fold_totals(long, "volume", g).select(*keys, three.alias("x")).select(*keys, "x.scheme", "x.value")
    expanding = encoding.encode_expanding(long, "volume", g)
    return means.unionByName(expanding.select(*keys, F.lit("expanding").alias("scheme"), "value"))


def select_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Per category column, Pearson r of each scheme with volume and the chosen (best) scheme."""
    long, g = encoding_input(spark, folder)
    scores = all_encodings(long, g).groupBy("column_name", "scheme").agg(
        profiling.pearson(F.col("value"), F.col("volume")).alias("r"))
    return encoding.select_best(scores).select("column_name", "scheme", "r", "chosen")


def request_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with its period and the customer's canonical attributes from the panel."""
    _, requests = load_demand(spark, folder)
    typed = P.typed_requests(requests).select("request_id", "customer_id", "period")
    attrs = demand_panel(spark, folder).select("customer_id", "period", *P.ATTRIBUTES)
    return typed.join(attrs, ["customer_id", "period"], "left")


def apply_encoding_to_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per request and category column: the labelled mean volume of its category, else the global mean."""
    lab = P.labelled(demand_panel(spark, folder))
    train_long = encoding.long_categories(lab, ["volume"])
    req_long = encoding.long_categories(request_rows(spark, folder), ["request_id"])
    g = encoding.global_target_mean(lab, "volume")
    return encoding.apply_encoding(req_long, train_long, "volume", g).select("request_id", "column_name", "value")


LABEL_COLUMNS = ["gas", "market_domain"]


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Integer codes of gas and market values in code-point order, from labelled rows.

    Request values that the vocabulary lacks are reported in the log with their row counts.
    """
    vocabulary = materialize(encoding.label_vocabulary(P.labelled(demand_panel(spark, folder)), LABEL_COLUMNS))
    log_counts("request values without a code", unseen_request_labels(spark, folder, vocabulary))
    return vocabulary.select("column_name", "value", "code")


def unseen_request_labels(spark: SparkSession, folder: str, vocabulary: DataFrame) -> DataFrame:
    """Request values of gas and market that a vocabulary lacks, with row counts."""
    return encoding.unseen_values(load_demand(spark, folder)[1], vocabulary, LABEL_COLUMNS)


def encode_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator arrays of gas and market for every panel row, from the labelled vocabulary."""
    panel = demand_panel(spark, folder)
    vocab = encoding.label_vocabulary(P.labelled(panel), LABEL_COLUMNS)
    long = profiling.melt(panel, ["customer_id", "period"], LABEL_COLUMNS, "column_name", "value", "string")
    return encoding.one_hot(long, vocab).select("customer_id", "period", "column_name", "indicators")


def write_predictions(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the global-mean demand forecast as the submission file and return it read back.

    One CSV with header ``predictions``, one row per request in ascending request_id; the rows
    returned are the file's rows numbered from 0, and the mean prediction is logged.
    """
    from fluxcast.sources.files import write_predictions as export
    from fluxcast.operators.stats import scalars
    _, requests = load_demand(spark, folder)
    g = scalars(P.labelled(demand_panel(spark, folder)), m=F.avg("volume"))["m"]
    preds = requests.select("request_id", g.alias("prediction"))
    back, mean = export(preds, "request_id", "prediction", out_path or work_path(spark, "demand_predictions"), True)
    _log(f"demand submission: mean prediction {mean:.6f}")
    return back


def _log(message: str) -> None:
    import logging
    logging.getLogger("fluxcast").info(message)
