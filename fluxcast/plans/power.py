"""Plant power jobs: cleaning, series positions, profiles, splits and simple forecasts."""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions.scalars import bucketize, even_edges, hash_rank_key, parse_number, parse_timestamp, share_of
from fluxcast.operators import encoding, linear, profiling, sensors
from fluxcast.operators.metrics import regression_metrics, residual_report as _residual_report
from fluxcast.operators.ordering import ordered_prefix
from fluxcast.operators.stats import scalars
from fluxcast.session import materialize, work_path
from fluxcast.sources.tables import SENSORS, read_table

LOG = logging.getLogger("fluxcast")

# Evenly spaced power edges used to stratify splits and bin residuals: 10 edges, 10110..11340.
POWER_EDGES = even_edges(10110.0, 11340.0, 10)
# Volume edges for stratified demand splits: 8 edges, 0..4e6.
VOLUME_EDGES = even_edges(0.0, 4e6, 8)
# Features of the power models, in the project's order.
FEATURES = [*SENSORS, "hour", "dow"]
SPLIT_SEED = 2018


def load_sensors(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The raw labelled readings and scoring readings with declared schemas."""
    return read_table(spark, folder, "plant_sensors"), read_table(spark, folder, "plant_requests")


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.clean(load_sensors(spark, folder)[0])


def judged_readings(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Every raw reading once, with the reasons that keep it out of training, written to ``path``.

    The input is read once. The number of readings per reason is logged.
    """
    rows, counts = sensors.write_judged(sensors.judge(load_sensors(spark, folder)[0]), path)
    LOG.info("readings left out, by reason: %s", counts)
    return rows


def clean_sensors(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Clean training readings: parsed time and power, complete and in-bound sensors, hour, dow.

    They are written to ``out_path`` or below the shared work folder, beside the incomplete readings
    and those whose power is not a number, each in folders of their own (see ``sensors.write_judged``).
    """
    rows = judged_readings(spark, folder, out_path or work_path(spark, "clean_sensors"))
    return rows.where("kept").select(*sensors.CLEAN_COLUMNS)


def rejected_sensor_readings(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Every reading that ``clean_sensors`` leaves out, as recorded, with all reasons."""
    rows = judged_readings(spark, folder, out_path or work_path(spark, "rejected_readings"))
    return rows.where("not kept").select("reading_id", "plant_id", "recorded_at", F.col("power_text").alias("power"), "reasons")


def prepared_requests(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.prepare_requests(load_sensors(spark, folder)[1])


def prepare_sensor_requests(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Scoring readings with parsed time, hour, weekday and liquid nitrogen clamped to [0, 1.5].

    The table is written to ``out_path`` or below the shared work folder and returned as written.
    """
    path = out_path or work_path(spark, "sensor_requests")
    prepared_requests(spark, folder).select(*sensors.REQUEST_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def positioned_clean(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.with_positions(clean_readings(spark, folder))


def sensor_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each clean reading in its plant's (ts, reading_id) order, from 0."""
    return positioned_clean(spark, folder).select("reading_id", "plant_id", "position")


def drop_segment_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings minus those whose power is implausible for their position in the series."""
    return sensors.drop_segment_outliers(positioned_clean(spark, folder)).select(*sensors.CLEAN_COLUMNS)


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The training rows of the models, computed once for all that read them."""
    return materialize(drop_segment_outliers(spark, folder))


def centred_sensors(rows: DataFrame) -> dict[str, Column]:
    """The sensors less their mean, over their deviation: keeps the sums of a fit precise, and changes no fitted value."""
    moments = rows.agg(*(f(c).alias(f"{n}_{c}") for c in SENSORS for n, f in (("m", F.avg), ("s", F.stddev_pop)))).first()
    return {c: (F.col(c) - (moments[f"m_{c}"] or 0.0)) / (moments[f"s_{c}"] or 1.0) for c in SENSORS}


def plant_excess_power(spark: SparkSession, folder: str) -> DataFrame:
    """Mean power per plant and day against what the five sensors explain by least squares over all plants."""
    rows = clean_readings(spark, folder)
    scaled = centred_sensors(rows)
    rows = rows.select("plant_id", F.to_date("ts").alias("day"), "power", *(x.alias(c) for c, x in scaled.items()))
    grams = linear.gram(rows, SENSORS, "power")
    whole = linear.total(grams)
    expected = linear.predict_expr(linear.solve_least_squares(whole), SENSORS) if whole.n else F.col("power")
    return rows.groupBy("plant_id", "day").agg(
        F.count("*").alias("readings"), F.avg("power").alias("mean_power"), F.avg(expected).alias("expected_power")
    ).withColumn("ratio", F.col("mean_power") / F.col("expected_power"))


def count_bound_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings beyond each cleaning bound, for the labelled and the scoring table."""
    raw, req = load_sensors(spark, folder)
    rules = {
        "gas_oxygen<=15000": F.col("gas_oxygen") <= 15000,
        "liquid_nitrogen>=1.5": F.col("liquid_nitrogen") >= 1.5,
        "liquid_nitrogen<0": F.col("liquid_nitrogen") < 0,
        "liquid_argon<=600": F.col("liquid_argon") <= 600,
    }
    out = []
    for name, df in (("plant_sensors", raw), ("plant_requests", req)):
        out.append(sensors.count_violations(df, rules).select(F.lit(name).alias("table_name"), "rule", "rows"))
    return out[0].unionByName(out[1])


def find_unparseable_power(spark: SparkSession, folder: str) -> DataFrame:
    """Raw power texts that are present but not numbers: rows and plants per text."""
    raw, _ = load_sensors(spark, folder)
    bad = raw.where(F.col("power").isNotNull() & parse_number("power").isNull())
    return bad.groupBy(F.col("power").alias("power_text")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("plant_id").alias("plants"))


def missing_value_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive incomplete readings per plant, in both tables."""
    raw, req = load_sensors(spark, folder)
    out = []
    for name, df, id_col, extra in (("plant_sensors", raw, "reading_id", ["power"]),
                                    ("plant_requests", req, "request_id", [])):
        rows = df.distinct().withColumn("ts", parse_timestamp("recorded_at"))
        inc = None
        for c in SENSORS + extra:
            inc = F.col(c).isNull() if inc is None else inc | F.col(c).isNull()
        runs = sensors.missing_runs(rows, id_col, inc)
        out.append(runs.select(F.lit(name).alias("table_name"), "plant_id", "first_id", "last_id",
                               "rows", "first_ts", "last_ts"))
    return out[0].unionByName(out[1])


def sensor_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Difference of each sensor and power from the previous clean reading of the same plant."""
    return sensors.changes(positioned_clean(spark, folder), [*SENSORS, "power"])


def series_overview(spark: SparkSession, folder: str, bucket_rows: int = 100) -> DataFrame:
    """Rows, min, mean and max of each sensor and power per plant and 100-reading bucket."""
    return sensors.series_overview(positioned_clean(spark, folder), [*SENSORS, "power"], bucket_rows)


def describe_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each sensor and power in clean readings."""
    return profiling.describe(clean_readings(spark, folder), [*SENSORS, "power"])


def sensor_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every pair of sensors, power, hour and weekday in clean readings."""
    return profiling.correlation_matrix(clean_readings(spark, folder), [*SENSORS, "power", "hour", "dow"])


def segment_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """r of power with each sensor over all rows, in-bound rows and out-of-bound rows (one pass)."""
    raw, _ = load_sensors(spark, folder)
    typed = sensors.dedupe(raw, "reading_id").select(*SENSORS, parse_number("power").alias("power"))
    bounds = {s: (op, b) for s, op, b in sensors.SENSOR_BOUNDS}
    aggs, entries = [], []
    for s in SENSORS:
        x = F.col(s)
        both = x.isNotNull() & F.col("power").isNotNull()
        inside = sensors.within_bound(x, *bounds[s]) if s in bounds else F.lit(True)
        for seg, mask in (("all", both), ("in_bounds", both & inside), ("out_of_bounds", both & ~inside)):
            key = f"{s}__{seg}"
            aggs += [F.count_if(mask).alias(f"n__{key}"),
                     profiling.pearson(F.when(mask, x), F.when(mask, F.col("power"))).alias(f"r__{key}")]
            entries.append(F.struct(F.lit(s).alias("sensor"), F.lit(seg).alias("segment"),
                                    F.col(f"n__{key}").alias("rows"), F.col(f"r__{key}").alias("r")))
    wide = typed.agg(*aggs)
    return wide.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")


def power_density_curve(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of clean power at 200 evenly spaced points (Silverman bandwidth).

    Every task sums the kernels of its readings at all points, so it passes on one row per point.
    """
    x = materialize(clean_readings(spark, folder).select("power"))
    count, deviation, low, high = x.agg(F.count("power"), F.stddev_samp("power"), F.min("power"), F.max("power")).first()
    if not deviation:
        return spark.createDataFrame([], "point int, t double, density double")
    width, places = 1.06 * deviation * count**-0.2, low + np.arange(points) * ((high - low) / (points - 1))

    def sums(batches):
        total = np.zeros(points)
        for batch in batches:
            power = batch["power"].to_numpy()
            for start in range(0, len(power), 4096):
                total += np.exp(-np.square((places - power[start:start + 4096, None]) / width) / 2).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"point": pa.array(np.arange(points), pa.int32()), "t": places, "kernels": total})

    summed = x.mapInArrow(sums, "point int, t double, kernels double").groupBy("point", "t").agg(F.sum("kernels").alias("kernels"))
    return summed.select("point", "t", (F.col("kernels") / (count * width * math.sqrt(2 * math.pi))).alias("density"))


def compare_sensor_distributions(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Share of training and scoring readings per shared equal-width bin of each sensor."""
    raw, req = load_sensors(spark, folder)
    sides = sensors.dedupe(raw, "reading_id").select(F.lit("train").alias("side"), *SENSORS).unionByName(
        sensors.dedupe(req, "request_id").select(F.lit("score").alias("side"), *SENSORS))
    long = profiling.melt(sides, ["side"], SENSORS, "sensor", "x").where(F.col("x").isNotNull())
    span = long.groupBy("sensor").agg(F.min("x").alias("__lo"), F.max("x").alias("__hi"))
    span = span.withColumn("__w", (F.col("__hi") - F.col("__lo")) / bins)
    totals = long.groupBy("sensor", "side").agg(F.count(F.lit(1)).alias("__total"))
    idx = F.when(F.col("__w") > 0, F.least(F.floor((F.col("x") - F.col("__lo")) / F.col("__w")),
                                           F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    counts = long.join(span, "sensor").groupBy("sensor", idx.alias("bin"), "side").agg(
        F.count(F.lit(1)).alias("rows"))
    grid = (span.select("sensor", "__lo", "__w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
            .join(totals, "sensor"))
    out = grid.join(counts, ["sensor", "bin", "side"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return out.select("sensor", F.col("bin").cast("int").alias("bin"), "side",
                      (F.col("__lo") + F.col("bin") * F.col("__w")).alias("lo"),
                      (F.col("__lo") + (F.col("bin") + 1) * F.col("__w")).alias("hi"),
                      rows.alias("rows"), (rows / F.col("__total")).alias("share"))


def presence_matrix_density(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Customers present per month (0..26) and joint bin counts of power against each sensor."""
    from fluxcast.plans.demand import demand_panel
    panel = demand_panel(spark, folder)
    months = spark.range(0, 27).select(F.col("id").cast("int").alias("x"))
    present = panel.groupBy(F.col("period").alias("x")).agg(F.count_distinct("customer_id").alias("rows"))
    pres = months.join(present, "x", "left").select(
        F.lit("presence").alias("kind"), "x", F.lit(None).cast("int").alias("y"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    clean = clean_readings(spark, folder)
    st = {}
    for c in [*SENSORS, "power"]:
        st.update({f"lo_{c}": F.min(c), f"hi_{c}": F.max(c)})
    sc = scalars(clean, **st)

    def bin_of(c: str):
        w = (sc[f"hi_{c}"] - sc[f"lo_{c}"]) / bins
        return F.when(w > 0, F.least(F.floor((F.col(c) - sc[f"lo_{c}"]) / w), F.lit(bins - 1))
                      ).otherwise(F.lit(0)).cast("int")

    cells = clean.select(F.explode(F.array(*[
        F.struct(F.lit(f"power_vs_{s}").alias("kind"), bin_of(s).alias("x"), bin_of("power").alias("y"))
        for s in SENSORS])).alias("__c")).select("__c.*")
    dens = cells.groupBy("kind", "x", "y").agg(F.count(F.lit(1)).alias("rows"))
    return pres.unionByName(dens)


TABLES = ["demand_history", "demand_requests", "plant_sensors", "plant_requests"]


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and, per column, type, nulls and exact distinct values of the four raw exports."""
    out = None
    for t in TABLES:
        p = profiling.profile(read_table(spark, folder, t), t)
        out = p if out is None else out.unionByName(p)
    return out


def profile_columns_approx(spark: SparkSession, folder: str, rsd: float = 0.01,
                           exact_below: int = 1000) -> DataFrame:
    """The column profile with HyperLogLog distinct counts (about 1% error); a column whose
    estimate could be at most ``exact_below`` gets an exact count in a second, cheap pass."""
    out = None
    for t in TABLES:
        df = read_table(spark, folder, t)
        approx = profiling.profile(df, t, approx=True, rsd=rsd).cache()
        small = [r["column_name"] for r in approx.where(
            F.col("distinct_values") <= exact_below * 1.2).select("column_name").collect()]
        if small:
            exact = profiling.profile(df.select(*small), t).select(
                "column_name", F.col("distinct_values").alias("__exact"))
            approx = approx.join(exact, "column_name", "left").withColumn(
                "distinct_values", F.coalesce("__exact", "distinct_values")).drop("__exact")
        p = approx.select("table_name", "column_name", "rows", "nulls", "distinct_values")
        out = p if out is None else out.unionByName(p)
    return out


# --- Splits, folds and scaling -----------------------------------------------------------------

def with_folds(rows: DataFrame, k: int = 5) -> DataFrame:
    """Contiguous, unshuffled folds over (plant, ts, reading_id) order."""
    idx = sensors.with_global_index(rows)
    n = scalars(rows, n=F.count(F.lit(1)))["n"]
    return idx.withColumn("fold", encoding.contiguous_fold("row_index", n, k))


def assign_folds(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five contiguous folds of the training rows in series order; earlier folds one row larger."""
    return with_folds(training_rows(spark, folder), k).select("reading_id", "fold")


def _hash_ranked(df: DataFrame, key, partition_by: list[str]) -> DataFrame:
    levels = [F.shiftright(key, 44)]
    return ordered_prefix(df.withColumn("__h", key), ["__h", "reading_id"], levels, partition_by, None, "__rank")


def stratified_split(clean: DataFrame, label: str = "power", train: float = 0.7,
                     seed: int = SPLIT_SEED, edges=POWER_EDGES) -> DataFrame:
    """Within each label bin of n rows, the first floor(train*n + 0.5) rows in seeded-hash order
    are 'train', the rest 'valid'. Hash buckets spread each bin over many tasks."""
    b = clean.withColumn("bin", bucketize(label, edges))
    ranked = _hash_ranked(b, hash_rank_key(seed, "reading_id"), ["bin"])
    sizes = b.groupBy("bin").agg(F.count(F.lit(1)).alias("__n"))
    j = ranked.join(sizes, "bin")
    cut = share_of("__n", train)
    return j.withColumn("part", F.when(F.col("__rank") < cut, F.lit("train")).otherwise(F.lit("valid"))).drop(
        "__n", "__rank", "__h")


def split_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 70/30 split of clean readings within power bins (seed 2018)."""
    return stratified_split(clean_readings(spark, folder)).select("reading_id", "bin", "part")


def shuffle_splits(spark: SparkSession, folder: str, n_splits: int = 5, train: float = 0.6,
                   test: float = 0.3, seed: int = SPLIT_SEED) -> DataFrame:
    """Repeated seeded random splits of training rows into 60% train, 30% test, 10% unused."""
    rows = training_rows(spark, folder).select("reading_id")
    n = scalars(rows, n=F.count(F.lit(1)))["n"]
    ex = rows.select("reading_id", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("split"))
    ranked = _hash_ranked(ex, hash_rank_key(seed, "split", "reading_id"), ["split"])
    n_train = share_of(n, train)
    n_test = share_of(n, test)
    part = (F.when(F.col("__rank") < n_train, F.lit("train"))
            .when(F.col("__rank") < n_train + n_test, F.lit("test")).otherwise(F.lit("unused")))
    return ranked.select(F.col("split").cast("int").alias("split"), "reading_id", part.alias("part"))


def standardized(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Training rows and scoring rows with the seven features standardized on training rows."""
    train = training_rows(spark, folder)
    stats = encoding.standardize_stats(train, FEATURES)
    score = prepared_requests(spark, folder)
    return encoding.standardize(train, stats, FEATURES), encoding.standardize(score, stats, FEATURES)


def standardize_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Long table of standardized features: (side, id, feature, z) for training and scoring rows."""
    train, score = standardized(spark, folder)
    t = profiling.melt(train.withColumnRenamed("reading_id", "id"), ["id"], FEATURES, "feature", "z", "double")
    s = profiling.melt(score.withColumnRenamed("request_id", "id"), ["id"], FEATURES, "feature", "z", "double")
    return t.select(F.lit("train").alias("side"), "id", "feature", "z").unionByName(
        s.select(F.lit("score").alias("side"), "id", "feature", "z"))


def bucketize_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed target bins: volume of labelled panel rows and power of clean readings."""
    from fluxcast.operators.panel import labelled
    from fluxcast.plans.demand import demand_panel
    vol = labelled(demand_panel(spark, folder)).select(
        F.lit("volume").alias("kind"), (F.col("customer_id") * 100 + F.col("period")).cast("long").alias("id"),
        bucketize("volume", VOLUME_EDGES).alias("bin"))
    pw = clean_readings(spark, folder).select(
        F.lit("power").alias("kind"), F.col("reading_id").alias("id"), bucketize("power", POWER_EDGES).alias("bin"))
    return vol.unionByName(pw)


# --- Simple forecasts and reports ----------------------------------------------------------------

def predict_global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Every demand request gets the mean labelled volume, every power request the mean clean power."""
    from fluxcast.operators.panel import labelled
    from fluxcast.plans.demand import demand_panel, load_demand
    _, dreq = load_demand(spark, folder)
    _, preq = load_sensors(spark, folder)
    vol = scalars(labelled(demand_panel(spark, folder)), m=F.avg("volume"))["m"]
    pw = scalars(clean_readings(spark, folder), m=F.avg("power"))["m"]
    return dreq.select(F.lit("demand").alias("kind"), F.col("request_id").alias("id"), vol.alias("prediction")).unionByName(
        preq.select(F.lit("power").alias("kind"), F.col("request_id").alias("id"), pw.alias("prediction")))


def mean_power_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings with the global mean power as prediction: plant_id, power, prediction."""
    clean = clean_readings(spark, folder)
    m = scalars(clean, m=F.avg("power"))["m"]
    return clean.select("plant_id", "power", m.alias("prediction"))


def regression_metrics_by_plant(spark: SparkSession, folder: str) -> DataFrame:
    """rows, rmse and r2 of the global-mean power forecast per plant and overall."""
    scored = mean_power_forecast(spark, folder)
    return regression_metrics(scored, "power", "prediction", "plant_id", "grp")


def residual_report(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted per power bin for the global-mean power forecast."""
    return _residual_report(mean_power_forecast(spark, folder), "power", "prediction", POWER_EDGES)


def stream_clean_sensors(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Clean the labelled readings as a stream (one catch-up run) and return the appended table.

    Gives the same rows as ``clean_sensors``; see ``fluxcast.streaming.sensors`` for restarts.
    """
    from fluxcast.session import work_path
    from fluxcast.streaming.sensors import run_until_caught_up
    base = out_path or work_path(spark, "stream_clean_sensors")
    source = f"{folder.rstrip('/')}/plant_sensors.parquet"
    return run_until_caught_up(spark, source, f"{base}/clean", f"{base}/_checkpoints").select(*sensors.CLEAN_COLUMNS)
