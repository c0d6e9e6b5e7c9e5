"""Plant sensor readings: typing, cleaning, positions along each plant's series, and the
profiles that look at readings in series order.

Positions use ``ordering.ordered_prefix`` with (day, minute) buckets per plant, so a plant
holding a large share of all readings is numbered by many small tasks, not one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fluxcast.functions.scalars import calendar_hour, calendar_weekday, clip, parse_number, parse_timestamp
from fluxcast.operators.ordering import ordered_prefix
from fluxcast.sources.tables import SENSORS

# Valid sensor ranges used in cleaning: (column, operator, bound); a reading must satisfy all.
SENSOR_BOUNDS = [("gas_oxygen", ">", 15000.0), ("liquid_nitrogen", "<", 1.5), ("liquid_argon", ">", 600.0)]
# Range that scoring readings of liquid nitrogen are clamped to.
NITROGEN_CLAMP = (0.0, 1.5)
# Position ranges along a plant's clean series where power readings are implausible:
# (first position, end position exclusive, operator, power bound).
SEGMENT_RULES = [(0, 300, ">", 11200.0), (300, 2000, ">", 11000.0), (5000, 5179, "<", 11000.0)]
CLEAN_COLUMNS = ["reading_id", "plant_id", "ts", *SENSORS, "power", "hour", "dow"]
REQUEST_COLUMNS = ["request_id", "plant_id", "ts", *SENSORS, "hour", "dow"]


def within_bound(c: Column, op: str, bound: float) -> Column:
    """Whether a value satisfies a bound such as ``("<", 1.5)``."""
    return {">": c > bound, "<": c < bound, ">=": c >= bound, "<=": c <= bound}[op]


def dedupe(df: DataFrame, id_col: str) -> DataFrame:
    """Exact copies once. Copies share their id, so deduplicating on the id shuffles one column."""
    return df.dropDuplicates([id_col])


def typed_readings(raw: DataFrame) -> DataFrame:
    """Raw labelled readings with ``ts`` and numeric ``power`` parsed (raw text kept as power_text)."""
    return raw.select(
        "reading_id", "plant_id", parse_timestamp("recorded_at").alias("ts"), *SENSORS,
        F.col("power").alias("power_text"), parse_number("power").alias("power"))


def _faults(typed: DataFrame) -> list[tuple[str, Column]]:
    """Every reason to leave a reading out of the training table, by name; no condition is ever null."""
    text = F.col("power_text")
    rules = [("no time", F.col("ts").isNull()), ("no power", text.isNull()),
             ("power not a number", text.isNotNull() & F.col("power").isNull())]
    missing = {s: F.col(s).isNull() | F.isnan(s) for s in SENSORS}
    rules += [(f"no {s}", gone) for s, gone in missing.items()]
    rules += [(f"{s} out of bounds", ~missing[s] & ~within_bound(F.col(s), op, b)) for s, op, b in SENSOR_BOUNDS]
    return sorted(rules, key=lambda rule: rule[0])


def clean(raw: DataFrame) -> DataFrame:
    """Labelled readings fit for training, one row per reading_id.

    Kept when ts and power parse, all five sensors are present and not NaN, and every sensor
    satisfies ``SENSOR_BOUNDS`` strictly. Adds hour (0..23) and dow (Monday = 0).
    """
    return clean_rows(dedupe(raw, "reading_id"))


def clean_rows(raw: DataFrame) -> DataFrame:
    """The row-wise part of ``clean`` (no deduplication), usable on a stream."""
    typed = typed_readings(raw)
    ok = None
    for _, failed in _faults(typed):
        ok = ~failed if ok is None else ok & ~failed
    return typed.where(ok).select(
        "reading_id", "plant_id", "ts", *SENSORS, "power",
        calendar_hour("ts").alias("hour"), calendar_weekday("ts").alias("dow"))


def judge(raw: DataFrame) -> DataFrame:
    """All readings, copies once, with the ``reasons`` why ``clean`` leaves them out (none: it keeps them).

    ``incomplete`` readings have no power or miss a sensor, ``quarantined`` ones have a power text
    that is not a number; a reading can be both.
    """
    recorded = dedupe(raw, "reading_id").withColumn("ts", parse_timestamp("recorded_at")).withColumnRenamed("power", "power_text")
    typed = recorded.withColumn("power", parse_number("power_text"))
    faults = _faults(typed)
    reasons = F.array_compact(F.array(*(F.when(failed, F.lit(name)) for name, failed in faults)))
    incomplete = F.lit(False)
    for name, failed in faults:
        if name.startswith("no ") and name != "no time":
            incomplete = incomplete | failed
    return typed.select(
        "reading_id", "plant_id", "recorded_at", "ts", *SENSORS, "power_text", "power",
        calendar_hour("ts").alias("hour"), calendar_weekday("ts").alias("dow"), reasons.alias("reasons"),
        (F.size(reasons) == 0).alias("kept"), incomplete.alias("incomplete"),
        (F.col("power_text").isNotNull() & F.col("power").isNull()).alias("quarantined"))


def write_judged(judged: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the result of ``judge`` in one pass and return it as written, with its readings per reason.

    The files lie in one folder per combination of ``kept``, ``incomplete`` and ``quarantined``, so
    each of these tables is read without the others.
    """
    seen = Observation("readings per reason")
    reasons = [name for name, _ in _faults(judged)]
    counts = [F.count_if(F.array_contains("reasons", name)).alias(name) for name in reasons]
    judged.observe(seen, *counts).write.partitionBy("kept", "incomplete", "quarantined").parquet(path)
    return judged.sparkSession.read.schema(judged.schema).parquet(path), seen.get


def quarantine(raw: DataFrame) -> DataFrame:
    """Readings whose power text is present but not a number, with the reason; usable on a stream."""
    typed = typed_readings(raw)
    bad = F.col("power_text").isNotNull() & F.col("power").isNull()
    return typed.where(bad).select(
        "reading_id", "plant_id", "ts", *SENSORS, "power_text",
        F.lit("power is not a number").alias("reason"))


def prepare_requests(raw: DataFrame) -> DataFrame:
    """Scoring readings typed like training ones; liquid nitrogen clamped; no row dropped."""
    ts = parse_timestamp("recorded_at")
    lo, hi = NITROGEN_CLAMP
    return raw.select(
        "request_id", "plant_id", ts.alias("ts"),
        "gas_oxygen", clip("liquid_nitrogen", lo, hi).alias("liquid_nitrogen"),
        "liquid_oxygen", "liquid_argon", "cooling_water",
        calendar_hour(ts).alias("hour"), calendar_weekday(ts).alias("dow"))


def time_levels(ts: str = "ts") -> list[Column]:
    """Bucket levels along a plant's time order: calendar day, then minute of the day."""
    day = F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date"))
    minute = F.hour(ts) * 60 + F.minute(ts)
    return [day, minute]


def with_positions(df: DataFrame, id_col: str = "reading_id", ts: str = "ts",
                   by: str = "plant_id", name: str = "position") -> DataFrame:
    """0-based position of each reading in its plant's (ts, id) order."""
    return ordered_prefix(df, [ts, id_col], time_levels(ts), [by], None, name)


def with_global_index(df: DataFrame, id_col: str = "reading_id", ts: str = "ts",
                      by: str = "plant_id", name: str = "row_index") -> DataFrame:
    """0-based index over the whole table in (plant, ts, id) order."""
    return ordered_prefix(df, [by, ts, id_col], [F.col(by), *time_levels(ts)], (), None, name)


def drop_segment_outliers(positioned: DataFrame, rules: Sequence[tuple] = SEGMENT_RULES,
                          value: str = "power", position: str = "position") -> DataFrame:
    """Drop readings whose value breaks the rule of the position range they fall in."""
    bad = None
    for start, stop, op, bound in rules:
        hit = (F.col(position) >= start) & (F.col(position) < stop) & within_bound(F.col(value), op, bound)
        bad = hit if bad is None else bad | hit
    return positioned.where(~bad)


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows whose value meets each named condition (nulls never count): (rule, rows)."""
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__r{i}")
                    for i, cond in enumerate(rules.values())])
    entries = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"__r{i}").alias("rows"))
                        for i, name in enumerate(rules)])
    return wide.select(F.explode(entries).alias("__e")).select("__e.rule", "__e.rows")


def missing_runs(rows: DataFrame, id_col: str, incomplete: Column, ts: str = "ts",
                 by: str = "plant_id") -> DataFrame:
    """Runs of consecutive incomplete rows per plant in (ts, id) order.

    Gaps and islands: a row's position minus its rank among incomplete rows is constant along a
    run. Both numbers come from bucketed running counts, so no plant is windowed in one task.
    Returns plant_id, first_id, last_id, rows, first_ts, last_ts.
    """
    pos = ordered_prefix(rows.withColumn("__inc", incomplete.cast("int")), [ts, id_col],
                         time_levels(ts), [by], {"inc": F.col("__inc")}, "__pos")
    runs = pos.where(F.col("__inc") == 1).withColumn("__grp", F.col("__pos") - F.col("prior_inc"))
    return runs.groupBy(by, "__grp").agg(
        F.min_by(id_col, "__pos").alias("first_id"), F.max_by(id_col, "__pos").alias("last_id"),
        F.count(F.lit(1)).alias("rows"),
        F.min_by(ts, "__pos").alias("first_ts"), F.max_by(ts, "__pos").alias("last_ts")).drop("__grp")


def changes(positioned: DataFrame, cols: Sequence[str], id_col: str = "reading_id",
            by: str = "plant_id", position: str = "position") -> DataFrame:
    """d_<col> = value minus the previous reading's value in the same plant; 0 for the first.

    The previous reading is found by an equi-join on (plant, position - 1), which hash-partitions
    on both keys, so a large plant spreads over many tasks.
    """
    prev = positioned.select(F.col(by).alias("__pb"), (F.col(position) + 1).alias("__pp"),
                             *[F.col(c).alias(f"__prev_{c}") for c in cols])
    j = positioned.join(prev, (F.col(by) == F.col("__pb")) & (F.col(position) == F.col("__pp")), "left")
    return j.select(id_col, *[
        F.when(F.col(position) == 0, F.lit(0.0)).otherwise(F.col(c) - F.col(f"__prev_{c}")).alias(f"d_{c}")
        for c in cols])


def series_overview(positioned: DataFrame, cols: Sequence[str], bucket_rows: int = 100,
                    by: str = "plant_id", position: str = "position") -> DataFrame:
    """Per plant, bucket of ``bucket_rows`` consecutive readings and column: rows, min, mean, max."""
    from fluxcast.operators.profiling import melt
    b = positioned.withColumn("bucket", F.floor(F.col(position) / bucket_rows).cast("long"))
    long = melt(b, [by, "bucket"], cols, "column_name", "value", "double")
    return long.groupBy(by, "bucket", "column_name").agg(
        F.count("value").alias("rows"), F.min("value").alias("min"),
        F.avg("value").alias("mean"), F.max("value").alias("max"))
