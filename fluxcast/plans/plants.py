"""Plant jobs over time: energy per month, gaps in sensor values, and how well forecasts hold next month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions.scalars import parse_timestamp
from fluxcast.operators import forests, linear, timeline
from fluxcast.operators.sensors import SENSOR_BOUNDS, dedupe, within_bound
from fluxcast.plans import power
from fluxcast.session import materialize
from fluxcast.sources.tables import SENSORS


def monthly_plant_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Energy in kWh that each plant used per calendar month, from its clean power readings."""
    return timeline.monthly_use(power.clean_readings(spark, folder), "power")


def fill_sensor_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring readings whose missing sensor values are filled from the plant's readings around them.

    Labelled readings count as well, unless a value breaks its sensor's bound.
    """
    bounds = {sensor: (op, bound) for sensor, op, bound in SENSOR_BOUNDS}
    values = [F.when(within_bound(F.col(s), *bounds[s]), F.col(s)).alias(s) if s in bounds else F.col(s) for s in SENSORS]
    labelled = dedupe(power.load_sensors(spark, folder)[0], "reading_id").select("plant_id", parse_timestamp("recorded_at").alias("ts"), *values)
    requests = power.prepared_requests(spark, folder).select("request_id", "plant_id", "ts", *SENSORS)
    return timeline.fill_gaps(requests, labelled, SENSORS)


def power_forecast_by_month(spark: SparkSession, folder: str, trees: int = 30) -> DataFrame:
    """Error of power models on each month, fitted on all earlier months: mean, least squares and a forest.

    The least squares of every month follow from one table of sums per month, and the forests of all
    months grow together.
    """
    rows = materialize(power.drop_segment_outliers(spark, folder).withColumn("month", F.trunc("ts", "month"))
                       .withColumn("number", F.year("month") * 12 + F.month("month")))
    centred = power.centred_sensors(rows)
    grams = linear.gram(rows.withColumns(centred), SENSORS, "power", by="number")
    months = sorted(grams)
    if len(months) < 2:
        return spark.createDataFrame([], "month date, rows long, mean_power double, global_mean_rmse double, "
                                         "linear_rmse double, linear_mean double, trees_rmse double")
    past = {month: linear.total({m: grams[m] for m in months[:place]}) for place, month in enumerate(months) if place}
    lines = {month: linear.solve_least_squares(sums) for month, sums in past.items()}

    def of_month(values):
        return F.coalesce(*(F.when(F.col("number") == month, F.lit(float(value))) for month, value in values.items()))

    line = F.lit(0.0)
    for place, x in enumerate([F.lit(1.0), *centred.values()]):
        line = line + of_month({month: weights[place] for month, weights in lines.items()}) * x
    later = rows.where(F.col("number") > months[0]).withColumns(
        {"mean": of_month({month: sums.xty[0] / sums.n for month, sums in past.items()}), "line": line})
    learn = {month: months[:place] for place, month in enumerate(months) if place}
    fitted = forests.fit(rows, power.FEATURES, "power", "number", learn, forests.Forest(trees, depth=8, tried=3, min_leaf=6))
    scored = forests.predict(later, power.FEATURES, ["month", "power", "mean", "line"], *fitted, "number")

    def rmse(value):
        return F.sqrt(F.avg((F.col("power") - F.col(value)) ** 2))

    return scored.groupBy("month").agg(
        F.count("*").alias("rows"), F.avg("power").alias("mean_power"), rmse("mean").alias("global_mean_rmse"),
        rmse("line").alias("linear_rmse"), F.avg("line").alias("linear_mean"), rmse("prediction").alias("trees_rmse"))
