"""Energy per month, filled gaps, rejected readings and lost customer numbers on small tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fluxcast.operators import sensors, timeline
from fluxcast.sources.tables import PLANT_SENSORS, SENSORS


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def _timed(spark, rows, columns):
    return spark.createDataFrame(rows, f"plant_id string, at string, {columns}").withColumn("ts", F.col("at").cast("timestamp_ntz")).drop("at")


def test_energy_follows_lines_across_months(spark, zone):
    rows = _timed(spark, [
        ("a", "2024-01-31 23:00:00", 100.0), ("a", "2024-02-01 01:00:00", 200.0),
        # Two readings at once count as their mean; March has no reading of its own.
        ("a", "2024-04-01 01:00:00", 100.0), ("a", "2024-04-01 01:00:00", 300.0),
        ("b", "2024-03-01 00:00:00", 7.0), ("b", None, 7.0)], "power double")
    got = {(r["plant_id"], str(r["month"])): (r["readings"], r["hours"], round(r["energy"], 6)) for r in timeline.monthly_use(rows, "power").collect()}
    assert got == {("a", "2024-01-01"): (1, 1.0, 125.0), ("a", "2024-02-01"): (1, 696.0, 175.0 + 695 * 200),
                   ("a", "2024-03-01"): (0, 744.0, 744 * 200.0), ("a", "2024-04-01"): (2, 1.0, 200.0)}


def test_gaps_are_filled_from_the_same_plant(spark, zone):
    nan = float("nan")
    asked = _timed(spark, [
        ("a", "2024-03-31 09:00:00", 1, None, None), ("a", "2024-03-31 11:00:00", 2, 40.0, nan), ("a", "2024-04-09 11:00:00", 3, nan, 1.0),
        ("a", None, 4, None, 2.0), ("b", "2024-03-31 09:00:00", 5, None, 3.0)], "id int, x double, y double")
    known = _timed(spark, [("a", "2024-03-31 08:00:00", 10.0, None), ("a", "2024-04-09 11:00:00", 5.0, None), ("a", "2024-04-09 11:00:00", 7.0, nan)],
                   "x double, y double")
    got = {r["id"]: (r["x"], r["y"], r["filled"]) for r in timeline.fill_gaps(asked, known, ["x", "y"]).collect()}
    assert got == {1: (20.0, 1.0, ["x", "y"]), 2: (40.0, 1.0, ["y"]), 3: (6.0, 1.0, ["x"]), 4: (None, 2.0, []), 5: (None, 3.0, [])}


def test_judged_readings_are_written_apart_and_counted(spark, tmp_path):
    good = (20000.0, 1.0, 5.0, 700.0, 9.0)
    rows = [(1, "a", "2024-01-01 00:00:00", *good, "10500"), (1, "a", "2024-01-01 00:00:00", *good, "10500"),
            (2, "a", "01.01.2024 00:00:00", 20000.0, 2.0, None, float("nan"), 9.0, "Shutdown"),
            (3, "a", "yesterday", *good, None), (4, "a", "2024-01-01 00:00:00", 15000.0, *good[1:], " ")]
    judged, counts = sensors.write_judged(sensors.judge(spark.createDataFrame(rows, PLANT_SENSORS)), str(tmp_path / "judged"))
    assert {r["reading_id"]: r["reasons"] for r in judged.collect()} == {
        1: [], 2: ["liquid_nitrogen out of bounds", "no liquid_argon", "no liquid_oxygen", "power not a number"],
        3: ["no power", "no time"], 4: ["gas_oxygen out of bounds", "power not a number"]}
    for part, ids in (("kept", {1}), ("incomplete", {2, 3}), ("quarantined", {2, 4})):
        assert {r[0] for r in judged.where(part).select("reading_id").collect()} == ids
    assert {k: v for k, v in counts.items() if v} == {
        "gas_oxygen out of bounds": 1, "liquid_nitrogen out of bounds": 1, "no liquid_argon": 1, "no liquid_oxygen": 1, "no power": 1,
        "no time": 1, "power not a number": 2}


def test_empty_tables(spark, tmp_path):
    raw = spark.createDataFrame([], PLANT_SENSORS)
    judged, _ = sensors.write_judged(sensors.judge(raw), str(tmp_path / "judged"))
    assert judged.count() == 0
    clean = sensors.clean(raw)
    assert timeline.monthly_use(clean, "power").count() == 0
    assert timeline.fill_gaps(clean, clean, SENSORS).count() == 0


def test_restored_customers(spark, tmp_path):
    from fluxcast.plans.customers import restore_customer_ids
    from fluxcast.sources.tables import DEMAND_HISTORY
    rows = [(1, "G", "M", "1,5", 10, 2016, "May", "3"), (2, "G", "M", "1,5", None, 2016, "June", "3"),
            (None, "G", None, "1,5", 10, 2016, "May", "4"), (None, "G", None, "1,5", 10, 2016, "May", "4"),
            (None, "G", "M", "1,5", 10, 2016, "July", "5"), (None, "H", "M", "1,5", 10, 2016, "July", None), (None, "G", "M", None, 10, 2016, "May", "6")]
    spark.createDataFrame(rows, DEMAND_HISTORY).write.parquet(str(tmp_path / "demand_history.parquet"))
    spark.createDataFrame([], "request_id long").write.parquet(str(tmp_path / "demand_requests.parquet"))
    got = sorted((r["gas"], r["period"], r["volume"] or 0, r["matches"], r["customer_id"]) for r in restore_customer_ids(spark, str(tmp_path)).collect())
    assert got == [("G", 6, 4.0, 1, 2), ("G", 6, 6.0, 0, None), ("G", 8, 5.0, 2, None), ("H", 8, 0, 0, None)]


def test_forecasts_by_month_learn_from_the_past(spark, sf_small):
    from fluxcast.plans.plants import power_forecast_by_month
    rows = power_forecast_by_month(spark, sf_small, trees=5).collect()
    squares = [sum(r["rows"] * r[name] ** 2 for r in rows) for name in ("global_mean_rmse", "linear_rmse", "trees_rmse")]
    assert len(rows) > 5 and squares[1] < squares[0] and squares[2] < squares[0]
