"""Exact small cases: tiny hand-built tables with known answers, including odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fluxcast.functions.scalars import (bucketize, clip, month_index, month_number, parse_decimal_text,
                                        parse_number, parse_timestamp, share_of)
from fluxcast.operators import encoding, panel, profiling, sensors


def test_month_index_and_names(spark):
    df = spark.createDataFrame([(2015, "November"), (2017, "June"), (2018, "January"), (2016, "march")],
                               "year int, month string")
    got = [r[0] for r in df.select(month_index("year", month_number("month"))).collect()]
    assert got == [0, 19, 26, None]


def test_decimal_comma_text(spark):
    df = spark.createDataFrame([("1,5",), (" 2 ",), ("x",), (None,), ("14018,111",)], "s string")
    assert [r[0] for r in df.select(parse_decimal_text("s")).collect()] == [1.5, 2.0, None, None, 14018.111]


def test_only_decimal_numbers_parse(spark):
    texts = ["10500", " -1.5 ", ".5", "2e3", "Infinity", "NaN", "12d", "10500f", "0x1p3", "", "1.2.3", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(parse_number("s")).collect()]
    assert got == [10500.0, -1.5, 0.5, 2000.0] + [None] * 8


def test_wall_clock_is_kept_in_any_time_zone(spark):
    """02:30 on 31 March 2024 does not exist in Berlin, but a plant's clock may well show it."""
    texts = ["2024-03-31 02:30:00", "31.03.2024 02:30:00", "2024-02-30 00:00:00", "31.03.2024", "2024-03-31", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = [r[0] for r in df.orderBy("i").select(parse_timestamp("s").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-03-31 02:30:00"] * 2 + [None] * 4


def test_bucketize_edges(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (5.0,), (10.0,), (11.0,), (None,)], "v double")
    assert [r[0] for r in df.select(bucketize("v", [0, 5, 10])).collect()] == [0, 1, 2, 3, 3, None]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-1.0,), (1.0,), (2.0,), (None,)], "v double")
    assert [r[0] for r in df.select(clip("v", 0.0, 1.5)).collect()] == [0.0, 1.0, 1.5, None]


def test_half_way_quota_rounds_up(spark):
    df = spark.createDataFrame([(85,), (13,)], "n long")
    assert [r[0] for r in df.select(share_of("n", 0.7)).collect()] == [60, 9]


def test_fold_sizes(spark):
    df = spark.range(13).withColumn("fold", encoding.contiguous_fold(F.col("id"), F.lit(13), 5))
    sizes = sorted((r["fold"], r["count"]) for r in df.groupBy("fold").count().collect())
    assert [c for _, c in sizes] == [3, 3, 3, 2, 2]


def test_lags_skip_missing_months(spark):
    df = spark.createDataFrame([(1, 0, 1.0), (1, 2, 2.0)], "customer_id long, period int, volume double")
    row = panel.add_lags(df, ["volume"], [1, 2], name="lag_{k}").where("period = 2").collect()[0]
    assert row["lag_1"] is None and row["lag_2"] == 1.0


def test_forward_fill_limit(spark):
    rows = [(1, p, 2.0 if p == 2 else None) for p in range(2, 23)]
    df = spark.createDataFrame(rows, "customer_id long, period int, volume double")
    got = {r["period"]: r["volume_filled"] for r in panel.forward_fill(df, "volume", 19).collect()}
    assert got[21] == 2.0 and got[22] is None


def test_panel_coverage(spark):
    df = spark.createDataFrame([(1, 0), (1, 1), (1, 4)], "customer_id long, period int")
    r = panel.panel_coverage(df).collect()[0]
    assert (r["months"], r["span"], r["missing"]) == (3, 5, 2)


# Keys A,B,A,C,B,A,B with labels 10,20,30,40,50,20,110, three folds and smoothing weight 2.
ENCODING_ROWS = [(0, "A", 10.0, 0), (1, "B", 20.0, 0), (2, "A", 30.0, 0), (3, "C", 40.0, 1),
                 (4, "B", 50.0, 1), (5, "A", 20.0, 2), (6, "B", 110.0, 2)]


@pytest.fixture()
def encoding_input(spark):
    df = spark.createDataFrame(ENCODING_ROWS, "customer_id long, key string, volume double, fold int")
    long = df.select("customer_id", F.lit(0).alias("period"), "fold", "volume",
                     F.lit("key").alias("column_name"), "key")
    return long, encoding.global_target_mean(df, "volume")


def _values(df):
    return [r["value"] for r in df.orderBy("customer_id").collect()]


def test_kfold_encoding(encoding_input):
    long, g = encoding_input
    assert _values(encoding.encode_kfold(long, "volume", g)) == [20, 80, 20, 40, 65, 20, 35]


def test_leave_one_out_encoding(encoding_input):
    long, g = encoding_input
    assert _values(encoding.encode_leave_one_out(long, "volume", g)) == [25, 80, 15, 40, 65, 20, 35]


def test_smoothed_encoding(encoding_input):
    long, g = encoding_input
    assert _values(encoding.encode_smoothed(long, "volume", g, 2.0)) == [28, 52, 28, 40, 52, 28, 52]


def test_expanding_encoding(encoding_input):
    long, g = encoding_input
    assert _values(encoding.encode_expanding(long, "volume", g)) == [40, 40, 10, 40, 20, 20, 35]


def test_null_is_a_category(spark):
    df = spark.createDataFrame([(0, None, 10.0, 0), (1, None, 30.0, 1), (2, "A", 50.0, 1)],
                               "customer_id long, key string, volume double, fold int")
    long = df.select("customer_id", F.lit(0).alias("period"), "fold", "volume",
                     F.lit("key").alias("column_name"), "key")
    g = encoding.global_target_mean(df, "volume")
    assert _values(encoding.encode_leave_one_out(long, "volume", g)) == [30, 10, 30]


def test_sensor_changes(spark):
    df = spark.createDataFrame([(1, "P", 0, 5.0), (2, "P", 1, 7.0), (3, "P", 2, 4.0), (4, "Q", 0, 9.0)],
                               "reading_id long, plant_id string, position long, x double")
    got = {r["reading_id"]: r["d_x"] for r in sensors.changes(df, ["x"]).collect()}
    assert got == {1: 0.0, 2: 2.0, 3: -3.0, 4: 0.0}


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = profiling.describe(df, ["x"]).collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 4.75)


def test_missing_runs(spark):
    # Made-up readings: two runs of incomplete rows at one plant, one at another.
    rows = [(i, "P", f"2024-01-01 00:0{i}:00", None if i in (1, 2, 5) else 1.0) for i in range(8)]
    rows += [(20, "Q", "2024-01-02 00:00:00", None)]
    df = spark.createDataFrame(rows, "id long, plant_id string, recorded_at string, x double")
    df = df.withColumn("ts", F.to_timestamp("recorded_at").cast("timestamp_ntz"))
    got = sorted((r["first_id"], r["last_id"], r["rows"]) for r in
                 sensors.missing_runs(df, "id", F.col("x").isNull()).collect())
    assert got == [(1, 2, 2), (5, 5, 1), (20, 20, 1)]


def test_equal_width_bins_with_and_without_groups(spark):
    rows = [("a", 0.0), ("a", 1.0), ("a", 4.0), ("a", None), ("b", 2.0), ("b", 2.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    whole = {r["bin"]: (r["lo"], r["hi"], r["rows"], r["total"])
             for r in profiling.equal_width_bins(df, "x", 2).collect()}
    assert whole == {0: (0.0, 2.0, 2, 5), 1: (2.0, 4.0, 3, 5)}
    grouped = {(r["g"], r["bin"]): r["rows"] for r in profiling.equal_width_bins(df, "x", 2, ["g"]).collect()}
    # Group b has one distinct value: a single bin of width 0.
    assert grouped == {("a", 0): 2, ("a", 1): 1, ("b", 0): 2}


def test_profile_counts_values_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(profiling, "VALUES_PER_TASK", 5)
    nan = float("nan")
    df = spark.createDataFrame([(1, "a", 0.0, None), (1, "A", -0.0, None), (2, "a ", nan, None), (2, None, 1.5, None), (3, "a", None, None)],
                               "k long, s string, x double, e int").repartition(3)
    got = {r["column_name"]: (r["data_type"], r["rows"], r["nulls"], r["distinct_values"]) for r in profiling.profile(df, "t").collect()}
    assert got == {"k": ("bigint", 5, 0, 3), "s": ("string", 5, 1, 3), "x": ("double", 5, 2, 2), "e": ("int", 5, 5, 0)}
    assert {r["distinct_values"] for r in profiling.profile(df.where("k > 3"), "t").collect()} == {0}
