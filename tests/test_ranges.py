"""Demand ranges hold about four volumes out of five, and never learn from what they are tested on."""

from __future__ import annotations

from pyspark.sql import functions as F

from fluxcast.operators.panel import labelled
from fluxcast.plans.demand import demand_panel
from fluxcast.plans.ranges import demand_forecast_ranges, volume_ranges


def test_ranges_hold_most_hidden_volumes(spark, sf_mid):
    found = demand_forecast_ranges(spark, sf_mid)
    tested = found.where("part = 'backtest'").join(labelled(demand_panel(spark, sf_mid)), ["customer_id", "period"])
    rows, held = tested.agg(F.count("*"), F.avg(F.col("volume").between(F.col("low"), F.col("high")).cast("int"))).first()
    assert rows > 1000 and 0.7 <= held <= 0.9
    assert found.where("low is null or high is null or low > high").isEmpty()


def test_customers_without_labels_get_a_range(spark):
    kind = "customer_id long, period int, volume double"
    asked = spark.createDataFrame([(1, 12), (9, 12)], "customer_id long, period int")
    known = spark.createDataFrame([(1, p, 10.0 + p % 3) for p in range(12)], kind)
    got = {r["customer_id"]: (r["low"], r["high"]) for r in volume_ranges(known, asked).collect()}
    assert got[9] == (10.0, 12.0) and 5 < got[1][0] <= got[1][1] < 20
    assert {(r["low"], r["high"]) for r in volume_ranges(spark.createDataFrame([], kind), asked).collect()} == {(0.0, 0.0)}
