"""Outlook, horizon and new-customer backtests, excess power and CSV import against direct computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fluxcast.operators import panel as P
from fluxcast.operators import seasonal
from fluxcast.plans import demand, power
from fluxcast.sources.exports import REQUEST_COLUMNS
from fluxcast.sources.tables import SENSORS


def _rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.fixture(scope="module")
def labelled(spark, sf_mid):
    return P.labelled(demand.demand_panel(spark, sf_mid)).toPandas()


def test_seasonal_levels_find_the_yearly_curve(spark):
    draw = np.random.default_rng(1)
    rows = [(c, p, 10.0**(c % 5) * (1 + 0.3 * math.cos(math.pi * p / 6)) * (50 if draw.random() < 0.02 else 1)) for c in range(200) for p in range(24)]
    table = spark.createDataFrame(rows, "customer_id long, period int, volume double")
    asked = spark.createDataFrame([(3, 24), (3, 30), (999, 24)], "customer_id long, period int")
    found = {(r[0], r[1]): r["prediction"] for r in seasonal.forecast(asked, *seasonal.fit(table)).collect()}
    assert found[3, 24] == pytest.approx(1300, rel=0.05) and found[3, 30] == pytest.approx(700, rel=0.05) and found[999, 24] is None


def test_excess_power(spark, sf_small):
    rows = power.clean_readings(spark, sf_small).select("plant_id", F.to_date("ts").alias("day"), "power", *SENSORS).toPandas()
    x = rows[SENSORS].to_numpy(float)
    x = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
    rows["expected"] = x @ np.linalg.lstsq(x, rows["power"].to_numpy(float), rcond=None)[0]
    want = rows.groupby(["plant_id", "day"])[["power", "expected"]].mean()
    got = power.plant_excess_power(spark, sf_small).toPandas().set_index(["plant_id", "day"]).loc[want.index]
    assert np.allclose(got[["mean_power", "expected_power"]], want, rtol=1e-9)
    assert np.allclose(got["ratio"], want["power"] / want["expected"], rtol=1e-9)
