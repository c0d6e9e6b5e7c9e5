"""Exact percentiles by counting, against NumPy's linear-interpolation percentiles."""

from __future__ import annotations

import numpy as np
import pytest

from fluxcast.operators.quantiles import exact_percentiles

PROBS = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9}


@pytest.fixture(scope="module")
def readings():
    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.lognormal(3, 2, 3000)]  # a heavy-tailed hot group
    rows += [("hot", 0.0)] * 900  # one value repeated in a large share of the group
    rows += [("ties", float(v)) for v in rng.integers(0, 4, 50)]
    rows += [("one", 7.5), ("pair", 1.0), ("pair", 2.0), ("nulls", None), ("one", None)]
    rows += [(None, float(v)) for v in range(11)]  # a null group key is its own group
    return rows


@pytest.mark.parametrize("fanout,max_distinct", [(4, 5), (1024, 200_000)])
def test_matches_numpy(spark, readings, fanout, max_distinct):
    df = spark.createDataFrame(readings, "g string, x double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "x", PROBS, fanout, max_distinct).collect()}
    groups = {}
    for g, x in readings:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, xs in groups.items():
        assert got[g]["rows"] == len(xs)
        for name, p in PROBS.items():
            assert got[g][name] == pytest.approx(np.percentile(xs, 100 * p), rel=1e-12, abs=1e-12)


def test_whole_table_matches_spark_percentile(spark, readings):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(readings, "g string, x double")
    got = exact_percentiles(df, [], "x", PROBS, fanout=8, max_distinct=20).first()
    want = df.agg(*[F.percentile("x", p).alias(n) for n, p in PROBS.items()]).first()
    for name in PROBS:
        assert got[name] == pytest.approx(want[name], rel=1e-12)
