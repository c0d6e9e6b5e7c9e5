"""The bucketed row index and running totals equal a brute-force sort, hot keys included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fluxcast.operators.ordering import ordered_prefix


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about half of the rows; a null group is an ordinary group.
        g = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", None])
        t = rnd.randint(0, 50)
        v = None if rnd.random() < 0.1 else float(rnd.randint(-5, 20))
        rows.append((i, g, t, v))
    return rows


def test_positions_and_prior_sums_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, t int, v double").repartition(5)
    out = ordered_prefix(df, ["t", "id"], [F.floor(F.col("t") / 10), F.col("t")], ["g"],
                         {"v": F.col("v")}, "pos")
    got = {r["id"]: (r["pos"], r["prior_v"], r["prior_count_v"]) for r in out.collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        part = sorted([r for r in rows if r[1] == g], key=lambda r: (r[2], r[0]))
        s, c = 0.0, 0
        for pos, r in enumerate(part):
            expected[r[0]] = (pos, s, c)
            if r[3] is not None:
                s += r[3]
                c += 1
    assert got == expected


def test_global_index_without_partition(spark):
    rows = _rows(300, 3)
    df = spark.createDataFrame(rows, "id long, g string, t int, v double").repartition(7)
    out = ordered_prefix(df, ["t", "id"], [F.col("t")], (), None, "pos")
    got = {r["id"]: r["pos"] for r in out.collect()}
    order = sorted(rows, key=lambda r: (r[2], r[0]))
    assert got == {r[0]: i for i, r in enumerate(order)}


def test_result_survives_repartitioning(spark):
    rows = _rows(200, 11)
    base = spark.createDataFrame(rows, "id long, g string, t int, v double")
    a = ordered_prefix(base.repartition(1), ["t", "id"], [F.col("t")], ["g"], None, "pos")
    b = ordered_prefix(base.repartition(9, "t"), ["t", "id"], [F.col("t")], ["g"], None, "pos")
    assert sorted(a.select("id", "pos").collect()) == sorted(b.select("id", "pos").collect())
