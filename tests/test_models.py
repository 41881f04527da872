import math

import numpy as np
from pyspark.sql import functions as F

from airshed.models import evaluate, linear
from airshed.models.arrays import sum_vectors


def _windows(spark, n=300, steps=2, chans=2, horizon=2, seed=3, nulls=()):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, steps, chans))
    w = rng.normal(size=(steps * chans, horizon))
    y = x.reshape(n, -1) @ w + 0.5 + 0.1 * rng.normal(size=(n, horizon))
    rows = []
    for i in range(n):
        xi = [[float(v) for v in step] for step in x[i]]
        yi = [float(v) for v in y[i]]
        if i in nulls:
            xi[0][0] = None
        rows.append((float(i), -122.0, xi, yi))
    df = spark.createDataFrame(rows, "key_lat double, key_lon double, x array<array<double>>, y array<double>")
    return df.withColumn("anchor_time", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")), x, y


def test_ridge_matches_numpy_solution(spark):
    df, x, y = _windows(spark, nulls={5, 17})
    weights, counts = linear.fit(df.repartition(3), l2=0.7, width=4, horizon=2)
    assert counts == {"n_used": 298, "n_left_out": 2}
    keep = np.array([i not in {5, 17} for i in range(len(x))])
    z = np.hstack([np.ones((keep.sum(), 1)), x[keep].reshape(keep.sum(), -1)])
    pen = np.diag([0.0] + [0.7] * 4)
    expect = np.linalg.solve(z.T @ z + pen, z.T @ y[keep])
    got = linear.coefficients(weights)
    assert np.allclose(got, expect, atol=1e-9)
    assert {r["term"] for r in weights.collect()} == {-1, 0, 1, 2, 3}


def test_vectors_are_summed_over_several_levels(spark):
    rows = spark.range(0, 400, 1, 40).select((F.col("id") % 3).alias("k"), F.array(F.col("id") * 1.0, F.lit(1.0)).alias("v"))
    got = {r["k"]: list(r["v"]) for r in sum_vectors(rows, ["k"], "v", fan_in=7).collect()}
    assert got == {k: [float(sum(range(k, 400, 3))), float(len(range(k, 400, 3)))] for k in range(3)}
    assert sum_vectors(rows.where("id < 0"), ["k"], "v").count() == 0


def test_predict_in_one_pass_and_null_windows(spark):
    df, x, _ = _windows(spark, n=20, nulls={3})
    coef = np.arange(10, dtype=float).reshape(5, 2) / 10
    got = {r["key_lat"]: r["y_hat"] for r in linear.predict(df, coef).collect()}
    assert got[3.0] is None
    expect = coef[0] + x[4].reshape(-1) @ coef[1:]
    assert np.allclose(got[4.0], expect)


def test_split_is_seeded_and_balanced(spark):
    keys = spark.range(20000).select(
        (F.col("id") / 100).cast("double").alias("key_lat"),
        F.lit(-122.0).alias("key_lon"),
        F.timestamp_add("HOUR", F.col("id") % 100, F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).alias("anchor_time"),
    )
    a = {tuple(r[:3]): r["split"] for r in evaluate.split_windows(keys, 7).collect()}
    b = {tuple(r[:3]): r["split"] for r in evaluate.split_windows(keys.repartition(5).orderBy(F.rand()), 7).collect()}
    c = {tuple(r[:3]): r["split"] for r in evaluate.split_windows(keys, 8).collect()}
    assert a == b and a != c
    n = len(a)
    for part, p in (("test", 0.2), ("validation", 0.16), ("train", 0.64)):
        share = sum(v == part for v in a.values()) / n
        assert abs(share - p) <= 3 * math.sqrt(p * (1 - p) / n)


def test_rmse_laws(spark):
    rows = [([0.0, 1.0], [0.5, None]), ([2.0, 2.0], [1.0, 4.0]), ([None, 1.0], [0.0, 1.0])]
    df = spark.createDataFrame(rows, "y array<double>, y_hat array<double>")
    pooled = evaluate.pooled_rmse(df, 10.0, 2.0).collect()[0]
    assert pooled["n_pairs"] == 4
    errs = [(0.5 - 0.0) * 2, (1.0 - 2.0) * 2, (4.0 - 2.0) * 2, 0.0]
    assert math.isclose(pooled["rmse"], math.sqrt(sum(e * e for e in errs) / 4))
    per = evaluate.rmse_by_horizon(df, 10.0, 2.0).collect()
    total = sum(r["n_pairs"] * (r["rmse"] or 0) ** 2 for r in per) / sum(r["n_pairs"] for r in per)
    assert math.isclose(math.sqrt(total), pooled["rmse"])
    assert len(per) == 24 and per[5]["n_pairs"] == 0 and per[5]["rmse"] is None


def test_chronological_split_gap(spark):
    times = [f"2024-03-0{d} 00:00:00" for d in range(1, 10)]
    df = spark.createDataFrame([(1.0, 1.0, t) for t in times], "key_lat double, key_lon double, anchor_time string")
    df = df.withColumn("anchor_time", F.col("anchor_time").cast("timestamp_ntz"))
    got = {r["anchor_time"].day: r["split"] for r in evaluate.chronological_split(df, "2024-03-03 00:00:00", "2024-03-06 00:00:00").collect()}
    assert got == {1: "train", 2: "train", 5: "validation", 8: "test", 9: "test"}
