"""Audits and comparisons on small made-up tables."""

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed import config
from airshed.models import linear, recurrent, skill
from airshed.operators import audits
from airshed.plans import serve

T0 = dt.datetime(2024, 1, 1)


def _at(hour):
    return T0 + dt.timedelta(hours=hour)


def test_good_calls_make_failed_days_good(spark):
    cols = "feed string, request_lat double, request_lon double, start_date string, end_date string, fetched_at timestamp, body string"
    good = '{"hourly": {"time": []}}'
    calls = spark.createDataFrame(
        [
            ("archive", 1.0, 2.0, "2024-01-01", "2024-01-03", _at(1), '{"error": true}'),
            ("archive", 1.0, 2.0, "2024-01-03", "2024-01-03", _at(2), good[:-3]),
            ("forecast", 1.0, 2.0, "2024-01-01", "2024-01-03", _at(3), good),
            ("archive", 5.0, 2.0, "2024-01-01", "2024-01-01", _at(3), good),
        ],
        cols,
    )
    topups = calls.limit(0).drop("feed").union(spark.createDataFrame([(1.0, 2.0, "2024-01-02", "2024-01-02", _at(0), good)]))
    got = {(str(r.date), r.n_failed, r.last_failed_at) for r in audits.weather_fetch_failures(calls, topups).collect()}
    assert got == {("2024-01-01", 1, _at(1)), ("2024-01-03", 2, _at(2))}


def test_landings_are_compared_with_the_one_before(spark):
    row = lambda land, sensor, value, file="f": (file, _at(land), sensor, "pm25", None, value)
    rows = [row(0, 1, 1.0), row(0, 1, 1.0), row(0, 2, None), row(0, 3, 3.0), row(1, 1, 1.0), row(1, 2, 2.0), row(1, 4, 4.0), row(2, 4, 4.0), row(0, 1, 1.0, "once")]
    landed = spark.createDataFrame(rows, "source_file string, landed_at timestamp, sensors_id long, parameter string, datetime string, value double")
    got = sorted(map(tuple, audits.superseded_file_versions(landed).collect()))
    assert got == [("f", _at(1), _at(0), 1, 1, 1, 1), ("f", _at(2), _at(1), 0, 2, 0, 1)]


@pytest.mark.parametrize("kind", ["linear", "lstm"])
def test_saved_models_of_either_kind_answer_requests(spark, kind):
    settings = recurrent.Settings((2,), (0.0,), 1e-3)
    rng = np.random.default_rng(1)
    full = rng.normal(size=(24, 24))
    if kind == "linear":
        coef = rng.normal(size=(linear.N_TERMS + 1, 24))
        weights, expected = linear.weights_frame(spark, coef), coef[0] + full.reshape(-1) @ coef[1:]
    else:
        params = recurrent.init_params(settings, 24, 24, 5)
        fit = recurrent.FitResult(recurrent.flatten(params, settings, 24, 24), [], 1, settings)
        weights, expected = recurrent.weights_table(spark, fit), recurrent.forward(params, settings, full[None])[0][0]
    holed = full.tolist()
    holed[3][4] = None
    windows = spark.createDataFrame([(1, full.tolist()), (2, holed)], "request_id long, x array<array<double>>")
    hours = spark.range(1, 25).select(F.col("id").cast("int").alias("horizon"), F.lit(_at(0)).cast("timestamp_ntz").alias("time"))
    horizons = windows.select("request_id").crossJoin(hours)
    out = serve.model_forecast(windows, horizons, {"model": kind, "params": settings.to_json()}, weights, 10.0, 2.0)
    got = {(r.request_id, r.horizon): r.pm25 for r in out.collect()}
    assert [got[1, h] for h in range(1, 25)] == pytest.approx(list(expected * 2 + 10))
    assert [got[2, h] for h in range(1, 25)] == [None] * 24


def test_the_latest_fifth_is_tested_and_shares_no_hour_with_training(spark):
    rng = np.random.default_rng(2)
    rows = [(1.0, 1.0, _at(h), rng.normal(size=(24, len(config.CHANNELS))).tolist(), rng.normal(size=24).tolist()) for h in range(101)]
    windows = spark.createDataFrame(rows, "key_lat double, key_lon double, anchor_time timestamp_ntz, x array<array<double>>, y array<double>")
    train, test = skill.latest_fifth(windows)
    assert test.agg(F.min("anchor_time"), F.count("*")).first() == (_at(80), 21)
    assert train.agg(F.max("anchor_time"), F.count("*")).first() == (_at(32), 33)
    ablated = skill.feature_ablation(windows, 1.0).collect()
    pooled = skill.forecast_skill(windows, 1.0).agg(F.sqrt(F.avg(F.col("model_rmse") ** 2))).first()[0]
    assert len(ablated) == 19 and ablated[0]["full_rmse"] == pytest.approx(pooled)
    weights, _ = linear.fit(train.withColumn("x", F.transform("x", lambda v: F.concat(F.array(F.lit(0.0)), F.slice(v, 2, 99)))), 1.0)
    coef = linear.coefficients(weights)
    kept = test.select("x", "y").toPandas()
    x = np.array([np.vstack(v) for v in kept["x"]]).reshape(21, -1)
    error = coef[0] + x @ coef[1:] - np.vstack(kept["y"])
    assert {r["feature"]: r["rmse"] for r in ablated}["value"] == pytest.approx(np.sqrt((error**2).mean()))
