import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from airshed.operators.cleaning import clean_pm25_rows, station_hourly
from airshed.sources import responses
from airshed.sources.archive import READING_COLUMNS, current_rows
from airshed.plans.serve import ServeRun
from airshed.streaming.forecasts import ForecastStream, arrivals
from airshed.streaming.weather import WeatherStream

SCHEMA = (
    "location_id long, sensors_id long, location string, datetime string, lat double, lon double, "
    "parameter string, units string, value double, source_file string, landed_at timestamp"
)


def _t(day, hour=12):
    return dt.datetime(2024, 3, day, hour, 0, 0)


def _row(loc, minute, value, file, landed, name="Station", param="pm25", hour=8):
    return (loc, loc * 10, name, f"2024-03-01T{hour:02d}:{minute:02d}:00-08:00", 37.5, -122.1, param, "ug", value, file, landed)


def _landings():
    """Made-up archive rows in three landings: file f1 lands, f2 lands, then
    f1 is re-landed with corrected values; a repeated row and a padded name
    are included."""
    first = [
        _row(1, 0, 5.0, "f1", _t(2)),
        _row(1, 0, 5.0, "f1", _t(2)),
        _row(1, 20, 7.0, "f1", _t(2), name=" Station "),
        _row(2, 10, 140.0, "f2", _t(2, 13)),
    ]
    second = [_row(2, 40, -3.0, "f2b", _t(3)), _row(2, 5, None, "f2b", _t(3), param="pm10")]
    third = [_row(1, 0, 6.0, "f1", _t(4)), _row(1, 50, 9.0, "f1", _t(4), hour=9)]
    return [first, second, third]


def _all_rows(spark):
    return spark.createDataFrame([r for b in _landings() for r in b], SCHEMA)


def _land(spark, path, batches):
    for b in batches:
        spark.createDataFrame(b, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _weather_body(lat, lon, times, temps):
    hourly = {"time": times, **{v: [1.0] * len(times) for v in responses.config.WEATHER_VARS}}
    hourly["temperature_2m"] = temps
    return json.dumps({"latitude": lat, "longitude": lon, "elevation": 5.0, "utc_offset_seconds": 0, "hourly": hourly})


def test_weather_upsert_later_fetch_wins_and_bad_bodies_do_nothing(spark, tmp_path):
    schema = (
        "response_id long, feed string, request_id long, request_lat double, request_lon double, "
        "start_date string, end_date string, fetched_at timestamp, body string"
    )

    def mk(rid, fetched, body):
        return (rid, "archive", None, 37.5, -122.1, "2024-03-01", "2024-03-01", fetched, body)

    times = ["2024-03-01T00:00", "2024-03-01T01:00"]
    rows = [
        mk(1, _t(2), _weather_body(37.5, -122.1, times, [10.0, 11.0])),
        mk(2, _t(3), _weather_body(37.5, -122.1, times[1:], [21.0])),
        mk(3, _t(4), '{"error": true, "reason": "made-up failure for the test"}'),
        mk(4, _t(5), _weather_body(37.5, -122.1, times, [30.0, 31.0])[:40]),
    ]
    job = WeatherStream(spark, str(tmp_path / "store"), n_buckets=2)
    batches = [spark.createDataFrame([r], schema) for r in rows]
    for i, b in enumerate([batches[1], batches[0], batches[2], batches[3], batches[1]]):
        job.handle(b, i)
    got = {r["time"].hour: r["temperature_2m"] for r in job.weather().collect()}
    assert got == {0: 10.0, 1: 21.0}
    assert _same(job.weather(), responses.weather_hourly(spark.createDataFrame(rows, schema)))
    assert job.processed().where(~F.col("applied")).select("response_id").distinct().count() == 2


LANDED = ("forecast_requests", "pollution_responses", "weather_responses")


def _forecast_job(spark, root, tmp_path, **tables):
    """A job whose responses land under ``tmp_path``; the tables given have landed."""
    spark.read.parquet(f"{root}/gazetteer.parquet").write.parquet(str(tmp_path / "landed/gazetteer.parquet"))
    for name in LANDED[1:]:
        rows = tables.get(name, spark.read.parquet(f"{root}/{name}.parquet"))
        rows.write.parquet(str(tmp_path / f"landed/{name}.parquet"))
    return ForecastStream(spark, str(tmp_path / "landed"), str(tmp_path / "store"))


def test_requests_are_answered_once_and_like_in_a_batch(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    requests, pollution, weather = (spark.read.parquet(f"{root}/{name}.parquet") for name in LANDED)
    job = _forecast_job(spark, root, tmp_path)
    everything = arrivals(requests, pollution, weather)
    job.handle(everything, 0)
    job.expire(dt.datetime(2100, 1, 1))
    first = job.forecasts().count()
    job.handle(everything, 1)  # everything delivered again
    job.handle(everything, 0)  # batch 0 re-run after a failure
    job.expire(dt.datetime(2100, 1, 1))
    assert job.forecasts().count() == first
    batch = ServeRun(spark, root, out_dir=str(tmp_path / "batch"))
    assert _same(job.status(), batch.status.select("request_id", "status"))
    assert _same(job.forecasts(), batch.forecast().select(*job.forecasts().columns))


def test_a_request_waits_for_responses_until_its_deadline(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    requests, pollution, weather = (spark.read.parquet(f"{root}/{name}.parquet") for name in LANDED)
    good = ServeRun(spark, root, out_dir=str(tmp_path / "batch")).status.where("status = 'ok'").orderBy("request_id").limit(2)
    served, given_up = (r["request_id"] for r in good.collect())
    asked = requests.where(F.col("request_id").isin(served, given_up))
    stranger = spark.createDataFrame([(-5, "no such place", dt.datetime(2024, 1, 1))], requests.schema)
    of = lambda rows: rows.where(F.col("request_id") == served)
    job = _forecast_job(spark, root, tmp_path, pollution_responses=of(pollution), weather_responses=weather.limit(0))
    status = lambda: {r["request_id"]: r["status"] for r in job.status().collect()}
    start = dt.datetime(2024, 6, 1)

    job.handle(arrivals(pollution=of(pollution)), 0, start)  # a response may come first
    job.handle(arrivals(asked.union(stranger)), 1, start)
    assert status() == {-5: "not_found"} and job.forecasts().count() == 0
    of(weather).write.mode("append").parquet(str(tmp_path / "landed/weather_responses.parquet"))
    job = ForecastStream(spark, job.root, job.base)  # the job starts anew in between
    job.handle(arrivals(weather=of(weather)), 2, start + dt.timedelta(minutes=5))
    assert status() == {-5: "not_found", served: "ok"} and job.forecasts().count() == 24
    job.expire(start + dt.timedelta(minutes=9))
    assert given_up not in status()
    job.expire(start + dt.timedelta(minutes=10))
    assert status() == {-5: "not_found", served: "ok", given_up: "no_pollution"} and job.forecasts().count() == 24
