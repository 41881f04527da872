import datetime as dt
import math
import random

from pyspark.sql import functions as F

from airshed.operators import cleaning, features, series, spatial, windows
from airshed.plans.serve import export_forecast, parse_export


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_nearest_to_hour_selects_not_averages(spark):
    rows = [
        ("A", 1, 10, "2024-01-01T09:50:00-08:00", 1.0),
        ("A", 1, 10, "2024-01-01T10:05:00-08:00", 2.0),
        ("B", 2, 20, "2024-01-01T09:55:00-08:00", 3.0),
        ("B", 2, 20, "2024-01-01T10:05:00-08:00", 4.0),
    ]
    df = spark.createDataFrame(rows, "location string, location_id long, sensors_id long, datetime string, value double")
    df = df.withColumn("aq_lat", F.lit(37.0)).withColumn("aq_lon", F.lit(-122.0))
    out = cleaning.nearest_to_hour(cleaning.pacific_offsets(df))
    got = {r["location"]: r["value"] for r in out.collect()}
    assert got == {"A": 2.0, "B": 3.0}


def test_autumn_hour_keeps_earlier_offset_text(spark):
    rows = [
        ("A", 1, 10, "2024-11-03T01:00:00-08:00", 8.0),
        ("A", 1, 10, "2024-11-03T01:00:00-07:00", 7.0),
    ]
    df = spark.createDataFrame(rows, "location string, location_id long, sensors_id long, datetime string, value double")
    df = df.withColumn("aq_lat", F.lit(37.0)).withColumn("aq_lon", F.lit(-122.0))
    out = cleaning.nearest_to_hour(cleaning.pacific_offsets(df)).collect()
    assert [r["raw_datetime"] for r in out] == ["2024-11-03T01:00:00-07:00"]


def test_pacific_offsets_drop_other_zones(spark):
    texts = ["2024-01-01T01:00:00-08:00", "2024-07-01T01:00:00-07:00", "2024-01-01T09:00:00+00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "datetime string")
    assert cleaning.pacific_offsets(df).count() == 2


def test_canonical_names_most_frequent_then_smallest(spark):
    rows = [("b", 1.0), ("b", 1.0), ("a", 1.0), (None, 1.0), ("b", 2.0), ("a", 2.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "location string, aq_lat double").withColumn("aq_lon", F.lit(-122.0))
    df = df.select("*", F.lit(None).cast("timestamp_ntz").alias("datetime"), F.lit(1).cast("long").alias("location_id"),
                   F.lit(1).cast("long").alias("sensors_id"), F.lit(1.0).alias("value"))
    out = cleaning.canonical_names(df)
    got = {(r["aq_lat"], r["name_before"]): r["location"] for r in out.collect()}
    assert got[(1.0, None)] == "b" and got[(1.0, "a")] == "b"
    assert got[(2.0, "b")] == "a"
    assert got[(3.0, None)] is None
    conflicts = {r["aq_lat"]: (r["n_names"], r["conflict"]) for r in cleaning.name_conflicts(df).collect()}
    assert conflicts == {1.0: (2, True), 2.0: (2, True), 3.0: (0, False)}


def test_coverage_is_strict(spark):
    rows = [(1.0, i) for i in range(1000)] + [(2.0, i) for i in range(1001)]
    df = spark.createDataFrame(rows, "aq_lat double, i int").withColumn("aq_lon", F.lit(-122.0))
    got = {r["aq_lat"]: r["kept"] for r in features.series_coverage(df, 1000).collect()}
    assert got == {1.0: False, 2.0: True}


def test_distance_limit_is_strict_and_drops_missing(spark):
    df = spark.createDataFrame([(2.999,), (3.0,), (None,)], "distance_mi double").select(
        F.lit(1.0).alias("aq_lat"), F.lit(-122.0).alias("aq_lon"), "distance_mi",
        F.lit(1.0).alias("w_lat"), F.lit(-122.0).alias("w_lon"),
    )
    cov = spark.createDataFrame([(1.0, -122.0, True)], "aq_lat double, aq_lon double, kept boolean")
    assert [r["distance_mi"] for r in features.near_weather_rows(df, cov, 3).collect()] == [2.999]


def test_scaler_population_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (3.0, 5.0, None), (None, None, None)], "a double, b double, c double")
    s = {r["column"]: (r["mean"], r["scale"], r["n"]) for r in features.fit_scaler(df, ["a", "b", "c"]).collect()}
    assert s == {"a": (2.0, 1.0, 2), "b": (5.0, 1.0, 2), "c": (None, 1.0, 0)}
    scaled = features.apply_scaler(df, features.fit_scaler(df, ["a", "b", "c"]), ["a", "b", "c"]).collect()
    assert [(r["a"], r["b"]) for r in scaled] == [(-1.0, 0.0), (1.0, 0.0), (None, None)]


def _series(spark, runs, channels=("value",)):
    rows = []
    start = dt.datetime(2024, 3, 1)
    t = start
    for n in runs:
        for i in range(n):
            rows.append((37.0, -122.0, t, float(len(rows))))
            t += dt.timedelta(hours=1)
        t += dt.timedelta(hours=5)
    return spark.createDataFrame(rows, "key_lat double, key_lon double, time timestamp_ntz, value double")


def test_valid_anchors_per_run_length(spark):
    for runs, expect in [([47], 0), ([48], 1), ([50], 3), ([47, 48, 50], 4)]:
        assert windows.valid_anchors(_series(spark, runs)).count() == expect
    y = windows.window_yield(_series(spark, [47, 48, 50])).collect()[0]
    assert (y["n_rows"], y["n_runs"], y["longest_run_hours"], y["n_anchors"]) == (145, 3, 50, 4)


def test_training_window_layout(spark):
    df = _series(spark, [48]).withColumn("other", -F.col("value"))
    w = windows.training_windows(df, channels=("value", "other")).collect()
    assert len(w) == 1
    assert [x[0] for x in w[0]["x"]] == [float(i) for i in range(24)]
    assert [x[1] for x in w[0]["x"]] == [-float(i) for i in range(24)]
    assert w[0]["y"] == [float(i) for i in range(24, 48)]


def test_window_keeps_null_positions(spark):
    df = _series(spark, [48]).withColumn("value", F.when(F.col("value") == 30, None).otherwise(F.col("value")))
    w = windows.training_windows(df, channels=("value",)).collect()[0]
    assert w["y"][6] is None and len(w["y"]) == 24


def test_interpolate_inner_and_edges(spark):
    vals = [None, 2.0, None, None, 8.0, None]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(vals)] + [(2, 0, None), (2, 1, None)], "k int, slot int, v double")
    out = series.interpolate(df, "k", "slot", ["v"]).orderBy("k", "slot").collect()
    assert [r["v"] for r in out if r["k"] == 1] == [2.0, 2.0, 4.0, 6.0, 8.0, 8.0]
    assert [r["v"] for r in out if r["k"] == 2] == [None, None]


def test_hourly_grid_exact_matches_last_wins(spark):
    recs = [
        (1, "2024-01-02 00:00:00", 10, 0, 1.0),
        (1, "2024-01-02 00:00:00", 20, 1, 2.0),
        (1, "2024-01-01 22:00:00", 5, 2, 3.0),
        (1, "2024-01-01 21:30:00", 4, 3, 9.0),
    ]
    df = spark.createDataFrame(recs, "k int, t string, dt long, position int, v double").withColumn(
        "t", F.col("t").cast("timestamp_ntz")
    )
    grid = series.hourly_grid(df, "k", "t", "v", ["dt", "position"], hours=48).orderBy("slot").collect()
    assert len(grid) == 48 and grid[-1]["time"] == dt.datetime(2024, 1, 2, 0)
    assert grid[-1]["v"] == 2.0 and grid[-3]["v"] == 3.0
    assert all(r["v"] is None for r in grid[:-3]) and grid[-2]["v"] is None


def test_horizon_times_cross_month(spark):
    df = spark.createDataFrame([(1, "2024-01-31 23:00:00")], "k int, time string").withColumn(
        "time", F.col("time").cast("timestamp_ntz")
    )
    got = series.horizon_times(df, "k", "time", 24).orderBy("horizon").collect()
    assert got[0]["time"] == dt.datetime(2024, 2, 1, 0) and got[-1]["time"] == dt.datetime(2024, 2, 1, 23)


def _check_nearest(spark, pts, grid):
    p = spark.createDataFrame(pts, "aq_lat double, aq_lon double")
    g = spark.createDataFrame(grid, "w_lat double, w_lon double, w_elevation double")
    got = {(r["aq_lat"], r["aq_lon"]): (r["w_lat"], r["w_lon"]) for r in spatial.nearest_grid_point(p, g).collect()}
    assert len(got) == len(pts)
    dist = features.distance_miles
    pairs = spark.createDataFrame([(a, b, c, d) for a, b in pts for c, d, _ in grid], "a double, b double, c double, d double")
    brute = {}
    for r in pairs.select("a", "b", "c", "d", dist(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).collect():
        cur = brute.get((r["a"], r["b"]))
        if cur is None or r["m"] < cur[0] * (1 - 1e-5) or (abs(r["m"] - cur[0]) <= cur[0] * 1e-5 and (r["c"], r["d"]) < cur[1]):
            brute[(r["a"], r["b"])] = (r["m"], (r["c"], r["d"]))
    assert got == {k: v[1] for k, v in brute.items()}


def test_nearest_grid_point_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = [(round(37 + rnd.random(), 6), round(-122.5 + rnd.random(), 6)) for _ in range(40)]
    # a point far from every grid point exercises the widening search
    pts.append((40.0, -110.0))
    grid = [(37 + 0.05 * i, -122.5 + 0.0625 * j, float(i + j)) for i in range(0, 20, 3) for j in range(0, 16, 3)]
    _check_nearest(spark, pts, grid)


def test_nearest_grid_point_anywhere_on_the_globe(spark):
    rnd = random.Random(11)
    place = lambda: (round(rnd.uniform(-90, 90), 4), round(rnd.uniform(-180, 180), 4))
    pts = [place() for _ in range(60)] + [(5.0, 179.99), (5.0, -179.99), (89.9, 10.0), (-90.0, 0.0)]
    _check_nearest(spark, pts, [(*place(), 0.0) for _ in range(25)] + [(5.0, -179.5, 0.0), (89.8, -170.0, 0.0)])


def test_export_round_trip(spark):
    rows = [(1, h, dt.datetime(2024, 1, 1, 0) + dt.timedelta(hours=h), 50 + h, "Good" if h < 3 else None) for h in range(1, 25)]
    df = spark.createDataFrame(rows, "request_id long, horizon int, time timestamp_ntz, aqi int, category string")
    text = export_forecast(df).collect()[0]["forecast"]
    parsed = parse_export(text)
    assert list(parsed) == [(dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S") for h in range(1, 25)]
    assert parsed["2024-01-01 01:00:00"] == [51, "Good"] and parsed["2024-01-01 05:00:00"] == [55, None]
    assert not math.isnan(len(parsed))


def test_filling_many_columns_sorts_once_per_direction(spark):
    cols = [f"c{i}" for i in range(6)]
    rows = [(1, 0, 1.0), (1, 1, None), (1, 2, 3.0), (1, 3, None)]
    df = spark.createDataFrame(rows, "k long, t int, v double").select("k", "t", *[(F.col("v") * i).alias(c) for i, c in enumerate(cols)])
    filled = series.interpolate(df, "k", "t", cols)
    assert [r["c2"] for r in filled.orderBy("t").collect()] == [2.0, 4.0, 6.0, 6.0]
    plan = filled._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window") <= 3


def _steps(df):
    """Names of the physical plan's steps from the result down."""
    return [line.strip(" +-:*").split("(")[0].split(" ")[0] for line in df._jdf.queryExecution().sparkPlan().toString().splitlines()]


def test_weather_bodies_in_one_file_are_dealt_out_before_parsing(spark):
    from airshed.sources import responses

    rows = spark.createDataFrame([(1, "archive", "{}")], "response_id long, feed string, body string").withColumn("fetched_at", F.current_timestamp())
    assert "Exchange" in _steps(responses.archive_weather_hours(rows.coalesce(1)))


def test_hourly_rows_are_made_once_for_names_and_result(spark):
    # Readings made up for this test.
    columns = "location_id long, sensors_id long, location string, datetime string, lat double, lon double, parameter string, value double, source_file string"
    rows = [(1, 10, name, f"2024-01-01T{hour:02}:00:00-08:00", 37.5, -122.0, "pm25", 5.0, "f") for name in ("A", "B") for hour in (1, 2)]
    hourly = cleaning.hourly_readings(spark.createDataFrame(rows, columns))
    assert {(r["name_before"], r["location"]) for r in hourly.collect()} == {("A", "A")}
    assert "Window" not in _steps(hourly)
