"""Each operator on a small made-up table, against values worked out by hand."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from airshed import config
from airshed.functions import coord_key
from airshed.operators import cleaning, features, series, spatial, windows
from airshed.plans import serve
from airshed.plans.prepare import trailing_months
from airshed.sources import archive, catalog, responses
from airshed.sources.store import latest_version, load_artifacts, load_meta, save_artifacts

WEATHER = ", ".join(f"{v} double" for v in config.WEATHER_VARS)


def _at(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_catalog_responses_give_stations_in_the_box_with_a_pm25_sensor(spark):
    def station(i, lat, lon, *parameters):
        sensors = [{"id": 10 * i + n, "name": "s", "parameter": {"id": p, "name": "p", "units": "u"}} for n, p in enumerate(parameters)]
        return {"id": i, "name": f"station {i}", "coordinates": {"latitude": lat, "longitude": lon}, "sensors": sensors}

    inside = [station(1, 37.5, -122.0, 2, 1, 2), station(2, 37.5, -122.0, 1), station(3, 38.2033, -122.6445, 2)]
    outside = [station(4, 38.3, -122.0, 2), station(5, 37.5, -121.5, 2)]
    body = [(json.dumps({"results": inside}),), (json.dumps({"results": outside}),), ("{truncated",)]
    stations = catalog.parse_catalog_payloads(spark.createDataFrame(body, "body string"))
    assert _rows(stations, "id", "name", F.size("sensors")) == [(1, "station 1", 3), (2, "station 2", 1), (3, "station 3", 1), (4, "station 4", 1), (5, "station 5", 1)]
    chosen = catalog.catalog_stations(stations.withColumn("fetched_at", F.lit(_at(1))))
    assert _rows(chosen, "location_id", "lat", "n_pm25_sensors") == [(1, 37.5, 2), (3, 38.2033, 1)]


def test_pollution_records_come_from_the_latest_usable_response(spark):
    record = lambda t, **parts: {"dt": t, "components": parts} if parts else {"dt": t}
    good = json.dumps({"list": [record(1704110400, pm2_5=7.5), record(1704114000, no2=1.0), {"components": {"pm2_5": 1.0}}, record(1704117600)]})
    old = json.dumps({"list": [record(1704110400, pm2_5=99.0)]})
    rows = [(1, 5, 37.5, -122.0, _at(1), old), (2, 5, 37.5, -122.0, _at(2), good), (3, 5, 37.5, -122.0, _at(3), '{"cod": 429}')]
    found = responses.pollution_hourly(spark.createDataFrame(rows, "response_id long, request_id long, lat double, lon double, fetched_at timestamp, body string"))
    # 1704110400 is 12:00 UTC on 1 January, 04:00 in Pacific time.
    assert _rows(found, "request_id", "position", "local_time", "pm25") == [(5, 0, _at(1, 4), 7.5), (5, 1, _at(1, 5), None), (5, 3, _at(1, 6), None)]


def test_one_unreadable_file_fails_its_station(spark):
    path = lambda station, day: f"records/csv.gz/locationid={station}/year=2024/month=01/location-{station}-202401{day:02d}.csv.gz"
    listed = [(path(1, 1), 1, 2024, 1), (path(1, 2), 1, 2024, 1), (path(2, 1), 2, 2024, 1), (path(2, 2), 2, 2024, 1), (path(1, 3), 1, 2023, 1), ("records/_manifest.json", 1, 2024, 1)]
    files = spark.createDataFrame(listed, "file_path string, location_id long, year int, month int")
    landed = [(path(1, 1), _at(5), 1, 4), (path(1, 1), _at(6), 1, 3), (path(1, 2), _at(5), 1, 2), (path(2, 1), _at(5), 2, 7)]
    landings = spark.createDataFrame(landed, "source_file string, landed_at timestamp, location_id long, n_rows long")
    stations = spark.createDataFrame([(1,), (2,), (3,)], "location_id long")
    status = archive.ingest_status(stations, files, landings, archive.scan_files(landings, stations, 202401, 202401), 202401, 202401)
    assert _rows(status, "location_id", "n_files", "n_unreadable", "n_rows", "status") == [(1, 2, 0, 5, "ok"), (2, 2, 1, 7, "failed"), (3, 0, 0, 0, "ok")]


def test_trailing_months_go_by_local_time(spark):
    times = ["2023-06-30T23:59:59-07:00", "2023-07-01T00:00:00-07:00", "2024-06-30T23:59:59-07:00", "2024-07-01T00:00:00-07:00", None]
    rows = spark.createDataFrame([(t,) for t in times], "datetime string")
    assert _rows(trailing_months(rows, dt.date(2024, 7, 15), 12), "datetime") == [(times[1],), (times[2],)]


def test_centroids_and_coordinate_keys(spark):
    rows = [("A", 37.0, -122.0), ("A", 37.5, -122.5), ("B", 38.0, -121.0), (None, 37.1234565, -122.1234575)]
    clean = spark.createDataFrame(rows, "location string, lat double, lon double")
    centroids = cleaning.station_centroids(clean)
    assert _rows(centroids, "location", "centroid_lat", "centroid_lon", "n_rows") == [("A", 37.25, -122.25, 2), ("B", 38.0, -121.0, 1)]
    keyed = cleaning.coordinate_keys(clean, centroids)
    assert _rows(keyed, "location", "aq_lat", "aq_lon") == [("A", 37.25, -122.25), ("A", 37.25, -122.25), ("B", 38.0, -121.0), (None, 37.123456, -122.123458)]
    assert spark.range(1).select(coord_key(F.lit(0.5), 0), coord_key(F.lit(1.5), 0)).first() == (0.0, 2.0)


def test_first_rows_of_a_time_and_of_an_hour(spark):
    rows = [(2, 1, "A", "t", 1.0, 37.0, -122.0), (1, 9, "B", "t", 2.0, 37.0, -122.0), (1, 8, None, "t", 3.0, 37.0, -122.0), (5, 1, "C", "t", 4.0, 38.0, -122.0)]
    keyed = spark.createDataFrame(rows, "location_id long, sensors_id long, location string, datetime string, value double, aq_lat double, aq_lon double")
    assert _rows(cleaning.first_per_time_coord(keyed), "value") == [(3.0,), (4.0,)]
    hourly = keyed.withColumnRenamed("location", "name_before")
    assert _rows(features.first_per_coord_hour(hourly), "value") == [(1.0,), (4.0,)]


def test_weather_joins_by_grid_point_and_hour(spark):
    hourly = [("A", "A", 1, 7, 37.0, -122.0, _at(1, h), float(h)) for h in (1, 2)] + [("B", "B", 2, 8, 38.0, -122.0, _at(1, 1), 9.0)]
    hourly = spark.createDataFrame(hourly, "location string, name_before string, location_id long, sensors_id long, aq_lat double, aq_lon double, datetime timestamp_ntz, value double")
    points = spatial.weather_points(hourly)
    assert _rows(points, "aq_lat", "first_time", "last_time", "n_rows") == [(37.0, _at(1, 1), _at(1, 2), 2), (38.0, _at(1, 1), _at(1, 1), 1)]
    matches = spark.createDataFrame([(37.0, -122.0, 37.1, -122.1, 2.5)], "aq_lat double, aq_lon double, w_lat double, w_lon double, distance_mi double")
    weather = spark.createDataFrame([(37.1, -122.1, _at(1, 1), 50.0, *range(10, 10 + len(config.WEATHER_VARS)))], f"w_lat double, w_lon double, time timestamp_ntz, w_elevation double, {WEATHER.replace(' double', ' long')}")
    joined = features.readings_with_weather(hourly, matches, weather)
    assert _rows(joined, "value", "w_lat", "distance_mi", "w_elevation", config.WEATHER_VARS[0]) == [(1.0, 37.1, 2.5, 50.0, 10), (2.0, None, None, None, None), (9.0, None, None, None, None)]


def test_model_channels(spark):
    assert features.PERIODS["hour"] == 24
    values = {"value": 5.0, "aq_lat": 37.0, "aq_lon": -122.0, "w_lat": 37.25, "w_lon": -122.5, "w_elevation": 9.0, **{v: 2.0 for v in config.WEATHER_VARS}, "wind_direction_10m": 90.0}
    row = spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()], F.lit("2024-01-01 06:00:00").cast("timestamp_ntz").alias("datetime"))
    row = features.coord_offsets_and_distance(row)
    assert tuple(row.select("lat_diff", "lon_diff").first()) == (-0.25, 0.5)
    assert math.isclose(row.first()["distance_mi"], 32.5, abs_tol=0.5)
    channels = features.feature_table(row)
    assert channels.columns == ["key_lat", "key_lon", "time", *config.CHANNELS]
    found = channels.first().asDict()
    assert (found["value"], found["key_lat"], found["w_elevation"]) == (5.0, 37.0, 9.0)
    for name, turn in {"hour": 6 / 24, "month": 1 / 12, "wind_direction_10m": 90 / 360}.items():
        assert math.isclose(found[f"{name}_sin"], math.sin(2 * math.pi * turn), abs_tol=1e-12)
        assert math.isclose(found[f"{name}_cos"], math.cos(2 * math.pi * turn), abs_tol=1e-12)
    assert spark.range(1).select(features.invert_scaler(F.lit(-1.5), 10.0, 4.0)).first()[0] == 4.0


def test_latest_and_last_rows_and_steps(spark):
    hours = [("a", 1, 5.0), ("a", 2, 6.0), ("a", 5, 7.0), ("b", 3, 8.0)]
    rows = spark.createDataFrame([(k, _at(1, h), v) for k, h, v in hours], "k string, time timestamp_ntz, value double")
    assert _rows(series.latest_reading(rows, "k", "time"), "k", "latest_time", "value") == [("a", _at(1, 5), 7.0), ("b", _at(1, 3), 8.0)]
    assert _rows(series.last_n(rows, "k", "time", 2), "k", "value") == [("a", 6.0), ("a", 7.0), ("b", 8.0)]
    assert _rows(windows.step_hours(rows, ["k"]).orderBy("time"), "k", "step_hours") == [("a", 1.0), ("a", 3.0), ("a", None), ("b", None)]


def test_requests_find_their_place_and_recent_records(spark):
    asked = [(1, "  12 MAIN   St ", _at(3)), (1, "  12 MAIN   St ", _at(3)), (2, "nowhere", _at(3)), (3, None, _at(3))]
    requests = spark.createDataFrame(asked, "request_id long, address string, requested_at timestamp")
    places = spark.createDataFrame([(8, "12 main st", 37.0, -122.0), (7, "12 Main St", 37.5, -122.5)], "place_id long, address string, lat double, lon double")
    assert _rows(serve.geocode(requests, places), "request_id", "matched", "place_id", "lat") == [(1, True, 7, 37.5), (2, False, None, None), (3, False, None, None)]
    moment = int(_at(3).replace(tzinfo=dt.timezone.utc).timestamp())
    records = [(1, n, moment + shift, _at(3), float(n)) for n, shift in enumerate((-48 * 3600 - 1, -48 * 3600, 0, 1))]
    pollution = spark.createDataFrame(records, "request_id long, position int, dt long, local_time timestamp_ntz, pm25 double")
    assert _rows(serve.recent_pollution(pollution, requests), "position") == [(1,), (2,)]


def test_model_input_is_packed_oldest_first(spark):
    rows = [(1, _at(1, h), *([float(h)] * len(config.CHANNELS))) for h in (3, 1, 2)]
    packed = serve.latest_window(spark.createDataFrame(rows, f"request_id long, time timestamp_ntz, {', '.join(f'{c} double' for c in config.CHANNELS)}")).first()
    assert packed["last_time"] == _at(1, 3)
    assert [step[0] for step in packed["x"]] == [1.0, 2.0, 3.0] and {len(step) for step in packed["x"]} == {len(config.CHANNELS)}


def test_artifact_versions_stay_apart(spark, tmp_path):
    root = str(tmp_path)
    assert latest_version(spark, f"{root}/none") is None
    first = save_artifacts(spark, root, {"weights": spark.range(2)}, {"l2": 1})
    second = save_artifacts(spark, root, {"weights": spark.range(5)}, {"l2": 2})
    assert first != second and latest_version(spark, root).split("/")[-1] in (first.split("/")[-1], second.split("/")[-1])
    assert [load_artifacts(spark, v, ["weights"])["weights"].count() for v in (first, second)] == [2, 5]
    assert [load_meta(spark, v)["l2"] for v in (first, second)] == [1, 2]
