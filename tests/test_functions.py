import datetime as dt
import math

from pyspark.sql import functions as F

from airshed.functions import (
    clamp,
    distance_miles,
    force_hemisphere,
    normalize_address,
    parse_local_time,
    pm25_to_aqi,
    round_to_hour,
    strip_name,
)
from airshed.functions.timecols import epoch_to_local
from airshed.operators.features import calendar_columns


def test_clamp_missing_is_zero(spark):
    df = spark.createDataFrame([(-3.0,), (42.5,), (250.0,), (None,), (float("nan"),), (-999.0,)], "v double")
    got = [r[0] for r in df.select(clamp(F.col("v"))).collect()]
    assert got == [0.0, 42.5, 100.0, 0.0, 0.0, 0.0]


def test_force_hemisphere(spark):
    df = spark.createDataFrame([(-37.5, 122.25), (37.5, -122.25)], "lat double, lon double")
    lat, lon = force_hemisphere(F.col("lat"), F.col("lon"))
    assert [tuple(r) for r in df.select(lat, lon).collect()] == [(37.5, -122.25), (37.5, -122.25)]


def test_strip_name_removes_unicode_white_space(spark):
    names = [" \tBay Site 　", "Inner  Space", None, " x\x1f"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(strip_name(F.col("n"))).collect()]
    assert got == [n.strip() if n is not None else None for n in names]


def test_normalize_address_ignores_case_and_spacing(spark):
    df = spark.createDataFrame([("  12 Oak\tSt,  Town ",), ("12 OAK ST, TOWN",), ("12 Oak St., Town",)], "a string")
    got = [r[0] for r in df.select(normalize_address(F.col("a"))).collect()]
    assert got[0] == got[1] == "12 oak st, town"
    assert got[2] != got[0]


def test_parse_local_time_drops_offset(spark):
    df = spark.createDataFrame(
        [("2023-11-05T01:30:00-07:00",), ("2023-11-05T01:30:00-08:00",), ("2024-01-05T13:00:00+00:00",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_local_time(F.col("t"))).collect()]
    assert got[:3] == [dt.datetime(2023, 11, 5, 1, 30)] * 2 + [dt.datetime(2024, 1, 5, 13, 0)]
    assert got[3] is None


def test_round_to_hour_half_to_even(spark):
    texts = ["2024-01-01 00:30:00", "2024-01-01 01:30:00", "2024-01-01 02:30:00", "2024-01-01 23:30:00", "2024-01-01 09:50:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    hour, diff = round_to_hour(F.col("t"))
    got = [tuple(r) for r in df.select(hour, diff).collect()]
    assert [g[0] for g in got] == [
        dt.datetime(2024, 1, 1, 0),
        dt.datetime(2024, 1, 1, 2),
        dt.datetime(2024, 1, 1, 2),
        dt.datetime(2024, 1, 2, 0),
        dt.datetime(2024, 1, 1, 10),
    ]
    assert [g[1] for g in got] == [1800.0, 1800.0, 1800.0, 1800.0, 600.0]


def test_calendar_parts(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00",), ("2024-12-31 00:00:00",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t")
    )
    cal = calendar_columns(F.col("t"), F.lit(90.0))
    rows = df.select(*[v.alias(k) for k, v in cal.items()]).collect()
    assert math.isclose(rows[0]["dayofweek_sin"], 0.0, abs_tol=1e-12)
    assert math.isclose(rows[0]["dayofweek_cos"], 1.0)
    assert math.isclose(rows[1]["dayofyear_sin"], math.sin(2 * math.pi * 366 / 365))
    assert math.isclose(rows[0]["wind_direction_10m_sin"], 1.0)


def test_epoch_to_local_honours_daylight_saving(spark):
    # 2024-03-10 10:00 UTC is 03:00 PDT; 2024-01-10 10:00 UTC is 02:00 PST.
    df = spark.createDataFrame([(1710064800,), (1704880800,)], "s long")
    got = [r[0] for r in df.select(epoch_to_local(F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 3, 10, 3, 0), dt.datetime(2024, 1, 10, 2, 0)]


def test_pm25_to_aqi_bands(spark):
    cases = {
        -1.0: (0, "Good"),
        4.5: (25, "Good"),
        9.0: (50, "Good"),
        9.1: (50, "Moderate"),
        22.2: (75, "Moderate"),
        35.4: (100, "Moderate"),
        55.4: (150, "Unhealthy for Sensitive Groups"),
        100.0: (182, "Unhealthy"),
        225.4: (300, "Very Unhealthy"),
        500.0: (573, "Hazardous"),
        10000.1: (None, None),
        float("nan"): (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "c double")
    got = [(r["a"]["aqi"], r["a"]["category"]) for r in df.select(pm25_to_aqi(F.col("c")).alias("a")).collect()]
    assert got == list(cases.values())


def _vincenty_miles(lat1, lon1, lat2, lon2):
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    u1, u2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    lam0 = lam = math.radians(lon2 - lon1)
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(math.cos(u2) * sl, math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * cl)
        cs = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * cl
        sig = math.atan2(ss, cs)
        sa = math.cos(u1) * math.cos(u2) * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * math.sin(u1) * math.sin(u2) / c2a
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = lam0 + (1 - c) * f * sa * (sig + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-13:
            break
    u_sq = c2a * (a * a - b * b) / (b * b)
    A = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    B = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    ds = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm * c2sm) - B / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return b * A * (sig - ds) / 1609.344


def test_distance_matches_geodesic(spark):
    pairs = [(37.7, -122.3, 37.72, -122.27), (37.9, -122.5, 37.85, -122.4375), (38.1, -121.9, 37.6, -122.4)]
    pairs += [(37.0, -122.0, 38.4, -122.3), (40.7, -74.0, 30.3, -85.0), (51.5, 0.1, -12.0, -77.0), (10.0, 179.9, 9.0, -179.8), (-5.0, -170.0, 60.0, 150.0)]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(distance_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    for (a, b, c, d), g in zip(pairs, got):
        assert math.isclose(g, _vincenty_miles(a, b, c, d), rel_tol=1e-7)


def test_distance_of_equal_and_missing_points(spark):
    df = spark.createDataFrame([(1, 10.0, 20.0), (2, 90.0, 20.0), (3, None, 20.0)], "i int, a double, b double")
    got = [r[0] for r in df.orderBy("i").select(distance_miles(F.col("a"), F.col("b"), F.col("a"), F.col("b"))).collect()]
    assert got == [0.0, 0.0, None]
