"""Weather join, coverage and distance rules, calendar encoding, the feature
table and standard scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed import config
from airshed.functions import calendar_parts, cyclical, distance_miles
from airshed.operators.joins import join_small

_WEATHER_OUT = ["w_lat", "w_lon", "w_elevation", "distance_mi", *config.WEATHER_VARS]


def first_per_coord_hour(hourly: DataFrame) -> DataFrame:
    """One row per coordinate and hour: the first by the name the row had
    before canonical naming (nulls last), then station id, then sensor id."""
    w = Window.partitionBy("aq_lat", "aq_lon", "datetime").orderBy(
        F.col("name_before").asc_nulls_last(), "location_id", "sensors_id"
    )
    return hourly.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def readings_with_weather(hourly: DataFrame, matches: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join hourly rows to the weather of their grid point and hour,
    one row per coordinate and hour. Hours without weather keep nulls."""
    firsts = first_per_coord_hour(hourly)
    grid = matches.select(
        "aq_lat",
        "aq_lon",
        F.col("w_lat").alias("_g_lat"),
        F.col("w_lon").alias("_g_lon"),
        F.col("distance_mi").alias("_g_dist"),
    )
    located = join_small(firsts, grid, ["aq_lat", "aq_lon"], "left", name="grid-matches")
    wx = weather.select(
        F.col("w_lat").alias("_g_lat"),
        F.col("w_lon").alias("_g_lon"),
        F.col("time").alias("datetime"),
        "w_elevation",
        *config.WEATHER_VARS,
        F.lit(True).alias("_matched"),
    )
    joined = located.join(wx, ["_g_lat", "_g_lon", "datetime"], "left")
    hit = F.col("_matched").isNotNull()
    return joined.select(
        "location",
        "name_before",
        "location_id",
        "aq_lat",
        "aq_lon",
        "datetime",
        "value",
        F.when(hit, F.col("_g_lat")).alias("w_lat"),
        F.when(hit, F.col("_g_lon")).alias("w_lon"),
        "w_elevation",
        F.when(hit, F.col("_g_dist")).alias("distance_mi"),
        *config.WEATHER_VARS,
    )


def series_coverage(rows: DataFrame, min_rows: int = config.MIN_ROWS) -> DataFrame:
    """Rows per coordinate series; kept when strictly above ``min_rows``."""
    return (
        rows.groupBy("aq_lat", "aq_lon")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("kept", F.col("n_rows") > F.lit(min_rows))
    )


def near_weather_rows(
    rows: DataFrame, coverage: DataFrame, max_miles: float = config.MAX_MILES
) -> DataFrame:
    """Rows of kept series whose grid point lies strictly within ``max_miles``,
    with signed coordinate offsets. Rows without weather are dropped."""
    kept = coverage.where("kept").select("aq_lat", "aq_lon")
    near = join_small(rows, kept, ["aq_lat", "aq_lon"], "left_semi", name="kept-series")
    return near.where(F.col("distance_mi") < F.lit(float(max_miles))).select(
        *rows.columns,
        (F.col("aq_lat") - F.col("w_lat")).alias("lat_diff"),
        (F.col("aq_lon") - F.col("w_lon")).alias("lon_diff"),
    )


# Periods of the cyclical encodings; day of year uses 365 in leap years too.
PERIODS = {"month": 12, "hour": 24, "dayofweek": 7, "dayofyear": 365, "wind_direction_10m": 360}


def calendar_columns(time: F.Column, wind_direction: F.Column) -> dict[str, F.Column]:
    """sin and cos of month, hour, weekday, day of year and wind direction."""
    parts = calendar_parts(time)
    out = {}
    for name in ("month", "hour", "dayofweek", "dayofyear"):
        s, c = cyclical(parts[name], PERIODS[name])
        out[f"{name}_sin"] = s
        out[f"{name}_cos"] = c
    s, c = cyclical(wind_direction, PERIODS["wind_direction_10m"])
    out["wind_direction_10m_cos"] = c
    out["wind_direction_10m_sin"] = s
    return out


def calendar_features(rows: DataFrame, time: str = "datetime") -> DataFrame:
    cal = calendar_columns(F.col(time), F.col("wind_direction_10m"))
    return rows.select("aq_lat", "aq_lon", time, *[v.alias(k) for k, v in cal.items()])


def feature_table(near: DataFrame) -> DataFrame:
    """The 24 model channels in their fixed order with an unscaled key."""
    cal = calendar_columns(F.col("datetime"), F.col("wind_direction_10m"))
    cols = {
        "value": F.col("value"),
        "aq_lat": F.col("aq_lat"),
        "aq_lon": F.col("aq_lon"),
        "lat_diff": F.col("lat_diff"),
        "lon_diff": F.col("lon_diff"),
        "distance_mi": F.col("distance_mi"),
        **{v: F.col(v) for v in config.WEATHER_VARS if v != "wind_direction_10m"},
        "w_elevation": F.col("w_elevation"),
        **cal,
    }
    return near.select(
        F.col("aq_lat").alias("key_lat"),
        F.col("aq_lon").alias("key_lon"),
        F.col("datetime").alias("time"),
        *[cols[c].cast("double").alias(c) for c in config.CHANNELS],
    )


def fit_scaler(features: DataFrame, channels=config.CHANNELS) -> DataFrame:
    """Mean and population standard deviation per channel over its non-null
    values. A constant channel, or one with no values, gets scale 1."""
    each = features.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("v")) for i, c in enumerate(channels)])))
    stats = each.groupBy("i").agg(
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n")
    )
    names = features.sparkSession.createDataFrame(list(enumerate(channels)), "i int, column string")
    constant = F.col("lo").isNull() | (F.col("lo") == F.col("hi"))
    return F.broadcast(names).join(stats, "i", "left").select(
        "column", "mean", F.when(constant, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"), F.coalesce("n", F.lit(0)).alias("n")
    )


def scaler_values(scaler: DataFrame) -> dict[str, tuple[float | None, float]]:
    """Collect a scaler table; it has one row per channel."""
    return {r["column"]: (r["mean"], r["scale"]) for r in scaler.collect()}


def apply_scaler(df: DataFrame, scaler: DataFrame | dict, channels=config.CHANNELS) -> DataFrame:
    """(x - mean) / scale per channel with stored statistics; null stays null."""
    stats = scaler if isinstance(scaler, dict) else scaler_values(scaler)
    exprs = []
    for c in df.columns:
        if c in channels:
            mean, scale = stats[c]
            mean = 0.0 if mean is None else float(mean)
            exprs.append(((F.col(c) - F.lit(mean)) / F.lit(float(scale))).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def invert_scaler(c: F.Column, mean: float, scale: float) -> F.Column:
    """z * scale + mean, back to original units."""
    return c * F.lit(float(scale)) + F.lit(float(mean))


def coord_offsets_and_distance(df: DataFrame) -> DataFrame:
    """Signed offsets and distance from each row's point to its grid point."""
    return df.withColumn("lat_diff", F.col("aq_lat") - F.col("w_lat")).withColumn(
        "lon_diff", F.col("aq_lon") - F.col("w_lon")
    ).withColumn(
        "distance_mi", distance_miles(F.col("aq_lat"), F.col("aq_lon"), F.col("w_lat"), F.col("w_lon"))
    )


def weather_match_rate(rows: DataFrame, matches: DataFrame, max_miles: float = config.MAX_MILES) -> DataFrame:
    """Per series: rows, rows that found weather, and the matched grid point."""
    per = rows.groupBy("aq_lat", "aq_lon").agg(
        F.count("*").alias("n_rows"), F.count("distance_mi").alias("n_matched")
    )
    m = matches.select("aq_lat", "aq_lon", "w_lat", "w_lon", "distance_mi")
    return join_small(per, m, ["aq_lat", "aq_lon"], "left", name="match-rate").select(
        "aq_lat",
        "aq_lon",
        "n_rows",
        "n_matched",
        "w_lat",
        "w_lon",
        "distance_mi",
        (F.col("distance_mi") < F.lit(float(max_miles))).alias("within_limit"),
    )
