"""Landed provider responses: hourly weather and recent pollution.

Bodies are JSON text parsed with declared schemas. Error bodies, HTML and
truncated JSON parse to nulls and yield no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed import config
from airshed.functions import epoch_to_local

# Weather response body: grid point, and parallel hourly arrays.
WEATHER_BODY_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("utc_offset_seconds", T.LongType()),
        T.StructField(
            "hourly",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in config.WEATHER_VARS]
            ),
        ),
    ]
)

# Recent-pollution response body: records with Unix time and components.
POLLUTION_BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "list",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("dt", T.LongType()),
                        T.StructField(
                            "components", T.StructType([T.StructField("pm2_5", T.DoubleType())])
                        ),
                    ]
                )
            ),
        )
    ]
)


def _latest_per(df: DataFrame, key: str) -> DataFrame:
    """Keep each key's latest response: latest fetched_at, then highest id."""
    w = Window.partitionBy(key).orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _spread(responses: DataFrame) -> DataFrame:
    """The responses dealt out over all cores: a body holds months of hours, so few
    rows, which may lie in one file, are much work to parse."""
    return responses.repartition(4 * responses.sparkSession.sparkContext.defaultParallelism, "response_id")


def _explode_hourly(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of the hourly arrays, with its 0-based position."""
    zipped = F.arrays_zip(
        *[F.col(f"b.hourly.time").alias("time")]
        + [F.col(f"b.hourly.{v}").alias(v) for v in config.WEATHER_VARS]
    )
    rows = parsed.select(*keep, "b", F.posexplode(zipped).alias("pos", "h"))
    return rows.select(
        *keep,
        F.col("b.latitude").alias("w_lat"),
        F.col("b.longitude").alias("w_lon"),
        F.col("b.elevation").alias("w_elevation"),
        "pos",
        F.col("h.time").try_cast("timestamp_ntz").alias("time"),
        *[F.col(f"h.{v}").alias(v) for v in config.WEATHER_VARS],
    ).where(F.col("time").isNotNull())


def parse_weather(responses: DataFrame, col: str = "body") -> DataFrame:
    """Parseable weather bodies with an hourly object, one row per response."""
    parsed = responses.withColumn("b", F.from_json(F.col(col), WEATHER_BODY_SCHEMA))
    return parsed.where(F.col("b.hourly").isNotNull() & F.col("b.hourly.time").isNotNull())


WEATHER_KEY = ["w_lat", "w_lon", "time"]
WEATHER_COLUMNS = WEATHER_KEY + ["w_elevation", *config.WEATHER_VARS]


def archive_weather_hours(responses: DataFrame) -> DataFrame:
    """Every hour of every parseable archive response, with the fetch time,
    response id and array position that decide which one wins."""
    archive = parse_weather(_spread(responses.where(F.col("feed") == "archive")))
    return _explode_hourly(archive, ["response_id", "fetched_at"])


def latest_weather_hours(hours: DataFrame) -> DataFrame:
    """One row per grid point and hour: the latest fetched_at, then the
    highest response id; a time repeated inside one response (the autumn
    change) keeps its first element."""
    w = Window.partitionBy(*WEATHER_KEY).orderBy(
        F.col("fetched_at").desc(), F.col("response_id").desc(), F.col("pos").asc()
    )
    return hours.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def weather_hourly(responses: DataFrame) -> DataFrame:
    """One hourly weather row per provider grid point and local hour."""
    return latest_weather_hours(archive_weather_hours(responses)).select(*WEATHER_COLUMNS)


def forecast_weather_hourly(responses: DataFrame) -> DataFrame:
    """Hourly forecast-feed weather per forecast request, from its latest response."""
    forecast = parse_weather(responses.where(F.col("feed") == "forecast"))
    latest = _latest_per(forecast, "request_id")
    hours = _explode_hourly(latest, ["request_id"])
    w = Window.partitionBy("request_id", "time").orderBy("pos")
    first = hours.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return first.select(
        "request_id", "time", "w_lat", "w_lon", "w_elevation", *config.WEATHER_VARS
    )


def parse_pollution(responses: DataFrame) -> DataFrame:
    """Parseable pollution bodies that hold records, one row per response."""
    return responses.withColumn("b", F.from_json(F.col("body"), POLLUTION_BODY_SCHEMA)).where(F.col("b.list").isNotNull())


def pollution_hourly(responses: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """One row per pollution record of each request's latest parseable response.

    Records without a time are dropped; a record without components or
    PM2.5 keeps a null value rather than reusing a neighbour's.
    """
    latest = _latest_per(parse_pollution(responses), "request_id")
    rows = latest.select(
        "request_id", "lat", "lon", F.posexplode("b.list").alias("position", "r")
    ).where(F.col("r.dt").isNotNull())
    return rows.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        F.col("r.dt").alias("dt"),
        epoch_to_local(F.col("r.dt"), tz).alias("local_time"),
        F.col("r.components.pm2_5").alias("pm25"),
        "lat",
        "lon",
    )
