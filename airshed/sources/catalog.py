"""The station catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed import config

# Catalog response payload, as the provider returns it.
CATALOG_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("name", T.StringType()),
                        T.StructField(
                            "coordinates",
                            T.StructType(
                                [
                                    T.StructField("latitude", T.DoubleType()),
                                    T.StructField("longitude", T.DoubleType()),
                                ]
                            ),
                        ),
                        T.StructField(
                            "sensors",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("id", T.LongType()),
                                        T.StructField("name", T.StringType()),
                                        T.StructField(
                                            "parameter",
                                            T.StructType(
                                                [
                                                    T.StructField("id", T.IntegerType()),
                                                    T.StructField("name", T.StringType()),
                                                    T.StructField("units", T.StringType()),
                                                ]
                                            ),
                                        ),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def parse_catalog_payloads(payloads: DataFrame, col: str = "body") -> DataFrame:
    """One row per station record from landed catalog JSON responses."""
    parsed = payloads.select(F.from_json(F.col(col), CATALOG_PAYLOAD_SCHEMA).alias("p"))
    return parsed.select(F.inline(F.col("p.results")))


def in_box(lat: F.Column, lon: F.Column, bbox=config.REGION_BBOX) -> F.Column:
    min_lon, min_lat, max_lon, max_lat = bbox
    return lat.between(min_lat, max_lat) & lon.between(min_lon, max_lon)


def _has_parameter(sensors: F.Column, parameter_id: int) -> F.Column:
    return F.exists(sensors, lambda s: s["parameter"]["id"] == F.lit(parameter_id))


def catalog_stations(
    stations: DataFrame,
    bbox=config.REGION_BBOX,
    parameter_id: int = config.PM25_PARAMETER_ID,
) -> DataFrame:
    """Distinct stations inside the box that carry at least one PM2.5 sensor.

    Coordinates and name come from the latest qualifying record; repeated
    records count once.
    """
    lat = F.col("coordinates.latitude")
    lon = F.col("coordinates.longitude")
    qualifying = stations.where(
        F.col("coordinates").isNotNull()
        & in_box(lat, lon, bbox)
        & F.coalesce(_has_parameter(F.col("sensors"), parameter_id), F.lit(False))
    ).select(
        F.col("id").alias("location_id"),
        "name",
        lat.alias("lat"),
        lon.alias("lon"),
        "fetched_at",
        "sensors",
    )
    w = Window.partitionBy("location_id").orderBy(
        F.col("fetched_at").desc(), "lat", "lon", "name"
    )
    latest = (
        qualifying.withColumn("rn", F.row_number().over(w))
        .where("rn = 1")
        .select("location_id", "name", "lat", "lon")
    )
    sensor_counts = (
        qualifying.select("location_id", F.explode("sensors").alias("s"))
        .where(F.col("s.parameter.id") == parameter_id)
        .groupBy("location_id")
        .agg(F.count_distinct("s.id").cast("int").alias("n_pm25_sensors"))
    )
    return latest.join(sensor_counts, "location_id", "left").select(
        "location_id",
        "name",
        "lat",
        "lon",
        F.coalesce("n_pm25_sensors", F.lit(0)).cast("int").alias("n_pm25_sensors"),
    )


def catalog_parameter_counts(stations: DataFrame, bbox=config.REGION_BBOX) -> DataFrame:
    """Per measured parameter: stations, sensors and stations inside the box."""
    sensors = stations.select(
        "id",
        F.coalesce(
            F.col("coordinates").isNotNull()
            & in_box(F.col("coordinates.latitude"), F.col("coordinates.longitude"), bbox),
            F.lit(False),
        ).alias("inside"),
        F.explode("sensors").alias("s"),
    )
    return sensors.groupBy(F.col("s.parameter.name").alias("parameter")).agg(
        F.count_distinct("id").alias("n_stations"),
        F.count_distinct("s.id").alias("n_sensors"),
        F.count_distinct(F.when(F.col("inside"), F.col("id"))).alias("n_in_box"),
    )


# What catalog_stations returns, in DuckDB SQL over a ``stations`` view.
# The box edges are the region box above: latitude 37.1897 to 38.2033,
# longitude -122.6445 to -121.5871, inclusive; PM2.5 is parameter id 2.
CATALOG_STATIONS_SQL = """
WITH qualifying AS (
    SELECT id, name, coordinates.latitude AS lat, coordinates.longitude AS lon, fetched_at, sensors
    FROM stations
    WHERE coordinates.latitude BETWEEN 37.1897 AND 38.2033
      AND coordinates.longitude BETWEEN -122.6445 AND -121.5871
      AND len(list_filter(sensors, lambda x: x.parameter.id = 2)) > 0
),
latest AS (
    SELECT id, name, lat, lon,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, lat, lon, name) AS rn
    FROM qualifying
),
sensor_counts AS (
    SELECT id, count(DISTINCT sensor.id) AS n
    FROM (SELECT id, unnest(sensors) AS sensor FROM qualifying)
    WHERE sensor.parameter.id = 2
    GROUP BY id
)
SELECT l.id AS location_id, l.name, l.lat, l.lon, CAST(coalesce(c.n, 0) AS INTEGER) AS n_pm25_sensors
FROM latest l LEFT JOIN sensor_counts c ON c.id = l.id
WHERE l.rn = 1
"""

# What catalog_parameter_counts returns, in DuckDB SQL over a ``stations`` view.
CATALOG_PARAMETER_COUNTS_SQL = """
WITH sensors AS (
    SELECT id,
           coalesce(coordinates.latitude BETWEEN 37.1897 AND 38.2033
                    AND coordinates.longitude BETWEEN -122.6445 AND -121.5871, false) AS inside,
           unnest(sensors) AS sensor
    FROM stations
)
SELECT sensor.parameter.name AS parameter,
       count(DISTINCT id) AS n_stations,
       count(DISTINCT sensor.id) AS n_sensors,
       count(DISTINCT CASE WHEN inside THEN id END) AS n_in_box
FROM sensors
GROUP BY 1
"""
