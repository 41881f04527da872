"""Cleaning stage: raw PM2.5 rows to one reading per series and hour.

Series are keyed by coordinate (``aq_lat``, ``aq_lon``): the rounded mean
position of the station name. Every aggregate here is keyed by something
finer than a station (a name, a coordinate, a time text, an hour), and
map-side partial aggregation keeps a station holding a large share of the
rows from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed import config
from airshed.functions import clamp, coord_key, force_hemisphere, parse_local_time, round_to_hour, strip_name
from airshed.operators.joins import join_small, materialize


def filter_parameter(df: DataFrame, parameter: str = config.PM25_PARAMETER) -> DataFrame:
    """Keep one pollutant by exact, case-sensitive match."""
    return df.where(F.col("parameter") == parameter)


def repair_rows(df: DataFrame, lo: float = config.CLAMP_LO, hi: float = config.CLAMP_HI) -> DataFrame:
    """Strip names, clamp values (missing as ``lo``) and repair coordinate signs."""
    lat, lon = force_hemisphere(F.col("lat"), F.col("lon"))
    return (
        df.withColumn("location", strip_name(F.col("location")))
        .withColumn("value", clamp(F.col("value"), lo, hi))
        .withColumn("lat", lat)
        .withColumn("lon", lon)
    )


def clean_pm25_rows(rows: DataFrame) -> DataFrame:
    """PM2.5 rows with repaired names, values and coordinate signs."""
    return repair_rows(filter_parameter(rows)).select(
        "location_id", "sensors_id", "location", "datetime", "lat", "lon", "value", "source_file"
    )


def station_centroids(clean: DataFrame) -> DataFrame:
    """Mean repaired coordinates per station name over all of its rows."""
    return (
        clean.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.avg("lat").alias("centroid_lat"),
            F.avg("lon").alias("centroid_lon"),
            F.count("*").alias("n_rows"),
        )
    )


def coordinate_keys(clean: DataFrame, centroids: DataFrame, digits: int = config.COORD_DIGITS) -> DataFrame:
    """Add the series key: the name's centroid rounded, or the row's own
    position rounded when it has no name."""
    keyed = join_small(clean, centroids.select("location", "centroid_lat", "centroid_lon"), "location", "left")
    return keyed.select(
        *clean.columns,
        coord_key(F.coalesce("centroid_lat", "lat"), digits).alias("aq_lat"),
        coord_key(F.coalesce("centroid_lon", "lon"), digits).alias("aq_lon"),
    )


def first_per_time_coord(keyed: DataFrame) -> DataFrame:
    """One row per raw time text and coordinate: the first by station id,
    time text and sensor id.

    Copies tied on those can still differ in name or value; a named copy
    then stands over an unnamed one, then the smaller value, so the kept row
    (and the name group it joins later) is the same in every run.
    """
    w = Window.partitionBy("datetime", "aq_lat", "aq_lon").orderBy(
        "location_id",
        "sensors_id",
        F.col("location").asc_nulls_last(),
        F.col("value").asc_nulls_last(),
    )
    # Dealt out first: hardly a row is a copy, so limiting each group before the
    # exchange would only sort all rows once more.
    return (
        keyed.repartition("datetime", "aq_lat", "aq_lon")
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("location_id", "sensors_id", "location", "datetime", "value", "aq_lat", "aq_lon")
    )


def has_pacific_offset(c: F.Column, offsets=config.PACIFIC_OFFSETS) -> F.Column:
    test = None
    for off in offsets:
        t = c.contains(off)
        test = t if test is None else test | t
    return F.coalesce(test, F.lit(False))


def pacific_offsets(df: DataFrame, offsets=config.PACIFIC_OFFSETS) -> DataFrame:
    """Keep Pacific-stamped rows and add their wall-clock ``local_time``.

    Null times and other zones are dropped, not converted.
    """
    return df.where(has_pacific_offset(F.col("datetime"), offsets)).withColumn(
        "local_time", parse_local_time(F.col("datetime"))
    ).where(F.col("local_time").isNotNull())


def nearest_to_hour(df: DataFrame) -> DataFrame:
    """Resample to hourly by keeping, per station name and rounded hour, the
    one reading closest to the hour. Rows without a name group by coordinate."""
    hour, diff = round_to_hour(F.col("local_time"))
    no_name = F.col("location").isNull()
    place = {"_lat": F.when(no_name, F.col("aq_lat")), "_lon": F.when(no_name, F.col("aq_lon"))}
    with_hour = df.withColumns({"_hour": hour, "_diff": diff, **place})
    group = ["_hour", "location", "_lat", "_lon"]
    w = Window.partitionBy(*group).orderBy("_diff", "location_id", "datetime", "sensors_id")
    return (
        with_hour.repartition(*group)
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(
            "location",
            F.col("_hour").alias("datetime"),
            "location_id",
            "sensors_id",
            F.col("datetime").alias("raw_datetime"),
            "value",
            "aq_lat",
            "aq_lon",
        )
    )


def _name_counts(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("aq_lat", "aq_lon", "location").agg(F.count("*").alias("n"))


def canonical_name_table(hourly: DataFrame) -> DataFrame:
    """Per coordinate: its most frequent non-null name (ties: smallest), the
    number of distinct names and of rows."""
    counts = _name_counts(hourly)
    named = F.col("location").isNotNull()
    return counts.groupBy("aq_lat", "aq_lon").agg(
        F.min(F.when(named, F.struct((-F.col("n")).alias("neg_n"), F.col("location").alias("name"))))
        .getField("name")
        .alias("canonical"),
        F.count(F.when(named, F.lit(1))).alias("n_names"),
        F.sum("n").alias("n_rows"),
    )


def canonical_names(hourly: DataFrame) -> DataFrame:
    """Give every row its coordinate's canonical name; ``name_before`` keeps
    the name it had."""
    names = canonical_name_table(hourly).select("aq_lat", "aq_lon", "canonical")
    joined = join_small(hourly, names, ["aq_lat", "aq_lon"], "left")
    return joined.select(
        F.col("canonical").alias("location"),
        F.col("location").alias("name_before"),
        "datetime",
        "location_id",
        "sensors_id",
        "value",
        "aq_lat",
        "aq_lon",
    )


def name_conflicts(hourly: DataFrame) -> DataFrame:
    """Distinct names per coordinate and whether there is more than one."""
    t = canonical_name_table(hourly)
    return t.select(
        "aq_lat",
        "aq_lon",
        F.col("n_names").cast("long").alias("n_names"),
        (F.col("n_names") > 1).alias("conflict"),
        "canonical",
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def station_hourly(clean: DataFrame) -> DataFrame:
    """Hourly PM2.5 per station id: the repaired reading nearest each rounded
    local hour (ties: smaller time text, then sensor id)."""
    local = pacific_offsets(clean)
    hour, diff = round_to_hour(F.col("local_time"))
    w = Window.partitionBy("location_id", "_hour").orderBy(
        "_diff", "datetime", "sensors_id", F.col("value").asc_nulls_last()
    )
    return (
        local.withColumn("_hour", hour)
        .withColumn("_diff", diff)
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(
            "location_id",
            F.col("_hour").alias("datetime"),
            "value",
            "sensors_id",
            F.col("datetime").alias("raw_datetime"),
        )
    )


def hourly_readings(staged: DataFrame) -> DataFrame:
    """The whole cleaning stage: staged rows to canonical hourly rows.

    Centroids are taken over all staged PM2.5 rows, before deduplication and
    the offset filter. The hourly rows are written before their names are counted,
    as both the counts and the result read them.
    """
    clean = clean_pm25_rows(staged)
    centroids = station_centroids(clean)
    keyed = coordinate_keys(clean, centroids)
    firsts = first_per_time_coord(keyed)
    local = pacific_offsets(firsts)
    hourly = materialize(nearest_to_hour(local), "nearest-to-hour")
    return canonical_names(hourly)
