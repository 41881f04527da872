"""Audits of what landed: weather calls to repeat, and files that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.joins import join_small
from airshed.sources.responses import WEATHER_BODY_SCHEMA


def weather_fetch_failures(responses: DataFrame, topups: DataFrame) -> DataFrame:
    """Sites and dates that a failed weather call covers and no good one does.

    A call is good if its body is JSON with an hourly object. Calls of the
    archive feed and top-ups count alike, in whatever order they landed.
    """
    cols = ["request_lat", "request_lon", "start_date", "end_date", "fetched_at", "body"]
    calls = responses.where("feed = 'archive'").select(*cols).unionByName(topups.select(*cols))
    first, last = (F.col(c).try_cast("date") for c in ("start_date", "end_date"))
    days = F.when(first <= last, F.sequence(first, last))
    good = F.from_json("body", WEATHER_BODY_SCHEMA)["hourly"].isNotNull()
    covered = calls.withColumn("good", good).select("request_lat", "request_lon", "good", "fetched_at", F.explode(days).alias("date"))
    per_day = covered.groupBy("request_lat", "request_lon", "date").agg(
        F.count_if(~F.col("good")).alias("n_failed"), F.max("fetched_at").alias("last_failed_at"), F.bool_or("good").alias("_made_good")
    )
    return per_day.where("not _made_good").drop("_made_good")


def superseded_file_versions(landings: DataFrame) -> DataFrame:
    """Readings added, dropped, changed and unchanged in each landing of a file
    against its landing before.

    A reading is the set of distinct rows with one sensor, parameter and time.
    Each is counted towards its own landing and, as what was there before,
    towards the next one; so both versions meet in one grouping.
    """
    order = Window.partitionBy("source_file").orderBy("landed_at")
    times = landings.select("source_file", "landed_at").distinct()
    times = times.select("*", F.lag("landed_at").over(order).alias("_before"), F.lead("landed_at").over(order).alias("_after"))
    times = times.where("_before is not null or _after is not null")
    key = ["sensors_id", "parameter", "datetime"]
    rest = [c for c in landings.columns if c not in ("source_file", "landed_at", *key)]
    rows = join_small(landings, times, ["source_file", "landed_at"], "inner", name="relandings")
    readings = rows.groupBy("source_file", "landed_at", "_before", "_after", *key).agg(F.array_sort(F.collect_set(F.struct(*rest))).alias("rows"))
    role = lambda at, before, new, old: F.struct(at.alias("at"), before.alias("before"), new.alias("new"), old.alias("old"))
    none = F.lit(None).cast(readings.schema["rows"].dataType)
    roles = F.array(
        role(F.col("landed_at"), F.col("_before"), F.col("rows"), none),
        role(F.col("_after"), F.col("landed_at"), none, F.col("rows")),
    )
    versions = readings.select("source_file", *key, F.explode(roles).alias("r")).where("r.at is not null and r.before is not null")
    pairs = versions.groupBy("source_file", "r.at", "r.before", *key).agg(
        F.first("r.new", ignorenulls=True).alias("new"), F.first("r.old", ignorenulls=True).alias("old")
    )
    return pairs.groupBy("source_file", F.col("at").alias("landed_at"), F.col("before").alias("previous_landed_at")).agg(
        F.count_if(F.col("old").isNull()).alias("n_added"),
        F.count_if(F.col("new").isNull()).alias("n_dropped"),
        F.count_if(F.col("new") != F.col("old")).alias("n_changed"),
        F.count_if(F.col("new") == F.col("old")).alias("n_unchanged"),
    )
