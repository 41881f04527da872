"""Streaming upsert of archive weather responses into the hourly weather table.

Responses arrive as a stream in fetch order (any batching). Each parseable
archive response upserts its hours by grid point and hour when its
(fetched_at, response_id) is later than the stored row's; error and
truncated bodies change nothing. The table is bucketed by grid point, so a
batch rewrites only the buckets of the grid points it carries, and every
processed response is recorded in the same commit. The merge keeps, per
grid point and hour, the same winner as the batch weather job, so the final
table does not depend on batching, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config
from airshed.sources import responses
from airshed.sources.snapshots import BUCKET, Snapshots, bucket_of, buckets_in
from airshed.streaming import tables

DEFAULT_BUCKETS = 64

# Stored beside the weather values: what decides the winner of an hour.
_RANK = ["fetched_at", "response_id", "pos"]

HOURS = ", ".join(
    ["w_lat double", "w_lon double", "time timestamp_ntz", "w_elevation double"]
    + [f"{v} double" for v in config.WEATHER_VARS]
    + ["fetched_at timestamp", "response_id long", "pos int"]
)
PROCESSED = "response_id long, feed string, fetched_at timestamp, applied boolean"


class WeatherStream:
    """Stored hourly weather and the log of processed responses under ``base``."""

    def __init__(self, spark: SparkSession, base: str, n_buckets: int = DEFAULT_BUCKETS):
        self.store = Snapshots(spark, base)
        self.n_buckets = n_buckets

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            hours = responses.archive_weather_hours(batch).select(*responses.WEATHER_COLUMNS, *_RANK)
            hours = hours.withColumn(BUCKET, bucket_of(["w_lat", "w_lon"], self.n_buckets))
            parsed = responses.parse_weather(batch.where(F.col("feed") == "archive")).select("response_id").distinct()
            log = batch.select("response_id", "feed", "fetched_at").distinct()
            log = log.join(parsed.withColumn("applied", F.lit(True)), "response_id", "left").fillna(False, "applied")
            log = log.withColumn(BUCKET, bucket_of(["response_id"], self.n_buckets))
            changes = []
            for table, schema, rows, merge in (
                ("hours", HOURS, hours, responses.latest_weather_hours),
                ("processed", PROCESSED, log, lambda rows: rows.dropDuplicates(["response_id"])),
            ):
                touched = buckets_in(rows)
                if touched:
                    stored = self.store.read(table, schema, touched).select(*rows.columns)
                    changes.append(self.store.write(table, merge(stored.unionByName(rows)), touched))
            if changes:
                self.store.commit(*changes, note=f"batch {int(batch_id)}")
                self.store.remove_unused(keep=2)
        finally:
            batch.unpersist()

    def run(self, stream: DataFrame, checkpoint: str):
        return tables.run_available(stream, self.handle, checkpoint)

    def weather(self) -> DataFrame:
        return self.store.read("hours", HOURS).select(*responses.WEATHER_COLUMNS)

    def processed(self) -> DataFrame:
        return self.store.read("processed", PROCESSED).drop(BUCKET)
