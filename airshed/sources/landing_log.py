"""The raw archive as it landed, run by run, and its compaction.

Ingest runs append what landed since the run before. A file that lands again adds its
rows anew, and only those of its latest landing are live. Compaction rewrites the store
so that it holds the live rows alone, in as many folders as there are buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.joins import join_small, materialize
from airshed.sources.archive import READING_COLUMNS, READING_SCHEMA, current_rows
from airshed.sources.snapshots import BUCKET, Snapshots, bucket_of

ROWS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in READING_SCHEMA) + ", source_file string, landed_at timestamp"


class LandingLog:
    """The store under ``path``. Its rows are bucketed by archive file."""

    def __init__(self, spark: SparkSession, path: str, n_buckets: int = 64):
        self.store = Snapshots(spark, path)
        self.n_buckets = n_buckets

    def append(self, readings: DataFrame, run: str | None = None) -> None:
        """Add the rows of one run. A run with the name of the last one adds nothing,
        so it can be repeated after a failure."""
        if run is not None and self.store.contents()["note"] == run:
            return
        rows = readings.select(*READING_COLUMNS).withColumn(BUCKET, bucket_of(["source_file"], self.n_buckets))
        self.store.commit(self.store.write("rows", rows.repartition(BUCKET)), note=run)

    def rows(self) -> DataFrame:
        """All stored rows."""
        return self.store.read("rows", ROWS)

    def live(self) -> DataFrame:
        """Of each file, the rows of its latest landing."""
        return current_rows(self.rows())

    def compact(self) -> DataFrame:
        """Keep only live rows, and report for each file: landed_at of its live rows,
        n_landings it had before, n_live_rows and n_retired_rows, which are gone.

        Readers see the store as it was until the new one is complete. Folders that
        this object wrote are then deleted; ``store.unused()`` names those left behind
        by earlier jobs.
        """
        rows = self.rows()
        landings = rows.groupBy("source_file", "landed_at").agg(F.count("*").alias("n"))
        files = landings.groupBy("source_file").agg(
            F.max("landed_at").alias("landed_at"), F.count("*").alias("n_landings"), F.sum("n").alias("n_before")
        )
        files = materialize(files, "landed-files")
        live = join_small(rows, files.select("source_file", "landed_at"), ["source_file", "landed_at"], "left_semi", name="live-landings")
        change = self.store.write("rows", live.select(*READING_COLUMNS, BUCKET).repartition(BUCKET), list(range(self.n_buckets)))
        kept = materialize(self.store.written(change).groupBy("source_file").agg(F.count("*").alias("n_live_rows")), "kept-files")
        self.store.commit(change, note=self.store.contents()["note"])
        self.store.remove_unused()
        report = files.join(kept, "source_file", "left")
        return report.select("source_file", "landed_at", "n_landings", "n_live_rows", (F.col("n_before") - F.col("n_live_rows")).alias("n_retired_rows"))
