"""Incremental runs of the cleaning stage over a growing archive.

Each run is given the archive listing and the raw rows as they stand. It
processes only the data files that are new, or whose ``last_modified`` is
later than the one recorded for them, and leaves the stored hourly table
equal to a full run of the cleaning stage over everything listed so far.

Why this can be done by parts: the hourly rows of a coordinate depend only
on the staged rows keyed to that coordinate, and a named row's key depends
only on its name's centroid. So a run recomputes the centroids of the names
that its changed rows carry (over all of those names' rows) and the hourly
rows of the coordinates those names, and the changed unnamed rows, had
before or have now. Every other coordinate keeps the rows already written.

The store holds these tables, one folder per run (``<table>/run=<k>``):

``files``     the ledger: one row per processed data file with its
              ``last_modified``, raw row count and the run holding its rows
``rows``      repaired PM2.5 rows of the files a run processed, in buckets
``keys``      per processed file: its names (or, for unnamed rows, their own
              rounded positions), row station ids and buckets
``names``     per station name: centroid and the coordinate key it gives
``stations``  stations whose rows are staged (in the catalog, no unreadable file)
``coords``    per coordinate key: the run whose ``hourly`` folder holds its rows
``hourly``    hourly rows of the coordinates a run recomputed
``commits``   one row per committed run, with the first run whose rows are still read

Rows are bucketed by a hash of their station name (unnamed rows by their
own rounded position), so all rows of a name sit in one bucket in every run.
A run finds what its changes touch from the small ``keys`` table and reads
only the touched buckets of ``rows``; Parquet partition pruning skips the
rest, so a run that changes a few files reads a few buckets, not the whole
staged archive.

A run counts once its ``commits`` row is written, which happens last. A run
stopped before that leaves folders that nothing refers to; the next run
takes the same number, overwrites them and starts from the last committed
ledger, so committed files are never processed again.

Compaction is a run too. It writes everything that is live anew, so that later runs
and readers leave the folders of earlier runs alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed import config
from airshed.functions import coord_key
from airshed.operators import cleaning
from airshed.operators.joins import Lookup, join_small, materialize
from airshed.session import apply_job_conf
from airshed.sources import archive, catalog

FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("rows_run", T.IntegerType()),
    ]
)

ROWS_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("sensors_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

NAMES_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("centroid_lat", T.DoubleType()),
        T.StructField("centroid_lon", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("aq_lat", T.DoubleType()),
        T.StructField("aq_lon", T.DoubleType()),
    ]
)

KEYS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("own_lat", T.DoubleType()),
        T.StructField("own_lon", T.DoubleType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)

STATIONS_SCHEMA = T.StructType([T.StructField("location_id", T.LongType())])

COORDS_SCHEMA = T.StructType(
    [
        T.StructField("aq_lat", T.DoubleType()),
        T.StructField("aq_lon", T.DoubleType()),
        T.StructField("hourly_run", T.IntegerType()),
    ]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("name_before", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("sensors_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("aq_lat", T.DoubleType()),
        T.StructField("aq_lon", T.DoubleType()),
    ]
)

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("n_changed", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_coords", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("first_run", T.IntegerType()),
    ]
)

_COORD = ["aq_lat", "aq_lon"]

# Buckets of the row log.
DEFAULT_BUCKETS = 256


def _with_run(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("run", T.IntegerType())])


def _with_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("bucket", T.IntegerType())])


class IncrementalIngest:
    """The cleaning stage kept up to date in the store folder ``store``."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        as_of: _dt.date = config.DEFAULT_AS_OF,
        n_buckets: int = DEFAULT_BUCKETS,
    ):
        """``n_buckets`` is fixed for the life of a store."""
        apply_job_conf(spark)
        self.spark = spark
        self.store = store.rstrip("/")
        self.n_buckets = n_buckets
        self.first_month, self.last_month = archive.month_range(as_of)
        self._own: set[tuple[str, int]] = set()  # (table, run) of the folders this object wrote

    # Store access ------------------------------------------------------

    def _path(self, table: str, run: int | None = None) -> str:
        base = f"{self.store}/{table}"
        return base if run is None else f"{base}/run={run}"

    def _fs(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _runs(self, table: str) -> list[int]:
        """The runs that have a folder of ``table``."""
        fs, path = self._fs(self._path(table))
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(name[4:]) for name in names if name.startswith("run="))

    def _read(self, table: str, schema: T.StructType, run: int) -> DataFrame:
        """One run's folder of a table; empty before the first run."""
        if run <= 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(table, run))

    def _read_all(self, table: str, schema: T.StructType, first: int | None = None) -> DataFrame:
        """The folders of a table that are still read, with the run number as ``run``."""
        first = self.first_run() if first is None else first
        paths = [self._path(table, run) for run in self._runs(table) if run >= first]
        if not paths:
            return self.spark.createDataFrame([], _with_run(schema))
        return self.spark.read.schema(_with_run(schema)).option("basePath", self._path(table)).parquet(*paths)

    def _write(self, df: DataFrame, table: str, run: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self._path(table, run))
        self._own.add((table, run))
        return self.spark.read.schema(df.schema).parquet(self._path(table, run))

    def bucket(self, location, own_lat, own_lon):
        """Bucket of a row: by name, or by own rounded position when unnamed."""
        key = F.when(location.isNotNull(), F.xxhash64(location)).otherwise(F.xxhash64(own_lat, own_lon))
        return F.pmod(key, F.lit(self.n_buckets)).cast("int")

    def _write_rows(self, rows: DataFrame, run: int) -> DataFrame:
        """Write a run's rows by bucket; a range split on (bucket, file) keeps
        files per bucket few and spreads a bucket with many rows over tasks."""
        own_lat = F.when(F.col("location").isNull(), coord_key(F.col("lat")))
        own_lon = F.when(F.col("location").isNull(), coord_key(F.col("lon")))
        out = rows.withColumn("bucket", self.bucket(F.col("location"), own_lat, own_lon))
        (
            out.repartitionByRange("bucket", "source_file")
            .write.mode("overwrite")
            .partitionBy("bucket")
            .parquet(self._path("rows", run))
        )
        self._own.add(("rows", run))
        return self.spark.read.schema(_with_bucket(ROWS_SCHEMA)).parquet(self._path("rows", run))

    def _rows_in(self, buckets: list[int]) -> DataFrame:
        """Rows of every run in the given buckets only (pruned by folder)."""
        rows = self._read_all("rows", _with_bucket(ROWS_SCHEMA))
        return rows.where(F.col("bucket").isin(buckets)) if buckets else rows.limit(0)

    def _buckets(self, df: DataFrame) -> list[int]:
        """Distinct values of ``bucket``: at most ``n_buckets`` small ints."""
        return sorted(r["bucket"] for r in df.select("bucket").distinct().collect() if r["bucket"] is not None)

    def committed_run(self) -> int:
        """Number of the last committed run; 0 before the first."""
        return self.commits().agg(F.max("run")).first()[0] or 0

    def first_run(self) -> int:
        """The first run whose rows are still read."""
        return self.commits().agg(F.max("first_run")).first()[0] or 1

    def commits(self) -> DataFrame:
        """One row per committed run: files changed and removed, coordinates recomputed."""
        return self._read_all("commits", COMMITS_SCHEMA, first=1)

    def ledger(self) -> DataFrame:
        """Processed data files as of the last committed run."""
        return self._read("files", FILES_SCHEMA, self.committed_run())

    def table(self) -> DataFrame:
        """The stored hourly rows as of the last committed run."""
        coords = self._read("coords", COORDS_SCHEMA, self.committed_run()).withColumnRenamed("hourly_run", "run")
        hourly = self._read_all("hourly", HOURLY_SCHEMA)
        return join_small(hourly, coords, _COORD + ["run"], "left_semi", name="coords").select(
            *HOURLY_SCHEMA.names
        )

    # One run -----------------------------------------------------------

    def listed_files(self, listing: DataFrame, station_ids: DataFrame) -> DataFrame:
        """Data files of the whole months in range for the catalog's stations."""
        ym = F.col("year") * 100 + F.col("month")
        return (
            listing.where(archive.is_data_file(F.col("file_path")) & ym.between(self.first_month, self.last_month))
            .join(station_ids, "location_id", "left_semi")
            .select("file_path", "location_id", "last_modified")
        )

    def _staged(self, rows: DataFrame, held: Lookup, stations: Lookup) -> DataFrame:
        """Rows of the files in the ledger ``held`` for the staged ``stations``."""
        staged = archive.by_path_station(held.join(rows, ["source_file", "run"]), lambda r: stations.join(r, "location_id"))
        return staged.select(*ROWS_SCHEMA.names)

    def _staged_keys(self, keys: DataFrame, held: Lookup, stations: Lookup) -> DataFrame:
        """Keys of the files in the ledger ``held`` for the staged ``stations``."""
        staged = archive.by_path_station(held.join(keys, ["source_file", "run"]), lambda r: stations.join(r, "location_id"))
        return staged.select(*KEYS_SCHEMA.names)

    def run(self, listing: DataFrame, readings: DataFrame, stations: DataFrame) -> dict:
        """Process what changed since the last committed run and commit.

        ``listing`` has the archive listing's columns (``file_path``,
        ``location_id``, ``year``, ``month``, ``last_modified``), ``readings``
        the raw rows with ``source_file`` and ``landed_at``, ``stations`` the
        catalog responses. Returns counts of what the run did.
        """
        prev = self.committed_run()
        k = prev + 1
        prev_files = self._read("files", FILES_SCHEMA, prev)
        prev_names = self._read("names", NAMES_SCHEMA, prev)
        prev_stations = self._read("stations", STATIONS_SCHEMA, prev)
        prev_coords = self._read("coords", COORDS_SCHEMA, prev)

        station_ids = Lookup(catalog.catalog_stations(stations).select("location_id").distinct(), "inc-catalog")
        listed = Lookup(self.listed_files(listing, station_ids.side()), "inc-listed")
        recorded = prev_files.select("file_path", F.col("last_modified").alias("_recorded"))
        changed = Lookup(
            listed.table.join(recorded, "file_path", "left")
            .where(F.col("_recorded").isNull() | (F.col("last_modified") > F.col("_recorded")))
            .drop("_recorded"),
            "inc-changed",
        )
        removed = Lookup(listed.join(prev_files, "file_path", "left_anti"), "inc-removed")
        n_changed, n_removed = changed.table.count(), removed.table.count()
        if n_changed == 0 and n_removed == 0:
            return {"run": prev, "committed": False, "n_changed": 0, "n_removed": 0, "n_coords": 0}

        # Rows of the changed files at their latest landing, repaired, kept once.
        raw = readings.join(changed.side("file_path").withColumnRenamed("file_path", "source_file"), "source_file", "left_semi")
        landings = Lookup(
            raw.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"), F.count("*").alias("n_rows")),
            "inc-landings",
        )
        current = landings.join(raw, ["source_file", "landed_at"])
        new_rows = self._write_rows(cleaning.clean_pm25_rows(current).select(*ROWS_SCHEMA.names), k)
        own = F.col("location").isNull()
        self._write(
            new_rows.select(
                "source_file",
                "location_id",
                "location",
                F.when(own, coord_key(F.col("lat"))).alias("own_lat"),
                F.when(own, coord_key(F.col("lon"))).alias("own_lon"),
                "bucket",
            ).distinct(),
            "keys",
            k,
        )

        n_rows = landings.side("source_file", "n_rows").withColumnRenamed("source_file", "file_path")
        new_files = changed.table.join(n_rows, "file_path", "left").select(
            "file_path",
            "location_id",
            "last_modified",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.lit(k).cast("int").alias("rows_run"),
        )
        kept = listed.join(changed.join(prev_files, "file_path", "left_anti"), "file_path")
        files = Lookup(kept.unionByName(new_files), "inc-files")

        # A listed file without rows is unreadable and keeps its station out.
        unreadable = files.table.where(F.col("n_rows") == 0).select("location_id").distinct()
        eligible = Lookup(station_ids.table.join(unreadable, "location_id", "left_anti"), "inc-stations")
        before_stations = Lookup(prev_stations, "inc-prev-stations")
        flipped = Lookup(
            eligible.join(before_stations.table, "location_id", "left_anti").unionByName(
                before_stations.join(eligible.table, "location_id", "left_anti")
            ),
            "inc-flipped",
        )

        def held(ledger: DataFrame, name: str) -> Lookup:
            return Lookup(
                ledger.select(F.col("file_path").alias("source_file"), F.col("rows_run").alias("run")), name
            )

        # What the changes touch, from the per-file keys: the old keys of
        # changed and removed files, the new keys, and the keys of every file
        # of a station that entered or left the staged set.
        all_keys = self._read_all("keys", KEYS_SCHEMA)
        keys_before = self._staged_keys(all_keys, held(prev_files, "inc-held-before"), before_stations)
        held_after = held(files.table, "inc-held-after")
        keys_after = self._staged_keys(all_keys, held_after, eligible)
        touched_paths = Lookup(
            changed.table.select("file_path")
            .unionByName(removed.table.select("file_path"))
            .withColumnRenamed("file_path", "source_file"),
            "inc-touched-files",
        )

        def touched(keys: DataFrame) -> DataFrame:
            return touched_paths.join(keys, "source_file").unionByName(
                archive.by_path_station(keys, lambda k: flipped.join(k, "location_id"))
            )

        touched_keys = materialize(touched(keys_before).unionByName(touched(keys_after)), "inc-touched-keys")
        touched_names = Lookup(
            touched_keys.where(F.col("location").isNotNull()).select("location").distinct(), "inc-touched-names"
        )
        unnamed_coords = (
            touched_keys.where(F.col("location").isNull())
            .select(F.col("own_lat").alias("aq_lat"), F.col("own_lon").alias("aq_lon"))
        )
        after = self._staged(self._rows_in(self._buckets(touched_keys)), held_after, eligible)

        # Centroids of the touched names over all of their staged rows.
        renamed = cleaning.station_centroids(touched_names.join(after, "location"))
        renamed = materialize(
            renamed.select(
                "location",
                "centroid_lat",
                "centroid_lon",
                F.col("n_rows").cast("long").alias("n_rows"),
                coord_key(F.col("centroid_lat")).alias("aq_lat"),
                coord_key(F.col("centroid_lon")).alias("aq_lon"),
            ),
            "inc-renamed",
        )
        names = self._write(
            touched_names.join(prev_names, "location", "left_anti").unionByName(renamed), "names", k
        )
        old_coords = touched_names.join(prev_names, "location").select(*_COORD)
        affected = Lookup(
            old_coords.unionByName(renamed.select(*_COORD)).unionByName(unnamed_coords).distinct(), "inc-coords"
        )

        # Hourly rows of the affected coordinates, from all rows keyed to them.
        names_in = Lookup(
            affected.join(names, _COORD).select("location", "centroid_lat", "centroid_lon"), "inc-names-in"
        )
        # All rows keyed to an affected coordinate lie in the buckets of its
        # names and of its own position.
        wanted = (
            names_in.table.select(
                self.bucket(F.col("location"), F.lit(None).cast("double"), F.lit(None).cast("double")).alias("bucket")
            )
            .unionByName(
                affected.table.select(
                    self.bucket(F.lit(None).cast("string"), F.col("aq_lat"), F.col("aq_lon")).alias("bucket")
                )
            )
        )
        rows_in = self._staged(self._rows_in(self._buckets(wanted)), held_after, eligible)
        named_rows = names_in.join(rows_in, "location")
        unnamed_rows = affected.join(
            rows_in.where(F.col("location").isNull())
            .withColumn("aq_lat", coord_key(F.col("lat")))
            .withColumn("aq_lon", coord_key(F.col("lon"))),
            _COORD,
        ).select(*ROWS_SCHEMA.names)
        keyed = cleaning.coordinate_keys(named_rows.unionByName(unnamed_rows), names_in.table)
        hourly = cleaning.canonical_names(
            cleaning.nearest_to_hour(cleaning.pacific_offsets(cleaning.first_per_time_coord(keyed)))
        )
        written = self._write(hourly.select(*HOURLY_SCHEMA.names), "hourly", k)

        now_held = written.select(*_COORD).distinct().withColumn("hourly_run", F.lit(k).cast("int"))
        self._write(affected.join(prev_coords, _COORD, "left_anti").unionByName(now_held), "coords", k)
        self._write(eligible.table, "stations", k)
        self._write(files.table, "files", k)
        n_coords = affected.table.count()
        commit = self.spark.createDataFrame(
            [(n_changed, n_removed, n_coords, _dt.datetime.now(_dt.timezone.utc), None)], COMMITS_SCHEMA
        )
        self._write(commit, "commits", k)
        return {"run": k, "committed": True, "n_changed": n_changed, "n_removed": n_removed, "n_coords": n_coords}

    def compact(self) -> int:
        """Rewrite everything live as a run of its own; returns its number.

        Rows of replaced and removed files and replaced hourly rows are left behind.
        Once the run is committed, the folders of earlier runs are not read any more,
        and those that this object wrote are deleted.
        """
        prev = self.committed_run()
        if not prev:
            return prev
        k = prev + 1
        files = self._read("files", FILES_SCHEMA, prev)
        held = Lookup(files.select(F.col("file_path").alias("source_file"), F.col("rows_run").alias("run")), "inc-live")
        rows = held.join(self._read_all("rows", ROWS_SCHEMA), ["source_file", "run"])
        self._write_rows(rows.select(*ROWS_SCHEMA.names), k)
        keys = held.join(self._read_all("keys", KEYS_SCHEMA), ["source_file", "run"])
        self._write(keys.select(*KEYS_SCHEMA.names), "keys", k)
        self._write(self.table(), "hourly", k)
        run = F.lit(k).cast("int")
        self._write(self._read("coords", COORDS_SCHEMA, prev).withColumn("hourly_run", run), "coords", k)
        self._write(files.withColumn("rows_run", run), "files", k)
        for table, schema in (("names", NAMES_SCHEMA), ("stations", STATIONS_SCHEMA)):
            self._write(self._read(table, schema, prev), table, k)
        commit = self.spark.createDataFrame([(0, 0, 0, _dt.datetime.now(_dt.timezone.utc), k)], COMMITS_SCHEMA)
        self._write(commit, "commits", k)
        for table, run in sorted(self._own):
            if run < k and table != "commits":
                fs, path = self._fs(self._path(table, run))
                fs.delete(path, True)
        self._own = {(table, run) for table, run in self._own if run == k}
        return k
