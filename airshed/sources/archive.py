"""The raw sensor archive: current rows, scans, ingest status and staging.

The archive holds one file per station and local day under
``locationid=<id>/year=<yyyy>/month=<mm>/``. A file may land again later with
corrections; its latest landing is its current content.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed import config
from airshed.operators.joins import join_small
from airshed.sources import catalog

# Columns of one raw archive row, as the CSV files carry them.
READING_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("sensors_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

READING_COLUMNS = [f.name for f in READING_SCHEMA.fields] + ["source_file", "landed_at"]

_PATH_RE = r"locationid=(\d+)/year=(\d{4})/month=(\d{1,2})/([^/]*)$"


#: Lines of a staged file at most, so that later stages share out a large station.
STAGED_FILE_ROWS = 200_000


def path_parts(path: F.Column) -> dict[str, F.Column]:
    """Station id, year, month and file name parsed from an archive path."""
    return {
        "path_location_id": F.regexp_extract(path, _PATH_RE, 1).try_cast("long"),
        "path_year": F.regexp_extract(path, _PATH_RE, 2).try_cast("int"),
        "path_month": F.regexp_extract(path, _PATH_RE, 3).try_cast("int"),
        "file_name": F.regexp_extract(path, _PATH_RE, 4),
    }


def by_path_station(rows: DataFrame, choose) -> DataFrame:
    """``choose(rows)``, where ``location_id`` is the station of each row's file.
    A row may name another station itself, and has its own name again afterwards."""
    station = path_parts(F.col("source_file"))["path_location_id"]
    chosen = choose(rows.withColumns({"_own_id": F.col("location_id"), "location_id": station}))
    return chosen.withColumn("location_id", F.col("_own_id")).drop("_own_id")


def is_data_file(path: F.Column) -> F.Column:
    return path.endswith(".csv.gz")


def current_rows(readings: DataFrame) -> DataFrame:
    """Rows carrying the latest landing of their source file.

    The latest landing per file is a small aggregate (one row per file). It
    is written and counted first, so under the broadcast bound the semi-join
    keeps the raw rows in place instead of shuffling them.
    """
    latest = readings.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    return join_small(readings, latest, ["source_file", "landed_at"], "left_semi", name="latest-landings").select(
        *READING_COLUMNS
    )


def month_range(as_of: _dt.date = config.DEFAULT_AS_OF, months: int = config.TRAILING_MONTHS) -> tuple[int, int]:
    """(first, last) month as yyyymm of the complete months before ``as_of``."""
    end = as_of.year * 12 + (as_of.month - 1)  # as_of's month, exclusive
    start = end - months
    first = (start // 12) * 100 + start % 12 + 1
    last_idx = end - 1
    last = (last_idx // 12) * 100 + last_idx % 12 + 1
    return first, last


def file_landings(readings: DataFrame) -> DataFrame:
    """Row counts per file, landing and station id: one map-side combined
    pass over the raw rows that the scan and the ingest status both use."""
    return readings.groupBy("source_file", "landed_at", "location_id").agg(F.count("*").alias("n_rows"))


def scan_files(landings: DataFrame, stations: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """(file, latest landing) of the chosen stations' data files for whole months.

    Selection is by path alone (station, year, month, file type), parsed once
    per file. ``stations`` needs a ``location_id`` column.
    """
    latest = landings.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    parts = path_parts(F.col("source_file"))
    ym = parts["path_year"] * 100 + parts["path_month"]
    chosen = stations.select(F.col("location_id").alias("path_location_id")).distinct()
    files = latest.where(is_data_file(F.col("source_file")) & ym.between(first_month, last_month))
    files = files.withColumn("path_location_id", parts["path_location_id"])
    return join_small(files, chosen, "path_location_id", "left_semi", name="scan-stations").select("source_file", "landed_at")


def archive_scan(
    readings: DataFrame,
    stations: DataFrame,
    first_month: int,
    last_month: int,
    files: DataFrame | None = None,
) -> DataFrame:
    """Rows of the chosen stations' data files for whole months, latest landing only.

    There is no row-level date test. The rows are semi-joined to the small
    per-file table of ``scan_files`` (computed here unless given), so paths
    are never parsed per row.
    """
    if files is None:
        files = scan_files(file_landings(readings), stations, first_month, last_month)
    return join_small(readings, files, ["source_file", "landed_at"], "left_semi", name="scan-files").select(
        *READING_COLUMNS
    )


def ingest_status(
    stations: DataFrame,
    archive_files: DataFrame,
    landings: DataFrame,
    files: DataFrame,
    first_month: int,
    last_month: int,
) -> DataFrame:
    """Success or failure of the archive ingest per selected station.

    ``landings`` are the row counts of ``file_landings`` and ``files`` the
    scanned (file, landing) pairs of ``scan_files``, so no raw row is read
    here. A listed data file that yielded no rows is unreadable, and one such
    file fails its whole station. A station with no files succeeds with zeros.
    """
    listed = (
        archive_files.where(
            is_data_file(F.col("file_path"))
            & (F.col("year") * 100 + F.col("month")).between(first_month, last_month)
        )
        .select("file_path", "location_id")
        .join(stations.select("location_id"), "location_id", "left_semi")
    )
    readable = landings.select(F.col("source_file").alias("file_path")).distinct()
    flagged = listed.join(readable.withColumn("readable", F.lit(True)), "file_path", "left")
    per_file = flagged.groupBy("location_id").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("readable").isNull()).alias("n_unreadable"),
    )
    rows = (
        landings.join(files, ["source_file", "landed_at"], "left_semi")
        .groupBy("location_id")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    out = (
        stations.select("location_id")
        .distinct()
        .join(per_file, "location_id", "left")
        .join(rows, "location_id", "left")
        .select(
            "location_id",
            F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
            F.coalesce("n_unreadable", F.lit(0)).cast("long").alias("n_unreadable"),
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        )
    )
    return out.withColumn("status", F.when(F.col("n_unreadable") > 0, "failed").otherwise("ok"))


def stage_readings(rows: DataFrame, status: DataFrame, stage_path: str, files: DataFrame | None = None) -> DataFrame:
    """Compact each successful station's PM2.5 rows into one staged folder and
    read every staged row back.

    A row belongs to the station of its file. ``files`` lists the files and landings to
    stage, as ``scan_files`` does; without it, all those of ``rows`` are. Paths are parsed
    once per file, and the rows look their station up. Rows are gathered by station and
    sorted by time text within each task, so every file of a station's folder holds an
    ordered run of its rows, and a station with a large share of the rows is spread over
    several tasks instead of one. Rerunning replaces the folders; reading never deletes them.
    """
    landing = ["source_file", "landed_at"]
    files = rows.select(*landing).distinct() if files is None else files.select(*landing)
    ok = status.where(F.col("status") == "ok").select(F.col("location_id").alias("station"))
    chosen = files.withColumn("station", path_parts(F.col("source_file"))["path_location_id"]).join(ok, "station", "left_semi")
    rows = rows.where(F.col("parameter") == config.PM25_PARAMETER)
    rows = join_small(rows, chosen, landing, "inner", name="staged-files").select(*READING_COLUMNS, "station")
    (
        rows.hint("rebalance", F.col("station"))
        .sortWithinPartitions("station", "datetime")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", STAGED_FILE_ROWS)
        .partitionBy("station")
        .parquet(stage_path)
    )
    staged_schema = T.StructType([f for f in rows.schema.fields if f.name != "station"] + [T.StructField("station", T.LongType())])
    return rows.sparkSession.read.schema(staged_schema).parquet(stage_path).select(*READING_COLUMNS)


# What archive_scan returns with its defaults, in DuckDB SQL over views
# named after the landed tables: the catalog's stations and the months
# 2023-07 to 2024-06, the 12 complete months before 2024-07-01.
ARCHIVE_SCAN_SQL = f"""
WITH catalog AS ({catalog.CATALOG_STATIONS_SQL}),
latest AS (
    SELECT source_file, max(landed_at) AS landed_at FROM readings GROUP BY source_file
),
files AS (
    SELECT source_file, landed_at,
           TRY_CAST(regexp_extract(source_file, '{_PATH_RE}', 1) AS BIGINT) AS path_location_id,
           TRY_CAST(regexp_extract(source_file, '{_PATH_RE}', 2) AS INTEGER) * 100
             + TRY_CAST(regexp_extract(source_file, '{_PATH_RE}', 3) AS INTEGER) AS ym
    FROM latest
    WHERE source_file LIKE '%.csv.gz'
)
SELECT r.location_id, r.sensors_id, r.location, r.datetime, r.lat, r.lon, r.parameter, r.units,
       r.value, r.source_file, r.landed_at
FROM readings r
JOIN files f ON f.source_file = r.source_file AND f.landed_at = r.landed_at
WHERE f.ym BETWEEN 202307 AND 202406
  AND f.path_location_id IN (SELECT location_id FROM catalog)
"""

# What ingest_status returns with the same defaults, in DuckDB SQL.
INGEST_STATUS_SQL = f"""
WITH catalog AS ({catalog.CATALOG_STATIONS_SQL}),
scanned AS ({ARCHIVE_SCAN_SQL}),
listed AS (
    SELECT file_path, location_id FROM archive_files
    WHERE file_path LIKE '%.csv.gz'
      AND year * 100 + month BETWEEN 202307 AND 202406
      AND location_id IN (SELECT location_id FROM catalog)
),
readable AS (SELECT DISTINCT source_file FROM readings),
per_file AS (
    SELECT l.location_id, count(*) AS n_files, count(*) FILTER (WHERE r.source_file IS NULL) AS n_unreadable
    FROM listed l LEFT JOIN readable r ON r.source_file = l.file_path
    GROUP BY l.location_id
),
per_station AS (SELECT location_id, count(*) AS n_rows FROM scanned GROUP BY location_id)
SELECT c.location_id,
       CAST(coalesce(p.n_files, 0) AS BIGINT) AS n_files,
       CAST(coalesce(p.n_unreadable, 0) AS BIGINT) AS n_unreadable,
       CAST(coalesce(s.n_rows, 0) AS BIGINT) AS n_rows,
       CASE WHEN coalesce(p.n_unreadable, 0) > 0 THEN 'failed' ELSE 'ok' END AS status
FROM catalog c
LEFT JOIN per_file p ON p.location_id = c.location_id
LEFT JOIN per_station s ON s.location_id = c.location_id
"""
