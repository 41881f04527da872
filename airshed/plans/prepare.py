"""The prepare job: raw archive rows, catalog and weather responses to scaled
24-channel training windows and the fitted scaler.

Stages run in order and each boundary is a written table in the job's
folder, replacing the previous run: the station list, the staged archive
rows, the hourly readings, the hourly weather, the readings with their weather,
the feature table, the scaler and the windows. Later stages read the written tables, so a lost
executor re-runs one stage, and averaged coordinates are fixed once.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import config
from airshed.functions import parse_local_time
from airshed.operators import cleaning, features, spatial, windows
from airshed.operators.joins import materialize
from airshed.session import apply_job_conf, job_dir
from airshed.sources import archive, catalog, responses
from airshed.sources.store import save_table
from airshed.sources.tables import read_table


class PrepareRun:
    """One run of the prepare job over the landed tables under ``root``.

    Each stage is computed on first use and written to ``out_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        out_dir: str | None = None,
        as_of: _dt.date = config.DEFAULT_AS_OF,
        min_rows: int = config.MIN_ROWS,
        max_miles: float = config.MAX_MILES,
    ):
        apply_job_conf(spark)
        self.spark = spark
        self.root = root
        self.out_dir = out_dir or job_dir(spark, "prepare")
        self.as_of = as_of
        self.min_rows = min_rows
        self.max_miles = max_miles
        self.first_month, self.last_month = archive.month_range(as_of)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _out(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    @cached_property
    def catalog(self) -> DataFrame:
        """Stations inside the region with a PM2.5 sensor (written)."""
        return save_table(catalog.catalog_stations(self.table("stations")), self._out("stations"))

    @cached_property
    def landings(self) -> DataFrame:
        """Row counts per archive file and landing (written; one pass over the rows)."""
        return materialize(archive.file_landings(self.table("readings")), "file-landings")

    @cached_property
    def scan_files(self) -> DataFrame:
        return materialize(
            archive.scan_files(self.landings, self.catalog, self.first_month, self.last_month), "scan-files"
        )

    @cached_property
    def scanned(self) -> DataFrame:
        return archive.archive_scan(
            self.table("readings"), self.catalog, self.first_month, self.last_month, files=self.scan_files
        )

    @cached_property
    def status(self) -> DataFrame:
        return materialize(
            archive.ingest_status(
                self.catalog,
                self.table("archive_files"),
                self.landings,
                self.scan_files,
                self.first_month,
                self.last_month,
            ),
            "ingest-status",
        )

    @cached_property
    def staged(self) -> DataFrame:
        return archive.stage_readings(self.table("readings"), self.status, self._out("staged"), self.scan_files)

    @cached_property
    def hourly(self) -> DataFrame:
        """Canonical hourly PM2.5 rows keyed by coordinate (written)."""
        return save_table(cleaning.hourly_readings(self.staged), self._out("hourly_readings"))

    @cached_property
    def weather(self) -> DataFrame:
        """Hourly weather per grid point (written)."""
        return save_table(responses.weather_hourly(self.table("weather_responses")), self._out("weather_hourly"))

    @cached_property
    def points(self) -> DataFrame:
        return spatial.weather_points(self.hourly)

    @cached_property
    def matches(self) -> DataFrame:
        grid = self.weather.select("w_lat", "w_lon", "w_elevation").distinct()
        return spatial.nearest_grid_point(self.points, grid)

    @cached_property
    def with_weather(self) -> DataFrame:
        """Hourly rows with their weather (written; coverage and features both read it)."""
        return save_table(features.readings_with_weather(self.hourly, self.matches, self.weather), self._out("readings_with_weather"))

    @cached_property
    def coverage(self) -> DataFrame:
        return materialize(features.series_coverage(self.with_weather, self.min_rows), "coverage")

    @cached_property
    def near(self) -> DataFrame:
        return features.near_weather_rows(self.with_weather, self.coverage, self.max_miles)

    @cached_property
    def features(self) -> DataFrame:
        """The flat 24-channel feature table, persisted once (written)."""
        return save_table(features.feature_table(self.near), self._out("features"))

    @cached_property
    def scaler(self) -> DataFrame:
        """Per-channel mean and scale (written)."""
        return save_table(features.fit_scaler(self.features), self._out("scaler"))

    @cached_property
    def scaler_stats(self) -> dict:
        return features.scaler_values(self.scaler)

    @cached_property
    def scaled(self) -> DataFrame:
        return features.apply_scaler(self.features, self.scaler_stats)

    @cached_property
    def windows(self) -> DataFrame:
        """Training windows (written)."""
        return save_table(windows.training_windows(self.scaled), self._out("windows"))


def prepare_training_set(spark: SparkSession, root: str, **kwargs) -> dict[str, DataFrame]:
    """Run the whole prepare job; returns its written tables."""
    run = PrepareRun(spark, root, **kwargs)
    return {
        "stations": run.catalog,
        "hourly_readings": run.hourly,
        "weather_hourly": run.weather,
        "features": run.features,
        "scaler": run.scaler,
        "windows": run.windows,
    }


def value_scaler(stats: dict) -> tuple[float, float]:
    """(mean, scale) of the target channel."""
    mean, scale = stats[config.TARGET]
    return (0.0 if mean is None else float(mean)), float(scale)


def trailing_months(
    current: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF, months: int = config.TRAILING_MONTHS
) -> DataFrame:
    """Current rows whose wall-clock time lies in the complete months before
    ``as_of``; a row-level test, unlike the path-based archive scan."""
    end = _dt.date(as_of.year, as_of.month, 1)
    idx = end.year * 12 + end.month - 1 - months
    start = _dt.date(idx // 12, idx % 12 + 1, 1)
    t = parse_local_time(F.col("datetime"))
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{end.isoformat()} 00:00:00").cast("timestamp_ntz")
    return current.where((t >= lo) & (t < hi))
