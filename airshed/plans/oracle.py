"""Reference SQL (DuckDB dialect) stating what some queries return, over
views named after the landed tables. Tests compare the Spark queries with
these statements. Each statement lives beside the code of its query."""

from airshed.functions.aqi import PM25_TO_AQI_SQL
from airshed.plans.serve import GEOCODE_REQUESTS_SQL
from airshed.sources.archive import ARCHIVE_SCAN_SQL, INGEST_STATUS_SQL
from airshed.sources.catalog import CATALOG_PARAMETER_COUNTS_SQL, CATALOG_STATIONS_SQL

ORACLE_SQL: dict[str, str] = {
    "catalog_stations": CATALOG_STATIONS_SQL,
    "catalog_parameter_counts": CATALOG_PARAMETER_COUNTS_SQL,
    "archive_scan": ARCHIVE_SCAN_SQL,
    "ingest_status": INGEST_STATUS_SQL,
    "pm25_to_aqi": PM25_TO_AQI_SQL,
    "geocode_requests": GEOCODE_REQUESTS_SQL,
}
