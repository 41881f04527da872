"""Column expressions used by every job; all are JVM-side built-ins."""

from airshed.functions.aqi import AQI_BANDS, pm25_to_aqi
from airshed.functions.geo import coord_key, distance_miles, force_hemisphere
from airshed.functions.text import clamp, normalize_address, strip_name
from airshed.functions.timecols import (
    epoch,
    calendar_parts,
    cyclical,
    epoch_to_local,
    hour_index,
    month_text,
    parse_local_time,
    round_to_hour,
)

__all__ = [
    "AQI_BANDS",
    "epoch",
    "calendar_parts",
    "clamp",
    "coord_key",
    "cyclical",
    "distance_miles",
    "epoch_to_local",
    "force_hemisphere",
    "hour_index",
    "month_text",
    "normalize_address",
    "parse_local_time",
    "pm25_to_aqi",
    "round_to_hour",
    "strip_name",
]
