"""Wall-clock time expressions.

All local times are TIMESTAMP_NTZ so that daylight-saving changes behave as
wall-clock arithmetic. Nothing here depends on the session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed import config


def epoch() -> Column:
    """Zone-free epoch, the origin of hour and microsecond counts."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


_US_PER_HOUR = 3_600_000_000
_HALF_HOUR_US = _US_PER_HOUR // 2


def parse_local_time(c: Column) -> Column:
    """Parse ISO text with an offset as wall-clock time, dropping the offset.

    The region's own offsets are cut off by length; a regular expression, which takes
    several times as long, finds any other.
    """
    bare = F.regexp_replace(c, r"(?:[+-]\d{2}:?\d{2}|Z)$", "")
    for offset in config.PACIFIC_OFFSETS:
        bare = F.when(c.endswith(offset), F.substring(c, F.lit(1), F.length(c) - len(offset))).otherwise(bare)
    return bare.try_cast("timestamp_ntz")


def hour_index(t: Column) -> Column:
    """Whole wall-clock hours since the epoch."""
    return F.timestamp_diff("HOUR", epoch(), t)


def round_to_hour(t: Column) -> tuple[Column, Column]:
    """Nearest whole hour (exact halves to the even hour) and |t - hour| in seconds."""
    us = F.timestamp_diff("MICROSECOND", epoch(), t)
    rem = F.pmod(us, F.lit(_US_PER_HOUR))
    base = (us - rem) / F.lit(_US_PER_HOUR)
    base = base.cast("long")
    up = (rem > _HALF_HOUR_US) | ((rem == _HALF_HOUR_US) & (F.pmod(base, F.lit(2)) == 1))
    h = base + F.when(up, F.lit(1)).otherwise(F.lit(0))
    hour = F.timestamp_add("HOUR", h, epoch())
    diff = F.abs(us - h * F.lit(_US_PER_HOUR)) / F.lit(1e6)
    return hour, diff


def epoch_to_local(seconds: Column, tz: str = config.LOCAL_TZ) -> Column:
    """Unix seconds to wall-clock time in ``tz``, daylight saving honoured."""
    utc_wall = F.timestamp_add("SECOND", seconds, epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_to_epoch_seconds(t: Column, tz: str = config.LOCAL_TZ) -> Column:
    """Wall-clock time in ``tz`` to Unix seconds of that instant."""
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), t)
    return F.timestamp_diff("SECOND", epoch(), utc_wall)


def month_text(t: Column) -> Column:
    """'YYYY-MM' of a wall-clock time."""
    return F.format_string("%04d-%02d", F.year(t), F.month(t))


def calendar_parts(t: Column) -> dict[str, Column]:
    """Month 1-12, weekday with Monday = 0, day of year 1-366, hour 0-23."""
    return {
        "month": F.month(t),
        "dayofweek": F.weekday(t),
        "dayofyear": F.dayofyear(t),
        "hour": F.hour(t),
    }


def cyclical(x: Column, period: float) -> tuple[Column, Column]:
    """sin and cos of 2*pi*x/period."""
    angle = F.lit(2 * math.pi) * x / F.lit(float(period))
    return F.sin(angle), F.cos(angle)
