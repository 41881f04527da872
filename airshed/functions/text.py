"""Text and value repairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed import config

# Unicode white space, plus the four separator controls that Python's
# str.strip also removes.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_WS_CODES = [*range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def strip_name(c: Column) -> Column:
    """Remove all leading and trailing white space; inner spaces stay.

    Only texts that begin or end with white space go through the regular expression,
    which costs more than all other repairs of a row.
    """
    spaces = list(map(chr, _WS_CODES))
    padded = F.substring(c, 1, 1).isin(spaces) | F.substring(c, -1, 1).isin(spaces)
    return F.when(padded, F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")).otherwise(c)


def normalize_address(c: Column) -> Column:
    """Lower-case, collapse every white-space run to one space, trim."""
    collapsed = F.regexp_replace(F.lower(c), f"{_WS}+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def clamp(c: Column, lo: float = config.CLAMP_LO, hi: float = config.CLAMP_HI) -> Column:
    """Clamp to [lo, hi]; null and NaN become lo."""
    filled = F.coalesce(F.nanvl(c, F.lit(float(lo))), F.lit(float(lo)))
    return F.least(F.lit(float(hi)), F.greatest(F.lit(float(lo)), filled))
