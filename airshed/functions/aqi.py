"""PM2.5 concentration to Air Quality Index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# PM2.5 breakpoints (C_lo, C_hi, I_lo, I_hi, category), in µg/m³ and index
# points. A boundary concentration belongs to the lower band.
AQI_BANDS = (
    (0.0, 9.0, 0, 50, "Good"),
    (9.0, 35.4, 50, 100, "Moderate"),
    (35.4, 55.4, 100, 150, "Unhealthy for Sensitive Groups"),
    (55.4, 125.4, 150, 200, "Unhealthy"),
    (125.4, 225.4, 200, 300, "Very Unhealthy"),
    (225.4, 10000.0, 300, 10000, "Hazardous"),
)


def pm25_to_aqi(c: Column) -> Column:
    """struct(aqi INT, category STRING); negatives count as 0, and null, NaN
    or values above the top band give nulls."""
    conc = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))
    conc = F.when(conc < 0, F.lit(0.0)).otherwise(conc)
    aqi = None
    cat = None
    for c_lo, c_hi, i_lo, i_hi, name in AQI_BANDS:
        value = F.rint(
            F.lit(float(i_hi - i_lo)) / F.lit(c_hi - c_lo) * (conc - F.lit(c_lo)) + F.lit(float(i_lo))
        ).cast("int")
        test = conc <= F.lit(c_hi)
        aqi = F.when(test, value) if aqi is None else aqi.when(test, value)
        cat = F.when(test, F.lit(name)) if cat is None else cat.when(test, F.lit(name))
    return F.struct(aqi.alias("aqi"), cat.alias("category"))


def _bands_values() -> str:
    return ",\n        ".join(
        f"(CAST({lo} AS DOUBLE), CAST({hi} AS DOUBLE), CAST({ilo} AS DOUBLE), CAST({ihi} AS DOUBLE), '{name}')"
        for lo, hi, ilo, ihi, name in AQI_BANDS
    )


# What the pm25_to_aqi query returns, in DuckDB SQL over a ``readings`` view:
# current PM2.5 rows (latest landing of each file) with index and category.
PM25_TO_AQI_SQL = f"""
WITH bands(c_lo, c_hi, i_lo, i_hi, category) AS (
    VALUES
        {_bands_values()}
),
latest AS (
    SELECT source_file, max(landed_at) AS landed_at FROM readings GROUP BY source_file
),
pm25 AS (
    SELECT r.location_id, r.sensors_id, r.datetime, r.value,
           CASE WHEN isnan(r.value) THEN NULL WHEN r.value < 0 THEN 0.0 ELSE r.value END AS conc
    FROM readings r
    JOIN latest l ON l.source_file = r.source_file AND l.landed_at = r.landed_at
    WHERE r.parameter = 'pm25'
)
SELECT p.location_id, p.sensors_id, p.datetime, p.value,
       CAST(round_even((b.i_hi - b.i_lo) / (b.c_hi - b.c_lo) * (p.conc - b.c_lo) + b.i_lo, 0) AS INTEGER) AS aqi,
       b.category
FROM pm25 p
LEFT JOIN bands b ON p.conc <= b.c_hi AND (p.conc > b.c_lo OR b.c_lo = 0)
"""
