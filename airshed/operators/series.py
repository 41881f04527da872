"""Per-series hourly operators: latest reading, hourly slots, gap filling,
last-n rows and horizon times.

A series here is short (a request's 48 hours) or bounded by the time range
of the job (one row per wall-clock hour), so windows partitioned by series
key stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed import config
from airshed.functions import pm25_to_aqi


def _cols(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def latest_reading(df: DataFrame, keys, time: str = "datetime", value: str = "value") -> DataFrame:
    """Each series' latest time and the value at that time."""
    k = _cols(keys)
    return df.groupBy(*k).agg(
        F.max(time).alias("latest_time"),
        F.max_by(value, time).alias(value),
    )


def hourly_grid(
    records: DataFrame,
    keys,
    time: str,
    value: str,
    order: list[str],
    hours: int = config.RECENT_HOURS,
    out_value: str | None = None,
) -> DataFrame:
    """Lay each series' records on ``hours`` hourly slots ending at its latest time.

    Slot 0 is the oldest. A slot takes the value of the record whose time
    equals it exactly; of several, the largest by ``order`` wins. Unmatched
    slots are null.
    """
    k = _cols(keys)
    out_value = out_value or value
    latest = records.groupBy(*k).agg(F.max(time).alias("_latest"))
    slots = latest.select(
        *k,
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1 - hours), F.lit(0)),
                lambda i: F.timestamp_add("HOUR", i, F.col("_latest")),
            )
        ).alias("slot", "time"),
    )
    best = records.groupBy(*k, F.col(time).alias("time")).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(out_value)
    )
    return slots.join(best, k + ["time"], "left").select(
        *k, F.col("slot").cast("int").alias("slot"), "time", out_value
    )


def interpolate(df: DataFrame, keys, order: str, cols: list[str]) -> DataFrame:
    """Fill nulls linearly by row position between the nearest known values,
    and hold the first and last known values outward. A series with no known
    value stays null; known values are unchanged."""
    k = _cols(keys)
    pos = "_pos"
    df = df.withColumn(pos, F.row_number().over(Window.partitionBy(*k).orderBy(order)))
    back = Window.partitionBy(*k).orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(*k).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("v"))) for c in cols}
    # All columns share one pass, and so one sort, in each direction.
    for name, side in (("prev", back), ("next", ahead)):
        df = df.withColumns({f"_{name}_{c}": F.last(known[c], ignorenulls=True).over(side) for c in cols})
    out = []
    for c in cols:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        slope = (nxt["v"] - prev["v"]) / (nxt["p"] - prev["p"]).cast("double")
        between = F.when(
            prev.isNotNull() & nxt.isNotNull() & (nxt["p"] > prev["p"]),
            slope * (F.col(pos) - prev["p"]) + prev["v"],
        )
        out.append(F.coalesce(F.col(c), between, nxt["v"], prev["v"]).alias(c))
    rest = [c for c in df.columns if c not in cols and not c.startswith(("_prev_", "_next_")) and c != pos]
    keep_order = [c for c in df.columns if not c.startswith(("_prev_", "_next_")) and c != pos]
    filled = df.select(*rest, *out)
    return filled.select(*keep_order)


def last_n(df: DataFrame, keys, time: str, n: int = config.SERVE_HOURS) -> DataFrame:
    """Keep each series' ``n`` latest rows."""
    k = _cols(keys)
    w = Window.partitionBy(*k).orderBy(F.col(time).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def horizon_times(df: DataFrame, keys, time: str = "time", n: int = config.HORIZON) -> DataFrame:
    """The ``n`` wall-clock hours after each series' latest time, with
    horizons 1..n."""
    k = _cols(keys)
    anchors = df.groupBy(*k).agg(F.max(time).alias("_anchor"))
    return anchors.select(
        *k,
        F.explode(F.sequence(F.lit(1), F.lit(n))).alias("horizon"),
        "_anchor",
    ).select(
        *k,
        F.col("horizon").cast("int").alias("horizon"),
        F.timestamp_add("HOUR", F.col("horizon"), F.col("_anchor")).alias("time"),
    )


def with_aqi(df: DataFrame, value: str | Column, prefix: str = "") -> DataFrame:
    """Add ``aqi`` and ``category`` of a PM2.5 column."""
    c = F.col(value) if isinstance(value, str) else value
    a = pm25_to_aqi(c)
    return df.withColumn(f"{prefix}aqi", a["aqi"]).withColumn(f"{prefix}category", a["category"])


def filled_last_hours(
    hourly: DataFrame,
    keys,
    time: str,
    value: str,
    order: list[str],
    grid_hours: int = config.RECENT_HOURS,
    keep: int = config.SERVE_HOURS,
) -> DataFrame:
    """Grid, fill and keep the latest ``keep`` hours of each series, as the
    serving path shows them."""
    grid = hourly_grid(hourly, keys, time, value, order, grid_hours)
    filled = interpolate(grid, keys, "slot", [value])
    return filled.where(F.col("slot") >= grid_hours - keep)
