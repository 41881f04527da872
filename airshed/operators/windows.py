"""Training windows cut from the hourly feature table.

Every series has at most one row per wall-clock hour over the job's time
range, so one window partition per series is bounded (8,784 rows for a
year). Steps, validity and both collected frames share one exchange and one
sort per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed import config
from airshed.functions import hour_index

SERIES = ["key_lat", "key_lon"]


def _series_window(keys=SERIES, time: str = "time") -> Window:
    return Window.partitionBy(*keys).orderBy(time)


def step_hours(df: DataFrame, keys=SERIES, time: str = "time") -> DataFrame:
    """Hours since the previous row of the series (null on the first)."""
    w = _series_window(keys, time)
    prev = F.lag(F.col(time)).over(w)
    return df.select(
        *keys, time, (F.timestamp_diff("SECOND", prev, F.col(time)) / F.lit(3600.0)).alias("step_hours")
    )


def anchor_flag(
    keys=SERIES, time: str = "time", history: int = config.HISTORY, horizon: int = config.HORIZON
) -> F.Column:
    """True where the ``history`` hours ending at the row and the ``horizon``
    hours after it are all present."""
    w = _series_window(keys, time)
    h = hour_index(F.col(time))
    back = F.lag(h, history - 1).over(w)
    ahead = F.lead(h, horizon).over(w)
    return F.coalesce((h - back == history - 1) & (ahead - h == horizon), F.lit(False))


def valid_anchors(
    df: DataFrame, keys=SERIES, time: str = "time", history: int = config.HISTORY, horizon: int = config.HORIZON
) -> DataFrame:
    """Rows that end ``history`` unbroken hours and start ``horizon`` more."""
    flagged = df.select(*keys, time, anchor_flag(keys, time, history, horizon).alias("_ok"))
    return flagged.where("_ok").select(*keys, F.col(time).alias("anchor_time"))


def training_windows(
    scaled: DataFrame,
    keys=SERIES,
    time: str = "time",
    channels=config.CHANNELS,
    target: str = config.TARGET,
    history: int = config.HISTORY,
    horizon: int = config.HORIZON,
) -> DataFrame:
    """One (x, y) per valid anchor: x is the channels of the ``history`` hours
    ending at the anchor, oldest first; y is the target of the next
    ``horizon`` hours. Nulls stay in place as null elements."""
    w = _series_window(keys, time)
    x = F.collect_list(F.array(*[F.col(c) for c in channels])).over(w.rowsBetween(1 - history, 0))
    y = F.flatten(F.collect_list(F.array(F.col(target))).over(w.rowsBetween(1, horizon)))
    cut = scaled.select(
        *keys,
        F.col(time).alias("anchor_time"),
        anchor_flag(keys, time, history, horizon).alias("_ok"),
        x.alias("x"),
        y.alias("y"),
    )
    return cut.where("_ok").drop("_ok")


def _runs(df: DataFrame, keys, time: str) -> DataFrame:
    """Maximal runs of rows one hour apart: (keys, run id, length)."""
    w = _series_window(keys, time)
    h = hour_index(F.col(time))
    with_run = df.select(*keys, (h - F.row_number().over(w)).alias("_run"))
    return with_run.groupBy(*keys, "_run").agg(F.count("*").alias("run_len"))


def window_yield(
    df: DataFrame, keys=SERIES, time: str = "time", history: int = config.HISTORY, horizon: int = config.HORIZON
) -> DataFrame:
    """Per series: rows, runs, the longest run and the windows it yields."""
    span = history + horizon - 1
    runs = _runs(df, keys, time)
    return runs.groupBy(*keys).agg(
        F.sum("run_len").cast("long").alias("n_rows"),
        F.count("*").cast("long").alias("n_runs"),
        F.max("run_len").cast("long").alias("longest_run_hours"),
        F.sum(F.greatest(F.col("run_len") - F.lit(span), F.lit(0))).cast("long").alias("n_anchors"),
    )


def gap_report(df: DataFrame, keys=("aq_lat", "aq_lon"), time: str = "datetime") -> DataFrame:
    """Per series: time range, rows, gaps longer than an hour, missing hours
    and the longest step, in wall-clock hours."""
    keys = list(keys)
    w = _series_window(keys, time)
    h = hour_index(F.col(time))
    steps = df.select(*keys, time, (h - F.lag(h).over(w)).alias("_step"))
    return steps.groupBy(*keys).agg(
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col("_step") > 1).alias("n_gaps"),
        F.coalesce(F.sum(F.when(F.col("_step") > 1, F.col("_step") - 1)), F.lit(0)).cast("long").alias("missing_hours"),
        F.max("_step").cast("long").alias("max_step_hours"),
    )
