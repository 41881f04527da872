"""What the linear forecaster is worth: against naive forecasts per series, and
without each of its input features."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed import config
from airshed.models import linear
from airshed.models.arrays import list_matrix
from airshed.models.evaluate import SPAN
from airshed.operators.joins import join_small

SERIES = ["key_lat", "key_lon"]


def latest_fifth(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training, test) windows: the latest fifth of each series, rounded up, is
    for testing, and what shares no hour with it for training."""
    complete = windows.where(linear.complete())
    by_series = Window.partitionBy(*SERIES)
    ranked = complete.select(*SERIES, "anchor_time").select(
        "*", F.row_number().over(by_series.orderBy(F.desc("anchor_time"))).alias("_rank"), F.count("*").over(by_series).alias("_n")
    )
    first = ranked.where(F.col("_rank") <= F.ceil(F.col("_n") / 5)).groupBy(*SERIES).agg(F.min("anchor_time").alias("_first"))
    parted = join_small(complete, first, SERIES, "inner", name="first-tests")
    train = parted.where(F.col("anchor_time") < F.timestamp_add("HOUR", F.lit(-SPAN), F.col("_first")))
    return train.drop("_first"), parted.where("anchor_time >= _first").drop("_first")


def forecast_skill(windows: DataFrame, scale: float, l2: float = 1.0) -> DataFrame:
    """Test errors per series and horizon of the forecaster, of the last value and
    of the value a day before, in µg/m³. Without training windows the
    forecaster's are null."""
    train, test = latest_fifth(windows)
    weights, _ = linear.fit(train, l2)
    past = F.transform("x", lambda hour: hour[0])
    scored = linear.predict(test.withColumn("past", past), weights, keys=SERIES, carry=("y", "past"))
    each = scored.select(*SERIES, F.element_at("past", -1).alias("last"), F.posexplode(F.arrays_zip("y", "y_hat", "past")).alias("h", "v"))
    rmse = lambda c: F.sqrt(F.avg((c - F.col("v.y")) ** 2)) * F.lit(scale)
    out = each.groupBy(*SERIES, (F.col("h") + 1).cast("int").alias("horizon")).agg(
        F.count("*").alias("n_windows"),
        rmse(F.col("v.y_hat")).alias("model_rmse"),
        rmse(F.col("last")).alias("persistence_rmse"),
        rmse(F.col("v.past")).alias("same_hour_rmse"),
    )
    out = out.withColumn("model_rmse", F.when(~F.isnan("model_rmse"), F.col("model_rmse")))
    return out.withColumn("model_loses", F.col("model_rmse") > F.least("persistence_rmse", "same_hour_rmse"))


def feature_of(channel: str) -> str:
    """The feature a channel belongs to: sine and cosine form one."""
    return channel.removesuffix("_sin").removesuffix("_cos")


def feature_ablation(windows: DataFrame, scale: float, l2: float = 1.0) -> DataFrame:
    """Test error in µg/m³ of the forecaster refitted without each feature.

    The training windows are summed up once; leaving a feature out only drops rows
    and columns of those sums. One pass over the test windows scores all models.
    """
    train, test = latest_fifth(windows)
    spark = windows.sparkSession
    stats = linear.gram_statistics(train)
    gram, cross, used, _ = stats[0] if stats else (None, None, 0, 0)
    features = list(dict.fromkeys(map(feature_of, config.CHANNELS)))
    schema = "feature string, n_windows long, rmse double, full_rmse double"
    if not used:
        n = test.count()
        return spark.createDataFrame([(f, n, None, None) for f in features] if n else [], schema)
    owner = np.array(["", *[feature_of(c) for c in config.CHANNELS] * config.HISTORY])
    models = []
    for left_out in (None, *features):
        kept = np.flatnonzero(owner != left_out)
        coef = np.zeros(cross.shape)
        coef[kept] = linear.solve_ridge(gram[np.ix_(kept, kept)], cross[kept], l2)
        models.append(coef)
    shared = spark.sparkContext.broadcast(np.hstack(models))

    def errors(batches):
        total, n = np.zeros(len(models)), 0
        for b in batches:
            x, _ = list_matrix(b.column("x"), linear.N_TERMS)
            y, _ = list_matrix(b.column("y"), config.HORIZON)
            y_hat = (shared.value[0] + x @ shared.value[1:]).reshape(len(x), len(models), config.HORIZON)
            total += ((y_hat - y[:, None]) ** 2).sum(axis=(0, 2))
            n += len(x)
        yield pa.record_batch({"model": pa.array(range(len(models)), pa.int32()), "n": pa.array([n] * len(models), pa.int64()), "sse": total})

    sums = test.select("x", "y").mapInArrow(errors, "model int, n long, sse double").groupBy("model").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"))
    found = {r["model"]: (r["n"], scale * math.sqrt(r["sse"] / r["n"] / config.HORIZON)) for r in sums.collect() if r["n"]}
    rows = [(f, *found[i], found[0][1]) for i, f in enumerate(features, 1)] if found else []
    return spark.createDataFrame(rows, schema)
