"""Splitting windows and scoring forecasts in original units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed import config
from airshed.functions import hour_index
from airshed.models import linear

WINDOW_KEY = ["key_lat", "key_lon", "anchor_time"]
SPAN = config.HISTORY + config.HORIZON - 1  # hours from the first x hour to the last y hour


def split_column(seed: int, test: float = 0.2, validation: float = 0.2) -> F.Column:
    """'train', 'validation' or 'test' as a fixed function of the window key
    and the seed: ``test`` of all windows, then ``validation`` of the rest."""
    h = F.xxhash64(F.col("key_lat"), F.col("key_lon"), F.col("anchor_time").cast("string"), F.lit(int(seed)))
    u = F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))
    cut = test + (1 - test) * validation
    return F.when(u < F.lit(test), "test").when(u < F.lit(cut), "validation").otherwise("train")


def split_windows(windows: DataFrame, seed: int = 42, test: float = 0.2, validation: float = 0.2) -> DataFrame:
    return windows.select(*WINDOW_KEY, split_column(seed, test, validation).alias("split"))


def chronological_column(c1: str, c2: str, gap_hours: int = SPAN) -> F.Column:
    """Split by anchor time with a ``gap_hours`` gap after each cut, so that
    windows of different parts share no hour; windows in a gap get null."""
    t = F.col("anchor_time")
    t1 = F.lit(c1).cast("timestamp_ntz")
    t2 = F.lit(c2).cast("timestamp_ntz")
    return (
        F.when(t < t1, "train")
        .when((t >= F.timestamp_add("HOUR", F.lit(gap_hours), t1)) & (t < t2), "validation")
        .when(t >= F.timestamp_add("HOUR", F.lit(gap_hours), t2), "test")
    )


def chronological_split(windows: DataFrame, c1: str, c2: str) -> DataFrame:
    out = windows.select(*WINDOW_KEY, chronological_column(c1, c2).alias("split"))
    return out.where(F.col("split").isNotNull())


def _pairs(scored: DataFrame, truth: str, pred: str, mean: float, scale: float) -> DataFrame:
    z = scored.select(F.posexplode(F.arrays_zip(F.col(truth).alias("t"), F.col(pred).alias("p"))).alias("_h", "_e"))
    z = z.where(F.col("_e.t").isNotNull() & F.col("_e.p").isNotNull() & ~F.isnan("_e.t") & ~F.isnan("_e.p"))
    err = (F.col("_e.p") - F.col("_e.t")) * F.lit(float(scale))
    return z.select((F.col("_h") + 1).cast("int").alias("horizon"), (err * err).alias("_se"))


def pooled_rmse(scored: DataFrame, mean: float, scale: float, truth: str = "y", pred: str = "y_hat") -> DataFrame:
    """One row: pairs with both sides known and their RMSE in original units.

    Unscaling both sides by z * scale + mean leaves the difference scaled by
    ``scale`` only."""
    p = _pairs(scored, truth, pred, mean, scale)
    return p.agg(F.count("*").alias("n_pairs"), F.sqrt(F.avg("_se")).alias("rmse"))


def rmse_by_horizon(scored: DataFrame, mean: float, scale: float, horizon: int = config.HORIZON, truth: str = "y", pred: str = "y_hat") -> DataFrame:
    p = _pairs(scored, truth, pred, mean, scale)
    per = p.groupBy("horizon").agg(F.count("*").alias("n_pairs"), F.sqrt(F.avg("_se")).alias("rmse"))
    spark = scored.sparkSession
    all_h = spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("horizon"))
    return all_h.join(per, "horizon", "left").select(
        "horizon", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"), "rmse"
    )


def persistence(horizon: int = config.HORIZON) -> F.Column:
    """Every horizon predicts channel 0 of the last input hour."""
    last = F.element_at(F.col("x"), -1)[0]
    return F.array_repeat(last, horizon)


def backtest_monthly(
    windows: DataFrame,
    months: list[str],
    l2: float,
    mean: float,
    scale: float,
) -> DataFrame:
    """Rolling-origin evaluation. For month M starting at s, fit on complete
    windows anchored before s - 47h and score complete windows anchored in M.

    One pass computes partial statistics per 'first usable month' bucket;
    cumulative sums give each month's training statistics, so all months are
    fitted from a single scan. One more pass scores every month's windows.
    """
    spark = windows.sparkSession
    complete = windows.where(linear.complete())
    month_idx = [int(m[:4]) * 12 + int(m[5:7]) - 1 for m in months]
    # A window trains month M when anchor + 47h < start of M, i.e. when M is
    # after the month holding anchor + 47h.
    shifted = F.timestamp_add("HOUR", F.lit(SPAN), F.col("anchor_time"))
    bucket = (F.year(shifted) * 12 + F.month(shifted) - 1).cast("long")
    stats = linear.gram_statistics(complete.withColumn("_bucket", bucket), "_bucket")
    rows_out = []
    coefs = {}
    for m, mi in zip(months, month_idx):
        parts = [v for b, v in stats.items() if b < mi]
        n_train = sum(v[2] for v in parts)
        if n_train > 0:
            gram = sum(v[0] for v in parts)
            cross = sum(v[1] for v in parts)
            coefs[m] = linear.solve_ridge(gram, cross, l2)
        rows_out.append((m, n_train))
    train_counts = spark.createDataFrame(rows_out, "month string, n_train long")
    month_col = F.format_string("%04d-%02d", F.year("anchor_time"), F.month("anchor_time"))
    test = complete.withColumn("month", month_col).where(F.col("month").isin(months))
    scored_parts = []
    for m, coef in coefs.items():
        part = test.where(F.col("month") == m)
        scored_parts.append(linear.predict(part, coef, keys=WINDOW_KEY, carry=("month", "y")))
    tests = test.groupBy("month").agg(F.count("*").alias("n_test"))
    if scored_parts:
        scored = scored_parts[0]
        for s in scored_parts[1:]:
            scored = scored.unionByName(s)
        z = scored.select(
            "month", F.explode(F.arrays_zip(F.col("y").alias("t"), F.col("y_hat").alias("p"))).alias("_e")
        ).where(F.col("_e.t").isNotNull() & F.col("_e.p").isNotNull())
        d = (F.col("_e.p") - F.col("_e.t")) * F.lit(float(scale))
        rmse = z.groupBy("month").agg(F.sqrt(F.avg(d * d)).alias("rmse"))
    else:
        rmse = spark.createDataFrame([], "month string, rmse double")
    return (
        train_counts.join(tests, "month", "left")
        .join(rmse, "month", "left")
        .select(
            "month",
            "n_train",
            F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
            F.when(F.col("n_train") > 0, F.col("rmse")).alias("rmse"),
        )
    )


def rows_in_windows(features: DataFrame, anchors: DataFrame) -> DataFrame:
    """Feature rows inside the x or y hours of at least one of ``anchors``.

    Anchor markers are unioned into the feature rows and a range frame over
    the hour index looks for an anchor within [t - horizon, t + history - 1],
    so each series is scanned once and no window is expanded into its hours.
    """
    marks = anchors.select(
        "key_lat", "key_lon", F.col("anchor_time").alias("time"), F.lit(True).alias("_anchor")
    )
    rows = features.withColumn("_anchor", F.lit(False))
    both = rows.unionByName(marks, allowMissingColumns=True)
    w = (
        Window.partitionBy("key_lat", "key_lon")
        .orderBy(hour_index(F.col("time")))
        .rangeBetween(-config.HORIZON, config.HISTORY - 1)
    )
    flagged = both.withColumn("_used", F.max(F.col("_anchor").cast("int")).over(w))
    return flagged.where(~F.col("_anchor") & (F.col("_used") == 1)).drop("_anchor", "_used")


def best_trial(trials: DataFrame) -> DataFrame:
    """The trial with the lowest validation loss averaged over its repeats
    (nulls ignored; a trial with no loss is never picked; ties take the
    smaller trial number)."""
    per = trials.groupBy("trial").agg(
        F.min("params").alias("params"), F.avg("val_loss").alias("mean_val_loss")
    )
    return (
        per.where(F.col("mean_val_loss").isNotNull())
        .orderBy(F.col("mean_val_loss").asc(), F.col("trial").asc())
        .limit(1)
        .select(F.col("trial").cast("int").alias("trial"), "params", "mean_val_loss")
    )


def month_starts(first: str, last: str) -> list[str]:
    """'YYYY-MM' texts from ``first`` to ``last`` inclusive."""
    y, m = int(first[:4]), int(first[5:7])
    out = []
    while f"{y:04d}-{m:02d}" <= last:
        out.append(f"{y:04d}-{m:02d}")
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return out
