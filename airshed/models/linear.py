"""Global ridge forecaster: one linear map from a 24-hour, 24-channel window
to the next 24 scaled PM2.5 values.

Fitting is one distributed pass. Each task turns its windows into partial
sums Z'Z and Z'Y (Z = [1, x], 577 columns) inside a ``mapInArrow``; the
partials are summed per matrix row across tasks in two levels, and only the
summed 577 x 601 statistics reach the driver, which solves the small
regularised system. Windows never leave their partitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed import config
from airshed.models.arrays import list_matrix, matrix_list, sum_vectors

N_TERMS = config.HISTORY * len(config.CHANNELS)
WEIGHTS_SCHEMA = "horizon int, term int, weight double"


def _partial_sums(group_col: str | None, width: int, horizon: int):
    """Per-task partial Gram statistics, one output row per matrix row.

    Row -1 of each group carries (windows used, windows left out for nulls).
    """

    def run(batches):
        acc: dict = {}
        for b in batches:
            x, okx = list_matrix(b.column("x"), width)
            y, oky = list_matrix(b.column("y"), horizon)
            ok = okx & oky
            groups = (
                b.column(group_col).to_numpy(zero_copy_only=False)
                if group_col
                else np.zeros(len(ok), dtype=np.int64)
            )
            for g in np.unique(groups):
                sel = groups == g
                use = sel & ok
                z = np.hstack([np.ones((int(use.sum()), 1)), x[use]])
                gram = z.T @ z
                cross = z.T @ y[use]
                prev = acc.get(int(g))
                stats = np.hstack([gram, cross])
                counts = np.array([use.sum(), (sel & ~ok).sum()], dtype=float)
                if prev is None:
                    acc[int(g)] = [stats, counts]
                else:
                    prev[0] += stats
                    prev[1] += counts
        for g, (stats, counts) in acc.items():
            rows = stats.shape[0]
            mat = np.vstack([np.pad(counts, (0, stats.shape[1] - 2))[None, :], stats])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(rows + 1, g, dtype=np.int64)),
                    pa.array(np.arange(-1, rows, dtype=np.int32)),
                    matrix_list(mat, np.ones(rows + 1, dtype=bool)),
                ],
                names=["grp", "row", "vals"],
            )

    return run


def gram_statistics(
    windows: DataFrame, group_col: str | None = None, width: int = N_TERMS, horizon: int = config.HORIZON
) -> dict[int, tuple[np.ndarray, np.ndarray, int, int]]:
    """Summed (Z'Z, Z'Y, used, left out) per group of windows."""
    cols = ["x", "y"] + ([group_col] if group_col else [])
    schema = "grp long, row int, vals array<double>"
    partials = windows.select(*cols).mapInArrow(_partial_sums(group_col, width, horizon), schema)
    out: dict = {}
    for r in sum_vectors(partials, ["grp", "row"], "vals").collect():
        out.setdefault(r["grp"], {})[r["row"]] = np.asarray(r["vals"], dtype=float)
    result = {}
    for g, rows in out.items():
        counts = rows.pop(-1)
        mat = np.vstack([rows[i] for i in range(len(rows))])
        k = mat.shape[0]
        result[g] = (mat[:, :k], mat[:, k:], int(round(counts[0])), int(round(counts[1])))
    return result


def solve_ridge(gram: np.ndarray, cross: np.ndarray, l2: float) -> np.ndarray:
    """Weights (terms + 1, horizons) minimising squared error plus l2 * |w|^2,
    with an unpenalised intercept in row 0."""
    if l2 <= 0:
        raise ValueError("l2 must be positive")
    penalty = np.full(gram.shape[0], float(l2))
    penalty[0] = 0.0
    return np.linalg.solve(gram + np.diag(penalty), cross)


def weights_frame(spark: SparkSession, coef: np.ndarray) -> DataFrame:
    """(horizon, term, weight) rows; term -1 is the intercept."""
    terms, horizons = coef.shape
    rows = [
        (h + 1, t - 1, float(coef[t, h])) for h in range(horizons) for t in range(terms)
    ]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)


def fit(windows: DataFrame, l2: float, width: int = N_TERMS, horizon: int = config.HORIZON) -> tuple[DataFrame, dict]:
    """Fit on all complete windows; returns the weight table and counts.
    Without any, all weights are unknown (NaN) and so are the predictions."""
    stats = gram_statistics(windows, None, width, horizon)
    spark = windows.sparkSession
    gram, cross, used, dropped = stats[0] if stats else (None, None, 0, 0)
    coef = solve_ridge(gram, cross, l2) if used else np.full((width + 1, horizon), np.nan)
    return weights_frame(spark, coef), {"n_used": used, "n_left_out": dropped}


def coefficients(weights: DataFrame) -> np.ndarray:
    """Collect a weight table (24 x 577 rows) into a (terms + 1, horizons) matrix."""
    rows = weights.collect()
    horizons = max(r["horizon"] for r in rows)
    terms = max(r["term"] for r in rows) + 2
    coef = np.zeros((terms, horizons))
    for r in rows:
        coef[r["term"] + 1, r["horizon"] - 1] = r["weight"]
    return coef


def predict(
    windows: DataFrame,
    weights: DataFrame | np.ndarray,
    keys=("key_lat", "key_lon", "anchor_time"),
    carry=(),
) -> DataFrame:
    """y_hat = b + W x for every window in one pass; a window with any null
    in x gets a null y_hat. Predictions are never fed back."""
    coef = weights if isinstance(weights, np.ndarray) else coefficients(weights)
    width = coef.shape[0] - 1
    keep = list(keys) + list(carry)
    schema = T.StructType(
        [windows.schema[c] for c in keep] + [T.StructField("y_hat", T.ArrayType(T.DoubleType()))]
    )

    def run(batches):
        for b in batches:
            x, ok = list_matrix(b.column("x"), width)
            yhat = coef[0][None, :] + np.nan_to_num(x) @ coef[1:]
            cols = [b.column(c) for c in keep] + [matrix_list(yhat, ok)]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["y_hat"])

    return windows.select(*keep, "x").mapInArrow(run, schema)


def complete() -> F.Column:
    """True where x and y hold no null."""
    return ~F.exists(F.flatten("x"), lambda v: v.isNull() | F.isnan(v)) & ~F.exists(
        "y", lambda v: v.isNull() | F.isnan(v)
    )
