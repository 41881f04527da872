"""Whitening of vectors along their principal components, by shifted Cholesky QR.

Every pass over the vectors orthogonalises their centred rows by triangular solves
with the factors found so far and adds up what is left as a Gram matrix. Its
Cholesky factor joins the others; the first is taken with a small shift, which keeps
nearly dependent columns solvable and which the later ones make good. The product R of all factors has the singular values and
right singular vectors of the centred rows, which are the whitening components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.topk import is_usable
from airshed.models.arrays import list_matrix, sum_vectors
from airshed.operators.joins import materialize
from airshed.session import ship_package

SCALE = 256
COMPONENTS = 4

#: Passes that orthogonalise the rows: one with nearly dependent columns, two to refine.
PASSES = 3

#: Components with less than this share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-10

_LONGEST = 2.0**63


@dataclass
class Whitening:
    """What whitening needs of the distinct vectors it was fitted on."""

    n: int
    sums: np.ndarray  # of each dimension, whole numbers
    components: np.ndarray  # one unit vector in each row
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.n) @ self.components.T / np.sqrt(self.variances)


def scaled(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the components in steps of 1/SCALE rounded down, of each
    vector whose components are all finite numbers."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(is_usable("embedding"))
    return rows.select("vec_id", F.transform("embedding", lambda c: F.floor(c * SCALE).cast("long")).alias("x"))


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The matrix Q with Q @ upper = rows, column by column."""
    out = np.empty(rows.shape, order="F")
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def cholesky(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangular factor of ``gram``. Its diagonal is raised a little
    first if ``shifted``, and otherwise only as far as the factor needs it."""
    d = len(gram)
    least = 11 * d * (d + 1) * np.finfo(float).eps * gram.diagonal().max()
    shift = least if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(d)).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def gram(distinct: DataFrame, width: int, change) -> np.ndarray:
    """The sum over all vectors of the outer product of ``change(rows)`` with itself."""

    def add(batches):
        total = 0.0
        for batch in batches:
            rows = change(list_matrix(batch.column("x"), width)[0])
            total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.record_batch({"row": np.arange(len(total), dtype=np.int32), "cells": pa.array(list(total), pa.list_(pa.float64()))})

    partials = distinct.select("x").mapInArrow(add, "row int, cells array<double>")
    return np.array([r["cells"] for r in sorted(sum_vectors(partials, ["row"], "cells").collect())])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits on each distinct scaled vector once, for up to ``components`` components.

    Vectors of the most frequent length take part (ties: the longest). None if
    they have no variance, as when there are no vectors or only one. Components
    without variance are left out.
    """
    ship_package(vectors.sparkSession)
    distinct = materialize(scaled(vectors).select("x").dropDuplicates(["x"]), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return None
    width, n = lengths
    distinct = distinct.where(F.size("x") == width)
    sums = distinct.select(F.posexplode("x").alias("dimension", "c")).groupBy("dimension").agg(F.sum("c")).collect()
    sums = np.array([total for _, total in sorted(sums)], np.int64)
    mean, factors = sums / n, []

    def orthogonalise(rows: np.ndarray) -> np.ndarray:
        rows = rows - mean
        for upper in factors:
            rows = solve_rows(rows, upper)
        return rows

    whole = np.eye(width)
    for _ in range(PASSES):
        left = gram(distinct, width, orthogonalise)
        if not left.any():
            return None
        factors.append(cholesky(left, shifted=not factors))
        whole = factors[-1] @ whole
    _, lengths, directions = np.linalg.svd(whole)
    variances = lengths**2 / n
    kept = variances[:components] > LEAST_VARIANCE * variances[0]
    model = Whitening(n, sums, directions[:components][kept], variances[:components][kept], float(variances.sum()))
    covariance = gram(distinct, width, model.whiten) / n
    model.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """One row for each vector and component: vec_id, component (from 1, by falling
    variance), n (distinct vectors fitted on), deviation (squared distance from the
    mean times n squared, exact; null if it exceeds a long), whitened (the coordinate
    along the component, in standard deviations), explained (the component's share
    of all variance) and identity_error (how far the whitened covariance is from the
    identity, at most).

    A vector that is null, has null or non-finite components or another length than
    those fitted on has no rows, and neither has any vector without a model. Repeated
    rows are whitened each, also without a vec_id; other columns are ignored.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    ship_package(vectors.sparkSession)
    width, k = len(model.sums), len(model.variances)

    def apply(batches):
        for batch in batches:
            rows = batch.column("x").flatten().to_numpy().reshape(-1, width)
            apart = model.n * rows - model.sums
            deviation = pa.array((apart**2).sum(axis=1), mask=(apart.astype(float) ** 2).sum(axis=1) >= _LONGEST)
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id").take(each),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows)),
                    "n": np.full(len(each), model.n, np.int64),
                    "deviation": deviation.take(each),
                    "whitened": model.whiten(rows).ravel(),
                    "explained": np.tile(model.variances / model.total_variance, len(rows)),
                    "identity_error": np.full(len(each), model.identity_error),
                }
            )

    rows = scaled(vectors).where(F.size("x") == width)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(apply, schema)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All vectors along the four components that explain most of their variance."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return whiten(vectors, fit_whitening(vectors))
