"""Groups of linked rows: summaries of the links found in one task, and
connected components over all of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import shared_dir

#: What tasks report: how many rows each one is linked to by the task's links,
#: and one row (root) that stands for all those it is connected with by them.
LINKS = "id long, n_links long, root long"


def summarise(left: np.ndarray, right: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> pa.RecordBatch:
    """The links (left, right), given once each as places in ``ids``, as LINKS.
    ``copies`` says how many rows each id stands for. The result has at most one
    row per id, however many links there are."""
    n = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = np.flatnonzero(n)
    return pa.record_batch({"id": ids[linked].astype(np.int64), "n_links": n[linked].astype(np.int64), "root": ids[root[linked]].astype(np.int64)})


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (its smallest connected id) for each id in ``links``
    (id, root).

    In each round every row takes the smallest label among its neighbours'
    and then the label of that label, so the rounds needed grow with the
    logarithm of a component's length. No task holds a whole component.
    """
    shared_dir(links.sparkSession)
    edges = links.select("id", "root").where("id <> root").distinct()
    edges = edges.union(edges.select("root", "id")).toDF("id", "other").checkpoint()
    labels = edges.groupBy("id").agg(F.least(F.first("id"), F.min("other")).alias("component")).checkpoint()
    while True:
        near = edges.join(labels.toDF("other", "theirs"), "other").groupBy("id").agg(F.min("theirs").alias("theirs"))
        step = labels.join(near, "id").select("id", "component", F.least("component", "theirs").alias("low"))
        jump = labels.toDF("low", "further")
        step = step.join(jump, "low").select("id", "component", F.least("low", "further").alias("new")).checkpoint()
        changed = step.where("new < component").limit(1).count()
        labels = step.select("id", F.col("new").alias("component"))
        if not changed:
            return labels


def grouped(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` (id, copies) with n_links and component from ``links`` (LINKS).
    Rows without links are components of their own."""
    links = links.checkpoint()
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return (
        rows.join(counts, "id", "left")
        .join(connected_components(links), "id", "left")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("component", F.coalesce("component", "id"))
    )
