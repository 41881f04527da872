"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier is fitted with the non-negative risk estimator for positive
and unlabelled data: the loss on toxic examples, weighted by the share of toxic
texts (the class prior), plus the loss of calling unlabelled texts toxic, less
what the toxic ones among them account for, and never below zero.

Features are the distinct words of a text and their first few bytes, hashed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.hashing import blocks, text_bytes, word_hashes
from airshed.llm.text import prepare, tidy
from airshed.session import shared_dir

FEATURES = 1 << 20
PREFIXES = (4, 5)

#: The classifier is fitted on at most so many toxic and so many unlabelled texts,
#: unless ``train_toxicity`` is told otherwise.
MOST_TOXIC = 3_000
MOST_UNLABELLED = 6_000

EPOCHS = 150
STEP = 0.05
SPARSITY = 1e-4

#: Only features whose shares of toxic and of unlabelled texts differ by so many
#: standard errors are fitted; with hundreds of thousands of them, fewer would be chance.
CERTAINTY = 4.5


def features(texts: pa.Array, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of each distinct feature of each text, sorted; only
    features marked in ``kept`` if that is given."""
    hashes, starts = word_hashes(*text_bytes(texts), prefixes=PREFIXES)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts))
    salted = hashes ^ np.arange(hashes.shape[1], dtype=np.uint64)
    feature = salted % np.uint64(FEATURES)
    keys = (text[:, None] * np.uint64(FEATURES) + feature)[slice(None) if kept is None else kept[feature]].ravel()
    keys = np.unique(keys)
    return (keys // np.uint64(FEATURES)).astype(np.int64), (keys % np.uint64(FEATURES)).astype(np.int32)


def _soft(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def telling(in_toxic: np.ndarray, in_all: np.ndarray, n_toxic: int, n: int) -> np.ndarray:
    """Which features to fit, from how many of the ``n`` texts have each one."""
    share = in_all / n
    spread = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / (n - n_toxic)) + 1e-12)
    return np.abs(in_toxic / n_toxic - (in_all - in_toxic) / (n - n_toxic)) > CERTAINTY * spread


def fit(rows: np.ndarray, cols: np.ndarray, n_toxic: int, n: int, prior: float) -> tuple[np.ndarray, float]:
    """Weights of all features and the bias, from the features (cols) of ``n`` texts
    (rows), of which the first ``n_toxic`` are toxic. Most weights are zero."""
    used, cols = np.unique(cols, return_inverse=True)
    weights, bias = np.zeros(len(used)), -1.0
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for epoch in range(1, EPOCHS + 1):
        score = bias + np.bincount(rows, weights[cols], n)
        p = _soft(score)
        pos, unl = p[:n_toxic], p[n_toxic:]
        # Logistic loss: -log p for toxic, -log(1 - p) for the others.
        others = -np.log1p(-np.minimum(unl, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(pos, 1 - 1e-12)).mean()
        slope = np.concatenate([-prior * pos / n_toxic, unl / len(unl)])
        if others < 0:
            slope = -slope  # step back from fitting the unlabelled texts
        else:
            slope[:n_toxic] += prior * (pos - 1) / n_toxic
        gradient = np.append(np.bincount(cols, slope[rows], len(used)), slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        size = STEP / (np.sqrt(second / (1 - 0.99**epoch)) + 1e-5)
        move = size * first / (1 - 0.9**epoch)
        weights, bias = weights - move[:-1], bias - move[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - size[:-1] * SPARSITY, 0)
    full = np.zeros(FEATURES)
    full[used] = weights
    return full, float(bias)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column, most_toxic: int = MOST_TOXIC, most_unlabelled: int = MOST_UNLABELLED
) -> tuple[np.ndarray, float] | None:
    """Fits the classifier on documents that satisfy ``learn``, at most ``most_toxic``
    toxic ones and ``most_unlabelled`` of any kind. The driver holds only which of
    the features that tell toxic texts apart each of them has.

    ``labels`` has doc_id and toxic (1, 0 or null); a document counts as toxic
    if any of its labels says so. The class prior is the share of toxic ones
    among labelled documents. Texts are drawn by a hash of their doc_id, so a
    rerun fits the same model. Labels without a document, and null texts, are left out.
    None if there is no toxic example.
    """
    prepare(docs.sparkSession)
    shared_dir(docs.sparkSession)
    marks = labels.where("toxic is not null and doc_id is not null").where(learn).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marks.agg(F.avg("toxic")).first()[0]
    if not prior:
        return None
    draw = lambda ids, most: [r[0] for r in ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()]
    groups = [draw(marks.where("toxic = 1"), most_toxic), draw(docs.where(learn), most_unlabelled)]
    parts = []
    for is_toxic, ids in zip((True, False), groups):
        drawn = docs.sparkSession.createDataFrame([(i,) for i in ids], "doc_id long")
        found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left_semi").where("text is not null")
        parts.append(found.withColumn("is_toxic", F.lit(is_toxic)))
    texts = parts[0].union(parts[1]).checkpoint()
    sizes = dict(texts.groupBy("is_toxic").count().collect())
    if len(sizes) < 2:
        return None

    def count(batches):
        counts = np.zeros((2, FEATURES), np.int64)
        for whole in batches:
            for batch in blocks(whole, "text"):
                rows, cols = features(batch.column("text"))
                toxic = batch.column("is_toxic").to_numpy(zero_copy_only=False)[rows]
                counts += np.bincount(cols, minlength=FEATURES), np.bincount(cols[toxic], minlength=FEATURES)
        some = np.flatnonzero(counts[0])
        yield pa.record_batch({"feature": some.astype(np.int32), "n": counts[0, some], "n_toxic": counts[1, some]})

    n_toxic, n = sizes[True], sizes[True] + sizes[False]
    counts = texts.mapInArrow(tidy(count), "feature int, n long, n_toxic long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")).toArrow()
    in_all, in_toxic = np.zeros(FEATURES), np.zeros(FEATURES)
    for total, column in ((in_all, "n"), (in_toxic, "n_toxic")):
        total[counts.column("feature").to_numpy()] = counts.column(column).to_numpy()
    kept = telling(in_toxic, in_all, n_toxic, n)

    def keep(batches):
        for whole in batches:
            for batch in blocks(whole, "text"):
                rows, cols = features(batch.column("text"), kept)
                edges = np.searchsorted(rows, np.arange(batch.num_rows + 1))
                own = [cols[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                yield pa.record_batch({"is_toxic": batch.column("is_toxic"), "doc_id": batch.column("doc_id"), "features": pa.array(own, pa.binary())})

    found = texts.mapInArrow(tidy(keep), "is_toxic boolean, doc_id long, features binary").orderBy(F.desc("is_toxic"), "doc_id", "features").toArrow()
    own = [np.frombuffer(x, np.int32) for x in found.column("features").to_pylist()]
    rows = np.repeat(np.arange(n), [len(x) for x in own])
    return fit(rows, np.concatenate(own), n_toxic, n, float(min(max(prior, 1e-4), 0.9)))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float] | None) -> DataFrame:
    """``docs`` with a column toxicity, from 0 to 1, for each whole text.

    A null or empty text gets the score of a text without known words; without
    a model all scores are 0. Other columns pass through; a column named
    toxicity is replaced.
    """
    docs = docs.drop("toxicity")
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    def score(batches):
        weights, bias = shared.value
        for whole in batches:
            for batch in blocks(whole, "text"):
                rows, cols = features(batch.column("text"), weights != 0)
                scores = _soft(bias + np.bincount(rows, weights[cols], batch.num_rows))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "toxicity"])

    return docs.mapInArrow(tidy(score), docs.withColumn("toxicity", F.lit(0.0)).schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learned from two of three folds of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"), ~held_out)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted")
    )
