"""Language identification of texts that may mix languages.

Each language has a table of byte 4-gram probabilities, learned from labelled
texts. A text is cut into short spans, and expectation-maximisation estimates the
share of the spans in each language from their n-gram likelihoods. Of the sets of
the most likely languages, the one with the best penalised likelihood is chosen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.llm.hashing import IS_WORD, LOWER, blocks, text_bytes
from airshed.llm.text import prepare, tidy

GRAM_BITS = 15
SPAN = 48  # bytes
ROUNDS = 12

#: What another language must add to a text's log-likelihood, times the log of its number of spans.
PENALTY = 3.0

UNKNOWN = "und"

#: Letters in lower case, everything else as a space, so that only letters tell languages apart.
_SHOWN = np.where(IS_WORD & ~((np.arange(256) >= 48) & (np.arange(256) < 58)), LOWER, 32).astype(np.uint8)


def grams(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hashed 4-gram that begins at each byte. ``starts`` has where each text
    starts and, last, the total length; past the end of a text there are spaces."""
    shown = _SHOWN[data].astype(np.uint32)
    packed = shown.copy()
    for i in (1, 2, 3):
        following = np.full(len(shown), 32, np.uint32)
        following[:-i] = shown[i:]
        for back in range(1, i + 1):
            past = starts[1:] - back
            following[past[past >= 0]] = 32
        packed |= following << np.uint32(8 * i)
    packed *= np.uint32(2654435761)
    return packed >> np.uint32(32 - GRAM_BITS)


def _count(batches):
    """(lang, gram, n) over all texts of a task."""
    counts: dict[str, np.ndarray] = {}
    for whole in batches:
        for batch in blocks(whole, "text"):
            data, starts = text_bytes(batch.column("text"))
            found = grams(data, starts)
            langs = batch.column("lang").to_pylist()
            for lang in set(langs):
                own = np.repeat(np.array([x == lang for x in langs]), np.diff(starts))
                counts[lang] = counts.get(lang, 0) + np.bincount(found[own], minlength=1 << GRAM_BITS)
    for lang, n in counts.items():
        gram = np.flatnonzero(n)
        yield pa.record_batch({"lang": pa.array([lang] * len(gram), pa.string()), "gram": pa.array(gram, pa.int32()), "n": pa.array(n[gram], pa.int64())})


def train_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``docs`` (text, lang) and the log-probability of each
    4-gram (row) in each of them (column). Null texts and languages are left
    out. The model has 2**GRAM_BITS rows whatever the size of the corpus."""
    prepare(docs.sparkSession)
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = known.mapInArrow(tidy(_count), "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((1 << GRAM_BITS, len(langs)), 0.5)
    for i, lang in enumerate(langs):
        own = counts[counts["lang"] == lang]
        table[own["gram"].to_numpy(), i] += own["n"].to_numpy()
    return langs, np.log(table / table.sum(axis=0, keepdims=True)).astype(np.float32)


def _mixture(likelihood: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shares of the ``allowed`` languages (text x language) and its
    log-likelihood, by expectation-maximisation over its spans."""
    n = np.diff(np.append(starts, len(likelihood)))
    text = np.repeat(np.arange(len(starts)), n)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * shares[text] + 1e-300
        total = joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint / total, starts, axis=0) / n[:, None]
    return shares, np.add.reduceat(np.log((likelihood * shares[text]).sum(axis=1) + 1e-300), starts)


def detect(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Each text's share of each language; 0 for languages that are not in its set, and for texts without bytes."""
    data, starts = text_bytes(texts)
    result = np.zeros((len(texts), table.shape[1]))
    size = np.diff(starts)
    full = np.flatnonzero(size)
    if not len(full) or not table.shape[1]:
        return result
    n = -(-size[full] // SPAN)
    first = np.cumsum(n) - n
    begins = np.repeat(starts[:-1][full], n) + (np.arange(n.sum()) - np.repeat(first, n)) * SPAN
    logs = np.add.reduceat(table[grams(data, starts)], begins, axis=0).astype(np.float64)
    likelihood = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -600))
    shares, _ = _mixture(likelihood, first, np.ones((len(full), table.shape[1])))
    order = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best = np.full(len(full), -np.inf)
    chosen = np.zeros_like(shares)
    for k in range(1, table.shape[1] + 1):
        some, fit = _mixture(likelihood, first, (order < k).astype(float))
        fit = fit - PENALTY * (k - 1) * np.log(n + 1)
        better = fit > best
        best, chosen[better] = np.where(better, fit, best), some[better]
        if not better.any():
            break
    result[full] = chosen
    return result


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred (the language with the largest share of the
    text), lang_score (that share) and lang_set (all languages of the text,
    largest share first).

    A text is judged alone, whatever stands beside it; a very short one by the few
    n-grams it has. One that is null or has no letter is ``und`` with score 0, and so
    is every text if no language was learned. Other columns pass through; columns
    with these names are replaced.
    """
    prepare(docs.sparkSession)
    docs = docs.drop("lang_pred", "lang_score", "lang_set")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = [("lang_pred", T.StringType()), ("lang_score", T.DoubleType()), ("lang_set", T.ArrayType(T.StringType()))]

    def identify(batches):
        langs, table = shared.value
        for whole in batches:
            for batch in blocks(whole, "text"):
                shares = detect(batch.column("text"), table)
                lettered = [any(map(str.isalpha, t or "")) for t in batch.column("text").to_pylist()]
                shares[~np.array(lettered, bool)] = 0
                sets = [[langs[j] for j in np.argsort(-s, kind="stable") if s[j] > 0.01] for s in shares]
                new = [
                    pa.array([s[0] if s else UNKNOWN for s in sets], pa.string()),
                    pa.array(shares.max(axis=1, initial=0.0).clip(0, 1)),
                    pa.array(sets, pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *(name for name, _ in added)])

    return docs.mapInArrow(tidy(identify), T.StructType([*docs.schema.fields, *(T.StructField(*a) for a in added)]))


def learning_fold(doc_id: Column) -> Column:
    """Whether a document belongs to the three of four folds that are learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 != 2, F.lit(True))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The main language of all documents, learned from three of four folds."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train_languages(docs.where(learning_fold(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (~learning_fold(F.col("doc_id"))).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_set"
    )
