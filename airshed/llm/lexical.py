"""Ranked lexical search: the documents that best match each item's terms.

Each document is read once, and of its terms only those of the items are kept.
Scores then come from dense matrix products: tiles of documents, holding the impact
of each term, times tiles of the items' vocabulary, holding the terms' weights. All
factors are whole numbers and a tile has so few terms that every sum stays below
2**53, so float64 arithmetic is exact.

A term is a run of ASCII letters, digits and non-ASCII characters, in which only A-Z
are put in lower case. Terms are compared by a 64-bit hash.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.hashing import IS_WORD, text_bytes, word_hashes
from airshed.session import run_id, shared_dir, ship_package

#: Bytes of items that are searched for in one pass over the documents, which
#: bounds the vocabulary that every task holds.
ITEM_BYTES = 8 << 20

#: Bytes of text that are hashed at a time.
TEXT_BYTES = 1 << 20

DOCUMENT_TILE = 1024
ITEM_TILE = 512

#: Impacts stay below 1,000,000 and weights below 1000 * ln(2**64), so the sums over so
#: many terms stay below 2**47.
TERM_TILE = 2048

#: Matches that a task gathers before it drops those that no longer rank.
GATHERED = 1 << 20

_COUNTS = "ids binary, lengths binary, starts binary, terms binary, counts binary, n_documents long, n_terms long"


def cuts(data: np.ndarray, size: int) -> list[int]:
    """Where to cut the bytes of texts so that slices hold about ``size`` bytes
    and no word is cut."""
    edges = [0]
    while edges[-1] + size < len(data):
        end = edges[-1] + size
        while end < len(data):
            gap = np.flatnonzero(~IS_WORD[data[end : end + size]])
            if len(gap):
                end += int(gap[0])
                break
            end += size
        edges.append(min(end, len(data)))
    return edges if edges[-1] == len(data) else [*edges, len(data)]


def known_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of each text; and for each text and each of its terms in
    the sorted ``vocabulary``: the text, the term's place there and how often the
    text has it."""
    data, starts = text_bytes(texts)
    lengths, keys, counts = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    edges = cuts(data, TEXT_BYTES)
    for begin, end in zip(edges, edges[1:]):
        hashes, words = word_hashes(data[begin:end], np.clip(starts, begin, end) - begin)
        lengths += np.diff(words)
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[place] == hashes)
        text = np.searchsorted(words, known, "right") - 1
        found = np.unique(text * len(vocabulary) + place[known], return_counts=True)
        keys.append(found[0])
        counts.append(found[1])
    # A text that was cut has its terms in several slices.
    keys, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, np.concatenate(counts), len(keys)).astype(np.int64)
    return lengths, keys // len(vocabulary), keys % len(vocabulary), counts


def item_terms(items: DataFrame) -> dict[int, np.ndarray]:
    """The distinct term hashes of each item (item_id, text). Rows that share an
    item_id are one item; rows without one are left out."""

    def collect(batches):
        for batch in batches:
            hashes, starts = word_hashes(*text_bytes(batch.column("text")))
            terms = [np.unique(hashes[a:b]).tobytes() for a, b in zip(starts, starts[1:])]
            yield pa.record_batch({"item_id": batch.column("item_id"), "terms": pa.array(terms, pa.binary())})

    rows = items.mapInArrow(collect, "item_id long, terms binary").collect()
    found: dict[int, list[np.ndarray]] = {}
    for item, terms in rows:
        found.setdefault(item, []).append(np.frombuffer(terms, np.uint64))
    return {item: np.unique(np.concatenate(terms)) for item, terms in sorted(found.items())}


def impacts(lengths: np.ndarray, counts: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
    """How much a term counts that stands ``counts`` times in a document of
    ``lengths`` terms: more with each time, but ever less, and less in long documents."""
    distinct, at = np.unique(lengths, return_inverse=True)
    size = np.array([50 + 50 * n * n_documents // n_terms for n in distinct.tolist()], np.int64)[at]
    return 1_000_000_000 * counts // (1000 * counts + 20 * size)


class Ranking:
    """The ``k`` best documents of each item so far; equal scores by smaller id."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least = k, np.ones(n_items, np.int64)
        self.rows = np.zeros((3, 0), np.int64)  # item, document, score
        self.waiting: list[np.ndarray] = []

    def add(self, ids: np.ndarray, first_item: int, scores: np.ndarray) -> None:
        document, item = np.nonzero(scores >= self.least[first_item : first_item + scores.shape[1]])
        self.waiting.append(np.stack([item + first_item, ids[document], scores[document, item]]))
        if sum(rows.shape[1] for rows in self.waiting) > GATHERED:
            self.best()

    def best(self) -> np.ndarray:
        rows = np.concatenate([self.rows, *self.waiting], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows, self.waiting = rows[:, rank < self.k], []
        full = rows[:, rank == self.k - 1]
        self.least[full[0]] = full[2]
        return self.rows


def _rank_items(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    terms = item_terms(items)
    schema = "item_id long, doc_id long, score long"
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms.values()]))
    if not len(vocabulary):
        return spark.createDataFrame([], schema)
    ids, n = np.array(list(terms), np.int64), len(terms)
    item = np.repeat(np.arange(n), [len(t) for t in terms.values()])
    term = np.searchsorted(vocabulary, np.concatenate(list(terms.values())))
    known = spark.sparkContext.broadcast(vocabulary)

    def count(batches):
        for batch in batches:
            lengths, text, place, counts = known_terms(batch.column("text"), known.value)
            # Documents without an id count, but are never found.
            nameless = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            columns = {
                "ids": np.where(nameless, -1, batch.column("doc_id").fill_null(0).to_numpy()),
                "lengths": np.where(nameless, -1, lengths),
                "starts": np.searchsorted(text, np.arange(len(lengths) + 1)),
                "terms": place.astype(np.int32),
                "counts": counts.astype(np.int32),
            }
            packed = {name: pa.array([values.tobytes()], pa.binary()) for name, values in columns.items()}
            yield pa.record_batch({**packed, "n_documents": [int((lengths > 0).sum())], "n_terms": [int(lengths.sum())]})

    path = f"{shared_dir(spark)}/airshed/_lookups/item-terms-{run_id()}"
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, _COUNTS).write.parquet(path)
    packed = spark.read.parquet(path)
    n_documents, n_terms = packed.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    if not n_terms:
        return spark.createDataFrame([], schema)

    def tally(batches):
        total = np.zeros(len(known.value), np.int64)
        for batch in batches:
            for row in batch.column("terms"):
                total += np.bincount(np.frombuffer(row.as_py(), np.int32), minlength=len(total))
        yield pa.record_batch({"term": np.arange(len(total), dtype=np.int32), "n": total})

    frequency = np.zeros(len(vocabulary), np.int64)
    for place, times in packed.select("terms").mapInArrow(tally, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        frequency[place] = times
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * frequency + 1)))
    order = np.argsort(term, kind="stable")
    model = spark.sparkContext.broadcast((ids, item[order], term[order], weights))

    def search(batches):
        ids, item, term, weights = model.value
        ranking = Ranking(len(ids), k)
        for batch in batches:
            for row in batch.to_pylist():
                unpack = lambda name, kind=np.int64: np.frombuffer(row[name], kind)
                documents, lengths, starts = unpack("ids"), unpack("lengths"), unpack("starts")
                terms, counts = unpack("terms", np.int32), unpack("counts", np.int32).astype(np.int64)
                for first in range(0, len(documents), DOCUMENT_TILE):
                    edges = starts[first : first + DOCUMENT_TILE + 1]
                    n, own = len(edges) - 1, slice(edges[0], edges[-1])
                    document = np.repeat(np.arange(n), np.diff(edges))
                    impact = impacts(np.maximum(lengths[first + document], 0), counts[own], n_documents, n_terms)
                    impact[lengths[first + document] < 0] = 0
                    for first_item in range(0, len(ids), ITEM_TILE):
                        scores = _products(n, document, terms[own], impact, item, term, weights, first_item, min(ITEM_TILE, len(ids) - first_item))
                        ranking.add(documents[first : first + n], first_item, scores)
        item, document, score = ranking.best()
        yield pa.record_batch({"item_id": ids[item], "doc_id": document, "score": score})

    return packed.select("ids", "lengths", "starts", "terms", "counts").mapInArrow(search, schema)


def _products(n, document, terms, impact, item, term, weights, first_item, n_items) -> np.ndarray:
    """The scores of ``n`` documents for the items from ``first_item`` on. Only the
    terms of these items take up room in the tiles."""
    own = (item >= first_item) & (item < first_item + n_items)
    item, term = item[own] - first_item, term[own]
    compact = np.unique(term)
    place = np.full(len(weights), -1)
    place[compact] = np.arange(len(compact))
    at, column = place[terms], place[term]
    scores = np.zeros((n, n_items), np.int64)
    for begin in range(0, len(compact), TERM_TILE):
        width = min(TERM_TILE, len(compact) - begin)
        left, right = np.zeros((n, width)), np.zeros((width, n_items))
        here = (at >= begin) & (at < begin + width)
        left[document[here], at[here] - begin] = impact[here]
        here = (column >= begin) & (column < begin + width)
        right[column[here] - begin, item[here]] = weights[term[here]]
        scores += (left @ right).astype(np.int64)
    return scores


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """For each item (item_id, text), the ``k`` rows of ``docs`` (doc_id, text) with
    the highest score above 0, all if there are fewer: item_id, rank (from 1), doc_id
    and score. Equal scores are ranked by ascending doc_id.

    Whole texts count, however long. A null text has no terms. Documents without a
    doc_id count in the statistics of terms but are not returned; items without an
    item_id are left out, and rows that share one are searched for together.
    Repeated documents are ranked each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // ITEM_BYTES
    groups = [items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == i) for i in range(n)]
    found = reduce(DataFrame.union, [_rank_items(docs, group, k) for group in groups])

    def best(rows: DataFrame, *keys) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("item_id", *keys).orderBy(F.desc("score"), "doc_id"))
        return rows.withColumn("rank", rank).where(F.col("rank") <= k)

    # Every task has candidates for every item: some are dropped before they meet.
    some = best(found.withColumn("part", F.spark_partition_id() % 64), "part")
    return best(some).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return rank_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
