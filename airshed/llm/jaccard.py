"""Jaccard join of documents on word shingles, with a MinHash LSH forest.

Every distinct set of shingles gets a MinHash signature, cut into one part for each
tree of the forest. A tree sorts the documents by their parts into a trie, whose nodes
hold those that share a prefix. Long prefixes are matched first, which only very
similar documents share, and are then shortened step by step until a pair at the least
similarity meets with the target recall. In each step, only pairs that no longer prefix
brought together are new, and their exact similarity decides.

Exact copies are collapsed first. Large nodes are split into blocks, and each
pair of blocks is compared by a task of its own that passes on sums per document,
never pairs.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.components import LINKS, grouped, summarise
from airshed.llm.hashing import blocks, mix, shingle_hashes, text_bytes, word_hashes
from airshed.llm.text import prepare, tidy
from airshed.operators.joins import join_small
from airshed.session import shared_dir

WIDTH = 5  # words in a shingle
TREES = 16
DEPTH = 6  # hashes in a tree's longest prefix

#: Documents and shingles in one block of a group.
BLOCK_ROWS = 512
BLOCK_SHINGLES = 500_000


def forest(least: float, recall: float) -> tuple[int, list[int]]:
    """The number of trees, and the lengths of the prefixes to match, longest first.
    They are shortened until a pair of similarity ``least`` meets in some tree with
    probability ``recall``, whatever else was found; if even single hashes are too
    long for TREES trees, there are more."""
    depths = []
    for depth in range(DEPTH, 0, -1):
        depths.append(depth)
        if 1 - (1 - least**depth) ** TREES >= recall:
            return TREES, depths
    return math.ceil(math.log(1 - recall) / math.log(1 - least)), depths


def shingle_sets(texts: pa.Array):
    """The sorted distinct shingles of each text, hashed to 48 bits."""
    hashes, starts = shingle_hashes(*word_hashes(*text_bytes(texts)), WIDTH)
    for begin, end in zip(starts[:-1], starts[1:]):
        yield np.unique(hashes[begin:end] >> np.uint64(16))


def pack(shingles: np.ndarray) -> bytes:
    """The shingles in six bytes each."""
    return shingles.astype("<u8").view("<u2").reshape(-1, 4)[:, :3].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    parts = np.zeros((len(packed) // 6, 4), "<u2")
    parts[:, :3] = np.frombuffer(packed, "<u2").reshape(-1, 3)
    return parts.view("<u8").ravel()


def signature(shingles: np.ndarray, n: int) -> np.ndarray:
    """The least of the shingles' hashes, for each of ``n`` hash functions."""
    multiply = (mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
    low = np.full(n, np.iinfo(np.uint32).max, np.uint32)
    short = shingles.astype(np.uint32)
    for start in range(0, len(short), 4096):
        x = short[start : start + 4096, None] * multiply
        low = np.minimum(low, (x ^ x >> np.uint32(15)).min(axis=0))
    return low


def digest(shingles: np.ndarray) -> bytes:
    """Sixteen bytes that tell sets of shingles apart."""
    return np.append(shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles), initial=0)).tobytes()


def _sketch(hashes: int):
    def sketch(batches):
        for whole in batches:
            for batch in blocks(whole, "text"):
                sets = list(shingle_sets(batch.column("text")))
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id"),
                        "text_key": batch.column("text_key"),
                        "digest": pa.array([digest(s) for s in sets], pa.binary()),
                        "size": pa.array([len(s) for s in sets], pa.int64()),
                        "signature": pa.array([signature(s, hashes).tobytes() for s in sets], pa.binary()),
                    }
                )

    return sketch


def _sets(batches):
    for whole in batches:
        for batch in blocks(whole, "text"):
            sets = list(shingle_sets(batch.column("text")))
            yield pa.record_batch({"digest": pa.array([digest(s) for s in sets], pa.binary()), "shingles": pa.array([pack(s) for s in sets], pa.binary())})


def overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many members each set in ``left`` shares with each in ``right``."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    row = row[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    result = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        has = np.zeros((len(sets), 2048), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        result += has[left] @ has[right].T
    return result


def prefixes(marks: np.ndarray, depth: int) -> np.ndarray:
    """A hash of the first ``depth`` hashes of each document's part for each tree."""
    out = np.zeros(marks.shape[:2], np.uint64)
    for i in range(depth):
        out = mix(out ^ marks[:, :, i].astype(np.uint64))
    return out


def _compare(trees: int, depth: int, longer: int | None, least: float):
    """New links within a block, or between two, of a node of prefixes of length
    ``depth``. Pairs with a common prefix of length ``longer`` have been compared."""

    def compare(table: pa.Table) -> pa.Table:
        marks = np.stack([np.frombuffer(x, np.uint32) for x in table.column("signature").to_pylist()]).reshape(table.num_rows, trees, -1)
        part, tree = table.column("part").to_numpy(), table.column("tree")[0].as_py()
        first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        new = left[:, None] < right if first == second else np.ones((len(left), len(right)), bool)
        if longer:
            before = prefixes(marks, longer)
            for t in range(trees):
                new &= before[left, t][:, None] != before[right, t]
        now = prefixes(marks, depth)
        for t in range(tree):  # a pair belongs to the first tree in which it meets
            new &= now[left, t][:, None] != now[right, t]
        rows, columns = new.any(axis=1), new.any(axis=0)
        left, right, new = left[rows], right[columns], new[np.ix_(rows, columns)]
        if new.any():
            own, at = np.unique(np.concatenate([left, right]), return_inverse=True)
            sets = [unpack(x) for x in table.column("shingles").take(pa.array(own)).to_pylist()]
            both = overlaps(sets, at[: len(left)], at[len(left) :])
            size = np.array([len(s) for s in sets])
            similar = both / (size[at[: len(left)]][:, None] + size[at[len(left) :]] - both)
            new &= similar >= least - 1e-7
        i, j = np.nonzero(new)
        return pa.Table.from_batches([summarise(left[i], right[j], table.column("id").to_numpy(), table.column("copies").to_numpy())])

    return compare


def classify(docs: DataFrame, least: float = 0.8, recall: float = 0.999) -> DataFrame:
    """What ``jaccard_join`` says of each row, with text_key (a hash of its text) and
    kept: the doc_id and text_key of the row that stands for its class."""
    spark = docs.sparkSession
    prepare(spark)
    shared_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    trees, depths = forest(least, recall)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = keyed.mapInArrow(tidy(_sketch(trees * depths[0])), "doc_id long, text_key long, digest binary, size long, signature binary")
    some = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    sketches = sketches.withColumn("digest", F.when(some, F.col("digest"))).checkpoint()
    classes = sketches.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "text_key")).alias("kept"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("signature").alias("signature")
    )
    classes = classes.withColumn("id", F.monotonically_increasing_id()).checkpoint()

    in_trees = classes.select("id", "size", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), "signature")
    prefix = lambda depth: F.expr(f"xxhash64(substring(signature, tree * {4 * depths[0]} + 1, {4 * depth}))")
    steps = []
    for longer, depth in zip([None, *depths], depths):
        met = in_trees.select("id", "size", "tree", prefix(depth).alias("prefix"), prefix(longer or depths[0]).alias("child"))
        nodes = met.groupBy("tree", "prefix").agg(
            F.count("*").alias("n"), F.sum("size").alias("shingles"), F.expr("bit_xor(xxhash64(id))").alias("who"), F.min("child").alias("low"), F.max("child").alias("high")
        )
        nodes = nodes.where("n > 1" if longer is None else "low <> high")  # a node with one child has no new pairs
        # Trees in which the very same documents meet need only one comparison.
        nodes = nodes.groupBy("n", "shingles", "who").agg(F.min(F.struct("tree", "prefix")).alias("g"))
        nodes = nodes.select("g.*", F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
        members = met.join(nodes, ["tree", "prefix"]).select("id", "tree", "prefix", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("part"))
        members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
        steps.append((longer, depth, members.withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other")).checkpoint()))

    compared = reduce(DataFrame.union, [members.select("id") for _, _, members in steps]).distinct()
    compared = classes.join(compared, "id").select("digest", "id", "copies", "signature", F.col("kept.doc_id").alias("doc_id")).checkpoint()
    texts = join_small(docs, compared.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = texts.mapInArrow(tidy(_sets), "digest binary, shingles binary").dropDuplicates(["digest"])
    sets = compared.drop("doc_id").join(sets, "digest").drop("digest").checkpoint()
    links = [
        members.join(sets, "id").groupBy("tree", "prefix", "first", "second").applyInArrow(_compare(trees, depth, longer, least), LINKS)
        for longer, depth, members in steps
    ]
    groups = grouped(classes.select("digest", "id", "copies", "kept"), reduce(DataFrame.union, links)).checkpoint()
    first = groups.groupBy("component").agg(F.min("kept").alias("kept"))
    groups = groups.drop("kept").join(first, "component")
    own = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    return sketches.join(groups, "digest", "left").select(
        "doc_id", "text_key", F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).alias("n_links"), F.coalesce("kept", own).alias("kept")
    )


def jaccard_join(docs: DataFrame, least: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Links between documents whose shingle sets have a similarity of ``least`` or more.

    Each link is found with a probability of at least ``recall`` (below 1).
    ``docs`` has doc_id and text. Returns one row per row of it: doc_id, n_links
    (other rows linked directly, copies included) and class_id (the smallest
    doc_id reachable by links, the row's own without any). Words are runs of
    letters and digits, without case; a text of fewer than five words is one
    shingle, and one of any length is compared whole. Texts without words (null or
    empty ones too) link with nothing, nor do rows without a doc_id. Repeated rows are
    copies; different texts under one doc_id are rows of their own. Other columns are
    ignored.
    """
    return classify(docs, least, recall).select("doc_id", "n_links", F.col("kept.doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest
    doc_id. Of repeated rows of it, one stays. Different texts under one doc_id are told
    apart. Rows without a doc_id and texts without words stay."""
    rows = classify(docs).where("doc_id is not null").select(F.struct("doc_id", "text_key").alias("_row"), "kept").checkpoint()
    dropped = rows.where("kept <> _row").select("_row").distinct()
    repeated = rows.groupBy("_row").count().where("count > 1").select("_row").checkpoint()
    key = F.when(F.col("doc_id").isNotNull(), F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")))
    kept = join_small(docs.withColumn("_row", key), dropped, "_row", "left_anti")
    once, more = join_small(kept, repeated, "_row", "left_anti"), join_small(kept, repeated, "_row", "left_semi")
    return once.unionByName(more.dropDuplicates(["_row"])).select(*docs.columns)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and classes of all documents."""
    return jaccard_join(spark.read.parquet(f"{root}/documents.parquet"))
