"""Exact top-k search by inner product, by branch and bound over columns.

Candidates lie in a vertical layout, one row per dimension. A query adds up its
scores block of dimensions by block; before each block, candidates whose score
cannot reach the k-th best any more, even if the rest of both vectors pointed the
same way, are dropped and the survivors compacted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.session import ship_package

SCALE = 1024
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192
DIMENSIONS = 8  # in a block


def is_usable(column: str) -> Column:
    """Whether a vector has components and all are finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(column) > 0) & finite, F.lit(False))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding as doubles) that can be compared."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & is_usable("embedding"))


def _pack(batches):
    """One row for each block of vectors of the same length: their ids and
    their scaled components, all those of a dimension together."""
    for whole in batches:
        for start in range(0, whole.num_rows, CANDIDATE_BLOCK):
            batch = whole.slice(start, CANDIDATE_BLOCK)
            column = batch.column("embedding")
            ids, size = batch.column("vec_id").to_numpy(), np.diff(column.offsets.to_numpy())
            flat = np.floor(SCALE * column.flatten().to_numpy()).astype(np.int64)
            for d in np.unique(size):
                own = np.flatnonzero(size == d)
                at = (column.offsets.to_numpy()[:-1] - column.offsets.to_numpy()[0])[own]
                matrix = flat[at + np.arange(d)[:, None]]
                yield pa.record_batch({"dim": pa.array([d], pa.int32()), "ids": [ids[own].tobytes()], "components": [matrix.tobytes()]})


def best(query: np.ndarray, own: int, ids: np.ndarray, columns: np.ndarray, rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` candidates with the highest inner product
    with ``query`` (ties: smaller id), without those whose id is ``own``.
    ``rest`` has each candidate's length from each block of dimensions on."""
    alive = np.flatnonzero(ids != own)
    if len(alive) > k:
        # The bound to beat: the k-th best full score among those that begin well.
        begin = query[:DIMENSIONS] @ columns[:DIMENSIONS, alive]
        sample = alive[np.argpartition(-begin, k - 1)[: 4 * k]]
        floor = np.sort(query @ columns[:, sample])[-min(k, len(sample))]
    else:
        floor = np.iinfo(np.int64).min
    score = np.zeros(len(alive), np.int64)
    for block, d in enumerate(range(0, len(query), DIMENSIONS)):
        most = score + np.sqrt((query[d:].astype(float) ** 2).sum()) * rest[block, alive] * (1 + 1e-9) + 1
        keep = most >= floor
        alive, score = alive[keep], score[keep]
        score = score + query[d : d + DIMENSIONS] @ columns[d : d + DIMENSIONS, alive]
    order = np.lexsort((ids[alive], -score))[:k]
    return alive[order], score[order]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each distinct vec_id in ``queries``, the ``k`` rows of ``vectors``
    with the highest integer inner product: query_id, rank (from 1), vec_id and
    score; all of them if there are fewer. Components are scaled by SCALE and
    rounded down, and must then fit 31 bits.

    Rows with the query's own id are left out, vectors of another length never
    match, and vectors that are null or hold null or non-finite components take
    no part. Ties go to the smaller vec_id; repeated rows count as rows of their
    own. Other columns are ignored. Blocks of queries meet blocks of
    candidates; each pair of blocks passes on ``k`` rows per query.
    """
    ship_package(vectors.sparkSession)
    queries = usable(queries).dropDuplicates(["vec_id"])
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    scaled = F.transform("embedding", lambda x: F.floor(x * SCALE))
    asked = (
        queries.select(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block"), F.size("embedding").alias("dim"), F.struct("vec_id", scaled.alias("q")).alias("query"))
        .groupBy("block", "dim")
        .agg(F.collect_list("query").alias("queries"))
    )
    packed = usable(vectors).mapInArrow(_pack, "dim int, ids binary, components binary")
    pairs = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(asked, ["block", "dim"])

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                columns = np.frombuffer(row["components"], np.int64).reshape(row["dim"], -1)
                rest = np.stack([np.sqrt((columns[d:].astype(float) ** 2).sum(axis=0)) for d in range(0, row["dim"], DIMENSIONS)])
                found = [(q["vec_id"], *best(np.array(q["q"], np.int64), q["vec_id"], ids, columns, rest, k)) for q in row["queries"]]
                yield pa.record_batch(
                    {
                        "query_id": np.repeat([q for q, _, _ in found], [len(s) for _, _, s in found]).astype(np.int64),
                        "vec_id": ids[np.concatenate([at for _, at, _ in found]).astype(np.int64)],
                        "score": np.concatenate([s for _, _, s in found]).astype(np.int64),
                    }
                )

    found = pairs.select("dim", "ids", "components", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
