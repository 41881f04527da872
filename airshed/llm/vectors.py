"""Near-duplicate vectors: small-world graphs per shard, every shard searched.

Only vectors with the same label are compared. Exact copies are collapsed first.
Each label's vectors are dealt over shards of bounded size; each shard gets a
graph, and the vectors of every shard are searched in the graphs of all shards,
each pair of shards once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.components import LINKS, grouped, summarise
from airshed.llm.hnsw import Graph
from airshed.llm.topk import is_usable
from airshed.session import shared_dir, ship_package

SHARD_ROWS = 4096

_SHARD = "label int, shard int, dim int, ids binary, copies binary, vectors binary, links array<binary>, entries array<binary>"


def _build(table: pa.Table) -> pa.Table:
    """One shard's vectors and graph, packed into a row for each vector length."""
    column = table.column("embedding").combine_chunks()
    size, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    starts = np.cumsum(size) - size
    rows = []
    for dim in np.unique(size):
        own = np.flatnonzero(size == dim)
        vectors = flat[starts[own][:, None] + np.arange(dim)]
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        graph = Graph.build(vectors)
        rows.append(
            {
                "label": table.column("label")[0].as_py(),
                "shard": table.column("shard")[0].as_py(),
                "dim": int(dim),
                "ids": table.column("id").to_numpy()[own].tobytes(),
                "copies": table.column("copies").to_numpy()[own].tobytes(),
                "vectors": vectors.tobytes(),
                "links": [layer.links.tobytes() for layer in graph.layers],
                "entries": [layer.entries.astype(np.int64).tobytes() for layer in graph.layers],
            }
        )
    kinds = {"label": pa.int32(), "shard": pa.int32(), "dim": pa.int32(), "ids": pa.binary(), "copies": pa.binary(), "vectors": pa.binary()}
    return pa.Table.from_pylist(rows, pa.schema([*kinds.items(), ("links", pa.list_(pa.binary())), ("entries", pa.list_(pa.binary()))]))


def near_duplicates(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors with the same label and a cosine of ``least`` or more.

    Returns one row per row of ``embeddings`` (vec_id, embedding, label):
    vec_id, n_links (other rows linked directly), component_id (the smallest
    vec_id reachable by links) and kept (whether that is the row's own). A null
    label or vec_id, a null, empty or zero vector, and one with null or non-finite
    components link with nothing, and neither do vectors of different length.
    Repeated rows are linked as copies. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    shared_dir(spark)

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                unpack = lambda name, kind=np.int64: np.frombuffer(row[name], kind)
                vectors = unpack("vectors", float).reshape(-1, row["dim"])
                links = [np.frombuffer(x, np.int32).reshape(len(vectors), -1) for x in row["links"]]
                graph = Graph(vectors, links, [np.frombuffer(x, np.int64) for x in row["entries"]])
                asked = unpack("asked", float).reshape(-1, row["dim"])
                left, right = graph.within(asked, least)
                if row["same"]:
                    low, high = np.minimum(left, right), np.maximum(left, right)
                    pairs = np.unique(low[low < high] * len(vectors) + high[low < high])
                    left, right = pairs // len(vectors), pairs % len(vectors)
                    yield summarise(left, right, unpack("ids"), unpack("copies"))
                else:
                    ids, copies = (np.concatenate([unpack(f"asked_{x}"), unpack(x)]) for x in ("ids", "copies"))
                    yield summarise(left, right + len(asked), ids, copies)

    usable = is_usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    embeddings = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("int").alias("label"))
    embeddings = embeddings.withColumn("usable", F.coalesce(usable & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = embeddings.where("usable").withColumn("key", F.xxhash64("label", "embedding"))
    distinct = rows.groupBy("key", "label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    shards = distinct.groupBy("label").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("n"))
    dealt = distinct.join(shards, "label").withColumn("shard", F.pmod(F.xxhash64("id"), "n").cast("int"))
    graphs = dealt.select("label", "shard", "id", "copies", "embedding").groupBy("label", "shard").applyInArrow(_build, _SHARD).checkpoint()
    asked = graphs.select("label", "dim", F.col("shard").alias("from"), F.col("ids").alias("asked_ids"), F.col("copies").alias("asked_copies"), F.col("vectors").alias("asked"))
    pairs = graphs.join(asked, ["label", "dim"]).where("from <= shard").withColumn("same", F.expr("from = shard")).drop("from")
    links = pairs.repartition(spark.sparkContext.defaultParallelism * 2).mapInArrow(search, LINKS)
    found = grouped(distinct.select("key", "id", "copies"), links)
    linked = rows.join(found, "key").select("vec_id", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id"))
    alone = embeddings.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all vectors."""
    return near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
