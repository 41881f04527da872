"""Text quality from the perplexity of a Kneser-Ney n-gram model.

The model is learned from trusted texts: byte n-grams of order ``ORDER`` with
interpolated modified Kneser-Ney smoothing. Its counts are tables, and the
probability of every n-gram of the corpus comes from joins with them. Documents
are scored against one shard of these probabilities after another, and kept if
their perplexity is within what trusted texts of their language show. The
perplexity of short texts varies more, so they are allowed more.

An n-gram is held as a number: its bytes, the last one lowest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.hashing import blocks, text_bytes
from airshed.operators.joins import join_small
from airshed.session import shared_dir, ship_package

ORDER = 5

#: N-grams whose probabilities a task holds at a time (12 bytes each).
SHARD_GRAMS = 4_000_000

#: Texts are judged as if so many bytes of typical text followed them.
TYPICAL_BYTES = 200

#: Bytes of text whose n-grams are counted together.
COUNTED_BYTES = 8 << 20


def ngrams(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte. Before a text stand zero bytes."""
    grams = data.astype(np.int64)
    place = np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))
    for back in range(1, ORDER):
        grams[back:] |= np.where(place[back:] >= back, data[:-back].astype(np.int64) << 8 * back, 0)
    return grams


def _count(batches):
    """(gram, n, trusted): how often each n-gram occurs, in all and in trusted texts."""
    for whole in batches:
        for batch in blocks(whole, "text", COUNTED_BYTES):
            data, starts = text_bytes(batch.column("text"))
            trusted = np.repeat(batch.column("trusted").to_numpy(zero_copy_only=False), np.diff(starts))
            keys, n = np.unique(ngrams(data, starts) << 1 | trusted, return_counts=True)
            yield pa.record_batch({"gram": keys >> 1, "n": n, "trusted": np.where(keys & 1, n, 0)})


def _discount(count: Column, d: list[float]) -> Column:
    return F.when(count >= 3, d[2]).when(count == 2, d[1]).when(count == 1, d[0]).otherwise(0.0)


def _discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney takes off n-grams seen once, twice, and more often."""
    n = [0.0] * 5
    for seen, rows in counts.where("c <= 4").groupBy("c").count().collect():
        n[seen] = rows
    if not n[1] or not n[2]:
        return [0.5, 0.5, 0.5]
    y = n[1] / (n[1] + 2 * n[2])
    return [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 0.1) if n[k] else 0.5 for k in (1, 2, 3)]


def probabilities(grams: DataFrame) -> DataFrame:
    """gram and p for every row of ``grams`` (gram, trusted), where p is the
    probability of its last byte after the others, learned from ``trusted``."""
    counts = [grams.where("trusted > 0").select("gram", F.col("trusted").alias("c"))]
    wanted = [grams.select("gram")]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1)).alias("gram")
        counts.insert(0, counts[0].groupBy(shorter).agg(F.count("*").alias("c")).checkpoint())
        wanted.insert(0, wanted[0].select(shorter).distinct().checkpoint())
    lower = None
    for order, (seen, asked) in enumerate(zip(counts, wanted), 1):
        d = _discounts(seen)
        context = F.shiftright("gram", 8).alias("context")
        contexts = seen.groupBy(context).agg(F.sum("c").alias("total"), F.sum(_discount(F.col("c"), d)).alias("taken"))
        asked = asked.withColumn("context", context).withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1)))
        rows = asked.join(seen, "gram", "left").join(contexts, "context", "left")
        rows = rows.withColumn("lower", F.lit(1 / 256)) if lower is None else rows.join(lower.toDF("shorter", "lower"), "shorter")
        own = (F.coalesce("c", F.lit(0)) - _discount(F.coalesce("c", F.lit(0)), d) + F.col("taken") * F.col("lower")) / F.col("total")
        lower = rows.select("gram", F.coalesce(own, "lower").alias("p")).checkpoint()
    return lower


def perplexities(docs: DataFrame, probability: DataFrame) -> DataFrame:
    """Adds bytes and perplexity to ``docs`` (doc_id, lang, text, trusted), without
    the text. Perplexity is null for texts without bytes."""
    sc = docs.sparkSession.sparkContext
    shards = max(1, -(-probability.count() // SHARD_GRAMS))
    scored = []
    for shard in range(shards):
        own = probability.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == shard).select("gram", F.log("p").cast("float").alias("log")).toArrow()
        order = np.argsort(own.column("gram").to_numpy())
        table = sc.broadcast((own.column("gram").to_numpy()[order], own.column("log").to_numpy()[order]))

        def score(batches, table=table):
            keys, logs = table.value
            for whole in batches:
                for batch in blocks(whole, "text"):
                    data, starts = text_bytes(batch.column("text"))
                    grams = ngrams(data, starts)
                    at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
                    sums = np.append(0, np.cumsum(np.where(keys[at] == grams, logs[at], 0), dtype=float))
                    rest = [batch.column(c) for c in ("row", "doc_id", "lang", "trusted")]
                    yield pa.RecordBatch.from_arrays([*rest, pa.array(np.diff(sums[starts])), pa.array(np.diff(starts))], names=["row", "doc_id", "lang", "trusted", "log", "bytes"])

        rows = docs.select(F.xxhash64("doc_id", "lang", "text").alias("row"), "doc_id", "lang", "trusted", "text")
        scored.append(rows.mapInArrow(score, "row long, doc_id long, lang string, trusted boolean, log double, bytes long"))
    both = scored[0]
    for more in scored[1:]:
        both = both.unionAll(more)
    sums = both.groupBy("row", "doc_id", "lang", "trusted").agg(F.sum("log").alias("log"), F.sum("bytes").alias("bytes"), (F.count("*") / shards).cast("int").alias("copies"))
    value = F.when(F.col("bytes") > 0, F.exp(-F.col("log") * shards / F.col("bytes")))
    return sums.withColumn("perplexity", value).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "lang", "trusted", "bytes", "perplexity")


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Whether each document reads like trusted text.

    ``docs`` has doc_id, text and lang; ``trusted`` has the doc_id of trusted
    documents. Returns one row per row of ``docs``: doc_id, lang, perplexity,
    threshold (the perplexity that a share ``quantile`` of trusted texts in the
    language that the model has not seen, or of all of them if it has none, would
    keep to at this length) and kept. A null or empty text has a null perplexity
    and is not kept. Documents of a null language form one of their own.
    Without trusted texts nothing is kept. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared_dir(docs.sparkSession)
    # One in five trusted texts is not learned from; they show what unseen good text scores.
    marks = trusted.where("doc_id is not null").select("doc_id").distinct().withColumn("learned", F.pmod(F.xxhash64("doc_id"), F.lit(5)) != 0)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    docs = join_small(docs, marks, "doc_id").withColumn("trusted", F.coalesce(~F.col("learned"), F.lit(False)))
    counts = docs.select("text", F.coalesce("learned", F.lit(False)).alias("trusted")).mapInArrow(_count, "gram long, n long, trusted long")
    grams = counts.groupBy("gram").agg(F.sum("trusted").alias("trusted")).checkpoint()
    scores = perplexities(docs, probabilities(grams)).checkpoint()
    known = scores.where("trusted and perplexity is not null")
    same, share = F.col("lang").eqNullSafe(F.col("of")), F.col("bytes") / (F.col("bytes") + TYPICAL_BYTES)
    typical = F.percentile_approx("perplexity", 0.5, 10_000).alias("typical")
    limit = F.percentile_approx(F.log(F.col("perplexity") / F.col("typical")) * share, quantile, 10_000).alias("limit")
    known = known.join(known.groupBy(F.col("lang").alias("of")).agg(typical), same)
    overall = known.agg(typical, limit).first()
    rows = scores.join(known.groupBy("of", "typical").agg(limit), same, "left")
    typical, limit = (F.coalesce(c, F.lit(overall[c]).cast("double")) for c in ("typical", "limit"))
    rows = rows.withColumn("threshold", F.when(F.col("bytes") > 0, typical * F.exp(limit / share)))
    return rows.select("doc_id", "lang", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, judged by those labelled as good."""
    trusted = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1")
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"), trusted)
