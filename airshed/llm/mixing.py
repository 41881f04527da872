"""Mixing sources to target weights by weighted sampling without replacement.

Each source has a target number of words. Where the target is larger than the
source, complete epochs over all of its documents come first; what is left of
the target is filled by Efraimidis-Spirakis sampling: a document's key is an
exponential variate divided by its quality weight, and documents are taken in
the order of their keys until the word budget is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.text import count_words
from airshed.operators.joins import join_small
from airshed.session import shared_dir

#: ASCII white space, which separates words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Documents in one slice of a source whose keys are sorted together.
SLICE_ROWS = 512

#: Targets of up to so many sources are sent to every task.
MOST_SOURCES = 100_000

#: Further passes that fill the gap a document too large for it has left.
FILL_PASSES = 4


def quality_weights(labels: DataFrame) -> DataFrame:
    """One sampling weight per labelled document: 2 for good ones, 0.5 for
    poor ones. A document labelled both ways, or with a null, counts as poor
    or as unlabelled."""
    low = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("doc_id is not null")
    return low.select("doc_id", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0).alias("weight"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each source's target: ``share`` of all words, split by weight, with no
    source above ``most`` times its own size and the excess shared out anew.

    ``sizes`` has one row per source (source, source_size, n_docs). The
    weights repeat over the sources in code point order, null last. In order of
    the words a unit of weight may get before the source is full, sources are
    full up to some point; the others share what those leave.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    cap = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(cap / F.col("w"), "stratum")
    every = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("w").over(
        filling.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        sizes.withColumn("stratum", F.row_number().over(ordered))
        .withColumn("w", F.element_at(table, (F.col("stratum") - 1) % len(weights) + 1))
        .withColumn("cap", cap)
        .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("full", F.col("cap") / F.col("w") <= level)
        .withColumn("left", F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(every), F.lit(0.0)))
        .withColumn("open", F.sum(F.when(~F.col("full"), F.col("w"))).over(every))
        .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("left") * F.col("w") / F.col("open")))
        .select("source", "stratum", "source_size", "n_docs", "target")
    )


def _running_size(rows: DataFrame, wanted: Column) -> DataFrame:
    """Adds ``upto``: the words of the wanted documents of the same source with
    a key up to the row's own. Keys are sorted within slices of a source,
    whose sums are carried forward, so no task sorts a whole source."""
    rows = rows.withColumn("part", F.when(wanted, F.col("size")).otherwise(0))
    sums = rows.groupBy("stratum", "slice").agg(F.sum("part").alias("slice_size"))
    earlier = Window.partitionBy("stratum").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("stratum", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("stratum", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(sums, ["stratum", "slice"]).withColumn("upto", F.col("before") + F.sum("part").over(inside)).drop("part", "before")


def mix_sources(
    docs: DataFrame,
    quality: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, text and source; ``quality`` has one positive weight
    per doc_id (others weigh 1). Returns one row per row of ``docs``:
    doc_id, row (a hash of doc_id, source and text), source, size (words; null text: 0), source_size, target,
    times (0 or more) and taken (= size x times). Keys come from a hash of the
    document, so a rerun takes the same ones. Repeated rows are documents of
    their own with tied keys; documents without words cost nothing and are taken
    with complete epochs only. An empty table gives an empty mix. Columns other
    than these three are ignored.
    """
    shared_dir(docs.sparkSession)
    uniform = (F.xxhash64(F.lit(seed), "row").bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
    rows = (
        docs.select("doc_id", "source", count_words(F.col("text"), WHITE_SPACE).alias("size"), F.xxhash64("doc_id", "source", "text").alias("row"))
        .join(quality.select("doc_id", "weight"), "doc_id", "left")
        .withColumn("key", -F.log(uniform) / F.coalesce("weight", F.lit(1.0)))
        .drop("weight")
        .checkpoint()
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes, weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    slices = F.ceil(F.col("n_docs") / SLICE_ROWS)
    targets = targets.withColumn("epochs", epochs).withColumn("gap", F.col("target") - F.col("epochs") * F.col("source_size"))
    # Joined to a copy of the few sources, no task has to take in all rows of one.
    few = targets.count() <= MOST_SOURCES
    per_source = lambda table: F.broadcast(table) if few else table
    rows = (
        rows.join(per_source(targets), rows["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * slices))
        .withColumn("extra", F.lit(False))
    )
    for _ in range(FILL_PASSES):
        wanted = ~F.col("extra") & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
        rows = _running_size(rows, wanted).withColumn("now", wanted & (F.col("upto") <= F.col("gap"))).checkpoint()
        filled = rows.groupBy("stratum").agg(F.sum(F.when(F.col("now"), F.col("size")).otherwise(0)).alias("filled"))
        rows = (
            rows.join(per_source(filled), "stratum")
            .withColumn("gap", F.col("gap") - F.col("filled"))
            .withColumn("extra", F.col("extra") | F.col("now"))
            .drop("filled", "now", "upto")
        )
    # One more document may come nearer to the target than the gap it closes.
    off = F.when(~F.col("extra") & (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")), F.abs(F.col("size") - F.col("gap")))
    rank = F.when(off.isNotNull(), F.struct(off.alias("off"), "key", "doc_id"))
    last = rows.groupBy("stratum").agg(F.min(rank).alias("last"))
    rows = rows.join(per_source(last), "stratum").withColumn("extra", F.col("extra") | F.coalesce(rank == F.col("last"), F.lit(False)))
    times = (F.col("epochs") + F.col("extra").cast("int")).cast("int")
    return rows.select(
        "doc_id", "row", "source", "size", "source_size", "target", times.alias("times"), (F.col("size") * times).alias("taken")
    )


def take_mix(docs: DataFrame, quality: DataFrame) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as it is taken.

    All columns pass through, whatever their names. Documents with a null id, text or
    source are mixed like others. An empty table stays empty.
    """
    mix = mix_sources(docs, quality).groupBy(F.col("row").alias("_mix_row")).agg(F.max("times").alias("_mix_times")).where("_mix_times > 0")
    taken = join_small(docs.withColumn("_mix_row", F.xxhash64("doc_id", "source", "text")), mix, "_mix_row", "inner")
    return taken.withColumn("_mix_times", F.explode(F.sequence(F.lit(1), "_mix_times"))).select(*docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix over all documents, good documents preferred."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    quality = quality_weights(spark.read.parquet(f"{root}/labels.parquet"))
    return mix_sources(docs, quality).select("doc_id", "size", "source_size", "target", "taken")
