"""Prepares a text corpus for training: drops toxic documents and those without
a language, keeps one of each group of near copies, mixes the sources and encodes
the texts.

Every stage takes (spark, docs, root), where ``root`` holds the labels, and returns
a DataFrame. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.bpe import round_trip
from airshed.llm.jaccard import keep_one_of_each
from airshed.llm.languages import UNKNOWN, identify_languages, train_languages
from airshed.llm.mixing import quality_weights, take_mix
from airshed.llm.toxicity import score_toxicity, train_toxicity
from airshed.operators.joins import materialize

#: Documents with this toxicity or more are dropped.
MOST_TOXICITY = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    model = train_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"), F.lit(True))
    return score_toxicity(docs, model).where(F.col("toxicity") < MOST_TOXICITY).select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    # Without any known language to learn from, texts with letters stay.
    known = (F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")
    return identify_languages(docs, train_languages(docs)).where(known).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return take_mix(docs, quality_weights(spark.read.parquet(f"{root}/labels.parquet")))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return round_trip(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_copies", drop_near_copies),
    ("source_mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents. Each stage's result is written to the
    shared folder, so a lost executor never repeats an earlier stage."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
