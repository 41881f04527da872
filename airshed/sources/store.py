"""Persisted tables and model artifacts.

Every stage boundary of the jobs is a Parquet table: it cuts the lineage
(so a lost executor re-runs one stage, not the whole job) and fixes values
such as averaged coordinates once, so later stages all see the same keys.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession

from airshed.session import run_id


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` replacing the previous run, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def new_version(root: str) -> str:
    """Folder of a new artifact version; older versions are never touched."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/v={stamp}-{run_id()}"


def save_artifacts(spark: SparkSession, root: str, tables: dict[str, DataFrame], meta: dict) -> str:
    """Write one versioned artifact set: several small tables and a metadata row."""
    version = new_version(root)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{version}/{name}")
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string").write.mode(
        "errorifexists"
    ).json(f"{version}/_meta")
    return version


def load_artifacts(spark: SparkSession, version: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{version}/{name}") for name in names}


def load_meta(spark: SparkSession, version: str) -> dict:
    """What ``save_artifacts`` recorded about a version."""
    return json.loads(spark.read.schema("meta string").json(f"{version}/_meta").first()["meta"])


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete artifact version under ``root``, if any."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = []
    for status in fs.listStatus(path):
        child = status.getPath()
        if child.getName().startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_meta")):
            done.append(child.toString())
    return sorted(done)[-1] if done else None
