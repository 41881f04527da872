"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects: UTC session clock (local times are kept as
# TIMESTAMP_NTZ and never pass through it), adaptive execution with skew
# handling, and Arrow for the model stages. Shuffled rows compress well, so a
# partition of the default 64 MB can take gigabytes when a task sorts it.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
}


def local_session(app: str = "airshed", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session,
    and make this package importable in the session's Python workers."""
    for k, v in JOB_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # a static setting on a shared session stays as it is
            pass
    ship_package(spark)


@contextmanager
def conf_value(spark: SparkSession, key: str, value: str):
    """A session setting that holds within a ``with`` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per Spark application, as
    ``--py-files`` would, so that model stages can run in Python workers."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="airshed-pyfiles-")
    archive = os.path.join(folder, "airshed.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session. Only a local session without one gets its own
    fresh folder; on a cluster the setting must be given.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="airshed-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """Stable output folder of one job inside the shared folder.

    A rerun of the job writes to the same place and replaces its tables.
    """
    return f"{shared_dir(spark)}/airshed/{job}"


def run_id() -> str:
    """A fresh id for a versioned artifact or a scratch table."""
    return uuid.uuid4().hex[:12]
