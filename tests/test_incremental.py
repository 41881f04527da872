"""The incremental cleaning stage against a full run over the same input."""

import pytest
from pyspark.sql import functions as F

from airshed.plans.incremental import ROWS_SCHEMA, IncrementalIngest
from airshed.plans.prepare import PrepareRun


def _listing(archive_files, readings, cutoff):
    """The listing as it stood at ``cutoff``: each file shows its latest landing so far."""
    landed = (
        readings.where(F.col("landed_at") <= F.lit(cutoff))
        .groupBy(F.col("source_file").alias("file_path"))
        .agg(F.max("landed_at").alias("_landed"))
    )
    has_rows = readings.select(F.col("source_file").alias("file_path")).distinct().withColumn("_rows", F.lit(True))
    lm = F.when(F.col("_rows"), F.col("_landed")).otherwise(
        F.when(F.col("last_modified") <= F.lit(cutoff), F.col("last_modified"))
    )
    return (
        archive_files.join(has_rows, "file_path", "left")
        .join(landed, "file_path", "left")
        .withColumn("last_modified", lm)
        .where(F.col("last_modified").isNotNull())
        .drop("_rows", "_landed")
    )


class _Stop(Exception):
    pass


def test_incremental_runs_match_a_full_run(spark, data_dir, tmp_path, monkeypatch):
    root = f"{data_dir}/sf0.001"
    readings = spark.read.parquet(f"{root}/readings.parquet")
    archive_files = spark.read.parquet(f"{root}/archive_files.parquet")
    stations = spark.read.parquet(f"{root}/stations.parquet")
    middle = archive_files.select(F.percentile_approx("last_modified", 0.5).alias("m")).first()["m"]
    last = archive_files.select(F.max("last_modified").alias("m")).first()["m"]
    store = str(tmp_path / "store")

    job = IncrementalIngest(spark, store)
    first = job.run(_listing(archive_files, readings, middle), readings.where(F.col("landed_at") <= middle), stations)
    assert first["committed"] and first["run"] == 1
    ledger = job.ledger()
    assert ledger.count() == first["n_changed"]
    assert ledger.where(F.col("last_modified").isNull()).count() == 0

    # Stop the second run just before it commits.
    original = IncrementalIngest._write

    def stop_at_commit(self, df, table, run):
        if table == "commits":
            raise _Stop()
        return original(self, df, table, run)

    monkeypatch.setattr(IncrementalIngest, "_write", stop_at_commit)
    with pytest.raises(_Stop):
        job.run(archive_files, readings, stations)
    monkeypatch.setattr(IncrementalIngest, "_write", original)

    # A new process sees run 1 as the last commit and redoes only what run 1 had not.
    again = IncrementalIngest(spark, store)
    assert again.committed_run() == 1
    second = again.run(archive_files, readings, stations)
    assert second["run"] == 2 and second["n_changed"] == first_uncommitted(archive_files, ledger, again)

    # Nothing has changed since: no file is processed and no run is added.
    third = again.run(archive_files, readings, stations)
    assert not third["committed"] and third["n_changed"] == 0 and again.committed_run() == 2

    full = PrepareRun(spark, root, out_dir=str(tmp_path / "full")).hourly

    def check_table():
        got = again.table()
        assert got.count() == full.count()
        assert got.exceptAll(full.select(*got.columns)).count() == 0
        assert full.select(*got.columns).exceptAll(got).count() == 0

    check_table()

    # Compaction keeps the table and the ledger, and later runs read only what it wrote.
    ledger = again.ledger().drop("rows_run").collect()
    assert again.compact() == 3 and again.first_run() == 3
    check_table()
    assert sorted(again.ledger().drop("rows_run").collect()) == sorted(ledger)
    assert {f.split("/run=")[1][0] for f in again._read_all("rows", ROWS_SCHEMA).inputFiles()} == {"3"}
    assert again._runs("rows") == [1, 3]  # run 2 was this job's own and is gone
    later = F.col("last_modified") + F.expr("INTERVAL 1 SECOND")
    one = again.ledger().orderBy("file_path").first()["file_path"]
    touched = archive_files.withColumn("last_modified", F.when(F.col("file_path") == one, later).otherwise(F.col("last_modified")))
    assert again.run(touched, readings, stations)["n_changed"] == 1
    check_table()


def first_uncommitted(archive_files, first_ledger, job):
    """Files in the final ledger that run 1 had not recorded at their final last_modified."""
    return job.ledger().join(first_ledger, ["file_path", "last_modified"], "left_anti").count()


def test_one_changed_file_reads_few_buckets(spark, data_dir, tmp_path, monkeypatch):
    root = f"{data_dir}/sf0.001"
    readings = spark.read.parquet(f"{root}/readings.parquet")
    archive_files = spark.read.parquet(f"{root}/archive_files.parquet")
    stations = spark.read.parquet(f"{root}/stations.parquet")
    job = IncrementalIngest(spark, str(tmp_path / "store"))
    job.run(archive_files, readings, stations)
    before = job.table()
    expected = before.collect()

    # The same file lands again a second later with the same rows.
    one = job.ledger().orderBy("file_path").first()["file_path"]
    later = F.col("last_modified") + F.expr("INTERVAL 1 SECOND")
    listing = archive_files.withColumn(
        "last_modified", F.when(F.col("file_path") == one, later).otherwise(F.col("last_modified"))
    )
    relanded = readings.where(F.col("source_file") == one).withColumn(
        "landed_at", F.col("landed_at") + F.expr("INTERVAL 1 SECOND")
    )
    read = []
    original = IncrementalIngest._rows_in

    def recording(self, buckets):
        read.append(list(buckets))
        return original(self, buckets)

    monkeypatch.setattr(IncrementalIngest, "_rows_in", recording)
    out = job.run(listing, readings.unionByName(relanded), stations)
    assert out["committed"] and out["n_changed"] == 1
    assert read and all(len(b) <= 8 for b in read)
    snapshot = spark.createDataFrame(expected, before.schema)
    after = job.table()
    assert after.count() == snapshot.count()
    assert after.exceptAll(snapshot).count() == 0 and snapshot.exceptAll(after).count() == 0
