from pyspark.sql import functions as F

from airshed.operators.joins import join_small, measure, materialize


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_wide_lookups_are_not_broadcast(spark):
    big = spark.range(100).withColumnRenamed("id", "k")
    wide = spark.range(50).select(F.col("id").alias("k"), F.concat_ws("", *[F.sha2(F.concat("id", F.lit(i)), 512) for i in range(20)]).alias("text"))
    narrow = join_small(big, wide.select("k"), "k")
    assert "strategy=broadcast" in _plan(narrow)
    for bound in ({"max_bytes": 10_000}, {"max_rows": 49}):
        joined = join_small(big, wide, "k", **bound)
        assert "strategy=broadcast" not in _plan(joined)
        assert joined.where("text is not null").count() == 50


def test_measure_counts_rows_and_file_bytes(spark):
    rows, size = measure(materialize(spark.range(1000).repartition(3)))
    assert rows == 1000 and size > 1000
    assert measure(materialize(spark.range(0)))[0] == 0
