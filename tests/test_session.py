"""Session settings of the jobs."""

from pyspark.sql import functions as F

from airshed.session import apply_job_conf, conf_value


def test_tasks_take_small_shares_of_a_shuffle(spark):
    """About 60 MB of shuffled rows go to more tasks than there are cores."""
    apply_job_conf(spark)
    rows = spark.range(2_000_000).select("id", *[F.rand(i).alias(f"r{i}") for i in range(3)])
    with conf_value(spark, "spark.sql.shuffle.partitions", "32"):
        dealt = rows.repartition("id").withColumn("task", F.spark_partition_id())
        tasks = dealt.agg(F.count_distinct("task"), F.max("r0"), F.max("r1"), F.max("r2")).first()[0]
    assert tasks >= 8
