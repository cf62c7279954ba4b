"""How stored tables are dealt out to tasks."""

from pyspark.sql import functions as F

from fixtures import written_tables
from roastery.jobs import constraint_violations, pipeline
from roastery.session import apply_scale_settings


def test_a_task_reads_a_bounded_share_of_a_table(spark, scratch):
    # Random numbers don't compress, so this file has 40 MB, in row groups of 4 MB.
    spark.range(0, 5_000_000, 1, 1).select(F.rand(1).alias("x")).write.option("parquet.block.size", 4 << 20).mode("overwrite").parquet(scratch)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        apply_scale_settings(spark)
        assert spark.read.parquet(scratch).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_a_large_shuffle_is_dealt_to_more_tasks_than_a_small_one(spark):
    apply_scale_settings(spark)
    # Random numbers don't compress: some 130 MB are shuffled here, and 16 MB go to a task.
    large = spark.range(0, 8_000_000, 1, 4).select("id", F.rand(1).alias("x")).repartition("id")
    assert large.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.range(100).repartition("id").rdd.getNumPartitions() == 1


def test_shuffles_of_larger_tables_start_with_more_partitions(spark, scratch):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    folder = written_tables(spark, scratch)
    pipeline(spark, folder)
    assert int(spark.conf.get(key)) == 200
    with open(f"{folder}/sale_records.parquet/part-large.parquet", "wb") as f:
        f.truncate(4 << 30)  # made up for the test: 4 GB that take no room on disk
    try:
        pipeline(spark, folder)
        assert int(spark.conf.get(key)) == 1024
    finally:
        apply_scale_settings(spark)


def test_constraints_are_checked_under_the_scale_settings(spark, scratch):
    folder = written_tables(spark, scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 128 << 20)
    try:
        constraint_violations(spark, folder)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(16 << 20)
    finally:
        apply_scale_settings(spark)
