"""Shuffled data is dealt into tasks of bounded size, whatever the number of cores."""

from __future__ import annotations

from pyspark.sql import functions as F

from martforge.session import apply_recommended_conf
from martforge.sources.parquet import write_table
from martforge.sources.tables import load_tables


def test_tasks_after_a_shuffle_are_bounded_by_size(spark):
    session = spark.newSession()
    apply_recommended_conf(session)
    # 64 bytes a row that don't compress: about 64 MB.
    rows = session.range(1_000_000).select("id", *[F.xxhash64("id", F.lit(i)).alias(f"h{i}") for i in range(7)])
    dealt = rows.repartition("id").withColumn("task", F.spark_partition_id())
    tasks = dealt.groupBy("task").agg(*[F.max(f"h{i}") for i in range(7)]).collect()
    assert len(tasks) >= 12


def test_tasks_that_read_files_are_bounded_by_size(spark, tmp_path):
    session = spark.newSession()
    apply_recommended_conf(session)
    # 8 bytes a row that don't compress: about 96 MB.
    session.range(12_000_000).select(F.xxhash64("id").alias("h")).coalesce(4).write.parquet(f"{tmp_path}/rows")
    assert session.read.parquet(f"{tmp_path}/rows").rdd.getNumPartitions() >= 6


def test_opening_tables_sets_the_session_up(spark, tmp_path):
    session = spark.newSession()
    session.range(3).write.parquet(f"{tmp_path}/products.parquet")
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "7")
    load_tables(session, str(tmp_path), ["products"])
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "4m"
    assert session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "7"


def test_stored_tables_are_compressed_well(spark, tmp_path):
    session = spark.newSession()
    session.range(9).write.parquet(f"{tmp_path}/products.parquet")
    write_table(load_tables(session, str(tmp_path), ["products"])["products"], f"{tmp_path}/copy")
    stored = [file.name for file in (tmp_path / "copy").glob("*.parquet")]
    assert stored and all(name.endswith(".zstd.parquet") for name in stored)
