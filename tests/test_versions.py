"""Tables that are replaced at one stroke: stopped jobs, readers in between, concurrent jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge.plans import refresh
from martforge.plans.refresh import build_mart, extend_stored_cities, read_mart, write_mart
from martforge.plans.star import StarOptions
from martforge.sources.versions import StaleVersion, manifest_numbers, open_table, publish, unused_folders
from tests.conftest import as_multiset, data_dir

OPTIONS = StarOptions(load_date="2025-01-01")


def contents(tables):
    return {name: as_multiset(df.collect()) for name, df in tables.items()}


@pytest.fixture()
def mart(spark, tmp_path):
    root = str(tmp_path / "mart")
    build_mart(spark, data_dir("sf0.001"), root, OPTIONS)
    return root


@pytest.mark.parametrize("stopped_at", ["dim_status", "dim_time", "fact_sales"])
def test_stop_at_any_table_leaves_the_old_mart(spark, mart, monkeypatch, stopped_at):
    before = contents(read_mart(spark, mart))

    def write(df, path, **options):
        if stopped_at in path:
            # The job dies while it is writing, after some rows.
            df = df.withColumn("broken", F.when(F.rand() < 2, F.raise_error(F.lit("stopped"))).cast("int"))
        return write_table(df, path, **options)

    write_table = refresh.write_table
    monkeypatch.setattr(refresh, "write_table", write)
    with pytest.raises(Exception, match="stopped"):
        build_mart(spark, data_dir("odd"), mart, OPTIONS, parallel_writes=1)
    assert contents(read_mart(spark, mart)) == before
    assert len(unused_folders(spark, mart)) == 1


def test_readers_keep_what_they_opened(spark, mart):
    opened = read_mart(spark, mart)
    before = contents(opened)
    folders = write_mart(spark, data_dir("odd"), mart, OPTIONS)
    assert contents(read_mart(spark, mart)) == before
    publish(spark, mart, folders)
    assert contents(opened) == before != contents(read_mart(spark, mart))


def test_a_failed_extension_keeps_every_city_key(spark, mart):
    keys = as_multiset(open_table(spark, mart, "dim_city").collect())
    customers = spark.createDataFrame([("Newtown", "OH")], "customer_city string, customer_state string")
    # Made-up failure: reading the new customers breaks while the new dimension is built.
    broken = customers.withColumn("customer_city", F.raise_error(F.lit("no such block")).cast("string"))
    with pytest.raises(Exception, match="no such block"):
        extend_stored_cities(spark, mart, broken)
    assert as_multiset(open_table(spark, mart, "dim_city").collect()) == keys
    extend_stored_cities(spark, mart, customers)
    added = as_multiset(open_table(spark, mart, "dim_city").collect()) - keys
    assert list(added) == [("Newtown", "OH", sum(keys.values()) + 1)]


def test_a_second_job_notices_the_first(spark, tmp_path):
    root = str(tmp_path)
    assert manifest_numbers(spark, root) == []
    with pytest.raises(KeyError):
        open_table(spark, root, "t")
    spark.range(3).write.parquet(f"{root}/versions/a/t.parquet")
    spark.range(4).write.parquet(f"{root}/versions/b/t.parquet")
    assert publish(spark, root, {"t": f"{root}/versions/a/t.parquet"}, after=0) == 1
    with pytest.raises(StaleVersion):
        publish(spark, root, {"t": f"{root}/versions/b/t.parquet"}, after=0)
    assert open_table(spark, root, "t").count() == 3
    publish(spark, root, {"t": ["versions/a/t.parquet", "versions/b/t.parquet"]}, after=1)
    assert open_table(spark, root, "t").count() == 7 and open_table(spark, root, "t", 1).count() == 3
    assert unused_folders(spark, root) == []
