"""Storage helpers: typed read-back, root overlap checks, views."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import types as T

from martforge.sources import check_disjoint_roots, read_table, register_views, sql, write_table


def test_partitioned_read_back_keeps_types_and_order(spark):
    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("part", T.LongType()),
        T.StructField("name", T.StringType()),
    ])
    df = spark.createDataFrame([(1, 10, "a"), (2, 20, None), (3, 10, "c")], schema)
    path = tempfile.mkdtemp(prefix="martforge-sources-") + "/t"
    write_table(df, path, partition_by=["part"])
    back = read_table(spark, path, schema=schema)
    assert back.schema.fieldNames() == ["id", "part", "name"]
    assert [f.dataType for f in back.schema] == [T.LongType(), T.LongType(), T.StringType()]
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == [(1, 10, "a"), (2, 20, None), (3, 10, "c")]


def test_overlap_check_ignores_uri_prefix_and_slashes(spark):
    with pytest.raises(ValueError):
        check_disjoint_roots(spark, "file:///data/mart", "/data/mart/staging/")
    check_disjoint_roots(spark, "/data/mart", "/data/marts", "/data/staging")


def test_views_are_registered_under_a_prefix(spark):
    df = spark.createDataFrame([(1,)], "x long")
    names = register_views({"numbers": df}, prefix="mf_test_")
    assert names == {"numbers": "mf_test_numbers"}
    assert sql(spark, "SELECT sum(x) AS s FROM {numbers}", **names).first().s == 1


def test_replacing_a_partitioned_table_drops_old_partitions(spark):
    path = tempfile.mkdtemp(prefix="martforge-sources-") + "/t"
    write_table(spark.createDataFrame([(1, 10), (2, 20)], "id long, part long"), path, partition_by=["part"])
    saved = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(spark.createDataFrame([(3, 30)], "id long, part long"), path, partition_by=["part"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", saved)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, 30)]
