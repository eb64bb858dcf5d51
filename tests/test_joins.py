"""Lookup joins give plain-join results on every path: broadcast, shuffled, and hot keys split."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martforge.operators.joins import JoinPolicy, hot_keys, lookup_join, may_broadcast, salted_join, sub_keys
from martforge.plans import relations as rel
from martforge.plans.sql import reference_sql
from martforge.sources.tables import load_tables
from tests.conftest import assert_same_rows, data_dir, duck_over


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key 1 holds a third of the large side; key 4 has no lookup row; key None never matches.
    big = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else (i % 7) + 1 if i % 11 else None) for i in range(3000)], "row_id long, k long"
    )
    small = spark.createDataFrame(
        [(1, "one"), (2, "two"), (2, "two again"), (3, "three"), (5, "five"), (6, "six"), (7, "seven"), (8, "eight")],
        "key long, label string",
    )
    return big, small


def test_hot_keys_finds_the_third(skewed):
    big, _ = skewed
    assert hot_keys(big, "k", min_share=0.2, min_rows=100).keys() == {1}
    assert hot_keys(big, "k", min_share=0.2) == {}  # too few rows to be worth splitting


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_salted_join_equals_plain_join(skewed, how):
    big, small = skewed
    plain = big.join(small, big["k"] == small["key"], how)
    salted = salted_join(big, small, "k", "key", hot={1: 0.3, 2: 0.1}, how=how, salt_buckets=5)
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))


@pytest.mark.parametrize("limit", [0, 10_000])
def test_lookup_join_paths_agree(skewed, limit):
    big, small = skewed
    policy = JoinPolicy(max_broadcast_rows=limit, hot_share=0.2, min_hot_rows=100)
    got = lookup_join(big, small, ["k"], ["key"], policy=policy)
    plain = big.join(small, big["k"] == small["key"])
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.collect()))


def test_null_safe_lookup_matches_null(spark):
    big = spark.createDataFrame([(1, None), (2, "A")], "id long, s string")
    small = spark.createDataFrame([(None, 10), ("A", 20)], "name string, sid long")
    policy = JoinPolicy(max_broadcast_rows=0, hot_share=0.5, min_hot_rows=1)
    got = lookup_join(big, small, ["s"], ["name"], null_safe=True, policy=policy)
    assert sorted((r.id, r.sid) for r in got.collect()) == [(1, 10), (2, 20)]


def test_shuffled_joins_on_source_tables(spark):
    # No broadcast allowed: the best seller and the guest account take the hot-key-splitting path.
    root = data_dir("odd")
    con = duck_over(root)
    t = load_tables(spark, root, ["order_items", "products", "retail_orders", "customers"])
    policy = JoinPolicy(max_broadcast_rows=0, min_hot_rows=100)
    got = rel.join_items_products(t["order_items"], t["products"], policy)
    assert_same_rows(got, con, reference_sql("join_items_products"))
    got = rel.join_orders_customers(t["retail_orders"], t["customers"], policy)
    assert_same_rows(got, con, reference_sql("join_orders_customers"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_composite_hot_keys_are_split(spark, how):
    # Made-up rows: one (city, state) pair holds half of the customers; nulls never match.
    rows = [(i, "Big City" if i % 2 else f"Town {i % 17}", "ST" if i % 5 else None) for i in range(4000)]
    big = spark.createDataFrame(rows, "customer_id long, city string, state string")
    cities = spark.createDataFrame(
        [("Big City", "ST", 1), ("Town 3", "ST", 2), ("Town 4", "XX", 3), (None, "ST", 4)],
        "city_name string, city_state string, city_id long",
    )
    policy = JoinPolicy(max_broadcast_rows=0, hot_share=0.1, min_hot_rows=100, salt_buckets=6)
    got = lookup_join(big, cities, ["city", "state"], ["city_name", "city_state"], how=how, policy=policy)
    cond = (big["city"] == cities["city_name"]) & (big["state"] == cities["city_state"])
    plain = big.join(cities, cond, how)
    assert got.columns == plain.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.collect()))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        got.explain()
    assert "_salt" in out.getvalue()


@pytest.mark.parametrize("how", ["right", "full_outer", "outer"])
def test_joins_that_keep_lookup_rows_are_refused(skewed, how):
    big, small = skewed
    with pytest.raises(ValueError, match="repeat"):
        salted_join(big, small, "k", "key", hot={1: 0.3}, how=how)


@pytest.mark.parametrize(("share", "partitions", "parts"), [(0.1, 8, 2), (0.1, 200, 32), (1 / 3, 20_000, 8192)])
def test_split_follows_share_and_cluster(share, partitions, parts):
    assert sub_keys(share, partitions) == parts
    assert share / parts <= 1.0001 / partitions or parts == 2


def test_no_task_gets_much_more_than_the_average(spark):
    """One key holds half of the rows; its sub-keys share them evenly."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = spark.range(64_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), "id")
        hot = hot_keys(rows, "k", min_share=0.1, min_rows=1000)
        parts = sub_keys(hot[0], 64)
        sizes = rows.where("k = 0").groupBy(F.pmod(F.xxhash64(F.spark_partition_id(), "k", "id"), F.lit(parts))).count()
        assert parts >= 32 and max(r["count"] for r in sizes.collect()) < 3 * 64_000 / 64
        lookup = spark.range(64_000).select(F.col("id").alias("key"))
        assert salted_join(rows, lookup, "k", "key", hot).count() == 64_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_long_texts_are_not_broadcast(spark):
    """A lookup side with few rows can still be too large."""
    small = spark.range(100).select(F.col("id").alias("key"), F.repeat(F.lit("x"), 1000).alias("a.text"), F.lit(None).cast("string").alias("none"))
    assert may_broadcast(small, JoinPolicy(max_broadcast_bytes=110_000))
    assert not may_broadcast(small, JoinPolicy(max_broadcast_bytes=100_000))
    assert not may_broadcast(small, JoinPolicy(max_broadcast_bytes=100_000), rows=60_000)
    assert not may_broadcast(small, JoinPolicy(max_broadcast_rows=99))
    assert may_broadcast(small.where("key < 0"))
