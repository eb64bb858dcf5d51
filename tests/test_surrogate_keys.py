"""Dense keys: 1..N in binary key order, nulls first, whatever the bucket count or partitioning."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martforge.operators.surrogate_keys import dense_keys
from martforge.plans import dimensions as dims
from martforge.plans.sql import reference_sql
from martforge.sources.tables import load_tables
from tests.conftest import as_multiset, assert_same_rows, data_dir, duck_over


def _expected_ids(values):
    distinct = set(values)
    ordered = sorted(distinct, key=lambda v: (v is not None, v.encode("utf-8") if isinstance(v, str) else v))
    return {v: i + 1 for i, v in enumerate(ordered)}


def test_many_buckets_match_single_window_for_city_pairs(spark):
    root = data_dir("odd")
    customers = load_tables(spark, root, ["customers"])["customers"]
    # 40 keys per task forces several frozen-split buckets over ~300 pairs.
    got = dims.dim_city(customers, keys_per_task=40)
    assert_same_rows(got, duck_over(root), reference_sql("dim_city"))


def test_many_buckets_match_single_window_for_timestamps(spark):
    root = data_dir("odd")
    orders = load_tables(spark, root, ["retail_orders"])["retail_orders"]
    got = dims.time_keys(orders.repartition(13), keys_per_task=500)
    assert_same_rows(got, duck_over(root), reference_sql("time_surrogate_keys"))


def test_numbering_ignores_input_partitioning(spark):
    orders = load_tables(spark, data_dir("sf0.001"), ["retail_orders"])["retail_orders"]
    a = dense_keys(orders.repartition(7, "order_id"), ["order_date"], "id", keys_per_task=100).collect()
    b = dense_keys(orders.coalesce(1), ["order_date"], "id", keys_per_task=300).collect()
    assert sorted(a, key=lambda r: r.id) == sorted(b, key=lambda r: r.id)


# Text with case, blanks, accents (composed and decomposed) and nulls, as the sources carry it.
_text = st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "é", "é", "Zoë", "", "b"]), st.text(max_size=4))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(_text, min_size=1, max_size=60), per_task=st.integers(min_value=1, max_value=20))
def test_text_keys_are_dense_and_in_byte_order(spark, values, per_task):
    df = spark.createDataFrame([(v,) for v in values], "k string")
    got = {r.k: r.id for r in dense_keys(df, ["k"], "id", keys_per_task=per_task, samples_per_bucket=4).collect()}
    assert got == _expected_ids(values)


def test_composite_keys_with_nulls(spark):
    rows = [("Portland", "OR"), ("Portland", "ME"), (None, "TX"), ("Portland", None), (None, None), ("Portland", "OR")]
    df = spark.createDataFrame(rows, "city string, state string")
    got = [(r.city, r.state, r.id) for r in dense_keys(df, ["city", "state"], "id", keys_per_task=2).orderBy("id").collect()]
    assert got == [
        (None, None, 1), (None, "TX", 2), ("Portland", None, 3), ("Portland", "ME", 4), ("Portland", "OR", 5)
    ]


def test_timestamp_split_points_keep_microseconds(spark):
    base = datetime.datetime(2024, 1, 1)
    stamps = [base + datetime.timedelta(microseconds=i) for i in range(50)] + [None]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
    got = dense_keys(df, ["t"], "id", keys_per_task=5, samples_per_bucket=3).orderBy("id").collect()
    assert [r.t for r in got] == [None] + stamps[:-1]
    assert [r.id for r in got] == list(range(1, 52))


def test_many_buckets_for_composite_keys(spark):
    # Status and timestamp pairs: thousands of composite keys over hundreds of buckets.
    orders = load_tables(spark, data_dir("odd"), ["retail_orders"])["retail_orders"]
    pairs = orders.select("order_status", "order_date")
    single = dense_keys(pairs, ["order_status", "order_date"], "k")
    spread = dense_keys(pairs, ["order_status", "order_date"], "k", keys_per_task=20)
    assert single.exceptAll(spread).count() == 0 and spread.exceptAll(single).count() == 0


@pytest.mark.parametrize("columns", [["word"], ["word", "n"]])
def test_five_thousand_buckets(spark, columns):
    """More buckets than the first level holds; a null key and hot beginnings included."""
    rows = spark.range(20_000).select(
        F.when(F.col("id") > 0, F.concat(F.lit("same beginning "), F.hex(F.xxhash64("id")))).alias("word"), (F.col("id") % 7).alias("n")
    )
    many = dense_keys(rows, columns, "key", keys_per_task=4)
    assert as_multiset(many.collect()) == as_multiset(dense_keys(rows, columns, "key").collect())
