"""The mart that counts every delivered line once. All rows are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from martforge.operators.joins import JoinPolicy
from martforge.plans.clean import build_clean_mart, differing_rows, one_row_per_id
from martforge.plans.refresh import read_mart
from martforge.plans.star import StarOptions
from martforge.sources.tables import SOURCE_TABLES, load_tables
from tests.conftest import data_dir


def test_smallest_row_of_each_id_with_nulls_last(spark):
    rows = spark.createDataFrame(
        [(1, None, 1), (1, "b", 9), (1, "b", None), (2, None, None), (2, None, None), (3, "é", 1), (3, "z", 2), (3, "z", 2)],
        "id long, name string, n int",
    )
    kept = one_row_per_id(rows)
    assert kept.columns == rows.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "b", 9), (2, None, None), (3, "z", 2)]
    other = [(r.table_name, r.id, json.loads(r.row)) for r in differing_rows("t", rows, kept).collect()]
    assert sorted(other, key=str) == sorted(
        [
            ("t", 1, {"id": 1, "name": None, "n": 1}),
            ("t", 1, {"id": 1, "name": "b", "n": None}),
            ("t", 3, {"id": 3, "name": "é", "n": 1}),
        ],
        key=str,
    )
    assert one_row_per_id(rows.where("id > 9")).count() == 0


def test_totals_hold_and_large_tables_give_the_same_fact(spark, tmp_path):
    facts = []
    for name, policy in (("small", JoinPolicy()), ("large", JoinPolicy(max_broadcast_rows=0, min_hot_rows=10))):
        clean, mart = f"{tmp_path}/{name}/clean", f"{tmp_path}/{name}/mart"
        options = StarOptions(load_date="2025-01-01", join_policy=policy)
        counts = build_clean_mart(spark, data_dir("odd"), clean, mart, options)
        assert counts.count() == 8
        facts.append(read_mart(spark, mart)["fact_sales"])
        lines = load_tables(spark, clean, SOURCE_TABLES)["order_items"]
        assert lines.count() == lines.select("order_item_id").distinct().count()
        total = facts[-1].agg(F.sum("sales_amount")).first()[0]
        assert total == lines.agg(F.sum("order_item_subtotal")).first()[0]
        assert spark.read.parquet(f"{clean}/quarantine.parquet").columns == ["table_name", "id", "row"]
    assert facts[0].exceptAll(facts[1]).count() == facts[1].exceptAll(facts[0]).count() == 0
