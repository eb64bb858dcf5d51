"""The fact is unchanged when one order, one buyer or one product holds a third of all lines.

The input is made up for the test: the odd tables with one order's lines repeated until that
order holds a third of all lines. Broadcasts are forbidden and the skew thresholds lowered, so
the shuffled, hot-key-splitting and skew-splitting paths all run at this small size.
"""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from martforge.operators.joins import JoinPolicy
from martforge.plans import dimensions as dims
from martforge.plans.facts import fact_sales
from martforge.plans.sql import reference_sql
from martforge.session import apply_recommended_conf
from martforge.sources.parquet import write_table
from martforge.sources.tables import SOURCE_TABLES, load_tables, table_path
from tests.conftest import assert_same_rows, data_dir, duck_over

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _final_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def hot_tables(spark):
    tables = load_tables(spark, data_dir("odd"))
    lines = tables["order_items"]
    # A kept order of the guest account with the best seller on it.
    hot_order = (
        lines.where(F.col("order_item_product_id") == 7)
        .join(tables["retail_orders"].where(F.col("order_customer_id") == 1),
              F.col("order_item_order_id") == F.col("order_id"))
        .select("order_id").first()[0]
    )
    hot_lines = lines.where(F.col("order_item_order_id") == hot_order)
    copies = lines.count() // (2 * hot_lines.count()) + 1
    repeated = (
        hot_lines.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
        .withColumn("order_item_subtotal", (F.col("order_item_subtotal") + F.col("_copy") / 100).cast("decimal(18,2)"))
        .withColumn("order_item_quantity", (F.col("_copy") % 5 + 1).cast("int"))
        .drop("_copy")
    )
    folder = tempfile.mkdtemp(prefix="martforge-skew-")
    for name in SOURCE_TABLES:
        df = lines.unionByName(repeated) if name == "order_items" else tables[name]
        write_table(df, table_path(folder, name))
    return folder


def test_fact_with_a_hot_order(spark, hot_tables):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    apply_recommended_conf(spark)
    try:
        tables = load_tables(spark, hot_tables)
        lines = tables["order_items"]
        top = lines.groupBy("order_item_order_id").count().orderBy(F.desc("count")).first()[1]
        assert top * 3 >= lines.count()
        policy = JoinPolicy(max_broadcast_rows=0, hot_share=0.05, min_hot_rows=50, salt_buckets=4)
        city = dims.dim_city(tables["customers"])
        fact = fact_sales(tables, city, "2025-01-01", policy=policy)
        assert_same_rows(fact, duck_over(hot_tables), reference_sql("fact_sales"))
        plan = _final_plan(fact)
        assert re.search(r"hashpartitioning\(order_item_order_id#\d+L, _salt", plan)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
