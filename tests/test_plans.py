"""Physical plans: pruned scans, no Cartesian products, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

from martforge import queries as q
from tests.conftest import data_dir


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_fact_plan_prunes_columns_and_stays_native(spark):
    plan = _plan(q.fact_sales_with_status(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert (
        "ReadSchema: struct<order_item_order_id:bigint,order_item_product_id:bigint,"
        "order_item_quantity:int,order_item_subtotal:decimal(18,2)>" in plan
    )
    assert "ReadSchema: struct<customer_id:bigint,customer_city:string,customer_state:string>" in plan


def test_reports_have_no_cartesian_products(spark):
    root = data_dir("sf0.001")
    for job in (q.reconciliation_report, q.fact_integrity_check, q.sales_by_state, q.dropped_lines_audit):
        plan = _plan(job(spark, root))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_fact_aggregation_reuses_the_order_join_partitioning(spark):
    from martforge.operators.joins import JoinPolicy
    from martforge.plans import dimensions as dims
    from martforge.plans.facts import fact_sales
    from martforge.sources.tables import load_tables

    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    saved = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        tables = load_tables(spark, data_dir("sf0.001"))
        city = dims.dim_city(tables["customers"])
        fact = fact_sales(tables, city, "2025-01-01", policy=JoinPolicy(max_broadcast_rows=0))
        plan = _plan(fact, "simple")
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    # The lines and the orders each shuffle on the order id once, and the aggregation adds none.
    assert len(re.findall(r"Exchange hashpartitioning\(order_item_order_id", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 1
    assert not re.search(r"Exchange hashpartitioning\(order_id#\d+L, customer_id", plan)
