"""Reports and audits keep their results when no dimension may be broadcast, and read the lines once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge import queries as q
from martforge.operators import joins
from martforge.operators.joins import JoinPolicy
from martforge.plans import audits, reports
from tests.conftest import as_multiset, data_dir

LARGE = JoinPolicy(max_broadcast_rows=0, min_hot_rows=10)


@pytest.fixture(scope="module")
def star(spark):
    tables, city, fact = q._fact(spark, data_dir("odd"))
    return {"tables": tables, "city": city, "fact": fact, "time": q.dim_time(spark, data_dir("odd"))}


REPORTS = {
    "state": lambda s, p: reports.sales_by_state(s["fact"], s["city"], policy=p),
    "city": lambda s, p: reports.sales_by_city_state(s["fact"], s["city"], policy=p),
    "top": lambda s, p: reports.top_cities_by_revenue(s["fact"], s["city"], policy=p),
    "cube": lambda s, p: reports.sales_cube(s["fact"], s["city"], policy=p),
    "quarter": lambda s, p: reports.sales_by_department_quarter(s["fact"], s["tables"]["departments"], s["time"], policy=p),
    "month": lambda s, p: reports.sales_by_category_month(s["fact"], s["tables"]["categories"], policy=p),
    "integrity": lambda s, p: audits.fact_integrity_check(
        s["fact"],
        {
            "dim_customer": s["tables"]["customers"], "dim_city": s["city"], "dim_product": s["tables"]["products"],
            "dim_category": s["tables"]["categories"], "dim_department": s["tables"]["departments"], "dim_time": s["time"],
        },
        policy=p,
    ),
}


@pytest.mark.parametrize("name", REPORTS)
def test_same_rows_and_no_search_for_hot_keys(star, monkeypatch, name):
    def searched(*args, **kwargs):
        raise AssertionError("the fact would run again just to be sampled")

    small = as_multiset(REPORTS[name](star, JoinPolicy()).collect())
    monkeypatch.setattr(joins, "hot_keys", searched)
    assert as_multiset(REPORTS[name](star, LARGE).collect()) == small


def test_small_and_large_groups_of_buyers(spark):
    """Estimates stay within 5% for groups from one buyer to tens of thousands."""
    sizes = {n: n for n in (*range(1, 40), 500, 5000, 60_000)}
    fact = None
    for department, n in sizes.items():
        part = spark.range(n).select(
            F.lit(department).alias("department_id"), (F.col("id") * 7919 + department).alias("customer_id"),
            F.expr("timestamp_ntz'2024-01-05'").alias("order_date"),
        )
        fact = part if fact is None else fact.union(part)
    for r in reports.approx_distinct_buyers_by_department_month(fact).collect():
        assert abs(r.buyers - sizes[r.department_id]) <= 0.05 * sizes[r.department_id], r
