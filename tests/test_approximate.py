"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from martforge import queries as q
from martforge.plans.sql import reference_sql
from tests.conftest import data_dir, duck_over


def test_distinct_buyers_within_five_percent(spark):
    root = data_dir("odd")
    got = {(r.department_id, r.year, r.month): r.buyers
           for r in q.approx_distinct_buyers_by_department_month(spark, root).collect()}
    con = duck_over(root)
    con.execute(f"CREATE TEMP TABLE fact_sales AS {reference_sql('fact_sales')}")
    exact = {
        (d, y, m): n
        for d, y, m, n in con.execute(
            "SELECT department_id, year(order_date), month(order_date), count(DISTINCT customer_id) "
            "FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2, 3"
        ).fetchall()
    }
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


def test_order_value_quantiles_within_one_percent_of_rank(spark):
    root = data_dir("odd")
    con = duck_over(root)
    con.execute(f"CREATE TEMP TABLE fact_sales AS {reference_sql('fact_sales')}")
    values = {}
    for year, value in con.execute(
        "SELECT year(order_date), CAST(sum(sales_amount) AS DOUBLE) FROM fact_sales "
        "WHERE order_date IS NOT NULL GROUP BY order_id, order_date HAVING sum(sales_amount) IS NOT NULL"
    ).fetchall():
        values.setdefault(year, []).append(value)
    rows = q.approx_order_value_quantiles(spark, root).collect()
    assert {r.year for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.year])
        n = len(v)
        assert r.order_count == n
        for quantile, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(quantile * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r.year, quantile)
