"""Results do not depend on input partitioning or on the session time zone."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martforge import queries as q
from martforge.plans import dimensions as dims
from martforge.plans.facts import fact_sales
from martforge.sources.tables import load_tables
from tests.conftest import as_multiset, data_dir


def test_fact_survives_repartitioning(spark):
    tables = load_tables(spark, data_dir("odd"))
    base = fact_sales(tables, dims.dim_city(tables["customers"]), "2025-01-01")
    shuffled = {
        name: df.repartition(11) if name in ("order_items", "customers") else df.coalesce(1)
        for name, df in tables.items()
    }
    other = fact_sales(shuffled, dims.dim_city(shuffled["customers"], keys_per_task=50), "2025-01-01")
    assert as_multiset(other.collect()) == as_multiset(base.collect())


def test_calendar_reports_ignore_session_time_zone(spark):
    root = data_dir("odd")
    jobs = (q.dim_time_weekday, q.daily_sales, q.sales_by_weekday, q.time_surrogate_keys, q.new_customers_by_month)
    before = {job.__name__: as_multiset(job(spark, root).collect()) for job in jobs}
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = {job.__name__: as_multiset(job(spark, root).collect()) for job in jobs}
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert after == before


def test_filler_numbers_are_repeatable_and_bounded(spark):
    customers = load_tables(spark, data_dir("odd"), ["customers"])["customers"]
    a = {(r.customer_id, r.customer_password) for r in dims.dim_customer(customers).collect()}
    b = {(r.customer_id, r.customer_password) for r in dims.dim_customer(customers.repartition(5)).collect()}
    assert a == b and all(0 <= p <= 99 for _, p in a)
    rand = [r.customer_password for r in dims.dim_customer(customers, seed=None).collect()]
    assert all(0 <= p <= 99 for p in rand)


# Made-up clean tables: every parent exists exactly once, so no line is lost or multiplied.
_line = st.tuples(
    st.integers(min_value=1, max_value=6),  # order
    st.integers(min_value=1, max_value=4),  # product
    st.one_of(st.none(), st.integers(min_value=-1, max_value=5)),  # quantity
    st.one_of(st.none(), st.decimals(min_value=-10, max_value=500, places=2, allow_nan=False)),  # subtotal
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(_line, min_size=1, max_size=40))
def test_clean_data_fact_totals_equal_line_totals(spark, lines):
    tables = {
        "departments": spark.createDataFrame([(1, "D")], "department_id long, department_name string"),
        "categories": spark.createDataFrame(
            [(1, 1, "C")], "category_id long, category_department_id long, category_name string"
        ),
        "products": spark.createDataFrame(
            [(p, 1, f"P{p}", None, None, None) for p in range(1, 5)],
            "product_id long, product_category_id long, product_name string, product_description string, "
            "product_price decimal(18,2), product_image string",
        ),
        "customers": spark.createDataFrame(
            [(c, "F", "L", "S", "City", "ST", "00000") for c in (1, 2)],
            "customer_id long, customer_fname string, customer_lname string, customer_street string, "
            "customer_city string, customer_state string, customer_zipcode string",
        ),
        "retail_orders": spark.createDataFrame(
            [(o, dt.datetime(2024, 1, o), 1 + o % 2, "COMPLETE") for o in range(1, 7)],
            "order_id long, order_date timestamp_ntz, order_customer_id long, order_status string",
        ),
        "order_items": spark.createDataFrame(
            [(i, o, p, q, s) for i, (o, p, q, s) in enumerate(lines)],
            "order_item_id long, order_item_order_id long, order_item_product_id long, "
            "order_item_quantity int, order_item_subtotal decimal(18,2)",
        ),
    }
    fact = fact_sales(tables, dims.dim_city(tables["customers"]), "2025-01-01")
    totals = fact.agg(F.sum("sales_amount").alias("s"), F.sum("units_sold").alias("u")).first()
    subtotals = [s for *_, s in lines if s is not None]
    quantities = [q for _, _, q, _ in lines if q is not None]
    assert totals.s == (sum(subtotals) if subtotals else None)
    assert totals.u == (sum(quantities) if quantities else None)
    assert fact.count() == len({(o, p) for o, p, _, _ in lines})
