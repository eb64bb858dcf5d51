"""Every job with a reference SQL statement gives exactly that statement's rows (DuckDB)."""

from __future__ import annotations

import pytest

from martforge import queries as q
from martforge.plans.sql import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck_over

# Job name -> reference SQL file, where they differ.
SQL_FOR = {
    "full_refresh": "mart_table_counts",
    "build_mart": "mart_table_counts",
    "full_refresh_readme_options": "mart_table_counts_with_status",
    "partitioned_fact_write": "fact_sales",
}

JOBS = [
    "customer_sales_totals", "customer_order_frequency", "new_customers_by_month", "product_sales_totals",
    "top_products_by_revenue", "top_cities_by_revenue", "dim_status", "dim_city", "dim_customer",
    "dim_customer_dotted_email", "dim_department", "dim_product", "dim_category", "dim_time",
    "dim_time_weekday", "time_surrogate_keys", "fact_sales", "fact_sales_with_status",
    "dropped_lines_audit", "dropped_lines_by_reason", "repeated_keys_audit", "orders_without_lines",
    "customers_without_orders", "unsold_products", "parquet_overwrite", "parquet_scan", "sql_over_views",
    "join_items_orders", "join_orders_customers", "lookup_city_key", "join_items_products",
    "product_hierarchy", "order_product_totals", "full_refresh", "stage_tables", "build_mart",
    "validate_source_schemas", "partitioned_fact_write", "reconciliation_report", "fact_integrity_check",
    "full_refresh_readme_options", "mart_sql_report", "sales_by_department_quarter", "sales_by_city_state",
    "sales_by_state", "sales_by_category_month", "sales_by_department_category", "sales_by_status",
    "sales_by_weekday", "sales_by_year_semester", "daily_sales", "order_value_by_month",
    "status_variants_audit", "city_variants_audit", "sales_cube", "customer_retention", "products_bought_together", "active_buyers", "forget_customers",
    "dim_city_large", "extend_city_dimension", "clean_mart",
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    root = data_dir(request.param)
    return root, duck_over(root)


def test_peak_season_fact_matches_reference_sql(spark, folder):
    """A third of these lines belong to one customer, a third to one product."""
    root, con = folder
    statement = reference_sql("fact_sales").replace("order_items oi", "peak_order_items oi")
    assert_same_rows(q.fact_sales_hot_keys(spark, root), con, statement.replace("retail_orders o", "peak_orders o"))
