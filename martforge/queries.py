"""Ready-to-run jobs over a folder of source tables, one function per question.

Every job takes ``(spark, root)``, where ``root`` holds the six operational
tables as ``<root>/<name>.parquet``, and returns a DataFrame. Jobs that write
(staging, mart, partitioned or replaced tables) write under a new folder in
the session's shared folder (``spark.checkpoint.dir``) and return what they
stored, read back. The fact is stamped with ``LOAD_DATE`` and e-mails use the
label ``EMAIL_LABEL``, so two runs give identical results.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans import audits, buyers, privacy, reports
from martforge.plans import dimensions as dims
from martforge.plans import relations as rel
from martforge.plans.clean import build_clean_mart
from martforge.plans.facts import fact_from_lines, fact_lookups, hot_orders
from martforge.plans.facts import fact_sales as build_fact_sales
from martforge.plans.refresh import (
    build_mart as run_build_mart,
    extend_stored_cities,
    full_refresh as run_full_refresh,
    read_mart,
    stage_tables as run_stage_tables,
    write_partitioned_fact,
)
from martforge.plans.schemas import validate_source_schemas as check_source_schemas
from martforge.plans.star import MART_TABLES, StarOptions
from martforge.session import apply_recommended_conf, scratch_dir
from martforge.sources.parquet import read_table, write_table
from martforge.sources.tables import SOURCE_TABLES, load_tables, table_path
from martforge.sources.versions import open_table
from martforge.sources.views import register_views, sql

LOAD_DATE = "2025-01-01"
CAMPAIGN_START = dt.date(2024, 7, 1)
EMAIL_LABEL = "shop"
STAR = StarOptions(load_date=LOAD_DATE, email_label=EMAIL_LABEL)
README_STAR = StarOptions(
    load_date=LOAD_DATE, email_label=EMAIL_LABEL, weekday=True, dotted_email=True, status_in_fact=True
)


def _tables(spark: SparkSession, root: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    apply_recommended_conf(spark)
    return load_tables(spark, root, names)


def _fact(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Source tables, city keys and the fact; the hot-order search runs alongside the rest."""
    t = _tables(spark, root)
    with ThreadPoolExecutor(max_workers=1) as pool:
        hot_job = pool.submit(hot_orders, t["order_items"])
        city = dims.dim_city(t["customers"])
        lookups = fact_lookups(t, city)
        line_rows, hot = hot_job.result()
    return t, city, fact_from_lines(t["order_items"], lookups, LOAD_DATE, line_rows=line_rows, hot=hot)


def _stored(spark: SparkSession, root: str, purpose: str, names, options: StarOptions = STAR) -> dict[str, DataFrame]:
    """Build and store the named mart tables from ``root`` (as staging); reopen them."""
    apply_recommended_conf(spark)
    mart = scratch_dir(spark, purpose)
    run_build_mart(spark, root, mart, options, only=names)
    return read_mart(spark, mart, names)


# Dimensions ---------------------------------------------------------------

def dim_status(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "dim-status", ["dim_status"])["dim_status"]


def dim_city(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "dim-city", ["dim_city"])["dim_city"]


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_customer(_tables(spark, root)["customers"], EMAIL_LABEL)


def dim_customer_dotted_email(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_customer(_tables(spark, root)["customers"], EMAIL_LABEL, dotted=True)


def dim_department(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_department(_tables(spark, root)["departments"])


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_product(_tables(spark, root)["products"])


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_category(_tables(spark, root)["categories"])


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_time(_tables(spark, root)["retail_orders"])


def dim_time_weekday(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_time(_tables(spark, root)["retail_orders"], weekday=True)


def time_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    return dims.time_keys(_tables(spark, root)["retail_orders"])


# Fact ---------------------------------------------------------------------

def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The fact as stored in a mart, its city keys taken from the stored city dimension."""
    return _stored(spark, root, "fact-sales", ["dim_city", "fact_sales"])["fact_sales"]


def fact_sales_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact of the peak season, kept in tables of its own."""
    parents = ("departments", "categories", "products", "customers")
    t = _tables(spark, root, (*parents, "peak_orders", "peak_order_items"))
    t |= {"retail_orders": t["peak_orders"], "order_items": t["peak_order_items"]}
    return build_fact_sales(t, dims.dim_city(t["customers"]), LOAD_DATE)


def dim_city_large(spark: SparkSession, root: str) -> DataFrame:
    """City keys of the marketplace's customers, most of whom live in a city of their own."""
    return dims.dim_city(_tables(spark, root, ["marketplace_customers"])["marketplace_customers"])


def extend_city_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Store the city dimension, then add the marketplace's cities in its place."""
    mart = scratch_dir(spark, "extended-city")
    run_build_mart(spark, root, mart, STAR, only=["dim_city"])
    more = _tables(spark, root, ["marketplace_customers"])["marketplace_customers"]
    extend_stored_cities(spark, mart, more)
    return open_table(spark, mart, "dim_city")


def _city_and_status(t: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """City and status keys, built side by side (each runs its own key job)."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        city = pool.submit(dims.dim_city, t["customers"])
        status = pool.submit(dims.dim_status, t["retail_orders"])
        return city.result(), status.result()


def fact_sales_with_status(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    city, status = _city_and_status(t)
    return build_fact_sales(t, city, LOAD_DATE, dim_status=status)


def partitioned_fact_write(spark: SparkSession, root: str) -> DataFrame:
    _, _, fact = _fact(spark, root)
    return write_partitioned_fact(fact, scratch_dir(spark, "fact-by-department"))


# Reports ------------------------------------------------------------------

def customer_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_sales_totals(_fact(spark, root)[2])


def customer_order_frequency(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_order_frequency(_fact(spark, root)[2])


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_customers_by_month(_fact(spark, root)[2])


def product_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_sales_totals(_fact(spark, root)[2])


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_by_revenue(_fact(spark, root)[2])


def top_cities_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    _, city, fact = _fact(spark, root)
    return reports.top_cities_by_revenue(fact, city)


def approx_distinct_buyers_by_department_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_buyers_by_department_month(_fact(spark, root)[2])


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_order_value_quantiles(_fact(spark, root)[2])


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_sales(_fact(spark, root)[2])


def order_value_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_value_by_month(_fact(spark, root)[2])


def sales_by_city_state(spark: SparkSession, root: str) -> DataFrame:
    _, city, fact = _fact(spark, root)
    return reports.sales_by_city_state(fact, city)


def sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    _, city, fact = _fact(spark, root)
    return reports.sales_by_state(fact, city)


def sales_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    t, _, fact = _fact(spark, root)
    return reports.sales_by_category_month(fact, t["categories"])


def sales_by_department_category(spark: SparkSession, root: str) -> DataFrame:
    t, _, fact = _fact(spark, root)
    return reports.sales_by_department_category(fact, t["departments"], t["categories"])


def sales_by_department_quarter(spark: SparkSession, root: str) -> DataFrame:
    t, _, fact = _fact(spark, root)
    return reports.sales_by_department_quarter(
        fact, dims.dim_department(t["departments"]), dims.dim_time(t["retail_orders"])
    )


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    mart = _stored(spark, root, "cube", ["dim_city", "fact_sales"])
    return reports.sales_cube(mart["fact_sales"], mart["dim_city"])


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_retention(_fact(spark, root)[2])


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return reports.products_bought_together(_fact(spark, root)[2])


def active_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Different buyers of the last 7, 28 and 365 days per day and department.

    The buyers are stored in two forms from which other ranges of days can be answered.
    """
    _, _, fact = _fact(spark, root)
    work = scratch_dir(spark, "buyers")
    write_table(buyers.buyer_days(fact), f"{work}/buyer_days")
    days = read_table(spark, f"{work}/buyer_days")
    write_table(buyers.buyer_bitmaps(days), f"{work}/buyer_bitmaps")
    return buyers.active_buyers(days, days.agg(F.max("day")).first()[0])


def sales_by_status(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    city, status = _city_and_status(t)
    return reports.sales_by_status(build_fact_sales(t, city, LOAD_DATE, dim_status=status), status)


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_weekday(_fact(spark, root)[2])


def sales_by_year_semester(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_year_semester(_fact(spark, root)[2])


# Audits -------------------------------------------------------------------

def dropped_lines_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.dropped_lines_audit(_tables(spark, root))


def dropped_lines_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return audits.dropped_lines_by_reason(_tables(spark, root))


def reconciliation_report(spark: SparkSession, root: str) -> DataFrame:
    t, _, fact = _fact(spark, root)
    return audits.reconciliation_report(t, fact)


def repeated_keys_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.repeated_keys_audit(_tables(spark, root))


def status_variants_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.status_variants_audit(_tables(spark, root, ["retail_orders"])["retail_orders"])


def city_variants_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.city_variants_audit(_tables(spark, root, ["customers"])["customers"])


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["retail_orders", "order_items"])
    return audits.orders_without_lines(t["retail_orders"], t["order_items"])


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["customers", "retail_orders"])
    return audits.customers_without_orders(t["customers"], t["retail_orders"])


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["products", "order_items"])
    return audits.unsold_products(t["products"], t["order_items"])


def fact_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    star = {
        "dim_customer": dims.dim_customer(t["customers"], EMAIL_LABEL),
        "dim_city": dims.dim_city(t["customers"]),
        "dim_product": dims.dim_product(t["products"]),
        "dim_category": dims.dim_category(t["categories"]),
        "dim_department": dims.dim_department(t["departments"]),
        "dim_time": dims.dim_time(t["retail_orders"]),
    }
    fact = build_fact_sales(t, star["dim_city"], LOAD_DATE)
    return audits.fact_integrity_check(fact, star)


def validate_source_schemas(spark: SparkSession, root: str) -> DataFrame:
    return check_source_schemas(spark, _tables(spark, root))


# Single joins and line totals ---------------------------------------------

def join_items_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["order_items", "retail_orders"])
    return rel.join_items_orders(t["order_items"], t["retail_orders"])


def join_orders_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["retail_orders", "customers"])
    return rel.join_orders_customers(t["retail_orders"], t["customers"])


def lookup_city_key(spark: SparkSession, root: str) -> DataFrame:
    customers = _tables(spark, root, ["customers"])["customers"]
    return rel.lookup_city_key(customers, dims.dim_city(customers))


def join_items_products(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["order_items", "products"])
    return rel.join_items_products(t["order_items"], t["products"])


def product_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["products", "categories", "departments"])
    return rel.product_hierarchy(t["products"], t["categories"], t["departments"])


def order_product_totals(spark: SparkSession, root: str) -> DataFrame:
    return rel.order_product_totals(_tables(spark, root, ["order_items"])["order_items"])


# Storage, SQL and whole refreshes -------------------------------------------

def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Stage the order lines to a folder and read them back with the stored schema."""
    lines = _tables(spark, root, ["order_items"])["order_items"]
    path = table_path(scratch_dir(spark, "parquet-scan"), "order_items")
    write_table(lines, path)
    return read_table(spark, path)


def parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Write all order lines, then replace them with the best seller's lines only."""
    lines = _tables(spark, root, ["order_items"])["order_items"]
    path = table_path(scratch_dir(spark, "parquet-overwrite"), "order_items")
    write_table(lines, path)
    write_table(lines.where(F.col("order_item_product_id") == 7), path)
    return read_table(spark, path)


def sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["retail_orders", "order_items"])
    views = register_views(t, prefix=f"mf_{uuid.uuid4().hex[:8]}_")
    return sql(spark, reports.LINES_BY_STATUS_SQL, **views)


def stage_tables(spark: SparkSession, root: str) -> DataFrame:
    apply_recommended_conf(spark)
    return run_stage_tables(spark, root, scratch_dir(spark, "staging"))


def build_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the whole mart from ``root``, whose tables serve as the staged copies."""
    apply_recommended_conf(spark)
    return run_build_mart(spark, root, scratch_dir(spark, "mart"), STAR)


def clean_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the mart that counts every delivered line once; its stored fact."""
    apply_recommended_conf(spark)
    work = scratch_dir(spark, "clean-mart")
    build_clean_mart(spark, root, f"{work}/clean", f"{work}/mart", STAR)
    return read_mart(spark, f"{work}/mart", ["fact_sales"])["fact_sales"]


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    apply_recommended_conf(spark)
    work = scratch_dir(spark, "refresh")
    return run_full_refresh(spark, root, f"{work}/staging", f"{work}/mart", STAR)


def forget_customers(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a mart, then forget every hundredth customer as if they had asked for it; the customer dimension."""
    apply_recommended_conf(spark)
    work = scratch_dir(spark, "forget")
    run_full_refresh(spark, root, f"{work}/staging", f"{work}/mart", STAR)
    requests = _tables(spark, root, ["customers"])["customers"].where("customer_id % 100 = 0")
    privacy.forget_customers(spark, f"{work}/staging", f"{work}/mart", requests)
    return open_table(spark, f"{work}/mart", "dim_customer")


def full_refresh_readme_options(spark: SparkSession, root: str) -> DataFrame:
    apply_recommended_conf(spark)
    work = scratch_dir(spark, "refresh-options")
    return run_full_refresh(spark, root, f"{work}/staging", f"{work}/mart", README_STAR)


def mart_sql_report(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a mart, then answer sales per department and buyer state in SQL over the stored tables."""
    apply_recommended_conf(spark)
    work = scratch_dir(spark, "mart-report")
    run_full_refresh(spark, root, f"{work}/staging", f"{work}/mart", STAR)
    stored = read_mart(spark, f"{work}/mart", MART_TABLES)
    views = register_views(stored, prefix=f"mf_{uuid.uuid4().hex[:8]}_")
    return sql(spark, reports.MART_REPORT_SQL, **views)
