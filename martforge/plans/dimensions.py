"""The seven dimensions of the sales star, built from the source tables.

Each builder takes DataFrames and returns a DataFrame; storing is the
refresh job's. Keyed dimensions (status, city) and the time keys use
``dense_keys``, which numbers keys 1..N in binary order with nulls first and
spreads the numbering over many tasks when the key set is large. Copy
dimensions (department, product, category) pass their source rows through
unchanged, repeats included: nothing is cleaned or de-duplicated on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import DEFAULT_EMAIL_LABEL, calendar_columns, email_address, filler_number
from martforge.operators.surrogate_keys import DEFAULT_KEYS_PER_TASK, dense_keys


def dim_status(orders: DataFrame, keys_per_task: int = DEFAULT_KEYS_PER_TASK) -> DataFrame:
    """Each distinct ``order_status`` (null is one value) with a dense ``status_id``."""
    names = orders.select(F.col("order_status").alias("status_name"))
    return dense_keys(names, ["status_name"], "status_id", keys_per_task=keys_per_task)


def dim_city(customers: DataFrame, keys_per_task: int = DEFAULT_KEYS_PER_TASK) -> DataFrame:
    """Each distinct (city, state) of the customers, nulls included, with a dense ``city_id``.

    Ordered by city then state, so one city name in two states always gets
    its ids in the same order.
    """
    pairs = customers.select(
        F.col("customer_city").alias("city_name"), F.col("customer_state").alias("city_state")
    )
    return dense_keys(pairs, ["city_name", "city_state"], "city_id", keys_per_task=keys_per_task)


def extend_dim_city(dim_city: DataFrame, customers: DataFrame, keys_per_task: int = DEFAULT_KEYS_PER_TASK) -> DataFrame:
    """``dim_city`` with the cities of more ``customers`` added; cities already in it keep their key.

    New pairs are numbered after the largest key, by city then state. Adding the same customers
    again changes nothing.
    """
    pairs = customers.select(F.col("customer_city").alias("city_name"), F.col("customer_state").alias("city_state"))
    known = dim_city.select(F.col("city_name").alias("_name"), F.col("city_state").alias("_state"))
    same = pairs["city_name"].eqNullSafe(known["_name"]) & pairs["city_state"].eqNullSafe(known["_state"])
    new = dense_keys(pairs.distinct().join(known, same, "left_anti"), ["city_name", "city_state"], "city_id", keys_per_task)
    last = dim_city.agg(F.coalesce(F.max("city_id"), F.lit(0)).alias("last")).first()["last"]
    return dim_city.unionByName(new.withColumn("city_id", F.col("city_id") + last))


def dim_customer(
    customers: DataFrame,
    label: str = DEFAULT_EMAIL_LABEL,
    dotted: bool = False,
    seed: int | None = 42,
) -> DataFrame:
    """One row per customer row: source columns, a generated e-mail and a filler number 0..99.

    ``dotted`` ends the e-mail in ``.com`` instead of ``com``. ``seed=None``
    makes the filler number random per run instead of repeatable.
    """
    c = F.col
    return customers.select(
        c("customer_id"),
        c("customer_fname"),
        c("customer_lname"),
        email_address(c("customer_fname"), c("customer_lname"), c("customer_city"), label, dotted).alias(
            "customer_email"
        ),
        c("customer_street"),
        c("customer_city"),
        c("customer_state"),
        c("customer_zipcode"),
        filler_number(c("customer_id"), seed).alias("customer_password"),
    )


def dim_department(departments: DataFrame) -> DataFrame:
    """The department table as it is."""
    return departments.select("department_id", "department_name")


def dim_product(products: DataFrame) -> DataFrame:
    """Every product row with its six catalog columns, sold or not."""
    return products.select(
        "product_id",
        "product_category_id",
        "product_name",
        "product_description",
        "product_price",
        "product_image",
    )


def dim_category(categories: DataFrame) -> DataFrame:
    """The category table as it is."""
    return categories.select("category_id", "category_department_id", "category_name")


def dim_time(orders: DataFrame, weekday: bool = False) -> DataFrame:
    """Each distinct ``order_date`` (null included, never truncated) with calendar parts.

    ``weekday`` adds ``day_of_week`` (ISO, Monday = 1).
    """
    dates = orders.select(F.col("order_date").alias("date")).distinct()
    parts = calendar_columns(F.col("date"), weekday=weekday)
    return dates.select("date", *[expr.alias(name) for name, expr in parts.items()])


def time_keys(orders: DataFrame, keys_per_task: int = DEFAULT_KEYS_PER_TASK) -> DataFrame:
    """Each distinct ``order_date`` with a dense, ordered ``time_id`` (null first)."""
    dates = orders.select(F.col("order_date").alias("date"))
    return dense_keys(dates, ["date"], "time_id", keys_per_task=keys_per_task)
