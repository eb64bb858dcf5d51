"""The star's individual joins and its line-level aggregate, as queries of their own.

Each keeps inner-join semantics: absent or null parents drop the row, and
repeated rows on either side give one output row per matching pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join


def join_items_orders(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order line paired with each order row of its order id.

    Both sides are large; the join shuffles both on the order id (no key of
    it is hot: an order has a handful of lines).
    """
    lines = order_items.select(
        "order_item_id",
        "order_item_order_id",
        "order_item_product_id",
        "order_item_quantity",
        "order_item_subtotal",
    )
    ords = orders.select("order_id", "order_date", "order_customer_id", "order_status")
    joined = lines.join(ords, lines["order_item_order_id"] == ords["order_id"])
    return joined.select(
        "order_item_id", "order_id", "order_date", "order_customer_id", "order_status",
        "order_item_product_id", "order_item_quantity", "order_item_subtotal",
    )


def join_orders_customers(
    orders: DataFrame, customers: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Each order row paired with each customer row of its buyer (guest account split when shuffled)."""
    ords = orders.select("order_id", "order_date", "order_customer_id")
    cust = customers.select("customer_id", "customer_city", "customer_state")
    joined = lookup_join(ords, cust, ["order_customer_id"], ["customer_id"], policy=policy)
    return joined.select("order_id", "order_date", "customer_id", "customer_city", "customer_state")


def lookup_city_key(customers: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Each customer row with the city key of its exact (city, state); null city or state finds none."""
    cust = customers.select("customer_id", "customer_city", "customer_state")
    city = dim_city.select(F.col("city_name").alias("_name"), F.col("city_state").alias("_state"), "city_id")
    joined = lookup_join(cust, city, ["customer_city", "customer_state"], ["_name", "_state"])
    return joined.select("customer_id", "city_id")


def join_items_products(
    order_items: DataFrame, products: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Each order line paired with each product row of its product (best seller split when shuffled)."""
    lines = order_items.select(
        "order_item_id", "order_item_product_id", "order_item_quantity", "order_item_subtotal"
    )
    prods = products.select("product_id", "product_category_id", "product_price")
    joined = lookup_join(
        lines, prods, ["order_item_product_id"], ["product_id"], policy=policy
    )
    return joined.select(
        "order_item_id", "product_id", "product_category_id", "product_price",
        "order_item_quantity", "order_item_subtotal",
    )


def product_hierarchy(products: DataFrame, categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Each product placed in its category and department, one row per matching combination."""
    cats = categories.select(
        F.col("category_id").alias("_cat_id"), F.col("category_department_id").alias("_cat_dep"), "category_name"
    )
    deps = departments.select("department_id", "department_name")
    cat_dep = lookup_join(cats, deps, ["_cat_dep"], ["department_id"])
    prods = products.select("product_id", "product_category_id")
    joined = lookup_join(prods, cat_dep, ["product_category_id"], ["_cat_id"])
    return joined.select(
        "product_id", F.col("_cat_id").alias("category_id"), "category_name", "department_id", "department_name"
    )


def order_product_totals(order_items: DataFrame) -> DataFrame:
    """Money and units of the lines of each (order, product), from the lines alone."""
    return order_items.groupBy(
        F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id")
    ).agg(
        F.sum(F.col("order_item_subtotal").cast("decimal(18,2)")).cast("decimal(28,2)").alias("sales_amount"),
        F.sum(F.col("order_item_quantity").cast("long")).cast("long").alias("units_sold"),
    )
