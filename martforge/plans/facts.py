"""The sales fact: order lines joined to their order, buyer, city and product chain.

Joins are plain inner equi-joins, so a line whose order, buyer, city,
product, category or department is missing (or null) drops out, and repeated
parent rows multiply the line once per matching combination. Every order
status counts as a sale. Repeated products, categories, departments and
customers are counted before lines meet them, and a line's measures are
multiplied by that count: copies of parents never become copies of lines.

Plan, chosen for scale:

* The product chain (products -> categories -> departments) and the buyer
  chain (orders -> customers -> city dimension) are resolved first; their
  lookup sides are broadcast when counted small and otherwise joined with
  hot keys split (the guest account, the best-selling product).
* Lines meet the product chain (a map-side join while products are small),
  then the orders on ``order_id``: the one large shuffle on each side.
* The grain starts with ``order_id``, so the final aggregation reuses that
  partitioning and adds no shuffle.
* If a sample of the lines' order ids shows one order holding a large share
  of all lines, that order is split across salt buckets for the order join;
  the aggregation then shuffles once more, after partial sums have collapsed
  the order's rows in every task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import load_stamp
from martforge.operators.joins import DEFAULT_POLICY, JoinPolicy, hot_keys, lookup_join, row_counts, salted_join

FACT_GRAIN = (
    "order_id",
    "customer_id",
    "city_id",
    "product_id",
    "category_id",
    "department_id",
    "order_date",
)
MONEY = "decimal(18,2)"
FACT_MONEY = "decimal(28,2)"


@dataclass(frozen=True)
class FactLookups:
    """The two resolved parent chains a line needs to become fact rows."""

    buyers: DataFrame  # order_id, order_date, customer_id, city_id, buyer_copies[, status_id]
    products: DataFrame  # product_id, category_id, department_id
    with_status: bool = False
    product_rows: int | None = None  # how many different rows ``products`` has, if already counted


def counted(rows: DataFrame, copies: str) -> DataFrame:
    """Each different row once, and how often it occurs in the column ``copies``."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(copies))


def _product_sides(products: DataFrame, categories: DataFrame, departments: DataFrame):
    cats = categories.select(
        F.col("category_id").alias("_cat_id"), F.col("category_department_id").alias("_cat_dep")
    )
    deps = departments.select(F.col("department_id"))
    prods = products.select(F.col("product_id"), F.col("product_category_id").alias("_prod_cat"))
    return cats, deps, prods


def product_chain(
    products: DataFrame,
    categories: DataFrame,
    departments: DataFrame,
    policy: JoinPolicy = DEFAULT_POLICY,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """product_id -> (category_id, department_id), one row per matching combination.

    ``sizes`` may carry already counted lookup sides (``departments``,
    ``categories_departments``), so no size check runs twice.
    """
    sizes = sizes or {}
    cats, deps, prods = _product_sides(products, categories, departments)
    cat_dep = lookup_join(
        cats, deps, ["_cat_dep"], ["department_id"], policy=policy, small_rows=sizes.get("departments")
    )
    joined = lookup_join(
        prods, cat_dep, ["_prod_cat"], ["_cat_id"], policy=policy,
        small_rows=sizes.get("categories_departments"),
    )
    return joined.select("product_id", F.col("_cat_id").alias("category_id"), "department_id")


def _buyer_sides(customers: DataFrame, dim_city: DataFrame):
    cust = customers.select(
        F.col("customer_id"),
        F.col("customer_city").alias("_cust_city"),
        F.col("customer_state").alias("_cust_state"),
    )
    city = dim_city.select(
        F.col("city_name").alias("_city_name"), F.col("city_state").alias("_city_state"), F.col("city_id")
    )
    return cust, city


def buyer_chain(
    orders: DataFrame,
    customers: DataFrame,
    dim_city: DataFrame,
    dim_status: DataFrame | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """order_id -> (order_date, customer_id, city_id, buyer_copies[, status_id]), one row per order row and city key.

    ``buyer_copies`` tells how many customer rows have that id and city.
    City keys come from ``dim_city`` by exact (name, state) equality, so a
    null city or state never matches. With ``dim_status`` the order's status
    is matched null-safely (a null status finds the null row). ``sizes`` may
    carry already counted sides (``dim_city``, ``customers_cities``,
    ``dim_status``, ``orders``).
    """
    sizes = sizes or {}
    cust, city = _buyer_sides(customers, dim_city)
    cust_city = lookup_join(
        cust, city, ["_cust_city", "_cust_state"], ["_city_name", "_city_state"],
        policy=policy, small_rows=sizes.get("dim_city"),
    ).select("customer_id", "city_id")
    cust_city = counted(cust_city, "buyer_copies")
    cols = [F.col("order_id"), F.col("order_date"), F.col("order_customer_id").alias("_buyer")]
    if dim_status is not None:
        cols.append(F.col("order_status").alias("_status"))
    ords = orders.select(*cols)
    if dim_status is not None:
        status = dim_status.select(F.col("status_name").alias("_status_name"), F.col("status_id"))
        ords = lookup_join(
            ords, status, ["_status"], ["_status_name"], null_safe=True, policy=policy,
            small_rows=sizes.get("dim_status"), big_rows=sizes.get("orders"),
        )
    joined = lookup_join(
        ords, cust_city, ["_buyer"], ["customer_id"], policy=policy,
        small_rows=sizes.get("customers_cities"), big_rows=sizes.get("orders"),
    )
    out = ["order_id", "order_date", "customer_id", "city_id", "buyer_copies"]
    if dim_status is not None:
        out.append("status_id")
    return joined.select(*out)


def fact_lookups(
    tables: dict[str, DataFrame],
    dim_city: DataFrame,
    dim_status: DataFrame | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> FactLookups:
    """Resolve both parent chains from the source tables and the stored city dimension.

    The sizes behind the broadcast decisions are counted first, as concurrent jobs.
    """
    sizes: dict[str, int] = {}
    if policy.max_broadcast_rows is not None:
        cats, deps, prods = _product_sides(tables["products"], tables["categories"], tables["departments"])
        cust, city = _buyer_sides(tables["customers"], dim_city)
        cat_dep = cats.join(deps, cats["_cat_dep"] == deps["department_id"])
        frames = {
            "departments": deps,
            "categories_departments": cat_dep,
            "products": prods.join(cat_dep, prods["_prod_cat"] == cat_dep["_cat_id"]).distinct(),
            "dim_city": city,
            "customers_cities": cust.join(
                city, (cust["_cust_city"] == city["_city_name"]) & (cust["_cust_state"] == city["_city_state"])
            ).distinct(),
        }
        frames["orders"] = tables["retail_orders"]
        if dim_status is not None:
            frames["dim_status"] = dim_status
        sizes = row_counts(frames)
    return FactLookups(
        buyers=buyer_chain(tables["retail_orders"], tables["customers"], dim_city, dim_status, policy, sizes),
        products=product_chain(tables["products"], tables["categories"], tables["departments"], policy, sizes),
        with_status=dim_status is not None,
        product_rows=sizes.get("products"),
    )


def fact_grain(with_status: bool = False) -> list[str]:
    return list(FACT_GRAIN) + (["status_id"] if with_status else [])


def hot_orders(
    order_items: DataFrame, policy: JoinPolicy = DEFAULT_POLICY, line_rows: int | None = None
) -> tuple[int | None, dict]:
    """The lines' row count and the order ids holding enough lines to be split.

    One column of the raw lines is enough to find them; ``line_rows`` saves
    counting the lines again. Returns ``(None, {})`` when the policy runs no
    size checks.
    """
    if policy.max_broadcast_rows is None:
        return None, {}
    n_lines = order_items.count() if line_rows is None else line_rows
    hot = hot_keys(
        order_items.select("order_item_order_id"), "order_item_order_id",
        min_share=policy.share_for(order_items), total_rows=n_lines, min_rows=policy.min_hot_rows,
    )
    return n_lines, hot


def lines_with_products(
    order_items: DataFrame,
    products: DataFrame,
    policy: JoinPolicy = DEFAULT_POLICY,
    product_rows: int | None = None,
    line_rows: int | None = None,
) -> DataFrame:
    """Each line with its product's keys, once per different row of ``products``; ``product_copies`` counts equal ones."""
    lines = order_items.select(
        F.col("order_item_order_id"),
        F.col("order_item_product_id"),
        F.col("order_item_quantity").cast("long").alias("_qty"),
        F.col("order_item_subtotal").cast(MONEY).alias("_amount"),
    )
    return lookup_join(
        lines, counted(products, "product_copies"), ["order_item_product_id"], ["product_id"],
        policy=policy, small_rows=product_rows, big_rows=line_rows,
    )


def with_buyers(
    lines: DataFrame,
    buyers: DataFrame,
    hot: dict,
    policy: JoinPolicy = DEFAULT_POLICY,
    also: Callable[[DataFrame, DataFrame], Column] | None = None,
) -> DataFrame:
    """Lines with products joined to their orders' buyers; measures are multiplied by the number of equal combinations.

    ``also`` adds a condition on the two sides.
    """
    joined = salted_join(
        lines, buyers, "order_item_order_id", "order_id", hot, salt_buckets=policy.salt_buckets, also=also
    )
    copies = F.col("product_copies") * F.col("buyer_copies")
    return joined.withColumns({"_qty": F.col("_qty") * copies, "_amount": F.col("_amount") * copies})


def joined_lines(
    order_items: DataFrame,
    lookups: FactLookups,
    policy: JoinPolicy = DEFAULT_POLICY,
    line_rows: int | None = None,
    hot: dict | None = None,
) -> DataFrame:
    """Every (line, different parent combination) that reaches the fact.

    ``_qty`` and ``_amount`` are the line's measures times the number of equal combinations.
    ``line_rows`` and ``hot`` are the lines' row count and hot order ids when
    already known (see ``hot_orders``).
    """
    if hot is None:
        line_rows, hot = hot_orders(order_items, policy, line_rows)
    lines = lines_with_products(order_items, lookups.products, policy, lookups.product_rows, line_rows)
    return with_buyers(lines, lookups.buyers, hot, policy)


def aggregate_fact(
    rows: DataFrame, with_status: bool, load_date: dt.date | str | None, amount: str = "_amount", qty: str = "_qty"
) -> DataFrame:
    """Sum money and units to the fact grain and stamp the load date.

    Nulls are skipped; a group whose values are all null gets null.
    """
    grain = fact_grain(with_status)
    return (
        rows.groupBy(*grain)
        .agg(
            F.sum(amount).cast(FACT_MONEY).alias("sales_amount"),
            F.sum(qty).cast("long").alias("units_sold"),
        )
        .select(*grain, "sales_amount", "units_sold", load_stamp(load_date).alias("load_date"))
    )


def fact_from_lines(
    order_items: DataFrame,
    lookups: FactLookups,
    load_date: dt.date | str | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
    line_rows: int | None = None,
    hot: dict | None = None,
) -> DataFrame:
    """The fact rows produced by ``order_items`` against resolved lookups."""
    rows = joined_lines(order_items, lookups, policy, line_rows, hot)
    return aggregate_fact(rows, lookups.with_status, load_date)


def fact_sales(
    tables: dict[str, DataFrame],
    dim_city: DataFrame,
    load_date: dt.date | str | None = None,
    dim_status: DataFrame | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The sales fact; with ``dim_status`` it also carries ``status_id`` in its grain.

    ``load_date`` defaults to the session's current date.
    """
    # The parents' size checks and the search for hot orders are independent: run them together.
    with ThreadPoolExecutor(max_workers=2) as pool:
        lookups_job = pool.submit(fact_lookups, tables, dim_city, dim_status, policy)
        hot_job = pool.submit(hot_orders, tables["order_items"], policy)
        lookups, (line_rows, hot) = lookups_job.result(), hot_job.result()
    return fact_from_lines(tables["order_items"], lookups, load_date, policy, line_rows, hot)
