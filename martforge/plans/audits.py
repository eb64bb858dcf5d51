"""Audits of what the star's inner joins silently do: lost lines, repeated keys, orphans.

The fact keeps plain inner-join semantics on purpose; these jobs make the
consequences visible. Every audit reads whole tables and runs distributed:
parent tables are first reduced to one row per key (with flags), so a line
meets at most one row per parent chain and nothing multiplies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join, row_counts
from martforge.session import ensure_checkpoint_dir

# Reasons a line never reaches the fact, in the order they are tested.
DROP_REASONS = (
    "order_missing",
    "customer_missing",
    "city_missing",
    "product_missing",
    "category_missing",
    "department_missing",
)

# The key of each source table, as the repeated-key audit checks it.
TABLE_KEYS = (
    ("departments", "department_id"),
    ("categories", "category_id"),
    ("products", "product_id"),
    ("customers", "customer_id"),
    ("retail_orders", "order_id"),
    ("order_items", "order_item_id"),
)


def _any(col: str, alias: str) -> Column:
    return F.max(F.coalesce(F.col(col), F.lit(False))).alias(alias)


def order_reach(orders: DataFrame, customers: DataFrame, customer_rows: int | None = None) -> DataFrame:
    """Per distinct order_id: whether some order row finds its buyer, and a buyer with a city.

    ``customer_rows`` (the customers table's row count) bounds the per-customer
    lookup, so its size check needs no extra aggregation.
    """
    buyers = customers.groupBy(F.col("customer_id").alias("_cust")).agg(
        F.max(F.col("customer_city").isNotNull() & F.col("customer_state").isNotNull()).alias("_city_ok")
    )
    rows = lookup_join(
        orders.select("order_id", "order_customer_id"), buyers, ["order_customer_id"], ["_cust"], how="left",
        small_rows=customer_rows,
    )
    return rows.groupBy(F.col("order_id").alias("_oid")).agg(
        F.max(F.col("_cust").isNotNull()).alias("_customer_ok"), _any("_city_ok", "_city_ok")
    )


def product_reach(
    products: DataFrame,
    categories: DataFrame,
    departments: DataFrame,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Per distinct product_id: whether some product row finds its category, and one with a department.

    ``sizes`` may hold the row counts of ``departments`` and ``categories``,
    which bound the per-key lookups (a grouping never has more rows than its input).
    """
    sizes = sizes or {}
    deps = departments.select(F.col("department_id").alias("_dep")).distinct()
    cats = lookup_join(
        categories.select("category_id", "category_department_id"),
        deps, ["category_department_id"], ["_dep"], how="left", small_rows=sizes.get("departments"),
    ).groupBy(F.col("category_id").alias("_cat")).agg(F.max(F.col("_dep").isNotNull()).alias("_dep_ok"))
    rows = lookup_join(
        products.select("product_id", "product_category_id"), cats, ["product_category_id"], ["_cat"], how="left",
        small_rows=sizes.get("categories"),
    )
    return rows.groupBy(F.col("product_id").alias("_pid")).agg(
        F.max(F.col("_cat").isNotNull()).alias("_category_ok"), _any("_dep_ok", "_department_ok")
    )


def line_drop_reasons(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every order line with ``reason``: null if it reaches the fact, else the first reason it is lost."""
    lines = tables["order_items"].select(
        "order_item_id", "order_item_order_id", "order_item_product_id", "order_item_subtotal"
    )
    # Row counts of the parent tables bound every per-key lookup below; counted together.
    sizes = row_counts({name: tables[name] for name in ("customers", "departments", "categories", "products")})
    orders = order_reach(tables["retail_orders"], tables["customers"], sizes["customers"]).withColumn(
        "_order_ok", F.lit(True)
    )
    prods = product_reach(tables["products"], tables["categories"], tables["departments"], sizes).withColumn(
        "_product_ok", F.lit(True)
    )
    with_products = lookup_join(
        lines, prods, ["order_item_product_id"], ["_pid"], how="left", small_rows=sizes["products"]
    )
    joined = with_products.join(
        orders, with_products["order_item_order_id"] == orders["_oid"], "left"
    )
    # The failing test for each reason, in the order of DROP_REASONS.
    failing = (
        F.col("_order_ok").isNull(),
        ~F.col("_customer_ok"),
        ~F.col("_city_ok"),
        F.col("_product_ok").isNull(),
        ~F.col("_category_ok"),
        ~F.col("_department_ok"),
    )
    reason = F.when(failing[0], F.lit(DROP_REASONS[0]))
    for name, test in zip(DROP_REASONS[1:], failing[1:]):
        reason = reason.when(test, F.lit(name))
    return joined.select(
        "order_item_id", "order_item_order_id", "order_item_product_id", "order_item_subtotal",
        reason.alias("reason"),
    )


def dropped_lines_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each order line (every copy) that reaches no fact row, with the first reason."""
    return line_drop_reasons(tables).where(F.col("reason").isNotNull())


def dropped_lines_by_reason(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count and money of lost lines per reason that occurs."""
    return dropped_lines_audit(tables).groupBy("reason").agg(
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.sum("order_item_subtotal").cast("decimal(28,2)").alias("subtotal_sum"),
    )


def reconciliation_report(tables: Mapping[str, DataFrame], fact: DataFrame) -> DataFrame:
    """One row accounting for all lines: kept and dropped counts and money, and the fact's total.

    Lines and fact rows go through one global aggregation (a union, no join),
    so each task ships one partial row.
    """
    lines = line_drop_reasons(tables).select(
        F.col("order_item_subtotal").cast("decimal(18,2)").alias("_sub"),
        F.col("reason").isNull().alias("_kept"),
        F.lit(None).cast("decimal(28,2)").alias("_fact"),
        F.lit(True).alias("_is_line"),
    )
    facts = fact.select(
        F.lit(None).cast("decimal(18,2)").alias("_sub"),
        F.lit(None).cast("boolean").alias("_kept"),
        F.col("sales_amount").cast("decimal(28,2)").alias("_fact"),
        F.lit(False).alias("_is_line"),
    )
    money = "decimal(38,2)"

    def total(expr: Column) -> Column:
        return F.coalesce(F.sum(expr), F.lit(0)).cast(money)

    return lines.unionByName(facts).agg(
        F.count_if(F.col("_is_line")).cast("long").alias("total_lines"),
        total(F.col("_sub")).alias("total_subtotal"),
        F.count_if(F.col("_is_line") & F.col("_kept")).cast("long").alias("kept_lines"),
        total(F.when(F.col("_kept"), F.col("_sub"))).alias("kept_subtotal"),
        F.count_if(F.col("_is_line") & ~F.col("_kept")).cast("long").alias("dropped_lines"),
        total(F.when(~F.col("_kept"), F.col("_sub"))).alias("dropped_subtotal"),
        total(F.col("_fact")).alias("fact_sales_amount"),
    )


def repeated_keys_audit(
    tables: Mapping[str, DataFrame], keys: tuple[tuple[str, str], ...] = TABLE_KEYS
) -> DataFrame:
    """Key values stored in more than one row, per table, with copies and distinct rows.

    Keys are first counted on the key column alone (partial aggregation, one
    small shuffle) and the repeated ones stored in the checkpoint folder; only
    rows of repeated keys go on to the whole-row comparison, where nulls
    compare equal to nulls.
    """
    parts = []
    for table, key in keys:
        df = tables[table]
        ensure_checkpoint_dir(df.sparkSession)
        # Derived once and stored: the size check and the join then read the stored keys
        # instead of aggregating the whole table twice.
        repeated = (
            df.groupBy(F.col(key).alias("_k")).count().where(F.col("count") > 1).select("_k").checkpoint()
        )
        rows = lookup_join(df, repeated, [key], ["_k"], how="left_semi")
        per_row = rows.groupBy(*df.columns).count()
        parts.append(
            per_row.groupBy(F.col(key).cast("long").alias("key_value")).agg(
                F.sum("count").cast("long").alias("copies"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            ).select(F.lit(table).alias("table_name"), "key_value", "copies", "distinct_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orders_without_lines(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct order ids that no order line names."""
    lines = order_items.select(F.col("order_item_order_id").alias("_oid")).distinct()
    ids = orders.select("order_id").distinct()
    return ids.join(lines, ids["order_id"] == lines["_oid"], "left_anti")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct customer ids that no order names as buyer.

    Buyers are de-duplicated first (map-side), so the guest account's many
    orders shrink to one row per task before the shuffle.
    """
    buyers = orders.select(F.col("order_customer_id").alias("_cid")).distinct()
    ids = customers.select("customer_id").distinct()
    return ids.join(buyers, ids["customer_id"] == buyers["_cid"], "left_anti")


def unsold_products(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct product ids that no order line names, whatever happens to the line later."""
    sold = order_items.select(F.col("order_item_product_id").alias("_pid")).distinct()
    ids = products.select("product_id").distinct()
    return ids.join(sold, ids["product_id"] == sold["_pid"], "left_anti")


def fact_integrity_check(
    fact: DataFrame, dims: Mapping[str, DataFrame], policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Per fact link, the fact's row count and how many rows find no dimension row.

    One pass over the fact: each dimension contributes its distinct keys (so
    no fact row multiplies) and a flag; the time link matches null-safely.
    Large dimensions join by shuffle, where adaptive execution splits skewed keys.
    """
    links = (
        ("customer", "customer_id", dims["dim_customer"], "customer_id", False),
        ("city", "city_id", dims["dim_city"], "city_id", False),
        ("product", "product_id", dims["dim_product"], "product_id", False),
        ("category", "category_id", dims["dim_category"], "category_id", False),
        ("department", "department_id", dims["dim_department"], "department_id", False),
        ("time", "order_date", dims["dim_time"], "date", True),
    )
    rows = fact.select(*{fk for _, fk, _, _, _ in links})
    # A dimension's row count bounds its distinct keys; all six are counted together.
    bounds = row_counts({name: dim for name, _, dim, _, _ in links})
    for name, fk, dim, dk, null_safe in links:
        keys = dim.select(F.col(dk).alias(f"_{name}_key")).distinct().withColumn(f"_{name}_found", F.lit(True))
        rows = lookup_join(
            rows, keys, [fk], [f"_{name}_key"], how="left", null_safe=null_safe,
            policy=policy, small_rows=bounds[name], hot={},
        )
    agg = rows.agg(
        F.count(F.lit(1)).cast("long").alias("_n"),
        *[F.count_if(F.col(f"_{name}_found").isNull()).cast("long").alias(f"_m_{name}") for name, *_ in links],
    )
    stack = ", ".join(f"'{name}', _n, _m_{name}" for name, *_ in links)
    return agg.select(F.expr(f"stack({len(links)}, {stack}) AS (link, fact_rows, missing)"))


def _spelling_variants(values: DataFrame, value_col: str, group_cols: list[str], count_name: str) -> DataFrame:
    """Values that collide once upper-cased and trimmed, within the same ``group_cols``."""
    per_value = values.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).cast("long").alias(count_name))
    norm = F.upper(F.trim(F.col(value_col)))
    keyed = per_value.withColumn("_norm", norm)
    clashing = keyed.groupBy(*group_cols, "_norm").agg(F.count(F.lit(1)).alias("_variants")).where(
        F.col("_variants") > 1
    )
    return keyed.join(clashing, [*group_cols, "_norm"], "left_semi")


def status_variants_audit(orders: DataFrame) -> DataFrame:
    """Order statuses spelled several ways (case, surrounding blanks), with orders per spelling.

    Each spelling becomes its own status key in the star, so these values
    split one status across several keys.
    """
    statuses = orders.select("order_status").where(F.col("order_status").isNotNull())
    found = _spelling_variants(statuses, "order_status", [], "order_count")
    return found.select(
        F.col("_norm").alias("normalized_status"), F.col("order_status").alias("status_name"), "order_count"
    )


def city_variants_audit(customers: DataFrame) -> DataFrame:
    """City names spelled several ways within one state (case, surrounding blanks), with customers per spelling.

    Each spelling gets its own city key, which splits one city's sales.
    """
    cities = customers.select("customer_city", "customer_state").where(
        F.col("customer_city").isNotNull() & F.col("customer_state").isNotNull()
    )
    found = _spelling_variants(cities, "customer_city", ["customer_state"], "customer_count")
    return found.select(
        F.col("_norm").alias("normalized_city"),
        F.col("customer_state").alias("city_state"),
        F.col("customer_city").alias("city_name"),
        "customer_count",
    )
