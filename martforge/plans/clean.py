"""A mart whose totals can be trusted: every delivered order line counts exactly once.

The plain mart passes its sources on as delivered, so a row delivered twice counts twice and a line
whose order, product or buyer is missing drops out. Here each source table is first reduced to one
row per id, and the fact keeps every line, with nulls where a parent record is missing. Rows
that say something else than the one kept for their id go to a quarantine table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join, row_counts
from martforge.plans.facts import aggregate_fact, hot_orders
from martforge.plans.refresh import DEFAULT_PARALLEL_WRITES, read_mart, run_all, table_counts, write_mart
from martforge.plans.star import MART_TABLES, StarOptions
from martforge.session import ensure_checkpoint_dir
from martforge.sources.parquet import check_disjoint_roots, read_table, write_table
from martforge.sources.tables import SOURCE_TABLES, load_tables, table_path
from martforge.sources.versions import manifest_numbers, publish

QUARANTINE = "quarantine"
# How many ids take about the memory of one row of a lookup table.
IDS_PER_ROW = 4


def repeated_ids(rows: DataFrame) -> DataFrame:
    """The ids (the first column) that several rows have, stored as they are needed more than once."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.groupBy(F.col(rows.columns[0]).alias("_id")).count().where("count > 1").select("_id").checkpoint()


def rows_of(rows: DataFrame, ids: DataFrame, how: str = "left_semi", policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """The rows with one of the repeated ``ids``, or with ``how="left_anti"`` the others."""
    if policy.max_broadcast_rows is not None:
        # Ids alone are small: more of them than of whole rows may be sent to every task, which spares shuffling the table.
        policy = replace(policy, max_broadcast_rows=IDS_PER_ROW * policy.max_broadcast_rows)
    # Repeated ids are rare and none is hot once it is reduced, so there are no hot keys to look for.
    return lookup_join(rows, ids, [rows.columns[0]], ["_id"], how, policy, null_safe=True, small_rows=ids.count(), hot={})


def one_row_per_id(rows: DataFrame, policy: JoinPolicy = DEFAULT_POLICY, repeated: DataFrame | None = None) -> DataFrame:
    """The smallest row of each id (the first column), comparing columns in order, nulls last.

    Repeated ids are found on the id column alone, so only their rows are shuffled whole. ``repeated``
    names them if they are known.
    """
    repeated = repeated_ids(rows) if repeated is None else repeated
    ranked = F.struct(*[part for c in rows.columns for part in (F.col(c).isNull().alias(f"{c} missing"), F.col(c))])
    several = rows_of(rows, repeated, policy=policy)
    smallest = several.groupBy(F.col(rows.columns[0]).alias("_id")).agg(F.min(ranked).alias("_row"))
    return rows_of(rows, repeated, "left_anti", policy).unionByName(
        smallest.select(*[F.col("_row").getField(c).alias(c) for c in rows.columns])
    )


def differing_rows(name: str, rows: DataFrame, kept: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Rows that differ from the one kept for their id: table_name, id and the row as JSON.

    Only rows of ``repeated`` ids can differ, so no others are compared.
    """
    repeated = repeated_ids(rows) if repeated is None else repeated
    key = rows.columns[0]
    delivered = rows_of(rows, repeated).select(F.col(key).alias("id"), F.struct(*rows.columns).alias("_row"))
    kept = rows_of(kept, repeated).select(F.col(key).alias("_id"), F.struct(*rows.columns).alias("_kept"))
    return (
        delivered.join(kept, delivered["id"].eqNullSafe(kept["_id"]))
        .where(~F.col("_row").eqNullSafe(F.col("_kept")))
        .select(F.lit(name).alias("table_name"), "id", F.to_json("_row", {"ignoreNullFields": "false"}).alias("row"))
    )


def complete_fact(
    tables: Mapping[str, DataFrame],
    dim_city: DataFrame,
    load_date: dt.date | str | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The sales fact over all lines of ``tables``, which hold one row per id.

    Keys are those the nearest record names, whether or not the record they point to exists.
    """
    n = row_counts({name: tables[name] for name in ("customers", "retail_orders", "products", "categories")})
    line_rows, hot = hot_orders(tables["order_items"], policy)
    buyers = lookup_join(
        tables["customers"].select(F.col("customer_id").alias("_buyer"), "customer_city", "customer_state"),
        dim_city, ["customer_city", "customer_state"], ["city_name", "city_state"],
        policy=policy, null_safe=True, big_rows=n["customers"],
    ).select("_buyer", "city_id")
    orders = lookup_join(
        tables["retail_orders"].select(
            F.col("order_id").alias("_order"), "order_date", F.col("order_customer_id").alias("customer_id")
        ),
        buyers, ["customer_id"], ["_buyer"], "left",
        policy=policy, small_rows=n["customers"], big_rows=n["retail_orders"],
    )
    products = lookup_join(
        tables["products"].select(F.col("product_id").alias("_product"), F.col("product_category_id").alias("category_id")),
        tables["categories"].select(F.col("category_id").alias("_category"), F.col("category_department_id").alias("department_id")),
        ["category_id"], ["_category"], "left",
        policy=policy, small_rows=n["categories"], big_rows=n["products"],
    )
    lines = tables["order_items"].select(
        F.col("order_item_order_id").alias("order_id"),
        F.col("order_item_product_id").alias("product_id"),
        F.col("order_item_subtotal").alias("_amount"),
        F.col("order_item_quantity").alias("_qty"),
    )
    lines = lookup_join(
        lines, products, ["product_id"], ["_product"], "left",
        policy=policy, small_rows=n["products"], big_rows=line_rows,
    )
    lines = lookup_join(
        lines, orders, ["order_id"], ["_order"], "left", policy=policy, small_rows=n["retail_orders"], hot=hot
    )
    return aggregate_fact(lines, False, load_date)


def build_clean_mart(
    spark: SparkSession, staging_root: str, clean_root: str, mart_root: str, options: StarOptions = StarOptions()
) -> DataFrame:
    """Store the reduced tables and the quarantine under ``clean_root``, the eight mart tables under ``mart_root``.

    Earlier tables there are replaced. The fact has no status key. Returns table_name and row_count
    per mart table, read back.
    """
    check_disjoint_roots(spark, staging_root, clean_root, mart_root)
    before = manifest_numbers(spark, mart_root)
    delivered = load_tables(spark, staging_root)
    repeated: dict[str, DataFrame] = {}

    def reduce_to_ids(name: str) -> None:
        repeated[name] = repeated_ids(delivered[name])
        write_table(one_row_per_id(delivered[name], repeated=repeated[name]), table_path(clean_root, name))

    run_all({n: (lambda n=n: reduce_to_ids(n)) for n in SOURCE_TABLES}, DEFAULT_PARALLEL_WRITES)
    clean = load_tables(spark, clean_root)
    differing = [differing_rows(name, delivered[name], clean[name], repeated[name]) for name in SOURCE_TABLES]
    write_table(reduce(DataFrame.unionByName, differing), table_path(clean_root, QUARANTINE))
    folders = write_mart(spark, clean_root, mart_root, options, only=[t for t in MART_TABLES if t != "fact_sales"])
    fact = complete_fact(clean, read_table(spark, folders["dim_city"]), options.load_date, options.join_policy)
    folders["fact_sales"] = folders["dim_city"].replace("dim_city", "fact_sales")
    write_table(fact, folders["fact_sales"])
    publish(spark, mart_root, folders, after=before[-1] if before else 0)
    return table_counts(read_mart(spark, mart_root))
