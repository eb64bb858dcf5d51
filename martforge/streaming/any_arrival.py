"""Keep the sales fact current while orders, lines, customers and products all arrive as streams.

A line may come long before its order, and a parent may come a second time after its lines were
counted. Every row that has arrived is therefore stored, and a batch adds exactly the combinations that
it makes possible. A line with its product is new if either of them is, and so is an order with its
customer. Both sides are marked so and joined once, keeping combinations with a new side: each is counted
once, in the batch that completes it, whatever the order of arrival. Lines and orders are stored by ranges of
order ids, and of the known ones a batch reads only the ranges near its own.

All four streams run as one query, so a batch has one id and one saved place in all of them. What a
batch stores is filed under its id, and it reads only what earlier ones stored; a batch that is repeated after
a stop replaces its own output.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martforge.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from martforge.plans.facts import buyer_chain, hot_orders, lines_with_products, product_chain, with_buyers
from martforge.streaming.fact_stream import LINE_COLUMNS, ORDERS_PER_RANGE, in_ranges_of, order_range, partial_sums

# What is kept of each streamed table.
COLUMNS = {
    "order_items": LINE_COLUMNS,
    "retail_orders": ("order_id", "order_date", "order_customer_id"),
    "customers": ("customer_id", "customer_city", "customer_state"),
    "products": ("product_id", "product_category_id"),
}
ORDER_KEYS = {"order_items": "order_item_order_id", "retail_orders": "order_id"}


def arrived(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All stored rows of a streamed table, with batch_id and, for lines and orders, order_range."""
    extra = "batch_id long" + (", order_range long" if name in ORDER_KEYS else "")
    full = T.StructType([*(schema[c] for c in COLUMNS[name]), *T.StructType.fromDDL(extra)])
    return spark.read.schema(full).parquet(f"{root}/arrived/{name}")


def maintain_fact_any_arrival(
    streams: Mapping[str, DataFrame],
    fixed: Mapping[str, DataFrame],
    root: str,
    available_now: bool = True,
    orders_per_range: int = ORDERS_PER_RANGE,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Keep the fact's partial sums current under ``<root>/partials``; read them with ``read_stream_fact``.

    ``streams`` has a streaming DataFrame for each table of ``COLUMNS``; ``fixed`` the tables that don't
    change: categories, departments and dim_city. Rows that have arrived lie under
    ``<root>/arrived`` and progress under ``<root>/progress``: start again with the same root to go on.
    """
    spark = next(iter(fixed.values())).sparkSession
    schemas = {name: streams[name].schema for name in COLUMNS}

    def write(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id", *by).parquet(path)

    def take(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name in COLUMNS:
                rows = batch.where(F.col(name).isNotNull()).select(f"{name}.*")
                by = []
                if name in ORDER_KEYS:
                    rows, by = rows.withColumn("order_range", order_range(ORDER_KEYS[name], orders_per_range)), ["order_range"]
                    rows = rows.repartition("order_range")
                write(rows, f"{root}/arrived/{name}", batch_id, *by)
        finally:
            batch.unpersist()
        stored = {name: arrived(spark, root, name, schemas[name]).where(F.col("batch_id") <= batch_id) for name in COLUMNS}
        added = new_combinations(stored, fixed, batch_id, orders_per_range, policy)
        if added is not None:
            write(added, f"{root}/partials", batch_id)

    tagged = [streams[name].select(F.struct(*columns).alias(name)) for name, columns in COLUMNS.items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    writer = every.writeStream.foreachBatch(take).option("checkpointLocation", f"{root}/progress")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def new_combinations(
    stored: Mapping[str, DataFrame], fixed: Mapping[str, DataFrame], batch_id: int, orders_per_range: int, policy: JoinPolicy
) -> DataFrame | None:
    """Partial sums of what the batch's rows add to the fact; None if it has no rows."""
    new = {name: df.where(F.col("batch_id") == batch_id).select(*COLUMNS[name]) for name, df in stored.items()}
    if all(df.isEmpty() for df in new.values()):
        return None
    known = {name: df.where(F.col("batch_id") < batch_id) for name, df in stored.items()}
    whole = {name: df.select(*COLUMNS[name]) for name, df in stored.items()}

    def near(name: str, ids: DataFrame, others: DataFrame) -> DataFrame:
        """Known rows of ``name`` whose orders may be among these."""
        return in_ranges_of(known[name], ids.union(others), "order_id", orders_per_range).select(*COLUMNS[name])

    def orders_with(name: str, order_id: str, key: str, parent: str, parent_id: str) -> DataFrame:
        """Orders of the known rows of ``name`` that have a new parent."""
        ids = new[parent].select(F.col(parent_id).alias("_new"))
        return lookup_join(known[name], ids, [key], ["_new"], "left_semi", policy).select(F.col(order_id).alias("order_id"))

    bought = orders_with("order_items", "order_item_order_id", "order_item_product_id", "products", "product_id")
    moved = orders_with("retail_orders", "order_id", "order_customer_id", "customers", "customer_id")
    near_lines = near("order_items", new["retail_orders"].select("order_id"), moved)
    near_orders = near("retail_orders", new["order_items"].select(F.col("order_item_order_id").alias("order_id")), bought)

    def lines(rows: DataFrame, products: DataFrame, fresh: bool) -> DataFrame:
        chain = product_chain(products.select(*COLUMNS["products"]), fixed["categories"], fixed["departments"], policy)
        return lines_with_products(rows, chain, policy).withColumn("_new_line", F.lit(fresh))

    def buyers(orders: DataFrame, customers: DataFrame, fresh: bool) -> DataFrame:
        chain = buyer_chain(orders, customers.select(*COLUMNS["customers"]), fixed["dim_city"], policy=policy)
        return chain.withColumn("_new_buyer", F.lit(fresh))

    known_lines = known["order_items"].select(*LINE_COLUMNS)
    known_orders = known["retail_orders"].select(*COLUMNS["retail_orders"])
    every_line = (
        lines(new["order_items"], whole["products"], True)
        .unionByName(lines(known_lines, new["products"], True))
        .unionByName(lines(near_lines, known["products"], False))
    )
    every_buyer = (
        buyers(new["retail_orders"], whole["customers"], True)
        .unionByName(buyers(known_orders, new["customers"], True))
        .unionByName(buyers(near_orders, known["customers"], False))
    )
    _, hot = hot_orders(every_line, policy)
    return partial_sums(with_buyers(every_line, every_buyer, hot, policy, lambda a, b: a["_new_line"] | b["_new_buyer"]))
