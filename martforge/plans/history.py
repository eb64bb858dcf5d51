"""Where each customer lived and since when, kept from snapshots that only show the present.

The history lies in the mart's versions. Rows that still hold are rewritten with each snapshot; rows
that have ended are stored once and never read again by the loading job, so it costs as much as one
snapshot however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from martforge.sources.parquet import write_table
from martforge.sources.tables import table_path
from martforge.sources.versions import manifest_numbers, new_version, open_table, publish, table_folders

CURRENT, ENDED = "customer_history_current", "customer_history_ended"
HISTORY = "customer_id long, customer_city string, customer_state string, valid_from date, valid_to date"


def load_snapshot(spark: SparkSession, root: str, customers: DataFrame, as_of: dt.date | str) -> bool:
    """Add a snapshot of ``customers`` (one row per customer_id) to the history under ``root``.

    Customers who are gone or live elsewhere since ``as_of`` get an end to their row, and those who are new,
    back or elsewhere a new row. Returns whether anything changed. A snapshot that changes something must
    be later than those before it.
    """
    numbers = manifest_numbers(spark, root)
    folders = table_folders(spark, root, numbers[-1]) if numbers else {}
    rows = open_table(spark, root, CURRENT, numbers[-1]) if CURRENT in folders else spark.createDataFrame([], HISTORY)
    day = F.lit(as_of).cast("date")
    now = customers.select(F.col("customer_id").alias("_id"), F.col("customer_city").alias("_city"), F.col("customer_state").alias("_state"))
    both = rows.join(now, rows["customer_id"] == now["_id"], "full")
    known, seen = F.col("customer_id").isNotNull(), F.col("_id").isNotNull()
    stays = known & seen & F.col("customer_city").eqNullSafe(F.col("_city")) & F.col("customer_state").eqNullSafe(F.col("_state"))
    version = new_version(root)
    path = table_path(version, "customer_history_compared")
    write_table(both.withColumn("_stays", stays), path)
    both = spark.read.parquet(path)

    ended = both.where(known & ~F.col("_stays"))
    started = both.where(seen & ~F.col("_stays"))
    if CURRENT in folders and ended.isEmpty() and started.isEmpty():
        return False
    if not ended.where(F.col("valid_from") >= day).isEmpty():
        raise ValueError(f"the history already holds a snapshot of {as_of} or later")
    columns = rows.columns
    new = started.select(
        F.col("_id").alias("customer_id"), F.col("_city").alias("customer_city"), F.col("_state").alias("customer_state"),
        day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
    )
    write_table(both.where("_stays").select(*columns).unionByName(new), table_path(version, CURRENT))
    write_table(ended.withColumn("valid_to", day).select(*columns), table_path(version, ENDED))
    publish(
        spark, root,
        {CURRENT: table_path(version, CURRENT), ENDED: [*folders.get(ENDED, []), table_path(version, ENDED)]},
        after=numbers[-1] if numbers else 0,
    )
    return True


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """customer_id, customer_city, customer_state, valid_from and valid_to (null: still so)."""
    number = manifest_numbers(spark, root)[-1]
    return open_table(spark, root, ENDED, number).unionByName(open_table(spark, root, CURRENT, number))


def with_city_at_purchase(fact: DataFrame, history: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """``fact`` with customer_city and customer_state as they were at order_date; nulls where that isn't known."""
    # A customer's homes are few, so they travel as one row and no fact row is ever doubled.
    homes = history.groupBy(F.col("customer_id").alias("_buyer")).agg(
        F.collect_list(F.struct("valid_from", "valid_to", "customer_city", "customer_state")).alias("_homes")
    )
    joined = lookup_join(fact, homes, ["customer_id"], ["_buyer"], "left", policy)
    bought = F.col("order_date")

    def valid(home):
        until = home["valid_to"].cast("timestamp_ntz")
        return (home["valid_from"].cast("timestamp_ntz") <= bought) & (until.isNull() | (until > bought))

    home = F.get(F.filter("_homes", valid), F.lit(0))
    return joined.select(*fact.columns, home["customer_city"].alias("customer_city"), home["customer_state"].alias("customer_state"))


def sales_by_city_at_purchase(fact: DataFrame, history: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Money, units and orders per city in which the buyers lived when they ordered."""
    return with_city_at_purchase(fact, history, policy).groupBy("customer_city", "customer_state").agg(
        F.sum("sales_amount").cast("decimal(38,2)").alias("sales_amount"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.count_distinct("order_id").cast("long").alias("order_count"),
    )
