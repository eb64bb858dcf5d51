"""Forget customers on request: their personal data goes from everything stored, their sales stay.

Requests are remembered in the mart, as ids alone. Every later refresh applies them to the customers it
stages and to the customer dimension, because the order database may still know these people.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from martforge.sources.parquet import read_table, write_table
from martforge.sources.tables import table_path
from martforge.sources.versions import (
    new_version, open_table, publish, remove_own_folder, table_folders, version_folders,
)

FORGOTTEN = "forgotten_customers"
# What stays of a forgotten customer, so that sales by customer and city don't change.
KEPT = ("customer_id", "customer_city", "customer_state")


def forgotten_customers(spark: SparkSession, mart_root: str) -> DataFrame | None:
    """Ids of all customers who have been forgotten; None if there never was a request."""
    return open_table(spark, mart_root, FORGOTTEN) if FORGOTTEN in table_folders(spark, mart_root) else None


def without_personal_data(
    customers: DataFrame, forgotten: DataFrame | None, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """``customers`` with nulls in place of what is known about forgotten ones; other rows are unchanged."""
    if forgotten is None:
        return customers
    ids = forgotten.select(F.col("customer_id").alias("_forgotten")).distinct()
    marked = lookup_join(customers, ids, ["customer_id"], ["_forgotten"], "left", policy)
    return marked.select(*[
        F.col(c) if c in KEPT else F.when(F.col("_forgotten").isNull(), F.col(c)).alias(c) for c in customers.columns
    ])


def forget_customers(spark: SparkSession, staging_root: str, mart_root: str, requests: DataFrame) -> None:
    """Remove the personal data of the customers in ``requests`` (customer_id) from staging and mart.

    The mart switches to a cleared customer dimension, and then the staged customers and the dimensions
    of all other versions are replaced too, those of stopped refreshes included. Someone who still reads an
    old version has to open it again. Unknown ids and repeated requests change nothing. If the job stops, run
    it again: the request is stored first, so no refresh brings the data back meanwhile.
    """
    ids = requests.select(F.col("customer_id").cast("long").alias("customer_id")).where("customer_id is not null")
    known = forgotten_customers(spark, mart_root)
    version = new_version(mart_root)
    write_table((ids if known is None else ids.union(known)).distinct(), table_path(version, FORGOTTEN))
    publish(spark, mart_root, {FORGOTTEN: table_path(version, FORGOTTEN)})
    forgotten = forgotten_customers(spark, mart_root)

    path = table_path(version, "dim_customer")
    write_table(without_personal_data(open_table(spark, mart_root, "dim_customer"), forgotten), path)
    publish(spark, mart_root, {"dim_customer": path})
    _clear(spark, table_path(staging_root, "customers"), version, forgotten)
    for folder, tables in version_folders(spark, mart_root).items():
        if folder != version and "dim_customer.parquet" in tables:
            _clear(spark, table_path(folder, "dim_customer"), version, forgotten)


def _clear(spark: SparkSession, path: str, version: str, forgotten: DataFrame) -> None:
    """Replace the table at ``path``; the cleared rows are complete elsewhere before the old ones go."""
    try:
        rows = read_table(spark, path)
    except AnalysisException:  # a write that was stopped has left no table, but perhaps a part of its data
        rows = open_table(spark, version.partition("/versions/")[0], "dim_customer").limit(0)
    copy = table_path(version, f"cleared-{uuid.uuid4().hex[:8]}")
    write_table(without_personal_data(rows, forgotten), copy)
    write_table(read_table(spark, copy), path)
    remove_own_folder(spark, copy)
