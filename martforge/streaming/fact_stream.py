"""Keep the sales fact current while order lines arrive as a stream.

The other five tables and the stored city dimension are static while the
stream runs. Each micro-batch of lines is joined to the resolved parent
chains and reduced to per-grain partial sums, which are written under
``<partials_root>/batch_id=<n>`` with dynamic partition overwrite. Spark
records a batch's input in the checkpoint before running it and replays the
same input under the same id after a restart, so a replayed batch replaces
its own partials: nothing is lost or counted twice, and no state store grows
with the history. The fact is the sum of all partials per grain, which does
not depend on where the batch boundaries fell.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from martforge.functions import load_stamp
from martforge.operators.joins import DEFAULT_POLICY, JoinPolicy
from martforge.plans.facts import FACT_MONEY, FactLookups, fact_grain, joined_lines
from martforge.sources.parquet import read_table, write_table

# Successive order ids that are stored together.
ORDERS_PER_RANGE = 1 << 20
LINE_COLUMNS = (
    "order_item_order_id",
    "order_item_product_id",
    "order_item_quantity",
    "order_item_subtotal",
)


def _partials_schema(with_status: bool) -> T.StructType:
    """Columns of the stored partial sums; given when reading, as a stream without sales stores no file."""
    kinds = {"order_date": "timestamp_ntz"}
    grain = [f"{name} {kinds.get(name, 'long')}" for name in fact_grain(with_status)]
    return T.StructType.fromDDL(", ".join([*grain, f"sales_amount {FACT_MONEY}", "units_sold long", "batch_id long"]))


def fact_partials(batch: DataFrame, lookups: FactLookups, policy: JoinPolicy) -> DataFrame:
    return partial_sums(joined_lines(batch, lookups, policy), lookups.with_status)


def partial_sums(rows: DataFrame, with_status: bool = False) -> DataFrame:
    return rows.groupBy(*fact_grain(with_status)).agg(
        F.sum("_amount").cast(FACT_MONEY).alias("sales_amount"), F.sum("_qty").alias("units_sold")
    )


def order_range(order_id: str, orders_per_range: int = ORDERS_PER_RANGE) -> Column:
    """The range of successive order ids that an id falls into."""
    return F.floor(F.col(order_id) / orders_per_range)


def in_ranges_of(stored: DataFrame, rows: DataFrame, order_id: str, orders_per_range: int = ORDERS_PER_RANGE) -> DataFrame:
    """The part of a table stored by ``order_range`` that can match ``rows``; other ranges' files are not opened.

    Orders arrive roughly in the order of their ids, so a batch touches few ranges.
    """
    ranges = rows.select(order_range(order_id, orders_per_range)).distinct().collect()
    return stored.where(F.col("order_range").isin([r[0] for r in ranges if r[0] is not None])).drop("order_range")


def store_lookups(lookups: FactLookups, root: str, orders_per_range: int = ORDERS_PER_RANGE) -> FactLookups:
    """Write both resolved parent chains under ``root`` once and reopen them, the orders by ranges of their ids.

    They serve any number of runs of the stream, so a restart need not resolve them again.

    The parent tables are static while the stream runs, so every micro-batch
    can join the stored chains instead of joining orders, customers, cities,
    products, categories and departments again.
    """
    spark = lookups.buyers.sparkSession
    buyers = lookups.buyers.withColumn("order_range", order_range("order_id", orders_per_range))
    write_table(buyers, f"{root}/buyers", partition_by=["order_range"])
    write_table(lookups.products, f"{root}/products")
    products = read_table(spark, f"{root}/products")
    return FactLookups(
        buyers=read_table(spark, f"{root}/buyers", schema=buyers.schema),
        products=products,
        with_status=lookups.with_status,
        product_rows=products.count(),
    )


def maintain_fact(
    lines: DataFrame,
    lookups: FactLookups,
    partials_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    policy: JoinPolicy = DEFAULT_POLICY,
    lookup_root: str | None = None,
    orders_per_range: int = ORDERS_PER_RANGE,
) -> StreamingQuery:
    """Keep the fact's partial sums current from ``lines``, any streaming DataFrame of order lines.

    ``lines`` needs the four line columns of ``LINE_COLUMNS`` (a Kafka or
    table stream parsed into them works as well as files). With
    ``available_now`` the query processes what is there and stops; otherwise
    it keeps running. With ``lookup_root`` the parent chains are stored there
    once (see ``store_lookups``), and a micro-batch reads only the orders whose ids
    lie near its own; the product chain is counted once here, not per batch. ``lookups`` that
    ``store_lookups`` has returned are used in the same way.
    """
    if lookup_root is not None:
        lookups = store_lookups(lookups, lookup_root, orders_per_range)
    elif lookups.product_rows is None and policy.max_broadcast_rows is not None:
        lookups = FactLookups(
            lookups.buyers, lookups.products, lookups.with_status, lookups.products.count()
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # counted, sampled and joined, but read once
        try:
            near = lookups
            if "order_range" in lookups.buyers.columns:
                near = replace(lookups, buyers=in_ranges_of(lookups.buyers, batch, "order_item_order_id", orders_per_range))
            (
                fact_partials(batch, near, policy)
                .withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(partials_root)
            )
        finally:
            batch.unpersist()

    writer = lines.select(*LINE_COLUMNS).writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_fact_stream(
    spark: SparkSession,
    lines_dir: str,
    lines_schema: T.StructType,
    lookups: FactLookups,
    partials_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    policy: JoinPolicy = DEFAULT_POLICY,
    lookup_root: str | None = None,
) -> StreamingQuery:
    """``maintain_fact`` over Parquet files of order lines arriving in ``lines_dir``.

    ``max_files_per_trigger`` bounds how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(lines_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return maintain_fact(
        reader.parquet(lines_dir), lookups, partials_root, checkpoint_dir, available_now, policy, lookup_root
    )


def _latest_rollup(spark: SparkSession, compacted_root: str | None) -> int | None:
    """Last batch id folded into the newest complete roll-up, or None."""
    if compacted_root is None:
        return None
    try:
        row = spark.read.parquet(compacted_root).agg(F.max("through")).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def compact_fact(
    spark: SparkSession,
    partials_root: str,
    compacted_root: str,
    through: int,
    with_status: bool = False,
) -> int:
    """Fold the partials of batches up to ``through`` into ``<compacted_root>/through=<n>``.

    ``through`` must be a batch the stream has finished (for example
    ``query.lastProgress["batchId"]``). Each roll-up is a new folder built from
    the previous roll-up plus the newer partials; none is ever rewritten, so a
    reader always finds a complete one, and a failed roll-up leaves no files
    behind. Returns the batch id the newest roll-up reaches.
    """
    grain = fact_grain(with_status)
    done = _latest_rollup(spark, compacted_root)
    if done is not None and done >= through:
        return done
    partials = spark.read.parquet(partials_root).where(F.col("batch_id") <= through)
    if done is not None:
        partials = partials.where(F.col("batch_id") > done)
    parts = partials.select(*grain, "sales_amount", "units_sold")
    if done is not None:
        base = spark.read.parquet(compacted_root).where(F.col("through") == done)
        parts = parts.unionByName(base.select(*grain, "sales_amount", "units_sold"))
    rolled = parts.groupBy(*grain).agg(
        F.sum("sales_amount").alias("sales_amount"), F.sum("units_sold").alias("units_sold")
    )
    write_table(rolled, f"{compacted_root}/through={through}")
    return through


def read_stream_fact(
    spark: SparkSession,
    partials_root: str,
    load_date: dt.date | str | None = None,
    with_status: bool = False,
    compacted_root: str | None = None,
) -> DataFrame:
    """The fact as of the batches written so far: partial sums added up per grain.

    With ``compacted_root``, the newest roll-up is read with only the
    partials of later batches (their folders are skipped by partition
    pruning), so reading does not grow with the age of the stream.
    """
    grain = fact_grain(with_status)
    parts = spark.read.schema(_partials_schema(with_status)).parquet(partials_root)
    done = _latest_rollup(spark, compacted_root)
    if done is not None:
        rollup = spark.read.parquet(compacted_root).where(F.col("through") == done)
        parts = parts.where(F.col("batch_id") > done).select(*grain, "sales_amount", "units_sold").unionByName(
            rollup.select(*grain, "sales_amount", "units_sold")
        )
    return (
        # An order's rows lie side by side in each batch. Moved together, they take less room in the shuffle.
        parts.repartition("order_id")
        .groupBy(*grain)
        .agg(
            F.sum("sales_amount").cast(FACT_MONEY).alias("sales_amount"),
            F.sum("units_sold").cast("long").alias("units_sold"),
        )
        .select(*grain, "sales_amount", "units_sold", load_stamp(load_date).alias("load_date"))
    )
