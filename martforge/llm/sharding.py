"""Shards that all hold the same mixture of sources.

Proportional stratified interleaving: rows are shuffled by a seeded hash within their source,
each gets its fractional rank there (the middle of its place, between 0 and 1), and all rows are
put in order of that fraction. Any stretch of this order holds every source in proportion, so
cutting it into equal stretches gives shards whose row counts differ by one at most and whose
mixtures match that of the whole.

Both rankings sort small buckets and add the counts of earlier buckets, so a source that holds a
third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.ranks import with_rank
from martforge.llm.storage import shuffle_partitions


def interleave(docs: DataFrame, shards: int = 8, seed: int = 17, source: str = "source") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard, from 0) to every row.

    The order within a source follows a hash of ``doc_id`` and the seed; rows that repeat a
    doc_id, or lack one, follow each other in any order and are interchangeable. A null source
    is a source of its own. Columns of ``docs`` named shard or slot are replaced. An empty table
    stays empty.
    """
    buckets = shuffle_partitions(docs)
    rows = docs.select(
        F.col(source).alias("source"),
        F.xxhash64(F.lit(seed), "doc_id").alias("shuffled"),
        F.struct(*[docs[c] for c in docs.columns if c not in ("shard", "slot")]).alias("row"),
    )
    sizes = rows.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("in_source"))
    spread = F.floor((F.col("shuffled") / 2.0**64 + 0.5) * buckets)
    rows = with_rank(rows, ["source"], ["shuffled"], spread, "rank")
    rows = rows.join(sizes, rows["source"].eqNullSafe(sizes["_source"])).select(
        ((F.col("rank") + 0.5) / F.col("in_source")).alias("fraction"), "shuffled", "source", "row"
    )
    total = docs.agg(F.count("*").alias("total"))
    rows = with_rank(
        rows.withColumn("all", F.lit(0)), ["all"], ["fraction", "shuffled", "source"],
        F.floor(F.col("fraction") * buckets), "place",
    )
    # Shard k starts at place ceil(k * total / shards): a broadcast of one row carries the total.
    return (
        rows.join(F.broadcast(total))
        .withColumn("shard", F.expr(f"cast(place * {shards} div total as int)"))
        .withColumn("slot", F.expr(f"place - (shard * total + {shards - 1}) div {shards}"))
        .select("row.*", "shard", "slot")
    )
