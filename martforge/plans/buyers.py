"""How many different customers bought, exactly, in any range of days.

Buyers can't be added up: who bought on two days is one buyer. Two small tables are derived from the
fact once, and questions are answered from them:

* ``buyer_days``: each customer's buying days per department (null: any department). One pass over
  them gives the buyers of the last n days for every day: a customer counts from a purchase until n
  days later or the next purchase, so only these two moments are summed up.
* ``buyer_bitmaps``: a bit per customer for each department and day. Bitmaps of any days and departments
  merge in every task before they are shuffled, so a range costs no more than its days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from martforge.operators.surrogate_keys import dense_keys


def buyer_days(fact: DataFrame) -> DataFrame:
    """department_id, customer_id and day of all purchases with a date, once each; null department: all of them."""
    day = F.col("order_date").cast("date").alias("day")
    days = fact.where("order_date is not null").select("department_id", "customer_id", day).distinct()
    return days.unionByName(days.select(F.lit(None).cast("long").alias("department_id"), "customer_id", "day").distinct())


def buyer_bitmaps(days: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """department_id, day, bucket and buyers: the customers of ``buyer_days`` as bitmaps.

    Customers are numbered densely for this, so a bucket's bits are well filled. A bitmap's customers are
    brought together before they are sorted for it: no task sorts more than it got from the shuffle.
    """
    numbers = dense_keys(days, ["customer_id"], "number").withColumnRenamed("customer_id", "_buyer")
    named = lookup_join(days.where("department_id is not null"), numbers, ["customer_id"], ["_buyer"], policy=policy)
    bits = named.select("department_id", "day", F.bitmap_bucket_number("number").alias("bucket"), "number")
    return bits.repartition("department_id", "day", "bucket").groupBy("department_id", "day", "bucket").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("buyers")
    )


def buyers_between(
    bitmaps: DataFrame, first: dt.date | str, last: dt.date | str, by: Sequence[str] = ("department_id",)
) -> DataFrame:
    """Different buyers from ``first`` to ``last``, both included, per ``by`` (nothing: in all departments)."""
    some = bitmaps.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    merged = some.groupBy(*by, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("buyers")).alias("n"))
    return merged.groupBy(*by).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("buyers"))


def active_buyers(days: DataFrame, last_day: dt.date | None, spans: Sequence[int] = (7, 28, 365)) -> DataFrame:
    """Per department_id and day until ``last_day``: the different buyers of the last n days, for each of ``spans``.

    Days without a buyer in the longest span have no row.
    """
    following = F.lead("day").over(Window.partitionBy("department_id", "customer_id").orderBy("day"))
    counts = [f"buyers_{n}" for n in spans]
    start = F.struct("day", *[F.lit(1).alias(c) for c in counts])
    ends = [
        F.struct(F.least(F.date_add("day", n), "_next").alias("day"), *[F.lit(-(n == m)).cast("int").alias(c) for m, c in zip(spans, counts)])
        for n in spans
    ]
    moments = days.withColumn("_next", following).select("department_id", F.inline(F.array(start, *ends)))
    # One row per department and day at most from here on.
    changes = moments.groupBy("department_id", "day").agg(*[F.sum(c).alias(c) for c in counts])
    by_day = Window.partitionBy("department_id").orderBy("day")
    until = F.least(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day).cast("date"))
    sums = changes.select("department_id", "day", until.alias("_until"), *[F.sum(c).over(by_day).cast("long").alias(c) for c in counts])
    longest = f"buyers_{max(spans)}"
    return sums.where((F.col(longest) > 0) & (F.col("day") <= F.col("_until"))).select(
        "department_id", F.explode(F.sequence("day", "_until")).alias("day"), *counts
    )
