"""Positions of rows within large groups, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, groups: Sequence[str], order: Sequence[str], bucket: Column, name: str) -> DataFrame:
    """Add ``name``: each row's 0-based position in its group, by the ``order`` columns.

    ``bucket`` must rise with that order (a coarse form of its first column). Rows are sorted
    within one bucket of one group only; the counts of the buckets before it are added. A null
    group is a group of its own. ``_bucket``, ``_before`` and ``_g*`` are taken as working names.
    """
    df = df.withColumn("_bucket", bucket)
    sizes = df.groupBy(*groups, "_bucket").count()
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        F.col("_bucket").alias("_gb"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"),
    )
    same = df["_bucket"] == before["_gb"]
    for i, g in enumerate(groups):
        same &= df[g].eqNullSafe(before[f"_g{i}"])
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (
        df.join(before, same)
        .withColumn(name, F.col("_before") + F.row_number().over(within) - 1)
        .drop("_bucket", "_before", "_gb", *[f"_g{i}" for i in range(len(groups))])
    )
