"""Expose tables by name to Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame], prefix: str = "") -> dict[str, str]:
    """Register each DataFrame as a session temp view; returns table name -> view name."""
    names = {}
    for name, df in tables.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names[name] = view
    return names


def sql(spark: SparkSession, text: str, **views: str) -> DataFrame:
    """Run SQL whose ``{placeholders}`` name registered views."""
    return spark.sql(text.format(**views) if views else text)
