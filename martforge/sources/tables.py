"""The six operational tables of the order database and how to open them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from martforge.session import apply_recommended_conf

# The operational tables, in the order the nightly snapshot copies them.
SOURCE_TABLES = (
    "departments",
    "categories",
    "customers",
    "order_items",
    "retail_orders",
    "products",
)


def table_path(root: str, name: str) -> str:
    """Folder of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_tables(
    spark: SparkSession, root: str, names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Open each named Parquet table under ``root``; no data is read until an action runs.

    Opening a table reads its schema from the file footers (a small job per
    table), so the tables are opened concurrently. The session gets the recommended settings where it
    has none of its own, so that whatever is computed from the tables runs in tasks of bounded size.
    """
    apply_recommended_conf(spark)
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        frames = pool.map(lambda name: spark.read.parquet(table_path(root, name)), names)
        return dict(zip(names, frames))


def require_tables(tables: Mapping[str, DataFrame], names: Iterable[str]) -> None:
    missing = [n for n in names if n not in tables]
    if missing:
        raise KeyError(f"missing input tables: {', '.join(missing)}")
