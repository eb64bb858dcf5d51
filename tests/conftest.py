"""Shared fixtures: one local Spark session, DuckDB views over a data folder, row comparison.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01, sf0.1 and odd
table folders; it has no default.
"""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = ("departments", "categories", "products", "customers", "retail_orders", "order_items")
OTHER_TABLES = ("marketplace_customers", "peak_orders", "peak_order_items")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("martforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martforge-tests-"))
    yield session


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*SOURCE_TABLES, *(t for t in OTHER_TABLES if os.path.exists(f"{root}/{t}.parquet"))):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return f"{value:.6f}"
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset, with the same column names."""
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = as_multiset(cur.fetchall())
    got = as_multiset(df.collect())
    assert df.columns == expected_cols
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]}, extra {list(extra.items())[:3]}"
