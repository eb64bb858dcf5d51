"""Forgotten customers: no stored file names them, now or after later refreshes."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martforge.plans.privacy import forget_customers, forgotten_customers
from martforge.plans.refresh import full_refresh, read_mart, write_mart
from martforge.plans.reports import sales_by_city_state
from martforge.plans.star import StarOptions
from tests.conftest import as_multiset, data_dir

OPTIONS = StarOptions(load_date="2025-01-01")


def known_about(root, ids):
    """Everything but place and id that any file under ``root`` says of the customers."""
    found = set()
    for path in Path(root).rglob("*.parquet"):
        if path.is_file() and "customer_fname" in pq.read_schema(path).names:
            for row in pq.ParquetFile(path).read().to_pylist():
                if row["customer_id"] in ids:
                    found |= {v for c, v in row.items() if c not in ("customer_id", "customer_city", "customer_state")} - {None}
    return found


def test_nothing_stored_names_forgotten_customers(spark, tmp_path):
    source, staging, mart = data_dir("odd"), f"{tmp_path}/staging", f"{tmp_path}/mart"
    full_refresh(spark, source, staging, mart, OPTIONS)
    write_mart(spark, staging, mart, OPTIONS)  # a refresh that stopped before the switch
    with pytest.raises(Exception):  # and one that stopped while it was writing customers
        broken = read_mart(spark, mart)["dim_customer"].selectExpr("*", "raise_error('stopped') AS x")
        broken.write.parquet(f"{mart}/versions/stopped/dim_customer.parquet")
    before = read_mart(spark, mart)
    customers, sales = as_multiset(before["dim_customer"].collect()), as_multiset(sales_by_city_state(before["fact_sales"], before["dim_city"]).collect())
    ids = [r.customer_id for r in before["dim_customer"].select("customer_id").distinct().orderBy("customer_id").limit(30).collect()]
    assert known_about(tmp_path, ids)

    requests = spark.createDataFrame([(i,) for i in [*ids[:20], ids[0], -5, None]], "customer_id long")
    for more in (requests, requests, spark.createDataFrame([(i,) for i in ids[20:]], "customer_id long")):
        forget_customers(spark, staging, mart, more)
    assert not known_about(tmp_path, ids)
    after = read_mart(spark, mart)
    rows = after["dim_customer"].collect()
    others = as_multiset(r for r in rows if r.customer_id not in ids)
    assert len(rows) == sum(customers.values()) and not others - customers
    assert as_multiset(sales_by_city_state(after["fact_sales"], after["dim_city"]).collect()) == sales
    assert forgotten_customers(spark, mart).count() == len(ids) + 1

    full_refresh(spark, source, staging, mart, OPTIONS)  # the source still names them
    assert not known_about(tmp_path, ids)
    assert as_multiset(read_mart(spark, mart)["dim_customer"].collect()) == as_multiset(rows)
