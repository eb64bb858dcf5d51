"""Staging, mart build and refresh: overwrite semantics, checks before writes, partitioned fact."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martforge.plans.refresh import build_mart, full_refresh, read_mart, stage_tables, write_partitioned_fact
from martforge.plans.schemas import check_columns
from martforge.plans.star import MART_TABLES, StarOptions, build_star
from martforge.sources.parquet import check_disjoint_roots, write_table
from martforge.sources.tables import SOURCE_TABLES, load_tables, table_path
from tests.conftest import as_multiset, data_dir

OPTIONS = StarOptions(load_date="2025-01-01")


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="martforge-refresh-")


def test_roots_must_not_overlap(spark):
    with pytest.raises(ValueError):
        check_disjoint_roots(spark, "/data/x", "/data/x/")
    with pytest.raises(ValueError):
        check_disjoint_roots(spark, "/data/x", "/data/x/mart")
    check_disjoint_roots(spark, "/data/x", "/data/xy")


def test_staging_copies_all_rows_and_columns(spark, work):
    root = data_dir("odd")
    summary = {r.table_name: (r.row_count, r.column_count) for r in stage_tables(spark, root, work).collect()}
    for name in SOURCE_TABLES:
        src = spark.read.parquet(table_path(root, name))
        staged = spark.read.parquet(table_path(work, name))
        assert staged.schema == src.schema
        assert summary[name] == (src.count(), len(src.columns))
        assert staged.exceptAll(src).count() == 0 and src.exceptAll(staged).count() == 0
    # A rerun replaces each copy rather than appending to it.
    again = {r.table_name: r.row_count for r in stage_tables(spark, root, work).collect()}
    assert again == {k: v[0] for k, v in summary.items()}


def test_refresh_twice_gives_the_same_mart(spark, work):
    root = data_dir("sf0.001")
    first = {r.table_name: r.row_count for r in full_refresh(spark, root, f"{work}/s", f"{work}/m", OPTIONS).collect()}
    stored = {name: df.collect() for name, df in read_mart(spark, f"{work}/m").items()}
    second = {r.table_name: r.row_count for r in full_refresh(spark, root, f"{work}/s", f"{work}/m", OPTIONS).collect()}
    assert first == second and set(first) == set(MART_TABLES)
    for name in MART_TABLES:
        again = read_mart(spark, f"{work}/m")[name].collect()
        assert as_multiset(again) == as_multiset(stored[name]), name


def test_missing_column_fails_before_any_mart_write(spark, work):
    root = data_dir("sf0.001")
    staging, mart = f"{work}/staging", f"{work}/mart"
    for name, df in load_tables(spark, root).items():
        write_table(df.drop("order_item_subtotal") if name == "order_items" else df, table_path(staging, name))
    bad = [r for r in check_columns(load_tables(spark, staging)) if not r[3]]
    assert bad == [("order_items", "order_item_subtotal", False, False)]
    with pytest.raises(ValueError, match="order_item_subtotal"):
        build_mart(spark, staging, mart, OPTIONS)
    assert not os.path.exists(mart)


def test_fact_uses_stored_city_keys(spark, work):
    root = data_dir("odd")
    build_mart(spark, root, work, OPTIONS, only=["dim_city", "fact_sales"])
    fact, city = read_mart(spark, work, ["fact_sales", "dim_city"]).values()
    assert fact.join(city, "city_id", "left_anti").count() == 0


def test_partitioned_fact_write(spark, work):
    root = data_dir("odd")
    tables = load_tables(spark, root)
    fact = build_star(tables, OPTIONS)["fact_sales"]
    path = f"{work}/fact"
    stored = write_partitioned_fact(fact, path)
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in fact.schema]
    assert stored.exceptAll(fact).count() == 0 and fact.exceptAll(stored).count() == 0
    folders = sorted(d for d in os.listdir(path) if d.startswith("department_id="))
    assert folders == sorted(f"department_id={r[0]}" for r in fact.select("department_id").distinct().collect())
    one = spark.read.parquet(path).where(F.col("department_id") == 2)
    assert one.count() == fact.where(F.col("department_id") == 2).count()
    # Replaced, not appended, on a second write.
    assert write_partitioned_fact(fact, path).count() == fact.count()


def test_unusable_types_are_reported(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    tables["retail_orders"] = tables["retail_orders"].withColumn("order_date", F.col("order_date").cast("string"))
    tables["departments"] = tables["departments"].withColumnRenamed("department_name", "Department_Name")
    tables["products"] = tables["products"].withColumn("product_id", F.col("product_id").cast("decimal(20,0)"))
    bad = {(t, c): (p, ok) for t, c, p, ok in check_columns(tables) if not ok}
    assert bad == {
        ("products", "product_id"): (True, False),
        ("retail_orders", "order_date"): (True, False),
        ("departments", "department_name"): (False, False),
    }


def test_recommended_settings_do_not_override_the_session(spark):
    from martforge.session import apply_recommended_conf

    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    spark.conf.set(key, "false")
    try:
        apply_recommended_conf(spark)
        assert spark.conf.get(key) == "false"
    finally:
        spark.conf.unset(key)


@pytest.mark.parametrize("spelled", ["file:{0}", "file://{0}", "{0}/y/../", "{0}//", "{0}/staging"])
def test_source_survives_its_other_spellings(spark, tmp_path, spelled):
    root = str(tmp_path / "source")
    for name in SOURCE_TABLES:
        spark.range(3).write.parquet(f"{root}/{name}.parquet")
    with pytest.raises(ValueError, match="overlap"):
        stage_tables(spark, root, spelled.format(root))
    assert all(spark.read.parquet(f"{root}/{name}.parquet").count() == 3 for name in SOURCE_TABLES)


def test_partitioned_write_leaves_few_files(spark, tmp_path):
    rows = spark.range(20_000).select("id", (F.col("id") % 5).alias("part")).repartition(40)
    write_table(rows, str(tmp_path / "t"), partition_by=["part"])
    assert max(len(list(p.glob("*.parquet"))) for p in (tmp_path / "t").glob("part=*")) <= 2
