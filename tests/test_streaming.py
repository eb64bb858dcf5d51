"""The streamed fact equals the batch fact for any batch split, across a stop and restart."""

from __future__ import annotations

import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from martforge.plans import dimensions as dims
from martforge.plans.facts import fact_lookups, fact_sales
from martforge.sources.tables import load_tables
from martforge.streaming import compact_fact, fact_stream, maintain_fact_any_arrival, read_stream_fact, start_fact_stream, store_lookups
from martforge.streaming.fact_stream import in_ranges_of
from tests.conftest import as_multiset, data_dir


def test_stream_restart_matches_batch_fact(spark):
    tables = load_tables(spark, data_dir("odd"))
    city = dims.dim_city(tables["customers"])
    expected = fact_sales(tables, city, "2025-01-01")
    lookups = fact_lookups(tables, city)
    work = tempfile.mkdtemp(prefix="martforge-stream-")
    incoming = f"{work}/incoming"
    lines = tables["order_items"]
    wave = F.pmod(F.xxhash64("order_item_id"), F.lit(3))

    lines.where(wave == 0).repartition(3).write.mode("append").parquet(incoming)
    start_fact_stream(spark, incoming, lines.schema, lookups, f"{work}/partials", f"{work}/progress",
                      max_files_per_trigger=1, lookup_root=f"{work}/lookups").awaitTermination()
    partial = read_stream_fact(spark, f"{work}/partials", "2025-01-01").count()
    assert 0 < partial < expected.count()

    lines.where(wave != 0).repartition(5).write.mode("append").parquet(incoming)
    start_fact_stream(spark, incoming, lines.schema, lookups, f"{work}/partials", f"{work}/progress",
                      max_files_per_trigger=2).awaitTermination()
    # A restart with nothing new must not count anything twice.
    start_fact_stream(spark, incoming, lines.schema, lookups, f"{work}/partials", f"{work}/progress").awaitTermination()

    got = read_stream_fact(spark, f"{work}/partials", "2025-01-01")
    assert got.columns == expected.columns
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_running_stream_updates_as_files_arrive(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    city = dims.dim_city(tables["customers"])
    expected = fact_sales(tables, city, "2025-01-01")
    work = tempfile.mkdtemp(prefix="martforge-stream-live-")
    incoming = f"{work}/incoming"
    lines = tables["order_items"]
    wave = F.pmod(F.xxhash64("order_item_id"), F.lit(2))
    lines.where(wave == 0).write.mode("append").parquet(incoming)
    query = start_fact_stream(
        spark, incoming, lines.schema, fact_lookups(tables, city), f"{work}/partials", f"{work}/progress",
        available_now=False, lookup_root=f"{work}/lookups",
    )
    try:
        query.processAllAvailable()
        first = read_stream_fact(spark, f"{work}/partials", "2025-01-01").count()
        lines.where(wave == 1).write.mode("append").parquet(incoming)
        query.processAllAvailable()
    finally:
        query.stop()
    got = read_stream_fact(spark, f"{work}/partials", "2025-01-01")
    assert 0 < first < got.count()
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_rolled_up_partials_read_the_same(spark):
    tables = load_tables(spark, data_dir("odd"))
    city = dims.dim_city(tables["customers"])
    expected = fact_sales(tables, city, "2025-01-01")
    work = tempfile.mkdtemp(prefix="martforge-stream-rollup-")
    incoming, partials, rolled = f"{work}/incoming", f"{work}/partials", f"{work}/rolled"
    lines = tables["order_items"]
    wave = F.pmod(F.xxhash64("order_item_id"), F.lit(3))
    lookups = fact_lookups(tables, city)
    seen = 0
    for k in range(3):
        lines.where(wave == k).repartition(2).write.mode("append").parquet(incoming)
        query = start_fact_stream(spark, incoming, lines.schema, lookups, partials, f"{work}/progress",
                                  max_files_per_trigger=1)
        query.awaitTermination()
        last = query.lastProgress["batchId"] if query.lastProgress else seen
        seen = max(seen, last)
        if k < 2:  # roll up after the first and second wave, not after the third
            assert compact_fact(spark, partials, rolled, seen) == seen
            assert compact_fact(spark, partials, rolled, seen) == seen  # a repeat changes nothing
    rollups = sorted(r[0] for r in spark.read.parquet(rolled).select("through").distinct().collect())
    newest_batch = spark.read.parquet(partials).agg(F.max("batch_id")).first()[0]
    assert len(rollups) == 2 and rollups[-1] < newest_batch
    got = read_stream_fact(spark, partials, "2025-01-01", compacted_root=rolled)
    assert as_multiset(got.collect()) == as_multiset(expected.collect())
    plain = read_stream_fact(spark, partials, "2025-01-01")
    assert as_multiset(plain.collect()) == as_multiset(expected.collect())


def files_opened(df):
    """Files that a scan without joins opens, by Spark's own count."""
    run = df._jdf.queryExecution()
    run.toRdd().count()
    return run.executedPlan().collectLeaves().head().metrics().get("numFiles").get().value()


def test_a_batch_opens_only_orders_near_its_own(spark, tmp_path):
    tables = load_tables(spark, data_dir("sf0.001"))
    lookups = fact_lookups(tables, dims.dim_city(tables["customers"]))
    stored = store_lookups(lookups, str(tmp_path), orders_per_range=500).buyers
    lines = tables["order_items"].orderBy("order_item_order_id").limit(50)
    near = in_ranges_of(stored, lines, "order_item_order_id", 500)
    assert near.join(lines, near["order_id"] == lines["order_item_order_id"]).count() > 0
    assert 0 < files_opened(near) < files_opened(stored) / 3


def test_stored_lookups_serve_every_run(spark, tmp_path, monkeypatch):
    """The parent chains are resolved once; later runs read only the orders near a batch from them, too."""
    tables = load_tables(spark, data_dir("sf0.001"))
    city = dims.dim_city(tables["customers"])
    lookups = store_lookups(fact_lookups(tables, city), str(tmp_path / "lookups"))
    pruned, real = [], fact_stream.in_ranges_of
    monkeypatch.setattr(fact_stream, "in_ranges_of", lambda *a: pruned.append(a) or real(*a))
    incoming, partials, lines = str(tmp_path / "in"), str(tmp_path / "partials"), tables["order_items"]
    for wave in range(2):
        lines.where(F.pmod(F.xxhash64("order_item_id"), F.lit(2)) == wave).coalesce(1).write.mode("append").parquet(incoming)
        start_fact_stream(spark, incoming, lines.schema, lookups, partials, str(tmp_path / "progress")).awaitTermination()
    assert len(pruned) == 2
    got = read_stream_fact(spark, partials, "2025-01-01")
    assert as_multiset(got.collect()) == as_multiset(fact_sales(tables, city, "2025-01-01").collect())
    # An order's partial sums move together, in the only shuffle that reading takes.
    moved_by = re.findall(r"hashpartitioning\(([^)]*)\)", got.select("*")._jdf.queryExecution().executedPlan().toString())
    assert len(moved_by) == 1 and re.fullmatch(r"order_id#\d+L, \d+", moved_by[0])


def test_a_batch_adds_each_grain_once(spark, tmp_path):
    """A second equal line and a copy of its product come together: three new combinations, in one row."""
    schemas = {
        "order_items": "order_item_order_id long, order_item_product_id long, order_item_quantity long, order_item_subtotal double",
        "retail_orders": "order_id long, order_date timestamp_ntz, order_customer_id long",
        "customers": "customer_id long, customer_city string, customer_state string",
        "products": "product_id long, product_category_id long",
    }
    line, product = (1, 5, 1, 2.5), (5, 7)
    waves = [
        {"order_items": [line], "retail_orders": [(1, None, 3)], "customers": [(3, "Ulm", "BW")], "products": [product]},
        {"order_items": [line], "products": [product]},
    ]
    fixed = {
        "dim_city": spark.createDataFrame([(1, "Ulm", "BW")], "city_id long, city_name string, city_state string"),
        "categories": spark.createDataFrame([(7, 9)], "category_id long, category_department_id long"),
        "departments": spark.createDataFrame([(9,)], "department_id long"),
    }
    for wave in waves:
        for name, schema in schemas.items():
            spark.createDataFrame(wave.get(name, []), schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/{name}")
        streams = {n: spark.readStream.schema(schema).parquet(f"{tmp_path}/in/{n}") for n, schema in schemas.items()}
        maintain_fact_any_arrival(streams, fixed, f"{tmp_path}/fact").awaitTermination()
    rows = spark.read.parquet(f"{tmp_path}/fact/partials").orderBy("batch_id").select("units_sold", "sales_amount").collect()
    assert [(r[0], float(r[1])) for r in rows] == [(1, 2.5), (3, 7.5)]


@pytest.mark.parametrize("seed", range(2))
def test_any_order_of_arrival(spark, tmp_path, seed):
    """Tables arrive in random deliveries, restarted after each; copies may come after the line was counted."""
    rng, tables = random.Random(seed), load_tables(spark, data_dir("odd"))
    some = tables["retail_orders"].where("order_id % 20 = 0")
    tables["retail_orders"] = some
    tables["order_items"] = tables["order_items"].where("order_item_order_id % 20 = 0")
    city = dims.dim_city(tables["customers"]).cache()
    fixed = {"dim_city": city, "categories": tables["categories"], "departments": tables["departments"]}
    names = ["order_items", "retail_orders", "customers", "products"]
    deliveries = [(name, part) for name in names for part in range(2)]
    rng.shuffle(deliveries)
    for name in names:  # a stream's folder exists before its first row
        tables[name].limit(0).write.parquet(f"{tmp_path}/in/{name}")
    for at in range(0, len(deliveries), 3):
        for name, part in deliveries[at: at + 3]:
            rows = tables[name].withColumn("_part", F.monotonically_increasing_id() % 2).where(F.col("_part") == part)
            rows.drop("_part").write.mode("append").parquet(f"{tmp_path}/in/{name}")
        streams = {name: spark.readStream.schema(tables[name].schema).parquet(f"{tmp_path}/in/{name}") for name in names}
        maintain_fact_any_arrival(streams, fixed, f"{tmp_path}/fact", orders_per_range=1000).awaitTermination()
    got = read_stream_fact(spark, f"{tmp_path}/fact/partials", "2025-01-01")
    assert as_multiset(got.collect()) == as_multiset(fact_sales(tables, city, "2025-01-01").collect())
