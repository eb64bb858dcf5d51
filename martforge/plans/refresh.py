"""The nightly job: snapshot the sources into staging, build the star, store it in the mart.

A mart is a set of versions (see ``martforge.sources.versions``). A refresh writes its tables into a
version of its own and gives readers all of them at one stroke, at the very end. Until then, and if
the refresh stops at any point, readers have the old mart, whole. What a stopped refresh has written is
never read. Staged copies are replaced one by one, as the next run takes them anew from the source.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.joins import PLAN_ONLY
from martforge.plans.dimensions import extend_dim_city
from martforge.plans.privacy import forgotten_customers, without_personal_data
from martforge.plans.schemas import require_valid_sources
from martforge.plans.star import MART_TABLES, StarOptions, build_dimensions, build_fact
from martforge.sources.jdbc import JdbcSource, read_jdbc
from martforge.sources.parquet import check_disjoint_roots, read_table, write_table
from martforge.sources.tables import SOURCE_TABLES, load_tables, table_path
from martforge.sources.versions import manifest_numbers, new_version, open_table, publish

# How many independent table writes run at once.
DEFAULT_PARALLEL_WRITES = 4

# Natural split columns for reading each source table over JDBC in key ranges.
JDBC_SPLIT_COLUMNS = {
    "departments": "department_id",
    "categories": "category_id",
    "customers": "customer_id",
    "order_items": "order_item_id",
    "retail_orders": "order_id",
    "products": "product_id",
}
# Key ranges read at once from the tables that grow; the others take one read.
DEFAULT_JDBC_PARTITIONS = {"customers": 4, "order_items": 4, "retail_orders": 4, "products": 4}


def read_source(
    spark: SparkSession,
    source: str | JdbcSource,
    name: str,
    jdbc_partitions: Mapping[str, int] | None = None,
) -> DataFrame:
    """One source table from a Parquet root or a database.

    ``jdbc_partitions`` sets the parallel key ranges per table, in place of ``DEFAULT_JDBC_PARTITIONS``.
    """
    if isinstance(source, JdbcSource):
        n = (DEFAULT_JDBC_PARTITIONS if jdbc_partitions is None else jdbc_partitions).get(name, 1)
        return read_jdbc(spark, source, name, JDBC_SPLIT_COLUMNS.get(name), n)
    return spark.read.parquet(table_path(source, name))


def run_all(tasks: Mapping[str, Callable[[], None]], parallelism: int) -> None:
    """Run independent write tasks as concurrent Spark jobs; re-raise the first failure.

    Small tables do not queue behind each other, and on a cluster their jobs
    share the executors. Every task is waited for before a failure is
    raised, so no write is still running when the caller sees the error.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]


def table_counts(
    tables: Mapping[str, DataFrame], with_columns: bool = False, total_of: str | None = None
) -> DataFrame:
    """Row counts of stored tables; one row per table.

    ``with_columns`` adds the stored column count; ``total_of`` adds ``total``,
    the sum of ``sales_amount`` for that table and null for the others.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).cast("long").alias("row_count")]
        if total_of is not None:
            total = F.sum("sales_amount") if name == total_of else F.lit(None)
            aggs.append(total.cast("decimal(38,2)").alias("total"))
        part = df.agg(*aggs).select(F.lit(name).alias("table_name"), "*")
        if with_columns:
            part = part.withColumn("column_count", F.lit(len(df.columns)).cast("int"))
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def stage_tables(
    spark: SparkSession,
    source: str | JdbcSource,
    staging_root: str,
    names: Iterable[str] = SOURCE_TABLES,
    jdbc_partitions: Mapping[str, int] | None = None,
    parallel_writes: int = DEFAULT_PARALLEL_WRITES,
    forgotten: DataFrame | None = None,
) -> DataFrame:
    """Copy each source table, all rows and columns unchanged, to ``<staging_root>/<name>.parquet``.

    Only the personal data of ``forgotten`` customers is left out. The copies run as concurrent jobs. Returns table_name, row_count and
    column_count of each staged copy, read back.
    """
    names = list(names)
    if isinstance(source, str):
        check_disjoint_roots(spark, source, staging_root)

    def copy(name: str) -> Callable[[], None]:
        def run() -> None:
            rows = read_source(spark, source, name, jdbc_partitions)
            if name == "customers":
                rows = without_personal_data(rows, forgotten)
            write_table(rows, table_path(staging_root, name))

        return run

    run_all({name: copy(name) for name in names}, parallel_writes)
    return table_counts(load_tables(spark, staging_root, names), with_columns=True)


def write_mart(
    spark: SparkSession,
    staging_root: str,
    mart_root: str,
    options: StarOptions = StarOptions(),
    only: Iterable[str] | None = None,
    parallel_writes: int = DEFAULT_PARALLEL_WRITES,
) -> dict[str, str]:
    """Build the star from staged tables into a new version of the mart, which no reader sees yet.

    Returns the folder of each table, to be given to ``publish``. The fact takes its city keys from
    the city dimension as stored, so the two always agree. ``only`` limits the work to some of the
    tables; a fact without dimensions beside it takes the keys that readers have now. Dimension writes
    run as concurrent jobs; the fact starts once the dimensions it reads are stored.
    """
    check_disjoint_roots(spark, staging_root, mart_root)
    tables = load_tables(spark, staging_root)
    require_valid_sources(tables)
    wanted = [t for t in MART_TABLES if only is None or t in set(only)]

    # Build every plan first: a bad input fails here, before anything is written.
    needed = set(wanted)
    if "fact_sales" in needed:
        needed |= {"dim_city", "dim_status"} if options.status_in_fact else {"dim_city"}
    planned = build_dimensions(tables, options, needed)
    if "fact_sales" in needed:
        plan_check = replace(options, join_policy=PLAN_ONLY)
        planned["fact_sales"] = build_fact(tables, planned["dim_city"], planned.get("dim_status"), plan_check)

    if "dim_customer" in planned:
        planned["dim_customer"] = without_personal_data(planned["dim_customer"], forgotten_customers(spark, mart_root))

    version = new_version(mart_root)
    folders = {name: table_path(version, name) for name in wanted}

    def stored(name: str) -> DataFrame:
        return read_table(spark, folders[name]) if name in folders else open_table(spark, mart_root, name)

    dims = [n for n in wanted if n != "fact_sales"]
    run_all({n: (lambda n=n: write_table(planned[n], folders[n])) for n in dims}, parallel_writes)
    if "fact_sales" in wanted:
        status = stored("dim_status") if options.status_in_fact else None
        write_table(build_fact(tables, stored("dim_city"), status, options), folders["fact_sales"])
    return folders


def build_mart(
    spark: SparkSession,
    staging_root: str,
    mart_root: str,
    options: StarOptions = StarOptions(),
    only: Iterable[str] | None = None,
    total_of: str | None = None,
    parallel_writes: int = DEFAULT_PARALLEL_WRITES,
) -> DataFrame:
    """Build the star from staged tables and make it the mart under ``mart_root``, all tables at once.

    With ``only``, the other tables stay as they are. Returns table_name and row_count per mart table,
    read back from storage. If another job has changed the mart meanwhile, ``StaleVersion`` is raised.
    """
    before = manifest_numbers(spark, mart_root)
    folders = write_mart(spark, staging_root, mart_root, options, only, parallel_writes)
    publish(spark, mart_root, folders, after=before[-1] if before else 0)
    return table_counts(read_mart(spark, mart_root, folders), total_of=total_of)


def full_refresh(
    spark: SparkSession,
    source: str | JdbcSource,
    staging_root: str,
    mart_root: str,
    options: StarOptions = StarOptions(),
    jdbc_partitions: Mapping[str, int] | None = None,
    total_of: str | None = None,
) -> DataFrame:
    """Snapshot all six source tables into staging, then build and store the eight mart tables.

    Roots are checked to be disjoint before anything is written. Returns
    table_name and row_count of each mart table, read back.
    """
    roots = [staging_root, mart_root] + ([source] if isinstance(source, str) else [])
    check_disjoint_roots(spark, *roots)
    forgotten = forgotten_customers(spark, mart_root)
    stage_tables(spark, source, staging_root, SOURCE_TABLES, jdbc_partitions, forgotten=forgotten)
    return build_mart(spark, staging_root, mart_root, options, total_of=total_of)


def read_mart(spark: SparkSession, mart_root: str, names: Iterable[str] = MART_TABLES) -> dict[str, DataFrame]:
    """Open mart tables, all of one version. They stay readable when a refresh switches to the next one."""
    numbers = manifest_numbers(spark, mart_root)
    if not numbers:
        raise FileNotFoundError(f"{mart_root} holds no mart")
    return {name: open_table(spark, mart_root, name, numbers[-1]) for name in names}


def extend_stored_cities(spark: SparkSession, mart_root: str, customers: DataFrame) -> int:
    """Add the cities of more ``customers`` to the mart's city dimension; known cities keep their keys.

    The stored dimension is the only record of which city has which key, so it is never overwritten: the
    longer one becomes the mart's in one step. Returns the mart's new version number.
    """
    before = manifest_numbers(spark, mart_root)[-1]
    path = table_path(new_version(mart_root), "dim_city")
    write_table(extend_dim_city(open_table(spark, mart_root, "dim_city", before), customers), path)
    return publish(spark, mart_root, {"dim_city": path}, after=before)


def write_partitioned_fact(fact: DataFrame, path: str, partition_by: str = "department_id") -> DataFrame:
    """Store the fact with one folder per ``partition_by`` value (replacing it) and reopen it.

    Read back with the fact's own schema, so the partition column keeps its
    type and place; a filter on it reads only the matching folders.
    """
    write_table(fact, path, partition_by=[partition_by])
    return read_table(fact.sparkSession, path, schema=fact.schema)
