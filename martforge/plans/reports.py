"""Reporting questions answered from the sales fact and its dimensions.

All reports aggregate the fact (partial aggregation before each shuffle, so
a hot customer or product only adds one partial row per task) and attach
names afterwards, when the aggregate is small. Sums skip nulls and give null
for an all-null group. Year, month, quarter, half-year and weekday come from
the wall-clock ``order_date``; fact rows without a date are left out of the
calendar reports.
"""

from __future__ import annotations

import inspect
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import iso_weekday, semester
from martforge.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join

REPORT_MONEY = "decimal(38,2)"


def _money_sum(col: str = "sales_amount") -> Column:
    return F.sum(col).cast(REPORT_MONEY).alias("sales_amount")


def _units_sum(col: str = "units_sold") -> Column:
    return F.sum(col).cast("long").alias("units_sold")


def _orders() -> Column:
    return F.countDistinct("order_id").cast("long").alias("order_count")


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def _year(col: str = "order_date") -> Column:
    return F.year(col).cast("int").alias("year")


def _month(col: str = "order_date") -> Column:
    return F.month(col).cast("int").alias("month")


def _names(table: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """One name per id: the smallest in binary order when an id has several rows."""
    return table.groupBy(id_col).agg(F.min(name_col).alias(name_col))


def customer_sales_totals(fact: DataFrame) -> DataFrame:
    """Lifetime orders, money, units and first and last order time per buying customer."""
    return fact.groupBy("customer_id").agg(
        _orders(),
        _money_sum(),
        _units_sum(),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_order_frequency(fact: DataFrame) -> DataFrame:
    """How many customers placed exactly n distinct orders, for each n that occurs."""
    per_customer = fact.select("customer_id", "order_id").distinct().groupBy("customer_id").count()
    return (
        per_customer.groupBy(F.col("count").cast("long").alias("orders_per_customer"))
        .agg(F.count(F.lit(1)).cast("long").alias("customer_count"))
    )


def new_customers_by_month(fact: DataFrame) -> DataFrame:
    """Customers per calendar month of their first dated purchase."""
    first = _dated(fact).groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    return first.groupBy(_year("_first"), _month("_first")).agg(
        F.count(F.lit(1)).cast("long").alias("new_customers")
    )


def product_sales_totals(fact: DataFrame) -> DataFrame:
    """Lifetime money, units and distinct orders per sold product."""
    return fact.groupBy("product_id").agg(_money_sum(), _units_sum(), _orders())


def _top(agg: DataFrame, id_col: str, k: int) -> DataFrame:
    """The first ``k`` rows by money descending, ids ascending, with their 1-based rank.

    ``orderBy().limit()`` runs as a per-task top-k merged at the end, so only
    k rows per task move; the rank is then numbered over those k rows.
    """
    order = [F.col("sales_amount").desc(), F.col(id_col).asc()]
    top = agg.where(F.col("sales_amount").isNotNull()).orderBy(*order).limit(k)
    return top.withColumn("sales_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest total money."""
    agg = fact.groupBy("product_id").agg(_money_sum(), _units_sum())
    return _top(agg, "product_id", k).select("sales_rank", "product_id", "sales_amount", "units_sold")


def top_cities_by_revenue(
    fact: DataFrame, dim_city: DataFrame, k: int = 10, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The k buyer cities with the highest total money, named from the city dimension."""
    agg = fact.groupBy("city_id").agg(_money_sum())
    top = _top(agg, "city_id", k)
    names = dim_city.select(F.col("city_id").alias("_cid"), "city_name", "city_state")
    return lookup_join(top, names, ["city_id"], ["_cid"], policy=policy, hot={}).select(
        "sales_rank", "city_id", "city_name", "city_state", "sales_amount"
    )


def approx_distinct_buyers_by_department_month(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per department and month (HyperLogLog sketches of 2 ** ``lg_k`` registers).

    Small groups are counted exactly; the relative error of large ones is below 1%.

    Each task keeps one fixed-size sketch per group, so the shuffle carries
    sketches, not customer ids, however long the history.
    """
    return _dated(fact).groupBy("department_id", _year(), _month()).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("long").alias("buyers")
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact order count and estimated 50th, 90th and 99th percentile of order value per year.

    Order value sums the fact rows of one (order_id, order_date); rank error
    of the estimates is about 1/accuracy of the year's orders.
    """
    orders = (
        _dated(fact)
        .groupBy("order_id", "order_date")
        .agg(F.sum("sales_amount").alias("_value"))
        .where(F.col("_value").isNotNull())
    )
    q = F.percentile_approx(F.col("_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy(_year())
        .agg(F.count(F.lit(1)).cast("long").alias("order_count"), q.alias("_q"))
        .select(
            "year",
            "order_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """Money, units and distinct orders per calendar day (wall clock)."""
    return _dated(fact).groupBy(F.to_date("order_date").alias("sales_day")).agg(
        _money_sum(), _units_sum(), _orders()
    )


def order_value_by_month(fact: DataFrame) -> DataFrame:
    """Distinct orders, money and average order value per calendar month."""
    agg = _dated(fact).groupBy(_year(), _month()).agg(_orders(), _money_sum())
    return agg.withColumn(
        "avg_order_value", F.col("sales_amount").cast("double") / F.col("order_count")
    )


def sales_by_city_state(
    fact: DataFrame, dim_city: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Money, units and distinct orders per buyer city (name and state from the city dimension)."""
    agg = fact.groupBy("city_id").agg(_money_sum(), _units_sum(), _orders())
    names = dim_city.select(F.col("city_id").alias("_cid"), "city_name", "city_state")
    return lookup_join(agg, names, ["city_id"], ["_cid"], policy=policy, hot={}).select(
        "city_name", "city_state", "sales_amount", "units_sold", "order_count"
    )


def sales_by_state(
    fact: DataFrame, dim_city: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Money, units and distinct buying customers per buyer state.

    The fact is first reduced to one row per city and customer, so no city's
    lines meet in one task when the state is attached.
    """
    states = dim_city.select(F.col("city_id").alias("_cid"), "city_state")
    rows = fact.groupBy("city_id", "customer_id").agg(_money_sum(), _units_sum())
    joined = lookup_join(rows, states, ["city_id"], ["_cid"], policy=policy, hot={})
    return joined.groupBy("city_state").agg(
        _money_sum(),
        _units_sum(),
        F.countDistinct("customer_id").cast("long").alias("customer_count"),
    )


def sales_by_category_month(
    fact: DataFrame, categories: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Money and units per category and calendar month, with the category's name."""
    agg = _dated(fact).groupBy("category_id", _year(), _month()).agg(_money_sum(), _units_sum())
    names = _names(categories, "category_id", "category_name").withColumnRenamed("category_id", "_cid")
    return lookup_join(agg, names, ["category_id"], ["_cid"], how="left", policy=policy, hot={}).select(
        "category_id", "category_name", "year", "month", "sales_amount", "units_sold"
    )


def sales_by_department_category(
    fact: DataFrame, departments: DataFrame, categories: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Money and units per department and category over the whole history, with names."""
    agg = fact.groupBy("department_id", "category_id").agg(_money_sum(), _units_sum())
    deps = _names(departments, "department_id", "department_name").withColumnRenamed("department_id", "_did")
    cats = _names(categories, "category_id", "category_name").withColumnRenamed("category_id", "_cid")
    named = lookup_join(agg, deps, ["department_id"], ["_did"], how="left", policy=policy, hot={})
    named = lookup_join(named, cats, ["category_id"], ["_cid"], how="left", policy=policy, hot={})
    return named.select(
        "department_id", "department_name", "category_id", "category_name", "sales_amount", "units_sold"
    )


def sales_by_department_quarter(
    fact: DataFrame, dim_department: DataFrame, dim_time: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Money and units per department name, year and quarter, through the star's joins.

    The fact is first reduced to (department_id, order_date), then joined to
    the time and department dimensions; a repeated department row counts once
    per copy, as a star join would.
    """
    per_day = _dated(fact).groupBy("department_id", "order_date").agg(
        F.sum("sales_amount").alias("_amount"), F.sum("units_sold").alias("_units")
    )
    times = dim_time.select(F.col("date").alias("_date"), "year", "trimester")
    deps = dim_department.select(F.col("department_id").alias("_did"), "department_name")
    joined = lookup_join(per_day, times, ["order_date"], ["_date"], policy=policy, hot={})
    joined = lookup_join(joined, deps, ["department_id"], ["_did"], policy=policy, hot={})
    return joined.groupBy("department_name", "year", "trimester").agg(
        _money_sum("_amount"), _units_sum("_units")
    )


def sales_cube(fact: DataFrame, dim_city: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Money, units, orders and buyers by department, buyer state and year, with every subtotal.

    ``by_department``, ``by_state`` and ``by_year`` tell a subtotal's null from a missing value. Money
    and units are added up from the finest figures. Orders and buyers can't be added up: each is brought
    together once, and the subtotals it belongs to are counted there, so only counts travel further.
    The fact is read three times; pass a stored one.
    """
    attributes = {"by_department": "department_id", "by_state": "city_state", "by_year": "order_year"}
    states = dim_city.select(F.col("city_id").alias("_cid"), "city_state")
    n_states = None if policy.max_broadcast_rows is None else states.count()
    fact = fact.withColumn("order_year", F.year("order_date"))
    finest = ["city_id", "department_id", "order_year"]

    def placed(rows: DataFrame) -> DataFrame:
        return lookup_join(rows, states, ["city_id"], ["_cid"], policy=policy, small_rows=n_states, hot={})

    flags = [(F.grouping(a) == 0).alias(flag) for flag, a in attributes.items()]
    figures = placed(fact.groupBy(*finest).agg(_money_sum(), _units_sum())).cube(*attributes.values()).agg(
        *flags, _money_sum(), _units_sum()
    )
    for key, name in (("order_id", "order_count"), ("customer_id", "customer_count")):
        # Each value's places are few. They travel as one row, which leaves them where they are counted.
        places = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*finest)).alias("_places"))
        places = placed(places.select(key, F.inline("_places")))
        figures = figures.unionByName(_different_per_subtotal(places, attributes, key, name), allowMissingColumns=True)
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    return figures.groupBy(*attributes, *attributes.values()).agg(
        _money_sum(), _units_sum(), count("order_count"), count("customer_count")
    )


def _different_per_subtotal(places: DataFrame, attributes: dict[str, str], key: str, name: str) -> DataFrame:
    """How many different values of ``key`` each combination of attributes has, for every subset of them.

    ``attributes`` maps the name of a subset's flag to its attribute. ``places`` has few rows per value;
    they are brought together once and stay there until they are counted.
    """
    subsets = [
        F.struct(
            *[F.lit(flag in chosen).alias(flag) for flag in attributes],
            *[F.when(F.lit(flag in chosen), F.col(a)).alias(a) for flag, a in attributes.items()],
        )
        for n in range(len(attributes) + 1) for chosen in combinations(attributes, n)
    ]
    together = places.select(key, *attributes.values()).repartition(F.col(key))
    subtotals = together.select(key, F.inline(F.array(*subsets))).distinct()
    return subtotals.groupBy(*attributes, *attributes.values()).agg(F.count(F.lit(1)).alias(name))


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per month of first purchase and month after it: how many of its customers bought again.

    A customer's months are few, whatever they bought, so they travel as one row per customer.
    """
    month = F.trunc(F.col("order_date").cast("date"), "month")
    bought = _dated(fact).groupBy("customer_id").agg(
        F.min(month).alias("first_month"), F.collect_set(month).alias("months")
    )
    later = bought.select("first_month", F.explode("months").alias("month"))
    apart = 12 * (F.year("month") - F.year("first_month")) + F.month("month") - F.month("first_month")
    counts = later.groupBy("first_month", apart.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).cast("long").alias("customers")
    )
    start = F.when(F.col("months_later") == 0, F.col("customers"))
    cohort = F.max(start).over(Window.partitionBy("first_month"))
    return counts.select("first_month", "months_later", cohort.alias("cohort_size"), "customers")


def products_bought_together(fact: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products that most orders hold beside it.

    An order's products are paired within the order only, each pair once; pair counts are summed in
    every task before they are shuffled, so a best seller costs no more than its different partners.
    """
    bought = fact.select("order_id", "product_id").distinct()
    other = bought.select(F.col("order_id").alias("_order"), F.col("product_id").alias("other_product_id"))
    together = (bought["order_id"] == other["_order"]) & (F.col("product_id") < F.col("other_product_id"))
    pairs = bought.join(other, together).groupBy("product_id", "other_product_id").agg(
        F.count(F.lit(1)).cast("long").alias("order_count")
    )
    both_ways = pairs.select(
        "order_count",
        F.inline(F.array(*[
            F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_product_id"))
            for a, b in (("product_id", "other_product_id"), ("other_product_id", "product_id"))
        ])),
    )
    order = Window.partitionBy("product_id").orderBy(F.col("order_count").desc(), "other_product_id")
    top = both_ways.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    orders = bought.groupBy(F.col("product_id").alias("_pid")).agg(F.count(F.lit(1)).alias("_orders"))
    return top.join(orders, top["product_id"] == orders["_pid"]).select(
        "product_id", "position", "other_product_id", "order_count", (F.col("order_count") / F.col("_orders")).alias("share")
    )


def sales_by_status(
    fact_with_status: DataFrame, dim_status: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Money, units and distinct orders per order status, through the status key."""
    agg = fact_with_status.groupBy("status_id").agg(_money_sum(), _units_sum(), _orders())
    names = dim_status.select(F.col("status_id").alias("_sid"), "status_name")
    return lookup_join(agg, names, ["status_id"], ["_sid"], policy=policy, hot={}).select(
        "status_name", "sales_amount", "units_sold", "order_count"
    )


def sales_by_weekday(fact: DataFrame) -> DataFrame:
    """Money, units and distinct orders per ISO day of week (Monday = 1)."""
    return _dated(fact).groupBy(iso_weekday(F.col("order_date")).alias("day_of_week")).agg(
        _money_sum(), _units_sum(), _orders()
    )


def sales_by_year_semester(fact: DataFrame) -> DataFrame:
    """Money and units per year and half-year."""
    return _dated(fact).groupBy(
        _year(), semester(F.col("order_date")).cast("int").alias("semester")
    ).agg(_money_sum(), _units_sum())


MART_REPORT_SQL = """
SELECT d.department_name,
       c.city_state,
       CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS sales_amount,
       CAST(sum(f.units_sold) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count
FROM {fact_sales} f
JOIN {dim_department} d ON d.department_id = f.department_id
JOIN {dim_city} c ON c.city_id = f.city_id
GROUP BY d.department_name, c.city_state
"""

LINES_BY_STATUS_SQL = """
SELECT o.order_status,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS subtotal_sum
FROM {order_items} i
JOIN {retail_orders} o ON o.order_id = i.order_item_order_id
GROUP BY o.order_status
"""


# Mart table that feeds each report parameter, when a report runs on a stored mart.
MART_INPUTS = {
    "fact": "fact_sales",
    "fact_with_status": "fact_sales",
    "dim_city": "dim_city",
    "dim_status": "dim_status",
    "dim_time": "dim_time",
    "dim_department": "dim_department",
    "departments": "dim_department",
    "categories": "dim_category",
}


def report_names() -> list[str]:
    """Reports that can run on a stored mart."""
    names = []
    for name, fn in globals().items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != __name__:
            continue
        params = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
        if params and all(p.name in MART_INPUTS for p in params):
            names.append(name)
    return sorted(names)


def run_on_mart(name: str, mart: dict[str, DataFrame]) -> DataFrame:
    """Run report ``name`` with its inputs taken from stored mart tables.

    ``sales_by_status`` needs a fact stored with its status key.
    """
    if name not in report_names():
        raise KeyError(f"no report {name!r} over the mart")
    fn = globals()[name]
    args = {
        p.name: mart[MART_INPUTS[p.name]]
        for p in inspect.signature(fn).parameters.values()
        if p.default is inspect.Parameter.empty
    }
    return fn(**args)
