"""What is shuffled, sorted and joined for a large fact grows with its rows, not with copies or subtotals of them."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

from martforge.operators.joins import JoinPolicy
from martforge.plans import dimensions as dims
from martforge.plans.buyers import active_buyers, buyer_bitmaps
from martforge.plans.clean import differing_rows
from martforge.plans.facts import aggregate_fact, fact_lookups, joined_lines
from martforge.plans.reports import sales_cube
from tests.conftest import as_multiset


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_copies_of_parents_do_not_copy_lines(spark):
    """Each parent record but the order is there twice, as made up for the test."""
    rows = {
        "departments": ([(1, "Garden")], "department_id long, department_name string"),
        "categories": ([(1, 1, "Tools")], "category_id long, category_department_id long, category_name string"),
        "products": ([(1, 1, "Spade")], "product_id long, product_category_id long, product_name string"),
        "customers": ([(1, "Ayton", "OH")], "customer_id long, customer_city string, customer_state string"),
    }
    tables = {name: spark.createDataFrame(some * 2, schema) for name, (some, schema) in rows.items()}
    tables["retail_orders"] = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), 1)], "order_id long, order_date timestamp_ntz, order_customer_id long"
    )
    lines = spark.createDataFrame(
        [(1, 1, 3, Decimal("1.25")), (1, 1, None, None)],
        "order_item_order_id long, order_item_product_id long, order_item_quantity int, order_item_subtotal decimal(18,2)",
    )
    for policy in (JoinPolicy(), JoinPolicy(max_broadcast_rows=0)):
        joined = joined_lines(lines, fact_lookups(tables, dims.dim_city(tables["customers"]), policy=policy), policy)
        assert joined.count() == 2
        fact = aggregate_fact(joined, False, "2025-01-01").first()
        assert (fact.sales_amount, fact.units_sold) == (Decimal("20.00"), 48)


def test_buyers_are_sorted_only_after_a_shuffle(spark):
    day = dt.date(2024, 1, 1)
    days = spark.createDataFrame([(1, 7, day), (1, 8, day), (None, 7, day), (None, 8, day)], "department_id long, customer_id long, day date")
    above, _, below = plan(buyer_bitmaps(days)).partition("Exchange")
    assert "SortAggregate" in above and "SortAggregate" not in below
    assert "Union" not in plan(active_buyers(days, day))
    assert as_multiset(active_buyers(days, day, (1, 2)).collect()) == as_multiset([(1, day, 2, 2), (None, day, 2, 2)])


def test_orders_and_buyers_of_the_cube_travel_once(spark):
    fact = spark.createDataFrame(
        [(1, 7, 1, 5, dt.datetime(2024, 1, 1), Decimal(2), 1), (1, 7, 1, 6, dt.datetime(2024, 1, 1), Decimal(3), 1)],
        "order_id long, customer_id long, city_id long, department_id long, order_date timestamp_ntz, sales_amount decimal(28,2), units_sold long",
    )
    cube = sales_cube(fact, spark.createDataFrame([(1, "OH")], "city_id long, city_state string"))
    for key in ("order_id", "customer_id"):
        assert plan(cube).count(f"hashpartitioning({key}#") == 1
    total = cube.where("not (by_department or by_state or by_year)").first()
    assert (total.sales_amount, total.order_count, total.customer_count) == (5, 1, 1)


def test_only_rows_of_repeated_ids_are_compared(spark):
    """Ids and names are made up for the test."""
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "id long, name string")
    differing = differing_rows("t", rows, rows.where("name in ('a', 'c', 'd')"))
    assert plan(differing).count("LeftSemi") == 2
    assert as_multiset(differing.select("id").collect()) == as_multiset([(1,), (None,)])
