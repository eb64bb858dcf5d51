"""Hand-made tables that lose one line at each join and cover ties, NULLs and time of day.

All rows are made up for the test. Expected values are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martforge.plans import audits, dimensions as dims
from martforge.plans.facts import fact_sales

D = Decimal


@pytest.fixture(scope="module")
def tables(spark):
    ts = dt.datetime
    return {
        "departments": spark.createDataFrame(
            [(1, "Outdoor"), (2, "Fitness"), (3, "Unused")], "department_id long, department_name string"
        ),
        "categories": spark.createDataFrame(
            [(10, 1, "Tents"), (20, 2, "Weights"), (30, 9, "Stray")],
            "category_id long, category_department_id long, category_name string",
        ),
        "products": spark.createDataFrame(
            [
                (100, 10, "Dome", "two-person", D("50.00"), "a.png"),
                (200, 20, "Bar", None, D("10.00"), "b.png"),
                (300, 30, "Peg", None, D("5.00"), "c.png"),
                (400, 99, "Mat", None, D("7.00"), None),
            ],
            "product_id long, product_category_id long, product_name string, product_description string, "
            "product_price decimal(18,2), product_image string",
        ),
        "customers": spark.createDataFrame(
            [
                (1, "Ana", "Ruiz", "1 Oak", "Portland", "OR", "97201"),
                (2, "Li", "Wei", "2 Elm", "Portland", "ME", "04101"),
                (3, "Sam", "Diaz", "3 Fir", "San Jose", "CA", "95112"),
                (4, "Kai", "Moss", "4 Ash", None, "TX", "73301"),
                (5, "Noa", None, "5 Yew", "Portland", "OR", "97201"),
            ],
            "customer_id long, customer_fname string, customer_lname string, customer_street string, "
            "customer_city string, customer_state string, customer_zipcode string",
        ),
        "retail_orders": spark.createDataFrame(
            [
                (1, ts(2024, 3, 31), 1, "COMPLETE"),
                (2, ts(2024, 4, 1), 2, "CANCELED"),
                (3, ts(2024, 7, 1), 3, "COMPLETE"),
                (4, ts(2024, 7, 1, 15, 30), 4, "PENDING"),
                (5, ts(2024, 12, 31), 99, None),
                (6, None, 1, "PENDING"),
            ],
            "order_id long, order_date timestamp_ntz, order_customer_id long, order_status string",
        ),
        "order_items": spark.createDataFrame(
            [
                (1, 1, 100, 1, D("50.00")),
                (2, 1, 100, 2, D("100.00")),
                (3, 2, 200, 3, D("30.00")),
                (4, 3, 200, 1, None),
                (5, 6, 200, 2, D("20.00")),
                (6, 77, 100, 1, D("50.00")),
                (7, 5, 100, 1, D("50.00")),
                (8, 4, 100, 1, D("50.00")),
                (9, 3, 999, 1, D("9.00")),
                (10, 3, 400, 1, D("7.00")),
                (11, 1, 300, 1, D("5.00")),
            ],
            "order_item_id long, order_item_order_id long, order_item_product_id long, "
            "order_item_quantity int, order_item_subtotal decimal(18,2)",
        ),
    }


def test_status_and_city_keys(tables):
    status = {r.status_name: r.status_id for r in dims.dim_status(tables["retail_orders"]).collect()}
    assert status == {None: 1, "CANCELED": 2, "COMPLETE": 3, "PENDING": 4}
    city = sorted((r.city_id, r.city_name, r.city_state) for r in dims.dim_city(tables["customers"]).collect())
    assert city == [(1, None, "TX"), (2, "Portland", "ME"), (3, "Portland", "OR"), (4, "San Jose", "CA")]


def test_customer_email_and_filler(tables):
    rows = {r.customer_id: r for r in dims.dim_customer(tables["customers"], label="shop").collect()}
    assert rows[1].customer_email == "Ana.Ruiz@shop.Portlandcom"
    assert rows[3].customer_email == "Sam.Diaz@shop.San Josecom"
    assert rows[4].customer_email is None and rows[5].customer_email is None
    assert all(0 <= r.customer_password <= 99 for r in rows.values())
    dotted = {r.customer_id: r.customer_email for r in dims.dim_customer(tables["customers"], "shop", True).collect()}
    assert dotted[2] == "Li.Wei@shop.Portland.com"


def test_time_dimension(tables):
    got = {r.date: tuple(r)[1:] for r in dims.dim_time(tables["retail_orders"], weekday=True).collect()}
    assert got[dt.datetime(2024, 3, 31)] == (31, 3, 2024, 1, 1, 7)
    assert got[dt.datetime(2024, 4, 1)] == (1, 4, 2024, 2, 1, 1)
    assert got[dt.datetime(2024, 7, 1)] == (1, 7, 2024, 3, 2, 1)
    assert got[dt.datetime(2024, 7, 1, 15, 30)] == (1, 7, 2024, 3, 2, 1)
    assert got[dt.datetime(2024, 12, 31)] == (31, 12, 2024, 4, 2, 2)
    assert got[None] == (None,) * 6
    assert len(got) == 6


def test_fact_rows(tables):
    city = dims.dim_city(tables["customers"])
    fact = fact_sales(tables, city, "2025-01-01")
    got = sorted(tuple(r) for r in fact.collect())
    load = dt.date(2025, 1, 1)
    assert got == [
        (1, 1, 3, 100, 10, 1, dt.datetime(2024, 3, 31), D("150.00"), 3, load),
        (2, 2, 2, 200, 20, 2, dt.datetime(2024, 4, 1), D("30.00"), 3, load),
        (3, 3, 4, 200, 20, 2, dt.datetime(2024, 7, 1), None, 1, load),
        (6, 1, 3, 200, 20, 2, None, D("20.00"), 2, load),
    ]


def test_repeated_parent_multiplies(tables, spark):
    doubled = dict(tables)
    doubled["products"] = tables["products"].unionAll(tables["products"].where("product_id = 200"))
    city = dims.dim_city(tables["customers"])
    fact = {r.order_id: (r.sales_amount, r.units_sold) for r in fact_sales(doubled, city, "2025-01-01").collect()}
    assert fact[2] == (D("60.00"), 6) and fact[6] == (D("40.00"), 4) and fact[1] == (D("150.00"), 3)


def test_every_lost_line_has_its_reason(tables):
    got = {r.order_item_id: r.reason for r in audits.dropped_lines_audit(tables).collect()}
    assert got == {
        6: "order_missing", 7: "customer_missing", 8: "city_missing",
        9: "product_missing", 10: "category_missing", 11: "department_missing",
    }


def test_reconciliation(tables):
    city = dims.dim_city(tables["customers"])
    row = audits.reconciliation_report(tables, fact_sales(tables, city, "2025-01-01")).first()
    assert tuple(row) == (11, D("371.00"), 5, D("200.00"), 6, D("171.00"), D("200.00"))


def test_empty_inputs_give_empty_outputs(tables, spark):
    empty = {name: df.limit(0) for name, df in tables.items()}
    city = dims.dim_city(empty["customers"])
    fact = fact_sales(empty, city, "2025-01-01")
    assert fact.count() == 0 and city.count() == 0
    assert fact.columns[-3:] == ["sales_amount", "units_sold", "load_date"]
    row = audits.reconciliation_report(empty, fact).first()
    assert tuple(row) == (0, D("0.00"), 0, D("0.00"), 0, D("0.00"), D("0.00"))
