"""Reports over a stored mart give what the same reports give when built from the sources."""

from __future__ import annotations

import tempfile

import pytest

from martforge import cli, queries
from martforge.plans.refresh import full_refresh, read_mart
from martforge.plans.reports import report_names, run_on_mart
from martforge.plans.star import StarOptions
from tests.conftest import as_multiset, data_dir

APPROXIMATE = {"approx_distinct_buyers_by_department_month", "approx_order_value_quantiles"}


@pytest.fixture(scope="module")
def marts(spark):
    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix="martforge-mart-reports-")
    full_refresh(spark, root, f"{work}/s", f"{work}/m", StarOptions(load_date="2025-01-01", email_label="shop"))
    with_status = StarOptions(load_date="2025-01-01", email_label="shop", status_in_fact=True)
    full_refresh(spark, root, f"{work}/s2", f"{work}/m2", with_status)
    return root, read_mart(spark, f"{work}/m"), read_mart(spark, f"{work}/m2"), f"{work}/m"


@pytest.mark.parametrize("name", report_names())
def test_report_on_mart_matches_sources(spark, marts, name):
    root, mart, mart_with_status, _ = marts
    got = run_on_mart(name, mart_with_status if name == "sales_by_status" else mart)
    expected = getattr(queries, name)(spark, root)
    assert got.columns == expected.columns
    if name in APPROXIMATE:
        assert got.count() == expected.count()
    else:
        assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_mart_report_command(spark, marts, capsys):
    *_, mart_root = marts
    assert cli.main(["mart-report", "sales_by_year_semester", "--mart", mart_root, "--show", "2"]) == 0
    assert "semester" in capsys.readouterr().out
