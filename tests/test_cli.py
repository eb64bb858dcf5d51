"""The command line runs a refresh and a report."""

from __future__ import annotations

import tempfile

import pytest

from martforge import cli
from tests.conftest import data_dir


def test_refresh_and_report(spark, capsys):
    work = tempfile.mkdtemp(prefix="martforge-cli-")
    root = data_dir("sf0.001")
    assert cli.main(["refresh", "--source", root, "--staging", f"{work}/s", "--mart", f"{work}/m",
                     "--load-date", "2025-01-01"]) == 0
    out = capsys.readouterr().out
    assert "fact_sales" in out and "dim_city" in out
    assert cli.main(["report", "sales_by_weekday", "--source", root, "--show", "3", "--explain"]) == 0
    out = capsys.readouterr().out
    assert "day_of_week" in out and "Physical Plan" in out


def test_password_only_from_environment(monkeypatch):
    monkeypatch.delenv("MARTFORGE_TEST_PW", raising=False)
    with pytest.raises(SystemExit):
        cli._source(cli._parser().parse_args(
            ["stage", "--jdbc-url", "jdbc:derby:memory:x", "--password-env", "MARTFORGE_TEST_PW", "--staging", "/x"]
        ))
    with pytest.raises(SystemExit):  # no option takes the password itself
        cli._parser().parse_args(["stage", "--jdbc-url", "jdbc:x", "--password", "pw", "--staging", "/x"])
