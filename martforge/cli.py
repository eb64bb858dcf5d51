"""Command line for the nightly job and its reports.

    python -m martforge refresh --source <folder> --staging <folder> --mart <folder> [--load-date D]
    python -m martforge refresh --jdbc-url URL --jdbc-user U --password-env VAR --staging ... --mart ...
    python -m martforge report <name> --source <folder> [--show N]
    python -m martforge mart-report <name> --mart <folder> [--show N]

The database password is read from the environment variable named by
``--password-env``; it is never taken from the command line, where it would
end up in process listings and shell history.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martforge import queries
from martforge.plans import reports
from martforge.plans.refresh import DEFAULT_JDBC_PARTITIONS, build_mart, full_refresh, read_mart, stage_tables
from martforge.plans.star import StarOptions
from martforge.session import apply_recommended_conf
from martforge.sources.jdbc import JdbcSource

REPORTS = sorted(
    name for name in dir(queries)
    if not name.startswith("_") and callable(getattr(queries, name))
    and getattr(getattr(queries, name), "__module__", "") == queries.__name__
)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(
        prog="martforge", description="Build and query the retail star schema.", allow_abbrev=False
    )
    sub = p.add_subparsers(dest="command", required=True)

    def source_args(sp: argparse.ArgumentParser) -> None:
        sp.add_argument("--source", help="folder holding <table>.parquet for the six source tables")
        sp.add_argument("--jdbc-url", help="JDBC URL of the order database (instead of --source)")
        sp.add_argument("--jdbc-user")
        sp.add_argument("--password-env", help="name of the environment variable holding the password")
        sp.add_argument("--jdbc-driver")
        sp.add_argument("--jdbc-schema", help="schema qualifier of the source tables")
        sp.add_argument(
            "--jdbc-name", action="append", default=[], metavar="TABLE=NAME",
            help="the database's own name of a source table, e.g. retail_orders=orders",
        )
        sp.add_argument("--jdbc-quote", default='"', help="identifier quote character of the database")
        sp.add_argument("--jdbc-partitions", type=int, default=4, help="parallel range reads per table")

    def star_args(sp: argparse.ArgumentParser) -> None:
        sp.add_argument("--load-date", help="load date stamped on fact rows (default: today)")
        sp.add_argument("--email-label", default="shop")
        sp.add_argument("--weekday", action="store_true", help="add day_of_week to the time dimension")
        sp.add_argument("--dotted-email", action="store_true", help="end e-mails in .com")
        sp.add_argument("--status-in-fact", action="store_true", help="add status_id to the fact")

    refresh = sub.add_parser(
        "refresh", allow_abbrev=False, help="stage the sources, then build and store the mart"
    )
    source_args(refresh)
    star_args(refresh)
    refresh.add_argument("--staging", required=True)
    refresh.add_argument("--mart", required=True)

    stage = sub.add_parser("stage", allow_abbrev=False, help="only snapshot the sources into staging")
    source_args(stage)
    stage.add_argument("--staging", required=True)

    build = sub.add_parser("build", allow_abbrev=False, help="only build the mart from staged tables")
    star_args(build)
    build.add_argument("--staging", required=True)
    build.add_argument("--mart", required=True)

    on_mart = sub.add_parser("mart-report", allow_abbrev=False, help="run one report over a stored mart")
    on_mart.add_argument("name", choices=reports.report_names())
    on_mart.add_argument("--mart", required=True)
    on_mart.add_argument("--show", type=int, default=50, help="rows to print")
    on_mart.add_argument("--explain", action="store_true", help="print the physical plan first")

    report = sub.add_parser(
        "report", allow_abbrev=False, help="run one ready-made query over a folder of source tables"
    )
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--source", required=True)
    report.add_argument("--show", type=int, default=50, help="rows to print")
    report.add_argument("--explain", action="store_true", help="print the physical plan first")
    return p


def _source(args: argparse.Namespace) -> str | JdbcSource:
    if args.jdbc_url:
        password = os.environ.get(args.password_env) if args.password_env else None
        if args.password_env and password is None:
            raise SystemExit(f"environment variable {args.password_env} is not set")
        return JdbcSource(
            url=args.jdbc_url, user=args.jdbc_user, password=password, driver=args.jdbc_driver,
            schema=args.jdbc_schema, quote=args.jdbc_quote,
            names=dict(pair.split("=", 1) for pair in args.jdbc_name),
        )
    if not args.source:
        raise SystemExit("give --source or --jdbc-url")
    return args.source


def _options(args: argparse.Namespace) -> StarOptions:
    return StarOptions(
        load_date=args.load_date, email_label=args.email_label, weekday=args.weekday,
        dotted_email=args.dotted_email, status_in_fact=args.status_in_fact,
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"martforge-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command in ("refresh", "stage"):
        source = _source(args)
        partitions = None
        if isinstance(source, JdbcSource):
            partitions = {name: args.jdbc_partitions for name in DEFAULT_JDBC_PARTITIONS}
        if args.command == "refresh":
            result = full_refresh(spark, source, args.staging, args.mart, _options(args), partitions)
        else:
            result = stage_tables(spark, source, args.staging, jdbc_partitions=partitions)
        result.show(truncate=False)
    elif args.command == "build":
        build_mart(spark, args.staging, args.mart, _options(args)).show(truncate=False)
    else:
        if args.command == "mart-report":
            df = reports.run_on_mart(args.name, read_mart(spark, args.mart))
        else:
            df = getattr(queries, args.name)(spark, args.source)
        if args.explain:
            df.explain("formatted")
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
