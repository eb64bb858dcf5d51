"""The whole star (seven dimensions and the fact) as DataFrames, without storing it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martforge.functions import DEFAULT_EMAIL_LABEL
from martforge.operators.joins import DEFAULT_POLICY, JoinPolicy
from martforge.operators.surrogate_keys import DEFAULT_KEYS_PER_TASK
from martforge.plans import dimensions as dims
from martforge.plans.facts import fact_sales

# The mart's tables, in the order a refresh writes them. The city dimension
# precedes the fact because the fact takes its city keys from the stored copy.
MART_TABLES = (
    "dim_status",
    "dim_city",
    "dim_customer",
    "dim_department",
    "dim_product",
    "dim_category",
    "dim_time",
    "fact_sales",
)


@dataclass(frozen=True)
class StarOptions:
    """How the star is derived.

    The defaults give the classic star. ``weekday`` adds ``day_of_week`` to
    the time dimension, ``dotted_email`` ends e-mails in ``.com``, and
    ``status_in_fact`` adds ``status_id`` to the fact's grain; all three are
    off by default.
    """

    load_date: dt.date | str | None = None
    email_label: str = DEFAULT_EMAIL_LABEL
    filler_seed: int | None = 42
    weekday: bool = False
    dotted_email: bool = False
    status_in_fact: bool = False
    keys_per_task: int = DEFAULT_KEYS_PER_TASK
    join_policy: JoinPolicy = DEFAULT_POLICY


def build_dimensions(
    tables: Mapping[str, DataFrame],
    options: StarOptions = StarOptions(),
    names: Iterable[str] | None = None,
) -> dict[str, DataFrame]:
    """The seven dimensions from the source tables (or only those in ``names``)."""
    orders, customers = tables["retail_orders"], tables["customers"]
    builders = {
        "dim_status": lambda: dims.dim_status(orders, options.keys_per_task),
        "dim_city": lambda: dims.dim_city(customers, options.keys_per_task),
        "dim_customer": lambda: dims.dim_customer(
            customers, options.email_label, options.dotted_email, options.filler_seed
        ),
        "dim_department": lambda: dims.dim_department(tables["departments"]),
        "dim_product": lambda: dims.dim_product(tables["products"]),
        "dim_category": lambda: dims.dim_category(tables["categories"]),
        "dim_time": lambda: dims.dim_time(orders, options.weekday),
    }
    wanted = [name for name in builders if names is None or name in set(names)]
    # The keyed dimensions run their key jobs while being built; build them side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(wanted))) as pool:
        built = {name: pool.submit(builders[name]) for name in wanted}
        return {name: future.result() for name, future in built.items()}


def build_fact(
    tables: Mapping[str, DataFrame],
    dim_city: DataFrame,
    dim_status: DataFrame | None,
    options: StarOptions = StarOptions(),
) -> DataFrame:
    """The fact for ``options``: city keys from ``dim_city``, status keys when asked for."""
    return fact_sales(
        dict(tables),
        dim_city,
        options.load_date,
        dim_status if options.status_in_fact else None,
        options.join_policy,
    )


def build_star(tables: Mapping[str, DataFrame], options: StarOptions = StarOptions()) -> dict[str, DataFrame]:
    """All eight mart tables, keyed by their names in ``MART_TABLES``."""
    star = build_dimensions(tables, options)
    star["fact_sales"] = build_fact(tables, star["dim_city"], star["dim_status"], options)
    return star
