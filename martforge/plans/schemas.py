"""Columns the star schema needs from each source table, and their checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Kinds of value a required column must hold.
ID, TEXT, NUMBER, WHEN = "id", "text", "number", "when"

# Required columns per source table, in table and column order.
REQUIRED_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "departments": (("department_id", ID), ("department_name", TEXT)),
    "categories": (("category_id", ID), ("category_department_id", ID), ("category_name", TEXT)),
    "products": (
        ("product_id", ID),
        ("product_category_id", ID),
        ("product_name", TEXT),
        ("product_description", TEXT),
        ("product_price", NUMBER),
        ("product_image", TEXT),
    ),
    "customers": (
        ("customer_id", ID),
        ("customer_fname", TEXT),
        ("customer_lname", TEXT),
        ("customer_street", TEXT),
        ("customer_city", TEXT),
        ("customer_state", TEXT),
        ("customer_zipcode", TEXT),
    ),
    "retail_orders": (
        ("order_id", ID),
        ("order_date", WHEN),
        ("order_customer_id", ID),
        ("order_status", TEXT),
    ),
    "order_items": (
        ("order_item_order_id", ID),
        ("order_item_product_id", ID),
        ("order_item_quantity", NUMBER),
        ("order_item_subtotal", NUMBER),
    ),
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _kind_ok(kind: str, dtype: T.DataType) -> bool:
    if kind == ID:
        return isinstance(dtype, _INTEGRAL)
    if kind == TEXT:
        return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))
    if kind == NUMBER:
        return isinstance(dtype, T.NumericType)
    if kind == WHEN:
        return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))
    raise ValueError(kind)


VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("type_ok", T.BooleanType(), False),
    ]
)


def check_columns(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, bool, bool]]:
    """(table, column, present, type_ok) for every required column; reads schemas only.

    Names match exactly (case-sensitive). Extra columns are ignored. A table
    that is missing altogether reports all its columns as absent.
    """
    rows = []
    for table, columns in REQUIRED_COLUMNS.items():
        fields = {f.name: f.dataType for f in tables[table].schema.fields} if table in tables else {}
        for name, kind in columns:
            present = name in fields
            rows.append((table, name, present, present and _kind_ok(kind, fields[name])))
    return rows


def validate_source_schemas(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The column check as a table: one row per required (table_name, column_name)."""
    return spark.createDataFrame(check_columns(tables), VALIDATION_SCHEMA)


def require_valid_sources(tables: Mapping[str, DataFrame]) -> None:
    """Raise before any write if a required column is missing or of an unusable type."""
    bad = [f"{t}.{c}" + ("" if p else " (missing)") for t, c, p, ok in check_columns(tables) if not ok]
    if bad:
        raise ValueError("source tables cannot feed the star schema: " + ", ".join(bad))
