"""Calendar attributes of a date or timestamp column.

Parts are read from the wall-clock value: on a ``TIMESTAMP_NTZ`` column no
time-zone shift applies, so the same stored value gives the same day on every
cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def semester(col: Column) -> Column:
    """Half-year: 1 for months 1..6, 2 for months 7..12, as an integer."""
    return F.when(F.month(col) <= 6, F.lit(1)).when(F.month(col).isNotNull(), F.lit(2))


def iso_weekday(col: Column) -> Column:
    """ISO day of week, Monday = 1 through Sunday = 7."""
    return (F.weekday(col) + F.lit(1)).cast("int")


def calendar_columns(col: Column, weekday: bool = False) -> dict[str, Column]:
    """The time dimension's attributes of ``col``, in output order."""
    parts = {
        "day": F.dayofmonth(col).cast("int"),
        "month": F.month(col).cast("int"),
        "year": F.year(col).cast("int"),
        "trimester": F.quarter(col).cast("int"),
        "semester": semester(col).cast("int"),
    }
    if weekday:
        parts["day_of_week"] = iso_weekday(col)
    return parts
