"""Load stamps for fact rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def load_stamp(load_date: dt.date | str | None = None) -> Column:
    """The load date as a ``DATE`` column: the given day, or the session's current date."""
    if load_date is None:
        return F.current_date()
    return F.lit(str(load_date)).cast("date")
