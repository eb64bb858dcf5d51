"""Generated contact columns of the customer dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_EMAIL_LABEL = "shop"


def email_address(
    fname: Column, lname: Column, city: Column, label: str = DEFAULT_EMAIL_LABEL, dotted: bool = False
) -> Column:
    """``<fname>.<lname>@<label>.<city>com`` (``.com`` when ``dotted``).

    Text is kept exactly as stored: no trimming, case change or Unicode
    normalisation. ``concat`` (not ``concat_ws``) makes the address null when
    any part is null.
    """
    tail = ".com" if dotted else "com"
    return F.concat(fname, F.lit("."), lname, F.lit("@" + label + "."), city, F.lit(tail))
