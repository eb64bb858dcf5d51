"""Bounded filler numbers for dimension columns that only need a placeholder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def filler_number(key: Column, seed: int | None = 42, modulus: int = 100) -> Column:
    """An integer in ``0..modulus-1`` per row.

    With a ``seed`` the value is repeatable: the first eight hex digits of
    ``md5("<seed>:<key>")`` modulo ``modulus``, so the same key gets the same
    number on every run and every partitioning. With ``seed=None`` it is drawn
    at random per row. It is filler data, never a credential.
    """
    if seed is None:
        return F.floor(F.rand() * modulus).cast("int")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(modulus)).cast("int")
