"""Find the shop's own city behind a misspelt name.

Names within two typing errors of each other have a string in common that is left when at most two
characters are deleted from the beginning of each. Those strings are the blocking keys: names are compared
only if they share one, and none that is near enough is missed.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from martforge.sources.parquet import write_table
from martforge.sources.tables import table_path
from martforge.sources.versions import new_version, publish

MOST_ERRORS = 2
# Deletions are tried in so many first characters, which keeps the keys few for long names.
BEGINNING = 8


@F.arrow_udf(T.StringType())
def plain_name(names: pa.Array) -> pa.Array:
    """Names in Unicode form NFC, lower case and without outer blanks."""
    return pa.array([None if n is None else unicodedata.normalize("NFC", n).lower().strip() for n in names.to_pylist()], pa.string())


def _keys(name: Column) -> Column:
    """What is left of the name's beginning after up to two deletions."""

    def shorter(names: Column) -> Column:
        # Position 0 deletes nothing.
        return F.array_distinct(F.flatten(F.transform(names, lambda n: F.transform(
            F.sequence(F.lit(0), F.length(n)), lambda at: F.when(at == 0, n).otherwise(
                F.concat(F.substring(n, F.lit(1), at - 1), F.substring(n, at + 1, F.lit(BEGINNING)))
            )
        ))))

    out = F.array(F.substring(name, 1, BEGINNING))
    for _ in range(MOST_ERRORS):
        out = shorter(out)
    return out


def match_cities(
    names: DataFrame, customers: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """city_name, city_state, shop_city and distance for each pair in ``names`` that is near a city of ``customers``.

    ``names`` has customer_city and customer_state. Cities of the same state are compared, and the distance
    is 0, 1 or 2 errors: characters too many, missing or wrong. Of equally near cities the one with most
    customers wins, then the first by its bytes. Names without a city or state have no match.
    """
    filled = "customer_city is not null and customer_state is not null"
    pairs = names.where(filled).select(F.col("customer_city").alias("city_name"), F.col("customer_state").alias("city_state")).distinct()
    own = customers.where(filled).groupBy(F.col("customer_city").alias("shop_city"), F.col("customer_state").alias("_state")).agg(
        F.count_distinct("customer_id").alias("_customers")
    )
    pairs = pairs.withColumn("_name", plain_name("city_name")).withColumn("_key", F.explode(_keys(F.col("_name"))))
    own = own.withColumn("_own", plain_name("shop_city")).withColumn("_own_key", F.explode(_keys(F.col("_own"))))
    near = lookup_join(pairs, own, ["city_state", "_key"], ["_state", "_own_key"], policy=policy)
    near = near.withColumn("distance", F.levenshtein("_name", "_own")).where(F.col("distance") <= MOST_ERRORS)
    best = F.min(F.struct("distance", (-F.col("_customers")).alias("_fewer"), "shop_city"))
    return near.groupBy("city_name", "city_state").agg(best.alias("_best")).select(
        "city_name", "city_state", "_best.shop_city", F.col("_best.distance").cast("int").alias("distance")
    )


def store_city_matches(spark: SparkSession, mart_root: str, names: DataFrame, customers: DataFrame) -> None:
    """Put the matches beside the mart's city dimension as ``city_spellings``, in place of earlier ones."""
    path = table_path(new_version(mart_root), "city_spellings")
    write_table(match_cities(names, customers), path)
    publish(spark, mart_root, {"city_spellings": path})
