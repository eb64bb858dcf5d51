"""Dense, ordered surrogate keys for distinct natural keys.

``row_number()`` over a window with no partition sends every key through one
task, which is fine for a handful of order statuses but not for a dimension
with hundreds of millions of distinct timestamps. ``dense_keys`` numbers the
keys 1..N in ascending order (nulls first, strings in binary order) the same
way on every run, whatever the input partitioning, and spreads the sort over
many tasks once the key set outgrows one:

1. Take the distinct keys once and checkpoint them, so every later pass sees
   the same rows and the source is scanned a single time.
2. If there are at most ``keys_per_task`` keys, number them with one window.
3. Otherwise sample the keys, sort the sample, and freeze ``B - 1`` split
   points as literals. Each key gets its bucket from a balanced tree of
   comparisons against those literals (log2(B) comparisons, no shuffle).
   Frozen literals matter: a range partitioner samples again on every
   evaluation and could place a key differently in two passes.
4. Count keys per bucket (at most B rows), turn the counts into running
   offsets, and broadcast that table (its size is bounded by B).

5. Number keys inside each bucket with a window partitioned by bucket, and
   add the bucket's offset.

The comparison tree takes up to 1,024 buckets. Where more are needed, each of those is split again by
points of its own, which lie in a small table, so a million buckets are within reach.

Buckets hold distinct keys only, so no value can make one bucket hot.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.session import ensure_checkpoint_dir

DEFAULT_KEYS_PER_TASK = 1_000_000
DEFAULT_SAMPLES_PER_BUCKET = 64
# Buckets per level.
MAX_BUCKETS = 1024

# Types whose values survive a round trip through their string form exactly,
# which is how split points are frozen into the plan.
_SPLITTABLE = (
    T.StringType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.DecimalType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
    T.BooleanType,
)


def _sort_key(cols: Sequence[str]) -> Column:
    # A struct orders field by field with nulls first, which is exactly the
    # requested ascending order, and it is never null itself.
    return F.struct(*[F.col(c) for c in cols])


def _typed_literal(value: str | None, field: T.StructField) -> Column:
    lit = F.lit(value).cast(T.StringType()) if value is None else F.lit(value)
    return lit.cast(field.dataType)


def _split_literal(values: Sequence[str | None], fields: Sequence[T.StructField]) -> Column:
    if len(fields) == 1:
        return _typed_literal(values[0], fields[0])
    return F.struct(*[_typed_literal(v, f).alias(f.name) for v, f in zip(values, fields)])


def _bucket_column(key_cols: Sequence[str], splits: Sequence[Column]) -> Column:
    """The bucket of each key: a balanced tree of comparisons against the split points.

    A single key column is compared as it is, unrolled into generated code
    (its null, the smallest key, goes to bucket 0 up front). Several key
    columns are compared as one struct, by a binary search over a single
    constant array of split points, which keeps the generated code small
    however many buckets there are.
    """
    if len(key_cols) == 1:
        key = F.col(key_cols[0])
        return F.when(key.isNull(), F.lit(0)).otherwise(_bucket_of(key, splits, 0, len(splits)))
    return _bucket_by_search(_sort_key(key_cols), F.array(*splits), F.lit(len(splits)), len(splits))


def _bucket_by_search(key: Column, bounds: Column, size: Column, most: int) -> Column:
    """Binary search of ``key`` among ``size`` (at most ``most``) sorted ``bounds``: the bucket index in [0, size]."""
    steps = max(1, math.ceil(math.log2(most + 1)))

    def narrow(acc: Column, _: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        left = F.struct(lo.alias("lo"), mid.alias("hi"))
        right = F.struct((mid + 1).alias("lo"), hi.alias("hi"))
        # element_at counts from 1.
        step = F.when(key <= F.element_at(bounds, mid + 1), left).otherwise(right)
        return F.when(lo >= hi, acc).otherwise(step)

    start = F.struct(F.lit(0).alias("lo"), size.alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, narrow)["lo"]


def _bucket_of(key: Column, splits: Sequence[Column], lo: int, hi: int) -> Column:
    """Bucket index in [lo, hi]; bucket i holds keys in (split[i-1], split[i]]."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key <= splits[mid], _bucket_of(key, splits, lo, mid)).otherwise(
        _bucket_of(key, splits, mid + 1, hi)
    )


def distinct_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """The distinct key tuples of ``df``, materialised once in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.select(*key_cols).distinct().checkpoint(eager=True)


def number_keys(
    keys: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    keys_per_task: int = DEFAULT_KEYS_PER_TASK,
    samples_per_bucket: int = DEFAULT_SAMPLES_PER_BUCKET,
    seed: int = 7,
) -> DataFrame:
    """Number already-distinct ``keys`` 1..N in ascending key order (nulls first)."""
    order = [F.col(c).asc_nulls_first() for c in key_cols]
    fields = [keys.schema[c] for c in key_cols]
    for field in fields:  # checked at every size, so a table can't outgrow its key's type
        if not isinstance(field.dataType, _SPLITTABLE):
            raise TypeError(f"cannot freeze split points for column {field.name} of type {field.dataType}")
    n = keys.count()
    if n <= keys_per_task:
        # Bounded by keys_per_task, so one task may sort them.
        return keys.withColumn(id_col, F.row_number().over(Window.orderBy(*order)).cast("long"))

    wanted = math.ceil(n / keys_per_task)
    buckets = min(MAX_BUCKETS, wanted)
    fraction = min(1.0, samples_per_bucket * buckets / n)
    sample: list = []
    while len(sample) < 2:
        # About samples_per_bucket * buckets rows (at least 128 for a large key set), sorted
        # by Spark so the split points follow Spark's own ordering, and shipped as text to
        # keep exact values. A sample that came out too small is drawn again, larger.
        sample = (
            keys.sample(withReplacement=False, fraction=fraction, seed=seed)
            .orderBy(*order)
            .select(*[F.col(c).cast("string").alias(c) for c in key_cols])
            .collect()
        )
        if fraction >= 1.0:
            break
        fraction, seed = min(1.0, fraction * 4), seed + 1
    step = len(sample) / buckets
    picks = sorted({min(len(sample) - 1, int(round(step * i))) for i in range(1, buckets)})
    splits = [_split_literal(tuple(sample[i]), fields) for i in picks]

    bucketed = keys.withColumn("_bucket", _bucket_column(key_cols, splits))
    if wanted > MAX_BUCKETS:
        parts = min(MAX_BUCKETS, math.ceil(wanted / MAX_BUCKETS))
        bucketed = _split_again(bucketed, key_cols, parts, min(1.0, samples_per_bucket * wanted / n), seed)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_offset")
    )
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        bucketed.withColumn("_local", local)
        # One row per bucket: a million at most.
        .join(F.broadcast(offsets), "_bucket")
        .select(*key_cols, (F.col("_offset") + F.col("_local")).cast("long").alias(id_col))
    )


def _split_again(bucketed: DataFrame, key_cols: Sequence[str], parts: int, fraction: float, seed: int) -> DataFrame:
    """Split every bucket into about ``parts``, at points frozen from a sample of its keys."""
    sample = bucketed.sample(withReplacement=False, fraction=fraction, seed=seed)
    keys = sample.groupBy(F.col("_bucket").alias("_of")).agg(F.array_sort(F.collect_list(_sort_key(key_cols))).alias("_keys"))
    size = F.size("_keys")
    points = F.transform(
        F.sequence(F.lit(1), F.lit(parts - 1)),
        lambda i: F.element_at("_keys", F.greatest(F.lit(1), F.floor(i * size / parts).cast("int"))),
    )
    # At most MAX_BUCKETS rows of as many points; stored, so that every pass sees the same ones.
    points = keys.select("_of", points.alias("_points")).checkpoint(eager=True)
    joined = bucketed.join(F.broadcast(points), F.col("_bucket") == F.col("_of"), "left")
    part = _bucket_by_search(_sort_key(key_cols), F.col("_points"), F.size("_points"), parts - 1)
    part = F.when(F.col("_points").isNull(), F.lit(0)).otherwise(part)
    return joined.select(*key_cols, (F.col("_bucket") * parts + part).cast("long").alias("_bucket"))


def dense_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    keys_per_task: int = DEFAULT_KEYS_PER_TASK,
    samples_per_bucket: int = DEFAULT_SAMPLES_PER_BUCKET,
    seed: int = 7,
) -> DataFrame:
    """Distinct ``key_cols`` of ``df`` with ``id_col`` numbering them 1..N without gaps.

    Order is ascending by the key columns in turn, nulls first; text compares
    by UTF-8 bytes (Spark's default binary collation). The numbering does not
    depend on input partitioning, sampling or the number of buckets.
    """
    keys = distinct_keys(df, key_cols)
    return number_keys(keys, key_cols, id_col, keys_per_task, samples_per_bucket, seed)
