"""Equi-joins of a large table to a lookup table, safe against size and skew.

A lookup side is broadcast only after its rows and bytes have been checked against
bounds; beyond either the join shuffles. A shuffled join on a key that
holds a large share of the rows (the guest-checkout customer, the best-selling
product) would put all of that key's rows into one task, so hot keys found in
a sample of the large side are split: their large-side rows are spread over
sub-keys by a deterministic hash of the row, and their lookup rows are
repeated once per sub-key. A key gets as many sub-keys as it would fill shuffle
partitions, so the split follows the data and the cluster. Other keys keep a
single sub-key, so the lookup side grows only by the hot keys' rows. Keys of several columns are
hashed into one column for this; the column equalities stay in the join.

The sub-key hashes the row together with its input partition id, so even many
identical copies of one row spread over as many sub-keys as there are input
partitions. It is deterministic (never ``rand()``): a task re-run after an
executor is lost reads the same partition and sends every row where it went
before.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 512 << 20
# Of a table whose row count is known, text is measured from this many rows on.
DEFAULT_MEASURED_ROWS = 50_000
DEFAULT_HOT_SHARE = 0.01
DEFAULT_SAMPLE_ROWS = 200_000
# A key needs at least this many rows before splitting it pays for the extra lookup copies.
DEFAULT_MIN_HOT_ROWS = 100_000


@dataclass(frozen=True)
class JoinPolicy:
    """How lookup joins choose between broadcast, plain shuffle and hot-key splitting.

    ``max_broadcast_rows=None`` runs no size check and leaves the strategy to
    Spark's planner, for building a plan only to validate it. ``hot_share=None``
    derives the share from the session: a key is hot once it holds about four
    shuffle partitions' worth of rows (at most ``DEFAULT_HOT_SHARE``), so the
    bar falls as the cluster's partition count grows. ``salt_buckets`` fixes
    the number of sub-keys per hot key instead of deriving it from the key's share.
    """

    max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
    hot_share: float | None = None
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS
    salt_buckets: int | None = None

    def share_for(self, df: DataFrame) -> float:
        """The share of rows that makes a key of ``df`` hot under this policy."""
        if self.hot_share is not None:
            return self.hot_share
        return min(DEFAULT_HOT_SHARE, 4.0 / _partitions(df))


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


DEFAULT_POLICY = JoinPolicy()
PLAN_ONLY = JoinPolicy(max_broadcast_rows=None)


def row_counts(frames: Mapping[str, DataFrame], parallelism: int = 8) -> dict[str, int]:
    """Row counts of several DataFrames, run as concurrent Spark jobs.

    Size checks of independent lookup sides cost about one job's latency
    together instead of one after another.
    """
    if not frames:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(frames)))) as pool:
        futures = {name: pool.submit(df.count) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def hot_keys(
    df: DataFrame,
    key: str,
    min_share: float = DEFAULT_HOT_SHARE,
    sample_rows: int = DEFAULT_SAMPLE_ROWS,
    seed: int = 11,
    total_rows: int | None = None,
    min_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> dict:
    """Non-null values of ``key`` estimated to hold at least ``min_share`` of the rows, with their shares.

    Only keys with an estimated ``min_rows`` rows or more qualify, so small
    tables return nothing without sampling. Estimated from a Bernoulli sample
    of about ``sample_rows`` rows. At most ``ceil(2 / min_share)`` values are
    returned (the heaviest), so the list is small whatever the data; it only
    steers work placement, never results.
    """
    n = df.count() if total_rows is None else total_rows
    if n == 0 or n < min_rows:
        return {}
    fraction = min(1.0, sample_rows / n)
    threshold = max(2.0, max(min_share * n, min_rows) * fraction)
    rows = (
        df.select(key)
        .where(F.col(key).isNotNull())
        .sample(withReplacement=False, fraction=fraction, seed=seed)
        .groupBy(key)
        .count()
        .where(F.col("count") >= threshold)
        .orderBy(F.col("count").desc(), F.col(key))
        .limit(int(2 / min_share) + 1)
        .collect()
    )
    return {r[0]: min(1.0, r[1] / (fraction * n)) for r in rows}


def sub_keys(share: float, partitions: int) -> int:
    """Into how many parts to split a key with this share of the rows: a power of two, two at least.

    Each part then holds at most about one shuffle partition's worth of rows.
    """
    return 2 ** max(1, math.ceil(math.log2(max(1.0, share * partitions))))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    hot: Mapping,
    how: str = "inner",
    salt_buckets: int | None = None,
    salt_cols: Sequence[str] | None = None,
    null_safe: bool = False,
    also: Callable[[DataFrame, DataFrame], Column] | None = None,
) -> DataFrame:
    """Shuffle join on ``big_key == small_key`` with the ``hot`` keys split into sub-keys.

    ``hot`` maps keys to their share of ``big``, which sets the number of their
    sub-keys unless ``salt_buckets`` does. ``also`` adds conditions built from
    the two (salted) sides, such as the column equalities behind a hashed
    composite key. Lookup rows are repeated per sub-key, so joins that keep
    unmatched lookup rows (right, full) are refused.
    """
    if how.replace("_", "").lower() in ("right", "rightouter", "full", "fullouter", "outer"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    # Fresh column identities: both sides may stem from one table.
    small = small.select(*[F.col(c).alias(c) for c in small.columns])
    if not hot:
        cond = big[big_key].eqNullSafe(small[small_key]) if null_safe else big[big_key] == small[small_key]
        if also is not None:
            cond = cond & also(big, small)
        return big.join(small, cond, how)
    by_parts: dict[int, list] = {}
    for key, share in hot.items():
        by_parts.setdefault(salt_buckets or sub_keys(share, _partitions(big)), []).append(key)

    def parts(key: str) -> Column:
        out = F.lit(1)
        for n, keys in by_parts.items():
            out = F.when(F.col(key).isin(keys), F.lit(n)).otherwise(out)
        return out.cast("long")

    cols = list(salt_cols) if salt_cols else big.columns
    row_hash = F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in cols])
    big_salted = big.withColumn("_salt", F.pmod(row_hash, parts(big_key)))
    small_salted = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), parts(small_key) - 1)))
    key_match = (
        big_salted[big_key].eqNullSafe(small_salted[small_key])
        if null_safe
        else big_salted[big_key] == small_salted[small_key]
    )
    cond = key_match & (big_salted["_salt"] == small_salted["_salt"])
    if also is not None:
        cond = cond & also(big_salted, small_salted)
    joined = big_salted.join(small_salted, cond, how)
    keep = [big_salted[c] for c in big.columns]
    if how not in ("left_semi", "leftsemi", "semi", "left_anti", "leftanti", "anti"):
        keep += [small_salted[c] for c in small.columns]
    return joined.select(*keep)


def may_broadcast(small: DataFrame, policy: JoinPolicy = DEFAULT_POLICY, rows: int | None = None) -> bool:
    """Whether ``small`` is within the policy's bounds on rows and bytes.

    Text and nested values are measured, other values count as 8 bytes. With ``rows`` known, a table
    without text, or with fewer than ``DEFAULT_MEASURED_ROWS`` rows, takes no job.
    """
    if rows is not None and rows > policy.max_broadcast_rows:
        return False
    varying = (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)
    long = [F.col(f"`{f.name}`") for f in small.schema if isinstance(f.dataType, varying)]
    size = 0
    if rows is None or (long and rows >= DEFAULT_MEASURED_ROWS):
        length = sum((F.coalesce(F.octet_length(c.cast("string")), F.lit(0)).cast("long") for c in long), F.lit(0))
        rows, size = small.agg(F.count(F.lit(1)), F.coalesce(F.sum(length), F.lit(0))).first()
    return rows <= policy.max_broadcast_rows and size + 8 * rows * len(small.columns) <= policy.max_broadcast_bytes


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: Sequence[str],
    small_keys: Sequence[str],
    how: str = "inner",
    policy: JoinPolicy = DEFAULT_POLICY,
    salt_cols: Sequence[str] | None = None,
    null_safe: bool = False,
    small_rows: int | None = None,
    big_rows: int | None = None,
    hot: Mapping | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` on pairwise equal keys.

    NULL never matches unless ``null_safe``, where NULL matches NULL. Column
    names of the two sides must not collide. ``small`` is broadcast when
    ``may_broadcast`` finds it within the policy's bounds (``small_rows``, if
    the caller knows it, saves counting); otherwise the join
    shuffles, splitting hot keys (``big_rows``, if known, saves counting
    ``big`` again for that). ``hot`` names them if they are known; pass ``{}``
    for a ``big`` that was aggregated by the key, so it is neither counted nor sampled.
    """
    cond = None
    for bk, sk in zip(big_keys, small_keys):
        term = big[bk].eqNullSafe(small[sk]) if null_safe else big[bk] == small[sk]
        cond = term if cond is None else cond & term
    if policy.max_broadcast_rows is None:
        return big.join(small, cond, how)
    if may_broadcast(small, policy, small_rows):
        return big.join(F.broadcast(small), cond, how)
    if hot is not None and len(big_keys) != 1:
        raise ValueError("hot keys can be given for a single key column only")
    if len(big_keys) != 1:
        return _composite_salted_join(big, small, big_keys, small_keys, how, policy, cond, null_safe, big_rows)
    if hot is None:
        hot = hot_keys(
            big, big_keys[0], min_share=policy.share_for(big), total_rows=big_rows, min_rows=policy.min_hot_rows
        )
    return salted_join(
        big, small, big_keys[0], small_keys[0], hot, how, policy.salt_buckets, salt_cols, null_safe
    )


def _composite_salted_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: Sequence[str],
    small_keys: Sequence[str],
    how: str,
    policy: JoinPolicy,
    cond: Column,
    null_safe: bool,
    big_rows: int | None,
) -> DataFrame:
    """Shuffled join on several key columns, hot key combinations split.

    Both sides get one hash of their key columns; hot hashes are found and
    salted like a single key, and the column equalities stay in the join
    condition, so a hash shared by two different keys never pairs them.
    Needs pairwise equal key types (so equal keys hash alike); otherwise it
    leaves skew to adaptive execution.
    """
    if any(big.schema[b].dataType != small.schema[s].dataType for b, s in zip(big_keys, small_keys)):
        return big.join(small, cond, how)
    big_h = big.withColumn("_key_hash", F.xxhash64(*[F.col(k) for k in big_keys]))
    small_h = small.withColumn("_key_hash", F.xxhash64(*[F.col(k) for k in small_keys]))
    hot = hot_keys(
        big_h, "_key_hash", min_share=policy.share_for(big), total_rows=big_rows, min_rows=policy.min_hot_rows
    )

    def keys_equal(b: DataFrame, s: DataFrame) -> Column:
        terms = [b[bk].eqNullSafe(s[sk]) if null_safe else b[bk] == s[sk] for bk, sk in zip(big_keys, small_keys)]
        out = terms[0]
        for t in terms[1:]:
            out = out & t
        return out

    joined = salted_join(
        big_h, small_h, "_key_hash", "_key_hash", hot, how, policy.salt_buckets, big.columns, null_safe, keys_equal
    )
    return joined.drop("_key_hash")
