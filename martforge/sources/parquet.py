"""Parquet store: replace a table's folder, read it back with its stored schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Replace the content of ``path`` with ``df``; never appends.

    Spark removes the old files before the job writes, and the new files
    appear together when the job commits, so a reader never sees old and new
    rows together; a failed write leaves the folder empty until a rerun. Use
    it for copies that can be made again, and ``sources.versions`` for tables
    that readers need at all times or that nothing else records. With
    ``partition_by`` the folder gets one sub-folder per value, and readers
    filtering on it skip the others; rows are first brought together by those
    values, in parts of even size, so each sub-folder holds few files.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    # Static mode replaces the whole folder even where a session defaults to dynamic
    # partition overwrite, which would keep partitions missing from the new data.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, *paths: str, schema: T.StructType | None = None) -> DataFrame:
    """Open a stored table of one or more folders. With ``schema``, partition columns keep the given types and order."""
    reader = spark.read
    if schema is not None:
        stored = reader.schema(schema).parquet(*paths)
        return stored.select(*schema.fieldNames())
    return reader.parquet(*paths)


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, without doubled slashes, dots or a trailing slash."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(path)
    full = path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toUri().normalize()
    return f"{full.getScheme()}://{full.getAuthority() or ''}{full.getPath().rstrip('/')}/"


def check_disjoint_roots(spark: SparkSession, *roots: str) -> None:
    """Reject roots that are equal or nested in one another, however they are spelled.

    Overwriting a folder that is also being read deletes the input before the
    job has read it, so source, staging and mart roots must not overlap.
    """
    full = [_qualified(spark, r) for r in roots]
    for i, a in enumerate(full):
        for j, b in enumerate(full[:i]):
            if a.startswith(b) or b.startswith(a):
                raise ValueError(f"roots overlap: {roots[j]!r} and {roots[i]!r}")
