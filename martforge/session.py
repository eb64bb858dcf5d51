"""Session-level settings the jobs rely on.

The jobs never pick a machine-local folder on their own. Anything they must
materialise outside a mart root (checkpointed key sets, streaming progress,
scratch tables of a one-off run) goes under the shared folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a cluster deployment should carry; applied only where the session
# has no value of its own, so an operator's tuning always wins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffles start in many parts, and small ones are joined up to this size. A task then sorts and
    # aggregates about as much however large the tables are, in memory and without spilling.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    # Files are read in parts of this size. Before a shuffle a task sorts all rows that it has read, so it needs
    # about as much memory however large the tables are.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The fact aggregates right after its order join, reusing that join's partitioning.
    # Splitting a hot order there needs one more shuffle, which adaptive execution only
    # adds when forced; without it one task would take every line of that order.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A shuffled join whose parts are this small looks rows up instead of sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "spark.sql.parquet.filterPushdown": "true",
    # Stored tables take about a third less room than by Spark's default, in the same time.
    "spark.sql.parquet.compression.codec": "zstd",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set runtime SQL options the jobs are tuned for, unless already set."""
    for key, value in RECOMMENDED_CONF.items():
        if not spark.conf.isModifiable(key) or spark.conf.get(key, None) is not None:
            continue
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: a job that must survive executor loss
    cannot fall back to a folder only one machine sees.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, using the session's shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/martforge/{purpose}-{uuid.uuid4().hex[:12]}"
