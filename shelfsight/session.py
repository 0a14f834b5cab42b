"""Session construction and the shared scratch area used to pin small statistics.

Jobs that compute a statistic and then join it back (group modes, category
means, feature levels) write the statistic once as Parquet under the folder the
cluster names in ``spark.checkpoint.dir``.  Reading it back gives every later
reference the same bytes (a distributed floating-point mean is not guaranteed
to be bit-identical when recomputed), cuts the lineage, and hands the planner
a real file size, so a small table is broadcast by the size check in
``spark.sql.autoBroadcastJoinThreshold`` instead of by a blind hint.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shelfsight", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    temporary folder is registered as the checkpoint folder.  On a cluster the
    setting is required, because a machine-local folder is not visible to
    other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfsight-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the scratch root (not created yet)."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the scratch area as Parquet and return a reader of it."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# What one task sorts or groups when whole rows are exchanged; about 350 bytes of memory for each.
ROWS_PER_TASK = 500_000


def exchanged(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """At most ``n`` rows, brought together by key in so many partitions that a task's share does not grow with the table."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = -(-n // ROWS_PER_TASK)
    return rows.repartition(needed, *keys) if needed > usual else rows.repartition(*keys)


# What one task makes and writes in a few seconds when rows are widened.
VALUES_PER_TASK = 20_000_000


def spread(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` dealt out evenly before each is widened to ``width`` values, as files are read by size and a small one can hold most of the work."""
    needed = -(-rows.count() * width // VALUES_PER_TASK)
    return rows.repartition(needed) if needed > 1 else rows
