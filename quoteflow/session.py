"""Spark session settings and shared scratch locations.

Times in this domain are UTC wall-clock text, so every session pins
``spark.sql.session.timeZone`` to UTC.  Jobs that must cut lineage or
stage intermediate tables write under the cluster's shared
``spark.checkpoint.dir``; a private folder is only created when the
session runs in local mode and no checkpoint folder was configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # State of streaming queries lies on local disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A JSON object may name a field twice; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Reliable checkpoints cut lineage before range-partitioned writes;
    # let the cleaner remove them once their DataFrame is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "quoteflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone; quote times are UTC wall-clock text."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let the session's streaming queries keep their state in RocksDB.

    A live DISTINCT holds every pair that it has seen.  A query that already
    has a checkpoint stays with the store that it began with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, SESSION_DEFAULTS[key])


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``.  In local mode (tests, a laptop) an unset
    folder is replaced by a fresh private temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so jobs can stage tables and cut lineage")
        root = tempfile.mkdtemp(prefix="quoteflow-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one job's staged output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quoteflow-work/{name}-{uuid.uuid4().hex[:12]}"


def write_tasks(spark: SparkSession) -> int:
    """Task count for partitioned writes: the shuffle width, never below the cores.

    An explicit count keeps adaptive execution from merging a small write
    into one task that would then create every partition file alone.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def stage(df):
    """Materialize ``df`` into the shared checkpoint folder and cut its lineage.

    Used before a range-partitioned write: the range sampler and the write
    then read the staged rows instead of computing the plan twice, and a
    lost executor re-reads them instead of recomputing from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
