"""Spark session settings shared by the command-line jobs and the tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting and partition coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpointed intermediate results are removed once no plan refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Additional settings for large clusters.  Shuffles start wide and adaptive
# execution coalesces them to about 128 MB per task; a partition five times
# the median (and over 256 MB) counts as skewed and is split.  The stream
# de-duplication state lives in RocksDB, so it may exceed executor memory.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32768",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "reelhouse", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the defaults above (and the cluster
    settings when ``cluster``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder name in the session's checkpoint folder, for jobs that are given no place to write to."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir`` as the cluster names it.  Only a
    session without one (a local run) gets a fresh scratch folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="reelhouse-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local
