"""Session settings and shared storage locations.

Every job calls :func:`configure` on the session it is given. Calendar
boundaries (years, months, Sunday weeks, hours) are defined in UTC, so the
session time zone is pinned to UTC even on a session created elsewhere.

Intermediate tables and checkpoints go to the shared folder the cluster names
in ``spark.checkpoint.dir``. Only a local-mode session with no such setting
gets a private folder of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings every job relies on.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet statistics must stay usable for row-group skipping on sorted files.
    "spark.sql.parquet.filterPushdown": "true",
    # A record that names a field twice is still a record; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Per-run and per-month partitions are rewritten in place, never the whole table.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (seen commits and forks) grows without bound; keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir``. A local-mode session without the
    setting gets a fresh private folder, registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) rely on the setting alone.
        context = None
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if configured:
        if context is not None:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="repopulse-")
    context.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/repopulse/{label}-{uuid.uuid4().hex[:12]}"
