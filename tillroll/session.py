"""Session helpers: a configured local session and the shared folders a job may use."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "tillroll") -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster, create the session with the cluster's own settings instead;
    nothing in the library depends on this function.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Reads the setting from the session. When it is unset in a local session, it
    falls back to a folder under the SQL warehouse and registers it with the
    SparkContext so that ``DataFrame.checkpoint()`` works. On a cluster the setting
    is required, since executors can't see each other's folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions that the session gives to a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def warehouse_root(spark: SparkSession) -> str:
    """The SQL warehouse folder of the session."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def source_tag(*parts: str) -> str:
    """A short stable tag for a source location, used to key per-source state."""
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()
    return digest[:16]


def run_id() -> str:
    """A unique, time-ordered id for one run of a write job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
