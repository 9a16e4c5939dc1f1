"""Spark session settings the library relies on, and shared work folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job needs regardless of cluster size: UTC times, adaptive query
# execution (coalescing, skew-join splitting) and a state store that supports
# the stateful streaming processors.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def enable_stateful_streaming(spark: SparkSession) -> None:
    """Select the RocksDB state store, which the state processors require."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, RECOMMENDED_CONF[key])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set and everything runs in one local process, a fresh local
    folder is made and registered with the context, so later calls agree. On a cluster
    that is an error: executors would each write to a disk of their own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        # The setting cannot change at run time; the context's folder is enough
        # for checkpoints and is what later calls read back.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        base = spark.sparkContext.getCheckpointDir()
    return base


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named path under the shared folder for one run. Whatever is
    written below it creates the folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
