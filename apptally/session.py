"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC wall clock (all times are UTC), adaptive
# execution for runtime coalescing and skew splitting, no web UI.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Large streaming state (replay de-duplication, open windows, burst state)
# kept in RocksDB on executor disk instead of the JVM heap, with changelog
# checkpointing so each micro-batch uploads only what changed.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "apptally",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so a
    shuffle partition stays near 128-256 MB at the target volume; AQE then
    coalesces small ones at runtime. A streaming job keeps the number of
    state partitions it first ran with, so size it before the first start.
    ``rocksdb_state`` moves streaming state off the heap for live jobs with
    large state.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(ROCKSDB_STATE if rocksdb_state else {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep stream checkpoints, stores and lineage cuts below it, so every
    executor and a restarted driver see the same files. Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="apptally-")
    log.warning("spark.checkpoint.dir is unset; local session uses %s", root)
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def suggest_shuffle_partitions(input_bytes: int, target_bytes: int = 256 * 1024 ** 2,
                               cores: int | None = None) -> int:
    """Shuffle partitions so each holds about ``target_bytes`` of input, at least one
    wave over ``cores``.

    For a 100 TB scan at 256 MB per partition this gives about 400,000; AQE then
    coalesces partitions that the aggregations shrink. Streaming jobs keep the
    value they first started with, so choose it before the first run.
    """
    n = max(1, -(-int(input_bytes) // int(target_bytes)))
    return max(n, cores or 1)


def input_size(spark: SparkSession, paths: list[str]) -> int:
    """Total bytes below ``paths`` on the cluster file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total
