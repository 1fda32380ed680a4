"""Spark session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

OUTPUT_SETTING = "sharestats.output.dir"

# Settings that matter for this workload: adaptive execution re-plans joins
# and coalesces small shuffle partitions at run time, and splits skewed join
# partitions (one disease holds a large part of all records).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming de-duplication keeps one key per record ever seen; RocksDB
    # keeps that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sharestats", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster, pass the cluster's master and a shuffle partition count
    that keeps partitions near 128-256 MB at the target data size.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables of this application.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  Only
    when the session has none (local runs and tests) a fresh folder is made
    under the system temporary directory and registered as the session's
    checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="sharestats-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, location: str) -> str:
    """The lasting folder for what the jobs write about the tables at ``location``.

    It lies below the setting ``sharestats.output.dir``, or else below the
    folder named in ``spark.checkpoint.dir``, so the next application finds
    it again; each location has a folder of its own.  A local session with
    neither setting uses its temporary folder.
    """
    base = spark.conf.get(OUTPUT_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None) or work_dir(spark)
    key = hashlib.sha256(location.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/sharestats/{key}"
