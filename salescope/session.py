"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (all timestamps are
# timestamp_ntz, so this only affects formatting helpers), adaptive query
# execution with skew-join splitting and partition coalescing. Shuffles start
# wide and AQE merges them to ~128 MB partitions, so the same plans size
# themselves from a laptop sample to a full cluster; scans split at 128 MB.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "salescope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied.

    On a cluster also set ``spark.sql.shuffle.partitions`` high (for example
    a few times the total core count); AQE coalesces what a stage does not need.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under the cluster's shared ``spark.checkpoint.dir``.

    Jobs write curated tables, streaming checkpoints and fitted models here,
    so every executor and a restarted driver see the same files. When the
    setting is missing on a local session (tests, notebooks) a fresh
    temporary folder is taken and registered; on a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="salescope-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root, *parts) if parts else root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder on the shared store for tables that one job needs along the way.

    Results may be read from it at any time while the application runs, so it
    is deleted when the application ends.
    """
    folder = shared_dir(spark, "scratch", f"{name}-{uuid.uuid4().hex}")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whichever store its path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
