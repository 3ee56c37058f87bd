"""Session settings and the shared working folder.

Jobs that write (staging loads, mart merges, streams) put their tables and
stream checkpoints under the cluster's shared checkpoint folder, read from
the session (``spark.checkpoint.dir`` or the SparkContext checkpoint dir).
Only a local-mode session without that setting gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on.  AQE re-plans joins and coalesces partitions at
# runtime; skew-join handling splits hot partitions of shuffled joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Settings for a large cluster: start shuffles wide and let adaptive
# execution coalesce them to ~128 MB partitions (size first, not task count)
# and split skewed ones, read files in 256 MB splits, and keep streaming
# state (e.g. distinct ids) in RocksDB instead of executor memory.  Not
# applied by default: at small scale thousands of initial shuffle partitions
# only add overhead.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlake", **conf: str) -> SparkSession:
    """A session with the engine's recommended settings (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a private one in local mode only."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    path = f"{shared_folder(spark)}/ledgerlake/{job}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution and dynamic partition overwrite for this session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
