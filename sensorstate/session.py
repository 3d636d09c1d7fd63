"""Session settings and the shared work folder.

Durable state (streaming checkpoints, latest tables, quarantined records) goes
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach.  It is read from the session, never guessed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a deployment should give the session: UTC times, adaptive execution
# (runtime broadcast decisions, skew splitting, partition coalescing), the
# RocksDB state store, whose state lives off the JVM heap and spills to disk
# (committing only each batch's changes), and no web UI.  A streaming query keeps the shuffle partition count it first
# started with, so set spark.sql.shuffle.partitions for the sensor count first.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sensorstate", **conf) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return str(path).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's shared checkpoint folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = f"{shared_dir(spark)}/sensorstate/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/sensorstate/{name}-{uuid.uuid4().hex[:12]}"
