"""Spark session defaults for running the jobs locally or on a cluster."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def get_session(master: str | None = None, app_name: str = "roadrisk", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on; keeps cluster settings that are already present.

    A checkpoint folder is only chosen here when the session has none, which is
    the case for local runs; on a cluster ``spark.checkpoint.dir`` names a
    shared folder and is used as is.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor must be able to reach.

    It comes from ``spark.checkpoint.dir``.  Only a session that runs inside one
    local process may do without: it gets a temporary folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir():
        return configured or context.getCheckpointDir()
    if not configured:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="roadrisk-checkpoint-")
    context.setCheckpointDir(configured)
    return configured
