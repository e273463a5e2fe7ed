"""Layer persistence and lineage cuts.

Layers are Parquet directories compressed with zstd.  ``stage`` writes an
intermediate result into the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and reads it back: downstream jobs then start from
durable files (an executor loss does not replay the whole lineage) and still get
column pruning and filter pushdown, which an RDD checkpoint would not give.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION = "version="


def complete_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Sub-folders of ``root`` that start with ``prefix`` and hold Spark's success marker, by name."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = [s.getPath() for s in fs.listStatus(folder) if s.isDirectory() and s.getPath().getName().startswith(prefix)]
    return sorted(p.toString() for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def write_layer(df: DataFrame, path: str) -> str:
    """Write a layer as zstd Parquet and make it the current version of ``path``; return its folder.

    Each version has a folder of its own, which counts once Spark has finished it.  A
    stopped run therefore leaves the previous version in force, and running again
    replaces it as a whole.  Earlier versions are left for their owner to delete.
    """
    folder = os.path.join(path, f"{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    df.write.option("compression", "zstd").parquet(folder)
    return folder


def read_layer(spark: SparkSession, path: str, produced_by: str | None = None) -> DataFrame:
    """The current version of a written layer; a missing layer names the stage that produces it."""
    versions = complete_folders(spark, path, VERSION)
    if not versions:
        hint = f"; run the stage '{produced_by}' first" if produced_by else ""
        raise FileNotFoundError(f"no layer at {path}{hint}")
    return spark.read.parquet(versions[-1])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return root


def stage_path(df: DataFrame, label: str) -> str:
    """Write ``df`` as Parquet into a new folder under the checkpoint folder; return the folder."""
    root = checkpoint_root(df.sparkSession)
    path = os.path.join(root, "roadrisk-stage", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet under the checkpoint folder and read it back."""
    return df.sparkSession.read.parquet(stage_path(df, label))


def fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Total size, file count and modification time of a file or folder (None if missing).

    Used to reuse a layer staged from this input only while the input is unchanged.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    summary = fs.getContentSummary(p)
    return int(summary.getLength()), int(summary.getFileCount()), int(fs.getFileStatus(p).getModificationTime())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
