"""Where jobs keep what they write: a folder shared by the whole cluster.

Jobs that store tables, checkpoints or stream state write under the
session's checkpoint folder (``spark.checkpoint.dir``), which a cluster
points at shared storage. Each run writes to a fresh sub-folder, so
concurrent and repeated runs never collide. Only a session with no
checkpoint folder at all (a local test session) gets a private one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder; created for local sessions that lack one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    local = tempfile.mkdtemp(prefix="barcast-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    return os.path.join(base, "barcast", job, uuid.uuid4().hex)


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose table was written to its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job wrote itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def local_path(path: str) -> str | None:
    """The file-system path of a ``file:`` or plain path, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path
