"""Shared folder for intermediate tables, derived from the session.

Jobs that cut lineage or keep state write it under the folder the cluster
names in ``spark.checkpoint.dir``. That folder must be shared storage on a
cluster. Only a local-mode session without the setting gets a fresh folder
under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for local sessions without it."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="transitreach-"))
        root = sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint folder."""
    root = checkpoint_root(spark)
    return _join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Cut the frame's lineage with a reliable checkpoint, setting up the folder first where that is allowed."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def write_and_read(frame: DataFrame, purpose: str) -> DataFrame:
    """Write the frame as a table under the checkpoint folder and read it back, so that every use sees the same rows."""
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)
