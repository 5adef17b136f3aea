"""Where jobs keep the tables they write.

Stored tables and streaming checkpoints live under the cluster's shared
folder, ``spark.checkpoint.dir``.  On a local session without one, a fresh
temporary folder is set instead, which is what tests and laptops use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises on a cluster that names none: a machine-local folder would not be
    visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="acqlens-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run."""
    return f"{shared_root(spark)}/acqlens/{label}-{uuid.uuid4().hex[:12]}"
