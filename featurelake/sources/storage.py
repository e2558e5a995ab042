"""Where jobs keep their intermediate and output tables.

Jobs that must store a layer before the next step, or cut a long lineage,
use the shared folder the cluster names in ``spark.checkpoint.dir``. It is
read from the session and never set here, so on a cluster every executor
reads and writes the same storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class MissingCheckpointDirError(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingCheckpointDirError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/featurelake/{name}-{uuid.uuid4().hex[:12]}"
