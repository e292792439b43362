"""Where jobs write their tables.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(or the checkpoint directory set on the SparkContext), each run in a fresh
sub-folder so reruns never collide.  A caller may pass an explicit output path
instead.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        raise RuntimeError("no shared folder configured: set spark.checkpoint.dir or pass an output path")
    return root


def fresh_path(spark: SparkSession, job: str) -> str:
    """A new, unused path under the shared folder for one run of ``job``."""
    return os.path.join(shared_root(spark), "tessera", job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared folder for ``DataFrame.checkpoint`` if it is unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "tessera", "_checkpoints"))
