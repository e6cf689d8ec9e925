"""The shared folder that jobs write their tables to.

Jobs write intermediate and output tables under the folder the cluster names
in ``spark.checkpoint.dir``, so every executor can read them back and a lost
executor never takes written data with it. Each job run takes its own
subfolder and never deletes anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    try:
        root = shared_root(spark)
    except RuntimeError:
        root = fallback.rstrip("/")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared root."""
    return f"{shared_root(spark)}/docketry/{label}-{uuid.uuid4().hex}"
