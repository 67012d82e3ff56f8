"""Session-level settings: where jobs keep checkpoints and stored views."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Streaming checkpoints and stored views must live on storage every executor
    and a restarted driver can reach, so the folder comes from the session's
    ``spark.checkpoint.dir`` and never from a machine-local default.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cabstream/{name}/{uuid.uuid4().hex}"
