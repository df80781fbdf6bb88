"""Where jobs keep checkpoints and outputs: the session's checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor and the driver reach
    (HDFS, object storage); jobs never fall back to a machine-local folder.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a shared folder for "
            "checkpoints and job outputs"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tidewater/{name}-{uuid.uuid4().hex}"
