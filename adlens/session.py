"""Session helpers: the shared scratch folder of a run."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def has_checkpoint_root(spark: SparkSession) -> bool:
    """Whether the session names a checkpoint folder."""
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staged tables and stream progress live there, never in a machine-local
    temporary folder, so that they survive the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for staged data")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for this run."""
    return os.path.join(checkpoint_root(spark), "adlens", f"{name}-{uuid.uuid4().hex}")
