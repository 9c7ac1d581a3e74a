"""The folder that the driver and all executors share, for intermediate results."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`.

    A local session without one gets a fresh temporary folder. A cluster must name
    a folder that all its machines see, so there a missing setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="newsprism-"))
    return context.getCheckpointDir().rstrip("/")


def materialized(df: DataFrame) -> DataFrame:
    """The same rows, computed once and stored in the shared folder, with their lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
