"""Spark session construction and the shared storage folder for written tables.

Jobs that write tables, cut lineage or keep streaming checkpoints need a folder that
every executor can reach. The cluster names it in ``spark.checkpoint.dir``; jobs read
it from the session and never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "shoplens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE on, no UI.

    ``master`` is left to ``spark-submit`` (or Spark's local default) when not given;
    the number of shuffle partitions stays the cluster's unless given;
    ``checkpoint_dir`` is only applied when the cluster has not named one already.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        use_checkpoint_dir(spark, checkpoint_dir)
    return spark


def use_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Name the shared folder for checkpoints and written tables (only when unset)."""
    if spark.conf.get(CHECKPOINT_CONF, None):
        return
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder; fails when none is configured."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder every executor can reach "
            "(or pass explicit output paths to the job)"
        )
    # RDD checkpoints (DataFrame.checkpoint) use the SparkContext setting.
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of a job under ``base`` or the shared folder."""
    root = base or os.path.join(shared_dir(spark), "shoplens-runs")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")
