"""Where jobs keep their outputs, and the session defaults the command line uses."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session setting naming the folder under which jobs write tables, stores and files.
STORAGE_CONF = "parcelwise.storage.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder for lineage cuts; jobs that checkpoint need one to be configured."""
    path = checkpoint_dir(spark)
    if path is None:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (a folder every executor can reach)"
        )
    return path


def storage_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``parcelwise.storage.dir``, else a folder under the checkpoint dir."""
    root = spark.conf.get(STORAGE_CONF, None)
    if root:
        return root.rstrip("/")
    return require_checkpoint_dir(spark).rstrip("/") + "/parcelwise"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, so that runs never share state by accident."""
    return f"{storage_root(spark)}/runs/{job}/{uuid.uuid4().hex}"


def build_session(app_name: str = "parcelwise", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for (adaptive execution, UTC, Arrow)."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
