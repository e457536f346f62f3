"""Spark session and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "mfpulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the fund jobs.

    AQE stays on so shuffle partition counts, skewed joins and join
    strategies are re-planned from runtime statistics.  The UI is off: the
    jobs are batch jobs and open no extra ports.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is ``spark.checkpoint.dir``, or a folder in the session's warehouse
    where that is unset.  On a cluster every executor reaches both.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new path for one run's tables under the shared folder; Spark creates it on the first write."""
    return f"{checkpoint_root(spark)}/mfpulse/{purpose}/{uuid.uuid4().hex}"
