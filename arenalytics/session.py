"""Session settings and the shared folders that jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: adaptive execution re-plans joins and coalesces
# shuffle partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.arenalytics.outputDir"


def build_session(master: str | None = None, app: str = "arenalytics",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Use the cluster's ``spark.checkpoint.dir``; set one only where it is unset.

    ``fallback`` is meant for tests and single-machine runs; on a cluster the
    setting names a shared folder that survives the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or fallback
    if target is None:
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        target = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write tables, reports and models.

    ``spark.arenalytics.outputDir`` wins; otherwise a sibling of the checkpoint
    folder, which a cluster places on shared storage.
    """
    configured = _conf(spark, OUTPUT_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir")
    if checkpoint:
        return checkpoint.rstrip("/") + "/arenalytics-output"
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/arenalytics-output"


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, never-used folder under the output root for one run of a job."""
    return "/".join([output_root(spark), *parts, uuid.uuid4().hex])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def makedirs_local(path: str) -> None:
    if is_local(path):
        os.makedirs(local_path(path), exist_ok=True)
