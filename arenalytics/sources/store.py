"""Versioned storage: replacing a table or model never deletes a folder.

Each write goes to a new folder under the store's root; a catalog table (for
tables) or a small pointer file (for models) is then switched to it, so
readers see either the old or the new copy, never a half-written one.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import is_local, local_path, makedirs_local


class TableStore:
    """Named tables in a catalog database, each backed by a versioned Parquet folder."""

    def __init__(self, spark: SparkSession, root: str, database: str = "arenalytics"):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        qualified = f"`{self.database}`.`{name}`"
        if self.spark.catalog.tableExists(f"{self.database}.{name}"):
            # The old copy is an external table: dropping it drops only its catalog entry.
            self.spark.sql(f"DROP TABLE {qualified}")
        self.spark.catalog.createTable(f"{self.database}.{name}", path=path, source="parquet")
        return self.spark.table(qualified)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{name}`")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, p = _hadoop_fs(spark, path)
    fs.delete(p, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file on any Hadoop file system (overwriting only that file)."""
    if is_local(path):
        makedirs_local(os.path.dirname(local_path(path)))
        tmp = local_path(path) + f".{uuid.uuid4().hex}.tmp"
        with open(tmp, "w", encoding="utf-8") as f:
            f.write(text)
        os.replace(tmp, local_path(path))
        return
    fs, p = _hadoop_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    if is_local(path):
        try:
            with open(local_path(path), encoding="utf-8") as f:
                return f.read()
        except FileNotFoundError:
            return None
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    return "\n".join(spark.sparkContext.textFile(path).collect())


class ModelStore:
    """Fitted models with their metric rows, by name; a re-save replaces the earlier copy.

    Layout: ``<root>/<name>/v-<id>/model`` (an MLlib folder), ``.../metrics``
    (Parquet) and ``<root>/<name>/CURRENT`` naming the live version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def save(self, name: str, model, metrics: DataFrame | None = None, extra: dict | None = None) -> str:
        version = f"v-{uuid.uuid4().hex}"
        base = f"{self.root}/{name}/{version}"
        model.write().save(f"{base}/model")
        if metrics is not None:
            metrics.coalesce(1).write.parquet(f"{base}/metrics")
        info = {"version": version, "class": f"{type(model).__module__}.{type(model).__name__}",
                "has_metrics": metrics is not None, "extra": extra or {}}
        write_text_file(self.spark, f"{self.root}/{name}/CURRENT", json.dumps(info))
        return base

    def info(self, name: str) -> dict | None:
        text = read_text_file(self.spark, f"{self.root}/{name}/CURRENT")
        return json.loads(text) if text else None

    def exists(self, name: str) -> bool:
        return self.info(name) is not None

    def load(self, name: str):
        info = self.info(name)
        if info is None:
            raise FileNotFoundError(f"no stored model named {name!r} under {self.root}")
        module, cls = info["class"].rsplit(".", 1)
        import importlib
        loader = getattr(importlib.import_module(module), cls)
        return loader.load(f"{self.root}/{name}/{info['version']}/model")

    def metrics(self, name: str) -> DataFrame | None:
        info = self.info(name)
        if not info or not info["has_metrics"]:
            return None
        return self.spark.read.parquet(f"{self.root}/{name}/{info['version']}/metrics")

    def extra(self, name: str) -> dict:
        info = self.info(name)
        return (info or {}).get("extra", {})
