"""Named input tables stored as Parquet under one folder, and scratch space for jobs."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put intermediate tables and stream checkpoints there, so they live
    on storage every executor can reach and survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "capacity_planner", f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch Parquet and read it back.

    Used for an intermediate that several later stages read: it is computed
    once instead of once per reader, later scans see a compact columnar copy
    with statistics, and the lineage is cut, so a lost executor recomputes
    from the written table instead of from the raw input.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def new_version() -> str:
    """A folder value that sorts after every earlier one written by this driver."""
    return f"v{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Store a table as a new version folder under ``path``; earlier versions stay.  Returns the version."""
    version = new_version()
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(os.path.join(path, f"version={version}"))
    return version


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions under ``path``, newest first.

    Spark marks a folder when all of its files are in place, so what a
    stopped run left behind is passed over.
    """
    if not path_exists(spark, path):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((status.getPath().getName() for status in fs.listStatus(root)), reverse=True)
    folders = (os.path.join(path, name) for name in names if name.startswith("version="))
    return [folder for folder in folders if path_exists(spark, os.path.join(folder, "_SUCCESS"))]


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version under ``path``; None before the first."""
    return next(iter(complete_versions(spark, path)), None)
