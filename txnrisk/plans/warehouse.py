"""Folder operations on the cluster's file system (HDFS, object stores or local), through the
Hadoop FileSystem that Spark itself uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str, dirs_only: bool = True) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() or not dirs_only]


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob ``pattern`` that hold a ``_SUCCESS`` marker."""
    fs, p = _fs_path(spark, f"{pattern}/_SUCCESS")
    found = fs.globStatus(p)
    return [str(s.getPath().getParent()) for s in (found or [])]
