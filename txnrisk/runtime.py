"""Session-level helpers: the shared work folder and size-checked broadcast joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when a count proves it has at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000
MAX_BUSY_KEYS = 10_000
# Writer options of large tables: about a quarter smaller than by default.
COMPACT = {"compression": "zstd"}


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, checkpoints and stream state live there so that a lost executor
    never takes work with it.  The setting must be present; this library never invents one.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/txnrisk/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str = "stage", options: dict | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    This cuts the lineage like a checkpoint but computes the plan only once, keeps the data
    columnar for the passes that follow, and survives lost executors.  Returns the new frame
    and its folder, which the caller may ``discard`` once it is no longer read.  ``options`` go to
    the Parquet writer.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def checkpoint(df: DataFrame, options: dict | None = None) -> DataFrame:
    """``stage`` without keeping the folder name."""
    return stage(df, options=options)[0]


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder this library staged earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; otherwise leave the join to a shuffle.

    ``bound`` may name a frame with at least as many rows as ``df`` (such as the table it is
    derived from row for row) whose count is cheaper; a plain Parquet scan is counted from
    file metadata.  The count never touches the large side of the join.
    """
    if (bound if bound is not None else df).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_with_unique(rows: DataFrame, unique: DataFrame, key: str, uses: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``unique``, a stored table that has one row per ``key``.

    ``uses`` is its column with the number of ``rows`` that share the key (dropped from the result),
    and ``total`` the number of all ``rows``.  A key that holds more than a ten-thousandth of them is
    broadcast, so its rows stay where they are; there are fewer than MAX_BUSY_KEYS such keys.  Only
    the other rows are shuffled, and those spread evenly.
    """
    busy = F.col(uses) > total // MAX_BUSY_KEYS
    broadcast = F.broadcast(unique.filter(busy).drop(uses))
    others = rows.join(broadcast.select(key), key, "left_anti").join(unique.filter(~busy).drop(uses), key)
    return rows.join(broadcast, key).unionByName(others)
