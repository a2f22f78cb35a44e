"""Reading the text tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Texts that a Python worker gets at once, however long they are.
BATCH_BYTES = 4 << 20


def share_package(spark: SparkSession) -> None:
    """Let Python workers look for this package where the driver found it, and bound what they get at once.

    On a cluster the package is installed on every machine; this serves a checkout that is not.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    folder = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    folders = [f for f in environment.get("PYTHONPATH", "").split(os.pathsep) if f]
    if folder not in folders:
        environment["PYTHONPATH"] = os.pathsep.join([*folders, folder])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
