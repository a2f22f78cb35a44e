"""The landed feed: one Parquet table per source, read with its declared schema.

Every reader takes the folder that holds the tables; nothing here names a fixed location.
Declared schemas keep a drifted file from silently changing a column's type, and let Spark
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.star import dense_number
from txnrisk.schema import (
    CSV_EXPORT_SCHEMA,
    FEED_FILE_SCHEMA,
    LOOKUP_REQUEST_SCHEMA,
    RULE_CATALOG_SCHEMA,
    STORE_LISTING_SCHEMA,
    TXN_RAW_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_feed_file(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered CSV file: id, name, verbatim header line, arrival time, size."""
    return _read(spark, root, "feed_file", FEED_FILE_SCHEMA)


def read_txn_raw(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of a delivered file, typed by position, with its feed position row_no."""
    return _read(spark, root, "txn_raw", TXN_RAW_SCHEMA)


def read_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """One row per CSV file that lands as text: id, name, arrival time and the whole file."""
    return _read(spark, root, "csv_export", CSV_EXPORT_SCHEMA)


def read_lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "lookup_request", LOOKUP_REQUEST_SCHEMA)


def read_rule_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "rule_catalog", RULE_CATALOG_SCHEMA)


def read_store_listing(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "store_listing", STORE_LISTING_SCHEMA)


def source_prefix(txn_raw: DataFrame, limit: int | None = None, position: str = "row_no") -> DataFrame:
    """The first ``limit`` raw rows by the column of their feed position, before any validation or sampling.

    0 or None means no limit.  Rows are numbered in parallel blocks of positions, so a large
    limit is never gathered in one task.
    """
    if limit is None or limit == 0:
        return txn_raw
    if limit < 0:
        raise ValueError("limit must be 0, None or positive")
    numbered = dense_number(txn_raw, position, "_place", materialize=False)
    return numbered.filter(F.col("_place") <= limit).select(txn_raw.columns)


def table_scan(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Chosen columns of a table stored as Parquet under ``root``; only those columns are read."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}")
    return df.select(*columns) if columns else df
