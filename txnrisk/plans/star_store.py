"""The stored star schema: dimensions and fact written as committed load parts.

Layout under a star root::

    dim_transaction_type/v=<n>/      the five types (kept across resets)
    dim_account/load=<id>/           accounts first keyed by one load
    fact_transactions/load=<id>/     fact rows written by one load
    _files/load=<id>/                names of the feed files the load covered, one row each
    _rows/load=<id>/                 for loads from a stream: ids of the source rows they hold
    _loads/load=<id>/                one-row commit record, written last

A load becomes visible only when its commit record exists, so a job stopped half-way leaves
parts that readers ignore, and a rerun writes a new load id instead of duplicating rows.  A
load written with ``reset`` hides every earlier load of accounts and facts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from txnrisk.plans import warehouse
from txnrisk.runtime import COMPACT
from txnrisk.schema import DIM_ACCOUNT_SCHEMA, DIM_TRANSACTION_TYPE_SCHEMA, FACT_SCHEMA

LOAD_RECORD_SCHEMA = StructType(
    [
        StructField("load_seq", LongType()),
        StructField("load_id", StringType()),
        StructField("reset", BooleanType()),
        StructField("max_account_key", LongType()),
        StructField("max_transaction_key", LongType()),
        StructField("max_source_row_id", LongType()),  # only of loads that can be handed over twice
        StructField("rows_scanned", LongType()),
    ]
)
LOADED_ROW_SCHEMA = StructType([StructField("source_row_id", LongType())])
LOADED_FILE_SCHEMA = StructType([StructField("file_name", StringType())])


def new_load_id() -> str:
    return uuid.uuid4().hex


def load_records(spark: SparkSession, root: str) -> DataFrame:
    """Committed loads that are visible: those from the latest reset onward."""
    path = f"{root}/_loads"
    if not warehouse.exists(spark, path):
        return spark.createDataFrame([], LOAD_RECORD_SCHEMA)
    records = spark.read.schema(LOAD_RECORD_SCHEMA).parquet(path)
    last_reset = records.filter("reset").agg(F.max("load_seq").alias("_from"))
    return records.crossJoin(last_reset).filter(
        F.col("_from").isNull() | (F.col("load_seq") >= F.col("_from"))
    ).drop("_from")


def committed_ids(spark: SparkSession, root: str) -> list[str]:
    """Ids of the visible loads: a handful per day of loading."""
    return [r.load_id for r in load_records(spark, root).select("load_id").collect()]


def next_load_seq(spark: SparkSession, root: str) -> int:
    path = f"{root}/_loads"
    if not warehouse.exists(spark, path):
        return 1
    top = spark.read.schema(LOAD_RECORD_SCHEMA).parquet(path).agg(F.max("load_seq")).first()[0]
    return (top or 0) + 1


def _read_parts(spark: SparkSession, root: str, table: str, schema, load_ids: list[str]) -> DataFrame:
    if not load_ids:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{table}/load={i}" for i in load_ids]
    return spark.read.schema(schema).parquet(*paths)


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _read_parts(spark, root, "dim_account", DIM_ACCOUNT_SCHEMA, committed_ids(spark, root))


def read_fact(spark: SparkSession, root: str, loads: list[str] | None = None) -> DataFrame:
    """The fact rows of all visible loads, or of the given ones."""
    return _read_parts(spark, root, "fact_transactions", FACT_SCHEMA, committed_ids(spark, root) if loads is None else loads)


def _type_versions(spark: SparkSession, root: str) -> list[int]:
    names = warehouse.child_names(spark, f"{root}/dim_transaction_type")
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())


def read_types(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the type dimension (empty when none was written)."""
    for v in reversed(_type_versions(spark, root)):
        path = f"{root}/dim_transaction_type/v={v:04d}"
        if warehouse.exists(spark, f"{path}/_SUCCESS"):
            return spark.read.schema(DIM_TRANSACTION_TYPE_SCHEMA).parquet(path)
    return spark.createDataFrame([], DIM_TRANSACTION_TYPE_SCHEMA)


def write_types(types: DataFrame, root: str) -> None:
    """Publish the type dimension as a new version; earlier versions stay untouched."""
    version = max(_type_versions(types.sparkSession, root), default=0) + 1
    types.coalesce(1).write.mode("errorifexists").parquet(f"{root}/dim_transaction_type/v={version:04d}")


def loaded_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Names of every feed file whose rows a visible load holds."""
    return _read_parts(spark, root, "_files", LOADED_FILE_SCHEMA, committed_ids(spark, root)).distinct()


def without_loaded_rows(rows: DataFrame, root: str) -> DataFrame:
    """The rows that no load from the stream holds, each once.

    Rows after the highest loaded one are new.  Only if there are others are the ids of the loads
    read, and of those only the same range.
    """
    spark = rows.sparkSession
    loads = load_records(spark, root).filter("max_source_row_id is not null").select("load_id", "max_source_row_id").collect()
    top = max((r["max_source_row_id"] for r in loads), default=None)
    rows = rows.dropDuplicates(["source_row_id"])
    first = None if top is None else rows.filter(F.col("source_row_id") <= top).agg(F.min("source_row_id")).first()[0]
    if first is None:
        return rows
    known = _read_parts(spark, root, "_rows", LOADED_ROW_SCHEMA, [r["load_id"] for r in loads])
    return rows.join(known.filter(F.col("source_row_id") >= first), "source_row_id", "left_anti")


def write_part(df: DataFrame, root: str, table: str, load_id: str) -> str:
    """Write one part of a load.

    Only the fact is compressed more than by default: Spark judges by a file's size what to broadcast, and
    accounts take many times more memory than their file.
    """
    path = f"{root}/{table}/load={load_id}"
    df.write.mode("errorifexists").options(**(COMPACT if table == "fact_transactions" else {})).parquet(path)
    return path


def key_maxima(spark: SparkSession, root: str) -> tuple[int, int]:
    """Highest account and transaction keys of the visible loads, read from commit records."""
    row = load_records(spark, root).agg(F.max("max_account_key"), F.max("max_transaction_key")).first()
    return row[0] or 0, row[1] or 0


def commit_load(
    spark: SparkSession,
    root: str,
    load_id: str,
    seq: int,
    reset: bool,
    max_account_key: int,
    max_transaction_key: int,
    max_source_row_id: int | None = None,
    rows_scanned: int | None = None,
) -> None:
    """Write the one-row commit record; until it exists the load's parts are invisible.

    The record keeps the key maxima after the load, so the next append numbers its new keys
    without scanning the dimension and fact, and the number of valid rows the load was sampled from.
    """
    values = (seq, load_id, reset, max_account_key, max_transaction_key, max_source_row_id, rows_scanned)
    record = spark.createDataFrame([values], LOAD_RECORD_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_loads/load={load_id}")
