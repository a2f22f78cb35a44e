"""Writing the validated feed: the canonical transactions table and the quarantine.

Every row is classified once and written once, into one of two folders by whether it is valid.  Both
hold the canonical columns, the row's place in its source and the reason for which it was rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators import validation
from txnrisk.schema import CANONICAL_SCHEMA
from txnrisk.sources import csv

LINE_PLACE = ["file_id", "line_no", "line", "file_reason", "reason"]


def _write_classified(rows: DataFrame, extra: list[str], path: str) -> DataFrame:
    """Write classified rows as ``valid=true`` and ``valid=false``; return what was written.

    Rows are sorted by their place in the feed, so that later range reads can skip row groups.
    """
    classified = validation.to_canonical(rows, extra).withColumn("valid", F.col("reason").isNull())
    ordered = classified.sortWithinPartitions("valid", "source_row_id")
    ordered.write.mode("errorifexists").partitionBy("valid").parquet(path)
    return rows.sparkSession.read.schema(classified.schema).parquet(path)


def canonical_rows(written: DataFrame) -> DataFrame:
    """The canonical transactions among written rows."""
    return written.filter("valid").select(*CANONICAL_SCHEMA.fieldNames())


def write_validated_feed(feed_file: DataFrame, txn_raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the whole feed, valid and rejected rows apart, under ``out_dir``; return the written rows."""
    return _write_classified(validation.classify_rows(feed_file, txn_raw), ["file_id", "reason"], f"{out_dir}/rows")


def write_validated_exports(exports: DataFrame, out_dir: str) -> DataFrame:
    """Write every line of whole CSV files, valid and rejected ones apart; return the written lines."""
    return _write_classified(csv.classify_lines(exports), LINE_PLACE, f"{out_dir}/lines")


def write_recovered_exports(exports: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the lines of exports that were refused for a header which still names every column.

    Returns the written lines, and the files that stay rejected with their reason, which are written
    as well.
    """
    renamed = csv.read_renamed_headers(exports)
    lines = _write_classified(csv.recover_lines(renamed), LINE_PLACE, f"{out_dir}/lines")
    rejected = renamed.filter("file_reason is not null").select("file_id", "file_name", "file_reason")
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected_files")
    return lines, exports.sparkSession.read.schema(rejected.schema).parquet(f"{out_dir}/rejected_files")
