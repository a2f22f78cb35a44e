"""Feed validation: file verdicts, row checks, the canonical table and its quarantine.

A file is accepted when its header line is exactly the export header and it is the first
delivery of its file name.  A row of an accepted file is valid when every column holds a value
of its domain.  Valid rows become the canonical transactions every other job reads; the others
go to quarantine with the first rule they break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.runtime import broadcast_if_small
from txnrisk.schema import EXPECTED_HEADER, MAX_ACCOUNT_ID_LENGTH, TRANSACTION_TYPES

# Quarantine reasons in the order they are tested; a row gets the first that applies.
REJECT_REASONS = [
    "file_header",
    "repeat_delivery",
    "step",
    "type",
    "amount",
    "orig_account",
    "dest_account",
    "balance",
    "is_fraud",
    "is_flagged_fraud",
]

BALANCE_COLUMNS = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def first_deliveries(feed_file: DataFrame) -> DataFrame:
    """file_id of the first delivery of each file name, with ``_first`` true.

    The first delivery of a name is the one received earliest, ties to the lowest file_id.
    It is found with a ``min_by`` per name, which Spark combines map-side, so a name delivered
    very many times never sits whole on one task.
    """
    first_ids = feed_file.groupBy("file_name").agg(
        F.min_by(F.col("file_id"), F.struct("received_at", "file_id")).alias("file_id")
    ).select("file_id", F.lit(True).alias("_first"))
    # One row per file name, so the manifest's row count bounds it.
    return broadcast_if_small(first_ids, bound=feed_file)


def audit_file_headers(feed_file: DataFrame, expected: str = EXPECTED_HEADER) -> DataFrame:
    """One verdict per delivered file: exact header, first delivery of its name, accepted."""
    return (
        feed_file.join(first_deliveries(feed_file), "file_id", "left")
        .select(
            "file_id",
            "file_name",
            F.coalesce(F.col("header") == F.lit(expected), F.lit(False)).alias("header_ok"),
            F.coalesce(F.col("_first"), F.lit(False)).alias("first_delivery"),
        )
        .withColumn("accepted", F.col("header_ok") & F.col("first_delivery"))
    )


def _fails(cond):
    """A test that null fails: true when ``cond`` is null or false."""
    return ~F.coalesce(cond, F.lit(False))


def _account_ok(col):
    return (
        (F.length(col) >= 1)
        & (F.length(col) <= MAX_ACCOUNT_ID_LENGTH)
        & (col.startswith("C") | col.startswith("M"))
    )


def row_rule_failures() -> list[tuple[str, object]]:
    """(reason, failing condition) per row rule, in reject order, over txn_raw columns."""
    return [
        ("step", _fails(F.col("step") >= 1)),
        ("type", _fails(F.col("type").isin(TRANSACTION_TYPES))),
        ("amount", _fails(F.col("amount") >= 0)),
        ("orig_account", _fails(_account_ok(F.col("nameOrig")))),
        ("dest_account", _fails(_account_ok(F.col("nameDest")))),
        ("balance", F.greatest(*[F.col(c).isNull() for c in BALANCE_COLUMNS])),
        ("is_fraud", _fails(F.col("isFraud").isin(0, 1))),
        ("is_flagged_fraud", _fails(F.col("isFlaggedFraud").isin(0, 1))),
    ]


def first_broken_rule(file_reason: Column) -> Column:
    """``file_reason`` if there is one, else the first row rule broken, else null."""
    reason = F.when(file_reason.isNotNull(), file_reason)
    for name, failing in row_rule_failures():
        reason = reason.when(failing, F.lit(name))
    return reason


def file_verdicts(feed_file: DataFrame) -> DataFrame:
    """file_id with the file-level reject reason, null for an accepted file."""
    audit = audit_file_headers(feed_file)
    return audit.select(
        "file_id",
        F.when(~F.col("header_ok"), F.lit("file_header"))
        .when(~F.col("first_delivery"), F.lit("repeat_delivery"))
        .alias("file_reason"),
    )


def classify_rows(feed_file: DataFrame, txn_raw: DataFrame) -> DataFrame:
    """Every txn_raw row with ``reason``: the first rule it breaks, or null when it is valid.

    The file verdicts (one row per manifest row, about one per 8,500 feed rows) are broadcast
    when the manifest's row count shows they are small, and shuffle-joined otherwise.  A row
    whose file is missing from the manifest has no accepted header and is rejected as
    'file_header'.
    """
    verdicts = file_verdicts(feed_file).withColumn("_in_manifest", F.lit(True))
    verdicts = broadcast_if_small(verdicts, bound=feed_file)
    file_reason = F.when(F.col("_in_manifest").isNull(), F.lit("file_header")).otherwise(F.col("file_reason"))
    return (
        txn_raw.join(verdicts, on="file_id", how="left")
        .withColumn("reason", first_broken_rule(file_reason))
        .drop("file_reason", "_in_manifest")
    )


def to_canonical(valid_rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rename and type valid feed rows into the canonical transaction columns, then ``extra`` ones."""
    cols = [
        F.col("row_no").alias("source_row_id"),
        F.col("step"),
        F.col("type").alias("type_name"),
        F.col("amount"),
        F.col("nameOrig").alias("orig_account_id"),
        F.col("oldbalanceOrg").alias("old_balance_orig"),
        F.col("newbalanceOrig").alias("new_balance_orig"),
        F.col("nameDest").alias("dest_account_id"),
        F.col("oldbalanceDest").alias("old_balance_dest"),
        F.col("newbalanceDest").alias("new_balance_dest"),
        (F.col("isFraud") == 1).alias("is_fraud"),
        (F.col("isFlaggedFraud") == 1).alias("is_flagged_fraud"),
    ]
    return valid_rows.select(*cols, *extra)


def validate_feed(feed_file: DataFrame, txn_raw: DataFrame, keep_file_id: bool = False) -> DataFrame:
    """Canonical transactions: the valid rows of accepted files; double postings stay.

    With ``keep_file_id`` the feed file of each row is kept as a last column.
    """
    valid = classify_rows(feed_file, txn_raw).filter(F.col("reason").isNull())
    return to_canonical(valid, ["file_id"] if keep_file_id else [])


def rejected_rows(feed_file: DataFrame, txn_raw: DataFrame) -> DataFrame:
    """The quarantine: every row that is not canonical, with the first rule it breaks."""
    return (
        classify_rows(feed_file, txn_raw)
        .filter(F.col("reason").isNotNull())
        .select("row_no", "file_id", "reason")
    )
