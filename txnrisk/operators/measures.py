"""The shared fraud measures computed by every summary: volume, fraud count and rate, amounts.

All sums stay in exact decimal; rates and averages are rounded once from the exact quotient
with halves away from zero.  ``partial_measures`` are plain sums and counts, so Spark combines
them map-side before any shuffle and a hot group costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import pct, round_ratio

MEASURE_COLUMNS = [
    "total_transactions",
    "fraud_transactions",
    "fraud_rate_pct",
    "total_amount",
    "fraud_amount",
    "avg_amount",
]

FLAG_COLUMNS = ["flagged_fraud_count", "false_positive_flags", "missed_fraud_count"]


def partial_measures(with_flags: bool = False) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud")).alias("fraud_transactions"),
        F.sum("amount").alias("total_amount"),
        F.sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_amount"),
    ]
    if with_flags:
        aggs += [
            F.count_if(F.col("is_flagged_fraud")).alias("flagged_fraud_count"),
            F.count_if(F.col("is_flagged_fraud") & ~F.col("is_fraud")).alias("false_positive_flags"),
            F.count_if(F.col("is_fraud") & ~F.col("is_flagged_fraud")).alias("missed_fraud_count"),
        ]
    return aggs


def finish_measures(
    n: str = "total_transactions", nf: str = "fraud_transactions", total: str = "total_amount"
) -> list[Column]:
    """fraud_rate_pct and avg_amount from counts and the exact total (n may be 0)."""
    return [
        pct(F.col(nf), F.col(n), 4).alias("fraud_rate_pct"),
        F.when(F.col(n) > 0, round_ratio(F.col(total), F.col(n), 2)).alias("avg_amount"),
    ]


def measures_by(rows: DataFrame, keys: list, with_flags: bool = False) -> DataFrame:
    """Group canonical rows by ``keys`` and return the keys followed by the shared measures."""
    grouped = rows.groupBy(*keys).agg(*partial_measures(with_flags))
    rate, avg = finish_measures()
    return grouped.select(
        *grouped.columns[: len(keys)],
        "total_transactions",
        "fraud_transactions",
        rate,
        F.col("total_amount").cast("decimal(28,2)"),
        F.col("fraud_amount").cast("decimal(28,2)"),
        avg,
        *(FLAG_COLUMNS if with_flags else []),
    )


def merge_measures(parts: DataFrame, keys: list[str], with_flags: bool = False) -> DataFrame:
    """One row per key from several summaries over different rows, as if made from all rows at once.

    Counts and amounts are added; rates and averages are worked out anew.
    """
    added = ["total_transactions", "fraud_transactions", "total_amount", "fraud_amount", *(FLAG_COLUMNS if with_flags else [])]
    sums = parts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in added))
    rate, avg = finish_measures()
    return sums.withColumns({"fraud_rate_pct": rate, "avg_amount": avg}).select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in parts.schema)
    )
