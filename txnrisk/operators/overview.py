"""Hourly summary and the dashboard figures derived from it.

The hourly summary is the batch form of a one-hour tumbling window over ``step``; every
overview figure (KPIs, series, worst hours, spikes) reads that small aggregate instead of
the transactions, so the large scan happens once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import pct
from txnrisk.operators.measures import measures_by


def hourly_summary(canonical: DataFrame) -> DataFrame:
    """Per step present: shared measures plus flag errors; hours without rows get no row."""
    return measures_by(canonical, ["step"], with_flags=True)


def overview_kpis(hourly: DataFrame) -> DataFrame:
    """Exactly one row of headline figures; the overall rate is a ratio of sums.

    With no hours the rate and fraud total are 0 and every other figure is null.
    """
    agg = hourly.agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("fraud_transactions").alias("total_fraud_transactions"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("fraud_amount").alias("total_fraud_amount"),
        F.sum("flagged_fraud_count").alias("total_flagged_fraud_count"),
        F.sum("false_positive_flags").alias("total_false_positive_flags"),
        F.sum("missed_fraud_count").alias("total_missed_fraud_count"),
        F.min("step").alias("step_range_min"),
        F.max("step").alias("step_range_max"),
    )
    return agg.select(
        F.col("total_transactions").cast("bigint"),
        F.col("total_fraud_transactions").cast("bigint"),
        pct(
            F.coalesce(F.col("total_fraud_transactions"), F.lit(0)),
            F.coalesce(F.col("total_transactions"), F.lit(0)),
            4,
        ).alias("overall_fraud_rate_pct"),
        F.col("total_amount").cast("decimal(28,2)"),
        F.coalesce(F.col("total_fraud_amount"), F.lit(Decimal("0.00")))
        .cast("decimal(28,2)")
        .alias("total_fraud_amount"),
        F.col("total_flagged_fraud_count").cast("bigint"),
        F.col("total_false_positive_flags").cast("bigint"),
        F.col("total_missed_fraud_count").cast("bigint"),
        F.col("step_range_min").cast("int"),
        F.col("step_range_max").cast("int"),
    )


def hourly_timeseries(hourly: DataFrame, step_min: int | None = None, step_max: int | None = None) -> DataFrame:
    """Hourly rows within optional inclusive bounds, ordered by step; gaps are not filled."""
    for name, bound in (("step_min", step_min), ("step_max", step_max)):
        if bound is not None and bound < 1:
            raise ValueError(f"{name} must be at least 1")
    out = hourly
    if step_min is not None:
        out = out.filter(F.col("step") >= step_min)
    if step_max is not None:
        out = out.filter(F.col("step") <= step_max)
    return out.orderBy("step")


def volume_rate_series(hourly: DataFrame) -> DataFrame:
    """Chart series: step, volume and the fraud rate as the nearest double."""
    return hourly.select("step", "total_transactions", F.col("fraud_rate_pct").cast("double").alias("fraud_rate"))


def top_fraud_hours(hourly: DataFrame, limit: int = 10) -> DataFrame:
    """Hours with the highest fraud rate, ties to the lower step; no volume floor."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    top = hourly.orderBy(F.col("fraud_rate_pct").desc(), F.col("step")).limit(limit)
    rank = Window.orderBy(F.col("fraud_rate_pct").desc(), F.col("step"))
    return top.select(
        F.row_number().over(rank).cast("int").alias("rank"),
        "step",
        "total_transactions",
        "fraud_transactions",
        "fraud_rate_pct",
    )


def hourly_spikes(hourly: DataFrame, min_rate_pct: float = 100, min_volume: int = 50) -> DataFrame:
    """Hours at or above a fraud rate, marked low-confidence below a volume floor."""
    return hourly.filter(F.col("fraud_rate_pct") >= F.lit(Decimal(str(min_rate_pct)))).select(
        "step",
        "total_transactions",
        "fraud_transactions",
        "fraud_rate_pct",
        (F.col("total_transactions") < min_volume).alias("low_confidence"),
    )


def flag_performance(canonical: DataFrame) -> DataFrame:
    """Score the operator's fraud flag against the label; one row."""
    agg = canonical.agg(
        F.count_if(F.col("is_flagged_fraud")).alias("total_flagged"),
        F.count_if(F.col("is_flagged_fraud") & ~F.col("is_fraud")).alias("false_positives"),
        F.count_if(F.col("is_fraud") & ~F.col("is_flagged_fraud")).alias("missed_fraud"),
        F.count_if(F.col("is_fraud")).alias("total_actual_fraud"),
    )
    return agg.select(
        "total_flagged",
        "false_positives",
        "missed_fraud",
        "total_actual_fraud",
        pct(F.col("missed_fraud"), F.col("total_actual_fraud"), 2).alias("pct_fraud_missed_by_rule"),
    )


def flag_precision_recall(canonical: DataFrame) -> DataFrame:
    """Confusion counts of the flag with precision and recall; null where undefined."""
    agg = canonical.agg(
        F.count_if(F.col("is_flagged_fraud") & F.col("is_fraud")).alias("true_positives"),
        F.count_if(F.col("is_flagged_fraud") & ~F.col("is_fraud")).alias("false_positives"),
        F.count_if(~F.col("is_flagged_fraud") & F.col("is_fraud")).alias("false_negatives"),
        F.count_if(~F.col("is_flagged_fraud") & ~F.col("is_fraud")).alias("true_negatives"),
    )
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return agg.select(
        "true_positives",
        "false_positives",
        "false_negatives",
        "true_negatives",
        F.when(tp + fp > 0, pct(tp, tp + fp, 4)).alias("precision_pct"),
        F.when(tp + fn > 0, pct(tp, tp + fn, 4)).alias("recall_pct"),
    )


def hourly_type_summary(canonical: DataFrame) -> DataFrame:
    """Shared measures per (step, type) present: the hourly series split by transaction type."""
    return measures_by(canonical, ["step", "type_name"])
