"""Dashboard reads answered from the stored aggregates, without a scan of the feed or the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import strip_unicode_space
from txnrisk.operators import overview, segments, velocity
from txnrisk.plans import refresh, star_store


def dashboard_reads(spark: SparkSession, out_root: str, requests: DataFrame) -> DataFrame:
    """The figures of all five reads, one row per endpoint and item.

    ``kpis`` has the totals, ``timeseries`` one item per hour, ``fraud_patterns`` and ``top_risk`` one
    per type and amount bucket, and ``velocity`` one per sending account that ``requests`` ask for.
    Each read uses the newest complete version of its table under ``out_root``.
    """
    hourly = refresh.read_aggregate(spark, out_root, "hourly")
    segment = refresh.read_aggregate(spark, out_root, "segment")
    velocity = refresh.read_aggregate(spark, out_root, "velocity")
    asked = requests.select(strip_unicode_space(F.col("account_id")).alias("account_id")).distinct()
    bucket = F.concat_ws("|", "type_name", "amount_bucket")
    reads = [
        _figures(overview.overview_kpis(hourly), "kpis", F.lit("all"), fraud="total_fraud_transactions"),
        _figures(hourly, "timeseries", F.col("step").cast("string")),
        _figures(segment, "fraud_patterns", bucket),
        _figures(segments.top_risk_segments(segment), "top_risk", bucket),
        _figures(velocity.join(asked, "account_id"), "velocity", F.col("account_id"), amount="total_amount_sent"),
    ]
    found = reads[0]
    for read in reads[1:]:
        found = found.unionByName(read)
    return found


def _figures(
    rows: DataFrame, endpoint: str, item: Column, fraud: str = "fraud_transactions", amount: str = "total_amount"
) -> DataFrame:
    return rows.select(
        F.lit(endpoint).alias("endpoint"),
        item.alias("item"),
        F.col("total_transactions").cast("bigint"),
        F.col(fraud).cast("bigint").alias("fraud_transactions"),
        F.col(amount).cast("decimal(28,2)").alias("total_amount"),
    )


def stored_kpis(spark: SparkSession, out_root: str) -> DataFrame:
    """The headline figures from the stored hourly table."""
    return overview.overview_kpis(refresh.read_aggregate(spark, out_root, "hourly"))


def stored_segments(
    spark: SparkSession, out_root: str, type_name: str | None = None, amount_bucket: str | None = None, min_fraud_rate_pct: float | None = None
) -> DataFrame:
    """The segment explorer over the stored segment table."""
    return segments.filter_segments(refresh.read_aggregate(spark, out_root, "segment"), type_name, amount_bucket, min_fraud_rate_pct)


def stored_lookup(spark: SparkSession, star_root: str, out_root: str, requests: DataFrame) -> DataFrame:
    """Account look-ups from the stored profiles and the account dimension."""
    profiles = refresh.read_aggregate(spark, out_root, "velocity")
    return velocity.account_lookup(requests, profiles, star_store.read_accounts(spark, star_root))
