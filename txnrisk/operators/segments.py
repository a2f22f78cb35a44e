"""Type and amount-bucket segments: the core finding and every view built on it.

``segment_rates`` is one aggregation over the transactions with at most 25 output rows; all
other functions here read that small result, so their windows and pivots run on a bounded
input no matter how large the feed grows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import amount_bucket, amount_bucket_order, pct, round_ratio
from txnrisk.operators.measures import measures_by
from txnrisk.schema import AMOUNT_BUCKETS, BUCKET_LABELS, HEATMAP_TYPE_ORDER, TRANSACTION_TYPES

def segment_order():
    """Highest rate first, ties by type name, then by bucket order."""
    return [F.col("fraud_rate_pct").desc(), F.col("type_name"), F.col("amount_bucket_sort_order")]


def amount_buckets(canonical: DataFrame) -> DataFrame:
    """Label each transaction with its amount bucket and the bucket's sort order."""
    return canonical.select(
        "source_row_id",
        amount_bucket(F.col("amount")).alias("amount_bucket"),
        amount_bucket_order(F.col("amount")).alias("amount_bucket_sort_order"),
    )


def with_bucket(canonical: DataFrame) -> DataFrame:
    return canonical.withColumns(
        {
            "amount_bucket": amount_bucket(F.col("amount")),
            "amount_bucket_sort_order": amount_bucket_order(F.col("amount")),
        }
    )


def segment_rates(canonical: DataFrame) -> DataFrame:
    """Shared measures per populated (type, amount bucket); empty cells get no row."""
    return measures_by(with_bucket(canonical), ["type_name", "amount_bucket", "amount_bucket_sort_order"])


def segment_rollup(canonical: DataFrame) -> DataFrame:
    """Segment rows, per-type subtotals and a grand total in one result.

    The transactions are aggregated once per segment; subtotals and the grand total are sums
    over those at most 25 rows.  The grand total is a global aggregate, so it is present even
    when there are no transactions.
    """
    seg = with_bucket(canonical).groupBy("type_name", "amount_bucket").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud")).alias("fraud_transactions"),
        F.sum("amount").alias("total_amount"),
        F.sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_amount"),
    )
    sums = [
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("fraud_transactions").alias("fraud_transactions"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("fraud_amount").alias("fraud_amount"),
    ]
    measures = ["total_transactions", "fraud_transactions", "total_amount", "fraud_amount"]
    no_bucket = F.lit(None).cast("string").alias("amount_bucket")
    by_type = seg.groupBy("type_name").agg(*sums)
    by_type = by_type.select(F.lit("type").alias("level"), "type_name", no_bucket, *measures)
    overall = seg.agg(*sums).select(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("type_name"), no_bucket, *measures
    )
    levels = seg.select(F.lit("segment").alias("level"), "*").unionByName(by_type).unionByName(overall)
    n = F.coalesce(F.col("total_transactions"), F.lit(0)).cast("bigint")
    return levels.select(
        "level",
        "type_name",
        "amount_bucket",
        n.alias("total_transactions"),
        F.coalesce(F.col("fraud_transactions"), F.lit(0)).cast("bigint").alias("fraud_transactions"),
        pct(F.coalesce(F.col("fraud_transactions"), F.lit(0)), n, 4).alias("fraud_rate_pct"),
        F.col("total_amount").cast("decimal(28,2)"),
        F.col("fraud_amount").cast("decimal(28,2)"),
        F.when(n > 0, round_ratio(F.col("total_amount"), n, 2)).alias("avg_amount"),
    )


def fraud_by_type(canonical: DataFrame) -> DataFrame:
    """Per type: count, fraud count and rate, fraud dollars; position 1 is the highest rate."""
    agg = canonical.groupBy("type_name").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud")).alias("fraud_transactions"),
        F.sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("total_fraud_amount"),
    )
    # At most one row per transaction type reaches this window.
    order = Window.orderBy(F.col("fraud_rate_pct").desc(), F.col("type_name"))
    return agg.withColumn("fraud_rate_pct", pct(F.col("fraud_transactions"), F.col("total_transactions"), 4)).select(
        F.row_number().over(order).cast("int").alias("position"),
        "type_name",
        "total_transactions",
        "fraud_transactions",
        "fraud_rate_pct",
        F.col("total_fraud_amount").cast("decimal(28,2)"),
    )


def fraud_scope(by_type: DataFrame) -> DataFrame:
    """Types with and without any fraud, with the volume on each side (at most two rows)."""
    return (
        by_type.groupBy((F.col("fraud_transactions") > 0).alias("has_fraud"))
        .agg(
            F.array_sort(F.collect_list("type_name")).alias("type_names"),
            F.count(F.lit(1)).cast("int").alias("type_count"),
            F.sum("total_transactions").cast("bigint").alias("total_transactions"),
            F.sum("fraud_transactions").cast("bigint").alias("fraud_transactions"),
        )
    )


def _check_domain(name, value, domain):
    if value is not None and value not in domain:
        raise ValueError(f"{name} must be one of {domain}, got {value!r}")


def filter_segments(
    segments: DataFrame,
    type_name: str | None = None,
    amount_bucket: str | None = None,
    min_fraud_rate_pct: float | None = None,
) -> DataFrame:
    """Segments meeting every given filter; the rate floor is inclusive on the rounded rate."""
    _check_domain("type_name", type_name, TRANSACTION_TYPES)
    _check_domain("amount_bucket", amount_bucket, BUCKET_LABELS)
    if min_fraud_rate_pct is not None and not 0 <= min_fraud_rate_pct <= 100:
        raise ValueError("min_fraud_rate_pct must be between 0 and 100")
    out = segments
    if type_name is not None:
        out = out.filter(F.col("type_name") == type_name)
    if amount_bucket is not None:
        out = out.filter(F.col("amount_bucket") == amount_bucket)
    if min_fraud_rate_pct is not None:
        out = out.filter(F.col("fraud_rate_pct") >= F.lit(Decimal(str(min_fraud_rate_pct))))
    return out.orderBy("type_name", "amount_bucket_sort_order")


def risk_tier(rate):
    """'none' for null or at most 0, then 'low' below 1, 'moderate' below 10, 'high' below 50."""
    return (
        F.when(rate.isNull() | (rate <= 0), F.lit("none"))
        .when(rate < 1, F.lit("low"))
        .when(rate < 10, F.lit("moderate"))
        .when(rate < 50, F.lit("high"))
        .otherwise(F.lit("extreme"))
    )


def segment_risk_tiers(segments: DataFrame) -> DataFrame:
    return segments.select(
        "type_name",
        "amount_bucket",
        "amount_bucket_sort_order",
        "total_transactions",
        "fraud_rate_pct",
        risk_tier(F.col("fraud_rate_pct")).alias("risk_tier"),
    )


def full_grid(spark: SparkSession) -> DataFrame:
    """The 25 (type, bucket) cells with each bucket's sort order."""
    return spark.createDataFrame(
        [(t, label, order) for t in TRANSACTION_TYPES for label, order, _ in AMOUNT_BUCKETS],
        "type_name string, amount_bucket string, amount_bucket_sort_order int",
    )


def segment_grid(segments: DataFrame) -> DataFrame:
    """Exactly 25 cells; an absent cell has present = false and null figures, unlike a 0% cell."""
    cells = segments.select(
        "type_name",
        "amount_bucket",
        F.lit(True).alias("present"),
        "total_transactions",
        "fraud_rate_pct",
        risk_tier(F.col("fraud_rate_pct")).alias("risk_tier"),
    )
    # Both sides hold at most 25 rows.
    return (
        full_grid(segments.sparkSession)
        .join(F.broadcast(cells), ["type_name", "amount_bucket"], "left")
        .select(
            "type_name",
            "amount_bucket",
            "amount_bucket_sort_order",
            F.coalesce(F.col("present"), F.lit(False)).alias("present"),
            "total_transactions",
            "fraud_rate_pct",
            F.when(F.col("present"), F.col("risk_tier")).alias("risk_tier"),
        )
    )


def risk_matrix(segments: DataFrame) -> DataFrame:
    """Rate matrix for the heat map: one row per type in display order, one column per bucket."""
    spark = segments.sparkSession
    types = spark.createDataFrame(
        [(i + 1, t) for i, t in enumerate(HEATMAP_TYPE_ORDER)], "type_order int, type_name string"
    )
    pivoted = segments.groupBy("type_name").pivot("amount_bucket", BUCKET_LABELS).agg(F.max("fraud_rate_pct"))
    names = ["rate_0_1k", "rate_1k_10k", "rate_10k_100k", "rate_100k_1m", "rate_1m_plus"]
    return types.join(F.broadcast(pivoted), "type_name", "left").select(
        "type_order",
        "type_name",
        *[F.col(f"`{label}`").cast("decimal(18,4)").alias(name) for label, name in zip(BUCKET_LABELS, names)],
    ).orderBy("type_order")


def top_risk_segments(segments: DataFrame, limit: int = 5, min_transactions: int = 50) -> DataFrame:
    """Highest-rate segments with at least ``min_transactions`` rows, ranked from 1."""
    if limit < 1 or min_transactions < 1:
        raise ValueError("limit and min_transactions must be at least 1")
    top = segments.filter(F.col("total_transactions") >= min_transactions).orderBy(*segment_order()).limit(limit)
    return _ranked(top)


def segments_by_rate(segments: DataFrame) -> DataFrame:
    """All segments ranked from the highest fraud rate."""
    return _ranked(segments)


def _ranked(segments: DataFrame) -> DataFrame:
    # Segments number at most 25, so a global window is cheap here.
    rank = F.row_number().over(Window.orderBy(*segment_order())).cast("int")
    return segments.select(rank.alias("rank"), *segments.columns)


def segment_shares(segments: DataFrame) -> DataFrame:
    """Each segment's share of fraud dollars, fraud cases and transactions, rounded once."""
    everything = Window.partitionBy()
    fraud_amt = F.coalesce(F.col("fraud_amount"), F.lit(Decimal("0.00")))

    def share(x):
        total = F.sum(x).over(everything)
        return F.when(total > 0, round_ratio(x * F.lit(Decimal(100)), total, 4))

    return segments.select(
        "type_name",
        "amount_bucket",
        share(fraud_amt).alias("fraud_dollar_share_pct"),
        share(F.col("fraud_transactions")).alias("fraud_case_share_pct"),
        share(F.col("total_transactions")).alias("volume_share_pct"),
    )


def fraud_concentration(segments: DataFrame) -> DataFrame:
    """Running share of fraud dollars held by the top segments, rounded once from exact sums."""
    fraud_amt = F.coalesce(F.col("fraud_amount"), F.lit(Decimal("0.00"))).cast("decimal(28,2)")
    order = Window.orderBy(F.col("fraud_amount").desc(), F.col("type_name"), F.col("amount_bucket_sort_order"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = segments.select("type_name", "amount_bucket", "amount_bucket_sort_order", fraud_amt.alias("fraud_amount"))
    total = F.sum("fraud_amount").over(Window.partitionBy())
    cum = F.sum("fraud_amount").over(running)
    return base.select(
        F.row_number().over(order).cast("int").alias("position"),
        "type_name",
        "amount_bucket",
        "fraud_amount",
        cum.cast("decimal(28,2)").alias("cumulative_fraud_amount"),
        F.when(total > 0, round_ratio(cum * F.lit(Decimal(100)), total, 4)).alias("cumulative_share_pct"),
    )


def rate_vs_impact_rank(segments: DataFrame) -> DataFrame:
    """Rank by fraud rate beside rank by fraud dollars; ties share a rank."""
    fraud_amt = F.coalesce(F.col("fraud_amount"), F.lit(Decimal("0.00")))
    rate_rank = F.rank().over(Window.orderBy(F.col("fraud_rate_pct").desc())).cast("int")
    impact_rank = F.rank().over(Window.orderBy(fraud_amt.desc())).cast("int")
    out = segments.select(
        "type_name",
        "amount_bucket",
        "fraud_rate_pct",
        "fraud_amount",
        rate_rank.alias("rate_rank"),
        impact_rank.alias("impact_rank"),
    )
    return out.withColumn("rank_gap", F.col("impact_rank") - F.col("rate_rank"))


def bucket_rate_trend(segments: DataFrame) -> DataFrame:
    """Within each type, the change of rate from the next lower bucket present."""
    w = Window.partitionBy("type_name").orderBy("amount_bucket_sort_order")
    prev = F.lag("fraud_rate_pct").over(w)
    out = segments.select(
        "type_name", "amount_bucket", "amount_bucket_sort_order", "fraud_rate_pct", prev.alias("previous_rate_pct")
    )
    change = (F.col("fraud_rate_pct") - F.col("previous_rate_pct")).cast("decimal(18,4)")
    return out.withColumn("change_pct_points", change).withColumn(
        "direction",
        F.when(F.col("change_pct_points") > 0, F.lit("up"))
        .when(F.col("change_pct_points") < 0, F.lit("down"))
        .when(F.col("change_pct_points") == 0, F.lit("flat")),
    )
