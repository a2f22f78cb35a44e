"""Reproducible stratified sampling: keep every fraud row and a hash-chosen share of the rest.

The hash depends only on a row's own values (sender, receiver, step and amount text), so the
sample is the same whatever the partitioning, file order or cluster size, and a higher rate
always keeps a superset.  Nothing here shuffles except the final global counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import pct, round_ratio
from txnrisk.functions.expressions import hash_text, sample_hash
from txnrisk.operators.segments import with_bucket
from txnrisk.schema import DEFAULT_SAMPLE_RATE

HASH_RANGE = 4294967295.0


def _hash_text_col():
    return hash_text(F.col("orig_account_id"), F.col("dest_account_id"), F.col("step"), F.col("amount"))


def with_sample_hash(canonical: DataFrame) -> DataFrame:
    return canonical.withColumn("sample_hash", sample_hash(_hash_text_col()))


def sample_hashes(canonical: DataFrame) -> DataFrame:
    """Each row's hash text and its 32-bit sampling hash."""
    return canonical.select(
        "source_row_id",
        _hash_text_col().alias("hash_text"),
        sample_hash(_hash_text_col()).alias("sample_hash"),
    )


def keep_condition(rate: float):
    """True for rows the sample keeps at ``rate``: all fraud, and others by hash."""
    if not 0 <= rate <= 1:
        raise ValueError("rate must be between 0 and 1")
    if rate >= 1:
        return F.lit(True)
    by_hash = (sample_hash(_hash_text_col()).cast("double") / F.lit(HASH_RANGE)) < F.lit(float(rate))
    return F.col("is_fraud") | by_hash


def stratified_sample(canonical: DataFrame, rate: float = DEFAULT_SAMPLE_RATE) -> DataFrame:
    """Rows kept at ``rate``, unchanged; rate 1 keeps every row."""
    if rate >= 1:
        return canonical
    return canonical.filter(keep_condition(rate))


def sample_rate_for_budget(canonical: DataFrame, target_rows: int = 850000) -> DataFrame:
    """The non-fraud rate that keeps about ``target_rows`` non-fraud rows; 1 when they all fit."""
    agg = canonical.agg(
        F.count_if(F.col("is_fraud")).alias("fraud_rows"),
        F.count_if(~F.col("is_fraud")).alias("non_fraud_rows"),
    )
    return agg.select(
        "fraud_rows",
        "non_fraud_rows",
        F.when(F.col("non_fraud_rows") == 0, F.lit(1.0))
        .otherwise(F.least(F.lit(1.0), F.lit(float(target_rows)) / F.col("non_fraud_rows").cast("double")))
        .alias("rate"),
    )


def sample_composition(kept: DataFrame) -> DataFrame:
    """Rows, fraud rows and fraud rate of the kept sample; one row, rate 0 when empty."""
    agg = kept.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("is_fraud")).alias("fraud_rows"))
    rate = pct(F.col("fraud_rows"), F.col("total_rows"), 4)
    return agg.select("total_rows", "fraud_rows", rate.alias("sample_fraud_rate_pct"))


def with_share_kept(stats: DataFrame) -> DataFrame:
    """Add the percentage of scanned rows that were kept: 0 without rows, null if their number is unknown."""
    share = F.when(F.col("rows_scanned") > 0, pct(F.col("rows_kept"), F.col("rows_scanned"), 2)).when(
        F.col("rows_scanned") == 0, F.lit(0)
    )
    return stats.select("rows_scanned", "rows_kept", share.cast("decimal(10,2)").alias("pct_kept"), "distinct_accounts")


def load_stats(canonical: DataFrame, rate: float = DEFAULT_SAMPLE_RATE) -> DataFrame:
    """Rows scanned and kept, percent kept, and distinct accounts among kept rows; one row.

    The distinct count groups the kept sender and receiver IDs (one exploded column, one
    shuffle, combined map-side); the two row counts come from the same scan.
    """
    keep = keep_condition(rate)
    counts = canonical.agg(F.count(F.lit(1)).alias("rows_scanned"), F.count_if(keep).alias("rows_kept"))
    ids = (
        canonical.filter(keep)
        .select(F.explode(F.array("orig_account_id", "dest_account_id")).alias("account_id"))
        .distinct()
        .agg(F.count(F.lit(1)).alias("distinct_accounts"))
    )
    # Both sides are single-row aggregates.
    return with_share_kept(counts.crossJoin(ids))


def sample_enrichment(canonical: DataFrame, rate: float = DEFAULT_SAMPLE_RATE) -> DataFrame:
    """Fraud rate of the sample against the full data, and whether all fraud survived."""
    keep = keep_condition(rate)
    agg = canonical.agg(
        F.count(F.lit(1)).alias("full_rows"),
        F.count_if(F.col("is_fraud")).alias("full_fraud"),
        F.count_if(keep).alias("sample_rows"),
        F.count_if(keep & F.col("is_fraud")).alias("sample_fraud"),
    )
    num = F.col("sample_fraud").cast("decimal(38,0)") * F.col("full_rows").cast("decimal(38,0)")
    den = F.col("sample_rows").cast("decimal(38,0)") * F.col("full_fraud").cast("decimal(38,0)")
    return agg.select(
        "full_rows",
        "full_fraud",
        "sample_rows",
        "sample_fraud",
        pct(F.col("full_fraud"), F.col("full_rows"), 4).alias("full_rate_pct"),
        pct(F.col("sample_fraud"), F.col("sample_rows"), 4).alias("sample_rate_pct"),
        F.when(den > 0, round_ratio(num, den, 2, precision=38).cast("double")).alias("enrichment"),
        (F.col("sample_fraud") == F.col("full_fraud")).alias("all_fraud_kept"),
    )


def sampling_corrected_rates(kept: DataFrame, rate: float = DEFAULT_SAMPLE_RATE) -> DataFrame:
    """Segment rates of a sample, corrected to population rates by weighting non-fraud rows."""
    if not 0 < rate <= 1:
        raise ValueError("rate must be greater than 0 and at most 1")
    agg = with_bucket(kept).groupBy("type_name", "amount_bucket").agg(
        F.count(F.lit(1)).alias("sample_rows"), F.count_if(F.col("is_fraud")).alias("sample_fraud")
    )
    n, nf = F.col("sample_rows").cast("double"), F.col("sample_fraud").cast("double")
    estimated = nf + (n - nf) / F.lit(float(rate))
    return agg.select(
        "type_name",
        "amount_bucket",
        "sample_rows",
        "sample_fraud",
        estimated.alias("estimated_rows"),
        (F.lit(100.0) * nf / estimated).alias("corrected_rate_pct"),
    )


def budget_sample(canonical: DataFrame, target_rows: int = 850000) -> DataFrame:
    """All fraud rows and exactly ``target_rows`` others, those with the lowest sampling hashes.

    Equal hashes are taken by source_row_id.  With fewer other rows than that, all are kept, and a
    higher target keeps a superset.  The last hash to keep is found from counts by the hash's upper
    and then lower half, so no rows are sorted but those that share it.
    """
    if target_rows < 0:
        raise ValueError("target_rows must not be negative")
    hashed = with_sample_hash(canonical)
    others = hashed.filter(~F.col("is_fraud")).select("sample_hash", "source_row_id")
    upper, left = _last_to_fill(others, F.shiftright("sample_hash", 16), target_rows)
    if upper is None:
        return canonical
    lower, left = _last_to_fill(others.filter(F.shiftright("sample_hash", 16) == upper), F.col("sample_hash") % 65536, left)
    last_hash = upper * 65536 + lower
    tied = others.filter(F.col("sample_hash") == last_hash).orderBy("source_row_id").limit(left)
    last_row = tied.agg(F.max("source_row_id")).first()[0]
    kept = F.col("sample_hash") < last_hash
    if last_row is not None:
        kept = kept | ((F.col("sample_hash") == last_hash) & (F.col("source_row_id") <= last_row))
    return hashed.filter(F.col("is_fraud") | kept).select(*canonical.columns)


def _last_to_fill(rows: DataFrame, part: Column, wanted: int) -> tuple[int | None, int]:
    """The value of ``part`` up to which rows are wanted, and how many of those with that value.

    None if there are no more rows than wanted.  ``part`` has 65,536 values at most, whose running
    total fits one task.
    """
    counts = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    upto = counts.withColumn("upto", F.sum("n").over(Window.orderBy("part")))
    first = upto.filter(F.col("upto") > wanted).orderBy("part").first()
    return (None, 0) if first is None else (first["part"], wanted - (first["upto"] - first["n"]))
