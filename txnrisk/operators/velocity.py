"""Per-account profiles: outbound velocity, inbound profile, look-ups and account rankings.

Exact distinct counterparties are computed in two aggregations: first per (account,
counterparty) pair, then per account, where the number of pair rows is the distinct count.
Both steps are sums, mins and maxes that Spark combines map-side, so a hot account (one
merchant receives a tenth of all rows) never lands whole on one task; the pair step is keyed
by both IDs and spreads a hot account over many partitions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import account_type, round_ratio, strip_unicode_space
from txnrisk.operators.measures import measures_by
from txnrisk.runtime import broadcast_if_small, checkpoint


def _pair_then_account(rows: DataFrame, account: str, other: str) -> DataFrame:
    pairs = rows.groupBy(account, other).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_fraud")).alias("nf"),
        F.sum("amount").alias("amt"),
        F.max("amount").alias("max_amt"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    return pairs.groupBy(F.col(account).alias("account_id")).agg(
        F.sum("n").alias("n"),
        F.sum("nf").alias("nf"),
        F.count(F.lit(1)).alias("distinct_others"),
        F.sum("amt").cast("decimal(28,2)").alias("amt"),
        F.max("max_amt").alias("max_amt"),
        F.min("first_step").alias("first_step"),
        F.max("last_step").alias("last_step"),
    )


def sender_profiles(canonical: DataFrame) -> DataFrame:
    """Outbound profile of every sending account, without surrogate keys."""
    p = _pair_then_account(canonical, "orig_account_id", "dest_account_id")
    span = (F.col("last_step") - F.col("first_step")).cast("int")
    return p.select(
        "account_id",
        account_type(F.col("account_id")).alias("account_type"),
        F.col("n").alias("total_transactions"),
        F.col("nf").alias("fraud_transactions"),
        F.col("distinct_others").alias("distinct_counterparties"),
        F.col("amt").alias("total_amount_sent"),
        round_ratio(F.col("amt"), F.col("n"), 2).alias("avg_amount_sent"),
        F.col("max_amt").alias("max_amount_sent"),
        F.col("first_step").cast("int").alias("first_step"),
        F.col("last_step").cast("int").alias("last_step"),
        span.alias("active_step_span"),
        round_ratio(F.col("n"), F.greatest(span, F.lit(1)), 4).alias("avg_transactions_per_step"),
    )


def fraud_sender_profiles(canonical: DataFrame) -> DataFrame:
    """``sender_profiles`` of the accounts that sent any fraud, without summing up the others' rows."""
    senders = checkpoint(canonical.filter("is_fraud").select("orig_account_id").distinct())
    return sender_profiles(canonical.join(broadcast_if_small(senders), "orig_account_id", "left_semi"))


def account_velocity(canonical: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sender profiles with the account dimension's key and type.

    Aggregating before the join leaves one row per sender on each side; the dimension grows
    with the data, so this is a shuffle join on a unique key with no skew.
    """
    prof = sender_profiles(canonical).drop("account_type")
    dim = accounts.select("account_id", "account_key", "account_type")
    joined = prof.join(dim, "account_id", "inner")
    return joined.select(
        "account_key",
        "account_id",
        "account_type",
        *[c for c in prof.columns if c != "account_id"],
    )


def velocity_flags(velocity: DataFrame) -> DataFrame:
    """Display flags per profile: any fraud, rate applicable, single transaction."""
    applicable = F.col("active_step_span") > 0
    return velocity.select(
        "account_id",
        (F.col("fraud_transactions") > 0).alias("has_fraud"),
        applicable.alias("rate_applicable"),
        F.when(applicable, F.col("avg_transactions_per_step")).alias("transactions_per_step"),
        ((F.col("active_step_span") == 0) & (F.col("total_transactions") == 1)).alias("is_single_transaction"),
    )


def account_lookup(requests: DataFrame, velocity: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Answer each typed look-up: 'found', 'no_outbound' (known, sends nothing) or 'unknown'.

    The typed ID is stripped of Unicode white space and then matched exactly.  ``known_ids``
    holds every account ID of the dimension; only its IDs are read.  Requests repeat the same
    hot IDs often, so each distinct ID is answered once.  The answers are written out before requests
    are joined with them, as Spark splits a hot key between plain tables only.
    """
    req = requests.select("request_id", strip_unicode_space(F.col("account_id")).alias("lookup_id"))
    prof = velocity.select(
        F.col("account_id").alias("lookup_id"),
        F.lit(True).alias("_sends"),
        "account_type",
        "total_transactions",
        "fraud_transactions",
        "distinct_counterparties",
        "total_amount_sent",
        "first_step",
        "last_step",
    )
    known = known_ids.select(F.col("account_id").alias("lookup_id")).distinct().withColumn("_known", F.lit(True))
    asked = req.select("lookup_id").filter("lookup_id is not null").distinct()
    answers = checkpoint(asked.join(prof, "lookup_id", "left").join(known, "lookup_id", "left"))
    out = req.join(answers, "lookup_id", "left")
    status = (
        F.when(F.col("_sends"), F.lit("found")).when(F.col("_known"), F.lit("no_outbound")).otherwise(F.lit("unknown"))
    )
    return out.select(
        "request_id",
        "lookup_id",
        status.alias("status"),
        "account_type",
        "total_transactions",
        "fraud_transactions",
        "distinct_counterparties",
        "total_amount_sent",
        "first_step",
        "last_step",
    )


def top_fraud_accounts(velocity: DataFrame, limit: int = 10) -> DataFrame:
    """Senders with the most fraud rows, then the most money sent, then by ID; ranked from 1."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    order = [F.col("fraud_transactions").desc(), F.col("total_amount_sent").desc(), F.col("account_id")]
    top = velocity.filter(F.col("fraud_transactions") > 0).orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "account_id",
        "account_type",
        "total_transactions",
        "fraud_transactions",
        "distinct_counterparties",
        "total_amount_sent",
        "active_step_span",
        "avg_transactions_per_step",
    )


def one_shot_fraud_accounts(velocity: DataFrame, min_amount: float = 1000000) -> DataFrame:
    """Fraud senders with one large transaction to one receiver in one hour."""
    return velocity.filter(
        (F.col("fraud_transactions") >= 1)
        & (F.col("total_transactions") == 1)
        & (F.col("distinct_counterparties") == 1)
        & (F.col("active_step_span") == 0)
        & (F.col("max_amount_sent") >= F.lit(Decimal(str(min_amount))))
    ).select("account_id", "account_type", "total_amount_sent", "first_step")


def inbound_account_profile(canonical: DataFrame) -> DataFrame:
    """Per receiving account: rows and fraud received, exact distinct senders, amounts, span."""
    p = _pair_then_account(canonical, "dest_account_id", "orig_account_id")
    return p.select(
        "account_id",
        account_type(F.col("account_id")).alias("account_type"),
        F.col("n").alias("total_received"),
        F.col("nf").alias("fraud_received"),
        F.col("distinct_others").alias("distinct_senders"),
        F.col("amt").alias("total_amount_received"),
        round_ratio(F.col("amt"), F.col("n"), 2).alias("avg_amount_received"),
        F.col("max_amt").alias("max_amount_received"),
        F.col("first_step").cast("int").alias("first_step"),
        F.col("last_step").cast("int").alias("last_step"),
        (F.col("last_step") - F.col("first_step")).cast("int").alias("active_step_span"),
    )


def top_receiving_accounts(inbound: DataFrame, limit: int = 20) -> DataFrame:
    """Accounts receiving the most rows, then the most money, then by ID; ranked from 1."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    order = [F.col("total_received").desc(), F.col("total_amount_received").desc(), F.col("account_id")]
    top = inbound.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "account_id",
        "account_type",
        "total_received",
        "fraud_received",
        "distinct_senders",
        "total_amount_received",
    )


def fraud_rate_by_account_type(canonical: DataFrame) -> DataFrame:
    """Shared measures grouped by the sender's account type."""
    return measures_by(canonical, [account_type(F.col("orig_account_id")).alias("account_type")])


def _sketch_count(col: str, lg_k: int):
    """Distinct-count estimate from a DataSketches HLL sketch, rounded, never below 1.

    The sketch keeps exact coupons while a group is small and switches to ``2^lg_k``
    registers only when it grows, so small groups come out (nearly) exact and large ones
    within about ``1.04 / sqrt(2^lg_k)`` relative error.  Sketches merge map-side.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))
    return F.greatest(F.round(estimate), F.lit(1)).cast("long")


def approx_distinct_counterparties(canonical: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per sender: exact row count and a sketch estimate of distinct receivers.

    One aggregation keyed by sender with mergeable sketches, so no (sender, receiver) shuffle.
    """
    return canonical.groupBy(F.col("orig_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        _sketch_count("dest_account_id", lg_k).alias("approx_counterparties"),
    )


def approx_active_senders_by_step(canonical: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per step: exact row count and a sketch estimate of distinct senders."""
    return canonical.groupBy("step").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        _sketch_count("orig_account_id", lg_k).alias("approx_senders"),
    )


def fraud_rate_by_account_pair_type(canonical: DataFrame) -> DataFrame:
    """Shared measures per (sender type, receiver type): customer-to-customer, to merchant, ..."""
    return measures_by(
        canonical,
        [
            account_type(F.col("orig_account_id")).alias("orig_account_type"),
            account_type(F.col("dest_account_id")).alias("dest_account_type"),
        ],
    )
