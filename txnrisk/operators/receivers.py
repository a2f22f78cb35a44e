"""Exact sets of receivers that can be merged, stored as bits over the dense account keys.

A set is kept in words of 64 neighbouring keys, and only words with a bit set are stored: a sender
with few receivers takes as many rows as it has receivers, a busy one up to 64 times fewer.  Sets
over different rows merge by a bitwise or, so distinct receivers of any span of hours, or after any
number of loads, are counted without the transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import account_type, round_ratio

WORD_BITS = 64


def _word() -> Column:
    return F.expr(f"dest_account_key div {WORD_BITS}").alias("word")


def _bits() -> Column:
    return F.bit_or(F.expr(f"shiftleft(1L, cast(dest_account_key % {WORD_BITS} as int))")).alias("receivers")


def receiver_words(fact: DataFrame) -> DataFrame:
    """orig_account_key, word and receivers (a bit for each receiver in the word) over fact rows."""
    return fact.groupBy("orig_account_key", _word()).agg(_bits())


def merge_words(parts: DataFrame) -> DataFrame:
    """One row per sender and word from several ``receiver_words``."""
    return parts.groupBy("orig_account_key", "word").agg(F.bit_or("receivers").alias("receivers"))


def count_receivers(words: DataFrame) -> DataFrame:
    """Exact number of distinct receivers per sender."""
    return words.groupBy("orig_account_key").agg(F.sum(F.bit_count("receivers")).alias("distinct_counterparties"))


def hourly_sender_parts(fact: DataFrame) -> DataFrame:
    """Sums and receivers per sender, hour and word: all that a profile over any hours needs."""
    return fact.groupBy("orig_account_key", "step", _word()).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if("is_fraud").alias("fraud_transactions"),
        F.sum("amount").alias("total_amount_sent"),
        F.max("amount").alias("max_amount_sent"),
        _bits(),
    )


def profiles_between(parts: DataFrame, accounts: DataFrame, step_min: int | None = None, step_max: int | None = None) -> DataFrame:
    """Sender profiles over an optional range of hours, both ends included, from ``hourly_sender_parts``.

    Accounts that send nothing in these hours get no row.
    """
    if step_min is not None:
        parts = parts.filter(F.col("step") >= step_min)
    if step_max is not None:
        parts = parts.filter(F.col("step") <= step_max)
    words = parts.groupBy("orig_account_key", "word").agg(*_sums(), F.bit_or("receivers").alias("receivers"), *_span("step", "step"))
    sums = words.groupBy("orig_account_key").agg(
        *_sums(), F.sum(F.bit_count("receivers")).alias("distinct_counterparties"), *_span("first_step", "last_step")
    )
    return finish_profiles(sums, accounts)


def _sums() -> list[Column]:
    added = [F.sum(c).alias(c) for c in ("total_transactions", "fraud_transactions", "total_amount_sent")]
    return [*added, F.max("max_amount_sent").alias("max_amount_sent")]


def _span(first: str, last: str) -> list[Column]:
    return [F.min(first).alias("first_step"), F.max(last).alias("last_step")]


def sender_sums(fact: DataFrame) -> DataFrame:
    """What adds up per sender: all of a profile but its distinct receivers."""
    return fact.groupBy("orig_account_key").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if("is_fraud").alias("fraud_transactions"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount_sent"),
        F.max("amount").alias("max_amount_sent"),
        *_span("step", "step"),
    )


def merge_sums(parts: DataFrame) -> DataFrame:
    """One row per sender from several ``sender_sums``."""
    return parts.groupBy("orig_account_key").agg(*_sums(), *_span("first_step", "last_step"))


def finish_profiles(sums: DataFrame, accounts: DataFrame) -> DataFrame:
    """Profiles in their stored form: with the account's ID and type, averages and span."""
    span = (F.col("last_step") - F.col("first_step")).cast("int")
    dim = accounts.select(F.col("account_key").alias("orig_account_key"), "account_id")
    n = F.col("total_transactions")
    return sums.join(dim, "orig_account_key").select(
        F.col("orig_account_key").alias("account_key"),
        "account_id",
        account_type(F.col("account_id")).alias("account_type"),
        n,
        "fraud_transactions",
        "distinct_counterparties",
        F.col("total_amount_sent").cast("decimal(28,2)").alias("total_amount_sent"),
        round_ratio(F.col("total_amount_sent"), n, 2, places=2).alias("avg_amount_sent"),
        "max_amount_sent",
        F.col("first_step").cast("int").alias("first_step"),
        F.col("last_step").cast("int").alias("last_step"),
        span.alias("active_step_span"),
        round_ratio(n, F.greatest(span, F.lit(1)), 4, places=0).alias("avg_transactions_per_step"),
    )
