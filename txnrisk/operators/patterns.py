"""Mule and drain patterns: fan-in before a cash-out, transfer-to-cash-out chains, and amounts
far above a sender's history.

Every time-range condition is reduced to work bounded per account: rows are first summarised
per (account, step), and there are at most 743 steps, so a window partitioned by account never
holds more than a few thousand rows however hot the account is.  Joining the summaries back to
individual rows is an equi-join on (account, step), which adaptive execution splits when one
key is skewed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import pct, round_ratio
from txnrisk.operators.ordered import number_by
from txnrisk.runtime import checkpoint


def fan_in_then_cash_out(canonical: DataFrame, window_steps: int = 24, min_inbound: int = 2) -> DataFrame:
    """Cash-outs whose sender received at least ``min_inbound`` transfers in the
    ``window_steps`` hours up to and including the cash-out's hour."""
    if window_steps < 0 or min_inbound < 1:
        raise ValueError("window_steps must be at least 0 and min_inbound at least 1")
    transfers = (
        canonical.filter(F.col("type_name") == "TRANSFER")
        .groupBy(F.col("dest_account_id").alias("account_id"), "step")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt"))
    )
    cash_outs = canonical.filter(F.col("type_name") == "CASH_OUT").select(
        "source_row_id",
        F.col("orig_account_id").alias("account_id"),
        "step",
        F.col("amount").alias("cash_out_amount"),
        "is_fraud",
    )
    probes = cash_outs.select("account_id", "step").distinct().select(
        "account_id",
        "step",
        F.lit(0).cast("long").alias("_n"),
        F.lit(None).cast("decimal(28,2)").alias("_amt"),
        F.lit(True).alias("_probe"),
    )
    timeline = transfers.withColumn("_probe", F.lit(False)).unionByName(probes)
    recent = Window.partitionBy("account_id").orderBy("step").rangeBetween(-window_steps, 0)
    sums = (
        timeline.select(
            "account_id",
            "step",
            "_probe",
            F.sum("_n").over(recent).alias("inbound_transfers"),
            F.sum("_amt").over(recent).alias("inbound_amount"),
        )
        .filter("_probe")
        .filter(F.col("inbound_transfers") >= min_inbound)
        .drop("_probe")
    )
    return cash_outs.join(sums, ["account_id", "step"]).select(
        "source_row_id",
        "account_id",
        "step",
        "cash_out_amount",
        F.col("inbound_transfers").cast("bigint"),
        F.col("inbound_amount").cast("decimal(28,2)"),
        "is_fraud",
    )


def transfer_cash_out_chains(canonical: DataFrame, max_lag: int = 0) -> DataFrame:
    """Every (transfer, cash-out) pair where the transfer's receiver cashes out the same amount
    0 to ``max_lag`` hours later.  Labels are not used to find pairs.

    Steps are cut into buckets ``max_lag + 1`` wide; a pair's transfer lies in the cash-out's
    bucket or the one before, so the join key is (account, amount, bucket) and each pair is
    found exactly once.
    """
    if max_lag < 0:
        raise ValueError("max_lag must be at least 0")
    width = max_lag + 1
    transfers = canonical.filter(F.col("type_name") == "TRANSFER").select(
        F.col("source_row_id").alias("transfer_row_id"),
        F.col("dest_account_id").alias("mule_account_id"),
        "amount",
        F.col("step").alias("transfer_step"),
        F.col("is_fraud").alias("_t_fraud"),
        F.floor(F.col("step") / width).alias("_bucket"),
    )
    offsets = [0] if max_lag == 0 else [0, 1]
    cash_outs = canonical.filter(F.col("type_name") == "CASH_OUT").select(
        F.col("source_row_id").alias("cash_out_row_id"),
        F.col("orig_account_id").alias("mule_account_id"),
        "amount",
        F.col("step").alias("_c_step"),
        F.col("is_fraud").alias("_c_fraud"),
        F.explode(F.array(*[F.floor(F.col("step") / width) - o for o in offsets])).alias("_bucket"),
    )
    pairs = transfers.join(cash_outs, ["mule_account_id", "amount", "_bucket"])
    lag = (F.col("_c_step") - F.col("transfer_step")).cast("int")
    return pairs.filter((lag >= 0) & (lag <= max_lag)).select(
        "transfer_row_id",
        "cash_out_row_id",
        "mule_account_id",
        "transfer_step",
        lag.alias("lag_steps"),
        "amount",
        (F.col("_t_fraud") & F.col("_c_fraud")).alias("both_fraud"),
    )


def amount_outlier_for_account(canonical: DataFrame, min_history: int = 3, factor: float = 10) -> DataFrame:
    """Rows at least ``factor`` times the mean of the same sender's rows in earlier hours,
    given at least ``min_history`` earlier rows."""
    per_step = canonical.groupBy("orig_account_id", "step").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt")
    )
    earlier = Window.partitionBy("orig_account_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    history = per_step.select(
        "orig_account_id",
        "step",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("prior_count"),
        F.sum("_amt").over(earlier).alias("_prior_amt"),
    ).filter(F.col("prior_count") >= min_history)
    history = history.withColumn("prior_avg_amount", round_ratio(F.col("_prior_amt"), F.col("prior_count"), 2)).filter(
        F.col("prior_avg_amount") > 0
    )
    rows = canonical.select("source_row_id", "orig_account_id", "step", "amount", "is_fraud")
    joined = rows.join(history, ["orig_account_id", "step"])
    return joined.filter(F.col("amount") >= F.lit(Decimal(str(factor))) * F.col("prior_avg_amount")).select(
        "source_row_id",
        "orig_account_id",
        "step",
        "amount",
        F.col("prior_count").cast("bigint"),
        "prior_avg_amount",
        (F.col("amount").cast("double") / F.col("prior_avg_amount").cast("double")).alias("ratio"),
        "is_fraud",
    )


def balance_consistency_by_type(canonical: DataFrame) -> DataFrame:
    """Per type: rows whose balances do not move by the amount, and drained senders.

    Money moves from sender to receiver, but a cash-in pays into the sender's account.  A sender is drained when a positive balance ends at zero.  Fraud in the feed is a
    transfer that empties the sender, so the fraud rate of drained rows against the rest is
    the signal; both rates are null when their side has no rows.
    """
    drained = (F.col("old_balance_orig") > 0) & (F.col("new_balance_orig") == 0)
    sent = F.when(F.col("type_name") == "CASH_IN", -F.col("amount")).otherwise(F.col("amount"))
    orig_moved = F.col("old_balance_orig") - sent
    dest_moved = F.col("old_balance_dest") + sent
    agg = canonical.groupBy("type_name").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(orig_moved != F.col("new_balance_orig")).alias("orig_mismatch_rows"),
        F.count_if(dest_moved != F.col("new_balance_dest")).alias("dest_mismatch_rows"),
        F.count_if(drained).alias("drained_rows"),
        F.count_if(drained & F.col("is_fraud")).alias("drained_fraud_rows"),
        F.count_if(F.col("is_fraud")).alias("_fraud"),
    )
    n, d, df_ = F.col("total_transactions"), F.col("drained_rows"), F.col("drained_fraud_rows")
    return agg.select(
        "type_name",
        "total_transactions",
        "orig_mismatch_rows",
        "dest_mismatch_rows",
        "drained_rows",
        "drained_fraud_rows",
        F.when(d > 0, pct(df_, d, 4)).alias("drained_fraud_rate_pct"),
        F.when(n - d > 0, pct(F.col("_fraud") - df_, n - d, 4)).alias("other_fraud_rate_pct"),
    )


def double_postings(canonical: DataFrame) -> DataFrame:
    """Transactions posted more than once with equal values, and the amount counted too often."""
    values = [c for c in canonical.columns if c != "source_row_id"]
    postings = canonical.groupBy(*values).agg(F.array_sort(F.collect_list("source_row_id")).alias("_ids"))
    copies = F.size("_ids").cast("bigint")
    return postings.filter(copies > 1).select(
        F.col("_ids")[0].alias("first_row_id"),
        F.slice("_ids", F.lit(2), F.size("_ids")).alias("repeat_row_ids"),
        copies.alias("copies"),
        "step",
        "type_name",
        "orig_account_id",
        "dest_account_id",
        "amount",
        ((copies - 1) * F.col("amount")).cast("decimal(28,2)").alias("excess_amount"),
        "is_fraud",
    )


def inbound_then_outbound_velocity(canonical: DataFrame, hours: int = 24) -> DataFrame:
    """Accounts that receive transfers and cash out at most ``hours`` later, ranked by what passes through.

    Each transfer or cash-out with a partner in that time counts once.  ``passed_amount`` is the
    smaller of the two sums.
    """
    if hours < 0:
        raise ValueError("hours must be at least 0")
    inbound = F.col("type_name") == "TRANSFER"
    per_step = (
        canonical.filter(F.col("type_name").isin("TRANSFER", "CASH_OUT"))
        .groupBy(F.when(inbound, F.col("dest_account_id")).otherwise(F.col("orig_account_id")).alias("account_id"), "step")
        .agg(
            F.count_if(inbound).alias("_in"),
            F.sum(F.when(inbound, F.col("amount"))).alias("_in_amount"),
            F.count_if(~inbound).alias("_out"),
            F.sum(F.when(~inbound, F.col("amount"))).alias("_out_amount"),
        )
    )
    by_step = Window.partitionBy("account_id").orderBy("step")
    matched = per_step.select(
        "*",
        (F.sum("_out").over(by_step.rangeBetween(0, hours)) > 0).alias("_leaves"),
        F.max(F.when(F.col("_in") > 0, F.col("step"))).over(by_step.rangeBetween(-hours, 0)).alias("_came"),
    )
    leaves, came = F.col("_leaves"), F.col("_came").isNotNull()
    accounts = (
        matched.groupBy("account_id")
        .agg(
            F.sum(F.when(leaves, F.col("_in"))).alias("inbound_transfers"),
            F.sum(F.when(leaves, F.col("_in_amount"))).cast("decimal(28,2)").alias("inbound_amount"),
            F.sum(F.when(came, F.col("_out"))).alias("cash_outs"),
            F.sum(F.when(came, F.col("_out_amount"))).cast("decimal(28,2)").alias("cash_out_amount"),
            F.min(F.when(F.col("_out") > 0, F.col("step") - F.col("_came"))).alias("shortest_lag_steps"),
        )
        .filter("shortest_lag_steps is not null")
        .withColumn("passed_amount", F.least("inbound_amount", "cash_out_amount"))
    )
    return number_by(accounts, [F.col("passed_amount").desc(), F.col("account_id").asc()], "rank").select(
        F.col("rank").cast("bigint"),
        "account_id",
        "inbound_transfers",
        "inbound_amount",
        "cash_outs",
        "cash_out_amount",
        "passed_amount",
        F.col("shortest_lag_steps").cast("int"),
    )


def fraud_feature_table(canonical: DataFrame, window_steps: int = 24) -> DataFrame:
    """Each transaction with what was known of its accounts in the ``window_steps`` hours before its own.

    Rows of the same hour are never counted, and only ``is_fraud``, the label, depends on labels.
    Histories are windows over sums per account and hour.  Those without any earlier row, and pairs
    of accounts seen in one hour only, are left out of the tables that rows are joined with.
    """
    if window_steps < 1:
        raise ValueError("window_steps must be at least 1")
    zero = F.lit(Decimal("0.00")).cast("decimal(18,2)")
    sides = canonical.select(
        "step",
        "amount",
        F.inline(
            F.array(
                F.struct(F.col("orig_account_id").alias("account_id"), F.lit(True).alias("sends")),
                F.struct(F.col("dest_account_id").alias("account_id"), F.lit(False).alias("sends")),
            )
        ),
    )
    per_step = sides.groupBy("account_id", "step", "sends").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    before = Window.partitionBy("account_id").orderBy("step").rangeBetween(-window_steps, -1)
    sends = F.col("sends")
    sums = {
        "sent": F.when(sends, F.col("n")),
        "sent_amount": F.when(sends, F.col("amount")),
        "received": F.when(~sends, F.col("n")),
        "received_amount": F.when(~sends, F.col("amount")),
    }
    # An hour in which an account sends and receives has two rows with the same history.
    history = checkpoint(
        per_step.select("account_id", "step", *(F.sum(c).over(before).alias(name) for name, c in sums.items()))
        .filter("sent is not null or received is not null")
        .dropDuplicates(["account_id", "step"])
    )
    first_steps = checkpoint(
        canonical.groupBy("orig_account_id", "dest_account_id")
        .agg(F.min("step").alias("_first"), F.max("step").alias("_last"))
        .filter("_first < _last")
        .drop("_last")
    )

    def of(side: str, account: str, columns: list[str]) -> DataFrame:
        return history.select(F.col("account_id").alias(account), "step", *(F.col(c).alias(f"{side}_{c}") for c in columns))

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint")

    def amount(name: str) -> Column:
        return F.coalesce(name, zero).cast("decimal(28,2)").alias(name)

    # Only what the result needs goes through the shuffles, and the wider history is joined last.
    rows = canonical.select(
        "source_row_id",
        "step",
        "orig_account_id",
        "dest_account_id",
        ((F.col("old_balance_orig") > 0) & (F.col("new_balance_orig") == 0)).alias("drains_sender"),
        "is_fraud",
    )
    return (
        rows.join(of("receiver", "dest_account_id", ["received", "received_amount"]), ["dest_account_id", "step"], "left")
        .join(of("sender", "orig_account_id", list(sums)), ["orig_account_id", "step"], "left")
        .join(first_steps, ["orig_account_id", "dest_account_id"], "left")
        .select(
            "source_row_id",
            count("sender_sent").alias("sender_sent_rows"),
            amount("sender_sent_amount"),
            count("sender_received").alias("sender_received_rows"),
            amount("sender_received_amount"),
            count("receiver_received").alias("receiver_received_rows"),
            amount("receiver_received_amount"),
            (F.col("_first").isNull() | (F.col("_first") == F.col("step"))).alias("first_contact"),
            "drains_sender",
            "is_fraud",
        )
    )
