"""Views that follow single accounts through time: statements, busiest hours and trails of stolen money.

An account can hold a large part of all rows, so no task ever gets an account whole: rows are first
summed or numbered within one hour of an account, and only the hours (at most 743) are put in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import strip_unicode_space
from txnrisk.runtime import broadcast_if_small, checkpoint

ON_TRAILS = ["TRANSFER", "CASH_OUT", "PAYMENT", "DEBIT"]


def peak_account_velocity(canonical: DataFrame, hours: int = 24) -> DataFrame:
    """Each sender's busiest stretch of ``hours`` steps: where it starts, and what is sent in it.

    A stretch may begin at any step in which the account sends; of equally busy ones, the first counts.
    """
    if hours < 1:
        raise ValueError("hours must be at least 1")
    pairs = checkpoint(
        canonical.groupBy(F.col("orig_account_id").alias("account_id"), "step", "dest_account_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
        )
    )
    per_hour = pairs.groupBy("account_id", "step").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    stretch = Window.partitionBy("account_id").orderBy("step").rangeBetween(0, hours - 1)
    busy = per_hour.select("account_id", "step", F.sum("n").over(stretch).alias("n"), F.sum("amount").over(stretch).alias("amount"))
    # Written out, so that Spark can split the join with a hot sender's rows.
    peaks = checkpoint(
        busy.groupBy("account_id").agg(F.max(F.struct("n", (-F.col("step")).alias("earliest"), "amount")).alias("peak")).select(
            "account_id",
            (-F.col("peak.earliest")).alias("peak_start_step"),
            F.col("peak.n").alias("peak_transactions"),
            F.col("peak.amount").alias("peak_amount"),
        )
    )
    inside = F.col("step") - F.col("peak_start_step")
    receivers = (
        pairs.join(peaks.select("account_id", "peak_start_step"), "account_id")
        .filter((inside >= 0) & (inside < hours))
        .select("account_id", "dest_account_id")
        .distinct()
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("peak_counterparties"))
    )
    return peaks.join(receivers, "account_id").select(
        "account_id", "peak_start_step", "peak_transactions", "peak_counterparties", F.col("peak_amount").cast("decimal(28,2)")
    )


def account_statements(requests: DataFrame, canonical: DataFrame) -> DataFrame:
    """Every row that each looked-up account sends or receives, in time order, with breaks in its balance.

    ``balance_gap`` is the balance before a row less that after the account's previous row: any value
    but 0 is a break.  Accounts that several requests name are listed once, unknown ones not at all.
    """
    asked = requests.select(strip_unicode_space(F.col("account_id")).alias("account_id")).filter("account_id != ''").distinct()
    shared = ["source_row_id", "step", "type_name", "amount", "is_fraud"]

    def side(place: int, role: str, own: str, other: str):
        return F.struct(
            F.col(f"{own}_account_id").alias("account_id"),
            F.lit(role).alias("role"),
            F.lit(place).alias("_side"),
            F.col(f"{other}_account_id").alias("counterparty_id"),
            F.col(f"old_balance_{own}").alias("balance_before"),
            F.col(f"new_balance_{own}").alias("balance_after"),
        )

    sides = canonical.select(*shared, F.inline(F.array(side(0, "sent", "orig", "dest"), side(1, "received", "dest", "orig"))))
    lines = checkpoint(sides.join(broadcast_if_small(asked, bound=requests), "account_id", "left_semi"))
    # What an account's earlier hours hold: how many rows, and the balance after the last one.
    earlier = Window.partitionBy("account_id").orderBy("step")
    by_hour = lines.groupBy("account_id", "step").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("balance_after", F.struct("source_row_id", "_side")).alias("_last")
    )
    by_hour = checkpoint(
        by_hour.select(
            "account_id",
            "step",
            F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
            F.lag("_last").over(earlier).alias("_last"),
        )
    )
    in_hour = Window.partitionBy("account_id", "step").orderBy("source_row_id", "_side")
    placed = lines.withColumns({"_place": F.row_number().over(in_hour), "_previous": F.lag("balance_after").over(in_hour)})
    previous = F.when(F.col("_place") > 1, F.col("_previous")).otherwise(F.col("_last"))
    return placed.join(by_hour, ["account_id", "step"]).select(
        "account_id",
        (F.col("_before") + F.col("_place")).cast("bigint").alias("position"),
        "source_row_id",
        "role",
        "step",
        "type_name",
        "counterparty_id",
        "amount",
        "balance_before",
        "balance_after",
        (F.col("balance_before") - previous).cast("decimal(28,2)").alias("balance_gap"),
        "is_fraud",
    )


def trace_stolen_money(canonical: DataFrame) -> DataFrame:
    """Every row that money of a fraudulent transfer can pass through, with its distance and origin.

    A trail goes from a transfer to all rows that its receiver sends in the same or a later step, and
    ends at rows of other types.  Each turn takes the rows one step further from the start.  An
    account's rows are reached from the step of the first transfer to it on, so only rows before
    that step can be new, and no list of earlier rows is kept.  Turns end when nothing is new.
    """
    columns = ["source_row_id", "step", "type_name", "orig_account_id", "dest_account_id", "amount", "is_fraud"]
    starts = F.col("is_fraud") & (F.col("type_name") == "TRANSFER")
    rows = checkpoint(canonical.filter(F.col("type_name").isin(ON_TRAILS)).select(*columns))
    found = [checkpoint(rows.filter(starts).withColumns({"hops": F.lit(0), "origin_row_id": F.col("source_row_id")}))]
    reached = None
    while not found[-1].isEmpty():
        arrivals = found[-1].filter("type_name = 'TRANSFER'").groupBy(F.col("dest_account_id").alias("account_id"), "step")
        in_order = Window.partitionBy("account_id").orderBy("step")
        spans = arrivals.agg(F.min("origin_row_id").alias("origin_row_id")).select(
            "account_id",
            F.col("step").alias("from_step"),
            F.lead("step").over(in_order).alias("until_step"),
            F.min("origin_row_id").over(in_order).alias("origin_row_id"),
        )
        if reached is not None:
            spans = spans.join(reached, "account_id", "left")
        else:
            spans = spans.withColumn("reached_step", F.lit(None).cast("int"))
        spans = checkpoint(spans.withColumn("until_step", F.least("until_step", "reached_step")).filter("until_step is null or from_step < until_step"))
        further = rows.filter(~starts).join(spans, F.col("orig_account_id") == F.col("account_id")).filter(
            "step >= from_step and (until_step is null or step < until_step)"
        )
        found.append(checkpoint(further.select(*columns, F.lit(len(found)).alias("hops"), "origin_row_id")))
        first = spans.select("account_id", F.col("from_step").alias("reached_step"))
        reached = first if reached is None else reached.unionByName(first)
        reached = checkpoint(reached.groupBy("account_id").agg(F.min("reached_step").alias("reached_step")))
    return reduce(DataFrame.unionByName, found).select(
        "source_row_id", "hops", "origin_row_id", (F.col("type_name") != "TRANSFER").alias("is_exit"), *columns[1:]
    )
