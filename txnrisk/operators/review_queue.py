"""A daily review queue, scored by what earlier days have shown.

Rows are sorted into cells by what marks a drained account: type, size of the amount, and how the
sender's and receiver's balances move.  A row's score is the fraud rate of its cell over all earlier
days, drawn towards the rate of its type while the cell has few rows.  Rates of every day come from
running totals per cell, so one scan trains the models of all days.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.ordered import number_by
from txnrisk.runtime import checkpoint

HOURS = 24
PRIOR_ROWS = 20.0  # of the type's rate, which a cell starts with


def _cells() -> dict[str, Column]:
    """At most a few hundred combinations with each type."""
    amount, old, new = F.col("amount"), F.col("old_balance_orig"), F.col("new_balance_orig")
    size = F.least(F.length(F.floor(amount).cast("string")), F.lit(9))
    sender = F.when(old <= 0, 0).when(new == 0, F.when(amount == old, 1).otherwise(2)).when(amount >= old * Decimal("0.9"), 3).otherwise(4)
    receiver = F.when(F.col("new_balance_dest") == F.col("old_balance_dest"), 0).when(F.col("old_balance_dest") == 0, 1).otherwise(2)
    return {"size": size, "sender": sender, "receiver": receiver}


def daily_review_queue(canonical: DataFrame, review_pct: float = 2, history_days: int = 7) -> DataFrame:
    """For each day after ``history_days``, its ``review_pct`` percent of rows with the highest score.

    Day 1 is steps 1 to 24.  A score depends on labels of earlier days only.  Equal scores are ranked
    by the higher amount, then by source_row_id.  The number of rows is rounded up.
    """
    if history_days < 1:
        raise ValueError("history_days must be at least 1, as the first day has nothing to learn from")
    keys = ["type_name", *_cells()]
    day = F.expr(f"cast((step - 1) div {HOURS} + 1 as int)")
    rows = checkpoint(canonical.select("source_row_id", "amount", "is_fraud", "type_name", day.alias("day"), *(c.alias(k) for k, c in _cells().items())))
    counts = checkpoint(rows.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_fraud").alias("fraud")))
    # One row per cell and day: every cell that a day has needs its totals of the days before.
    earlier = lambda *by: Window.partitionBy(*by).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    before = lambda name, *by: F.coalesce(F.sum(name).over(earlier(*by)), F.lit(0))
    type_rate = (before("fraud", "type_name") + 0.01) / (before("rows", "type_name") + 1)
    score = (before("fraud", *keys) + type_rate * PRIOR_ROWS) / (before("rows", *keys) + PRIOR_ROWS)
    scores = counts.filter("rows > 0").select(*keys, "day", score.alias("fraud_score"))
    scored = rows.filter(F.col("day") > history_days).join(F.broadcast(scores), [*keys, "day"])

    placed = number_by(
        scored.select("source_row_id", "amount", "day", "fraud_score", "is_fraud"),
        [F.col("day"), F.desc("fraud_score"), F.desc("amount"), F.col("source_row_id")],
        "_place",
    )
    days = counts.filter(F.col("day") > history_days).groupBy("day").agg(F.sum("rows").alias("_rows"))
    share = F.ceil(F.col("_rows") * F.lit(Decimal(str(review_pct))) / 100)
    # A row per day.
    days = days.select("day", share.alias("_queued"), F.coalesce(F.sum("_rows").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return (
        placed.join(F.broadcast(days), "day")
        .withColumn("position", (F.col("_place") - F.col("_before")).cast("bigint"))
        .filter(F.col("position") <= F.col("_queued"))
        .select("day", "position", "source_row_id", "fraud_score", "is_fraud")
    )
