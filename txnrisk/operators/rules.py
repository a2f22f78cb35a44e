"""Back-testing candidate review rules against the fraud label."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import round_ratio
from txnrisk.runtime import checkpoint
from txnrisk.schema import TRANSACTION_TYPES

MAX_BLOCKS = 1 << 18
RULE_ORDER_SCHEMA = (
    "position int, rule_id bigint, new_rows bigint, new_hits bigint, new_fraud_amount decimal(28,2), "
    "cumulative_rows bigint, cumulative_hits bigint"
)


def _interval(amount: Column, edges: list[Decimal]) -> Column:
    """How many of the sorted ``edges`` are at most ``amount``, by binary search."""
    if not edges:
        return F.lit(0)
    table = F.split(F.lit(" ".join(map(str, edges))), " ").cast("array<decimal(18,2)>")  # a constant to Spark
    steps = [1 << i for i in reversed(range(len(edges).bit_length()))]

    def go_on(place: Column, step: Column) -> Column:
        further = place + step
        return F.when((further <= len(edges)) & (F.get(table, further - 1) <= amount), further).otherwise(place)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), go_on)


def _cells(canonical: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Transactions summed per type and amount interval, the rules in numbers of intervals, and how many there are.

    The intervals begin at the rules' own bounds, so each lies inside or outside a rule as a whole.
    There are two bounds a rule at most, and each transaction finds its interval in a number of
    steps that grows with the logarithm of that.
    """
    bounds = rules.select(F.explode(F.array_compact(F.array("min_amount", "max_amount"))).alias("bound")).distinct()
    edges = sorted(row["bound"] for row in bounds.collect())
    fraud_amount = F.when(F.col("is_fraud"), F.col("amount"))
    cells = (
        canonical.groupBy("type_name", _interval(F.col("amount"), edges).alias("interval"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("is_fraud").alias("fraud"),
            F.coalesce(F.sum(fraud_amount), F.lit(Decimal("0.00"))).alias("fraud_amount"),
        )
    )
    every_type = F.array(*map(F.lit, TRANSACTION_TYPES))
    ranges = rules.select(
        "rule_id",
        F.explode(F.when(F.col("type_name").isNull(), every_type).otherwise(F.array("type_name"))).alias("type_name"),
        F.when(F.col("min_amount").isNull(), 0).otherwise(_interval(F.col("min_amount"), edges)).alias("first"),
        F.when(F.col("max_amount").isNotNull(), _interval(F.col("max_amount"), edges)).alias("end"),
    )
    return cells, ranges, len(edges) + 1


def rule_backtest(canonical: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: rows to review, fraud hits, precision, case recall and dollar recall.

    One scan sums the transactions per type and amount interval.  A rule then takes the difference of
    two running totals, so ten thousand rules cost little more than ten.  A rule that matches nothing
    has zero counts, and an empty catalog no rows.
    """
    cells, ranges, intervals = _cells(canonical, rules.select("rule_id", "type_name", "min_amount", "max_amount"))
    cells = checkpoint(cells)
    spine = canonical.sparkSession.range(intervals + 1).select(
        F.col("id").cast("int").alias("interval"), F.explode(F.array(*map(F.lit, TRANSACTION_TYPES))).alias("type_name")
    )
    # The catalog bounds these totals: a row per type and interval.
    before = Window.partitionBy("type_name").orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    measures = ["rows", "fraud", "fraud_amount"]
    totals_before = checkpoint(
        spine.join(cells, ["type_name", "interval"], "left").select(
            "type_name", "interval", F.struct(*(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in measures)).alias("sums")
        )
    )
    ends = F.greatest("first", F.coalesce("end", F.lit(intervals)))
    matched = (
        ranges.withColumn("end", ends)
        .join(totals_before.select("type_name", F.col("interval").alias("first"), F.col("sums").alias("below")), ["type_name", "first"])
        .join(totals_before.select("type_name", F.col("interval").alias("end"), F.col("sums").alias("upto")), ["type_name", "end"])
        .groupBy("rule_id")
        .agg(*(F.sum(F.col(f"upto.{c}") - F.col(f"below.{c}")).alias(name) for c, name in zip(measures, ["n", "hits", "hit_amount"], strict=True)))
    )
    totals = cells.agg(F.sum("fraud").alias("all_fraud"), F.sum("fraud_amount").alias("all_amount"))  # one row
    joined = rules.select("rule_id").join(matched, "rule_id", "left").crossJoin(F.broadcast(totals))
    joined = joined.fillna(0, ["n", "hits"]).withColumn("hit_amount", F.coalesce("hit_amount", F.lit(Decimal("0.00"))))
    return joined.select(
        "rule_id",
        F.col("n").cast("bigint").alias("rows_to_review"),
        F.col("hits").cast("bigint").alias("hits"),
        *_review_figures(F.col("n"), F.col("hits"), F.col("hit_amount")),
    )


def _review_figures(rows: Column, hits: Column, hit_amount: Column) -> list[Column]:
    """Precision and both recalls in percent, given the totals all_fraud and all_amount; null without a divisor."""
    hundred = F.lit(Decimal(100))
    share = lambda part, whole: F.when(whole > 0, round_ratio(part * hundred, whole, 4))
    return [
        share(hits, rows).alias("precision_pct"),
        share(hits, F.col("all_fraud")).alias("case_recall_pct"),
        share(hit_amount, F.col("all_amount")).alias("dollar_recall_pct"),
    ]


def find_amount_thresholds(canonical: DataFrame, min_precision_pct: float = 50) -> DataFrame:
    """Per type: the lowest amount from which reviewing every row is precise enough, with what that finds.

    Totals from the highest amount down are taken in parallel blocks of neighbouring amounts.  A type
    without such an amount has a null one, which matches no row.
    """
    wanted = Decimal(str(min_precision_pct))
    if wanted <= 0:
        raise ValueError("min_precision_pct must be above 0")
    measures = ["rows", "fraud", "fraud_amount"]
    amounts = checkpoint(
        canonical.groupBy("type_name", "amount").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("is_fraud").alias("fraud"),
            F.coalesce(F.sum(F.when(F.col("is_fraud"), F.col("amount"))), F.lit(Decimal("0.00"))).alias("fraud_amount"),
        )
    )
    largest = amounts.agg(F.max("amount")).first()[0] or Decimal(0)
    width = int(largest * 100) // MAX_BLOCKS + 1  # cents, and so amounts, in a block
    blocked = amounts.withColumn("block", F.expr(f"cast(amount * 100 as bigint) div {width}"))
    sums = blocked.groupBy("type_name", "block").agg(*(F.sum(c).alias(c) for c in measures))
    higher = Window.partitionBy("type_name").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    above = sums.select("type_name", "block", *(F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_above") for c in measures))
    inside = Window.partitionBy("type_name", "block").orderBy(F.desc("amount"))
    from_here = blocked.join(above, ["type_name", "block"]).select(
        "type_name", "amount", *((F.sum(c).over(inside) + F.col(f"{c}_above")).alias(c) for c in measures)
    )
    precise = F.col("fraud") * 100 >= F.col("rows") * F.lit(wanted)
    best = from_here.groupBy("type_name").agg(F.min(F.when(precise, F.struct("amount", *measures))).alias("best"))
    totals = amounts.agg(F.sum("fraud").alias("all_fraud"), F.sum("fraud_amount").alias("all_amount"))  # one row
    rows, hits = (F.coalesce(F.col(f"best.{c}"), F.lit(0)) for c in ("rows", "fraud"))
    hit_amount = F.coalesce(F.col("best.fraud_amount"), F.lit(Decimal("0.00")))
    return best.crossJoin(F.broadcast(totals)).select(
        "type_name",
        F.col("best.amount").alias("min_amount"),
        rows.alias("rows_to_review"),
        hits.alias("hits"),
        *_review_figures(rows, hits, hit_amount),
    )


def review_rule_order(canonical: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules in the order in which each adds the most precise new catches.

    Each turn takes the rule with the highest share of fraud among the rows that no earlier rule
    matches; ties go to more new hits, then to the lower rule_id.  It ends when no rule has a new hit.

    The turns run over sums per type and amount interval.  Their number is bounded by the rule
    catalog, at most ten for each rule, and does not grow with the transactions.
    """
    cells, ranges, _ = _cells(canonical, rules.select("rule_id", "type_name", "min_amount", "max_amount"))
    open_cells: dict[tuple[str, int], tuple[int, int, Decimal]] = {
        (c["type_name"], c["interval"]): (c["rows"], c["fraud"], c["fraud_amount"]) for c in cells.collect()
    }
    last = max((interval for _, interval in open_cells), default=-1) + 1
    spans: dict[int, list[tuple[str, int, int]]] = {}
    for r in ranges.collect():
        end = last if r["end"] is None else r["end"]
        spans.setdefault(r["rule_id"], []).append((r["type_name"], r["first"], max(r["first"], end)))

    chosen, all_rows, all_hits = [], 0, 0
    while True:
        nothing = (0, 0, Decimal(0))
        running = {
            t: list(accumulate((open_cells.get((t, i), nothing) for i in range(last)), _add, initial=nothing))
            for t in TRANSACTION_TYPES
        }
        best = None
        for rule_id, parts in spans.items():
            new = nothing
            for t, first, end in parts:
                if t in running and first < end:
                    new = _add(new, (b - a for a, b in zip(running[t][min(first, last)], running[t][min(end, last)], strict=True)))
            if new[1]:
                rank = (Fraction(new[1], new[0]), new[1], -rule_id)
                best = max(best or (rank, new), (rank, new))
        if best is None:
            break
        (_, _, negative_id), (rows, hits, amount) = best
        all_rows, all_hits = all_rows + rows, all_hits + hits
        chosen.append((len(chosen) + 1, -negative_id, rows, hits, amount, all_rows, all_hits))
        for t, first, end in spans.pop(-negative_id):
            for interval in range(first, end):
                open_cells.pop((t, interval), None)
    return canonical.sparkSession.createDataFrame(chosen, RULE_ORDER_SCHEMA)


def _add(a: Iterable, b: Iterable) -> tuple:
    return tuple(x + y for x, y in zip(a, b, strict=True))
