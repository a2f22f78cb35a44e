"""Trails, budgets and thresholds against plain versions, on small made-up rows."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import rules, sampling, statements

SCHEMA = "source_row_id long, step int, type_name string, orig_account_id string, dest_account_id string, amount decimal(18,2), is_fraud boolean"


def made_up_rows(count, accounts, hours=9):
    draw = Random(count)
    kinds = ["TRANSFER"] * 5 + ["CASH_OUT", "PAYMENT", "DEBIT", "CASH_IN"]
    return [
        (i, draw.randint(1, hours), draw.choice(kinds), f"C{draw.randrange(accounts)}", f"C{draw.randrange(accounts)}", Decimal(draw.randrange(500)), draw.random() < 0.08)
        for i in range(count)
    ]


def plain_trails(rows):
    found = {r[0]: (0, r[0]) for r in rows if r[2] == "TRANSFER" and r[6]}
    latest, hops = dict(found), 0
    while latest:
        hops, new = hops + 1, {}
        for r in rows:
            if r[0] not in found and r[2] != "CASH_IN":
                origins = [latest[p[0]][1] for p in rows if p[0] in latest and p[2] == "TRANSFER" and p[4] == r[3] and p[1] <= r[1]]
                if origins:
                    new[r[0]] = (hops, min(origins))
        found |= new
        latest = new
    return found


@pytest.mark.parametrize(("count", "accounts"), [(0, 1), (60, 25), (250, 90), (120, 3)])
def test_trails_equal_a_walk_from_row_to_row(spark, count, accounts):
    rows = made_up_rows(count, accounts)
    found = statements.trace_stolen_money(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["source_row_id"]: (r["hops"], r["origin_row_id"]) for r in found} == plain_trails(rows)
    assert len(found) == len({r["source_row_id"] for r in found})
    assert all(r["is_exit"] == (r["type_name"] != "TRANSFER") for r in found)


@pytest.mark.parametrize("target", [0, 1, 37, 199, 10_000])
def test_budget_is_met_exactly_and_grows_by_supersets(spark, target):
    rows = [(i % 150, *row[1:]) if i < 150 else (i, *rows_of_copies(row)) for i, row in enumerate(made_up_rows(250, 30))]
    frame = spark.createDataFrame(rows, SCHEMA)
    hashed = sampling.with_sample_hash(frame).collect()
    others = sorted((r["sample_hash"], r["source_row_id"]) for r in hashed if not r["is_fraud"])
    expected = {i for _, i in others[:target]} | {r["source_row_id"] for r in hashed if r["is_fraud"]}
    found = sampling.budget_sample(frame.repartition(3), target)
    assert found.columns == frame.columns
    assert sorted(r["source_row_id"] for r in found.collect()) == sorted(expected)


def rows_of_copies(row):
    """Equal values, and so equal hashes, in many rows."""
    return (5, "TRANSFER", "C1", "C2", Decimal(7), row[6])


def test_thresholds_of_types_without_precise_amounts(spark):
    rows = [(i, 1, t, "C1", "C2", Decimal(a), f) for i, (t, a, f) in enumerate([("DEBIT", 5, False), ("TRANSFER", 9, True), ("TRANSFER", 9, False), ("TRANSFER", 3, False), ("TRANSFER", 12, False)])]
    found = {r["type_name"]: tuple(r)[1:] for r in rules.find_amount_thresholds(spark.createDataFrame(rows, SCHEMA), 33).collect()}
    nothing, all_ = Decimal("0.0000"), Decimal("100.0000")
    assert found["DEBIT"] == (None, 0, 0, None, nothing, nothing)
    assert found["TRANSFER"] == (Decimal("9.00"), 3, 1, Decimal("33.3333"), all_, all_)
    none = spark.createDataFrame(rows, SCHEMA).filter("not is_fraud")
    assert all(r["min_amount"] is None and r["case_recall_pct"] is None for r in rules.find_amount_thresholds(none).collect())


def test_ten_thousand_rules_equal_a_plain_backtest(spark):
    draw = Random(1)
    bound = lambda: draw.choice([None, Decimal(draw.randrange(600))])
    catalog = [(i, draw.choice([None, "TRANSFER", "DEBIT", "other"]), bound(), bound()) for i in range(10_000)]
    rows = made_up_rows(300, 40)
    found = rules.rule_backtest(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(catalog, "rule_id long, type_name string, min_amount decimal(18,2), max_amount decimal(18,2)")
    )
    found = {r["rule_id"]: (r["rows_to_review"], r["hits"]) for r in found.collect()}
    assert len(found) == len(catalog)
    for i, kind, least, below in catalog[::97]:
        hit = [r[6] for r in rows if kind in (None, r[2]) and (least is None or r[5] >= least) and (below is None or r[5] < below)]
        assert found[i] == (len(hit), sum(hit))


def test_statement_of_an_account_that_pays_itself(spark):
    names = "source_row_id long, step int, type_name string, orig_account_id string, dest_account_id string, amount int, old_balance_orig decimal(18,2), new_balance_orig decimal(18,2), old_balance_dest decimal(18,2), new_balance_dest decimal(18,2), is_fraud boolean"
    rows = [(4, 1, "TRANSFER", "C1", "C1", 5, 10, 5, 5, 10, False), (9, 3, "DEBIT", "C2", "C1", 1, 1, 0, 12, 13, False), (2, 3, "DEBIT", "C1", "C2", 1, 10, 9, 0, 1, False)]
    rows = [(*r[:6], *map(Decimal, r[6:10]), r[10]) for r in rows]
    requests = spark.createDataFrame([(1, " C1 "), (2, "C1"), (3, None), (4, " "), (5, "C9")], "request_id long, account_id string")
    found = statements.account_statements(requests, spark.createDataFrame(rows, names)).orderBy("position").collect()
    assert [(r["position"], r["source_row_id"], r["role"], r["balance_gap"]) for r in found] == [
        (1, 4, "sent", None), (2, 4, "received", 0), (3, 2, "sent", 0), (4, 9, "received", 3)
    ]


def test_peak_starts_at_the_earliest_of_equal_windows(spark):
    rows = [(i, step, "DEBIT", "C1", f"C{i % 2}", Decimal(1), False) for i, step in enumerate([20, 30, 44, 60])]
    found = statements.peak_account_velocity(spark.createDataFrame(rows, SCHEMA)).first()
    assert tuple(found) == ("C1", 20, 2, 2, Decimal("2.00"))
    one_hour = statements.peak_account_velocity(spark.createDataFrame(rows, SCHEMA), hours=1).withColumn("x", F.lit(1)).first()
    assert (one_hour["peak_start_step"], one_hour["peak_transactions"]) == (20, 1)
