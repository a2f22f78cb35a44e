"""Rule back-tests of any catalog size, exact shares of small sums, and directions of money."""

from decimal import Decimal
from fractions import Fraction
from random import Random

from txnrisk.operators import patterns, rules, segments

RULES = "rule_id long, type_name string, min_amount decimal(18,2), max_amount decimal(18,2)"
ROWS = "type_name string, amount decimal(18,2), is_fraud boolean"


def _rows(spark):
    rows = [("TRANSFER", Decimal("0.40"), True), ("TRANSFER", Decimal("5.00"), False), ("DEBIT", Decimal("7.00"), False)]
    return spark.createDataFrame(rows, ROWS)


def _backtest(spark, catalog):
    found = rules.rule_backtest(_rows(spark), spark.createDataFrame(catalog, RULES)).collect()
    return {row["rule_id"]: tuple(row)[1:] for row in found}


def test_backtest_of_empty_unmatched_and_large_catalogs(spark):
    assert _backtest(spark, []) == {}
    none, all_ = Decimal("0.0000"), Decimal("100.0000")
    assert _backtest(spark, [(1, "PAYMENT", None, None), (2, None, Decimal(9), Decimal(1))]) == {
        1: (0, 0, None, none, none), 2: (0, 0, None, none, none)
    }
    large = _backtest(spark, [(i, None, Decimal(i), None) for i in range(1000)])
    assert len(large) == 1000
    assert large[0] == (3, 1, Decimal("33.3333"), all_, all_)
    assert large[5] == (2, 0, none, none, none) and large[8] == (0, 0, None, none, none)


def test_shares_of_sums_with_cents(spark):
    rows = [("TRANSFER", "a", 1, Decimal("1.00"), 1, 1), ("CASH_OUT", "a", 1, Decimal("0.40"), 1, 1)]
    names = "type_name string, amount_bucket string, amount_bucket_sort_order int, fraud_amount decimal(28,2), fraud_transactions long, total_transactions long"
    frame = spark.createDataFrame(rows, names)
    assert [r["fraud_dollar_share_pct"] for r in segments.segment_shares(frame).orderBy("type_name").collect()] == [Decimal("28.5714"), Decimal("71.4286")]
    assert [r["cumulative_share_pct"] for r in segments.fraud_concentration(frame).orderBy("position").collect()] == [Decimal("71.4286"), Decimal("100.0000")]


def test_cash_in_pays_into_the_senders_account(spark):
    names = "type_name string, amount int, old_balance_orig int, new_balance_orig int, old_balance_dest int, new_balance_dest int, is_fraud boolean"
    rows = [(t, 10, 50, 60 if t == "CASH_IN" else 40, 20, 10 if t == "CASH_IN" else 30, False) for t in ("CASH_IN", "TRANSFER", "DEBIT")]
    found = patterns.balance_consistency_by_type(spark.createDataFrame(rows, names)).collect()
    assert [(r["orig_mismatch_rows"], r["dest_mismatch_rows"]) for r in found] == [(0, 0)] * 3


def test_rule_order_equals_turns_over_all_rows(spark):
    random = Random(3)
    types = ["TRANSFER", "CASH_OUT", "DEBIT"]
    rows = [(random.choice(types), Decimal(random.randrange(20)), random.random() < 0.3) for _ in range(200)]
    bound = lambda: random.choice([None, Decimal(random.randrange(20))])
    catalog = [(i, random.choice([None, *types]), bound(), bound()) for i in range(12)]

    def matches(rule, row):
        _, name, least, below = rule
        return name in (None, row[0]) and (least is None or row[1] >= least) and (below is None or row[1] < below)

    expected, left, rest = [], rows, list(catalog)
    while True:
        turns = []
        for rule in rest:
            new = [r for r in left if matches(rule, r)]
            hits = [r[1] for r in new if r[2]]
            if hits:
                turns.append((Fraction(len(hits), len(new)), len(hits), -rule[0], len(new), sum(hits)))
        if not turns:
            break
        _, hits, rule_id, new, amount = max(turns)
        expected.append((-rule_id, new, hits, amount))
        left = [r for r in left if not matches(catalog[-rule_id], r)]
        rest.remove(catalog[-rule_id])
    found = rules.review_rule_order(spark.createDataFrame(rows, ROWS), spark.createDataFrame(catalog, RULES)).collect()
    assert [tuple(r)[1:5] for r in found] == expected and len(expected) > 2
    assert found[-1]["cumulative_rows"] == sum(e[1] for e in expected)
    assert rules.review_rule_order(spark.createDataFrame([], ROWS), spark.createDataFrame(catalog, RULES)).isEmpty()
