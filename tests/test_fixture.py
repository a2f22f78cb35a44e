"""Hand-worked values on a ten-row feed covering bucket edges, half-cent averages, every
label/flag pair, repeated receivers, gaps in step and receive-only accounts.

The rows are made up for the test; expected values were worked out by hand with exact
decimal arithmetic.
"""

from decimal import Decimal

import pytest

from txnrisk.operators import overview, sampling, segments, star, velocity
from txnrisk.schema import CANONICAL_SCHEMA

D = Decimal

# (step, type, amount, sender, receiver, is_fraud, is_flagged)
ROWS = [
    (1, "PAYMENT", "999.99", "C1", "M1", False, False),
    (1, "TRANSFER", "1000.00", "C1", "C2", False, False),
    (4, "TRANSFER", "10000.50", "C1", "C2", False, True),
    (4, "CASH_OUT", "1000000.00", "C2", "C3", True, False),
    (5, "TRANSFER", "10000000.00", "C4", "C2", True, True),
    (5, "DEBIT", "0.00", "C5", "C3", False, False),
    (5, "CASH_IN", "100000.00", "C5", "C1", False, False),
    (7, "PAYMENT", "3.10", "C6", "M1", False, False),
    (7, "CASH_OUT", "1000000.01", "C7", "C3", True, False),
    (7, "CASH_OUT", "2000000.00", "C2", "C3", False, False),
]


@pytest.fixture(scope="module")
def txns(spark):
    data = [
        (i + 1, s, t, D(a), o, D(0), D(0), d, D(0), D(0), f, g)
        for i, (s, t, a, o, d, f, g) in enumerate(ROWS)
    ]
    return spark.createDataFrame(data, CANONICAL_SCHEMA).repartition(3)


def test_hourly_summary(txns):
    got = {r.step: r for r in overview.hourly_summary(txns).collect()}
    assert sorted(got) == [1, 4, 5, 7]
    assert got[1].fraud_amount is None and got[1].avg_amount == D("1000.00")
    assert (got[4].fraud_rate_pct, got[4].avg_amount, got[4].flagged_fraud_count) == (D("50.0000"), D("505000.25"), 1)
    assert (got[4].false_positive_flags, got[4].missed_fraud_count) == (1, 1)
    assert (got[5].fraud_rate_pct, got[5].avg_amount) == (D("33.3333"), D("3366666.67"))
    assert (got[7].total_amount, got[7].avg_amount, got[7].missed_fraud_count) == (D("3000003.11"), D("1000001.04"), 1)


def test_kpis_and_flag(txns):
    k = overview.overview_kpis(overview.hourly_summary(txns)).first()
    assert (k.total_transactions, k.total_fraud_transactions, k.overall_fraud_rate_pct) == (10, 3, D("30.0000"))
    assert (k.total_amount, k.total_fraud_amount) == (D("14112003.60"), D("12000000.01"))
    f = overview.flag_performance(txns).first()
    assert (f.total_flagged, f.false_positives, f.missed_fraud, f.pct_fraud_missed_by_rule) == (2, 1, 2, D("66.67"))


def test_segments(txns):
    seg = {(r.type_name, r.amount_bucket): r for r in segments.segment_rates(txns).collect()}
    assert len(seg) == 7
    big = seg[("CASH_OUT", "1M+")]
    assert (big.total_transactions, big.fraud_rate_pct, big.avg_amount) == (3, D("66.6667"), D("1333333.34"))
    # Half-up, not half-even: (999.99 + 3.10) / 2 = 501.545.
    assert seg[("PAYMENT", "0-1K")].avg_amount == D("501.55")
    assert seg[("TRANSFER", "1K-10K")].total_transactions == 1


def test_velocity(txns):
    prof = {r.account_id: r for r in velocity.sender_profiles(txns).collect()}
    assert sorted(prof) == ["C1", "C2", "C4", "C5", "C6", "C7"]
    c1, c2, c5 = prof["C1"], prof["C2"], prof["C5"]
    assert (c1.total_transactions, c1.distinct_counterparties, c1.total_amount_sent, c1.avg_amount_sent) == (3, 2, D("12000.49"), D("4000.16"))
    assert (c1.active_step_span, c1.avg_transactions_per_step) == (3, D("1.0000"))
    assert (c2.active_step_span, c2.avg_transactions_per_step) == (3, D("0.6667"))
    assert (c5.active_step_span, c5.avg_transactions_per_step) == (0, D("2.0000"))
    top = [r.account_id for r in velocity.top_fraud_accounts(velocity.sender_profiles(txns)).collect()]
    assert top == ["C4", "C2", "C7"]


def test_account_keys_first_seen(txns):
    dim = {r.account_id: r.account_key for r in star.build_account_dimension(txns).collect()}
    assert [a for a, _ in sorted(dim.items(), key=lambda kv: kv[1])] == ["C1", "M1", "C2", "C3", "C4", "C5", "C6", "C7"]
    assert sorted(dim.values()) == list(range(1, 9))


def test_lookup_outcomes(spark, txns):
    # Typed look-ups are made up for the test, with the padding analysts leave.
    req = spark.createDataFrame([(1, " C1\t"), (2, "M1"), (3, "C3 "), (4, "C9"), (5, None), (6, "  ")], "request_id long, account_id string")
    out = {r.request_id: r.status for r in velocity.account_lookup(req, velocity.sender_profiles(txns), star.classify_accounts(txns)).collect()}
    assert out == {1: "found", 2: "no_outbound", 3: "no_outbound", 4: "unknown", 5: "unknown", 6: "unknown"}


HASH_VECTORS = [
    ("C1", "M1", 1, "999.99", 3428908012),
    ("C1", "C2", 1, "1000.00", 3649155399),
    ("C5", "C3", 5, "0.00", 2691083664),
    ("C5", "C1", 5, "100000.00", 519902275),
    ("C6", "M1", 7, "3.10", 362458057),
    ("C27", "C2", 5, "10000000.00", 328400086),
]


def test_hash_vectors_and_sample(spark):
    data = [(i, s, "PAYMENT", D(a), o, D(0), D(0), d, D(0), D(0), False, False) for i, (o, d, s, a, _) in enumerate(HASH_VECTORS)]
    df = spark.createDataFrame(data, CANONICAL_SCHEMA)
    got = {r.source_row_id: r.sample_hash for r in sampling.sample_hashes(df).collect()}
    assert [got[i] for i in range(len(HASH_VECTORS))] == [h for *_, h in HASH_VECTORS]
    kept = {r.source_row_id for r in sampling.stratified_sample(df).collect()}
    assert kept == {3, 4, 5}


def test_sample_keeps_fraud_and_rows_four_five_seven_eight_nine(txns):
    kept = sorted(r.source_row_id for r in sampling.stratified_sample(txns).collect())
    assert kept == [4, 5, 7, 8, 9]


def test_risk_tiers(spark):
    rates = spark.createDataFrame([(D(x),) for x in ["0", "0.9999", "1", "10", "50", "100"]] + [(None,)], "fraud_rate_pct decimal(18,4)")
    tiers = [r.t for r in rates.select(segments.risk_tier(rates.fraud_rate_pct).alias("t")).collect()]
    assert tiers == ["none", "low", "moderate", "high", "extreme", "extreme", "none"]


def test_kpis_on_no_hours(txns):
    k = overview.overview_kpis(overview.hourly_summary(txns.limit(0))).first()
    assert (k.overall_fraud_rate_pct, k.total_fraud_amount) == (D("0.0000"), D("0.00"))
    assert k.total_transactions is None and k.step_range_min is None and k.total_amount is None


def test_volume_floor_is_inclusive(spark):
    # Two made-up segments: 49 rows at 100% fraud, 50 rows at 2% fraud.
    rows = [(i, 1, "TRANSFER", D("5.00"), "C1", D(0), D(0), "C2", D(0), D(0), True, False) for i in range(49)]
    rows += [(100 + i, 1, "CASH_OUT", D("5.00"), "C1", D(0), D(0), "C2", D(0), D(0), i == 0, False) for i in range(50)]
    seg = segments.segment_rates(spark.createDataFrame(rows, CANONICAL_SCHEMA))
    top = segments.top_risk_segments(seg).collect()
    assert [(r.type_name, r.total_transactions) for r in top] == [("CASH_OUT", 50)]


def test_average_rounds_once(spark):
    # One amount of 50.00 among 10,001 rows: the exact mean 0.0049995 rounds to 0.00.
    rows = [(i, 1, "PAYMENT", D("50.00") if i == 0 else D("0.00"), "C1", D(0), D(0), "M1", D(0), D(0), False, False) for i in range(10001)]
    hourly = overview.hourly_summary(spark.createDataFrame(rows, CANONICAL_SCHEMA)).first()
    assert hourly.avg_amount == D("0.00") and hourly.total_amount == D("50.00")
