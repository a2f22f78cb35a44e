"""Laws that tie the operators together, checked on whole tables."""

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import overview, sampling, segments, star, validation, velocity
from txnrisk.sources import feed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def canonical(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    return validation.validate_feed(feed.read_feed_file(spark, folder), feed.read_txn_raw(spark, folder)).cache()


def _totals(df, n="total_transactions", amt="total_amount"):
    r = df.agg(F.sum(n).alias("n"), F.sum(amt).alias("a")).first()
    return r.n, r.a


def test_aggregates_agree(canonical):
    hourly = _totals(overview.hourly_summary(canonical))
    assert hourly == _totals(segments.segment_rates(canonical))
    assert hourly == _totals(velocity.sender_profiles(canonical), amt="total_amount_sent")
    assert hourly == _totals(velocity.inbound_account_profile(canonical), "total_received", "total_amount_received")
    assert hourly[0] == canonical.count()


def test_rollup_levels_sum_up(canonical):
    r = segments.segment_rollup(canonical)
    seg = r.filter("level = 'segment'").groupBy("type_name").agg(F.sum("total_transactions").alias("n"), F.sum("total_amount").alias("a"))
    typ = r.filter("level = 'type'").select("type_name", F.col("total_transactions").alias("n"), F.col("total_amount").alias("a"))
    assert sorted(map(tuple, seg.collect())) == sorted(map(tuple, typ.collect()))
    everything = r.filter("level = 'all'").collect()
    assert len(everything) == 1 and everything[0].total_transactions == canonical.count()


def test_flag_identity(canonical):
    f = overview.flag_performance(canonical).first()
    assert f.total_flagged - f.false_positives + f.missed_fraud == f.total_actual_fraud
    c = overview.flag_precision_recall(canonical).first()
    assert c.true_positives + c.false_positives + c.false_negatives + c.true_negatives == canonical.count()


def test_sample_is_monotone_and_keeps_all_fraud(canonical):
    low = sampling.stratified_sample(canonical, 0.05).select("source_row_id")
    high = sampling.stratified_sample(canonical, 0.3).select("source_row_id")
    assert low.join(high, "source_row_id", "left_anti").isEmpty()
    kept_fraud = sampling.stratified_sample(canonical, 0.05).filter("is_fraud").count()
    assert kept_fraud == canonical.filter("is_fraud").count()
    assert sampling.stratified_sample(canonical, 1.0).count() == canonical.count()


def test_transaction_keys_are_dense_in_source_order(canonical):
    keyed = star.assign_transaction_keys(sampling.stratified_sample(canonical)).select("source_row_id", "transaction_key")
    rows = sorted((r.source_row_id, r.transaction_key) for r in keyed.collect())
    assert [k for _, k in rows] == list(range(1, len(rows) + 1))


def test_grid_has_twenty_five_cells(canonical):
    grid = segments.segment_grid(segments.segment_rates(canonical))
    assert grid.count() == 25
    assert grid.filter("present").count() == segments.segment_rates(canonical).count()


def test_rollup_has_a_grand_total_on_empty_input(canonical):
    empty = segments.segment_rollup(canonical.limit(0)).collect()
    assert [(r.level, r.total_transactions, r.fraud_rate_pct, r.avg_amount) for r in empty] == [("all", 0, 0, None)]
