"""Validation laws on the odd-row copy, and physical-plan properties that matter at scale."""

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import validation
from txnrisk.plans import jobs
from txnrisk.sources import feed


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    folder = f"{data_dir}/odd"
    return folder, feed.read_feed_file(spark, folder), feed.read_txn_raw(spark, folder)


def test_canonical_and_quarantine_partition_the_feed(odd):
    _, feed_file, txn_raw = odd
    good = validation.validate_feed(feed_file, txn_raw).select(F.col("source_row_id").alias("row_no"))
    bad = validation.rejected_rows(feed_file, txn_raw).select("row_no")
    assert good.unionByName(bad).groupBy("row_no").count().filter("count != 1").isEmpty()
    assert good.count() + bad.count() == txn_raw.count()


def test_every_reason_is_known(odd):
    _, feed_file, txn_raw = odd
    reasons = {r.reason for r in validation.rejected_rows(feed_file, txn_raw).select("reason").distinct().collect()}
    assert reasons <= set(validation.REJECT_REASONS)
    assert {"file_header", "step", "type", "amount", "orig_account"} <= reasons


def test_header_audit_is_exact(spark):
    # Header lines made up for the test: exact, re-cased, with a byte-order mark, trailing space.
    good = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
    files = spark.createDataFrame(
        [(1, "a", good, 1), (2, "b", good.upper(), 1), (3, "c", "﻿" + good, 1), (4, "d", good + " ", 1), (5, "a", good, 2)],
        "file_id long, file_name string, header string, t long",
    ).withColumn("received_at", F.timestamp_seconds("t"))
    got = {r.file_id: (r.header_ok, r.first_delivery, r.accepted) for r in validation.audit_file_headers(files).collect()}
    assert got == {1: (True, True, True), 2: (False, True, False), 3: (False, True, False), 4: (False, True, False), 5: (True, False, False)}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["hourly_summary", "segment_rates", "account_velocity", "rule_backtest", "fan_in_then_cash_out", "amount_outlier_for_account"])
def test_no_python_in_hot_path(spark, odd, name):
    folder = odd[0]
    plan = _plan(getattr(jobs, name)(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, odd):
    folder = odd[0]
    df = jobs.hourly(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    feed_scan = [line for line in plan.splitlines() if "feed_file" in line and "ReadSchema" in line]
    assert feed_scan and all("comment" not in line and "size_bytes" not in line for line in feed_scan)


LARGE_DATA_JOBS = [
    "account_velocity",
    "build_fact_transactions",
    "late_rows_by_file",
    "amount_outlier_for_account",
    "fan_in_then_cash_out",
    "inbound_account_profile",
    "account_lookup",
    "hourly_summary",
    "transfer_cash_out_chains",
]


@pytest.mark.parametrize("name", LARGE_DATA_JOBS)
def test_single_task_steps_only_see_block_summaries(spark, odd, name):
    """A single-partition exchange may only gather per-block summaries (at most 2^20 rows)."""
    lines = _plan(getattr(jobs, name)(spark, odd[0])).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_blk" in lines[i + 1], lines[i + 1]
