"""CSV readers round-trip the feed exactly; the findings run repeats its operators' results."""

import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import overview, sampling, segments, validation
from txnrisk.plans import findings
from txnrisk.schema import CSV_COLUMNS, EXPECTED_HEADER
from txnrisk.sources import csv_scan, feed, header_audit, table_scan


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    folder = f"{data_dir}/odd"
    return feed.read_feed_file(spark, folder), feed.read_txn_raw(spark, folder), feed.read_store_listing(spark, folder)


def test_csv_round_trip(spark, odd):
    _, txn_raw, _ = odd
    rows = txn_raw.filter(F.col("file_id") <= 3).select(*CSV_COLUMNS)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    rows.write.option("header", True).csv(folder)
    back = csv_scan(spark, folder).drop("source_file")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)


def test_header_audit_reads_first_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Two small exports made up for the test: one exact header, one re-cased.
    with open(f"{folder}/good.csv", "w") as f:
        f.write(EXPECTED_HEADER + "\n1,PAYMENT,1.00,C1,0,0,M1,0,0,0,0\n")
    with open(f"{folder}/bad.csv", "w") as f:
        f.write(EXPECTED_HEADER.replace("nameOrig", "NameOrig") + "\n1,PAYMENT,1.00,C1,0,0,M1,0,0,0,0\n")
    got = {r.file_path.rsplit("/", 1)[-1]: r.header_ok for r in header_audit(spark, folder).collect()}
    assert got == {"good.csv": True, "bad.csv": False}


def test_table_scan_reads_chosen_columns(spark, data_dir):
    df = table_scan(spark, f"{data_dir}/sf0.001", "rule_catalog.parquet", ["rule_id", "min_amount"])
    assert df.columns == ["rule_id", "min_amount"] and df.count() == 14


def test_findings_repeat_their_operators(spark, odd):
    feed_file, txn_raw, listing = odd
    sample = sampling.stratified_sample(validation.validate_feed(feed_file, txn_raw))
    out = findings.findings_run(sample, listing).collect()
    numbered = sorted({(r.result_number, r.result_set) for r in out})
    assert [name for _, name in numbered] == findings.RESULT_SETS
    by_set = {}
    for r in out:
        by_set.setdefault(r.result_set, []).append(json.loads(r.row_json))
    assert set(by_set) == set(findings.RESULT_SETS)
    comp = sampling.sample_composition(sample).first()
    assert by_set["sample_composition"][0]["total_rows"] == comp.total_rows
    assert Decimal(str(by_set["sample_composition"][0]["sample_fraud_rate_pct"])) == comp.sample_fraud_rate_pct
    assert len(by_set["fraud_by_type"]) == segments.fraud_by_type(sample).count()
    assert len(by_set["segments_by_rate"]) == segments.segment_rates(sample).count()
    hours = [h["step"] for h in sorted(by_set["top_fraud_hours"], key=lambda h: h["rank"])]
    assert hours == [r.step for r in overview.top_fraud_hours(overview.hourly_summary(sample)).collect()]
