"""Refreshing the stored aggregates from changes only, over the odd-row table copy."""

import tempfile

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import receivers, validation, velocity
from txnrisk.plans import changes, dashboard, jobs, load, refresh, star_store
from txnrisk.sources import feed


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    return feed.read_feed_file(spark, folder), feed.read_txn_raw(spark, folder)


def test_refresh_reads_new_loads_only_and_equals_a_full_one(spark, tables, monkeypatch):
    feed_file, txn_raw = tables
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = feed_file.agg(F.expr("cast(percentile(file_id, 0.5) as bigint)")).first()[0]
    read_fact, asked = star_store.read_fact, []

    def watched(spark, root, loads=None):
        asked.append(loads)
        return read_fact(spark, root, loads)

    for part in (F.col("file_id") <= half, F.col("file_id") > half):
        load.incremental_star_load(spark, feed_file, txn_raw, f"{root}/star", feed_file.filter(part).select("file_id"), rate=1.0)
        monkeypatch.setattr(star_store, "read_fact", watched)
        asked.clear()
        for name in refresh.REFRESH_ORDER:
            changes.refresh_from_changes(spark, f"{root}/star", f"{root}/changed", name)
        monkeypatch.undo()
        assert [len(loads) for loads in asked] == [1, 1, 1]
    for name in refresh.REFRESH_ORDER:
        newest = changes.refresh_from_changes(spark, f"{root}/star", f"{root}/changed", name)
        assert newest.endswith("v=0002")  # without new loads nothing is written
        refresh.refresh_aggregate(spark, f"{root}/star", f"{root}/whole", name)
        changed, whole = (refresh.read_aggregate(spark, f"{root}/{out}", name) for out in ("changed", "whole"))
        assert changed.schema == whole.schema and _rows(changed) == _rows(whole)

    # A refresh that stopped before its last step is neither read nor counted.
    spark.range(1).write.parquet(f"{root}/changed/_receivers/v=0003")
    load.load_star_schema(spark, feed_file, txn_raw, f"{root}/star", rate=0.5, reset=True)
    newest = changes.refresh_from_changes(spark, f"{root}/star", f"{root}/changed", "velocity")
    assert newest.endswith("v=0004")
    refresh.refresh_aggregate(spark, f"{root}/star", f"{root}/whole", "velocity")
    assert _rows(spark.read.parquet(newest)) == _rows(refresh.read_aggregate(spark, f"{root}/whole", "velocity"))


def test_profiles_over_any_hours_need_no_transactions(spark, tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fact = load.load_star_schema(spark, *tables, root, rate=1.0)
    parts, accounts = receivers.hourly_sender_parts(fact).cache(), star_store.read_accounts(spark, root)
    canonical = validation.validate_feed(*tables)
    for first, last in ((None, None), (100, 200), (300, 300), (9_000, None)):
        rows = canonical.filter(F.col("step").between(first or 0, last or 10_000))
        assert _rows(receivers.profiles_between(parts, accounts, first, last)) == _rows(velocity.account_velocity(rows, accounts))


def test_append_never_reads_earlier_facts(spark, tables):
    feed_file, txn_raw = tables
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = feed_file.agg(F.min("file_id")).first()[0]
    load.incremental_star_load(spark, feed_file, txn_raw, root, feed_file.filter(F.col("file_id") <= first + 3).select("file_id"))
    loaded = star_store.committed_ids(spark, root)
    # Rows that cannot be read as facts stand in for the earlier part, so that any use of it fails.
    spark.range(1).selectExpr("'x' AS amount").write.mode("overwrite").parquet(f"{root}/fact_transactions/load={loaded[0]}")
    load.incremental_star_load(spark, feed_file, txn_raw, root, feed_file.select("file_id"))
    new = [i for i in star_store.committed_ids(spark, root) if i not in loaded]
    assert star_store.read_fact(spark, root, new).count() > 0


def test_a_lookup_reads_few_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(refresh.ACCOUNT_TABLE_OPTIONS, "parquet.block.size", 64 << 10)  # as many groups as a large table has
    profiles = spark.range(200_000).selectExpr("concat('C', id * 7919 % 1000003) AS account_id", "id AS total_transactions")
    path = refresh.publish_version(refresh.by_account(profiles), str(tmp_path / "agg_velocity"), 1)
    asked = [f"C{i * 7919 % 1000003}" for i in range(0, 200_000, 20_000)]
    found = spark.read.parquet(path).filter(F.col("account_id").isin(asked))
    assert len(found.collect()) == len(asked)
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 40_000


def test_refresh_in_place_leaves_one_version(spark, tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    load.load_star_schema(spark, *tables, root, rate=1.0)
    table = f"{root}/warehouse/agg_hourly"
    spark.range(1).write.parquet(f"{table}/v=0001")  # of an earlier run: not ours to delete
    for _ in range(2):
        refresh.refresh_aggregate(spark, root, f"{root}/warehouse", "hourly", keep_previous=False)
    assert refresh.version_numbers(spark, table) == [1, 3]
    assert refresh.read_aggregate(spark, f"{root}/warehouse", "hourly").count() > 1


def test_dashboard_reads_of_stored_tables_equal_those_of_the_feed(spark, data_dir, tables):
    root, requests = tempfile.mkdtemp(prefix="run-", dir="/tmp"), feed.read_lookup_requests(spark, f"{data_dir}/odd")
    load.load_star_schema(spark, *tables, root, rate=1.0)
    for name in refresh.REFRESH_ORDER:
        refresh.refresh_aggregate(spark, root, f"{root}/warehouse", name)
    stored = {
        jobs.overview_kpis: dashboard.stored_kpis(spark, f"{root}/warehouse"),
        jobs.filter_segments: dashboard.stored_segments(spark, f"{root}/warehouse"),
        jobs.account_lookup: dashboard.stored_lookup(spark, root, f"{root}/warehouse", requests),
    }
    for job, read in stored.items():
        assert not any("txn_raw" in file for file in read.inputFiles())
        assert _rows(read) == _rows(job(spark, f"{data_dir}/odd"))
