"""Laws of the star-schema loads over the odd-row table copy."""

import tempfile

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import quality, sampling, star, validation
from txnrisk.plans import load, refresh, star_store
from txnrisk.sources import feed


def _new_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/star"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    return feed.read_feed_file(spark, folder), feed.read_txn_raw(spark, folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_equals_full_load(spark, tables):
    feed_file, txn_raw = tables
    full = load.load_star_schema(spark, feed_file, txn_raw, _new_root())
    root = _new_root()
    inc = load.load_in_batches(spark, feed_file, txn_raw, root, batches=3, rerun_each=True)
    assert _rows(inc) == _rows(full)
    assert inc.count() > 0


def test_loads_record_their_statistics(spark, tables):
    feed_file, txn_raw = tables
    root = _new_root()
    assert _rows(load.recorded_load_stats(spark, root)) == [(0, 0, 0, 0)]
    load.load_in_batches(spark, feed_file, txn_raw, root, batches=2, rerun_each=True, rate=0.5)
    expected = _rows(sampling.load_stats(validation.validate_feed(feed_file, txn_raw), 0.5))
    assert _rows(load.recorded_load_stats(spark, root)) == expected
    load.load_star_schema(spark, feed_file, txn_raw, root, rate=0.5, reset=True)
    assert _rows(load.recorded_load_stats(spark, root)) == expected


def test_stopped_load_leaves_no_duplicates(spark, tables):
    feed_file, txn_raw = tables
    root = _new_root()
    first = feed_file.filter(F.col("file_id") <= 4).select("file_id")
    load.incremental_star_load(spark, feed_file, txn_raw, root, first)
    # A run that stopped after writing its parts but before its commit record.
    ghost = star_store.new_load_id()
    star_store.write_part(star_store.read_fact(spark, root), root, "fact_transactions", ghost)
    star_store.write_part(star_store.read_accounts(spark, root), root, "dim_account", ghost)
    fact = load.load_in_batches(spark, feed_file, txn_raw, root, batches=2, rerun_each=False)
    assert fact.count() == fact.select("transaction_key").distinct().count()
    full = load.load_star_schema(spark, feed_file, txn_raw, _new_root())
    assert _rows(fact) == _rows(full)


def test_second_load_refused_and_reset_replaces(spark, tables):
    feed_file, txn_raw = tables
    root = _new_root()
    first = load.load_star_schema(spark, feed_file, txn_raw, root)
    n = first.count()
    with pytest.raises(load.LoadRefused):
        load.load_star_schema(spark, feed_file, txn_raw, root)
    again = load.load_star_schema(spark, feed_file, txn_raw, root, reset=True)
    assert again.count() == n
    assert star_store.read_types(spark, root).count() == 5
    report = quality.verify_load(again, star_store.read_accounts(spark, root), star_store.read_types(spark, root), n + 1).first()
    assert report.status == "warn" and report.orphan_orig_rows == 0


def test_fact_joins_back_to_kept_rows(spark, tables):
    feed_file, txn_raw = tables
    root = _new_root()
    fact = load.load_star_schema(spark, feed_file, txn_raw, root, rate=1.0)
    back = star.fact_as_canonical(fact, star_store.read_accounts(spark, root), star_store.read_types(spark, root)).drop("transaction_key")
    canonical = validation.validate_feed(feed_file, txn_raw).drop("source_row_id")
    assert _rows(back) == _rows(canonical)


def test_removed_account_is_an_orphan(spark, tables):
    feed_file, txn_raw = tables
    root = _new_root()
    fact = load.load_star_schema(spark, feed_file, txn_raw, root)
    accounts = star_store.read_accounts(spark, root)
    victim = fact.groupBy("orig_account_key").count().orderBy(F.desc("count"), "orig_account_key").first()
    trimmed = accounts.filter(F.col("account_key") != victim.orig_account_key)
    got = quality.orphan_fact_rows(fact, trimmed).first()
    assert (got.orphan_rows, got.orphan_keys) == (victim["count"], 1)
    report = quality.verify_load(fact, trimmed, star_store.read_types(spark, root)).first()
    assert report.status == "fail"


def test_keys_do_not_depend_on_partitioning(spark, tables):
    feed_file, txn_raw = tables
    rows = validation.validate_feed(feed_file, txn_raw)
    a = _rows(star.build_account_dimension(rows.repartition(1)))
    b = _rows(star.build_account_dimension(rows.repartition(7, "dest_account_id")))
    assert a == b
    keys = [k for k, *_ in a]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_refresh_reports_each_aggregate_and_keeps_old_versions(spark, tables):
    feed_file, txn_raw = tables
    root = _new_root()
    load.load_star_schema(spark, feed_file, txn_raw, root, rate=1.0)
    out = root + "/warehouse"
    status = {r.aggregate: r for r in refresh.refresh_aggregates(spark, root, out, ["hourly", "bogus", "segment"]).collect()}
    assert status["hourly"].status == "ok" and status["segment"].status == "ok"
    assert status["bogus"].status == "failed" and status["bogus"].rows_written is None
    refresh.refresh_aggregate(spark, root, out, "hourly")
    assert refresh.version_numbers(spark, out + "/agg_hourly") == [1, 2]
    assert refresh.read_aggregate(spark, out, "hourly").count() == status["hourly"].rows_written


def test_unfinished_version_is_not_read(spark, tables):
    feed_file, txn_raw = tables
    root = _new_root()
    load.load_star_schema(spark, feed_file, txn_raw, root, rate=1.0)
    out = root + "/warehouse"
    refresh.refresh_aggregate(spark, root, out, "segment")
    # A later write that stopped before its commit: data files but no _SUCCESS marker.
    spark.range(3).write.parquet(out + "/agg_segment/v=0002/_temporary/attempt")
    assert refresh.latest_complete(spark, out + "/agg_segment").endswith("v=0001")
    assert refresh.read_aggregate(spark, out, "segment").count() > 0
    version, _ = refresh.refresh_aggregate(spark, root, out, "segment")
    assert version == 3 and refresh.latest_complete(spark, out + "/agg_segment").endswith("v=0003")


def test_refresh_without_previous_replaces_what_readers_see(spark, tables):
    feed_file, txn_raw = tables
    root = _new_root()
    load.load_star_schema(spark, feed_file, txn_raw, root, rate=1.0)
    out = root + "/warehouse"
    for _ in range(2):
        version, rows = refresh.refresh_aggregate(spark, root, out, "hourly", keep_previous=False)
        assert version is None and rows == refresh.read_aggregate(spark, out, "hourly").count() > 0
    assert refresh.latest_complete(spark, out + "/agg_hourly").endswith("v=0002")


def test_failed_load_keeps_the_earlier_star(spark, tables, monkeypatch):
    feed_file, txn_raw = tables
    root = _new_root()
    before = _rows(load.load_star_schema(spark, feed_file, txn_raw, root, rate=1.0))
    build = star.build_fact_transactions
    lost = lambda *args, **options: build(*args, **options).withColumn("dest_account_key", F.lit(-1).cast("long"))
    monkeypatch.setattr(star, "build_fact_transactions", lost)
    with pytest.raises(load.LoadVerificationFailed):
        load.load_star_schema(spark, feed_file, txn_raw, root, rate=1.0, reset=True)
    assert _rows(star_store.read_fact(spark, root)) == before


def test_missing_types_take_keys_after_the_largest(spark):
    existing = spark.createDataFrame([(1, "DEBIT")], "transaction_type_key smallint, type_name string")
    seeded = star.seed_transaction_types(spark, existing)
    assert _rows(seeded) == [(1, "DEBIT"), (2, "PAYMENT"), (3, "TRANSFER"), (4, "CASH_OUT"), (5, "CASH_IN")]
    assert _rows(star.seed_transaction_types(spark, seeded)) == _rows(seeded)


def test_files_without_kept_rows_are_recorded(spark, tables):
    feed_file, txn_raw = tables
    root = _new_root()
    load.incremental_star_load(spark, feed_file, txn_raw.filter("false"), root, feed_file.select("file_id"))
    accepted = validation.audit_file_headers(feed_file).filter("accepted").select("file_name")
    assert _rows(star_store.loaded_file_names(spark, root)) == _rows(accepted)
    assert load.incremental_star_load(spark, feed_file, txn_raw, root, feed_file.select("file_id")).isEmpty()
