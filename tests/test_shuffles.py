"""How much loads, refreshes and feature tables move between tasks, and that their results stay exact."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from txnrisk.functions import round_ratio
from txnrisk.operators import patterns, quality, star
from txnrisk.plans import load, refresh, star_store
from txnrisk.runtime import checkpoint
from txnrisk.schema import CANONICAL_SCHEMA, FACT_SCHEMA


@pytest.fixture
def no_broadcast(spark):
    """Joins as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows of a few accounts that send and receive in the same hours.
    values = [
        (i, 1 + i % 40, "TRANSFER", Decimal(i), f"C{i % 7}", Decimal(5), Decimal(i % 2), f"C{i % 11}", Decimal(0), Decimal(0), i % 50 == 0, False)
        for i in range(600)
    ]
    return checkpoint(spark.createDataFrame(values, CANONICAL_SCHEMA))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffled(df, key):
    """What lies right below the shuffles by ``key``: the columns that they move."""
    lines = _plan(df).splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if f"Exchange hashpartitioning({key}" in line]


def test_rows_are_numbered_where_they_lie(spark):
    ids = [*range(-70, 3), *range(60, 700, 3), 1023, 1024, 5_000_000_000]
    stored = checkpoint(spark.createDataFrame([(i,) for i in ids], "id long").repartition(5))
    numbered = star.dense_number(stored, "id", "key", start=4, materialize=False)
    assert [r.key for r in numbered.orderBy("id").collect()] == list(range(4, 4 + len(ids)))
    assert "row_number" not in _plan(numbered)


def test_repeated_values_get_keys_of_their_own(spark):
    stored = checkpoint(spark.createDataFrame([(i // 2,) for i in range(100)], "id long"))
    numbered = star.dense_number(stored, "id", "key", materialize=False).orderBy("key").collect()
    assert [(r.id, r.key) for r in numbered] == [(i // 2, i + 1) for i in range(100)]


def test_fact_rows_are_shuffled_without_type_names(spark, rows, no_broadcast):
    accounts = checkpoint(star.build_account_dimension(rows))
    fact = star.build_fact_transactions(star.assign_transaction_keys(rows), accounts, star.seed_transaction_types(spark))
    moved = _shuffled(fact, "orig_account_id")
    assert moved and not any("type_name" in columns for columns in moved)
    assert fact.count() == 600


def test_profiles_are_sorted_without_another_shuffle(spark):
    profiles = spark.range(1000).selectExpr("concat('C', id) AS account_id", "id AS total_transactions")
    assert "rangepartitioning" not in _plan(refresh.by_account(profiles))


def test_facts_are_stored_compactly(spark, tmp_path):
    path = star_store.write_part(spark.createDataFrame([], FACT_SCHEMA), str(tmp_path), "fact_transactions", "a")
    files = spark.read.parquet(path).inputFiles()
    assert files and all(".zstd." in file for file in files)


def test_features_are_joined_without_balances(rows, no_broadcast):
    features = patterns.fraud_feature_table(rows, 3)
    moved = [columns for key in ("orig_account_id", "dest_account_id") for columns in _shuffled(features, key)]
    assert any("drains_sender" in columns for columns in moved)
    values = rows.collect()
    for got in features.filter(F.col("source_row_id") % 37 == 0).collect():
        row = values[[r.source_row_id for r in values].index(got.source_row_id)]
        window = [r for r in values if row.step - 3 <= r.step < row.step]
        sent = [r.amount for r in window if r.orig_account_id == row.orig_account_id]
        received = [r.amount for r in window if r.dest_account_id == row.orig_account_id]
        inbound = [r.amount for r in window if r.dest_account_id == row.dest_account_id]
        assert got[1:7] == (len(sent), sum(sent), len(received), sum(received), len(inbound), sum(inbound))


def test_all_tasks_can_read_the_staged_rows_of_one_file(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(load.STAGED_ROWS_OPTIONS, "parquet.block.size", 64 << 10)  # as many groups as a large load has
    staged = load._stage(spark.range(200_000).selectExpr("hash(id) AS h").coalesce(1), str(tmp_path), "a", "kept")
    (file,) = staged.inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).num_row_groups > 4


def test_unresolved_keys_are_counted_by_side(spark):
    keys = "orig_account_key long, dest_account_key long, transaction_type_key smallint"
    fact = spark.createDataFrame([(1, 2, 1), (9, 2, 1), (9, 9, 7), (2, None, 1)], keys)
    accounts = spark.createDataFrame([(1,), (2,)], "account_key long")
    types = spark.createDataFrame([(1,)], "transaction_type_key smallint")
    found = quality.unresolved_fact_rows(fact, accounts, types)
    assert found == {"orig_account_key": 2, "dest_account_key": 2, "transaction_type_key": 1}
    assert not any(quality.unresolved_fact_rows(fact.limit(0), accounts, types).values())


def test_ratios_by_longs_equal_those_by_decimals(spark):
    # Halves, negative amounts, and amounts and counts on both sides of what a long can hold.
    amounts = ["0.01", "-0.01", "0.03", "12345.67", "9999999999999999.99", "-9999999999999999.99", "10000000000000000.00", None]
    counts = [1, 2, 3, 7, 10**12, 10**18 - 1, 10**18, None]
    rows = spark.createDataFrame([(a and Decimal(a), n) for a in amounts for n in counts], "a decimal(28,2), n long")
    by_decimals, by_longs = (round_ratio(F.col("a"), F.col("n"), 2, precision=28, places=p) for p in (None, 2))
    assert rows.filter(~by_decimals.eqNullSafe(by_longs)).count() == 0
    averages = rows.select(by_longs.alias("avg")).limit(2).collect()
    assert [r.avg for r in averages] == [Decimal("0.01"), Decimal("0.01")]  # 0.01 / 2 is half a cent
