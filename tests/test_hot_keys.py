"""A feed where one merchant receives a third of all rows: exact results, map-side combining."""

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnrisk import runtime
from txnrisk.operators import graph, velocity
from txnrisk.schema import CANONICAL_SCHEMA


@pytest.fixture(scope="module")
def hot(spark):
    # Made-up rows: every third row pays the same merchant; the rest spread over many accounts.
    rows = []
    for i in range(30000):
        dest = "M1" if i % 3 == 0 else f"C{900000 + i % 997}"
        rows.append((i, 1 + i % 743, "PAYMENT" if dest == "M1" else "TRANSFER", Decimal(f"{i % 5000}.{i % 100:02d}"),
                     f"C{i % 4001}", Decimal(0), Decimal(0), dest, Decimal(0), Decimal(0), i % 97 == 0, False))
    return spark.createDataFrame(rows, CANONICAL_SCHEMA).repartition(8)


def test_inbound_profile_is_exact_for_the_hot_merchant(hot):
    pdf = hot.toPandas()
    expected = pdf.groupby("dest_account_id").agg(
        n=("source_row_id", "size"), senders=("orig_account_id", "nunique"), total=("amount", "sum")
    )
    got = velocity.inbound_account_profile(hot).toPandas().set_index("account_id")
    assert got.loc["M1", "total_received"] == 10000
    assert (got["total_received"] == expected["n"].reindex(got.index)).all()
    assert (got["distinct_senders"] == expected["senders"].reindex(got.index)).all()
    assert (got["total_amount_received"] == expected["total"].reindex(got.index)).all()


def test_every_shuffle_is_preceded_by_a_partial_aggregate(hot):
    df = velocity.inbound_account_profile(hot)
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    aggregate_shuffles = [i for i in exchanges if "HashAggregate" in lines[i + 1]]
    # Both aggregation shuffles (per pair, then per account) move partial aggregates only.
    assert len(aggregate_shuffles) >= 2
    assert all("partial_" in lines[i + 1] for i in aggregate_shuffles)


def test_rows_of_a_busy_key_are_joined_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BUSY_KEYS", 10)
    # Made-up rows: half of them share key 0, key 7 has no partner, and the others spread.
    rows = spark.range(2000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50).alias("k"), "id")
    unique = runtime.checkpoint(rows.filter("k != 7").groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last")))
    got = runtime.join_with_unique(rows, unique, "k", "n", 2000)
    assert got.columns == ["k", "id", "last"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rows.join(unique.drop("n"), "k").collect()))
    assert runtime.join_with_unique(rows.filter("k = 0"), unique, "k", "n", 2000).count() == 1000


def test_components_around_a_busy_account(spark, monkeypatch):
    monkeypatch.setattr(graph, "SPLITTABLE_EDGES", 0)
    monkeypatch.setattr(runtime, "MAX_BUSY_KEYS", 10)
    # Made-up edges: a merchant paid by 300 accounts, which pay on in pairs, and a chain apart from them.
    edges = [(f"C{i}", "M1") for i in range(300)] + [(f"C{i}", f"D{i // 2}") for i in range(300)] + [(f"E{i}", f"E{i + 1}") for i in range(9)]
    frame = spark.createDataFrame(edges, "a string, b string")
    nodes = frame.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    got = {r.node: r.component for r in graph.connected_components(nodes, frame).collect()}
    assert got == {node: "E0" if node[0] == "E" else "C0" for edge in edges for node in edge}
