"""Graph results against brute force; estimates against their stated error bounds."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnrisk.operators import graph, model, validation, velocity
from txnrisk.sources import feed


@pytest.fixture(scope="module")
def canonical(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    return validation.validate_feed(feed.read_feed_file(spark, folder), feed.read_txn_raw(spark, folder)).cache()


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(canonical):
    pairs = [(r.orig_account_id, r.dest_account_id) for r in canonical.select("orig_account_id", "dest_account_id").collect()]
    roots = _union_find(pairs)
    # Roots are the smallest member because the smaller root always wins a union.
    got = {r.account_id: r for r in graph.account_components(canonical).collect()}
    assert set(got) == set(roots)
    assert all(got[a].component_id == roots[a] for a in roots)
    sizes = pd.Series(roots).value_counts()
    assert all(got[a].component_size == sizes[roots[a]] for a in roots)
    fraud = canonical.filter("is_fraud").groupBy("orig_account_id").count().collect()
    per_comp = {}
    for r in fraud:
        per_comp[roots[r.orig_account_id]] = per_comp.get(roots[r.orig_account_id], 0) + r["count"]
    assert all(got[a].component_fraud_rows == per_comp.get(roots[a], 0) for a in roots)


@pytest.mark.parametrize("splittable", [0, graph.SPLITTABLE_EDGES])
def test_components_of_a_chain_and_a_self_loop(spark, monkeypatch, splittable):
    monkeypatch.setattr(graph, "SPLITTABLE_EDGES", splittable)
    # A made-up path longer than one round can collapse, plus a self-transfer.
    edges = spark.createDataFrame([("C5", "C4"), ("C4", "C3"), ("C3", "C2"), ("C2", "C1"), ("M9", "M9")], "a string, b string")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    got = {r.node: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert got == {"C1": "C1", "C2": "C1", "C3": "C1", "C4": "C1", "C5": "C1", "M9": "M9"}


def test_approx_counterparties_within_bounds(canonical):
    exact = {r.account_id: r.distinct_counterparties for r in velocity.sender_profiles(canonical).collect()}
    approx = {r.account_id: r for r in velocity.approx_distinct_counterparties(canonical).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[a].approx_counterparties - d) / d for a, d in exact.items()]
    assert max(errors) <= 0.2
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    assert min(r.approx_counterparties for r in approx.values()) >= 1


def test_approx_senders_within_bounds(canonical):
    exact = {r.step: r["d"] for r in canonical.groupBy("step").agg(F.count_distinct("orig_account_id").alias("d")).collect()}
    approx = {r.step: r.approx_senders for r in velocity.approx_active_senders_by_step(canonical).collect()}
    errors = [abs(approx[s] - d) / d for s, d in exact.items()]
    assert max(errors) <= 0.1 and sum(e <= 0.02 for e in errors) >= 0.99 * len(errors)


def test_classifier_ranks_held_out_fraud(canonical):
    scored = model.train_fraud_classifier(canonical).toPandas()
    held = model.split_holdout(canonical)[1].count()
    assert len(scored) == held
    assert scored.fraud_score.between(0, 1).all()
    ranks = scored.fraud_score.rank()
    pos = scored.is_fraud.sum()
    neg = len(scored) - pos
    auc = (ranks[scored.is_fraud].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.9


def test_training_rows_are_dealt_into_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(model, "ROWS_PER_PARTITION", 500)
    rows = spark.range(5000).withColumnRenamed("id", "source_row_id").coalesce(1)
    sizes = model.in_small_partitions(rows).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 5000
    assert max(r["count"] for r in sizes) < 1000
