"""The money-flow graph: connected components and hop distance from fraud senders.

Both are iterative joins over an edge table.  Each round's result is written as a table in
the shared work folder and read back, so the plan stays short and a lost executor recomputes
one round, not the whole history; a round's table is deleted once the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.runtime import checkpoint, discard, join_with_unique, stage

# From this number of edges on, the edges of one busy node can fill a task's memory.
SPLITTABLE_EDGES = 5_000_000


def money_edges(canonical: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) account pairs, one per sender-receiver pair."""
    return canonical.select(F.col("orig_account_id").alias("src"), F.col("dest_account_id").alias("dst")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _with_lowest(rows: DataFrame, lowest: DataFrame, edge_count: int) -> DataFrame:
    """``rows`` (u, v) with ``m``, the node that ``lowest`` names for u.

    In later rounds the centre of a large component holds most of all edges.
    """
    if edge_count < SPLITTABLE_EDGES:
        return rows.join(lowest.drop("degree"), "u")
    return join_with_unique(rows, lowest, "u", "degree", 2 * edge_count)


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Link every neighbour larger than a node to the smallest member of its neighbourhood."""
    adj = _both_ways(edges)
    low = adj.groupBy("u").agg(F.min("v").alias("_m"), F.count(F.lit(1)).alias("degree"))
    low = low.select("u", F.least("u", "_m").alias("m"), "degree")
    low = checkpoint(low) if edge_count >= SPLITTABLE_EDGES else low
    # Duplicates are left for the small-star round, which ends with one distinct.
    return _with_lowest(adj.filter(F.col("v") > F.col("u")), low, edge_count).select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    edges = checkpoint(edges) if edge_count >= SPLITTABLE_EDGES else edges
    smaller = _both_ways(edges).filter(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("degree"))
    low = checkpoint(low) if edge_count >= SPLITTABLE_EDGES else low
    leaves = _with_lowest(smaller, low, edge_count).select(F.col("v").alias("a"), F.col("m").alias("b")).filter(F.col("a") != F.col("b"))
    centres = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return leaves.unionByName(centres).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to its only centre and no centre is also a leaf.

    Star rounds keep every edge pointing from a larger to a smaller node and keep the
    components, so a star forest means each component is one star around its minimum.
    """
    leaves = edges.select(F.col("a").alias("node"), F.lit(1).alias("centres"), F.lit(False).alias("is_centre"))
    centres = edges.select(F.col("b").alias("node"), F.lit(0).alias("centres"), F.lit(True).alias("is_centre"))
    roles = leaves.unionByName(centres).groupBy("node").agg(F.sum("centres").alias("centres"), F.max("is_centre").alias("is_centre"))
    return roles.filter("centres > 1 or (centres = 1 and is_centre)").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node, the component named by its smallest node.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) turn every component into a star around its minimum in a
    logarithmic number of rounds.  ``edges`` has columns (a, b); direction is ignored.

    From SPLITTABLE_EDGES edges on, a round writes out what it joins with, and nodes that hold a large
    part of all edges are joined by broadcast.  Their edges repeat one node, so they shrink to a few
    bytes each in a shuffle, where Spark would not split them, but take their full size in memory.
    """
    current = checkpoint(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    spark = edges.sparkSession
    previous = None
    while not _is_star_forest(current):
        edge_count = current.count()
        current, path = stage(_small_star(_large_star(current, edge_count), edge_count), "components")
        if previous is not None:
            discard(spark, previous)
        previous = path
    # After convergence every edge points from a node to its component's minimum.
    labels = current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def account_components(canonical: DataFrame) -> DataFrame:
    """Each account with its component (smallest member ID), the component's size and the
    component's fraud rows, counted by sender."""
    edges = money_edges(canonical).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    nodes = canonical.select(F.explode(F.array("orig_account_id", "dest_account_id")).alias("node")).distinct()
    comp = checkpoint(connected_components(nodes, edges))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    fraud_by_sender = (
        canonical.filter("is_fraud")
        .groupBy(F.col("orig_account_id").alias("node"))
        .agg(F.count(F.lit(1)).alias("_f"))
    )
    fraud = comp.join(fraud_by_sender, "node").groupBy("component").agg(F.sum("_f").alias("component_fraud_rows"))
    totals = checkpoint(sizes.join(fraud, "component", "left").withColumn("members", F.col("component_size")))
    return join_with_unique(comp, totals, "component", "members", comp.count()).select(
        F.col("node").alias("account_id"),
        F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint"),
        F.coalesce(F.col("component_fraud_rows"), F.lit(0)).cast("bigint").alias("component_fraud_rows"),
    )


def fraud_exposure_hops(canonical: DataFrame, max_hops: int = 2) -> DataFrame:
    """Accounts within ``max_hops`` directed money hops of a fraud sender, with the shortest
    distance and the number of fraud senders at that distance.

    A breadth-first search over (account, seed) pairs: each round follows the edges out of the
    accounts first reached in the previous round and keeps only accounts not reached before.
    A seed that reaches an account later than another seed can never be nearest to anything
    beyond it, so only first-reached pairs move on.
    """
    if max_hops < 0:
        raise ValueError("max_hops must be at least 0")
    edges = checkpoint(money_edges(canonical).filter(F.col("src") != F.col("dst")))
    seeds = canonical.filter("is_fraud").select(F.col("orig_account_id").alias("node")).distinct()
    frontier = checkpoint(seeds.select("node", F.col("node").alias("seed")))
    reached = checkpoint(seeds.select("node", F.lit(0).alias("hops"), F.lit(1).cast("long").alias("nearest_seeds")))
    for hop in range(1, max_hops + 1):
        step = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .select(F.col("dst").alias("node"), "seed")
            .distinct()
        )
        fresh = checkpoint(step.join(reached.select("node"), "node", "left_anti"))
        if fresh.isEmpty():
            break
        counted = fresh.groupBy("node").agg(F.count(F.lit(1)).alias("nearest_seeds")).select(
            "node", F.lit(hop).alias("hops"), "nearest_seeds"
        )
        reached = checkpoint(reached.unionByName(counted))
        frontier = fresh
    return reached.select(
        F.col("node").alias("account_id"), F.col("hops").cast("int"), F.col("nearest_seeds").cast("bigint")
    )
