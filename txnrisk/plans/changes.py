"""Bringing the stored aggregates up to date after a load from the rows of that load alone.

Every stored figure is a sum, a minimum, a maximum or a set of receivers, or follows from those, so
the new rows' figures are merged into the stored ones.  Each version records which loads it counts::

    agg_<name>/v=<n>/            the aggregate as its readers see it, written last
    _counted/agg_<name>/v=<n>/   ids of the loads in it, one row each
    _receivers/v=<n>/            for velocity: which receivers each sender has

A refresh that stops half-way leaves the last complete version as it was, and the next one counts
the same loads again under a new number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import measures, overview, receivers, segments, validation
from txnrisk.plans import load, refresh, star_store, warehouse

_KEYS = {"hourly": ["step"], "segment": ["type_name", "amount_bucket", "amount_bucket_sort_order"]}


def _counted_loads(spark: SparkSession, out_root: str, version_path: str | None) -> set[str]:
    """Loads that a version counts; none if it was made by a full refresh."""
    path = version_path and version_path.replace(out_root, f"{out_root}/_counted", 1)
    if not path or not warehouse.exists(spark, f"{path}/_SUCCESS"):
        return set()
    return {row["load_id"] for row in spark.read.parquet(path).collect()}


def _merged_velocity(spark: SparkSession, star_root: str, out_root: str, fact: DataFrame, previous: str | None, version: int) -> DataFrame:
    words, sums = receivers.receiver_words(fact), receivers.sender_sums(fact)
    if previous:
        number = previous.rsplit("/", 1)[1]
        words = receivers.merge_words(spark.read.parquet(f"{out_root}/_receivers/{number}").unionByName(words))
        stored = spark.read.parquet(previous).withColumnRenamed("account_key", "orig_account_key").select(*sums.columns)
        sums = receivers.merge_sums(stored.unionByName(sums))
    path = f"{out_root}/_receivers/v={version:04d}"
    words.write.mode("errorifexists").parquet(path)
    counted = receivers.count_receivers(spark.read.parquet(path))
    profiles = receivers.finish_profiles(sums.join(counted, "orig_account_key"), star_store.read_accounts(spark, star_root))
    return refresh.by_account(profiles)


def refresh_from_changes(spark: SparkSession, star_root: str, out_root: str, name: str) -> str:
    """Add the loads that the aggregate ``name`` lacks; return the folder of its newest version.

    Only the fact rows of these loads are read.  The result equals a full refresh.  Without new
    loads nothing is written.  After a reset of the star, or if the newest version was made by a full
    refresh, all loads are counted anew.
    """
    table_dir = f"{out_root}/{refresh.AGGREGATES[name]}"
    previous = refresh.latest_complete(spark, table_dir)
    committed = set(star_store.committed_ids(spark, star_root))
    counted = _counted_loads(spark, out_root, previous)
    if not counted or not counted <= committed:
        counted, previous = set(), None
    if previous and counted == committed:
        return previous
    places = [table_dir, f"{out_root}/_counted/{refresh.AGGREGATES[name]}", *([f"{out_root}/_receivers"] if name == "velocity" else [])]
    version = max((v for place in places for v in refresh.version_numbers(spark, place)), default=0) + 1

    fact = star_store.read_fact(spark, star_root, sorted(committed - counted))
    if name == "velocity":
        merged = _merged_velocity(spark, star_root, out_root, fact, previous, version)
    else:
        new = (
            overview.hourly_summary(fact)
            if name == "hourly"
            else segments.segment_rates(refresh.fact_rows_with_types(fact, star_store.read_types(spark, star_root)))
        )
        merged = measures.merge_measures(spark.read.parquet(previous).unionByName(new), _KEYS[name], name == "hourly") if previous else new
    ids = spark.createDataFrame([(load,) for load in sorted(committed)], "load_id string")
    ids.coalesce(1).write.mode("errorifexists").parquet(f"{out_root}/_counted/{refresh.AGGREGATES[name]}/v={version:04d}")
    return refresh.publish_version(merged, table_dir, version)


def refresh_after_loads(
    spark: SparkSession, feed_file: DataFrame, txn_raw: DataFrame, root: str, loads: int = 4
) -> dict[str, DataFrame]:
    """Load the accepted files in about ``loads`` groups of equal size, refreshing the aggregates after each.

    Files are taken in order of file_id.  Returns the stored aggregates by name.
    """
    accepted = validation.audit_file_headers(feed_file).filter("accepted").select("file_id")
    shares = [i / loads for i in range(1, loads)] + [1.0]
    borders = accepted.agg(F.percentile_approx("file_id", F.array(*map(F.lit, shares)))).first()[0] or []
    last = None
    for border in sorted(set(borders)):
        batch = accepted.filter(F.col("file_id") <= border)
        batch = batch if last is None else batch.filter(F.col("file_id") > last)
        load.incremental_star_load(spark, feed_file, txn_raw, f"{root}/star", batch, rate=1.0)
        for name in refresh.REFRESH_ORDER:
            refresh_from_changes(spark, f"{root}/star", f"{root}/warehouse", name)
        last = border
    if last is None:  # no accepted file: the aggregates exist but are empty
        for name in refresh.REFRESH_ORDER:
            refresh_from_changes(spark, f"{root}/star", f"{root}/warehouse", name)
    return {name: refresh.read_aggregate(spark, f"{root}/warehouse", name) for name in refresh.REFRESH_ORDER}


def stored_items(aggregates: dict[str, DataFrame]) -> DataFrame:
    """All rows of the stored aggregates under one another: aggregate, item and their common figures."""
    segment = F.concat_ws("|", "type_name", "amount_bucket")
    nothing = F.lit(None).cast("bigint")
    items = {
        "hourly": (F.col("step").cast("string"), "total_amount", nothing),
        "segment": (segment, "total_amount", nothing),
        "velocity": (F.col("account_id"), "total_amount_sent", F.col("distinct_counterparties")),
    }
    parts = [
        aggregates[name].select(
            F.lit(name).alias("aggregate"),
            item.alias("item"),
            "total_transactions",
            "fraud_transactions",
            F.col(amount).alias("total_amount"),
            distinct.alias("distinct_counterparties"),
        )
        for name, (item, amount, distinct) in items.items()
    ]
    return reduce(DataFrame.unionByName, parts)
