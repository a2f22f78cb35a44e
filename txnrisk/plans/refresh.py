"""Recomputing the stored aggregates from the stored fact and publishing them as versions.

Each aggregate lives in ``<root>/agg_<name>/v=<NNNN>/``.  A new version is written into a new
folder, and Spark's commit writes ``_SUCCESS`` last, so readers that pick the newest folder
with a marker keep seeing the previous version until the new one is complete, and a failed
write leaves the old version in place.
"""

from __future__ import annotations

import logging
import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from txnrisk.operators import overview, receivers, segments
from txnrisk.plans import star_store, warehouse
from txnrisk.runtime import COMPACT, discard

logger = logging.getLogger(__name__)

AGGREGATES = {"hourly": "agg_hourly", "segment": "agg_segment", "velocity": "agg_velocity"}
ACCOUNT_TABLE_OPTIONS = {"parquet.block.size": 16 << 20, "parquet.bloom.filter.enabled#account_id": "true"}
REFRESH_ORDER = ["hourly", "segment", "velocity"]

STATUS_SCHEMA = StructType(
    [
        StructField("aggregate", StringType()),
        StructField("status", StringType()),
        StructField("rows_written", LongType()),
        StructField("seconds", DoubleType()),
    ]
)


def fact_rows_with_types(fact: DataFrame, types: DataFrame) -> DataFrame:
    """Fact rows with their type name (the type dimension has five rows)."""
    return fact.join(F.broadcast(types.select("transaction_type_key", "type_name")), "transaction_type_key")


def velocity_from_fact(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account velocity computed on integer keys, then joined once to the account dimension.

    Sums and receiver sets are combined map-side, so a hot sender costs a task little, and the
    dimension join sees one row per sender.
    """
    counted = receivers.count_receivers(receivers.receiver_words(fact))
    return receivers.finish_profiles(receivers.sender_sums(fact).join(counted, "orig_account_key"), accounts)


def by_account(profiles: DataFrame) -> DataFrame:
    """Each written file sorted by account ID, so that a look-up has one small row group a file to consider,
    and reads it only if its Bloom filter may hold the ID.

    Files that share no range of IDs would need the profiles computed twice and shuffled once more.
    """
    return profiles.sortWithinPartitions("account_id")


def compute_aggregate(spark: SparkSession, star_root: str, name: str) -> DataFrame:
    """One stored aggregate over the whole stored fact, laid out for its readers."""
    fact = star_store.read_fact(spark, star_root)
    if name == "hourly":
        return overview.hourly_summary(fact)
    if name == "segment":
        return segments.segment_rates(fact_rows_with_types(fact, star_store.read_types(spark, star_root)))
    if name == "velocity":
        return by_account(velocity_from_fact(fact, star_store.read_accounts(spark, star_root)))
    raise ValueError(f"unknown aggregate {name!r}; expected one of {sorted(AGGREGATES)}")


def version_numbers(spark: SparkSession, table_dir: str) -> list[int]:
    return sorted(
        int(m.group(1)) for n in warehouse.child_names(spark, table_dir) if (m := re.fullmatch(r"v=([0-9]+)", n))
    )


def latest_complete(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest version folder with a ``_SUCCESS`` marker, or None."""
    for v in reversed(version_numbers(spark, table_dir)):
        path = f"{table_dir}/v={v:04d}"
        if warehouse.exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def read_aggregate(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    path = latest_complete(spark, f"{out_root}/{AGGREGATES[name]}")
    if path is None:
        raise FileNotFoundError(f"no complete version of {AGGREGATES[name]} under {out_root}")
    return spark.read.parquet(path)


# Version folders that this process has written, which alone it may delete again.
_written: set[str] = set()


def publish_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write a new version, which readers see once it is complete.

    Small row groups and Bloom filters on account_id let a look-up of a few accounts skip most of a
    file.
    """
    path = f"{table_dir}/v={version:04d}"
    writer = df.write.mode("errorifexists").options(**COMPACT)
    if "account_id" in df.columns:
        writer = writer.options(**ACCOUNT_TABLE_OPTIONS)
    writer.parquet(path)
    _written.add(path)
    return path


def drop_replaced(spark: SparkSession, table_dir: str, current: str) -> None:
    """Delete the versions other than ``current`` that this process wrote; those of earlier runs stay.

    ``operators.storage.expire_old_versions`` lists what else can be deleted.
    """
    for version in version_numbers(spark, table_dir):
        path = f"{table_dir}/v={version:04d}"
        if path in _written and path != current:
            discard(spark, path)
            _written.remove(path)


def refresh_aggregate(
    spark: SparkSession,
    star_root: str,
    out_root: str,
    name: str,
    keep_previous: bool = True,
    next_version: int | None = None,
) -> tuple[int | None, int]:
    """Recompute one aggregate; return (new version or None, rows written).

    The result goes to a new version folder, one above the highest existing one unless
    ``next_version`` is given, and replaces the table for readers once it is complete.  Without
    ``keep_previous`` the earlier versions that this process wrote are then deleted, and no version
    number is returned, as there is none to go back to.  Readers that began before must read again.
    """
    if name not in AGGREGATES:
        raise ValueError(f"unknown aggregate {name!r}")
    table_dir = f"{out_root}/{AGGREGATES[name]}"
    df = compute_aggregate(spark, star_root, name)
    version = next_version or (max(version_numbers(spark, table_dir), default=0) + 1)
    path = publish_version(df, table_dir, version)
    rows = spark.read.parquet(path).count()
    if not keep_previous:
        drop_replaced(spark, table_dir, path)
    return (version if keep_previous else None), rows


def refresh_aggregates(
    spark: SparkSession, star_root: str, out_root: str, names: list[str] | None = None, keep_previous: bool = True
) -> DataFrame:
    """Refresh the named aggregates in order (hourly, segment, velocity by default).

    A failed aggregate, including an unknown name, is reported and the others still run.
    """
    results = []
    for name in names or REFRESH_ORDER:
        started = time.monotonic()
        try:
            _, rows = refresh_aggregate(spark, star_root, out_root, name, keep_previous)
            results.append((name, "ok", rows, time.monotonic() - started))
        except Exception:  # one aggregate's failure must not stop the others
            logger.exception("refreshing aggregate %s failed", name)
            results.append((name, "failed", None, time.monotonic() - started))
    return spark.createDataFrame(results, STATUS_SCHEMA)
