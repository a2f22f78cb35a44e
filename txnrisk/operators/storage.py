"""Reports over a listing of the warehouse folder: bytes per table and the newest finished
version of each table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import round_ratio

MB = 1048576


def table_footprint(listing: DataFrame, cap_mb: int = 500) -> DataFrame:
    """Bytes per table (every listed file counts), largest first, with share of a storage cap."""
    table = F.when(
        F.col("file_path").rlike("^warehouse/[^/]+/"), F.regexp_extract("file_path", "^warehouse/([^/]+)/", 1)
    ).otherwise(F.lit("(root)"))
    per_table = listing.groupBy(table.alias("table_name")).agg(F.sum("size_bytes").alias("size_bytes"))
    cap = F.lit(Decimal(cap_mb * MB))
    # One row per table folder: a handful, so a global window is cheap.
    everything = Window.partitionBy()
    total = F.sum("size_bytes").over(everything)
    order = Window.orderBy(F.col("size_bytes").desc(), F.col("table_name"))
    out = per_table.select(
        F.row_number().over(order).cast("int").alias("position"),
        "table_name",
        F.col("size_bytes").cast("bigint"),
        round_ratio(F.col("size_bytes"), F.lit(MB), 2).alias("size_mb"),
        round_ratio(F.col("size_bytes") * F.lit(100), cap, 2).alias("pct_of_cap"),
        round_ratio(total * F.lit(100), cap, 2).alias("total_pct_of_cap"),
    )
    return out.withColumn("near_cap", F.col("total_pct_of_cap") >= 90)


VERSION_DIR = r"^warehouse/([^/]+)/v=([0-9]+)/(.*)$"


def latest_complete_versions(listing: DataFrame) -> DataFrame:
    """Per table: the highest version folder holding a ``_SUCCESS`` marker, with its data files.

    Unfinished newer versions, ``_temporary`` contents and stray paths are ignored.
    """
    parts = listing.filter(F.col("file_path").rlike(VERSION_DIR)).select(
        F.regexp_extract("file_path", VERSION_DIR, 1).alias("table_name"),
        F.regexp_extract("file_path", VERSION_DIR, 2).alias("version_dir"),
        F.regexp_extract("file_path", VERSION_DIR, 3).alias("rest"),
        "size_bytes",
    )
    direct = ~F.col("rest").contains("/")
    is_data = direct & ~F.col("rest").startswith("_") & ~F.col("rest").startswith(".") & (F.col("rest") != "")
    per_version = parts.groupBy("table_name", "version_dir").agg(
        F.max(direct & (F.col("rest") == "_SUCCESS")).alias("complete"),
        F.count_if(is_data).alias("data_files"),
        F.sum(F.when(is_data, F.col("size_bytes")).otherwise(0)).alias("data_bytes"),
    )
    per_version = per_version.withColumn("version", F.col("version_dir").cast("decimal(38,0)"))
    per_table = per_version.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.max(F.when(F.col("complete"), F.col("version"))).alias("latest_version"),
    )
    latest = (
        per_version.filter("complete")
        .groupBy("table_name", F.col("version").alias("latest_version"))
        .agg(F.sum("data_files").alias("data_files"), F.sum("data_bytes").alias("data_bytes"))
    )
    return per_table.join(latest, ["table_name", "latest_version"], "left").select(
        "table_name",
        F.col("latest_version").cast("int"),
        "versions",
        F.coalesce(F.col("data_files"), F.lit(0)).cast("bigint").alias("data_files"),
        F.coalesce(F.col("data_bytes"), F.lit(0)).cast("bigint").alias("data_bytes"),
    )


def expire_old_versions(listing: DataFrame, keep: int = 1, grace_hours: int = 12) -> DataFrame:
    """Per version folder: whether it can be deleted without disturbing readers or running writes.

    'current' are the ``keep`` highest complete versions of a table, which readers may use, and
    'expired' the other complete ones.  An incomplete folder is 'abandoned' once nothing was written
    to it for ``grace_hours`` before the newest file of the listing, and 'writing' until then.
    Nothing is deleted here.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1, so that readers have a version")
    folder = "^(warehouse/[^/]+/v=[0-9]+/)"
    newest = listing.agg(F.max("modified_at").alias("newest"))  # one row
    inside = listing.filter(F.col("file_path").rlike(VERSION_DIR))
    folders = inside.groupBy(F.regexp_extract("file_path", folder, 1).alias("folder")).agg(
        F.first(F.regexp_extract("file_path", VERSION_DIR, 1)).alias("table_name"),
        F.first(F.regexp_extract("file_path", VERSION_DIR, 2)).cast("int").alias("version"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("size_bytes"),
        F.max(F.regexp_extract("file_path", VERSION_DIR, 3) == "_SUCCESS").alias("complete"),
        F.max("modified_at").alias("modified_at"),
    )
    # One row per version folder, so a table's versions are few.
    place = F.dense_rank().over(Window.partitionBy("table_name", "complete").orderBy(F.desc("version")))
    idle = F.col("modified_at") <= F.col("newest") - F.make_dt_interval(hours=F.lit(grace_hours))
    state = (
        F.when(F.col("complete") & (place <= keep), "current")
        .when(F.col("complete"), "expired")
        .when(idle, "abandoned")
        .otherwise("writing")
    )
    return (
        folders.crossJoin(F.broadcast(newest))
        .withColumn("state", state)
        .select("folder", "table_name", "version", "files", "size_bytes", "state", F.col("state").isin("expired", "abandoned").alias("can_delete"))
    )
