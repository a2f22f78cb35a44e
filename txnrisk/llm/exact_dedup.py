"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, so that new data meets it in a sort-merge
join that moves only the new digests.  Everything here is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.runtime import checkpoint

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of a text whose runs of white space count as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def _append_to_index(first_rows: DataFrame, index: str) -> None:
    """Add the digests that the index lacks; running it again adds nothing."""
    spark = first_rows.sparkSession
    known = spark.catalog.tableExists(index)
    if known:
        first_rows = first_rows.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
        buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").filter("col_name = 'Num Buckets'").first()["data_type"])
    else:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        first_rows.repartition(buckets, "digest")
        .write.bucketBy(buckets, "digest")
        .sortBy("digest")
        .mode("append")
        .saveAsTable(index)
    )


def _parts(digests: DataFrame, parts: int) -> Iterator[DataFrame]:
    """The rows in ``parts`` runs of ascending doc_id, those without doc_id last."""
    if parts == 1:
        yield digests
        return
    shares = [F.lit(i / parts) for i in range(1, parts)]
    borders = digests.agg(F.percentile_approx("doc_id", F.array(*shares))).first()[0] or []
    last = None
    for border in sorted(set(borders)):
        later = F.lit(True) if last is None else F.col("doc_id") > last
        yield digests.filter(later & (F.col("doc_id") <= border))
        last = border
    yield digests if last is None else digests.filter((F.col("doc_id") > last) | F.col("doc_id").isNull())


def deduplicate(docs: DataFrame, index: str, parts: int = 1) -> DataFrame:
    """One row per document with the equal document that stays, after adding ``docs`` to the index.

    Returns doc_id, keep_id, group_size (rows of ``docs`` with this text), kept and text_sha256.
    ``index`` names the table (made on first use) that holds every digest seen so far with the
    document that stays for it; a text that an earlier run stored is kept there, so all its new
    copies are dropped.  Within one run the smallest doc_id stays.  With several ``parts`` the rows
    enter the index one part after another, in order of their (numeric) doc_id, which keeps each
    addition small and changes no verdict.

    A null text counts as empty, and empty texts are copies of each other.  A row without doc_id
    stays only if no equal row has one.  Rows that repeat doc_id and text get the same verdict.
    Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    digests = checkpoint(docs.select("doc_id", text_digest(F.col("text")).alias("digest")))
    for part in _parts(digests, parts):
        _append_to_index(part.groupBy("digest").agg(F.min("doc_id").alias("keep_id")), index)
    groups = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    # Written out, both sides of the last join are plain tables, and Spark can split a digest
    # that holds a large part of all rows.
    verdicts = checkpoint(groups.join(spark.table(index).hint("merge"), "digest"))
    return digests.join(verdicts, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
