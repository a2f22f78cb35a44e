"""Pipeline that turns the documents table into token files for training.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and returns what the next
one works on: all but the last return rows with the columns of ``docs``.  ``run`` writes each
step's result to the shared work folder before the next one reads it, so a lost executor never
costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm import benchmark_leaks, near_copies, quality_model, source_mix, token_files
from txnrisk.llm.tables import read_table, share_package
from txnrisk.runtime import checkpoint, fresh_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model, trained on the labelled ones, rejects."""
    return quality_model.keep_good(docs, quality_model.fit(docs, read_table(spark, tables_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    share_package(spark)
    return near_copies.keep_first_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return benchmark_leaks.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of the mix; a document that is taken twice becomes two rows."""
    share_package(spark)
    return source_mix.take_mix(docs, source_mix.mix_sources(docs))


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents, and return each document's place, length and CRC as read back."""
    share_package(spark)
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(docs, path)
    return token_files.token_checksums(token_files.read_tokens(spark, path))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents table and return the result of the last."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, tables_dir))
    return docs
