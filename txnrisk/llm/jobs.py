"""One job per text operator: each takes (spark, tables_dir), reads the whole table and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import (
    benchmark_leaks,
    exact_dedup,
    language_model,
    main_text,
    near_copies,
    quality_model,
    ranked_search,
    source_mix,
    token_alignment,
    token_counts,
    token_files,
    url_rules,
    web_archives,
)
from txnrisk.llm.tables import read_table
from txnrisk.runtime import fresh_dir

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a byte-level vocabulary, and which exceed 1024."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"))


def url_verdicts_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def source_mix_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    return source_mix.mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate all documents in two parts, the second against the index of the first."""
    index = f"digest_index_{uuid.uuid4().hex}"
    verdicts = exact_dedup.deduplicate(read_table(spark, tables_dir, "documents"), index, parts=2)
    spark.sql(f"DROP TABLE {index}")  # made above; the verdicts are written out
    return verdicts


def token_files_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids, and check them by position, length and CRC as read back."""
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), path)
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that a fifth of the documents is held out from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs = read_table(spark, tables_dir, "documents")
    model = quality_model.fit(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return quality_model.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def language_scores_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model that a tenth of the documents is held out from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    docs = read_table(spark, tables_dir, "documents")
    model = language_model.train(docs.filter(~held_out), language_model.model_folder(spark))
    return language_model.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return benchmark_leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.find_near_copies(read_table(spark, tables_dir, "documents"))


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def token_alignment_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return token_alignment.align_tokens(read_table(spark, tables_dir, "documents"))


def archive_records_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, and list the records as read back."""
    archives = web_archives.write_archives(read_table(spark, tables_dir, "pages"), fresh_dir(spark, "archives"))
    return web_archives.read_pages(archives)


def best_documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
