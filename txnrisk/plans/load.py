"""Loading the star schema: whole loads of the feed or of CSV exports, and the restart-safe append.

All loads validate their input, keep the stratified sample, stage the kept rows once (so the
several passes of key numbering read a written table, not the whole lineage again), write the
account and fact parts, verify them, and commit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import quality, sampling, star, validation
from txnrisk.plans import feed_load, star_store
from txnrisk.runtime import COMPACT, broadcast_if_small, checkpoint, discard
from txnrisk.schema import DEFAULT_SAMPLE_RATE, DIM_ACCOUNT_SCHEMA, FACT_SCHEMA, TRANSACTION_TYPES
from txnrisk.sources import feed

logger = logging.getLogger(__name__)


class LoadRefused(RuntimeError):
    """The target star already holds facts and no reset was asked for."""


class LoadVerificationFailed(RuntimeError):
    """The written star has orphan keys or a wrong type count."""


# A load often lies in few files of the feed, so few tasks write its rows.  Small row groups let all tasks read them.
STAGED_ROWS_OPTIONS = {**COMPACT, "parquet.block.size": 16 << 20}


def _stage(df: DataFrame, root: str, load_id: str, name: str) -> DataFrame:
    path = f"{root}/_staging/load={load_id}/{name}"
    df.write.mode("errorifexists").options(**STAGED_ROWS_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _drop_staging(spark: SparkSession, root: str, load_id: str) -> None:
    """Remove the staged rows this load wrote, once its commit record exists."""
    discard(spark, f"{root}/_staging/load={load_id}")


def _by_hour(fact: DataFrame) -> DataFrame:
    """Sort each written file by hour so row-group statistics prune reads of an hour range."""
    return fact.sortWithinPartitions("step")


def _part_maxima(accounts: DataFrame, fact: DataFrame, account_floor: int, txn_floor: int) -> tuple[int, int]:
    """Key maxima after a load: the larger of the previous maxima and this load's parts."""
    acc = accounts.agg(F.max("account_key")).first()[0]
    txn = fact.agg(F.max("transaction_key")).first()[0]
    return max(account_floor, acc or 0), max(txn_floor, txn or 0)


def _ensure_types(spark: SparkSession, root: str) -> DataFrame:
    """The stored type dimension, completed first if it lacks any of the five types."""
    types = star_store.read_types(spark, root)
    if types.filter(F.col("type_name").isin(TRANSACTION_TYPES)).count() < len(TRANSACTION_TYPES):
        star_store.write_types(star.seed_transaction_types(spark, types), root)
        types = star_store.read_types(spark, root)
    return types


def load_star_schema(
    spark: SparkSession,
    feed_file: DataFrame,
    txn_raw: DataFrame,
    root: str,
    rate: float = DEFAULT_SAMPLE_RATE,
    reset: bool = False,
    expected_min_rows: int = 0,
) -> DataFrame:
    """Validate, sample, key and write the star under ``root``; return the written fact.

    Refuses a target whose fact already has rows unless ``reset``; a reset replaces facts and
    accounts and keeps the type dimension.  Fails when verification finds orphan keys.
    """
    _refuse_filled(spark, root, reset)
    files = validation.audit_file_headers(feed_file).filter("accepted").select("file_name")
    rows = validation.validate_feed(feed_file, txn_raw)
    return _write_load(spark, rows, files, root, rate, True, expected_min_rows)


def load_csv_exports(
    spark: SparkSession,
    exports: DataFrame,
    root: str,
    rate: float = DEFAULT_SAMPLE_RATE,
    reset: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Load the star from whole CSV files (one a row of ``exports``); return the written fact.

    Every line is validated and written once, rejected ones with their reason, in a new folder under
    ``root/csv_lines``.  ``limit`` keeps the first lines of accepted files, invalid ones included,
    before sampling; None and 0 keep all.  Otherwise as ``load_star_schema``.
    """
    _refuse_filled(spark, root, reset)
    lines = feed_load.write_validated_exports(exports, f"{root}/csv_lines/{star_store.new_load_id()}")
    accepted = feed.source_prefix(lines.filter("file_reason is null"), limit, "source_row_id")
    files = exports.select("file_id", "file_name").join(accepted.select("file_id").distinct(), "file_id")
    rows = feed_load.canonical_rows(accepted)
    return _write_load(spark, rows, files.select("file_name"), root, rate, True, 0)


def _refuse_filled(spark: SparkSession, root: str, reset: bool) -> None:
    if not reset and not star_store.read_fact(spark, root).isEmpty():
        raise LoadRefused(f"{root} already holds fact rows; pass reset=True to replace them")


def _write_load(
    spark: SparkSession,
    rows: DataFrame,
    files: DataFrame | None,
    root: str,
    rate: float,
    replace: bool,
    expected_min_rows: int,
    load_id: str | None = None,
) -> DataFrame:
    """Sample canonical ``rows``, key them, write and verify the parts, and only then commit them.

    ``files`` names the files that the load covers, those without kept rows included; without it, the
    ids of the kept rows are stored instead.  The load replaces earlier accounts and facts, or appends to them with keys after their largest ones.
    """
    types = _ensure_types(spark, root)
    load_id = load_id or star_store.new_load_id()
    seq = star_store.next_load_seq(spark, root)
    # Counted while the sample is written, in the same tasks.
    scan = Observation()
    rows = rows.observe(scan, F.count(F.lit(1)).alias("rows_scanned"))
    kept = _stage(sampling.stratified_sample(rows, rate), root, load_id, "kept")

    old_accounts = None if replace else star_store.read_accounts(spark, root)
    max_account, max_txn = (0, 0) if replace else star_store.key_maxima(spark, root)
    new_accounts = star.build_account_dimension(kept, start=max_account + 1, exclude=old_accounts)
    account_path = star_store.write_part(new_accounts, root, "dim_account", load_id)
    new_accounts = spark.read.schema(DIM_ACCOUNT_SCHEMA).parquet(account_path)
    accounts = new_accounts if replace else old_accounts.unionByName(new_accounts)

    keyed = star.assign_transaction_keys(kept, start=max_txn + 1, materialize=False)
    fact = star.build_fact_transactions(keyed, accounts, types)
    fact_path = star_store.write_part(_by_hour(fact), root, "fact_transactions", load_id)
    names = spark.createDataFrame([], star_store.LOADED_FILE_SCHEMA) if files is None else files.distinct()
    star_store.write_part(names, root, "_files", load_id)
    last_row = None
    if files is None:
        star_store.write_part(kept.select("source_row_id").sortWithinPartitions("source_row_id"), root, "_rows", load_id)
        last_row = kept.agg(F.max("source_row_id")).first()[0]
    _verify_part(spark, fact_path, accounts, types)
    # Earlier parts were verified by their own loads, and keys never change.
    new_fact = spark.read.schema(FACT_SCHEMA).parquet(fact_path)
    maxima = _part_maxima(new_accounts, new_fact, max_account, max_txn)
    if maxima[1] < expected_min_rows:
        logger.warning("the star at %s holds %d facts after the load, %d were expected", root, maxima[1], expected_min_rows)
    star_store.commit_load(spark, root, load_id, seq, replace, *maxima, last_row, scan.get.get("rows_scanned", 0))
    _drop_staging(spark, root, load_id)
    return star_store.read_fact(spark, root)


def _verify_part(spark: SparkSession, fact_path: str, accounts: DataFrame, types: DataFrame) -> None:
    """Fail before the load is committed, so that readers keep the earlier star."""
    missing = quality.unresolved_fact_rows(spark.read.schema(FACT_SCHEMA).parquet(fact_path), accounts, types)
    if any(missing.values()):
        raise LoadVerificationFailed(f"fact rows without a dimension row: {missing}")
    if (found := types.count()) != len(TRANSACTION_TYPES):
        raise LoadVerificationFailed(f"{found} transaction types instead of {len(TRANSACTION_TYPES)}")


def recorded_load_stats(spark: SparkSession, root: str) -> DataFrame:
    """``sampling.load_stats`` of the rows that the star at ``root`` was loaded from, without reading them.

    Keys are dense, so the largest ones are the numbers of kept rows and of their accounts.
    ``rows_scanned`` and ``pct_kept`` are null if a load did not record what it scanned.
    """
    loads = star_store.load_records(spark, root).agg(
        F.when(F.count_if(F.col("rows_scanned").isNull()) == 0, F.coalesce(F.sum("rows_scanned"), F.lit(0))).alias("rows_scanned"),
        F.coalesce(F.max("max_transaction_key"), F.lit(0)).alias("rows_kept"),
        F.coalesce(F.max("max_account_key"), F.lit(0)).alias("distinct_accounts"),
    )
    return sampling.with_share_kept(loads)


def incremental_star_load(
    spark: SparkSession,
    feed_file: DataFrame,
    txn_raw: DataFrame,
    root: str,
    batch_files: DataFrame,
    rate: float = DEFAULT_SAMPLE_RATE,
) -> DataFrame:
    """Append the accepted files of ``batch_files`` (a frame of file_id) to the star at ``root``.

    Files whose name is already loaded are skipped, so a replayed file or a rerun adds nothing.
    New accounts get keys after the current maximum in first-seen order, new facts keys after
    the current maximum in source order; existing keys never change.  Returns the whole fact.
    """
    accepted = validation.audit_file_headers(feed_file).filter("accepted").select("file_id", "file_name")
    files = checkpoint(
        accepted.join(batch_files.select("file_id").distinct(), "file_id", "left_semi").join(
            star_store.loaded_file_names(spark, root), "file_name", "left_anti"
        )
    )
    first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
    if first is None:  # every file of the batch is loaded already or rejected
        return star_store.read_fact(spark, root)
    # The range lets the scan skip row groups of other files.
    lines = txn_raw.filter(F.col("file_id").between(first, last))
    lines = lines.join(broadcast_if_small(files.select("file_id")), "file_id", "left_semi")
    rows = validation.validate_feed(feed_file, lines)
    return _write_load(spark, rows, files.select("file_name"), root, rate, False, 0)


def load_stream_batch(rows: DataFrame, batch_id: int, root: str, rate: float = DEFAULT_SAMPLE_RATE) -> None:
    """Append one micro-batch of canonical rows to the star, once, however often it is handed over.

    The load is named by the batch, so a batch that was committed before a stop is not loaded again,
    and rows that arrive in another batch a second time are left out.
    """
    spark, name = rows.sparkSession, f"stream-{batch_id}-"
    if any(load_id.startswith(name) for load_id in star_store.committed_ids(spark, root)):
        return
    new = star_store.without_loaded_rows(rows, root)
    _write_load(spark, new, None, root, rate, False, 0, f"{name}{star_store.new_load_id()}")


def load_in_batches(
    spark: SparkSession,
    feed_file: DataFrame,
    txn_raw: DataFrame,
    root: str,
    batches: int = 3,
    rate: float = DEFAULT_SAMPLE_RATE,
    rerun_each: bool = True,
) -> DataFrame:
    """Feed the whole manifest to ``incremental_star_load`` in consecutive file_id ranges.

    With ``rerun_each`` every batch is submitted twice, as a retried job would, and the second
    run adds nothing.  Only the file_id range reaches the driver.
    """
    lo, hi = feed_file.agg(F.min("file_id"), F.max("file_id")).first()
    fact = star_store.read_fact(spark, root)
    if lo is None:
        return fact
    width = max(1, -(-(hi - lo + 1) // batches))
    for start in range(lo, hi + 1, width):
        batch = feed_file.filter((F.col("file_id") >= start) & (F.col("file_id") < start + width)).select("file_id")
        for _ in range(2 if rerun_each else 1):
            fact = incremental_star_load(spark, feed_file, txn_raw, root, batch, rate)
    return fact
