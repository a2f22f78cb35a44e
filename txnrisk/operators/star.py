"""Star schema: account and type dimensions with dense surrogate keys, and the fact table.

Dense keys in source order are numbered without a global single-task window.  The values of the order
column are gathered as sets of bits, 256 neighbouring values a row, with the number of values before each
set.  These sets are broadcast, and every row counts the bits below its own where it lies, so that no
row is moved.  Values too scattered for that are cut into fixed-width blocks instead: rows are numbered
inside each block, and each block adds the sizes of the blocks before it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import account_type
from txnrisk.runtime import BROADCAST_MAX_ROWS, COMPACT, broadcast_if_small, checkpoint
from txnrisk.schema import TRANSACTION_TYPES

MAX_BLOCKS = 1 << 20
MIN_BLOCK_WIDTH = 1 << 16
WORDS_PER_SET = 4


def _value_sets(df: DataFrame, order_col: str) -> DataFrame:
    """The values of ``order_col`` as bits: one row for 256 neighbouring values, with the number of its rows."""
    value = F.col(order_col).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int"))
    word = F.shiftright(value, 6).bitwiseAND(WORDS_PER_SET - 1)
    words = [F.coalesce(F.bit_or(F.when(word == k, bit)), F.lit(0).cast("long")).alias(f"_word{k}") for k in range(WORDS_PER_SET)]
    blocks = df.filter(value.isNotNull()).withColumn("_blk", F.shiftright(value, 8))
    return blocks.groupBy("_blk").agg(F.count(F.lit(1)).alias("_rows"), *words)


def _number_in_place(df: DataFrame, order_col: str, key_name: str, start: int) -> DataFrame | None:
    """``dense_number`` without moving a row; None if there are too many sets, or a value twice."""
    sets = _value_sets(df, order_col)
    words = [F.col(f"_word{k}") for k in range(WORDS_PER_SET)]
    repeated = F.col("_rows") != sum((F.bit_count(w) for w in words), F.lit(0))
    found, twice = sets.agg(F.count(F.lit(1)), F.count_if(repeated)).first()
    if found > BROADCAST_MAX_ROWS or twice:
        return None
    # At most BROADCAST_MAX_ROWS rows: the running total is cheap on one task.
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    sets = sets.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    value = F.col(order_col).cast("long")
    own = F.shiftright(value, 6).bitwiseAND(WORDS_PER_SET - 1)
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), value.bitwiseAND(63).cast("int")))
    below = [
        F.when(own > k, F.bit_count(w)).when(own == k, F.bit_count(w.bitwiseAND(lower))).otherwise(0) for k, w in enumerate(words)
    ]
    return (
        df.withColumn("_blk", F.shiftright(value, 8))
        .join(F.broadcast(sets), "_blk")
        .withColumn(key_name, (F.col("_before") + sum(below, F.lit(start))).cast("long"))
        .select(*df.columns, key_name)
    )


def dense_number(df: DataFrame, order_col: str, key_name: str, start: int = 1, materialize: bool = True) -> DataFrame:
    """Add ``key_name`` numbering rows ``start``, ``start + 1``, ... by a unique ``order_col``.

    The result does not depend on partitioning.  The input is read several times, so by default it is
    first checkpointed to the shared folder; pass ``materialize=False`` for an input that is already a
    stored table.
    """
    if materialize:
        df = checkpoint(df, COMPACT)
    numbered = _number_in_place(df, order_col, key_name, start)
    if numbered is not None:
        return numbered
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return df.withColumn(key_name, F.lit(None).cast("long"))
    width = max(MIN_BLOCK_WIDTH, math.ceil((hi - lo + 1) / MAX_BLOCKS))
    blocked = df.withColumn("_blk", F.call_function("div", F.col(order_col) - F.lit(lo), F.lit(width)))
    sizes = blocked.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    # At most MAX_BLOCKS rows: the running total is cheap on one task and safe to broadcast.
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_blk").orderBy(order_col))
    return (
        blocked.join(F.broadcast(offsets), "_blk")
        .withColumn(key_name, (F.col("_offset") + within + F.lit(start - 1)).cast("long"))
        .drop("_blk", "_offset")
    )


def seed_transaction_types(spark: SparkSession, existing: DataFrame | None = None) -> DataFrame:
    """The type dimension: PAYMENT, TRANSFER, CASH_OUT, CASH_IN, DEBIT as keys 1-5.

    With an ``existing`` dimension, its rows are kept, and missing names are added in that order
    with the keys after its largest one.
    """
    seed = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(TRANSACTION_TYPES)],
        "transaction_type_key smallint, type_name string",
    )
    if existing is None:
        return seed
    missing = seed.join(existing.select("type_name"), "type_name", "left_anti")  # five rows at most
    largest = existing.agg(F.coalesce(F.max("transaction_type_key"), F.lit(0)).alias("largest"))
    place = F.row_number().over(Window.orderBy("transaction_type_key"))
    added = missing.crossJoin(largest).select(
        (F.col("largest") + place).cast("smallint").alias("transaction_type_key"), "type_name"
    )
    return existing.select("transaction_type_key", "type_name").unionByName(added)


def _account_slots(rows: DataFrame) -> DataFrame:
    """Each row's sender and receiver as (pos, account_id), sender first: pos = 2 * row (+1)."""
    return rows.select(
        F.inline(
            F.array(
                F.struct((F.col("source_row_id") * 2).alias("pos"), F.col("orig_account_id").alias("account_id")),
                F.struct((F.col("source_row_id") * 2 + 1).alias("pos"), F.col("dest_account_id").alias("account_id")),
            )
        )
    )


def classify_accounts(canonical: DataFrame) -> DataFrame:
    """Every distinct sender or receiver ID with its type by prefix; a bad prefix fails the job."""
    ids = canonical.select(F.explode(F.array("orig_account_id", "dest_account_id")).alias("account_id")).distinct()
    return ids.select("account_id", account_type(F.col("account_id")).alias("account_type"))


def build_account_dimension(kept: DataFrame, start: int = 1, exclude: DataFrame | None = None) -> DataFrame:
    """Accounts of the kept rows keyed ``start``.. in first-seen order, sender before receiver.

    First sight is a ``min`` per account, combined map-side, so a hot account costs one row
    per task before the shuffle.  IDs in ``exclude`` (an ``account_id`` frame of accounts
    already keyed) are left out.
    """
    first = _account_slots(kept).groupBy("account_id").agg(F.min("pos").alias("first_pos"))
    if exclude is not None:
        first = first.join(exclude.select("account_id"), "account_id", "left_anti")
    keyed = dense_number(first, "first_pos", "account_key", start)
    return keyed.select("account_key", "account_id", account_type(F.col("account_id")).alias("account_type"))


def assign_transaction_keys(kept: DataFrame, start: int = 1, materialize: bool = True) -> DataFrame:
    """Kept rows numbered ``start``.. in ascending source_row_id; double postings get their own key.

    Pass ``materialize=False`` when ``kept`` is already a stored table.
    """
    return dense_number(kept, "source_row_id", "transaction_key", start, materialize)


def _resolve(col: str, what: str):
    return F.coalesce(F.col(col), F.raise_error(F.lit(f"unresolved {what} key in fact load")))


def build_fact_transactions(keyed_rows: DataFrame, accounts: DataFrame, types: DataFrame) -> DataFrame:
    """Resolve sender, receiver and type to surrogate keys; an unresolved key fails the job.

    ``keyed_rows`` are kept rows that already carry ``transaction_key``.  Account lookups are
    left joins so that a miss surfaces as an error instead of a silently dropped row; the
    account dimension grows with the data and is shuffle-joined (AQE splits a hot receiver).
    The type dimension is broadcast after a size check.
    """
    orig = accounts.select(F.col("account_id").alias("orig_account_id"), F.col("account_key").alias("orig_account_key"))
    dest = accounts.select(F.col("account_id").alias("dest_account_id"), F.col("account_key").alias("dest_account_key"))
    type_keys = broadcast_if_small(types.select("type_name", "transaction_type_key"), 10_000)
    # The type comes first, so that the shuffles for the accounts carry its key instead of its name.
    joined = (
        keyed_rows.join(type_keys, "type_name", "left")
        .drop("type_name", "source_row_id")
        .join(orig, "orig_account_id", "left")
        .join(dest, "dest_account_id", "left")
    )
    return joined.select(
        F.col("transaction_key").cast("long"),
        "step",
        _resolve("transaction_type_key", "type").cast("smallint").alias("transaction_type_key"),
        "amount",
        _resolve("orig_account_key", "sender").cast("long").alias("orig_account_key"),
        "old_balance_orig",
        "new_balance_orig",
        _resolve("dest_account_key", "receiver").cast("long").alias("dest_account_key"),
        "old_balance_dest",
        "new_balance_dest",
        "is_fraud",
        "is_flagged_fraud",
    )


def fact_as_canonical(fact: DataFrame, accounts: DataFrame, types: DataFrame) -> DataFrame:
    """Join the fact's keys back to the dimensions: the kept rows again, keyed by transaction."""
    orig = accounts.select(F.col("account_key").alias("orig_account_key"), F.col("account_id").alias("orig_account_id"))
    dest = accounts.select(F.col("account_key").alias("dest_account_key"), F.col("account_id").alias("dest_account_id"))
    return (
        fact.join(orig, "orig_account_key")
        .join(dest, "dest_account_key")
        .join(broadcast_if_small(types, 10_000), "transaction_type_key")
        .select(
            "transaction_key",
            "step",
            "type_name",
            "amount",
            "orig_account_id",
            "old_balance_orig",
            "new_balance_orig",
            "dest_account_id",
            "old_balance_dest",
            "new_balance_dest",
            "is_fraud",
            "is_flagged_fraud",
        )
    )
