"""Data-quality reports: schema rules over the raw feed, replayed and late deliveries, and
key and reference checks over the stored star schema.

Database constraints are re-aimed as counts, so a run reports every violation instead of
stopping at the first one.  Each report is one or two aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ordered import max_before
from txnrisk.runtime import broadcast_if_small
from txnrisk.schema import CSV_COLUMNS, MAX_ACCOUNT_ID_LENGTH, TRANSACTION_TYPES

VALUE_COLUMNS = CSV_COLUMNS


def _unpivot(one_row: DataFrame, names: list[str], name_col: str) -> DataFrame:
    return one_row.unpivot([], names, name_col, "violations").select(
        name_col, F.col("violations").cast("bigint")
    )


def constraint_audit(txn_raw: DataFrame) -> DataFrame:
    """Seven rows, one per schema rule, with the number of raw rows breaking it.

    Apart from 'not_null', a null value breaks no rule.
    """

    def bad_prefix(c):
        return ~(F.col(c).startswith("C") | F.col(c).startswith("M"))

    rules = {
        "not_null": F.greatest(*[F.col(c).isNull() for c in VALUE_COLUMNS]),
        "step_positive": F.col("step") <= 0,
        "amount_nonneg": F.col("amount") < 0,
        "type_domain": ~F.col("type").isin(TRANSACTION_TYPES),
        "id_prefix": bad_prefix("nameOrig") | bad_prefix("nameDest"),
        "id_length": (F.length("nameOrig") > MAX_ACCOUNT_ID_LENGTH) | (F.length("nameDest") > MAX_ACCOUNT_ID_LENGTH),
        "label_domain": ~F.col("isFraud").isin(0, 1) | ~F.col("isFlaggedFraud").isin(0, 1),
    }
    counts = txn_raw.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    return _unpivot(counts, list(rules), "rule")


def replayed_deliveries(feed_file: DataFrame, txn_raw: DataFrame) -> DataFrame:
    """File names delivered more than once, and whether every delivery held the same rows.

    Rows are compared as multisets of their values (row_no and file_id ignored, nulls equal):
    rows are counted per (name, values, delivery), and a name keeps ``same_rows`` only when
    each distinct value tuple occurs in every delivery the same number of times.  Only rows of
    replayed files are shuffled.
    """
    first = F.min_by(F.col("file_id"), F.struct("received_at", "file_id"))
    names = (
        feed_file.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            first.alias("first_file_id"),
            F.sort_array(F.collect_list("file_id")).alias("_ids"),
        )
        .filter(F.col("deliveries") > 1)
    )
    replayed_files = feed_file.select("file_id", "file_name").join(names.select("file_name", "deliveries"), "file_name")
    rows = txn_raw.join(broadcast_if_small(replayed_files), "file_id")
    per_delivery = rows.groupBy("file_name", "deliveries", "file_id", *VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_values = per_delivery.groupBy("file_name", "deliveries", *VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_k"), F.min("_c").alias("_lo"), F.max("_c").alias("_hi")
    )
    differing = (
        per_values.filter((F.col("_k") != F.col("deliveries")) | (F.col("_lo") != F.col("_hi")))
        .select("file_name")
        .distinct()
        .withColumn("_differs", F.lit(True))
    )
    return names.join(differing, "file_name", "left").select(
        "file_name",
        "deliveries",
        "first_file_id",
        F.filter("_ids", lambda x: x != F.col("first_file_id")).alias("repeat_file_ids"),
        F.col("_differs").isNull().alias("same_rows"),
    )


def late_rows_by_file(accepted_files: DataFrame, canonical_with_file: DataFrame) -> DataFrame:
    """Per accepted file: its canonical rows, the highest step delivered by earlier accepted
    files, and how many of its rows fall below that step.

    Rows are first reduced to one count per (file, step), at most 743 per file; the running
    maximum over files is a blocked prefix computation, not a single-task window.
    """
    per_step = canonical_with_file.groupBy("file_id", "step").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_step.groupBy("file_id").agg(F.max("step").alias("_max_step"))
    files = accepted_files.select("file_id").join(per_file, "file_id", "left")
    files = max_before(files, "file_id", "_max_step", "max_step_before").select("file_id", "max_step_before")
    counted = per_step.join(files, "file_id").groupBy("file_id").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.when(F.col("step") < F.col("max_step_before"), F.col("_n")).otherwise(0)).alias("_late"),
    )
    return files.join(counted, "file_id", "left").select(
        "file_id",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("max_step_before").cast("int"),
        F.coalesce(F.col("_late"), F.lit(0)).cast("bigint").alias("late_rows"),
    )


def _duplicated_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key value occurs more than once; every copy counts."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_c"))
        .filter(F.col("_c") > 1)
        .agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("violations"))
    )


def _unresolved(fact: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    """Keys of the fact that the dimension lacks, with their rows.

    The fact is counted per key before the join, so a hot key is one row there.
    """
    counted = fact.groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(dim.select(F.col(pk).alias(fk)), fk, "left_anti")


def _missing_refs(fact: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    return _unresolved(fact, fk, dim, pk).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"))


def key_audit(
    accounts: DataFrame,
    types: DataFrame,
    fact: DataFrame,
    hourly: DataFrame,
    segments: DataFrame,
    velocity: DataFrame,
) -> DataFrame:
    """Eleven checks: eight key-uniqueness counts and three fact reference counts."""
    checks = [
        ("account_key", _duplicated_rows(accounts, ["account_key"])),
        ("account_id", _duplicated_rows(accounts, ["account_id"])),
        ("transaction_type_key", _duplicated_rows(types, ["transaction_type_key"])),
        ("type_name", _duplicated_rows(types, ["type_name"])),
        ("transaction_key", _duplicated_rows(fact, ["transaction_key"])),
        ("hourly_step", _duplicated_rows(hourly, ["step"])),
        ("segment_type_bucket", _duplicated_rows(segments, ["type_name", "amount_bucket"])),
        ("velocity_account_key", _duplicated_rows(velocity, ["account_key"])),
        ("orig_account_key", _missing_refs(fact, "orig_account_key", accounts, "account_key")),
        ("dest_account_key", _missing_refs(fact, "dest_account_key", accounts, "account_key")),
        ("fact_type_key", _missing_refs(fact, "transaction_type_key", types, "transaction_type_key")),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out


def orphan_fact_rows(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fact rows whose sender key has no account row, and the number of such keys."""
    return _unresolved(fact, "orig_account_key", accounts, "account_key").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("orphan_rows"),
        F.count("orig_account_key").alias("orphan_keys"),
    )


def unresolved_fact_rows(fact: DataFrame, accounts: DataFrame, types: DataFrame) -> dict[str, int]:
    """Fact rows whose sender, receiver or type key has no dimension row, by key column.

    Senders and receivers are looked up together, so that the accounts are read and sorted once.
    """
    sides = ["orig_account_key", "dest_account_key"]
    uses = fact.select(F.posexplode(F.array(*sides)).alias("side", "account_key")).groupBy("account_key")
    counted = uses.agg(*(F.count_if(F.col("side") == i).alias(side) for i, side in enumerate(sides)))
    missing = counted.join(accounts.select("account_key"), "account_key", "left_anti")
    found = missing.agg(*(F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in sides)).first().asDict()
    type_key = "transaction_type_key"
    return found | {type_key: _missing_refs(fact, type_key, types, type_key).first()[0]}


def verify_load(fact: DataFrame, accounts: DataFrame, types: DataFrame, expected_min_rows: int = 0) -> DataFrame:
    """Post-load counts and status: 'fail' on orphan senders or a type count other than 5,
    'warn' on a short load, else 'ok'.  One row."""
    fact_counts = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col("is_fraud")).alias("fraud_rows")
    )
    account_rows = accounts.agg(F.count(F.lit(1)).alias("account_rows"))
    type_rows = types.agg(F.count(F.lit(1)).alias("type_rows"))
    orphans = orphan_fact_rows(fact, accounts).select(F.col("orphan_rows").alias("orphan_orig_rows"))
    # Four single-row aggregates.
    one = fact_counts.crossJoin(account_rows).crossJoin(type_rows).crossJoin(orphans)
    status = (
        F.when((F.col("orphan_orig_rows") > 0) | (F.col("type_rows") != 5), F.lit("fail"))
        .when(F.col("fact_rows") < expected_min_rows, F.lit("warn"))
        .otherwise(F.lit("ok"))
    )
    counts = ["fact_rows", "account_rows", "type_rows", "fraud_rows", "orphan_orig_rows"]
    return one.select(*counts, status.alias("status"))
