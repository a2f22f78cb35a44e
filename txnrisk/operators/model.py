"""A fraud classifier trained with Spark ML on the canonical transactions.

Rows whose sampling hash is divisible by 5 are held out for scoring; double postings share a
hash and so fall on the same side.  Features are the transaction type, the amount, the four
balances and how far each side's balance change departs from the amount (fraudulent
transfers empty the sender).  Gradient-boosted trees train distributed over partitions.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.sampling import budget_sample, with_sample_hash
from txnrisk.schema import TRANSACTION_TYPES

MAX_OTHERS = 20_000_000
ROWS_PER_PARTITION = 250_000
FEATURES = [
    *[f"is_{t.lower()}" for t in TRANSACTION_TYPES],
    "amount_d",
    "old_orig",
    "new_orig",
    "old_dest",
    "new_dest",
    "orig_gap",
    "dest_gap",
    "drained",
    "share_of_balance",
]


def features(canonical: DataFrame) -> DataFrame:
    def d(c):
        return F.col(c).cast("double")

    return canonical.select(
        "source_row_id",
        "is_fraud",
        *[(F.col("type_name") == t).cast("double").alias(f"is_{t.lower()}") for t in TRANSACTION_TYPES],
        d("amount").alias("amount_d"),
        d("old_balance_orig").alias("old_orig"),
        d("new_balance_orig").alias("new_orig"),
        d("old_balance_dest").alias("old_dest"),
        d("new_balance_dest").alias("new_dest"),
        (d("old_balance_orig") - d("new_balance_orig") - d("amount")).alias("orig_gap"),
        (d("new_balance_dest") - d("old_balance_dest") - d("amount")).alias("dest_gap"),
        ((F.col("new_balance_orig") == 0) & (F.col("old_balance_orig") > 0)).cast("double").alias("drained"),
        F.when(F.col("old_balance_orig") > 0, d("amount") / d("old_balance_orig"))
        .otherwise(F.lit(-1.0))
        .alias("share_of_balance"),
    )


def split_holdout(canonical: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows): held out when the sampling hash is divisible by 5."""
    hashed = with_sample_hash(canonical)
    held = F.col("sample_hash") % 5 == 0
    return hashed.filter(~held).drop("sample_hash"), hashed.filter(held).drop("sample_hash")


def in_small_partitions(rows: DataFrame) -> DataFrame:
    """``rows`` dealt into partitions of about ROWS_PER_PARTITION, unless they fit one.

    Every tree level reads all training rows again, as large in memory as they were cached.  Partitions
    of the feed's files are sized by compressed bytes, which may hold many millions of rows.
    """
    partitions = math.ceil(rows.count() / ROWS_PER_PARTITION)
    return rows.repartition(partitions, "source_row_id") if partitions > 1 else rows


def train_fraud_classifier(
    canonical: DataFrame, max_iter: int = 20, max_depth: int = 5, seed: int = 7, max_others: int = MAX_OTHERS
) -> DataFrame:
    """Train on the non-held-out rows and score every held-out row with P(fraud).

    All fraud is learned from, and at most ``max_others`` other rows, chosen by their sampling hash.
    Those then stand for all others by their weight.
    """
    train, test = split_holdout(canonical)
    others = train.filter("not is_fraud").count()
    train = budget_sample(train, max_others) if others > max_others else train
    weight = F.when(F.col("is_fraud"), 1.0).otherwise(max(others / max_others, 1.0))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", maxIter=max_iter, maxDepth=max_depth, seed=seed)
    labelled = features(train).withColumns({"label": F.col("is_fraud").cast("double"), "weight": weight})
    model = Pipeline(stages=[assembler, gbt]).fit(in_small_partitions(labelled))
    scored = model.transform(features(test))
    return scored.select(
        "source_row_id",
        vector_to_array("probability")[1].alias("fraud_score"),
        "is_fraud",
    )
