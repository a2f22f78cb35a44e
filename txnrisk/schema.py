"""Schemas and fixed domains of the mobile-money transaction feed and its star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

# The exact first line an exported CSV file must carry: column names, order and case.
EXPECTED_HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,"
    "nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
)
CSV_COLUMNS = EXPECTED_HEADER.split(",")

# The five transaction types with their surrogate keys 1-5 in seeding order.
TRANSACTION_TYPES = ["PAYMENT", "TRANSFER", "CASH_OUT", "CASH_IN", "DEBIT"]

# Row order of the risk heat map: PAYMENT, CASH_IN, DEBIT, TRANSFER, CASH_OUT.
HEATMAP_TYPE_ORDER = ["PAYMENT", "CASH_IN", "DEBIT", "TRANSFER", "CASH_OUT"]

# Amount buckets: (label, sort order, exclusive upper edge); an edge value goes to the higher bucket.
AMOUNT_BUCKETS = [
    ("0-1K", 1, 1000),
    ("1K-10K", 2, 10000),
    ("10K-100K", 3, 100000),
    ("100K-1M", 4, 1000000),
    ("1M+", 5, None),
]
BUCKET_LABELS = [label for label, _, _ in AMOUNT_BUCKETS]

# Non-fraud sample rate used by the loader: 850,000 kept rows out of 6,354,407 non-fraud rows.
DEFAULT_SAMPLE_RATE = 850000 / 6354407

MAX_ACCOUNT_ID_LENGTH = 20

FEED_FILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("header", StringType()),
        StructField("received_at", TimestampType()),
        StructField("size_bytes", LongType()),
        StructField("comment", StringType()),
    ]
)

TXN_RAW_SCHEMA = StructType(
    [
        StructField("row_no", LongType()),
        StructField("file_id", LongType()),
        StructField("step", IntegerType()),
        StructField("type", StringType()),
        StructField("amount", MONEY),
        StructField("nameOrig", StringType()),
        StructField("oldbalanceOrg", MONEY),
        StructField("newbalanceOrig", MONEY),
        StructField("nameDest", StringType()),
        StructField("oldbalanceDest", MONEY),
        StructField("newbalanceDest", MONEY),
        StructField("isFraud", IntegerType()),
        StructField("isFlaggedFraud", IntegerType()),
    ]
)

# The 11 CSV columns as typed by position, without the feed bookkeeping columns.
CSV_SCHEMA = StructType([f for f in TXN_RAW_SCHEMA.fields if f.name in CSV_COLUMNS])

CSV_EXPORT_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampType()),
        StructField("content", StringType()),
    ]
)

LOOKUP_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("account_id", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

RULE_CATALOG_SCHEMA = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("rule_name", StringType()),
        StructField("type_name", StringType()),
        StructField("min_amount", MONEY),
        StructField("max_amount", MONEY),
    ]
)

STORE_LISTING_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)

CANONICAL_SCHEMA = StructType(
    [
        StructField("source_row_id", LongType()),
        StructField("step", IntegerType()),
        StructField("type_name", StringType()),
        StructField("amount", MONEY),
        StructField("orig_account_id", StringType()),
        StructField("old_balance_orig", MONEY),
        StructField("new_balance_orig", MONEY),
        StructField("dest_account_id", StringType()),
        StructField("old_balance_dest", MONEY),
        StructField("new_balance_dest", MONEY),
        StructField("is_fraud", BooleanType()),
        StructField("is_flagged_fraud", BooleanType()),
    ]
)
CANONICAL_COLUMNS = CANONICAL_SCHEMA.fieldNames()

DIM_ACCOUNT_SCHEMA = StructType(
    [
        StructField("account_key", LongType()),
        StructField("account_id", StringType()),
        StructField("account_type", StringType()),
    ]
)

DIM_TRANSACTION_TYPE_SCHEMA = StructType(
    [
        StructField("transaction_type_key", ShortType()),
        StructField("type_name", StringType()),
    ]
)

FACT_COLUMNS = [
    "transaction_key",
    "step",
    "transaction_type_key",
    "amount",
    "orig_account_key",
    "old_balance_orig",
    "new_balance_orig",
    "dest_account_key",
    "old_balance_dest",
    "new_balance_dest",
    "is_fraud",
    "is_flagged_fraud",
]

FACT_SCHEMA = StructType(
    [
        StructField("transaction_key", LongType()),
        StructField("step", IntegerType()),
        StructField("transaction_type_key", ShortType()),
        StructField("amount", MONEY),
        StructField("orig_account_key", LongType()),
        StructField("old_balance_orig", MONEY),
        StructField("new_balance_orig", MONEY),
        StructField("dest_account_key", LongType()),
        StructField("old_balance_dest", MONEY),
        StructField("new_balance_dest", MONEY),
        StructField("is_fraud", BooleanType()),
        StructField("is_flagged_fraud", BooleanType()),
    ]
)
