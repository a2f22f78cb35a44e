"""Column expressions shared by the operators: exact decimal rounding, buckets, prefixes, hashes."""

from txnrisk.functions.exact import pct, round_ratio, to_decimal
from txnrisk.functions.expressions import (
    account_type,
    amount_bucket,
    amount_bucket_order,
    amount_text,
    hash_text,
    sample_hash,
    strip_unicode_space,
)

__all__ = [
    "account_type",
    "amount_bucket",
    "amount_bucket_order",
    "amount_text",
    "hash_text",
    "pct",
    "round_ratio",
    "sample_hash",
    "strip_unicode_space",
    "to_decimal",
]
