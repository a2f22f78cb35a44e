"""Per-row Column expressions; all stay inside Spark's generated code (no Python UDFs)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.schema import AMOUNT_BUCKETS


def amount_bucket(amount: Column) -> Column:
    """Bucket label; each edge belongs to the higher bucket, so 1000.00 is '1K-10K'."""
    expr = None
    for label, _, upper in AMOUNT_BUCKETS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(amount < F.lit(Decimal(upper)), F.lit(label))
        else:
            expr = expr.when(amount < F.lit(Decimal(upper)), F.lit(label))
    return expr


def amount_bucket_order(amount: Column) -> Column:
    """Sort order 1-5 of the amount's bucket."""
    expr = None
    for _, order, upper in AMOUNT_BUCKETS:
        if upper is None:
            expr = expr.otherwise(F.lit(order))
        elif expr is None:
            expr = F.when(amount < F.lit(Decimal(upper)), F.lit(order))
        else:
            expr = expr.when(amount < F.lit(Decimal(upper)), F.lit(order))
    return expr


def account_type(account_id: Column) -> Column:
    """'CUSTOMER' for an upper-case C prefix, 'MERCHANT' for M; any other ID fails the job."""
    return (
        F.when(account_id.startswith("C"), F.lit("CUSTOMER"))
        .when(account_id.startswith("M"), F.lit("MERCHANT"))
        .otherwise(F.raise_error(F.concat(F.lit("account id without a C or M prefix: "), account_id)))
    )


def amount_text(amount: Column) -> Column:
    """Amount as the sampling hash spells it: two decimals with one trailing zero dropped.

    181.00 becomes 181.0, 3.10 becomes 3.1, 999.99 stays.
    """
    return F.regexp_replace(amount.cast("string"), "0$", "")


def hash_text(orig: Column, dest: Column, step: Column, amount: Column) -> Column:
    return F.concat_ws("|", orig, dest, step.cast("string"), amount_text(amount))


def sample_hash(text: Column) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 text, as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, line breaks, no-break spaces)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
