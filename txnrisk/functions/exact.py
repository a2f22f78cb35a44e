"""Exact decimal ratios rounded once, halves away from zero.

Spark's decimal division keeps a limited number of places (as few as 6) and rounds there, so
``round(a / b, s)`` can round twice.  These helpers compute ``round(a / b, s)`` with one integral
division on decimals instead, which is exact for operands of up to 38 digits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(col: Column, scale: int, precision: int = 18) -> Column:
    return col.cast(f"decimal({precision},{scale})")


def round_ratio(num: Column, den: Column, scale: int, precision: int = 18, places: int | None = None) -> Column:
    """``round(num / den, scale)`` with halves away from zero, exact; ``den`` must be positive.

    The quotient is ``(2 * |num| * 10^scale + den) div (2 * den)``: an integral division of
    decimals, which Spark computes exactly and returns as a long.  The sign and scale are then
    put back.  A null operand gives null.

    ``places`` says that ``num`` has at most so many decimal places (no more than ``scale``) and ``den``
    is a whole number.  Values that fit are then divided as longs, which is several times faster.
    """
    n = num.cast("decimal(38,6)")
    d = den.cast("decimal(38,6)")
    units = F.abs(n) * F.lit(Decimal(2 * 10**scale)) + d
    q = F.call_function("div", units, d * F.lit(Decimal(2)))
    signed = F.when(n < 0, -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale))
    exact = (signed.cast("decimal(20,0)") * unit).cast(f"decimal({precision},{scale})")
    if places is None:
        return exact
    # Below these bounds neither twice the numerator in units of the result nor twice ``den`` overflows a long.
    largest = F.lit(10 ** (18 - scale))
    fits = (num < largest) & (num > -largest) & (den < F.lit(10**18))
    whole = (num * F.lit(10**places)).cast("long") * F.lit(2 * 10 ** (scale - places))
    den = den.cast("long")
    q = F.call_function("div", whole + F.when(whole < 0, -den).otherwise(den), den * F.lit(2))
    return F.when(fits, (q.cast("decimal(19,0)") * unit).cast(f"decimal({precision},{scale})")).otherwise(exact)


def pct(part: Column, whole: Column, scale: int = 4) -> Column:
    """``round(100 * part / greatest(whole, 1), scale)`` in exact decimal arithmetic."""
    return round_ratio(part.cast("decimal(38,0)") * F.lit(Decimal(100)), F.greatest(whole, F.lit(1)), scale)
