"""Exact sums and half-up rounding.

Money is summed in whole ten-thousandths, never as binary floating point, and
means are rounded from the exact fraction ``total / n``, so a result never
depends on summation order or on double rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
UNITS = 10_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def units(col: str | Column) -> Column:
    """An amount as a whole number of ten-thousandths (long).

    Sums of these are exact for amounts with up to four decimal places, so a
    total is rounded to cents only once.
    """
    return (_c(col).cast("decimal(18,4)") * UNITS).cast("long")


def round_units(total: Column, scale: int = 2) -> Column:
    """An exact total of ``units`` as double, rounded to ``scale`` places, half away from zero."""
    return rounded_ratio(total, F.lit(UNITS), scale)


def precise_sum(col: str | Column) -> Column:
    """Exact sum aggregate of amounts with up to ten decimal places, not yet rounded."""
    return F.sum(_c(col).cast("decimal(28,10)"))


def to_money(total: Column) -> Column:
    """An exact total rounded half up to cents, once; no amounts give 0."""
    return F.coalesce(F.round(total, 2), F.lit(0)).cast(MONEY)


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places, as double.

    Both arguments are integers (for money: ten-thousandths and a count); the division
    is exact integer floor division on longs, so the rounding is exact.  With
    ANSI mode an intermediate above 2**63 raises instead of wrapping, which
    bounds ``|numerator|`` to about 4.6e16 (ten-thousandths, or days) per group.  A
    zero or NULL denominator gives NULL.
    """
    unit = 10**scale
    den = denominator.cast("long")
    num = F.abs(numerator).cast("long") * F.lit(2 * unit) + den
    q = F.call_function("div", num, den * F.lit(2))
    signed = F.when(numerator < 0, -q).otherwise(q)
    return F.when(den > 0, signed.cast("double") / F.lit(float(unit)))


def clamp_negative(x: Column) -> Column:
    """Negative values become 0; NULL stays NULL (unlike ``greatest(x, 0)``)."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)
