"""Numeric Column builders: rounding, guarded ratios and truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round the value times 10^digits half to even, as pandas does.

    ``F.round`` rounds half up and ``F.bround`` works on the decimal value;
    both differ from scaling and rounding the binary double (1.015 -> 1.01).
    """
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / scale


def guarded_ratio(numerator: str | Column, denominator: str | Column, scale: float = 1.0) -> Column:
    """numerator / denominator * scale, or 0.0 unless the denominator is > 0."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den > 0, num / den * F.lit(scale)).otherwise(F.lit(0.0))


def truncate_to_long(c: str | Column) -> Column:
    """Truncate toward zero to a whole number (null stays null)."""
    return _col(c).try_cast("bigint")


def sum_or_zero(c: str | Column, data_type: str) -> Column:
    """Sum ignoring nulls; 0 when every value is null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(data_type)


# Decimal type for exact means: 26 integer digits and 12 decimals.
EXACT_DECIMAL = "decimal(38,12)"


def exact_mean(c: str | Column) -> Column:
    """Mean of a double column summed as exact decimals (12 decimals), independent of row order."""
    return F.avg(_col(c).try_cast(EXACT_DECIMAL))


def rounded_mean(c: str | Column, digits: int = 2) -> Column:
    """Mean rounded half to even at ``digits`` decimals, exactly.

    Summing doubles depends on the order of rows, so a mean that lies on a
    rounding tie (5.905 for 5.90 and 5.91) could round either way; the exact
    decimal mean always rounds to even (5.90).
    """
    return F.bround(exact_mean(c), digits).cast("double")
