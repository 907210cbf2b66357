"""Column builders that turn raw catalog text into typed values.

Every parser is a native Spark expression (regex, ``try_cast``,
``try_to_timestamp``), so it runs inside whole-stage code generation and
never raises on bad input: anything unreadable becomes null (or the stated
default).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number: optional sign, digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Date layouts of the catalog's "last updated" text, tried in this order:
# full month name, short month name, ISO date.
UPDATE_DATE_FORMATS = ("MMMM d, yyyy", "MMM d, yyyy", "yyyy-MM-dd")

# Text that a CSV reader treats as a missing value (pandas' default list).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

MB = 1024.0
BYTES_PER_MB = 1048576.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: str | Column) -> Column:
    """Text to double when it is a plain number (spaces around ignored), else null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def to_whole_number(c: str | Column) -> Column:
    """Text to bigint when it is an optionally signed run of digits, else null."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def nan_to_null(c: str | Column) -> Column:
    """Double NaN to null, so that comparisons and means skip it."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def rating(c: str | Column = "rating") -> Column:
    """Rating text to a number; NaN and non-numbers are null."""
    return nan_to_null(to_number(c))


def valid_rating(c: str | Column) -> Column:
    """True for ratings from 1 to 5 inclusive; null ratings are not valid."""
    col = _col(c)
    return F.coalesce(col.between(1.0, 5.0), F.lit(False))


def review_count(c: str | Column = "reviews") -> Column:
    """Review count text to a whole number, truncating decimals ('3.0M' is null)."""
    return nan_to_null(to_number(c)).try_cast("bigint")


def size_mb_store(c: str | Column = "size") -> Column:
    """Size text to megabytes by the one-store rule.

    Keep every digit and dot of the upper-cased text, read that as a number,
    then scale by the first unit found in the order M, K, G; no unit is null.
    """
    upper = F.upper(_col(c))
    number = F.regexp_replace(upper, r"[^0-9.]", "").try_cast("double")
    return (
        F.when(upper.contains("M"), number)
        .when(upper.contains("K"), number / MB)
        .when(upper.contains("G"), number * MB)
    )


def size_mb_unified(c: str | Column = "size") -> Column:
    """Size text to megabytes by the cross-platform rule.

    Read the first run of digits and dots, then scale by the first unit found
    in the order K, G, M; a bare number is a byte count.
    """
    upper = F.upper(_col(c))
    number = F.regexp_extract(upper, r"[0-9.]+", 0).try_cast("double")
    return (
        F.when(upper.contains("K"), number / MB)
        .when(upper.contains("G"), number * MB)
        .when(upper.contains("M"), number)
        .otherwise(number / BYTES_PER_MB)
    )


def installs_store(c: str | Column = "installs") -> Column:
    """Install band text ('10,000+') to a whole number; anything else is null."""
    return to_whole_number(F.translate(_col(c), ",+", ""))


def installs_unified(c: str | Column = "installs") -> Column:
    """As ``installs_store``, but the text 'Free' (a shifted row) reads as 0."""
    col = _col(c)
    return F.when(col == "Free", F.lit(0).cast("bigint")).otherwise(installs_store(col))


def price_store(c: str | Column = "price") -> Column:
    """Price text without '$' to a number; null or unreadable text is free (0.0)."""
    return F.coalesce(nan_to_null(to_number(F.translate(_col(c), "$", ""))), F.lit(0.0))


def price_unified(c: str | Column = "price") -> Column:
    """As ``price_store``, also stripping '€' and '₹' (amounts are not converted)."""
    return F.coalesce(nan_to_null(to_number(F.translate(_col(c), "$€₹", ""))), F.lit(0.0))


def update_date(c: str | Column = "last_updated") -> Column:
    """Last-update text to midnight of that date; other text and impossible dates are null."""
    col = _col(c)
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(fmt)) for fmt in UPDATE_DATE_FORMATS])


ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def iso_instant(c: str | Column) -> Column:
    """ISO 8601 instant text such as '2023-12-26T01:33:04Z' to a timestamp, else null.

    A date or time alone is no instant, nor is a time without its offset from UTC.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def bytes_to_mb(c: str | Column) -> Column:
    """Byte-count text to megabytes; null, unreadable or zero sizes are null."""
    number = nan_to_null(to_number(c))
    return F.when(number != 0, number / BYTES_PER_MB)


def missing_to_null(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Text that a CSV reader counts as missing ('NaN', 'None', ...) to null."""
    col = _col(c)
    return F.when(~col.isin(*tokens), col)
