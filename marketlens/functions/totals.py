"""Counts and exact means taken from rows, or from totals that were added up before.

A report with many sections adds its apps up once, by all that the sections group by, and each section then
works on that small table. An analysis takes its aggregates from ``ROWS`` or ``TOTALS``, so that one
definition serves both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import EXACT_DECIMAL, exact_mean


class Rows:
    """Aggregates over a table with one row per app."""

    def apps(self) -> Column:
        return F.count(F.lit(1))

    def count(self, column: str) -> Column:
        """Rows in which ``column`` isn't null."""
        return F.count(column)

    def mean(self, column: str) -> Column:
        """The mean as an exact decimal."""
        return exact_mean(column)

    def average(self, column: str) -> Column:
        """The mean as a double."""
        return F.avg(column)


class Totals(Rows):
    """The same aggregates over a table made by ``add_up``."""

    def apps(self) -> Column:
        return F.coalesce(F.sum("_apps"), F.lit(0))

    def count(self, column: str) -> Column:
        return F.coalesce(F.sum(f"_count_{column}"), F.lit(0))

    def mean(self, column: str) -> Column:
        return F.try_divide(F.sum(f"_sum_{column}"), F.sum(f"_numbers_{column}"))

    def average(self, column: str) -> Column:
        return self.mean(column).cast("double")


ROWS, TOTALS = Rows(), Totals()


def add_up(df: DataFrame, by: Sequence[str | Column], columns: Sequence[str]) -> DataFrame:
    """One row per group of ``by``, null keys included, with what ``TOTALS`` needs to know of ``columns``."""
    sums = [F.count(F.lit(1)).alias("_apps")]
    for c in columns:
        number = F.col(c).try_cast(EXACT_DECIMAL)  # NaN isn't one, though it counts as a value
        sums += [F.sum(number).alias(f"_sum_{c}"), F.count(number).alias(f"_numbers_{c}"), F.count(c).alias(f"_count_{c}")]
    return df.groupBy(*by).agg(*sums)
