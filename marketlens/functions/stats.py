"""Summary statistics shared by the analyses.

``describe`` gives count, mean, sample standard deviation, min, quartiles
(exact, linear interpolation) and max of one or more measures in one pass
over a long (measure, value) table. ``attach`` joins a one-row aggregate to a
table: the one-row side is broadcast, which is bounded by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.quantiles import exact_percentiles
from marketlens.functions.joins import join_on_keys

DESCRIBE_COLUMNS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_KEY = "_one_row_key"


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``df``.

    An equi-join on a constant key with the one-row side broadcast; if the
    one-row side is empty the added columns are null.
    """
    left = df.withColumn(_KEY, F.lit(0))
    right = F.broadcast(one_row.withColumn(_KEY, F.lit(0)))
    return left.join(right, on=_KEY, how="left").drop(_KEY)


def long_form(df: DataFrame, columns: Sequence[str], name_col: str = "measure", value_col: str = "value",
              value_type: str = "double", keep: Sequence[str] = ()) -> DataFrame:
    """Stack columns into (name, value) rows; a narrow ``stack``, no shuffle."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as {value_type})" for c in columns)
    kept = ", ".join(f"`{k}`" for k in keep)
    prefix = f"{kept}, " if kept else ""
    return df.selectExpr(f"{prefix}stack({len(columns)}, {pairs}) as (`{name_col}`, `{value_col}`)")


def describe(long_df: DataFrame, by: Sequence[str], value_col: str = "value") -> DataFrame:
    """Describe ``value_col`` per group of ``by`` (groups without values are absent).

    Columns: ``by`` + count, mean, std, min, p25, p50, p75, max.
    """
    by = list(by)
    v = F.col(value_col)
    clean = long_df.where(v.isNotNull() & ~F.isnan(v))
    moments = clean.groupBy(*by).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quarts = exact_percentiles(clean, value_col, QUARTILES, by=by)
    if by:
        joined = join_on_keys(moments, quarts, by, how="left")
    else:
        joined = attach(moments, quarts)
    return joined.select(*by, *[F.col(c) for c in DESCRIBE_COLUMNS])


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """One-row describe of a single column."""
    return describe(df.select(F.col(column).cast("double").alias("value")), by=())


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, null when whole is 0."""
    return F.when(whole != 0, F.lit(100.0) * part / whole)
