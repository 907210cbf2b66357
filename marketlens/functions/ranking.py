"""Top-k helpers with explicit, total tie-breaking orders.

``orderBy(...).limit(k)`` plans as a bounded top-k (each task keeps k rows),
so it never sorts or gathers a whole table. Ranks are attached after the
limit, over at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank column.

    ``order`` must break every tie, so the result is the same on every run.
    """
    limited = df.orderBy(*order).limit(k)
    # A one-partition window over at most k rows numbers them in order.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of every group in ``order``, ranked 1..k within the group.

    A ``row_number`` filter over a partitioned window; Spark pushes the limit
    below the shuffle (a group limit per task), so a big group ships k rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """1-based rank of every row of a small table (one row per category or segment).

    Used only on grouped results whose row count is the number of groups.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
