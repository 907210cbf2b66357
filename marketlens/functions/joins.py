"""Joining per-group results back together when group keys may be null.

A ``groupBy`` keeps rows whose key is null as a group of their own, but a
plain equi-join drops them, since null never equals null. Joins of one
per-group table to another therefore compare keys null-safely (``<=>``),
which Spark still plans as an equi-join (hash or sort-merge) on the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with nulls matching nulls; the keys appear once, from ``left``."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    alias = {k: f"_rk_{i}_{k}" for i, k in enumerate(keys)}
    renamed = right.select(*[F.col(c).alias(alias[c]) if c in alias else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(alias[k]))
        cond = term if cond is None else cond & term
    return left.join(renamed, on=cond, how=how).drop(*alias.values())
