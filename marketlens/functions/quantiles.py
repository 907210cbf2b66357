"""Exact percentiles with linear interpolation, computed without a hot task.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
into one task, and a median over a whole column puts all of them in a single
task. Here the work is split instead:

1. count rows per (group, value) -- a partial aggregate, so a hot value or
   group collapses to one row per value before the shuffle;
2. give every distinct value a bucket that is monotone in the value
   (``sign(v) * floor(log2(1 + |v|) * resolution)``), so a group's values
   spread over many buckets and tasks;
3. running counts inside each (group, bucket), plus an offset per bucket from
   the small table of bucket totals, give every distinct value its rank range;
4. keep the few values whose range holds the wanted ranks and interpolate.

The value at rank ``p * (n - 1)`` is interpolated linearly between its two
neighbouring order statistics, as pandas, NumPy and DuckDB's
``quantile_cont`` do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.joins import join_on_keys

_V, _C, _B, _G = "_q_value", "_q_count", "_q_bucket", "_q_group"
# The value and row-count columns of ``value_counts``.
VALUE, COUNT = _V, _C
_BT, _OFF, _N, _CUM, _LO, _HI = "_q_btotal", "_q_offset", "_q_n", "_q_cum", "_q_lo", "_q_hi"


def value_bucket(c: Column, resolution: int = 16) -> Column:
    """A bucket number that never decreases as the value grows."""
    return (F.signum(c) * F.floor(F.log2(F.abs(c) + 1.0) * resolution)).cast("bigint")


def value_counts(df: DataFrame, value: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group and distinct non-null, non-NaN value (as a double).

    Columns: ``by`` (or a constant ``_q_group`` when there is none),
    ``_q_value`` and ``_q_count``. A partial aggregate, so a hot value or
    group is one row per task before the shuffle. Analyses that need the
    counts besides the percentiles build them once and pass them to
    ``percentiles_of_counts``, so both read one shuffle.
    """
    vcol = (F.col(value) if isinstance(value, str) else value).cast("double")
    by = list(by)
    keys = by if by else [_G]
    base = df.select(*[F.col(b) for b in by], vcol.alias(_V))
    if not by:
        base = base.withColumn(_G, F.lit(0))
    base = base.where(F.col(_V).isNotNull() & ~F.isnan(F.col(_V)))
    return base.groupBy(*keys, _V).agg(F.count(F.lit(1)).alias(_C))


def ranked_values(df: DataFrame, value: str | Column, by: Sequence[str] = (), resolution: int = 16) -> DataFrame:
    """Distinct non-null values per group with the rank range they occupy.

    Columns: ``by``, ``_q_value``, ``_q_count`` (rows with the value),
    ``_q_lo`` and ``_q_hi`` (0-based ranks ``[lo, hi)`` of those rows in the
    group's ascending order) and ``_q_n`` (non-null rows of the group).
    """
    return _rank_counts(value_counts(df, value, by), by, resolution)


def _rank_counts(counts: DataFrame, by: Sequence[str], resolution: int) -> DataFrame:
    keys = list(by) if by else [_G]
    counts = counts.withColumn(_B, value_bucket(F.col(_V), resolution))
    totals = counts.groupBy(*keys, _B).agg(F.sum(_C).alias(_BT))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    totals = totals.select(
        *keys,
        _B,
        F.coalesce(F.sum(_BT).over(before), F.lit(0)).alias(_OFF),
        F.sum(_BT).over(whole).alias(_N),
    )
    running = Window.partitionBy(*keys, _B).orderBy(_V).rowsBetween(Window.unboundedPreceding, 0)
    local = counts.withColumn(_CUM, F.sum(_C).over(running))
    ranked = join_on_keys(local, totals, [*keys, _B])
    ranked = ranked.withColumn(_HI, F.col(_CUM) + F.col(_OFF)).withColumn(_LO, F.col(_HI) - F.col(_C))
    return ranked.select(*keys, _V, _C, _LO, _HI, _N)


def exact_percentiles(
    df: DataFrame,
    value: str | Column,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    count_col: str | None = None,
    resolution: int = 16,
) -> DataFrame:
    """One row per group that has a non-null value, with one column per percentile.

    ``probs`` maps an output column name to a probability in [0, 1]. With
    ``count_col`` the number of non-null values is returned as well. Groups
    without values are absent; a global call on an empty input returns no row.
    """
    return percentiles_of_counts(value_counts(df, value, by), probs, by, count_col, resolution)


def percentiles_of_counts(
    counts: DataFrame,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    count_col: str | None = None,
    resolution: int = 16,
) -> DataFrame:
    """``exact_percentiles`` over the output of ``value_counts`` for the same ``by``."""
    by = list(by)
    keys = by if by else [_G]
    ranked = _rank_counts(counts, by, resolution)
    n1 = F.col(_N) - 1
    holds = []
    aggs = [F.max(_N).alias(_N)]
    for i, (name, p) in enumerate(probs.items()):
        pos = n1 * F.lit(float(p))
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        in_lo = (F.col(_LO) <= lo_rank) & (lo_rank < F.col(_HI))
        in_hi = (F.col(_LO) <= hi_rank) & (hi_rank < F.col(_HI))
        holds += [in_lo, in_hi]
        aggs += [F.max(F.when(in_lo, F.col(_V))).alias(f"_a{i}"), F.max(F.when(in_hi, F.col(_V))).alias(f"_b{i}")]
    cond = holds[0]
    for h in holds[1:]:
        cond = cond | h
    picked = ranked.where(cond).groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in by]
    for i, (name, p) in enumerate(probs.items()):
        pos = (F.col(_N) - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        a, b = F.col(f"_a{i}"), F.col(f"_b{i}")
        out.append((a + (b - a) * frac).alias(name))
    if count_col:
        out.append(F.col(_N).alias(count_col))
    return picked.select(*out)
