"""Right-closed value bands and histogram bins.

Bands are labelled with a ``when`` chain on ``<=`` (so 1.00 falls in
'$0-1'), counted with a grouped aggregate, and joined to the fixed list of
band labels so that empty bands appear with 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.joins import join_on_keys

# Price bands of the one-store analysis: upper edges (right-closed) and labels.
STORE_PRICE_BANDS = ((1.0, "$0-1"), (5.0, "$1-5"), (10.0, "$5-10"), (20.0, "$10-20"), (None, "$20+"))
# Price bands of the cross-platform analysis.
UNIFIED_PRICE_BANDS = (
    (1.0, "$0-1"), (3.0, "$1-3"), (5.0, "$3-5"), (10.0, "$5-10"), (20.0, "$10-20"), (None, "$20+"),
)
# Size bands in megabytes.
SIZE_BANDS = ((10.0, "Small"), (50.0, "Medium"), (100.0, "Large"), (500.0, "Very Large"), (None, "Huge"))


def band_label(c: Column, bands: Sequence[tuple[float | None, str]], lower: float = 0.0) -> Column:
    """Label of the right-closed band (previous edge, edge] holding the value.

    Values at or below ``lower`` and nulls get no band. ``None`` as the last
    edge means no upper limit.
    """
    expr = None
    for edge, label in bands:
        cond = c <= F.lit(edge) if edge is not None else F.lit(True)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(c > F.lit(lower), expr)


def band_frame(spark: SparkSession, bands: Sequence[tuple[float | None, str]]) -> DataFrame:
    """The fixed band list as a small table: band, band_order."""
    rows = [(label, i + 1) for i, (_, label) in enumerate(bands)]
    return spark.createDataFrame(rows, "band string, band_order int")


def banded_counts(df: DataFrame, value: str, bands: Sequence[tuple[float | None, str]], lower: float = 0.0) -> DataFrame:
    """Rows per band, every band present: band, band_order, apps."""
    counted = (
        df.select(band_label(F.col(value), bands, lower).alias("band"))
        .where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("apps"))
    )
    return with_every_band(counted, bands)


def with_every_band(counted: DataFrame, bands: Sequence[tuple[float | None, str]]) -> DataFrame:
    """Counts per band (band, apps) completed by the bands without rows: band, band_order, apps."""
    # The band list has a handful of rows; broadcasting it is bounded.
    labels = F.broadcast(band_frame(counted.sparkSession, bands))
    return (
        labels.join(counted, on="band", how="left")
        .select("band", "band_order", F.coalesce(F.col("apps"), F.lit(0)).cast("bigint").alias("apps"))
    )


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = (), copies: str | None = None) -> DataFrame:
    """Equal-width histogram from min to max, empty bins included.

    Edges are ``e_i = a + i * (b - a) / n``; a value's bin is 1 plus the
    number of inner edges ``e_1 .. e_(n-1)`` that are <= it, so bins are
    left-closed and the last holds the maximum. A constant column is widened
    to [a - 0.5, a + 0.5]. The bin is found arithmetically and then corrected
    against the same edge expressions, so it agrees with edge comparison.
    ``copies`` names the column that says how many rows each row stands for.

    Columns: ``by``, bin, lower, upper, count.
    """
    out_keys = list(by)
    v = F.col(value).cast("double")
    n_rows = F.col(copies) if copies else F.lit(1)
    data = df.select(*out_keys, v.alias("_h_v"), n_rows.alias("_h_n")).where(F.col("_h_v").isNotNull() & ~F.isnan("_h_v"))
    # A global histogram is one group under a constant key, so every join below is an equi-join.
    by = out_keys if out_keys else ["_h_g"]
    if not out_keys:
        data = data.withColumn("_h_g", F.lit(0))
    # One row per group: its range.
    ranges = data.groupBy(*by).agg(F.min("_h_v").alias("_h_min"), F.max("_h_v").alias("_h_max"))
    ranges = ranges.select(
        *by,
        F.when(F.col("_h_min") == F.col("_h_max"), F.col("_h_min") - 0.5).otherwise(F.col("_h_min")).alias("_h_a"),
        F.when(F.col("_h_min") == F.col("_h_max"), F.col("_h_max") + 0.5).otherwise(F.col("_h_max")).alias("_h_b"),
    )
    n = float(bins)

    def edge(i: Column) -> Column:
        return F.col("_h_a") + i * (F.col("_h_b") - F.col("_h_a")) / F.lit(n)

    # The range table has one row per group; a single global row is broadcast.
    joined = join_on_keys(data, ranges if out_keys else F.broadcast(ranges), by)
    guess = F.floor((F.col("_h_v") - F.col("_h_a")) / (F.col("_h_b") - F.col("_h_a")) * F.lit(n))
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1)).cast("int")
    joined = joined.withColumn("_h_k", guess)
    # Correct the guess by one step either way against the exact edges.
    k = F.col("_h_k")
    k = F.when((k < bins - 1) & (edge(k + 1) <= F.col("_h_v")), k + 1).otherwise(k)
    joined = joined.withColumn("_h_k", k)
    k = F.col("_h_k")
    k = F.when((k > 0) & (edge(k) > F.col("_h_v")), k - 1).otherwise(k)
    counted = (
        joined.withColumn("_h_k", k)
        .groupBy(*by, "_h_k")
        .agg(F.sum("_h_n").alias("count"))
    )
    all_bins = ranges.select(*by, "_h_a", "_h_b", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_h_k"))
    return join_on_keys(all_bins, counted, [*by, "_h_k"], how="left").select(
        *out_keys,
        (F.col("_h_k") + 1).cast("int").alias("bin"),
        edge(F.col("_h_k")).alias("lower"),
        edge(F.col("_h_k") + 1).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
