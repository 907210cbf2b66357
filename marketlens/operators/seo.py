"""Search (SEO) table: per-category totals, an opportunity score and traffic potential."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import sum_or_zero, truncate_to_long
from marketlens.functions.quantiles import exact_percentiles
from marketlens.functions.ranking import top_k
from marketlens.functions.stats import attach

# Expected click-through rate (percent) by the integer part of a search
# position 1..10; other positions up to 10 get 1, positions in (10, 20] get 1
# and positions beyond 20 get 0.5.
CTR_BY_POSITION = {1: 28, 2: 15, 3: 11, 4: 8, 5: 7, 6: 5, 7: 4, 8: 3, 9: 2, 10: 2}

# Opportunity score weights: volume, position, conversion rate.
SEO_WEIGHTS = (0.4, 0.4, 0.2)
# Volume at which the volume term saturates, and the position cut-off of the position term.
VOLUME_CAP = 10000.0
POSITION_CUTOFF = 50.0


def seo_totals(conformed: DataFrame, by: Sequence[str] = ("category",)) -> DataFrame:
    """Per non-null category: summed volume, traffic and clicks; mean position and conversion rate."""
    by = list(by)
    return (
        conformed.where(F.col("category").isNotNull())
        .groupBy(*by)
        .agg(
            sum_or_zero("search_volume", "bigint").alias("total_search_volume"),
            F.avg("avg_position").alias("avg_position"),
            F.avg("conversion_rate").alias("conversion_rate"),
            sum_or_zero("organic_traffic", "bigint").alias("total_organic_traffic"),
            sum_or_zero("clicks", "bigint").alias("total_clicks"),
        )
    )


def ctr_by_position(position: Column) -> Column:
    """Expected click-through rate (percent) of a search position."""
    table = F.create_map(*[x for k, v in CTR_BY_POSITION.items() for x in (F.lit(k), F.lit(float(v)))])
    whole = F.floor(position).cast("int")
    return (
        F.when(position <= 10, F.coalesce(F.try_element_at(table, whole), F.lit(1.0)))
        .when(position <= 20, F.lit(1.0))
        .otherwise(F.lit(0.5))
    )


def seo_metrics(totals: DataFrame) -> DataFrame:
    """Add ``opportunity_score`` and ``traffic_potential``; each term is 0 unless its input is > 0."""
    v = F.col("total_search_volume").cast("double")
    p = F.col("avg_position")
    c = F.col("conversion_rate")
    w_v, w_p, w_c = SEO_WEIGHTS
    volume = F.when(v > 0, F.least(v / F.lit(VOLUME_CAP), F.lit(1.0))).otherwise(F.lit(0.0))
    position = F.when(p > 0, F.greatest(F.lit(0.0), (F.lit(POSITION_CUTOFF) - p) / F.lit(POSITION_CUTOFF))).otherwise(F.lit(0.0))
    conversion = F.when(c > 0, c / F.lit(100.0)).otherwise(F.lit(0.0))
    return totals.select(
        "*",
        (F.lit(w_v) * volume + F.lit(w_p) * position + F.lit(w_c) * conversion).alias("opportunity_score"),
        F.when(p > 0, v * ctr_by_position(p) / F.lit(100.0)).otherwise(F.lit(0.0)).alias("traffic_potential"),
    )


def seo_table(conformed: DataFrame, by: Sequence[str] = ("category",)) -> DataFrame:
    return seo_metrics(seo_totals(conformed, by))


def seo_underperformers(metrics: DataFrame, k: int = 5, min_position: float = 10.0) -> DataFrame:
    """Categories above the median volume that rank worse than ``min_position``; the ``k`` largest."""
    med = exact_percentiles(metrics, "total_search_volume", {"_median": 0.5})
    kept = attach(metrics, med).where(
        (F.col("total_search_volume") > F.col("_median")) & (F.col("avg_position") > min_position)
    )
    return top_k(kept, [F.col("total_search_volume").desc(), F.col("category").asc()], k).select(
        "category", "total_search_volume", "avg_position", "rank"
    )


def seo_summary(metrics: DataFrame) -> DataFrame:
    """Category count, total and mean volume, mean position, total traffic potential (whole numbers)."""
    return metrics.agg(
        F.count(F.lit(1)).alias("categories"),
        F.sum("total_search_volume").cast("bigint").alias("total_search_volume"),
        truncate_to_long(F.avg("total_search_volume")).alias("avg_search_volume"),
        F.avg("avg_position").alias("avg_position"),
        truncate_to_long(F.sum("traffic_potential")).alias("total_traffic_potential"),
    )


def top_seo_opportunities(metrics: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the highest opportunity score."""
    return top_k(metrics, [F.col("opportunity_score").desc(), F.col("category").asc()], k).select(
        "rank", "category", "opportunity_score", "total_search_volume", "avg_position", "conversion_rate",
        truncate_to_long("traffic_potential").alias("traffic_potential"),
    )


def traffic_potential_share(metrics: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` categories with most traffic potential and each one's percent of those ``k``."""
    top = top_k(metrics, [F.col("traffic_potential").desc(), F.col("category").asc()], k)
    # At most k rows: a bounded single-partition window.
    total = F.sum("traffic_potential").over(Window.partitionBy(F.lit(0)))
    return top.select(
        "rank", "category", "traffic_potential",
        F.when(total > 0, F.lit(100.0) * F.col("traffic_potential") / total).otherwise(F.lit(0.0)).alias("share_pct"),
    )
