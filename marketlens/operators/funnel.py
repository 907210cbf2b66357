"""Campaign funnel: per-segment totals, stage rates and unit economics.

The funnel table has one row per segment (and optionally per extra key such
as the source workbook). Totals are one grouped aggregate with map-side
combining, so a segment holding a large share of rows is combined in every
task before the shuffle. Rates and unit economics are zero-guarded ratios of
the totals. Everything after the totals works on the small funnel table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import guarded_ratio, sum_or_zero
from marketlens.functions.quantiles import exact_percentiles
from marketlens.functions.ranking import top_k
from marketlens.functions.stats import attach

# Totals of the funnel table: output name, role, type.
TOTALS = (
    ("total_spend", "spend", "double"),
    ("total_impressions", "impressions", "bigint"),
    ("total_clicks", "clicks", "bigint"),
    ("total_installs", "installs", "bigint"),
    ("total_signups", "signups", "bigint"),
    ("total_first_purchases", "first_purchase", "bigint"),
    ("total_repeat_purchases", "repeat_purchase", "bigint"),
    ("total_revenue", "revenue", "double"),
)
RATES = ("ctr", "install_rate", "signup_rate", "first_purchase_rate", "repeat_purchase_rate")
ECONOMICS = ("cac", "roas", "estimated_ltv", "ltv_cac_ratio")
METRICS = RATES + ECONOMICS


def funnel_totals(conformed: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Sums per non-null segment (and extra keys); nulls ignored, all-null sums 0."""
    by = list(by)
    return (
        conformed.where(F.col("segment").isNotNull())
        .groupBy(*by)
        .agg(*[sum_or_zero(role, dtype).alias(name) for name, role, dtype in TOTALS])
    )


def funnel_metrics(totals: DataFrame) -> DataFrame:
    """Add the five stage rates (percent) and CAC, ROAS, LTV and LTV:CAC; each 0 unless its denominator is > 0."""
    t = {name: F.col(name) for name, _, _ in TOTALS}
    with_rates = totals.select(
        "*",
        guarded_ratio(t["total_clicks"], t["total_impressions"], 100.0).alias("ctr"),
        guarded_ratio(t["total_installs"], t["total_clicks"], 100.0).alias("install_rate"),
        guarded_ratio(t["total_signups"], t["total_installs"], 100.0).alias("signup_rate"),
        guarded_ratio(t["total_first_purchases"], t["total_signups"], 100.0).alias("first_purchase_rate"),
        guarded_ratio(t["total_repeat_purchases"], t["total_first_purchases"], 100.0).alias("repeat_purchase_rate"),
        guarded_ratio(t["total_spend"], t["total_first_purchases"]).alias("cac"),
        guarded_ratio(t["total_revenue"], t["total_spend"]).alias("roas"),
    )
    first = F.col("total_first_purchases")
    ltv = F.when(
        first > 0,
        F.col("total_revenue") / first.cast("double") * (F.lit(1.0) + F.col("repeat_purchase_rate") / F.lit(100.0)),
    ).otherwise(F.lit(0.0))
    with_ltv = with_rates.withColumn("estimated_ltv", ltv)
    return with_ltv.withColumn("ltv_cac_ratio", guarded_ratio(F.col("estimated_ltv"), F.col("cac")))


def funnel_table(conformed: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Totals and metrics in one table."""
    return funnel_metrics(funnel_totals(conformed, by))


def funnel_averages(metrics: DataFrame) -> DataFrame:
    """Segment count and unweighted means of the rates, ROAS, CAC and LTV:CAC (means of ratios)."""
    return metrics.agg(
        F.count(F.lit(1)).alias("segments"),
        F.avg("ctr").alias("avg_ctr"),
        F.avg("install_rate").alias("avg_install_rate"),
        F.avg("signup_rate").alias("avg_signup_rate"),
        F.avg("first_purchase_rate").alias("avg_first_purchase_rate"),
        F.avg("repeat_purchase_rate").alias("avg_repeat_purchase_rate"),
        F.avg("roas").alias("avg_roas"),
        F.avg("cac").alias("avg_cac"),
        F.avg("ltv_cac_ratio").alias("avg_ltv_cac"),
    )


def _best(metric: str) -> F.Column:
    return F.min_by("segment", F.struct(-F.col(metric), F.col("segment")))


def _worst(metric: str) -> F.Column:
    return F.min_by("segment", F.struct(F.col(metric), F.col("segment")))


def funnel_kpi_summary(metrics: DataFrame) -> DataFrame:
    """Dashboard headline figures; LTV:CAC here is the ratio of the means."""
    one = metrics.agg(
        F.sum("total_spend").alias("total_spend"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("roas").alias("mean_roas"),
        F.avg("cac").alias("mean_cac"),
        F.avg("estimated_ltv").alias("mean_ltv"),
        _best("roas").alias("best_segment"),
        _worst("roas").alias("worst_segment"),
    )
    return one.select(
        "total_spend", "total_revenue", "mean_roas", "mean_cac", "mean_ltv",
        F.when(F.col("mean_cac") != 0, F.col("mean_ltv") / F.col("mean_cac")).alias("ltv_cac_of_means"),
        "best_segment", "worst_segment",
    )


def segments_by_roas(metrics: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best and ``k`` worst segments by ROAS; a segment may be in both lists."""
    cols = ["segment", "roas", "cac", "ltv_cac_ratio"]
    top = top_k(metrics, [F.col("roas").desc(), F.col("segment").asc()], k).select(F.lit("top").alias("list"), "rank", *cols)
    bottom = top_k(metrics, [F.col("roas").asc(), F.col("segment").asc()], k).select(F.lit("bottom").alias("list"), "rank", *cols)
    return top.unionByName(bottom)


def segments_by_ltv_cac(metrics: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` segments with the highest LTV:CAC."""
    return top_k(metrics, [F.col("ltv_cac_ratio").desc(), F.col("segment").asc()], k).select(
        "rank", "segment", "ltv_cac_ratio", "estimated_ltv", "cac"
    )


def best_worst_segment(metrics: DataFrame) -> DataFrame:
    """The rows of highest and lowest ROAS (ties: smallest name) with their key figures."""
    cols = ["segment", "roas", "cac", "ltv_cac_ratio", "first_purchase_rate"]
    best = top_k(metrics, [F.col("roas").desc(), F.col("segment").asc()], 1).select(F.lit("best").alias("which"), *cols)
    worst = top_k(metrics, [F.col("roas").asc(), F.col("segment").asc()], 1).select(F.lit("worst").alias("which"), *cols)
    return best.unionByName(worst)


def segments_by_profit(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` segments with the largest profit (revenue minus spend, an amount)."""
    with_profit = metrics.withColumn("profit", F.col("total_revenue") - F.col("total_spend"))
    return top_k(with_profit, [F.col("profit").desc(), F.col("segment").asc()], k).select(
        "rank", "segment", "profit", "total_revenue", "total_spend"
    )


def funnel_metric_matrix(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Rates and ROAS of the first ``k`` segments by name, in long form."""
    first = metrics.orderBy(F.col("segment").asc()).limit(k)
    names = ["ctr", "install_rate", "signup_rate", "first_purchase_rate", "repeat_purchase_rate", "roas"]
    pairs = ", ".join(f"'{n}', cast({n} as double)" for n in names)
    return first.selectExpr("segment", f"stack({len(names)}, {pairs}) as (metric, value)")


def metric_percentiles(metrics: DataFrame, probs: dict[str, tuple[str, float]]) -> DataFrame:
    """One row of percentiles of funnel metrics: name -> (metric column, probability)."""
    out = None
    for name, (column, p) in probs.items():
        part = exact_percentiles(metrics, column, {name: p})
        out = part if out is None else attach(out, part)
    return out


# Length of the trailing window of the daily trend, in calendar days.
TREND_DAYS = 7


def segment_daily_trend(conformed: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Per segment and report date: spend, revenue and ROAS, with trailing ``days``-day figures.

    ``conformed`` is the funnel projection with ``report_date`` kept. Daily
    totals are one grouped aggregate (combined map-side, so a hot segment is
    one row per task and date before the shuffle); the trailing window then
    runs over at most one row per segment and calendar day. The moving
    averages divide the window's sums by ``days``: a day without rows spent
    and earned nothing. ``roas_7d`` is the window's revenue over its spend,
    0 unless that spend is > 0, like the daily ``roas``.
    """
    daily = (
        conformed.where(F.col("segment").isNotNull() & F.col("report_date").isNotNull())
        .groupBy("segment", "report_date")
        .agg(sum_or_zero("spend", "double").alias("spend"), sum_or_zero("revenue", "double").alias("revenue"))
    )
    trailing = (
        Window.partitionBy("segment").orderBy(F.unix_date(F.col("report_date"))).rangeBetween(-(days - 1), 0)
    )
    spend_w, revenue_w = F.sum("spend").over(trailing), F.sum("revenue").over(trailing)
    return daily.select(
        "segment", "report_date", "spend", "revenue",
        guarded_ratio("revenue", "spend").alias("roas"),
        (spend_w / F.lit(float(days))).alias("spend_7d_avg"),
        (revenue_w / F.lit(float(days))).alias("revenue_7d_avg"),
        guarded_ratio(revenue_w, spend_w).alias("roas_7d"),
    )


# Campaign names end in ``_<channel>_<region>_<number>`` (for example ``brand_search_jp_00``);
# the theme in front may itself hold underscores.
CAMPAIGN_NAME_TAIL = r"_([^_]+)_([^_]+)_[0-9]+$"


def campaign_name_parts(name) -> tuple[F.Column, F.Column]:
    """Channel and region read from the end of a trimmed, lower-cased campaign name; null when it does not fit."""
    clean = F.lower(F.trim(F.col(name) if isinstance(name, str) else name))
    fits = clean.rlike(CAMPAIGN_NAME_TAIL)
    channel = F.when(fits, F.regexp_extract(clean, CAMPAIGN_NAME_TAIL, 1))
    region = F.when(fits, F.regexp_extract(clean, CAMPAIGN_NAME_TAIL, 2))
    return channel, region


def channel_region_funnel(conformed: DataFrame) -> DataFrame:
    """The funnel table per advertising channel and region, read from the campaign names.

    Segments whose name does not fit ``theme_channel_region_NN`` (an empty
    name, for instance) are kept together under a null channel and region,
    so the totals add up to those of the per-segment funnel table.
    ``campaigns`` counts distinct trimmed, lower-cased names. The first
    aggregate is per campaign (combined map-side, so a hot campaign is one
    row per task before the shuffle); the name is parsed once per campaign
    on its result, and the roll-up to channel and region runs over at most
    one row per campaign.
    """
    keyed = conformed.where(F.col("segment").isNotNull()).withColumn("_campaign", F.lower(F.trim("segment")))
    channel, region = campaign_name_parts("_campaign")
    per_campaign = funnel_totals(keyed, by=("_campaign",)).select(
        "*", channel.alias("channel"), region.alias("region")
    )
    totals = per_campaign.groupBy("channel", "region").agg(
        F.count(F.lit(1)).alias("campaigns"),
        *[F.sum(name).cast(dtype).alias(name) for name, _, dtype in TOTALS],
    )
    return funnel_metrics(totals)
