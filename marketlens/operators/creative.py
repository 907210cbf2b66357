"""Marketing copy generated from the funnel and search tables.

Copy is produced from templates for every qualifying row; each template
names every figure as what it is (a first-purchase rate is a first-purchase
rate). Callers may pass their own templates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import round_half_even
from marketlens.functions.quantiles import exact_percentiles
from marketlens.functions.ranking import top_k
from marketlens.functions.stats import attach
from marketlens.functions.text import fixed, render
from marketlens.operators import funnel as funnel_ops
from marketlens.operators import seo as seo_ops

HEADLINE_TEMPLATES = (
    "{segment}: {first_purchase_rate}% of sign-ups make a first purchase",
    "Join {segment}, returning {roas}x its ad spend",
    "{segment}: proven demand at {roas}x return on ad spend",
)
META_TEMPLATE = (
    "Shop {category}: compare top picks and offers. Around {volume_text} people search for {category} every month."
)
PRODUCT_TEMPLATE = (
    "{segment} has brought {total_first_purchases} first purchases, with a first-purchase rate of "
    "{first_purchase_rate}% of sign-ups."
)


def ad_headlines(metrics: DataFrame, templates: Sequence[str] = HEADLINE_TEMPLATES) -> DataFrame:
    """One headline per template for the best segment by ROAS; no rows without segments."""
    best = funnel_ops.best_worst_segment(metrics).where(F.col("which") == "best")
    base = best.select(
        "segment",
        round_half_even("first_purchase_rate", 0).alias("first_purchase_rate"),
        round_half_even("roas", 1).alias("roas"),
    )
    parts = []
    for i, template in enumerate(templates, start=1):
        fields = {
            "segment": F.col("segment"),
            "first_purchase_rate": fixed(F.col("first_purchase_rate"), 0),
            "roas": fixed(F.col("roas"), 1),
        }
        parts.append(
            base.select(F.lit(i).cast("int").alias("position"), "segment", "first_purchase_rate", "roas",
                        render(template, fields).alias("headline"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def meta_descriptions(seo_metrics: DataFrame, k: int = 3, template: str = META_TEMPLATE) -> DataFrame:
    """A search meta description for each of the ``k`` best search categories."""
    top = seo_ops.top_seo_opportunities(seo_metrics, k)
    volume_text = F.format_number(F.col("total_search_volume"), 0)
    return top.select(
        "rank", "category", volume_text.alias("volume_text"),
        render(template, {"category": F.col("category"), "volume_text": volume_text}).alias("description"),
    )


def product_descriptions(metrics: DataFrame, k: int = 2, template: str = PRODUCT_TEMPLATE) -> DataFrame:
    """Copy for the first ``k`` segments by name whose first-purchase rate is above the median."""
    med = exact_percentiles(metrics, "first_purchase_rate", {"_median": 0.5})
    above = attach(metrics, med).where(F.col("first_purchase_rate") > F.col("_median"))
    ranked = top_k(above, [F.col("segment").asc()], k, "position")
    return ranked.select(
        "position", "segment", "total_first_purchases", "first_purchase_rate",
        render(template, {
            "segment": F.col("segment"),
            "total_first_purchases": fixed(F.col("total_first_purchases"), 0),
            "first_purchase_rate": fixed(F.col("first_purchase_rate"), 1),
        }).alias("description"),
    )
