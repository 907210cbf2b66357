"""Splitting a fixed budget over campaigns by how their revenue has followed their spend."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.staging import staged

#: Days with spend and revenue that a campaign's elasticity needs.
LEAST_DAYS = 10
#: A campaign's spend may at most be halved or doubled.
MOST_CHANGE = 2.0
#: Prices tried at once in each pass over the campaigns, and the passes; together they find 14 digits.
PRICES, PASSES = 64, 8


def campaign_elasticity(rows: DataFrame) -> DataFrame:
    """Per campaign its spend and revenue, and the slope of log daily revenue over log daily spend.

    The slope is null with fewer than LEAST_DAYS days that have both, or with the same spend on all of them.
    """
    total = lambda name: F.coalesce(F.sum(name), F.lit(0.0))
    daily = rows.where(F.col("campaign").isNotNull()).groupBy("campaign", "report_date").agg(total("spend_usd").alias("spend"), total("revenue_usd").alias("revenue"))
    used = F.col("report_date").isNotNull() & (F.col("spend") > 0) & (F.col("revenue") > 0)
    on_used = lambda value: F.when(used, value)
    varied = (F.count_if(used) >= LEAST_DAYS) & (F.min(on_used(F.col("spend"))) < F.max(on_used(F.col("spend"))))
    slope = F.regr_slope(on_used(F.log("revenue")), on_used(F.log("spend")))
    return daily.groupBy("campaign").agg(F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue"), F.when(varied, slope).alias("elasticity"))


def _multiple(price: Column) -> Column:
    """By how much to multiply a campaign's spend so that its last dollar earns ``exp(price)``, within the limits."""
    limit = math.log(MOST_CHANGE)
    return F.exp(F.greatest(F.lit(-limit), F.least(F.lit(limit), (F.col("yield") - price) / (1 - F.col("elasticity")))))


def plan_campaign_budget(rows: DataFrame) -> DataFrame:
    """Each campaign's recommended spend and expected revenue if the same total is to earn the most.

    Revenue is taken to grow with spend to the power of the elasticity. The best split is the one at which
    the last dollar earns the same in every campaign not at its limit. That common price is searched for
    over all campaigns at once, many prices in each pass. Campaigns with an elasticity outside 0 to 1, or
    without spend or revenue, keep their spend.
    """
    campaigns = staged(campaign_elasticity(rows), "campaign_elasticity")
    can_move = F.coalesce((F.col("elasticity") > 0) & (F.col("elasticity") < 1) & (F.col("spend") > 0) & (F.col("revenue") > 0), F.lit(False))
    # What the last dollar earns today, as a logarithm.
    priced = campaigns.withColumn("yield", F.when(can_move, F.log(F.col("revenue") * F.col("elasticity") / F.col("spend"))))
    movable = priced.where(can_move)
    bounds = movable.agg(F.min("yield"), F.max("yield"), F.sum("spend")).first()
    low, high = (bounds[0] - 1, bounds[1] + 1) if bounds[0] is not None else (0.0, 0.0)  # the limits change a yield by less than ln 2
    for _ in range(PASSES if high > low else 0):
        step = (high - low) / PRICES
        tried = F.explode(F.transform(F.sequence(F.lit(1), F.lit(PRICES - 1)), lambda i: F.lit(low) + i * F.lit(step)))
        spent = movable.select("*", tried.alias("price")).groupBy("price").agg(F.sum(F.col("spend") * _multiple(F.col("price"))).alias("total"))
        # The higher the price, the less is spent.
        found = spent.agg(F.max(F.when(F.col("total") >= bounds[2], F.col("price"))), F.min(F.when(F.col("total") < bounds[2], F.col("price")))).first()
        low, high = low if found[0] is None else found[0], high if found[1] is None else found[1]
    multiple = F.when(can_move, _multiple(F.lit((low + high) / 2))).otherwise(1.0)
    return priced.withColumn("multiple", multiple).select(
        "campaign", "spend", "revenue", "elasticity", (F.col("multiple") * F.col("spend")).alias("recommended_spend"),
        F.when(can_move, F.col("revenue") * F.pow("multiple", "elasticity")).otherwise(F.col("revenue")).alias("expected_revenue"),
    )
