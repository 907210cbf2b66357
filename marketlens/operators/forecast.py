"""Campaign revenue from month to month: what to expect, and which funnel stage caused a change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_revenue(rows: DataFrame) -> DataFrame:
    """Forecast, last month's and actual revenue per campaign for the calendar month of the latest report date.

    The forecast is the campaign's typical month: the geometric mean of one plus its revenue, over all
    months from its first on, those without revenue included. Single months vary by a factor and
    sometimes by ten, which a plain mean or last month's figure would carry on. Rows of the target month
    only enter ``actual_revenue``. Campaigns without an earlier row have no forecast.
    """
    monthly = rows.where(F.col("campaign").isNotNull()).groupBy("campaign", F.trunc("report_date", "month").alias("month")).agg(F.sum("revenue_usd").alias("revenue"))
    target = rows.agg(F.trunc(F.max("report_date"), "month").alias("target_month"))
    dated = monthly.join(F.broadcast(target))  # one row
    earlier = F.col("month") < F.col("target_month")
    in_month = lambda month: F.coalesce(F.sum(F.when(F.col("month") == month, F.col("revenue"))), F.lit(0.0))
    growth = F.sum(F.when(earlier & (F.col("revenue") > 0), F.log1p("revenue")))
    months = F.months_between(F.first("target_month"), F.min("month"))
    return dated.groupBy("campaign", "target_month").agg(
        in_month(F.add_months("target_month", F.lit(-1))).alias("last_month_revenue"),
        in_month(F.col("target_month")).alias("actual_revenue"),
        F.expm1(F.coalesce(growth, F.lit(0.0)) / F.greatest(months, F.lit(1.0))).alias("forecast_revenue"),
        F.min("month").alias("_first"),
    ).where(F.col("_first") < F.col("target_month")).drop("_first")


#: The sums that make up revenue, each per unit of the one before, and the effect of each step.
STAGES = (
    ("impressions", "impressions_effect"), ("clicks", "click_effect"), ("installs", "install_effect"),
    ("signups", "signup_effect"), ("first_purchase", "purchase_effect"), ("revenue_usd", "value_effect"),
)


def explain_revenue_changes(rows: DataFrame) -> DataFrame:
    """Each campaign's change in revenue on the month before, split into the effects of the funnel's stages.

    A stage's effect is its share of the logarithm of the change, so the effects add up to the change.
    They are null if a sum is 0 or less in either month. Months in which a campaign begins or pauses are
    included; a campaign's month meets the next by being sent there, not by a join.
    """
    names = [name for name, _ in STAGES]
    monthly = rows.where(F.col("campaign").isNotNull()).groupBy("campaign", F.trunc("report_date", "month").alias("month")).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("double").alias(name) for name in names]
    )
    span = rows.agg(F.trunc(F.min("report_date"), "month").alias("_first"), F.trunc(F.max("report_date"), "month").alias("_last"))
    sums, none = F.struct(*names), F.lit(None).cast("struct<" + ",".join(f"{name}:double" for name in names) + ">")
    here = F.struct("month", sums.alias("now"), none.alias("before"))
    there = F.struct(F.add_months("month", F.lit(1)).alias("month"), none.alias("now"), sums.alias("before"))
    met = monthly.select("campaign", F.inline(F.array(here, there))).groupBy("campaign", "month").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    dated = met.join(F.broadcast(span)).where((F.col("month") > F.col("_first")) & (F.col("month") <= F.col("_last")))  # one row
    value = lambda side, name: F.coalesce(F.col(side)[name], F.lit(0.0))
    revenue, previous = value("now", "revenue_usd"), value("before", "revenue_usd")
    change = revenue - previous
    complete = F.least(*[value(side, name) for side in ("now", "before") for name in names]) > 0
    weight = F.when(change == 0, revenue).otherwise(change / F.log(revenue / previous))
    growth = [F.log(value("now", name) / value("before", name)) for name in names]
    effects = [F.when(complete, weight * (g - b)).alias(effect) for (_, effect), g, b in zip(STAGES, growth, [F.lit(0.0), *growth])]
    return dated.select("campaign", "month", revenue.alias("revenue"), previous.alias("previous_revenue"), change.alias("change"), *effects)
