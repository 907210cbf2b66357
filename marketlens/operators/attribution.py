"""Which campaigns earn the credit for sales: each sale is shared out over the touches that led to it.

No touch is ever paired with a sale. How many touches lie in the week before a sale, and what was sold in
the week after a touch, are differences of running totals, so a user with very many events costs no more
per event than others. The totals run through a day of a user at a time and carry on from day to day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.staging import staged

TOUCHES = ("view", "click")
SALE = "purchase"
DAY = 86_400_000_000
#: Microseconds within which a touch must be followed by the sale.
REACH = 7 * DAY


def _so_far(marks: DataFrame, asked: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """``asked`` with the totals of a user's ``amounts`` in ``marks`` up to its time ``until``, and the ``latest`` mark's time."""
    both = marks.select("user_id", F.col("at").alias("until"), *amounts, F.col("at").alias("latest")).unionByName(
        asked.withColumn("asked", F.lit(True)), allowMissingColumns=True
    ).withColumn("day", F.expr(f"until div {DAY}"))
    totals = lambda: [*[F.sum(a).alias(a) for a in amounts], F.max("latest").alias("latest")]
    in_day = Window.partitionBy("user_id", "day").orderBy("until").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("user_id", "day").agg(*totals()).select(
        "user_id", "day", *[F.sum(a).over(before).alias(f"{a}_before") for a in amounts], F.max("latest").over(before).alias("latest_before")
    )
    running = both.withColumns({**{a: F.sum(a).over(in_day) for a in amounts}, "latest": F.max("latest").over(in_day)}).where("asked")
    added = {a: F.coalesce(a, F.lit(0)) + F.coalesce(f"{a}_before", F.lit(0)) for a in amounts}
    return running.join(days, ["user_id", "day"]).withColumns({**added, "latest": F.coalesce("latest", "latest_before")}).select(
        *asked.columns, *amounts, "latest"
    )


def _between(ends: Sequence[tuple[str, Column]]) -> Column:
    """One row for each named end of a stretch of time, to ask for the totals up to there."""
    return F.inline(F.array(*[F.struct(F.lit(name).alias("end"), at.alias("until")) for name, at in ends]))


def attribute_revenue(events: DataFrame) -> DataFrame:
    """Per campaign the touches, the sales they led to, and their revenue by even shares and by last touch.

    A touch leads to a user's sales later than itself by up to REACH. Touches at one instant that are a
    sale's latest share it evenly. The row without a campaign holds the sales that no touch led to. Events that
    are equal in every column count once; those without user, time, campaign or value are ignored.
    """
    known = staged(events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*TOUCHES, SALE)).distinct().select(
        "user_id", F.unix_micros(F.col("ts").cast("timestamp")).alias("at"), "event_type", "value",
        F.get_json_object("props", "$.k").try_cast("bigint").alias("campaign"),
    ), "touches_and_sales")
    touches = known.where(F.col("event_type").isin(*TOUCHES) & F.col("campaign").isNotNull()).groupBy("user_id", "at", "campaign").agg(F.count(F.lit(1)).alias("touches"))
    sales = known.where((F.col("event_type") == SALE) & F.col("value").isNotNull()).groupBy("user_id", "at").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("value").alias("revenue")
    )
    # Touches of the week before each moment with sales.
    at, end = F.col("at"), F.col("end")
    week = sales.select("*", _between([("last", at - 1), ("first", at - REACH - 1)]))
    led = staged(_so_far(touches, week, ["touches"]).groupBy("user_id", "at").agg(
        F.first("purchases").alias("purchases"), F.first("revenue").alias("revenue"),
        F.sum(F.when(end == "last", F.col("touches")).otherwise(-F.col("touches"))).alias("touches"),
        F.max(F.when(end == "last", F.col("latest"))).alias("latest"),
    ), "sales_led_to")
    won = led.where("touches > 0")
    # Sales of the week after each touch. Exact decimals keep differences of long totals exact.
    marks = won.select("user_id", "at", "purchases", (F.col("revenue") / F.col("touches")).cast("decimal(28,12)").alias("share"))
    after = _so_far(marks, touches.select("*", _between([("now", at), ("week", at + REACH)])), ["purchases", "share"])
    of = lambda which, amount: F.max(F.when(end == which, F.col(amount)))
    sold = after.groupBy("user_id", "campaign", "at").agg(
        F.first("touches").alias("touches"), of("now", "purchases").alias("now"), of("week", "purchases").alias("week"),
        (of("week", "share") - of("now", "share")).cast("double").alias("share"),
    )
    # A sale counts for the campaign's latest touch before it, so for each campaign once.
    following = F.lead("now").over(Window.partitionBy("user_id", "campaign").orderBy("at"))
    by_share = sold.withColumn("owned", F.least("week", following) - F.col("now")).groupBy("campaign").agg(
        F.sum("touches").alias("touches"), F.sum("owned").alias("purchases"), F.sum(F.col("touches") * F.col("share")).alias("shared_revenue")
    )
    latest = won.groupBy("user_id", F.col("latest").alias("at")).agg(F.sum("revenue").alias("revenue"))
    tied = F.sum("touches").over(Window.partitionBy("user_id", "at"))
    by_last = touches.withColumn("part", F.col("touches") / tied).join(latest, ["user_id", "at"]).groupBy("campaign").agg(
        F.sum(F.col("revenue") * F.col("part")).alias("last_touch_revenue")
    )
    alone = led.where("touches = 0").agg(F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return by_share.join(by_last, "campaign", "left").fillna(0.0, ["last_touch_revenue"]).unionByName(alone.select(
        F.lit(None).cast("bigint").alias("campaign"), F.lit(0).cast("bigint").alias("touches"), "purchases",
        F.col("revenue").alias("shared_revenue"), F.col("revenue").alias("last_touch_revenue"),
    ))
