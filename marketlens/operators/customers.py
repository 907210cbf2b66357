"""The funnel measured on single customers: their way from first view to repeat purchase, and what cohorts are worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The event that each stage waits for, in order, and the name of the time it is reached.
JOURNEY = (("view", "viewed_at"), ("click", "clicked_at"), ("signup", "signed_up_at"), ("purchase", "purchased_at"), ("purchase", "repeated_at"))


def _walk(events: Column, reached: int) -> Column:
    """The times of the stages that ``events`` (structs of ts and event_type, in order) add after ``reached`` ones."""
    times = F.array().cast("array<timestamp>")
    waited = F.array(*[F.lit(kind) for kind, _ in JOURNEY])

    def step(found: Column, event: Column) -> Column:
        at = F.size(found) + reached + 1
        due = (at <= len(JOURNEY)) & (event["event_type"] == F.get(waited, at - 1))
        later = (F.size(found) == 0) | (event["ts"] > F.element_at(found, -1))
        return F.when(due & later, F.concat(found, F.array(event["ts"]))).otherwise(found)

    return F.aggregate(events, times, step)


def user_journeys(events: DataFrame) -> DataFrame:
    """When each user with a view reached each stage of the journey, every stage strictly later than the one before.

    Events of a user's day are walked through once for every stage the day may begin with; days are then
    put together in order. A task thus holds one day of a user, and a user's days are a few times each.
    Repeated events change nothing; events without user, time or type are ignored.
    """
    kinds = sorted({kind for kind, _ in JOURNEY})
    used = events.select("user_id", F.col("ts").cast("timestamp").alias("ts"), "event_type").dropna().where(F.col("event_type").isin(kinds))
    daily = used.groupBy("user_id", F.to_date("ts").alias("day")).agg(F.array_sort(F.collect_set(F.struct("ts", "event_type"))).alias("events"))
    ways = daily.select("user_id", "day", F.array(*[_walk(F.col("events"), n) for n in range(len(JOURNEY))]).alias("ways"))
    days = ways.where(F.exists("ways", lambda w: F.size(w) > 0)).groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("day", "ways"))).alias("days"))
    reached = F.aggregate(
        "days", F.array().cast("array<timestamp>"),
        lambda found, day: F.when(F.size(found) < len(JOURNEY), F.concat(found, F.get(day["ways"], F.size(found)))).otherwise(found),
    )
    return days.select("user_id", reached.alias("reached")).where(F.size("reached") > 0).select(
        "user_id", *[F.get("reached", F.lit(n)).alias(name) for n, (_, name) in enumerate(JOURNEY)], F.size("reached").alias("stages")
    )


def journey_funnel(journeys: DataFrame) -> DataFrame:
    """Users per stage of ``user_journeys`` and the percentage that came on from the stage before."""
    counts = journeys.agg(*[F.count(name).alias(name) for _, name in JOURNEY])
    rows = [F.struct(F.lit(n + 1).alias("stage"), F.lit(name).alias("reached"), F.col(name).alias("users"),
                     F.try_divide(F.lit(100.0) * F.col(name), F.col(JOURNEY[max(0, n - 1)][1])).alias("pct_of_previous")) for n, (_, name) in enumerate(JOURNEY)]
    return counts.select(F.inline(F.array(*rows)))


def customer_cohort_value(orders: DataFrame) -> DataFrame:
    """Retention, repeat buying and value of customers by month of first order, for every month up to the last order.

    Months in which a cohort ordered nothing are included. Orders are summed per customer and month
    first, so a customer with very many orders is one row a month.
    """
    months = lambda a, b: F.months_between(b, a).cast("int")
    monthly = orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()).groupBy(
        "o_custkey", F.trunc("o_orderdate", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("revenue"))
    customer = Window.partitionBy("o_custkey").orderBy("month")
    so_far = F.sum("orders").over(customer)
    active = monthly.select(
        "month", "revenue", F.first("month").over(customer).alias("cohort_month"),
        # The month in which the customer's orders reach two.
        ((so_far >= 2) & (so_far - F.col("orders") < 2)).alias("repeats"),
    ).groupBy("cohort_month", months(F.col("cohort_month"), F.col("month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"), F.count_if("repeats").alias("repeaters")
    )
    cohorts = active.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("customers"))
    last = active.agg(F.max(F.add_months("cohort_month", F.col("months_since"))).alias("last_month"))
    grid = cohorts.join(F.broadcast(last)).select(
        "cohort_month", "customers", F.explode(F.sequence(F.lit(0), months(F.col("cohort_month"), F.col("last_month")))).alias("months_since")
    )
    running = Window.partitionBy("cohort_month").orderBy("months_since")
    filled = grid.join(active, ["cohort_month", "months_since"], "left").fillna(0, ["active_customers", "revenue", "repeaters"])
    return filled.select(
        "cohort_month", "months_since", "customers", "active_customers", (F.lit(100.0) * F.col("active_customers") / F.col("customers")).alias("retention_pct"),
        (F.lit(100.0) * F.sum("repeaters").over(running) / F.col("customers")).alias("repeat_pct"),
        "revenue", (F.sum("revenue").over(running) / F.col("customers")).alias("value_per_customer"),
    )


def customers_to_win_back(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers away for longer than ever between two of their order days, up to the latest order day of all.

    Orders are summed per customer and day first. Customers with a single order day have no rhythm to
    compare and are left out; one missing from ``customers`` has a null name and segment.
    """
    daily = orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()).groupBy(
        F.col("o_custkey").alias("custkey"), F.to_date("o_orderdate").alias("day")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("revenue"))
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("custkey").orderBy("day")))
    today = daily.agg(F.max("day").alias("today"))
    worth = daily.withColumn("gap", gap).groupBy("custkey").agg(
        F.max("day").alias("last_order_date"), F.max("gap").alias("longest_gap_days"),
        F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    ).join(F.broadcast(today)).withColumn("days_away", F.datediff("today", "last_order_date"))
    named = customers.select(F.col("c_custkey").alias("custkey"), F.col("c_name").alias("name"), F.col("c_mktsegment").alias("market_segment"))
    return worth.where("days_away > longest_gap_days").join(named, "custkey", "left").select(
        "custkey", "name", "market_segment", "last_order_date", "days_away", "longest_gap_days", "orders", "revenue"
    )
