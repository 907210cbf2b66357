"""Journeys, rank changes, rivals and forecasts on made-up rows with ties, repeats and nulls, against plain loops."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlens.operators import app_matching, customers, forecast, search_results
from marketlens.sources.appstore import RESPONSE_SCHEMA

DAY = dt.datetime(2024, 5, 1)


def walk(events):
    """The times at which one user's events, in order, reach each stage."""
    times = []
    for at, kind in sorted(events):
        if len(times) < 5 and kind == customers.JOURNEY[len(times)][0] and (not times or at > times[-1]):
            times.append(at)
    return times


def test_journeys_equal_walking_through_the_events(spark):
    pick = random.Random(2)
    kinds = ["view", "click", "signup", "purchase", "error", "View", None]
    # Few distinct times, so that many events fall on one instant; user 0 has most of all events.
    events = [(pick.choice([0, 0, 0, *range(1, 40), None]), DAY + dt.timedelta(hours=pick.choice([None, *range(0, 400, 5)]) or 0), pick.choice(kinds)) for _ in range(3_000)]
    events += events[:500] + [(1, None, "view")]
    got = {r.user_id: [t for t in tuple(r)[1:6] if t] for r in customers.user_journeys(spark.createDataFrame(events, "user_id long, ts timestamp, event_type string")).collect()}
    by_user = {}
    for user, at, kind in events:
        if None not in (user, at, kind):
            by_user.setdefault(user, []).append((at, kind))
    want = {u: walk(e) for u, e in by_user.items()}
    assert got == {u: times for u, times in want.items() if times}
    assert max(map(len, want.values())) == 5


def test_journey_funnel(spark):
    at = [DAY + dt.timedelta(hours=h) for h in range(3)]
    rows = [(1, "view", at[0]), (1, "click", at[1]), (2, "view", at[0]), (2, "click", at[0]), (3, "view", at[2])]
    journeys = customers.user_journeys(spark.createDataFrame(rows, "user_id long, event_type string, ts timestamp"))
    assert [tuple(r)[1:] for r in customers.journey_funnel(journeys).orderBy("stage").collect()] == [
        ("viewed_at", 3, 100.0), ("clicked_at", 1, 100.0 / 3), ("signed_up_at", 0, 0.0), ("purchased_at", 0, None), ("repeated_at", 0, None),
    ]


def searches(spark, lists):
    """Made-up responses from (id, term, day, app ids); every one is stored twice."""
    app = lambda i: (i, f"App {i}", None, None, None, None, None, None, None, None)
    rows = [(n, term, "us", DAY + dt.timedelta(days=day), None, None if ids is None else [app(i) for i in ids]) for n, term, day, ids in lists]
    return spark.createDataFrame(rows * 2, RESPONSE_SCHEMA)


def test_rank_changes(spark):
    lists = [(5, "a", 0, [1, 2, 3]), (4, "a", 0, [2, None, 1, 2]), (6, "a", 1, None), (7, "a", 9, []), (8, "a", 9, [3]), (9, "b", 0, [1]), (3, "a", -1, [1])]
    got = {(r.response_id, r.track_id): (r.rank, r.previous_rank, r.rank_change, r.movement) for r in search_results.search_rank_changes(searches(spark, lists)).collect()}
    assert got == {
        (4, 1): (3, 1, -2, "down"), (4, 2): (1, None, None, "new"),
        (5, 1): (1, 3, 2, "up"), (5, 2): (2, 1, -1, "down"), (5, 3): (3, None, None, "new"),
        (7, 1): (None, 1, None, "gone"), (7, 2): (None, 2, None, "gone"), (7, 3): (None, 3, None, "gone"), (8, 3): (1, None, None, "new"),
    }


def test_rivals(spark):
    lists = [(1, "a", 0, [1, 2, 2, None]), (2, "a", 0, [2, 1, 3]), (3, "b", 0, [9]), (4, "b", 0, None), (5, "c", 0, [1, *range(10, 17)])]
    got = {}
    for r in search_results.competing_apps(searches(spark, lists)).orderBy("track_id", "rank").collect():
        got.setdefault(r.track_id, []).append((r.rival_id, r.shared_responses, round(r.share_pct, 3)))
    assert got[1] == [(2, 2, 66.667), (3, 1, 33.333), (10, 1, 33.333), (11, 1, 33.333), (12, 1, 33.333)]
    assert got[2] == [(1, 2, 100.0), (3, 1, 50.0)] and 9 not in got


def test_forecast_ignores_the_target_month_and_beats_last_month(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/campaign_rows.parquet")
    before = {r.campaign: r for r in forecast.forecast_revenue(rows).collect()}
    changed = rows.withColumn("revenue_usd", F.when(F.month("report_date") == 12, 1e6).otherwise(F.col("revenue_usd")))
    after = {r.campaign: r.forecast_revenue for r in forecast.forecast_revenue(changed).collect()}
    assert after == {c: r.forecast_revenue for c, r in before.items()}
    miss = lambda column: sum(abs(r[column] - r.actual_revenue) for r in before.values())
    assert miss("forecast_revenue") < 0.8 * miss("last_month_revenue")
    # A made-up campaign without revenue, one that begins in the target month, and one that only loses money.
    rows = [("idle", "2024-01-05", None), ("idle", "2024-03-01", 5.0), ("new", "2024-03-02", 9.0), ("refunds", "2024-02-01", -4.0), (None, "2024-01-01", 1.0)]
    table = spark.createDataFrame(rows, "campaign string, report_date string, revenue_usd double").withColumn("report_date", F.to_date("report_date"))
    assert {tuple(r)[0:1] + tuple(r)[2:] for r in forecast.forecast_revenue(table).collect()} == {("idle", 0.0, 5.0, 0.0), ("refunds", -4.0, 0.0, 0.0)}


def test_names_are_compared_without_case_and_extra_space(spark):
    texts = [" My  App\n", "MY APP", "my-app", "  ", None]
    keys = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(app_matching.name_key(F.col("t"))).collect()]
    assert keys == ["my app", "my app", "my-app", None, None]
