"""What successive searches of the second store show: moves in rank, and which apps compete.

A response stored more than once counts once. Copies are reduced to one row per ``response_id`` by a
hash aggregate over the app ids alone, the only part of the results that is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.joins import join_on_keys
from marketlens.functions.ranking import top_k_per_group
from marketlens.streaming.app_catalog import app_records

TERM_KEYS = ("search_term", "country")
#: Rivals returned for each app.
RIVALS = 5


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response with its app ``ids`` in rank order; null ids keep their place, failed calls have none."""
    return responses.groupBy("response_id").agg(
        *[F.any_value(c).alias(c) for c in (*TERM_KEYS, "fetched_at")], F.any_value("results.trackId").alias("ids")
    )


def _neighbours(searches: DataFrame) -> DataFrame:
    """Add to each search the one before it (``previous``) and after it (``next``) of the same term and country.

    Searches are ordered within each day, and days by their first and last search, so that a term searched
    all the time is spread over tasks. A neighbour is a struct of ``fetched_at`` and ``response_id``.
    """
    key = F.struct("fetched_at", "response_id")
    daily = [*TERM_KEYS, "day"]
    timed = searches.withColumn("day", F.to_date("fetched_at"))
    within = Window.partitionBy(*daily).orderBy("fetched_at", "response_id")
    days = Window.partitionBy(*TERM_KEYS).orderBy("day")
    edges = timed.groupBy(*daily).agg(F.min(key).alias("first"), F.max(key).alias("last")).select(
        *daily, F.lag("last").over(days).alias("before"), F.lead("first").over(days).alias("after")
    )
    placed = timed.select("*", F.lag(key).over(within).alias("_lag"), F.lead(key).over(within).alias("_lead"))
    return join_on_keys(placed, edges, daily).select(
        *searches.columns, F.coalesce("_lag", "before").alias("previous"), F.coalesce("_lead", "after").alias("next")
    )


def search_rank_changes(responses: DataFrame) -> DataFrame:
    """How each app's rank differs from the search before, for every search of a term and country but the first.

    ``movement`` is up, down, same, new (not listed before) or gone (no longer listed). Failed calls
    (null results) are passed over; an empty list is a search like any other. An app listed twice has
    its better rank. Every response sends its apps to itself and to its successor, where they meet.
    """
    searches = _neighbours(distinct_responses(responses).where(F.col("ids").isNotNull()))
    listed = searches.select(*TERM_KEYS, "response_id", "fetched_at", "previous", "next", F.posexplode("ids").alias("at", "track_id")).where(
        F.col("track_id").isNotNull()
    )
    here = F.struct("response_id", "fetched_at", (F.col("at") + 1).alias("rank"), F.lit(None).cast("int").alias("previous_rank"))
    there = F.struct(F.col("next.response_id"), F.col("next.fetched_at"), F.lit(None).cast("int").alias("rank"), (F.col("at") + 1).alias("previous_rank"))
    sent = F.array_compact(F.array(F.when(F.col("previous").isNotNull(), here), F.when(F.col("next").isNotNull(), there)))
    met = listed.select(*TERM_KEYS, "track_id", F.inline(sent)).groupBy(*TERM_KEYS, "response_id", "fetched_at", "track_id").agg(
        F.min("rank").alias("rank"), F.min("previous_rank").alias("previous_rank")
    )
    change = F.col("previous_rank") - F.col("rank")
    movement = (
        F.when(F.col("previous_rank").isNull(), "new").when(F.col("rank").isNull(), "gone")
        .when(change > 0, "up").when(change < 0, "down").otherwise("same")
    )
    return met.select(
        *TERM_KEYS, "response_id", "fetched_at", "track_id", "rank", "previous_rank", change.alias("rank_change"), movement.alias("movement")
    )


def competing_apps(responses: DataFrame, k: int = RIVALS) -> DataFrame:
    """The ``k`` apps listed in most of the same responses as each app, with the share of its responses they are in.

    Each pair is counted once, in the order of its ids and before the shuffle, then seen from both sides.
    A task keeps ``k`` rivals of an app before they are ranked, however many it meets.
    """
    listed = distinct_responses(responses).select(F.array_sort(F.array_distinct(F.array_compact("ids"))).alias("ids"))
    apps = listed.select(F.explode("ids").alias("track_id")).groupBy("track_id").agg(F.count(F.lit(1)).alias("responses"))
    firsts = listed.select("ids", F.posexplode("ids").alias("at", "a"))
    later = F.slice("ids", F.col("at") + 2, F.size("ids"))
    pairs = firsts.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_responses"))
    sides = F.array(F.struct(F.col("a").alias("track_id"), F.col("b").alias("rival_id")), F.struct(F.col("b").alias("track_id"), F.col("a").alias("rival_id")))
    both = pairs.select("shared_responses", F.inline(sides))
    best = top_k_per_group(both, ["track_id"], [F.desc("shared_responses"), F.asc("rival_id")], k)
    return best.join(apps, "track_id").select(
        "track_id", "rank", "rival_id", "shared_responses", (F.lit(100.0) * F.col("shared_responses") / F.col("responses")).alias("share_pct")
    )


#: Percentage of searchers who click a result, by its place; then for places 11 to 20, and beyond.
CLICK_RATES = (28.0, 15.0, 11.0, 8.0, 7.0, 5.0, 4.0, 3.0, 2.0, 2.0)
SECOND_PAGE, BEYOND = 1.0, 0.5


def publisher_search_share(responses: DataFrame) -> DataFrame:
    """Each publisher's share of the clicks that a month's searches for a term in a country may expect.

    Every result counts by its place. One without a publisher takes the newest that any response names
    for its app; what is left unnamed forms a publisher of its own. Results are summed per app first, so
    neither a popular term nor a popular app gathers its results in one task.
    """
    keys = [*TERM_KEYS, "month"]
    place = F.col("at") + 1
    rate = F.coalesce(F.get(F.array(*map(F.lit, CLICK_RATES)), F.col("at")), F.when(place <= 20, SECOND_PAGE).otherwise(BEYOND))
    once = responses.groupBy("response_id").agg(
        *[F.any_value(c).alias(c) for c in (*TERM_KEYS, "fetched_at")],
        F.any_value("results.trackId").alias("ids"), F.any_value("results.artistName").alias("artists"),
    )
    listed = once.select(*TERM_KEYS, F.trunc("fetched_at", "month").alias("month"), F.posexplode(F.arrays_zip("ids", "artists")).alias("at", "r"))
    by_app = listed.groupBy(*keys, F.col("r.ids").alias("track_id"), F.col("r.artists").alias("artist")).agg(F.sum(rate).alias("clicks"), F.min(place).alias("best"))
    known = app_records(responses).select("track_id", "artist_name").where(F.col("artist_name").isNotNull())
    named = by_app.where(F.col("artist").isNotNull()).select(*keys, "track_id", F.col("artist").alias("publisher"), "clicks", "best")
    unnamed = by_app.where(F.col("artist").isNull()).join(known, "track_id", "left").select(*keys, "track_id", F.col("artist_name").alias("publisher"), "clicks", "best")
    shares = named.union(unnamed).groupBy(*keys, "publisher").agg(
        F.count_distinct("track_id").alias("apps"), F.min("best").cast("int").alias("best_position"), F.sum("clicks").alias("clicks")
    )
    totals = by_app.groupBy(*keys).agg(F.sum("clicks").alias("all_clicks"))
    return join_on_keys(shares, totals, keys).select(
        "country", "search_term", "month", "publisher", "apps", "best_position", (F.lit(100.0) * F.col("clicks") / F.col("all_clicks")).alias("share_pct")
    )
