"""Apps of both stores compared by name.

Names are compared in lower case, without outer white space and with single spaces inside. Each store is
reduced to one row per name before the two meet, so a name shared by very many apps costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.appstore import explode_results
from marketlens.sources.staging import staged

#: Look-alike names have at least LEAST_LENGTH characters and differ by at most EDITS of them.
LEAST_LENGTH, EDITS = 8, 2
#: Names up to this length are compared by what is left of them without some characters, longer ones by segments.
SHORT = 40


def name_key(name: Column) -> Column:
    """The form in which names are compared; null for blank ones."""
    plain = F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))
    return F.when(plain != "", plain)


def match_apps_across_stores(cleaned_unified: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per name found in both stores: how many apps bear it, their best rating and most reviews.

    ``same_developer`` tells whether one developer offers an app of that name in both stores. A rating
    of 0 counts as none. Repeated responses change nothing.
    """
    r = F.col("r")
    play = cleaned_unified.select(name_key(F.col("app")).alias("name_key"), name_key(F.col("developer")).alias("developer"), "rating", "reviews")
    store = explode_results(responses).select(
        r["trackId"].alias("track_id"), name_key(r["trackName"]).alias("name_key"), name_key(r["artistName"]).alias("developer"),
        r["averageUserRating"].alias("rating"), r["userRatingCount"].alias("reviews"),
    ).where(F.col("track_id").isNotNull())
    best = lambda side: (
        F.max(F.when((F.col("rating") != 0) & ~F.isnan("rating"), F.col("rating"))).alias(f"{side}_rating"), F.max("reviews").cast("bigint").alias(f"{side}_reviews")
    )
    play_names = play.where(F.col("name_key").isNotNull()).groupBy("name_key").agg(F.count(F.lit(1)).alias("play_listings"), *best("play"))
    store_names = store.where(F.col("name_key").isNotNull()).groupBy("name_key").agg(F.count_distinct("track_id").alias("appstore_apps"), *best("appstore"))
    offers = [t.select("name_key", "developer").dropna().distinct() for t in (play, store)]
    shared = offers[0].join(offers[1], ["name_key", "developer"]).select("name_key").distinct().withColumn("same_developer", F.lit(True))
    return play_names.join(store_names, "name_key").join(shared, "name_key", "left").select(
        "name_key", "play_listings", "appstore_apps", F.coalesce("same_developer", F.lit(False)).alias("same_developer"),
        "play_rating", "appstore_rating", (F.col("appstore_rating") - F.col("play_rating")).alias("rating_gap"), "play_reviews", "appstore_reviews",
    )


def _shortened(name: Column) -> Column:
    """A name with each one of its characters left out."""
    return F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def _remnants(name: Column) -> Column:
    """Hashes of the name without up to two of its characters. Names two edits apart have one in common."""
    once = _shortened(name)
    return F.transform(F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, _shortened)))), lambda left: F.xxhash64(left))


def _segment(name: Column, length: Column, number: int, shift: int) -> Column:
    """A hash of the third of ``name`` that stands where a name of that length has its own, but for a shift."""
    start, end = F.floor(length * number / (EDITS + 1)), F.floor(length * (number + 1) / (EDITS + 1))
    return F.when(start + shift >= 0, F.xxhash64(length.cast("int"), F.lit(number), F.substring(name, (start + shift + 1).cast("int"), (end - start).cast("int"))))


def lookalike_apps(listings: DataFrame) -> DataFrame:
    """Pairs of different names one or two edits apart, the one with more reviews first.

    ``listings`` needs app_name, developer and review_count. An edit inserts, removes or replaces one
    character. Blank names and developers match nothing, and repeated listings change nothing. Names meet
    only where they share a key: short ones a remnant, long ones a third that no edit has touched, which
    edits before it may have shifted.
    """
    spark = listings.sparkSession
    named = listings.select(name_key(F.col("app_name")).alias("name"), name_key(F.col("developer")).alias("developer"), "review_count")
    offers = staged(named.where(F.length("name") >= LEAST_LENGTH).groupBy("name", "developer").agg(F.max("review_count").cast("bigint").alias("reviews")), "offers")
    names = offers.groupBy("name").agg(F.max("reviews").alias("reviews"))
    # Each name becomes hundreds of keys, so the few names are spread over many tasks first.
    spread = names.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "name")
    name, length = F.col("name"), F.length("name")
    thirds = range(EDITS + 1)
    own = F.array(*[_segment(name, length, n, 0) for n in thirds])
    sought = F.array(*[_segment(name, length - less, n, s) for less in range(EDITS + 1) for n in thirds for s in range(-EDITS, EDITS + 1)])
    # Around the limit names have both kinds of keys, so no pair is missed whose lengths lie on either side.
    remnants, segments = F.when(length <= SHORT + EDITS, _remnants(name)), length > SHORT
    keys = lambda segment_keys: spread.select("name", "reviews", F.explode(F.array_compact(F.concat(
        F.coalesce(remnants, F.array().cast("array<bigint>")), F.when(segments, segment_keys).otherwise(F.array().cast("array<bigint>"))
    ))).alias("key"))
    a, b = keys(own).alias("a"), keys(sought).alias("b")
    edits = F.levenshtein(F.col("a.name"), F.col("b.name"), EDITS)
    near = a.join(b, F.col("a.key") == F.col("b.key")).where((F.col("a.name") != F.col("b.name")) & (edits > 0))
    known = lambda side: F.coalesce(F.col(f"{side}.reviews"), F.lit(-1))
    a_first = (known("a") > known("b")) | ((known("a") == known("b")) & (F.col("a.name") < F.col("b.name")))
    pick = lambda column, first: F.when(first, F.col(f"a.{column}")).otherwise(F.col(f"b.{column}"))
    pairs = near.select(
        pick("name", a_first).alias("app_name"), pick("name", ~a_first).alias("lookalike_name"), edits.alias("edits"),
        pick("reviews", a_first).alias("app_reviews"), pick("reviews", ~a_first).alias("lookalike_reviews"),
    ).distinct()
    makers = offers.where(F.col("developer").isNotNull()).select("name", "developer")
    shared = pairs.select("app_name", "lookalike_name").join(makers.withColumnRenamed("name", "app_name"), "app_name").join(
        makers.withColumnRenamed("name", "lookalike_name"), ["lookalike_name", "developer"]
    ).select("app_name", "lookalike_name").distinct().withColumn("same_developer", F.lit(True))
    return pairs.join(shared, ["app_name", "lookalike_name"], "left").fillna(False, ["same_developer"])
