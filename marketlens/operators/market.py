"""Cross-platform market analyses over the unified catalog.

Inputs are the twelve-column unified catalog (``catalog.unify_catalogs``)
unless stated; analyses with a parameter ``over`` also work on its
``market_totals``, given ``TOTALS``. Statistics over the whole catalog (totals, the review
percentile of high performers) are one-row aggregates attached with a
broadcast of that one row, never unpartitioned windows over the data. Only
per-category tables, whose size does not grow with the data, are scaled or
ranked with whole-table windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import bands as B
from marketlens.functions.numeric import exact_mean, round_half_even, rounded_mean
from marketlens.functions.quantiles import exact_percentiles
from marketlens.functions.ranking import rank_all, top_k, top_k_per_group
from marketlens.functions.stats import attach, pct
from marketlens.functions.totals import ROWS, TOTALS, Rows, add_up
from marketlens.operators.catalog import APP_STORE, GOOGLE_PLAY

# What the analyses of high performers and of category performance read of the unified catalog.
PERFORMER_COLUMNS = ("app_name", "platform", "category", "rating", "review_count", "price_usd", "size_mb")
PERFORMANCE_COLUMNS = ("category", "rating", "review_count", "price_usd", "size_mb")

# Weights of the market opportunity score: competition, engagement, quality gap.
OPPORTUNITY_WEIGHTS = (0.4, 0.3, 0.3)


def _small_total(grouped: DataFrame, count_col: str) -> DataFrame:
    """Add the sum of ``count_col`` over a grouped table with a handful of rows."""
    # The grouped table has one row per platform or type: a bounded, tiny window.
    return grouped.withColumn("_total", F.sum(count_col).over(Window.partitionBy(F.lit(0))))


def market_totals(unified: DataFrame) -> DataFrame:
    """The apps added up by platform, type, category and price band; only paid apps have a band.

    Its size depends on the number of categories, not of apps.
    """
    band = B.band_label(F.col("price_usd"), B.UNIFIED_PRICE_BANDS).alias("price_range")
    return add_up(unified, ["platform", "type", "category", band], ["rating", "review_count", "price_usd"])


def platform_distribution(unified: DataFrame, over: Rows = ROWS) -> DataFrame:
    """Apps and percent share per platform."""
    per = unified.groupBy("platform").agg(over.apps().alias("apps"))
    per = _small_total(per, "apps")
    return per.select("platform", "apps", pct(F.col("apps"), F.col("_total")).alias("pct"))


def platform_ratings(unified: DataFrame, over: Rows = ROWS) -> DataFrame:
    """Mean rating (3 dp) and number of ratings per platform."""
    return unified.groupBy("platform").agg(
        F.bround(over.mean("rating"), 3).cast("double").alias("mean_rating"), over.count("rating").alias("rating_count")
    )


def platform_prices(unified: DataFrame, over: Rows = ROWS) -> DataFrame:
    """Mean price (2 dp) and priced apps per platform and non-null type."""
    return (
        unified.where(F.col("type").isNotNull())
        .groupBy("platform", "type")
        .agg(F.bround(over.mean("price_usd"), 2).cast("double").alias("mean_price"), over.count("price_usd").alias("price_count"))
    )


def platform_profile(store_unified: DataFrame, top: int = 5) -> DataFrame:
    """Per platform of the one-store unified catalog: size, rating, price, share free, top categories."""
    # The only pass over the apps; every figure then comes from one row per platform and category.
    cells = store_unified.groupBy("platform", "category").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("rating").alias("_rating"), F.count("rating").alias("_ratings"),
        F.sum("price").alias("_price"), F.count("price").alias("_prices"),
        F.count_if(F.col("price") == 0).alias("_free"),
    )
    largest = Window.partitionBy("platform").orderBy(F.col("category").isNull(), F.col("_n").desc(), F.col("category"))
    listed = F.when((F.col("_r") <= top) & F.col("category").isNotNull(), F.struct("_r", "category"))
    per = cells.withColumn("_r", F.row_number().over(largest)).groupBy("platform").agg(
        F.sum("_n").alias("apps"),
        F.try_divide(F.sum("_rating"), F.sum("_ratings")).alias("mean_rating"),
        F.try_divide(F.sum("_price"), F.sum("_prices")).alias("mean_price"),
        F.sum("_free").alias("_free"),
        F.transform(F.sort_array(F.collect_list(listed)), lambda s: s["category"]).alias("top_categories"),
    )
    return _small_total(per, "apps").select(
        "platform",
        "apps",
        "mean_rating",
        "mean_price",
        pct(F.col("_free"), F.col("apps")).alias("pct_free"),
        "top_categories",
        F.col("_total").cast("bigint").alias("total_apps"),
    )


def category_performance(unified: DataFrame, min_rows: int = 5) -> DataFrame:
    """Rating, engagement, price and size per category with at least ``min_rows`` rows (2 dp)."""
    base = unified.where(F.col("category").isNotNull())
    per = (
        base.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            rounded_mean("rating").alias("avg_rating"),
            F.count("rating").alias("app_count"),
            rounded_mean("review_count").alias("avg_reviews"),
            rounded_mean("price_usd").alias("avg_price"),
            F.max("price_usd").alias("max_price"),
            rounded_mean("size_mb").alias("avg_size_mb"),
        )
        .where(F.col("_rows") >= min_rows)
    )
    medians = exact_percentiles(base, "review_count", {"median_reviews": 0.5}, by=["category"])
    joined = per.join(medians, on="category", how="left")
    rounded = joined.select(
        "category",
        "avg_rating",
        "app_count",
        "avg_reviews",
        round_half_even("median_reviews").alias("median_reviews"),
        "avg_price",
        round_half_even("max_price").alias("max_price"),
        "avg_size_mb",
    )
    return rank_all(rounded, [F.col("avg_rating").desc_nulls_last(), F.col("category").asc()])


def _min_max_scale(per_category: DataFrame, columns: list[str]) -> DataFrame:
    """Scale each column to [0, 1] over all rows where it is non-null; a constant column is 0.

    The input has one row per category, a set that does not grow with the
    data, so the minimum and maximum are taken over a whole-table window in
    one pass instead of joining a separate aggregate back (which would
    compute the per-category table twice).
    """
    whole = Window.partitionBy()
    out = per_category
    for c in columns:
        lo, hi = F.min(c).over(whole), F.max(c).over(whole)
        out = out.withColumn(
            c, F.when(F.col(c).isNull(), None).when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
        )
    return out


def market_opportunities(unified: DataFrame, min_apps: int = 5, max_apps: int = 100, over: Rows = ROWS) -> DataFrame:
    """Score categories by low competition, engagement and quality gap; mid-sized ones best first.

    Means are rounded to 2 dp before scoring; the scaling uses every
    category, and only then are categories outside ``[min_apps, max_apps]``
    rated apps dropped. A category without ratings has no competition score
    (rather than an infinite one that would flatten every other category).
    """
    per = (
        unified.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            over.count("rating").alias("app_count"),
            *[
                F.bround(over.mean(c), 2).cast("double").alias(name)
                for c, name in (("rating", "avg_rating"), ("review_count", "avg_reviews"), ("price_usd", "avg_price"))
            ],
        )
    )
    scored = per.select(
        "*",
        F.when(F.col("app_count") > 0, F.lit(1.0) / (F.col("app_count") / F.lit(100.0))).alias("competition_score"),
        (F.col("avg_reviews") / F.lit(10000.0)).alias("engagement_score"),
        ((F.lit(5.0) - F.col("avg_rating")) * F.lit(2.0)).alias("quality_gap_score"),
    )
    parts = ["competition_score", "engagement_score", "quality_gap_score"]
    scaled = _min_max_scale(scored, parts)
    w_c, w_e, w_q = OPPORTUNITY_WEIGHTS
    scaled = scaled.withColumn(
        "opportunity_score",
        F.lit(w_c) * F.coalesce("competition_score", F.lit(0.0))
        + F.lit(w_e) * F.coalesce("engagement_score", F.lit(0.0))
        + F.lit(w_q) * F.coalesce("quality_gap_score", F.lit(0.0)),
    )
    kept = scaled.where(F.col("app_count").between(min_apps, max_apps))
    return rank_all(kept, [F.col("opportunity_score").desc(), F.col("category").asc()]).select(
        "category", "avg_rating", "app_count", "avg_reviews", "avg_price", *parts, "opportunity_score", "rank"
    )


def type_distribution(unified: DataFrame, over: Rows = ROWS) -> DataFrame:
    """Apps per non-null type; the percent is over all rows, null types included."""
    per = unified.groupBy("type").agg(over.apps().alias("apps"))
    per = _small_total(per, "apps")
    return per.where(F.col("type").isNotNull()).select("type", "apps", pct(F.col("apps"), F.col("_total")).alias("pct"))


def paid_apps_banded(unified: DataFrame) -> DataFrame:
    """Every paid app with its cross-platform price band."""
    return unified.where(F.col("price_usd") > 0).select(
        "app_name", "platform", "category", "rating", "review_count", "price_usd", "type",
        B.band_label(F.col("price_usd"), B.UNIFIED_PRICE_BANDS).alias("price_range"),
    )


def price_bands_unified(unified: DataFrame) -> DataFrame:
    """Paid apps per cross-platform price band, every band present."""
    return B.banded_counts(unified.where(F.col("price_usd") > 0), "price_usd", B.UNIFIED_PRICE_BANDS)


def price_bands_of_totals(totals: DataFrame) -> DataFrame:
    """``price_bands_unified`` from ``market_totals``."""
    paid = totals.where(F.col("price_range").isNotNull())
    return B.with_every_band(paid.groupBy(F.col("price_range").alias("band")).agg(TOTALS.apps().alias("apps")), B.UNIFIED_PRICE_BANDS)


def category_totals_of_totals(totals: DataFrame) -> DataFrame:
    """``store.category_totals`` of the unified catalog from ``market_totals``."""
    paid = F.col("price_range").isNotNull()
    return totals.groupBy("category").agg(
        TOTALS.apps().alias("apps"), F.sum("_sum_rating").cast("double").alias("rating_sum"), TOTALS.count("rating").alias("ratings"),
        F.sum(F.when(paid, F.col("_sum_price_usd"))).cast("double").alias("paid_sum"),
        F.coalesce(F.sum(F.when(paid, F.col("_apps"))), F.lit(0)).alias("paid_apps"),
    )


def category_paid_prices(unified: DataFrame, min_paid: int = 3, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest mean paid price among those with ``min_paid`` paid apps."""
    per = (
        unified.where((F.col("price_usd") > 0) & F.col("category").isNotNull())
        .groupBy("category")
        .agg(exact_mean("price_usd").alias("_mean"), F.count(F.lit(1)).alias("paid_apps"))
        .where(F.col("paid_apps") >= min_paid)
    )
    return top_k(per, [F.col("_mean").desc(), F.col("category").asc()], k).select(
        "category", F.bround("_mean", 2).cast("double").alias("mean_price"), "paid_apps", "rank"
    )


def review_threshold(unified: DataFrame, p: float = 0.8) -> DataFrame:
    """One row: the exact ``p`` percentile of non-null review counts over all apps."""
    return exact_percentiles(unified, "review_count", {"_threshold": p})


def review_threshold_approx(unified: DataFrame, p: float = 0.8, accuracy: int = 10000) -> DataFrame:
    """One row: an approximate percentile from a bounded sketch (rank error about n / accuracy)."""
    return unified.agg(F.percentile_approx(F.col("review_count").cast("double"), p, accuracy).alias("_threshold"))


def high_performers(unified: DataFrame, min_rating: float = 4.0, p: float = 0.8, threshold: DataFrame | None = None) -> DataFrame:
    """Apps rated at least ``min_rating`` with reviews at or above the ``p`` percentile of all apps."""
    q = threshold if threshold is not None else review_threshold(unified, p)
    return (
        attach(unified, q)
        .where((F.col("rating") >= min_rating) & (F.col("review_count") >= F.col("_threshold")))
        .select(*PERFORMER_COLUMNS)
    )


def high_performers_approx(unified: DataFrame, min_rating: float = 4.0, p: float = 0.8, accuracy: int = 10000) -> DataFrame:
    """High performers with the review percentile taken from an approximate sketch."""
    return high_performers(unified, min_rating, p, review_threshold_approx(unified, p, accuracy)).select(
        "app_name", "platform", "category", "rating", "review_count"
    )


def high_performer_profile(performers: DataFrame) -> DataFrame:
    """Count and mean rating, reviews, price and size of the high performers."""
    return performers.agg(
        F.count(F.lit(1)).alias("apps"),
        F.avg("rating").alias("mean_rating"),
        F.avg("review_count").alias("mean_reviews"),
        F.avg("price_usd").alias("mean_price"),
        F.avg("size_mb").alias("mean_size_mb"),
    )


def market_summary(unified: DataFrame, *more: Column) -> DataFrame:
    """Apps in total and per platform, distinct categories and developers, mean rating.

    ``more`` are further aggregates to take in the same pass.
    """
    return unified.agg(
        F.count(F.lit(1)).alias("total_apps"),
        F.count_if(F.col("platform") == GOOGLE_PLAY).alias("play_apps_n"),
        F.count_if(F.col("platform") == APP_STORE).alias("appstore_apps_n"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("developer").alias("developers"),
        F.avg("rating").alias("mean_rating"),
        *more,
    )


def rating_crosstab(unified: DataFrame) -> DataFrame:
    """Mean rating per category on each platform, one column per platform."""
    rated = unified.where(F.col("rating").isNotNull() & F.col("category").isNotNull())
    return rated.groupBy("category").agg(
        F.avg(F.when(F.col("platform") == GOOGLE_PLAY, F.col("rating"))).alias("google_play"),
        F.avg(F.when(F.col("platform") == APP_STORE, F.col("rating"))).alias("app_store"),
    )


def top_reviewed_apps(unified: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most reviewed apps; ties by name, platform, category, rating."""
    order = [
        F.col("review_count").desc(), F.col("app_name").asc_nulls_last(), F.col("platform").asc_nulls_last(),
        F.col("category").asc_nulls_last(), F.col("rating").asc_nulls_last(),
    ]
    return top_k(unified.where(F.col("review_count").isNotNull()), order, k).select(
        "rank", "app_name", "platform", "category", "rating", "review_count"
    )


def top_rated_apps(unified: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest rated apps, no minimum reviews; ties by name, platform, category, reviews."""
    order = [
        F.col("rating").desc(), F.col("app_name").asc_nulls_last(), F.col("platform").asc_nulls_last(),
        F.col("category").asc_nulls_last(), F.col("review_count").desc_nulls_last(),
    ]
    return top_k(unified.where(F.col("rating").isNotNull()), order, k).select(
        "rank", "app_name", "platform", "category", "rating", "review_count"
    )


def top_categories_per_platform(unified: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest categories within each platform."""
    counts = (
        unified.where(F.col("category").isNotNull())
        .groupBy("platform", "category")
        .agg(F.count(F.lit(1)).alias("apps"))
    )
    return top_k_per_group(counts, ["platform"], [F.col("apps").desc(), F.col("category").asc()], k).select(
        "platform", "rank", "category", "apps"
    )


def top_engagement_categories(performance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories of ``category_performance`` with most reviews per app."""
    return top_k(
        performance.drop("rank"), [F.col("avg_reviews").desc_nulls_last(), F.col("category").asc()], k
    ).select("rank", "category", "avg_reviews", "avg_rating", "app_count")


def high_performer_categories(performers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories holding most high performers."""
    counts = (
        performers.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("apps"))
    )
    return top_k(counts, [F.col("apps").desc(), F.col("category").asc()], k).select("rank", "category", "apps")


def developer_portfolio(unified: DataFrame) -> DataFrame:
    """Per developer: apps on each store, platforms and categories covered, mean rating, reviews.

    One grouped aggregate with map-side combining, so a developer holding a
    large share of the catalog is combined in every task before the shuffle;
    the distinct category count is planned as a (developer, category)
    aggregate first. The mean rating is over rated apps (rating > 0: the
    second store reports an unrated app as 0), exact and rounded half to
    even at 2 decimals; null when no app is rated.
    """
    rated = F.when(F.col("rating") > 0, F.col("rating"))
    play = F.count_if(F.col("platform") == GOOGLE_PLAY)
    appstore = F.count_if(F.col("platform") == APP_STORE)
    per = unified.where(F.col("developer").isNotNull()).groupBy("developer").agg(
        F.count(F.lit(1)).alias("apps"),
        play.alias("play_apps"),
        appstore.alias("appstore_apps"),
        F.count_distinct("category").alias("categories"),
        rounded_mean(rated).alias("mean_rating"),
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("total_reviews"),
    )
    platforms = (F.col("play_apps") > 0).cast("int") + (F.col("appstore_apps") > 0).cast("int")
    return per.select(
        "developer", "apps", "play_apps", "appstore_apps", platforms.alias("platforms"),
        "categories", "mean_rating", "total_reviews",
    )
