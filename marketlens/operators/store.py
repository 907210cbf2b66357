"""One-store catalog analyses over the cleaned catalog.

Every function takes the one-store cleaned catalog (see
``cleaning.clean_play_catalog``) and returns a small result table. Per-group
figures use grouped aggregates with map-side combining; whole-catalog figures
are one-row aggregates; medians and quartiles are exact and distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import bands as B
from marketlens.functions.numeric import exact_mean
from marketlens.functions import quantiles as Q
from marketlens.functions.quantiles import exact_percentiles
from marketlens.functions.ranking import rank_all, top_k
from marketlens.functions.stats import attach, describe, describe_column, long_form, pct
from marketlens.functions.totals import ROWS, Rows


def category_counts(cleaned: DataFrame, category: str = "category", over: Rows = ROWS) -> DataFrame:
    """Apps per non-null category, largest first: category, apps, rank."""
    counts = (
        cleaned.where(F.col(category).isNotNull())
        .groupBy(F.col(category).alias("category"))
        .agg(over.apps().alias("apps"))
    )
    return rank_all(counts, [F.col("apps").desc(), F.col("category").asc()]).select("category", "apps", "rank")


def category_totals(cleaned: DataFrame, price: str = "price") -> DataFrame:
    """One row per category, null included, with the sums that recommendations are made from."""
    paid = F.col(price) > 0
    return cleaned.groupBy("category").agg(
        F.count(F.lit(1)).alias("apps"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("ratings"),
        F.sum(F.when(paid, F.col(price))).alias("paid_sum"), F.count_if(paid).alias("paid_apps"),
    )


def category_ratings(cleaned: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Mean rating (2 dp) per category with at least ``min_ratings`` ratings."""
    per = (
        cleaned.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(exact_mean("rating").alias("_mean"), F.count("rating").alias("rating_count"))
        .where(F.col("rating_count") >= min_ratings)
    )
    ranked = rank_all(per, [F.col("_mean").desc(), F.col("category").asc()])
    return ranked.select(
        "category", F.bround("_mean", 2).cast("double").alias("mean_rating"), "rating_count", "rank"
    )


def rating_review_stats(cleaned: DataFrame) -> DataFrame:
    """Describe of rating and of review count: one row per measure."""
    long_df = long_form(cleaned, ["rating", "reviews"])
    described = describe(long_df, by=["measure"])
    names = cleaned.sparkSession.createDataFrame([("rating",), ("reviews",)], "measure string")
    return F.broadcast(names).join(described, on="measure", how="left").select(
        "measure", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def rating_distribution(cleaned: DataFrame) -> DataFrame:
    """Apps at each exact rating value, ascending."""
    return (
        cleaned.where(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("apps"))
        .orderBy("rating")
    )


def free_paid_split(cleaned: DataFrame) -> DataFrame:
    """Count and percent of free (price 0) and paid (price > 0) apps; always two rows."""
    one = cleaned.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("price") == 0).alias("_free"),
        F.count_if(F.col("price") > 0).alias("_paid"),
    )
    return one.selectExpr("_n", "stack(2, 'free', _free, 'paid', _paid) as (kind, apps)").select(
        "kind", F.col("apps").cast("bigint").alias("apps"), pct(F.col("apps"), F.col("_n")).alias("pct")
    )


def price_bands_store(cleaned: DataFrame) -> DataFrame:
    """Paid apps per one-store price band, every band present."""
    return B.banded_counts(cleaned.where(F.col("price") > 0), "price", B.STORE_PRICE_BANDS)


def size_stats(cleaned: DataFrame) -> DataFrame:
    """Describe of non-null size in megabytes: one row."""
    return describe_column(cleaned, "size_mb").select(
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def size_bands(cleaned: DataFrame) -> DataFrame:
    """Apps per size band, every band present; sizes of 0 or less are in no band."""
    return B.banded_counts(cleaned.where(F.col("size_mb").isNotNull()), "size_mb", B.SIZE_BANDS)


def category_summary(cleaned: DataFrame, top: int = 10) -> DataFrame:
    """Number of categories, the largest one and its apps, and the top ``top`` as a list."""
    counts = (
        cleaned.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("apps"))
    )
    overall = counts.agg(
        F.count(F.lit(1)).alias("categories"),
        F.min_by("category", F.struct(-F.col("apps"), F.col("category"))).alias("top_category"),
        F.max("apps").alias("top_category_apps"),
    )
    first = top_k(counts, [F.col("apps").desc(), F.col("category").asc()], top)
    listed = first.agg(
        F.sort_array(F.collect_list(F.struct("rank", "category", "apps"))).alias("_top")
    ).select(F.transform("_top", lambda s: F.struct(s["category"].alias("category"), s["apps"].alias("apps"))).alias("top10"))
    return attach(overall, listed).select(
        F.col("categories").cast("bigint"), "top_category", F.col("top_category_apps").cast("bigint"), "top10"
    )


def pricing_summary(cleaned: DataFrame, *more: Column) -> DataFrame:
    """Free and paid counts, mean paid price (0 if none), max price and percent free.

    ``more`` are further aggregates to take in the same pass.
    """
    return cleaned.agg(
        F.count_if(F.col("price") == 0).alias("free_apps"),
        F.count_if(F.col("price") > 0).alias("paid_apps"),
        F.coalesce(F.avg(F.when(F.col("price") > 0, F.col("price"))), F.lit(0.0)).alias("mean_paid_price"),
        F.max("price").alias("max_price"),
        pct(F.count_if(F.col("price") == 0), F.count(F.lit(1))).alias("pct_free"),
        *more,
    )


def quality_summary(cleaned: DataFrame) -> DataFrame:
    """Mean and median rating, apps rated 4 or more (count, percent), apps rated 2 or less."""
    # Every app of the cleaned catalog is rated, so the few distinct ratings and their counts tell it all.
    ratings = Q.value_counts(cleaned, "rating")
    rating, apps = F.col(Q.VALUE), F.col(Q.COUNT)

    def counted(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, apps)), F.lit(0))

    one = ratings.agg(
        F.try_divide(F.sum(rating * apps), F.sum(apps)).alias("mean_rating"),
        counted(rating >= 4).alias("rated_4_plus"),
        F.try_divide(F.lit(100.0) * counted(rating >= 4), F.sum(apps)).alias("pct_4_plus"),
        counted(rating <= 2).alias("rated_2_or_less"),
    )
    med = Q.percentiles_of_counts(ratings, {"median_rating": 0.5})
    return attach(one, med).select(
        "mean_rating", "median_rating", F.col("rated_4_plus").cast("bigint"), "pct_4_plus",
        F.col("rated_2_or_less").cast("bigint"),
    )


def engagement_size_summary(cleaned: DataFrame) -> DataFrame:
    """Mean and median reviews and size, and the percent of sized apps over 100 MB."""
    return with_engagement_medians(cleaned.agg(*engagement_means()), cleaned)


def engagement_means() -> list[Column]:
    """The figures of ``engagement_size_summary`` that a pass shared with other aggregates can take."""
    return [
        F.avg("reviews").alias("mean_reviews"),
        F.avg("size_mb").alias("mean_size_mb"),
        pct(F.count_if(F.col("size_mb") > 100), F.count("size_mb")).alias("pct_over_100mb"),
    ]


def with_engagement_medians(means: DataFrame, cleaned: DataFrame) -> DataFrame:
    """``engagement_size_summary`` from its means and the catalog."""
    long_df = long_form(cleaned, ["reviews", "size_mb"])
    meds = exact_percentiles(long_df, "value", {"median": 0.5}, by=["measure"])
    wide = meds.agg(
        F.max(F.when(F.col("measure") == "reviews", F.col("median"))).alias("median_reviews"),
        F.max(F.when(F.col("measure") == "size_mb", F.col("median"))).alias("median_size_mb"),
    )
    return attach(means, wide).select("mean_reviews", "median_reviews", "mean_size_mb", "median_size_mb", "pct_over_100mb")


def top_rated_categories(cleaned: DataFrame, k: int = 10, over: Rows = ROWS) -> DataFrame:
    """The ``k`` categories with the highest unrounded mean rating, no minimum size."""
    per = (
        cleaned.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(over.average("rating").alias("mean_rating"))
    )
    return top_k(per, [F.col("mean_rating").desc_nulls_last(), F.col("category").asc()], k).select(
        "rank", "category", "mean_rating"
    )


def top_engagement_categories_store(cleaned: DataFrame, k: int = 5, over: Rows = ROWS) -> DataFrame:
    """The ``k`` store categories with most reviews per app, no minimum size."""
    per = (
        cleaned.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(over.average("reviews").alias("avg_reviews"))
    )
    return top_k(per, [F.col("avg_reviews").desc_nulls_last(), F.col("category").asc()], k).select(
        "rank", "category", "avg_reviews"
    )


HISTOGRAM_BINS = {"rating": 20, "paid_price": 30, "size_mb": 30}


def histogram_values(cleaned: DataFrame) -> DataFrame:
    """How many apps have each rating, paid price and size: the value counts of each measure."""
    paid = F.when(F.col("price") > 0, F.col("price")).alias("paid_price")
    return Q.value_counts(long_form(cleaned.select("rating", paid, "size_mb"), list(HISTOGRAM_BINS)), "value", ["measure"])


def catalog_histograms(values: DataFrame) -> DataFrame:
    """Equal-width histograms of rating, paid price and size, from ``histogram_values``."""
    out = None
    for measure, bins in HISTOGRAM_BINS.items():
        h = B.histogram(values.where(F.col("measure") == measure), Q.VALUE, bins, copies=Q.COUNT).select(F.lit(measure).alias("measure"), "bin", "lower", "upper", "count")
        out = h if out is None else out.unionByName(h)
    return out
