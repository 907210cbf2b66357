"""Cross-platform market jobs over a folder of input tables.

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame: it
reads ``play_apps`` and ``appstore_responses``, cleans and unifies them, and
runs one analysis of ``marketlens.operators.market``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import parsing
from marketlens.functions.quantiles import value_counts
from marketlens.functions.stats import long_form
from marketlens.operators import app_matching, catalog, distributions, market, search_terms
from marketlens.plans.inputs import (
    staged_unified_catalog, store_unified_catalog, unified_catalog, unified_play_catalog,
)
from marketlens.session import run_dir
from marketlens.sources import appstore, sinks, tables
from marketlens.sources.staging import staged


def unify_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unified catalog as a Parquet table and return it read back."""
    path = sinks.write_table(unified_catalog(spark, tables_dir), f"{run_dir(spark, 'unified_catalog')}/catalog")
    return spark.read.parquet(path)


def conform_play_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cross-platform cleaned Play catalog in the unified layout."""
    return catalog.conform_play_apps(unified_play_catalog(spark, tables_dir))


def conform_appstore_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every App Store search result in the unified layout, one row per result element."""
    return catalog.conform_appstore_apps(tables.appstore_responses(spark, tables_dir))


def unify_catalogs_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_unified_catalog(spark, tables_dir)


def app_engagement_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.app_engagement_score(unified_catalog(spark, tables_dir)).select(
        "app_name", "platform", "category", "rating", "review_count", "installs", "engagement_score"
    )


def platform_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.platform_distribution(unified_catalog(spark, tables_dir))


def platform_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.platform_ratings(unified_catalog(spark, tables_dir))


def platform_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.platform_prices(unified_catalog(spark, tables_dir))


def platform_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.platform_profile(store_unified_catalog(spark, tables_dir))


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.category_performance(staged_unified_catalog(spark, tables_dir, market.PERFORMANCE_COLUMNS))


def market_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_opportunities(unified_catalog(spark, tables_dir))


def type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.type_distribution(unified_catalog(spark, tables_dir))


def paid_apps_banded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.paid_apps_banded(unified_catalog(spark, tables_dir))


def price_bands_unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_bands_unified(unified_catalog(spark, tables_dir))


def category_paid_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.category_paid_prices(unified_catalog(spark, tables_dir))


def high_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.high_performers(staged_unified_catalog(spark, tables_dir, market.PERFORMER_COLUMNS))


def high_performers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.high_performers_approx(staged_unified_catalog(spark, tables_dir, market.PERFORMER_COLUMNS))


def high_performer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.high_performer_profile(market.high_performers(staged_unified_catalog(spark, tables_dir, market.PERFORMER_COLUMNS)))


def high_performer_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.high_performer_categories(market.high_performers(staged_unified_catalog(spark, tables_dir, market.PERFORMER_COLUMNS)))


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_summary(unified_catalog(spark, tables_dir))


def rating_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.rating_crosstab(unified_catalog(spark, tables_dir))


def top_reviewed_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_reviewed_apps(unified_catalog(spark, tables_dir))


def top_rated_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_rated_apps(unified_catalog(spark, tables_dir))


def top_categories_per_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_categories_per_platform(unified_catalog(spark, tables_dir))


def top_engagement_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_engagement_categories(market.category_performance(staged_unified_catalog(spark, tables_dir, market.PERFORMANCE_COLUMNS)))


def size_histogram_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.size_histogram_trimmed(staged(value_counts(unified_catalog(spark, tables_dir), "size_mb"), "sizes"))


def rating_box_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.rating_box_by_platform(unified_catalog(spark, tables_dir))


def price_box_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.price_box_by_category(
        staged(distributions.paid_price_counts(unified_catalog(spark, tables_dir)), "paid_prices")
    )


def rating_review_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return distributions.rating_review_sample(unified_catalog(spark, tables_dir), seed=seed)


def paid_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe of paid prices in the one-store and in the unified catalog.

    Both catalogs keep the same apps of the first store and differ in how they read the price.
    """
    play = unified_play_catalog(spark, tables_dir).select(parsing.price_store("price").alias("store"), F.col("price_usd").alias("unified"))
    second = catalog.conform_appstore_apps(tables.appstore_responses(spark, tables_dir))
    return distributions.paid_price_stats(
        long_form(play, ["store", "unified"], "source").unionByName(second.select(F.lit("unified").alias("source"), F.col("price_usd").alias("value")))
    )


def flatten_appstore_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read saved responses with the declared schema, write the flattened app rows, return them."""
    responses = appstore.read_responses_parquet(spark, tables.table_path(tables_dir, tables.APPSTORE_RESPONSES))
    path = sinks.write_table(appstore.flatten_responses(responses), f"{run_dir(spark, 'appstore_apps')}/apps")
    return spark.read.parquet(path)


def developer_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per developer across both stores: apps, platforms, categories, mean rating and reviews."""
    return market.developer_portfolio(unified_catalog(spark, tables_dir))


def search_term_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search term and country: responses, empty share, results and distinct apps found."""
    return search_terms.search_term_coverage(tables.appstore_responses(spark, tables_dir))


def match_apps_across_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apps offered in both stores under one name, compared by rating and reviews."""
    return app_matching.match_apps_across_stores(unified_play_catalog(spark, tables_dir), tables.appstore_responses(spark, tables_dir))


def lookalike_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apps of both stores whose names are nearly those of better-known apps: imitators and mix-ups."""
    return app_matching.lookalike_apps(unified_catalog(spark, tables_dir).select("app_name", "developer", "review_count"))
