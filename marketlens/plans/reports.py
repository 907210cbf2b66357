"""End-to-end store and market runs that write nested JSON reports, and the briefs.

Every run writes into its own new folder below the shared folder: the
cleaned (or unified) catalog as Parquet, then the report as one JSON
document, computed from the written catalog so that the raw input is read and
deduplicated once. Each returns its headline figures as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import parsing
from marketlens.functions.quantiles import exact_percentiles
from marketlens.functions.ranking import top_k
from marketlens.functions.totals import TOTALS, add_up
from marketlens.operators import catalog, cleaning, market, profiling, rules, store
from marketlens.plans import reporting
from marketlens.plans.inputs import staged_store_catalog, staged_unified_catalog, store_catalog, unified_catalog
from marketlens.session import run_dir
from marketlens.sources import catalog_csv, sinks, tables
from marketlens.sources.staging import staged

STORE_FIGURES = (
    "total_apps", "categories", "top_category", "top_category_apps", "mean_rating", "median_rating",
    "rated_4_plus", "pct_4_plus", "rated_2_or_less", "free_apps", "paid_apps", "pct_free",
    "mean_paid_price", "max_price", "median_reviews",
)
STORE_SECTIONS = {
    "category": ("categories", "top_category", "top_category_apps", "top10"),
    "pricing": ("free_apps", "paid_apps", "mean_paid_price", "max_price", "pct_free"),
    "quality": ("mean_rating", "median_rating", "rated_4_plus", "pct_4_plus", "rated_2_or_less"),
}


def store_figures(cleaned: DataFrame) -> DataFrame:
    """The figures of the category, pricing and quality summaries and the median reviews, as one row."""
    return reporting.combine(
        store.pricing_summary(cleaned, F.count(F.lit(1)).alias("total_apps")),
        store.category_summary(cleaned),
        store.quality_summary(cleaned),
        exact_percentiles(cleaned, "reviews", {"median_reviews": 0.5}),
    )


def key_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five headline statements about the store catalog."""
    used = store_catalog(spark, tables_dir).select("category", "rating", "reviews", "price")
    return rules.key_insights(store_figures(staged(used, "store_catalog")))


def _has_results(responses: DataFrame) -> DataFrame:
    """Whether any response found an app; each task stops at its first one."""
    found = responses.where(F.size("results.trackId") > 0).select(F.lit(1)).limit(1)
    return found.agg((F.count(F.lit(1)) > 0).alias("has_results"))


def store_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = staged(store.category_totals(store_catalog(spark, tables_dir)), "category_totals")
    return rules.store_recommendations(totals, _has_results(tables.appstore_responses(spark, tables_dir)))


def market_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.market_recommendations(staged(store.category_totals(unified_catalog(spark, tables_dir), "price_usd"), "category_totals"))


def _store_report(figures: DataFrame) -> DataFrame:
    return reporting.combine(
        reporting.section(figures.select(*STORE_FIGURES), "summary"),
        reporting.listing(rules.key_insights(figures), "insights", "position"),
        *[reporting.section(figures.select(*columns), name) for name, columns in STORE_SECTIONS.items()],
    )


def _clean_and_write(out: str, raw: DataFrame) -> DataFrame:
    sinks.write_json(profiling.profile_missing(raw), f"{out}/raw_profile")
    return raw.sparkSession.read.parquet(sinks.write_table(cleaning.clean_play_catalog(raw), f"{out}/catalog"))


def store_catalog_report(spark: SparkSession, tables_dir: str, report_time: str | None = None) -> DataFrame:
    """The one-store run end to end: profile, clean, write the catalog and the JSON report."""
    return report_on_store(tables.play_apps(spark, tables_dir), report_time)


def report_on_store(raw: DataFrame, report_time: str | None = None) -> DataFrame:
    """The one-store report over a raw catalog from any source, such as ``catalog_csv.read_catalog_csv``."""
    out = run_dir(raw.sparkSession, "store_report")
    figures = staged(store_figures(_clean_and_write(out, raw)), "store_figures")
    sinks.write_report(reporting.stamped(_store_report(figures), report_time), f"{out}/report")
    return figures.select(*STORE_FIGURES)


def store_report_from_csv(spark: SparkSession, path: str, report_time: str | None = None) -> DataFrame:
    """The one-store report over a catalog exported as CSV; rows that differ only in how a rating is written count once."""
    raw = catalog_csv.spread(catalog_csv.read_catalog_csv(spark, path))
    return report_on_store(raw.withColumn("rating", parsing.rating("rating").cast("string")), report_time)


def combined_store_report(spark: SparkSession, tables_dir: str, report_time: str | None = None) -> DataFrame:
    """The store report plus a flag for second-store data and the store recommendations, as one row."""
    out = run_dir(spark, "combined_store_report")
    cleaned = _clean_and_write(out, tables.play_apps(spark, tables_dir))
    responses = tables.appstore_responses(spark, tables_dir)
    figures = staged(store_figures(cleaned), "store_figures")
    has_results = staged(_has_results(responses), "has_results")
    recs = rules.store_recommendations(staged(store.category_totals(cleaned), "category_totals"), has_results)
    combined = market.platform_profile(catalog.unify_catalogs_store(cleaned, responses))
    report = reporting.combine(
        _store_report(figures),
        has_results.select(F.col("has_results").alias("has_appstore_data")),
        reporting.listing(recs, "recommendations", "type"),
        reporting.listing(combined, "platforms", "platform"),
    )
    report = reporting.stamped(report, report_time)
    path = sinks.write_report(report, f"{out}/report")
    return spark.read.json(path)


def market_figures(unified: DataFrame, performers: DataFrame, opportunities: DataFrame) -> DataFrame:
    """The market report's headline figures as one row."""
    summary = market.market_summary(
        unified,
        F.try_divide(F.lit(100.0) * F.count_if(F.col("type") == "Free"), F.count(F.lit(1))).alias("pct_free"),
        F.count_if(F.col("price_usd") > 0).alias("paid_apps"),
    )
    top = opportunities.where(F.col("rank") == 1).select(F.col("category").alias("top_opportunity"))
    return reporting.combine(summary, performers.agg(F.count(F.lit(1)).alias("high_performers")), top).select(
        "total_apps", "play_apps_n", "appstore_apps_n", "categories", "developers", "mean_rating", "pct_free",
        F.col("paid_apps").cast("bigint"), F.col("high_performers").cast("bigint"), "top_opportunity",
    )


def market_report(spark: SparkSession, tables_dir: str, report_time: str | None = None) -> DataFrame:
    """The cross-platform run end to end: write the unified catalog and the JSON report."""
    return report_on_market(tables.play_apps(spark, tables_dir), tables.appstore_responses(spark, tables_dir), report_time)


def market_report_one_store(spark: SparkSession, tables_dir: str, report_time: str | None = None) -> DataFrame:
    """The market run for users who have the first store's catalog alone."""
    return report_on_market(tables.play_apps(spark, tables_dir), None, report_time)


def report_on_market(play_apps: DataFrame | None, responses: DataFrame | None, report_time: str | None = None) -> DataFrame:
    """The market report over a raw catalog and saved responses from any source; one of them may be missing."""
    spark = (play_apps if play_apps is not None else responses).sparkSession
    out = run_dir(spark, "market_report")
    cleaned = cleaning.clean_play_catalog_unified(play_apps) if play_apps is not None else None
    unified = spark.read.parquet(sinks.write_table(catalog.unify_catalogs(cleaned, responses), f"{out}/unified"))
    # Tables that several sections and the figures share. Only they and the figures read the catalog itself.
    performers = staged(market.high_performers(unified), "high_performers")
    totals = staged(market.market_totals(unified), "market_totals")
    opportunities = market.market_opportunities(totals, over=TOTALS)
    categories = market.category_totals_of_totals(totals)
    figures = staged(market_figures(unified, performers, opportunities), "market_figures")
    largest = top_k(categories.where(F.col("category").isNotNull()), [F.col("apps").desc(), F.col("category").asc()], 10)
    report = reporting.combine(
        reporting.section(figures, "summary"),
        reporting.listing(market.platform_distribution(totals, TOTALS), "platforms", "platform"),
        reporting.listing(market.platform_ratings(totals, TOTALS), "platform_ratings", "platform"),
        reporting.listing(market.type_distribution(totals, TOTALS), "pricing", "type"),
        reporting.listing(market.price_bands_of_totals(totals), "price_bands", "band_order"),
        reporting.listing(largest.select("category", "apps", "rank"), "top_categories", "rank"),
        reporting.listing(opportunities.where(F.col("rank") <= 10), "opportunities", "rank"),
        reporting.section(market.high_performer_profile(performers), "high_performers"),
        reporting.listing(market.high_performer_categories(performers), "high_performer_categories", "rank"),
        reporting.listing(rules.market_recommendations(categories), "recommendations", "type"),
    )
    sinks.write_report(reporting.stamped(report, report_time), f"{out}/report")
    return figures


def store_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aggregate brief of the one-store analysis, as one nested row."""
    cleaned = staged_store_catalog(spark, tables_dir)
    totals = staged(add_up(cleaned, ["category"], ["rating", "reviews"]), "category_totals")
    shape = totals.agg(TOTALS.apps().alias("rows")).select(
        "rows", F.array(*[F.lit(c) for c in cleaned.columns]).alias("columns")
    )
    # Prices and mean engagement come from one pass.
    figures = staged(store.pricing_summary(cleaned, *store.engagement_means()), "figures")
    return reporting.combine(
        reporting.section(shape, "data"),
        reporting.listing(store.category_counts(totals, over=TOTALS).where(F.col("rank") <= 10), "top_categories", "rank"),
        reporting.listing(store.top_rated_categories(totals, over=TOTALS), "top_rated_categories", "rank"),
        reporting.listing(store.top_engagement_categories_store(totals, over=TOTALS), "top_engagement_categories", "rank"),
        reporting.section(figures.select("free_apps", "paid_apps", "mean_paid_price", "max_price", "pct_free"), "pricing"),
        reporting.section(store.quality_summary(cleaned), "quality"),
        reporting.section(store.with_engagement_medians(figures, cleaned), "engagement"),
    )


def market_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aggregate brief of the cross-platform analysis, as one nested row."""
    unified = staged_unified_catalog(spark, tables_dir, [*market.PERFORMER_COLUMNS, "type"])
    totals = staged(market.market_totals(unified), "market_totals")
    return reporting.combine(
        reporting.listing(market.platform_distribution(totals, TOTALS), "platforms", "platform"),
        reporting.listing(market.platform_ratings(totals, TOTALS), "platform_ratings", "platform"),
        reporting.listing(market.platform_prices(totals, TOTALS).withColumn("_k", F.concat_ws("|", "platform", "type")),
                          "platform_prices", "_k"),
        reporting.listing(store.category_counts(totals, over=TOTALS).where(F.col("rank") <= 10), "top_categories", "rank"),
        reporting.listing(market.category_performance(unified).where(F.col("rank") <= 8), "category_performance", "rank"),
        reporting.listing(market.market_opportunities(totals, over=TOTALS).where(F.col("rank") <= 8), "opportunities", "rank"),
        reporting.listing(market.top_reviewed_apps(market.high_performers(unified), 5), "high_performers", "rank"),
    )
