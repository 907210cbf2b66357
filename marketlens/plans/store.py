"""One-store catalog jobs over a folder of input tables.

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame: it
reads ``play_apps``, cleans it and runs one analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import cleaning, distributions, profiling, read_failures, store
from marketlens.plans.inputs import staged_store_catalog, store_catalog
from marketlens.session import run_dir
from marketlens.sources import sinks, tables
from marketlens.sources.staging import staged


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedup_rows(tables.play_apps(spark, tables_dir))


def filter_valid_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_valid_rating(tables.play_apps(spark, tables_dir))


def clean_size_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.size_parse_table(tables.play_apps(spark, tables_dir), "store")


def clean_size_unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.size_parse_table(tables.play_apps(spark, tables_dir), "unified")


def clean_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.installs_parse_table(tables.play_apps(spark, tables_dir))


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.price_parse_table(tables.play_apps(spark, tables_dir))


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.reviews_parse_table(tables.play_apps(spark, tables_dir))


def clean_updated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.updated_parse_table(tables.play_apps(spark, tables_dir))


def clean_play_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw catalog, write it as a table with a load report, and return it read back.

    The load report (JSON) holds the raw rows, the rows removed as exact
    duplicates and the rows kept after the rating filter. Spark counts the
    first two while the catalog is written, so the raw rows are read and
    shuffled once.
    """
    out = run_dir(spark, "clean_play_catalog")
    raw = tables.play_apps(spark, tables_dir)
    seen = Observation("raw rows")
    distinct = cleaning.distinct_with_copies(raw).observe(seen, *profiling.duplicate_figures())
    path = sinks.write_table(cleaning.parse_store_catalog(distinct.drop(cleaning.COPIES)), f"{out}/catalog")
    cleaned = spark.read.parquet(path)
    report = spark.range(1).select(
        F.lit(seen.get["rows"]).cast("bigint").alias("raw_rows"),
        F.lit(seen.get["duplicate_rows"]).cast("bigint").alias("duplicates_removed"),
        F.lit(cleaned.count()).cast("bigint").alias("rows_kept"),
    )
    sinks.write_report(report, f"{out}/load_report")
    return cleaned


def clean_play_catalog_unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw catalog for cross-platform use, write it as a table and return it read back."""
    out = run_dir(spark, "clean_play_catalog_unified")
    raw = tables.play_apps(spark, tables_dir)
    path = sinks.write_table(cleaning.clean_play_catalog_unified(raw), f"{out}/catalog")
    return spark.read.parquet(path)


def export_clean_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned catalog as a headered CSV folder and return the folder read back."""
    cleaned = store_catalog(spark, tables_dir)
    path = sinks.write_csv(cleaned, f"{run_dir(spark, 'clean_catalog_csv')}/csv")
    return sinks.read_csv(spark, path, cleaned.schema)


def profile_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_missing(tables.play_apps(spark, tables_dir))


def profile_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_duplicates(tables.play_apps(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_columns(staged_store_catalog(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.category_counts(store_catalog(spark, tables_dir))


def category_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.category_ratings(store_catalog(spark, tables_dir))


def rating_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.rating_review_stats(store_catalog(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.rating_distribution(store_catalog(spark, tables_dir))


def free_paid_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.free_paid_split(store_catalog(spark, tables_dir))


def price_bands_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.price_bands_store(store_catalog(spark, tables_dir))


def size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.size_stats(store_catalog(spark, tables_dir))


def size_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.size_bands(store_catalog(spark, tables_dir))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.category_summary(store_catalog(spark, tables_dir))


def pricing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.pricing_summary(store_catalog(spark, tables_dir))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.quality_summary(store_catalog(spark, tables_dir))


def engagement_size_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.engagement_size_summary(store_catalog(spark, tables_dir))


def top_rated_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.top_rated_categories(store_catalog(spark, tables_dir))


def catalog_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.catalog_histograms(staged(store.histogram_values(store_catalog(spark, tables_dir)), "histogram_values"))


def category_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apps per category in 0.5-wide rating bins, to compare rating shapes across categories."""
    return distributions.category_rating_histogram(store_catalog(spark, tables_dir))


def catalog_read_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog texts that cleaning can't read; the rows that hold them are written apart with their failing columns."""
    rows = read_failures.rows_with_failures(cleaning.dedup_rows(tables.play_apps(spark, tables_dir)))
    path = sinks.write_table(rows, f"{run_dir(spark, 'catalog_read_failures')}/rows")
    return read_failures.read_failures(spark.read.parquet(path))
