"""Catalog cleaning: whole-row dedup, text parsing and the rating filter.

Two variants exist because the two analyses parse a few fields differently:

* the one-store catalog overwrites ``size``, ``installs`` and ``price`` with
  parsed values (``size_mb``, ``installs``, ``price``);
* the cross-platform catalog keeps the raw text and adds ``size_mb``,
  ``installs_numeric``, ``price_usd`` and ``last_updated_date`` beside it.

Both drop exact duplicate lines first (all columns compared as text, nulls
equal) and keep only ratings from 1 to 5. The dedup is a hash aggregate with
map-side combining, so many copies of one line collapse before the shuffle;
the rating filter only reads a grouping column, so Catalyst evaluates it
below the aggregate and invalid rows are never shuffled.

Columns absent from the input are skipped, so a catalog with fewer fields
still cleans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import parsing
from marketlens.sources.tables import PLAY_COLUMNS

# Output order of the one-store cleaned catalog.
STORE_COLUMNS = (
    "app", "category", "rating", "reviews", "size_mb", "installs", "type", "price",
    "content_rating", "genres", "last_updated", "current_ver", "android_ver", "developer",
)


def dedup_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows, comparing every column as given."""
    return raw.dropDuplicates()


def filter_valid_rating(raw: DataFrame, column: str = "rating") -> DataFrame:
    """Rows whose rating reads as a number from 1 to 5, with the rating as a double.

    No dedup: repeated rows stay repeated.
    """
    r = parsing.rating(column)
    return raw.withColumn(column, r).where(parsing.valid_rating(F.col(column)))


def _present(df: DataFrame, columns) -> list[str]:
    have = set(df.columns)
    return [c for c in columns if c in have]


# Column of ``distinct_with_copies`` holding how many input rows each distinct row stands for.
COPIES = "_copies"


def distinct_with_copies(raw: DataFrame) -> DataFrame:
    """Distinct rows (every column compared, nulls equal) with the number of input rows each stands for.

    One grouped aggregate, combined map-side: dropping ``_copies`` gives
    ``dedup_rows``, and its sum and its excess over one give the row and
    duplicate counts, so a job needing both pays for one shuffle.
    """
    return raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias(COPIES))


def clean_play_catalog(raw: DataFrame) -> DataFrame:
    """The one-store cleaned catalog: dedup, parse and keep validly rated apps."""
    return parse_store_catalog(dedup_rows(raw))


def parse_store_catalog(deduped: DataFrame) -> DataFrame:
    """Parse the columns of already distinct catalog rows and keep validly rated apps."""
    parsed: dict[str, Column] = {
        "rating": parsing.rating("rating"),
        "reviews": parsing.review_count("reviews"),
        "size_mb": parsing.size_mb_store("size"),
        "installs": parsing.installs_store("installs"),
        "price": parsing.price_store("price"),
        "last_updated": parsing.update_date("last_updated"),
    }
    source_of = {"size_mb": "size"}
    cols = []
    for name in STORE_COLUMNS:
        src = source_of.get(name, name)
        if src not in deduped.columns:
            continue
        cols.append(parsed.get(name, F.col(src)).alias(name))
    cleaned = deduped.select(*cols)
    if "rating" in cleaned.columns:
        cleaned = cleaned.where(parsing.valid_rating(F.col("rating")))
    return cleaned


def clean_play_catalog_unified(raw: DataFrame) -> DataFrame:
    """The cross-platform cleaned catalog: raw text kept, parsed columns added."""
    deduped = dedup_rows(raw)
    cols: list[Column] = []
    for name in _present(deduped, PLAY_COLUMNS):
        if name == "rating":
            cols.append(parsing.rating("rating").alias("rating"))
        elif name == "reviews":
            cols.append(parsing.review_count("reviews").alias("reviews"))
        else:
            cols.append(F.col(name))
    extra = {
        "size_mb": ("size", parsing.size_mb_unified),
        "installs_numeric": ("installs", parsing.installs_unified),
        "price_usd": ("price", parsing.price_unified),
        "last_updated_date": ("last_updated", parsing.update_date),
    }
    for name, (src, fn) in extra.items():
        if src in deduped.columns:
            cols.append(fn(src).alias(name))
    cleaned = deduped.select(*cols)
    if "rating" in cleaned.columns:
        cleaned = cleaned.where(parsing.valid_rating(F.col("rating")))
    return cleaned


def _distinct_values(raw: DataFrame, column: str) -> DataFrame:
    return raw.select(column).distinct()


def size_parse_table(raw: DataFrame, variant: str) -> DataFrame:
    """Each distinct size text with its megabytes under one rule ('store' or 'unified')."""
    fn = parsing.size_mb_store if variant == "store" else parsing.size_mb_unified
    return _distinct_values(raw, "size").select("size", fn("size").alias("size_mb"))


def installs_parse_table(raw: DataFrame) -> DataFrame:
    """Each distinct installs text with both parses."""
    return _distinct_values(raw, "installs").select(
        "installs",
        parsing.installs_store("installs").alias("installs_store"),
        parsing.installs_unified("installs").alias("installs_unified"),
    )


def price_parse_table(raw: DataFrame) -> DataFrame:
    """Each distinct price text with both parses."""
    return _distinct_values(raw, "price").select(
        "price",
        parsing.price_store("price").alias("price_store"),
        parsing.price_unified("price").alias("price_unified"),
    )


def reviews_parse_table(raw: DataFrame) -> DataFrame:
    """Each distinct review text with its whole-number count."""
    return _distinct_values(raw, "reviews").select("reviews", parsing.review_count("reviews").alias("review_count"))


def updated_parse_table(raw: DataFrame) -> DataFrame:
    """Each distinct last-update text with its timestamp."""
    return _distinct_values(raw, "last_updated").select(
        "last_updated", parsing.update_date("last_updated").alias("updated_at")
    )
