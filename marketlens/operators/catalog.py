"""The unified two-store catalog.

Both stores are projected onto common columns and stacked with
``unionByName`` (UNION ALL, no dedup, no shuffle). Category names are not
aligned across stores.

* ``unify_catalogs``: twelve columns over the cross-platform cleaned catalog.
  App Store gaps stay null; ``type`` is 'Paid' when price > 0, else 'Free'.
* ``unify_catalogs_store``: the one-store tool's eleven columns over the
  one-store cleaned catalog, where a missing App Store field takes a per-record
  default ('' for text, 0.0 for price).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import parsing
from marketlens.sources.appstore import explode_results

GOOGLE_PLAY = "Google Play"
APP_STORE = "App Store"

UNIFIED_COLUMNS = (
    ("app_name", "string"), ("platform", "string"), ("category", "string"), ("rating", "double"),
    ("review_count", "bigint"), ("price_usd", "double"), ("size_mb", "double"), ("installs", "bigint"),
    ("last_updated", "timestamp"), ("content_rating", "string"), ("developer", "string"), ("type", "string"),
)

STORE_UNIFIED_COLUMNS = (
    ("app_name", "string"), ("platform", "string"), ("category", "string"), ("rating", "double"),
    ("review_count", "bigint"), ("price", "double"), ("size_mb", "double"), ("installs", "bigint"),
    ("last_updated", "timestamp"), ("content_rating", "string"), ("developer", "string"),
)


def _project(df: DataFrame, sources: dict[str, Column | str | None], schema) -> DataFrame:
    cols = []
    for name, dtype in schema:
        src = sources.get(name)
        if isinstance(src, str):
            src = F.col(src) if src in df.columns else None
        cols.append((src if src is not None else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


def conform_play_apps(cleaned_unified: DataFrame) -> DataFrame:
    """Cross-platform cleaned Play rows in the unified layout."""
    return _project(
        cleaned_unified,
        {
            "app_name": "app",
            "platform": F.lit(GOOGLE_PLAY),
            "category": "category",
            "rating": "rating",
            "review_count": "reviews",
            "price_usd": "price_usd",
            "size_mb": "size_mb",
            "installs": "installs_numeric",
            "last_updated": "last_updated_date",
            "content_rating": "content_rating",
            "developer": "developer",
            "type": "type",
        },
        UNIFIED_COLUMNS,
    )


def conform_appstore_apps(responses: DataFrame) -> DataFrame:
    """App Store search results in the unified layout, one row per result element.

    No dedup and no rating filter: unrated (0 or null) apps stay.
    """
    rows = explode_results(responses)
    r = F.col("r")
    price = r["price"]
    return _project(
        rows,
        {
            "app_name": r["trackName"],
            "platform": F.lit(APP_STORE),
            "category": r["primaryGenreName"],
            "rating": r["averageUserRating"],
            "review_count": r["userRatingCount"],
            "price_usd": price,
            "size_mb": parsing.bytes_to_mb(r["fileSizeBytes"]),
            "installs": None,
            "last_updated": parsing.iso_instant(r["currentVersionReleaseDate"]),
            "content_rating": r["contentAdvisoryRating"],
            "developer": r["artistName"],
            "type": F.when(price > 0, F.lit("Paid")).otherwise(F.lit("Free")),
        },
        UNIFIED_COLUMNS,
    )


def unify_catalogs(cleaned_unified: DataFrame | None, responses: DataFrame | None) -> DataFrame:
    """UNION ALL of the Play and App Store parts; either may be absent (None)."""
    parts = []
    if cleaned_unified is not None:
        parts.append(conform_play_apps(cleaned_unified))
    if responses is not None:
        parts.append(conform_appstore_apps(responses))
    if not parts:
        raise ValueError("no catalog to unify")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unify_catalogs_store(cleaned_store: DataFrame | None, responses: DataFrame | None) -> DataFrame:
    """The one-store tool's eleven-column catalog with per-record App Store defaults."""
    parts = []
    if cleaned_store is not None:
        parts.append(
            _project(
                cleaned_store,
                {
                    "app_name": "app",
                    "platform": F.lit(GOOGLE_PLAY),
                    "category": "category",
                    "rating": "rating",
                    "review_count": "reviews",
                    "price": "price",
                    "size_mb": "size_mb",
                    "installs": "installs",
                    "last_updated": "last_updated",
                    "content_rating": "content_rating",
                    "developer": "developer",
                },
                STORE_UNIFIED_COLUMNS,
            )
        )
    if responses is not None:
        rows = explode_results(responses)
        r = F.col("r")
        parts.append(
            _project(
                rows,
                {
                    "app_name": F.coalesce(r["trackName"], F.lit("")),
                    "platform": F.lit(APP_STORE),
                    "category": F.coalesce(r["primaryGenreName"], F.lit("")),
                    "rating": r["averageUserRating"],
                    "review_count": r["userRatingCount"],
                    "price": F.coalesce(r["price"], F.lit(0.0)),
                    "size_mb": parsing.bytes_to_mb(r["fileSizeBytes"]),
                    "installs": None,
                    "last_updated": parsing.iso_instant(r["currentVersionReleaseDate"]),
                    "content_rating": F.coalesce(r["contentAdvisoryRating"], F.lit("")),
                    "developer": F.coalesce(r["artistName"], F.lit("")),
                },
                STORE_UNIFIED_COLUMNS,
            )
        )
    if not parts:
        raise ValueError("no catalog to unify")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def default_engagement(review_count: Column, rating: Column, installs: Column) -> Column:
    """The documented custom engagement metric: (0.4 * reviews + 0.6 * rating * installs) / 1000."""
    return (F.lit(0.4) * review_count + F.lit(0.6) * rating * installs) / F.lit(1000.0)


def app_engagement_score(unified: DataFrame, metric: Column | None = None, name: str = "engagement_score") -> DataFrame:
    """Add a per-app metric column; by default the documented engagement score.

    A null input gives a null score, so App Store rows (no installs) are null.
    Callers may pass their own ``Column`` to score apps differently.
    """
    expr = metric if metric is not None else default_engagement(
        F.col("review_count"), F.col("rating"), F.col("installs")
    )
    return unified.withColumn(name, expr.cast("double"))
