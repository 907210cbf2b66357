"""Saved search responses of the second store.

A response holds a search term, a country, when it was fetched and a
``results`` array of found apps in rank order. Responses are read with a
declared schema (never inferred), from JSON lines or Parquet, and flattened
to one row per found app with ``posexplode`` -- a narrow, per-row operation
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import parsing

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("trackId", T.LongType()),
        T.StructField("trackName", T.StringType()),
        T.StructField("primaryGenreName", T.StringType()),
        T.StructField("averageUserRating", T.DoubleType()),
        T.StructField("userRatingCount", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("fileSizeBytes", T.StringType()),
        T.StructField("currentVersionReleaseDate", T.StringType()),
        T.StructField("contentAdvisoryRating", T.StringType()),
        T.StructField("artistName", T.StringType()),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("result_count", T.LongType()),
        T.StructField("results", T.ArrayType(RESULT_SCHEMA)),
    ]
)

FLAT_COLUMNS = (
    "response_id", "search_term", "country", "fetched_at", "rank", "track_id", "track_name",
    "primary_genre_name", "average_user_rating", "user_rating_count", "price", "file_size_bytes",
    "release_ts", "content_advisory_rating", "artist_name",
)


def read_responses_json(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses written as JSON lines, with the declared schema."""
    return spark.read.schema(RESPONSE_SCHEMA).json(path)


def read_responses_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses stored as Parquet, with the declared schema."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def explode_results(responses: DataFrame) -> DataFrame:
    """One row per result element: the response columns, ``rank`` and the raw struct ``r``.

    Null and empty ``results`` add no row; a response stored twice adds its
    apps twice.
    """
    return responses.select(
        "response_id",
        "search_term",
        "country",
        "fetched_at",
        F.posexplode("results").alias("_pos", "r"),
    ).select(
        "response_id", "search_term", "country", "fetched_at", (F.col("_pos") + 1).cast("int").alias("rank"), "r"
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Typed app rows of the responses, one per result element."""
    r = F.col("r")
    return explode_results(responses).select(
        "response_id",
        "search_term",
        "country",
        "fetched_at",
        "rank",
        r["trackId"].alias("track_id"),
        r["trackName"].alias("track_name"),
        r["primaryGenreName"].alias("primary_genre_name"),
        r["averageUserRating"].alias("average_user_rating"),
        r["userRatingCount"].alias("user_rating_count"),
        r["price"].alias("price"),
        parsing.to_whole_number(r["fileSizeBytes"]).alias("file_size_bytes"),
        parsing.iso_instant(r["currentVersionReleaseDate"]).alias("release_ts"),
        r["contentAdvisoryRating"].alias("content_advisory_rating"),
        r["artistName"].alias("artist_name"),
    )
