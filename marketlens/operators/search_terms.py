"""How well saved searches of the second store cover each search term and country.

Saved responses may be stored more than once; rows with the same
``response_id`` are copies. Counting responses needs one row per id, so
only the small per-response figures (id, term, country, number of results)
are reduced with a hash aggregate, combined map-side, which also collapses a
response copied many times before the shuffle; the result arrays are never
shuffled. Distinct apps do not depend on copies, so they are counted
straight from the exploded app ids, reading only that nested field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.joins import join_on_keys

TERM_KEYS = ("search_term", "country")


def search_term_coverage(responses: DataFrame) -> DataFrame:
    """Per search term and country: responses, empty responses and their share, results, distinct apps.

    A response with a null or empty result list is empty. ``results`` counts
    result elements over the responses (each response once); ``distinct_apps``
    counts distinct non-null app ids among them, planned as a (term, country,
    app) aggregate first so a popular term never gathers its results in one task.
    """
    # The id list has one entry per result, and reading it alone prunes the scan to that nested field.
    ids = F.col("results.trackId")
    found = F.when(ids.isNull(), F.lit(0)).otherwise(F.size(ids))
    per_response = responses.select("response_id", *TERM_KEYS, found.alias("found")).distinct()
    per_term = per_response.groupBy(*TERM_KEYS).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("found") == 0).alias("empty_responses"),
        F.sum("found").cast("bigint").alias("results"),
    )
    apps = (
        responses.select(*TERM_KEYS, F.explode(ids).alias("track_id"))
        .groupBy(*TERM_KEYS)
        .agg(F.count_distinct("track_id").alias("distinct_apps"))
    )
    joined = join_on_keys(per_term, apps, TERM_KEYS, how="left")
    return joined.select(
        *TERM_KEYS,
        "responses",
        "empty_responses",
        (F.lit(100.0) * F.col("empty_responses") / F.col("responses")).alias("empty_share"),
        "results",
        F.coalesce(F.col("distinct_apps"), F.lit(0)).cast("bigint").alias("distinct_apps"),
    )
