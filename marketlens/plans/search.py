"""Jobs over saved searches of the second store: moves in rank and competing apps.

Each job is a function of ``(spark, tables_dir)`` that reads ``appstore_responses``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import search_results
from marketlens.sources import tables


def search_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How apps rose, fell, entered and left the results of each term and country from one search to the next."""
    return search_results.search_rank_changes(tables.appstore_responses(spark, tables_dir))


def competing_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five apps most often listed beside each app."""
    return search_results.competing_apps(tables.appstore_responses(spark, tables_dir))


def publisher_search_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which publishers win the attention of people searching, month by month, per term and country."""
    return search_results.publisher_search_share(tables.appstore_responses(spark, tables_dir))
