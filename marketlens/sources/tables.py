"""Loading the input tables of a run from a folder of Parquet files.

A folder holds one ``<name>.parquet`` file or directory per table:
``play_apps`` (one store's raw catalog, all text), ``appstore_responses``
(saved search responses of the other store) and ``campaign_rows`` (decoded
campaign workbook rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAY_APPS = "play_apps"
APPSTORE_RESPONSES = "appstore_responses"
CAMPAIGN_ROWS = "campaign_rows"

# Columns of the raw store catalog, in file order.
PLAY_COLUMNS = (
    "app", "category", "rating", "reviews", "size", "installs", "type", "price",
    "content_rating", "genres", "last_updated", "current_ver", "android_ver", "developer",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; Parquet column pruning and filter pushdown apply."""
    return spark.read.parquet(table_path(folder, name))


def play_apps(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PLAY_APPS)


def appstore_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, APPSTORE_RESPONSES)


def campaign_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CAMPAIGN_ROWS)
