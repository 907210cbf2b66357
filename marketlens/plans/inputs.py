"""The cleaned and unified catalogs every analysis starts from, built from a tables folder.

An analysis that needs several passes stages what it reads more than once: value counts or
per-category totals where they are enough, else the few columns it uses (``sources.staging``). The
raw catalog is then read and deduplicated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import catalog, cleaning
from marketlens.sources import tables
from marketlens.sources.staging import staged


def store_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-store cleaned catalog of ``play_apps``."""
    return cleaning.clean_play_catalog(tables.play_apps(spark, tables_dir))


def staged_store_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-store cleaned catalog, written once and read back."""
    return staged(store_catalog(spark, tables_dir), "store_catalog")


def unified_play_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cross-platform cleaned catalog of ``play_apps``."""
    return cleaning.clean_play_catalog_unified(tables.play_apps(spark, tables_dir))


def unified_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stores in the twelve-column unified layout."""
    return catalog.unify_catalogs(
        unified_play_catalog(spark, tables_dir), tables.appstore_responses(spark, tables_dir)
    )


def staged_unified_catalog(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    """The named columns of the unified catalog, written once and read back."""
    return staged(unified_catalog(spark, tables_dir).select(*columns), "unified_catalog")


def store_unified_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stores in the one-store tool's eleven-column layout."""
    return catalog.unify_catalogs_store(
        store_catalog(spark, tables_dir), tables.appstore_responses(spark, tables_dir)
    )
