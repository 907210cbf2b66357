"""Writers: Parquet tables, headered CSV folders and JSON reports.

Every writer refuses to replace an existing path (``errorifexists``); jobs
write into a new run folder (see ``marketlens.session.run_dir``). Writes are
committed by Spark's output committer, so a task lost mid-write is retried
without leaving partial files in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV dialect shared by writer and reader: quotes are doubled inside quoted
# values (RFC 4180), quoted values may span lines, and spaces around values
# are kept (Spark trims them on write by default).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_table(df: DataFrame, path: str) -> str:
    """Write a DataFrame as a Parquet table and return its path."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write a headered CSV folder (one header line per file, no index column)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back with a declared schema."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def write_json(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines, keeping null fields so every key is present."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def write_report(report: DataFrame, path: str) -> str:
    """Write a one-row nested report as a single JSON document."""
    return write_json(report.coalesce(1), path)
