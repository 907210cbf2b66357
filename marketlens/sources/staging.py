"""Intermediate tables that a session writes for itself, and their removal.

A staged table cuts the lineage: later steps, and retries after a lost executor, read the table
instead of computing it again. Results read from it are lazy, so it must outlast them: the caller
frees it with ``release_staged`` once they are used, else it goes when the session's process ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import run_dir

_STAGED: dict[str, list[str]] = {}


def located(spark: SparkSession, folder: str):
    """The Hadoop file system that holds ``folder``, and the folder as its path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder of the shared folder and read it back."""
    spark = df.sparkSession
    folder = run_dir(spark, name)
    _STAGED.setdefault(spark.sparkContext.applicationId, []).append(folder)
    df.write.parquet(f"{folder}/table")
    system, path = located(spark, folder)
    system.deleteOnExit(path)
    return spark.read.parquet(f"{folder}/table")


def release_staged(spark: SparkSession) -> None:
    """Delete what this session has staged so far; results that read it can't be used any more."""
    for folder in _STAGED.pop(spark.sparkContext.applicationId, []):
        system, path = located(spark, folder)
        system.delete(path, True)
