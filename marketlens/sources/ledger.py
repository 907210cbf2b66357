"""A ledger of campaign rows that takes each row once, however often its workbook is sent.

The folder holds two tables that only grow: ``ledger`` with every row that was new when it arrived, and
``copies`` with the rows that repeat another in every column but their id, each with the id that it
repeats. If a row turns out to be older than its twin in the ledger, the twin is recorded as its copy
too. Readers leave recorded copies out of the ledger, so the order of loads doesn't matter, and a load
that was cut short is completed by running it again. One load may run at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.staging import located, staged

ID, REPEATS, CONTENT = "row_id", "repeats_row_id", "content"


def _exists(spark: SparkSession, path: str) -> bool:
    system, place = located(spark, path)
    return system.exists(place)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def _tables(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    content = T.StructField(CONTENT, T.StringType())
    kept = T.StructType([*schema.fields, content])
    return _stored(spark, f"{folder}/ledger", kept), _stored(spark, f"{folder}/copies", T.StructType([*kept.fields, T.StructField(REPEATS, schema[ID].dataType)]))


def load_rows(rows: DataFrame, folder: str) -> None:
    """Add the rows that the ledger in ``folder`` doesn't hold yet; those with a known ``row_id`` are passed over."""
    spark = rows.sparkSession
    ledger, copies = _tables(spark, folder, rows.schema)
    others = [c for c in rows.columns if c != ID]
    # On the way the hash is its 32 bytes; the tables hold it as text.
    content = F.unhex(F.sha2(F.to_json(F.struct(*others)), 256))
    text = F.lower(F.hex(CONTENT))
    known = ledger.select(ID).union(copies.select(ID))
    # Read twice from one shuffle: of rows with one id the smallest counts, so that both readings find the same.
    smallest = rows.where(F.col(ID).isNotNull()).groupBy(ID).agg(F.min(F.struct(*rows.columns)).alias("_row"))
    unknown = smallest.join(known, ID, "left_anti")
    fresh = unknown.select(ID, *[F.col("_row")[c].alias(c) for c in others]).withColumn(CONTENT, content)
    appending = _exists(spark, f"{folder}/ledger")
    if appending:
        fresh = staged(fresh, "new_rows")  # read once more to find the rows that they repeat
    all_rows = fresh.withColumn("_new", F.lit(True))
    if appending:
        # Only ledger rows with the content of a new one can have to give way to it.
        held = ledger.join(copies.select(ID), ID, "left_anti").withColumn(CONTENT, F.unhex(CONTENT))
        twins = held.join(fresh.select(CONTENT), CONTENT, "left_semi").select(*fresh.columns)
        all_rows = all_rows.union(twins.withColumn("_new", F.lit(False)))
    # Only ids and hashes move to find the copies; whole rows stay where their ids are.
    repeats = all_rows.select(ID, F.min(ID).over(Window.partitionBy(CONTENT)).alias(REPEATS)).where(F.col(ID) != F.col(REPEATS))
    told = staged(all_rows.join(repeats, ID, "left"), "told_rows")
    first = F.col(REPEATS).isNull()
    # Copies go first: a ledger row is only ever written once everything it replaces is recorded.
    for part, target, name in (
        (told.where(~first), copies, "copies"), (told.where(first & F.col("_new")), ledger, "ledger"),
    ):
        written = part.withColumn(CONTENT, text).select(*target.columns).write.mode("append")
        written.option("compression", "zstd").parquet(f"{folder}/{name}")  # packs the hash's text into half


def read_ledger(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Each distinct row once: the one with the smallest ``row_id``."""
    ledger, copies = _tables(spark, folder, schema)
    return ledger.join(copies.select(ID), ID, "left_anti").select(*schema.names)


def _once(copies: DataFrame) -> DataFrame:
    """Each recorded copy once, however often it was recorded."""
    return copies.drop(REPEATS).dropDuplicates([ID])


def read_copies(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows that repeat another, each with ``repeats_row_id``, the id of the row that the ledger keeps."""
    _, copies = _tables(spark, folder, schema)
    firsts = copies.groupBy(CONTENT).agg(F.min(REPEATS).alias(REPEATS))
    return _once(copies).join(firsts, CONTENT).select(*schema.names, REPEATS)


def received_by_file(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows, spend and revenue received from each workbook, and what of them the ledger keeps."""
    columns = ["source_file", "spend_usd", "revenue_usd"]
    _, copies = _tables(spark, folder, schema)
    both = read_ledger(spark, folder, schema).select(*columns, F.lit(True).alias("kept")).union(
        _once(copies).select(*columns, F.lit(False))
    )
    total = lambda c, which: F.coalesce(F.sum(F.when(which, F.col(c))), F.lit(0.0))
    return both.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_received"), F.count_if("kept").alias("rows_kept"), F.count_if(~F.col("kept")).alias("rows_copied"),
        *[total(f"{what}_usd", which).alias(f"{what}_{name}") for what in ("spend", "revenue") for name, which in (("received", F.lit(True)), ("kept", F.col("kept")))],
    )
