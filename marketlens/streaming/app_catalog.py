"""One current record per app of the second store, kept up to date while search responses arrive.

Spark's streaming aggregation remembers, for every app, the newest value of each field and when it was
seen, so late and repeated responses can only fill gaps. Each batch appends the records it changed to a
table, in full and with a growing ``revision``; an app's last revision is its current record. State and
progress lie in the checkpoint folder, from which a stopped run resumes. A batch that is run again after
a failure appends the same records once more, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.appstore import RESPONSE_SCHEMA

#: Fields of a result that the catalog keeps, and their columns.
FIELDS = {
    "trackName": "track_name", "primaryGenreName": "primary_genre_name", "averageUserRating": "average_user_rating",
    "userRatingCount": "user_rating_count", "price": "price", "artistName": "artist_name",
}
COLUMNS = ("track_id", *FIELDS.values(), "first_seen", "last_seen")


def _newest(field: str) -> Column:
    """The field's value in the latest response that has one: by time, then response, then place in its results."""
    value = F.col("r")[field]
    return F.max(F.when(value.isNotNull(), F.struct("fetched_at", "response_id", -F.col("at"), value.alias("value"))))["value"]


def app_records(responses: DataFrame) -> DataFrame:
    """The current record of every app in ``responses``, a table or a stream."""
    found = responses.select("response_id", "fetched_at", F.posexplode("results").alias("at", "r")).where(F.col("r.trackId").isNotNull())
    return found.groupBy(F.col("r.trackId").alias("track_id")).agg(
        *[_newest(field).alias(column) for field, column in FIELDS.items()], F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )


def update_catalog(
    spark: SparkSession, source_dir: str, catalog_dir: str, checkpoint_dir: str, files_per_batch: int | None = None, source_format: str = "parquet"
) -> None:
    """Take in every response file that has landed since the last run, then return."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA).format(source_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))

    def append(changed: DataFrame, batch: int) -> None:
        changed.select(*COLUMNS, F.lit(batch).cast("bigint").alias("revision")).write.mode("append").parquet(catalog_dir)

    query = (
        app_records(reader.load(source_dir)).writeStream.outputMode("update").foreachBatch(append)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def current_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The current record of each app in a catalog table."""
    revisions = spark.read.parquet(catalog_dir)
    last = F.max_by(F.struct(*[c for c in COLUMNS if c != "track_id"]), "revision").alias("record")
    return revisions.groupBy("track_id").agg(last).select("track_id", "record.*")


def compact_catalog(spark: SparkSession, catalog_dir: str, compacted_dir: str) -> None:
    """Write the current records alone to a new table, which later runs can go on appending to."""
    revisions = spark.read.parquet(catalog_dir)
    last = F.max_by(F.struct(*[c for c in revisions.columns if c != "track_id"]), "revision").alias("record")
    revisions.groupBy("track_id").agg(last).select("track_id", "record.*").write.parquet(compacted_dir)
