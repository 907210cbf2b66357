"""Continuous ingestion of saved search responses.

New response files landing in a folder are read as a stream with the
declared response schema, flattened to one row per found app, and appended
to a Parquet sink. The file source and the file sink both record their
progress in the checkpoint folder, so a stopped job restarts where it left
off: every input row is written exactly once, late rows included (there is no
watermark, because nothing is aggregated and nothing has to be dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources.appstore import RESPONSE_SCHEMA, flatten_responses

STREAM_COLUMNS = (
    "response_id", "search_term", "country", "fetched_at", "rank", "track_id", "track_name",
    "average_user_rating", "user_rating_count", "price",
)


def flattened_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
                     source_format: str = "parquet") -> DataFrame:
    """A streaming DataFrame of flattened app rows from response files in ``source_dir``."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA).format(source_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return flatten_responses(reader.load(source_dir)).select(*STREAM_COLUMNS)


def start_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                 files_per_batch: int | None = None, available_now: bool = True,
                 processing_time: str | None = None, source_format: str = "parquet") -> StreamingQuery:
    """Start appending flattened rows to ``sink_dir``; progress is kept in ``checkpoint_dir``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it runs on ``processing_time`` triggers until stopped.
    """
    writer = (
        flattened_stream(spark, source_dir, files_per_batch, source_format)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                     files_per_batch: int | None = None, source_format: str = "parquet") -> None:
    """Process every response file that has landed so far, then return."""
    query = start_ingest(spark, source_dir, sink_dir, checkpoint_dir, files_per_batch, True, None, source_format)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
