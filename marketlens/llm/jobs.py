"""Ready-made corpus queries over a folder of tables, each a function ``(spark, tables_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as Parquet. Tokenizer files are taken
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    decontaminate, lexical_search, mixing, quality_model, quality_rules, simhash, substring_dedup, token_counts, token_records, toxicity,
    url_filter, warc,
)
from marketlens.session import run_dir
from marketlens.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
#: Ends every document in the token files.
END_ID = 1
#: Which hosts and paths are wanted; the longest rule that fits a page decides.
URL_RULES = (
    url_filter.Rule("com/", True),
    url_filter.Rule("example.com/en/", False),
    url_filter.Rule("www.example.com/en/", True),
    url_filter.Rule("net/es/", False),
    url_filter.Rule("net/fr/", False),
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out() -> Column:
    """A fifth of all ids, kept out of every model's training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").filter(~held_out())


def with_contamination(found: DataFrame) -> DataFrame:
    """Add the words hit and the verdict: test passages make up a twentieth of the document or more."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also stands in benchmark texts, and in how many of them."""
    found = decontaminate.find_test_passages(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), carry=["doc_id"])
    return with_contamination(found).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated",
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records in order of their ids and list what the files hold."""
    return written_tokens(_documents(spark, tables_dir))


def written_tokens(docs: DataFrame) -> DataFrame:
    folder = run_dir(docs.sparkSession, "token_records")
    token_records.write_token_records(docs, folder, tokenizer_path(), END_ID)
    return token_records.read_token_records(docs.sparkSession, folder, with_ids=False).select(
        F.col("key").cast("long").alias("doc_id"), "start", "n_tokens", "ids_crc32"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is of good quality, by a model of its words."""
    docs = _documents(spark, tables_dir)
    model = quality_model.fit(docs, training_labels(spark, tables_dir))
    scored = quality_model.score_quality(docs, model, carry=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the length and repetition rules and aren't outliers of their language and source."""
    return quality_rules.quality_verdicts(_documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(_documents(spark, tables_dir))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and list the records."""
    folder = run_dir(spark, "page_archives")
    warc.write_archives(warc.payload_chunks(read_table(spark, tables_dir, "pages")), folder)
    return warc.read_archives(spark, folder, with_data=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", F.col("sha1_so_far").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is toxic, with the labelled examples most like it."""
    docs = _documents(spark, tables_dir)
    model = toxicity.fit(docs, training_labels(spark, tables_dir))
    scored = toxicity.score_toxicity(docs, model, carry=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long passages that an earlier document already has."""
    return substring_dedup.repeated_passages(_documents(spark, tables_dir))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token count of each document, and whether it exceeds one context of 2,048 tokens."""
    return token_counts.count_tokens(_documents(spark, tables_dir), tokenizer_path(), carry=["doc_id"])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken so that the sources meet their target shares."""
    return mixing.mix_sources(_documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken", "rate", "copies")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark text, word by word."""
    return lexical_search.search_documents(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their address."""
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES, carry=["page_id"])
