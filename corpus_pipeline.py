"""From raw documents to token files for training, in five stages.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame``. It works on everything that the
stage before kept; ``run`` writes each stage's result as Parquet and reads it back for the next.

All columns of the documents pass through the filtering stages as they are, whatever their names. A null text
is an empty one: it is neither toxic nor contaminated, and blank texts are near-duplicates of each other. Rows
without an id are treated like any others, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontaminate, jobs, mixing, simhash, toxicity
from marketlens.session import run_dir
from marketlens.sources.tables import read_table


def _under_safe_names(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with numbered columns, which no stage's own columns can replace, and the new name of the text."""
    names = [f"document_{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), names[docs.columns.index("text")]


def _restored(kept: DataFrame, docs: DataFrame) -> DataFrame:
    return kept.select(*[F.col(f"document_{i}").alias(name) for i, name in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that aren't predicted toxic."""
    model = toxicity.fit(docs, jobs.training_labels(spark, tables_dir))
    safe, text = _under_safe_names(docs)
    return _restored(toxicity.score_toxicity(safe, model, text_col=text).filter("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that don't consist of benchmark passages to a twentieth or more."""
    safe, text = _under_safe_names(docs)
    found = decontaminate.find_test_passages(safe, read_table(spark, tables_dir, "benchmark"), text_col=text)
    return _restored(jobs.with_contamination(found).filter("not contaminated"), docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as its source's target share asks for."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mix as token records and list them."""
    return jobs.written_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of the folder and return what the last one lists."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
