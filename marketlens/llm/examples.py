"""Labelled examples for fitting a model: a bounded sample, the same on every run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` texts of each label 0 and 1, taken in hash order of their ids: id, label, text.

    Rows without an id or label aren't used; an id counts once.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).filter("id is not null and label in (0, 1)")
    once = known.groupBy("id").agg(F.max("label").alias("label"))
    order = [F.xxhash64("id"), "id"]
    chosen = reduce(DataFrame.union, [once.filter(F.col("label") == k).orderBy(*order).limit(per_class) for k in (0, 1)])
    # The sample is bounded, so it may go to every task that reads texts.
    return docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text")).join(F.broadcast(chosen), "id").dropDuplicates(["id"])


def class_weights(labels: DataFrame, label_col: str, sampled: list[int]) -> tuple[float, float]:
    """How many labelled rows each sampled example of label 0 and of label 1 stands for."""
    counts = dict(labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).cast("int")).count().collect())
    return tuple(max(1.0, counts.get(k, 0) / max(1, sampled.count(k))) for k in (0, 1))
