"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.staging import staged


def _stars(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    ``upwards`` relinks the larger neighbours of every node, otherwise the smaller ones and the node. Joins are
    merge joins: Spark would gather each table of nodes in the driver to broadcast it, several at once.
    """
    if upwards:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        linked = around.filter("b > a").join(least.hint("merge"), "a").select("low", F.col("b").alias("node"))
    else:
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        linked = down.join(least.hint("merge"), "a").select("low", F.explode(F.array("b", "a")).alias("node"))
    return linked.filter("low < node").select(F.col("low").alias("a"), F.col("node").alias("b")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, for all nodes of ``edges`` (columns a, b): node, root.

    Each step writes its links to the shared folder. A node's row holds its own minimum, combined
    before the shuffle, so a node with very many links costs one row per task.
    """
    links, before = staged(edges.filter("a <> b"), "links"), None
    while True:
        # Each half is written, as the second reads the first more than once and would be planned with its copies.
        links = staged(_stars(staged(_stars(links, upwards=True), "links"), upwards=False), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
                links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
            )
        before = state
