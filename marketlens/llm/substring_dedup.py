"""Passages that repeat across documents, found by content-defined chunks.

A repeated passage consists of windows of PASSAGE_WORDS + 1 words that an earlier document has too.
A gear hash rolls over the words of each text, and each window's anchor is the smallest value the
hash takes inside it. Consecutive windows with one anchor are a chunk: its borders depend only on the
words around them, so words inserted elsewhere move no other border. Chunks are compared by digest. Only
where texts share an anchor but not the whole chunk, as at the ends of a passage, single windows are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.arrow_text import Words, add_columns, byte_slices
from marketlens.sources.staging import staged

#: A repeated passage has over PASSAGE_WORDS words.
PASSAGE_WORDS = 50
WINDOW = PASSAGE_WORDS + 1
#: Bits by which the gear hash moves on with each word; a word has left its 64 bits after GEAR_WORDS words.
GEAR_SHIFT = 2
GEAR_WORDS = 64 // GEAR_SHIFT


def _fold(values: np.ndarray, width: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over each stretch of ``width`` values, from stretches of half the length or more that may overlap."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = join(values[:-step], values[step:])
        have += step
    return values


def _hash_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + b
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def gear_hashes(gears: np.ndarray) -> np.ndarray:
    """The rolling hash ``h = (h << GEAR_SHIFT) + gear`` after each word from the GEAR_WORDS-th on.

    Every value covers GEAR_WORDS words, so all of them are built at once by doubling the words covered.
    """
    values, have = gears, 1
    while have < GEAR_WORDS:
        values = (values[:-have] << np.uint64(GEAR_SHIFT * have)) + values[have:]
        have *= 2
    return values


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text, first word, anchor and hash of every window, in reading order."""
    words = Words(texts)
    known = np.array([xxhash.xxh64_intdigest(w) for w in words.distinct.to_pylist()], np.uint64)
    gears = known[words.codes]
    anchors = _fold(gear_hashes(gears), WINDOW - GEAR_WORDS + 1, np.minimum)
    hashes = _fold(gears, WINDOW, _hash_pair)
    text_of = np.repeat(np.arange(len(texts)), words.counts)
    at = np.flatnonzero(text_of[: len(anchors)] == text_of[WINDOW - 1 :])
    text_of = text_of[at]
    return text_of, at - words.starts[text_of], anchors[at].view(np.int64), hashes[at].view(np.int64)


def _chunk_starts(text_of: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Whether each window is the first of a chunk: consecutive windows of a text with the same anchor."""
    return np.append(True, (anchors[1:] != anchors[:-1]) | (text_of[1:] != text_of[:-1]))[: len(anchors)]


def chunks(texts: pa.Array) -> dict[str, object]:
    """The anchor of each chunk of each text, and a digest of the chunk's windows."""
    text_of, _, anchors, hashes = windows(texts)
    at = np.flatnonzero(_chunk_starts(text_of, anchors))
    digests = np.add.reduceat(hashes, at) if len(at) else hashes
    lists = pa.array(np.append(0, np.cumsum(np.bincount(text_of[at], minlength=len(texts)))).astype(np.int32))
    return {"anchors": pa.ListArray.from_arrays(lists, pa.array(anchors[at])), "digests": pa.ListArray.from_arrays(lists, pa.array(digests))}


def _pieces(docs: DataFrame) -> DataFrame:
    """The chunks of ``text`` whose anchor is in ``shared``, split into single windows where it is in ``varied``.

    ``piece`` is equal for equal pieces; ``start`` and ``last`` are the first words of its first and last window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in byte_slices(whole.column("text")):
                batch = whole.slice(part.start, part.stop - part.start)
                text_of, starts, anchors, hashes = windows(batch.column("text"))
                # An anchor that one row lists is listed by every row that has it.
                shared, varied = (np.isin(anchors, batch.column(c).flatten().to_numpy()) for c in ("shared", "varied"))
                at = np.flatnonzero(_chunk_starts(text_of, anchors) | varied)
                sizes = np.diff(np.append(at, len(anchors)))[shared[at]]
                at = at[shared[at]]
                rows = pa.array(text_of[at])
                columns = [batch.column("id").take(rows), batch.column("version").take(rows), pa.array(starts[at])]
                columns += [pa.array(starts[at] + sizes - 1), pa.array(np.where(varied, hashes, anchors)[at])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        pa.default_memory_pool().release_unused()  # the worker may idle beside other work for long

    schema = T.StructType([docs.schema["id"], docs.schema["version"], *(T.StructField(c, T.LongType()) for c in ("start", "last", "piece"))])
    return docs.select("id", "version", "text", "shared", "varied").mapInArrow(run, schema)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of over PASSAGE_WORDS words that an earlier document (by id) already has.

    Columns: the document's id, ``first_<id>`` the document that has most of the passage first,
    ``start_word`` and ``n_words``, counted in words between ASCII whitespace. Passages that overlap
    or touch are one. Rows without an id take no part, and rows with the same id count as one
    document; null and blank texts have no passages.
    """
    named = docs.filter(docs[id_col].isNotNull()).select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    made = staged(add_columns(named, "text", "anchors array<long>, digests array<long>", chunks, carry=["id"]), "chunks")
    found = made.select("id", F.explode(F.arrays_zip("anchors", "digests")).alias("chunk")).select("id", "chunk.anchors", "chunk.digests")
    # A frequent value is one row per task in these aggregates. In the joins, Spark splits its rows over
    # tasks, which it can't do right after an aggregate by the same key; hence the tables between them.
    several = F.min("id") < F.max("id")
    shared = staged(
        found.groupBy("anchors").agg(several.alias("several"), (F.min("digests") < F.max("digests")).alias("varied")).filter("several").drop("several"),
        "shared_anchors",
    )
    listed = found.join(shared, "anchors").groupBy("id").agg(
        F.collect_set("anchors").alias("shared"), F.collect_set(F.when(F.col("varied"), F.col("anchors"))).alias("varied")
    )
    # Texts with the same id are told apart by their hash.
    pieces = staged(_pieces(named.withColumn("version", F.hash("text")).join(listed, "id")), "pieces")
    firsts = staged(
        pieces.groupBy("piece").agg(F.min("id").alias("first"), several.alias("several")).filter("several").drop("several"), "shared_pieces"
    )
    repeats = pieces.join(firsts, "piece").filter("first < id").select("id", "version", "start", "last", "first")
    # Only one text's pieces meet in a window function.
    in_order = Window.partitionBy("id", "version").orderBy("start")
    begins = F.coalesce(F.col("start") - F.lag("last").over(in_order) > WINDOW, F.lit(True))
    passages = repeats.withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(in_order))
    by_first = passages.groupBy("id", "version", "passage", "first").agg(
        F.sum(F.col("last") - F.col("start") + 1).alias("windows"), F.min("start").alias("start"), F.max("last").alias("last")
    )
    return by_first.groupBy("id", "version", "passage").agg(
        F.max_by("first", F.struct("windows", -F.col("start"))).alias("first"),
        F.min("start").alias("start_word"), (F.max("last") - F.min("start") + WINDOW).alias("n_words"),
    ).select(F.col("id").alias(id_col), F.col("first").alias(f"first_{id_col}"), "start_word", "n_words")
