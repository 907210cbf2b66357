"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in at most two bits.

Two bits spread over two halves leave one half with at most one differing bit. Each distinct
fingerprint is therefore indexed under its halves with one bit blanked out, 64 variants in all;
fingerprints that share a variant are found by an equality join and verified on all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import LOWER_ASCII, Words, add_columns, translate
from marketlens.llm.components import component_roots
from marketlens.sources.staging import staged

SHINGLE_WORDS = 3
#: The method finds all pairs up to this many differing bits.
MAX_BITS = 2
#: Members of a variant compared with each other; those of larger ones look up all their neighbours.
PAIRED_MEMBERS = 2_000
#: All values that differ from ``a`` in one or two bits. Written as a formula: a list of 2,080 masks would be
#: copied by each step of Spark's planner.
WITHIN_TWO_BITS = "flatten(transform(sequence(0, 63), i -> transform(sequence(i, 63), j -> a ^ (shiftleft(1L, i) | shiftleft(1L, j)))))"


def _fingerprint(hashes: np.ndarray) -> int:
    """Majority of each bit over 64-bit hashes given as rows of 8 bytes, highest first."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = SHINGLE_WORDS, carry: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (long, the 64 bits) of each whole text: words in ASCII lower case, all shingles counted.

    A text of fewer words is one shingle; null and blank texts have fingerprint 0. An input column
    of that name is replaced.
    """

    def compute(texts: pa.Array) -> dict[str, object]:
        words = Words(translate(texts, LOWER_ASCII))
        # The words of all texts with single spaces between; a shingle is a stretch of it.
        sizes = pa.compute.binary_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64)
        lengths = sizes[words.codes] if len(sizes) else sizes
        ends = np.cumsum(lengths + 1) - 1
        begins = ends - lengths
        made = []
        for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
            if a == b:
                made.append(0)
                continue
            base = int(begins[a])
            line = " ".join(words.distinct.take(pa.array(words.codes[a:b])).to_pylist()).encode()
            last = max(a + 1, b - shingle + 1)
            first = (begins[a:last] - base).tolist()
            stop = (ends[min(a + shingle, b) - 1 : b] - base).tolist()
            digests = b"".join([xxhash.xxh64_digest(line[i:j], 42) for i, j in zip(first, stop)])
            made.append(_fingerprint(np.frombuffer(digests, np.uint8).reshape(-1, 8)))
        return {"fingerprint": pa.array(made, pa.int64())}

    return add_columns(docs, text_col, "fingerprint long", compute, carry)


def _variants(fingerprint: Column) -> Column:
    """The 64 keys of a fingerprint: its upper and lower half, each with one of 32 bits blanked, tagged by half and bit."""
    halves = (F.shiftrightunsigned(fingerprint, 32), fingerprint.bitwiseAND(F.lit(0xFFFFFFFF)))
    return F.array(*[
        half.bitwiseAND(F.lit(0xFFFFFFFF ^ 1 << bit)).bitwiseOR(F.lit(tag * 32 + bit << 32))
        for tag, half in enumerate(halves)
        for bit in range(32)
    ])


def links(prints: DataFrame, paired: int = PAIRED_MEMBERS) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values of ``prints`` at MAX_BITS or fewer differing bits.

    Every linked pair is found. A variant shared by more than ``paired`` fingerprints isn't compared
    pair by pair: its members look up each of the 2,080 values within two bits of them instead.
    """
    # A stated number of partitions: distinct fingerprints are few bytes, but 64 times as many variants. They are
    # dealt by a hash of their own, since Spark leaves out a second shuffle by the column that made them distinct.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = prints.select("fingerprint").distinct().repartition(parts, F.xxhash64("fingerprint"))
    keyed = dealt.select("fingerprint", F.explode(_variants(F.col("fingerprint"))).alias("variant"))
    shared = keyed.groupBy("variant").agg(F.count("*").alias("members")).filter("members > 1")
    members = staged(keyed.join(shared.hint("merge"), "variant"), "variants")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    small = members.filter(F.col("members") <= paired)
    pairs = small.select("variant", F.col("fingerprint").alias("a")).join(
        small.select(F.col("variant").alias("same"), F.col("fingerprint").alias("b")).hint("merge"),
        (F.col("variant") == F.col("same")) & (F.col("a") < F.col("b")) & near,
    )
    crowded = members.filter(F.col("members") > paired).select(F.col("fingerprint").alias("a")).distinct()
    looked_up = crowded.select("a", F.explode(F.expr(WITHIN_TWO_BITS)).alias("b")).join(
        prints.select(F.col("fingerprint").alias("b")).distinct().hint("merge"), "b"
    )
    return pairs.select("a", "b").union(looked_up.select(F.least("a", "b"), F.greatest("a", "b"))).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own included. Blank texts
    share fingerprint 0 and are linked like any others. Rows without an id take part; a component
    of such rows alone has a null id. Repeated rows are each returned.
    """
    prints = staged(fingerprints(docs, text_col, shingle, carry=[id_col]), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    roots = component_roots(links(prints))
    rooted = firsts.join(roots.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep exactly one row of each group of near-duplicates, in its columns: the one with the smallest id.

    Rows with the same id but different texts are told apart. A row without an id is kept only if its
    group has none with an id.
    """
    keyed = docs.withColumn("__row", F.xxhash64(id_col, text_col))
    prints = staged(fingerprints(keyed, text_col, carry=[id_col, "__row"]), "fingerprints")
    order = F.struct(F.col(id_col).isNull().alias("nameless"), F.col(id_col).alias("id"), "__row")
    firsts = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    # Merge joins, as in the links: these tables grow with the documents and don't belong in the driver.
    rooted = firsts.join(component_roots(links(prints)).hint("merge"), F.col("fingerprint") == F.col("node"), "left")
    kept = rooted.groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first").alias("kept")).select("kept.__row")
    # What is left of a group are copies of one row.
    number = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    return keyed.join(kept.hint("merge"), "__row", "left_semi").withColumn("__number", number).filter("__number = 1").select(*docs.columns)
