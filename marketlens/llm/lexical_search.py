"""The best documents for each search item, ranked by the words they share.

Every slice of documents becomes a tree: a document's words that any item looks for, most frequent
first, are a path, and documents with the same beginning share it. Neighbours in the tree have similar
words, so the largest count of each word and the smallest length norm below a node bound every score
there. An item descends depth first, best bound first, and leaves out whatever can't reach its best
results so far; the ranking is exact. Items lie in the shared folder and reach the tasks in blocks of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.ranking import top_k_per_group
from marketlens.llm.arrow_text import LOWER_ASCII, Words, byte_slices, translate
from marketlens.llm.record_files import open_at_random
from marketlens.sources.staging import staged

RESULTS = 10
#: Words are runs of ASCII digits, letters and all characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in LOWER_ASCII)
#: Words of the items searched at once; a longer item is a block of its own.
BLOCK_WORDS = 16_384
#: Word counts (documents times words) in one tree's table.
TABLE_CELLS = 1 << 24
#: Documents that the tree doesn't split further.
LEAF = 128
#: The length norm is 100 for a document of average length, a quarter of which doesn't depend on it.
NORM_SHARE = 75


def _gains(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a word adds to a score per unit of its weight; it rises with the count and falls with the norm."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // np.maximum(1000 * counts + 8 * norms, 1)


class DocumentTree:
    """The documents of a slice ordered as the leaves of their word tree, with bounds for every node.

    ``counts`` has a row per document and a column per word, most frequent first.
    """

    def __init__(self, counts: np.ndarray, norms: np.ndarray, leaf: int = LEAF) -> None:
        paths = [np.flatnonzero(row).astype(">u4") for row in counts]
        keys = [path.tobytes() for path in paths]
        self.order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
        counts, norms, self.leaf = counts[self.order], norms[self.order], leaf
        shared = [0]
        for a, b in zip(self.order[:-1], self.order[1:]):
            n = min(len(paths[a]), len(paths[b]))
            differ = np.flatnonzero(paths[a][:n] != paths[b][:n])
            shared.append(int(differ[0]) if len(differ) else n)
        self.shared = np.array(shared)
        #: Range of documents and, where split, range of children of each node; children lie together.
        self.ranges, self.children = [(0, len(keys))], [(0, 0)]
        at = 0
        while at < len(self.ranges):
            parts = self._split(*self.ranges[at])
            if parts:
                self.children[at] = (len(self.ranges), len(self.ranges) + len(parts))
                self.ranges += parts
                self.children += [(0, 0)] * len(parts)
            at += 1
        self.most = np.zeros((len(self.ranges), counts.shape[1]), counts.dtype)
        self.least = np.zeros(len(self.ranges), np.int64)
        for node in reversed(range(len(self.ranges))):
            (a, b), (first, last) = self.ranges[node], self.children[node]
            below = (self.most[first:last], self.least[first:last]) if last else (counts[a:b], norms[a:b])
            self.most[node], self.least[node] = below[0].max(0), below[1].min()
        self.gains = counts
        doc, word = np.nonzero(counts)
        self.gains[doc, word] = _gains(counts[doc, word], norms[doc])

    def _split(self, a: int, b: int) -> list[tuple[int, int]]:
        """The branches below the longest path that documents a to b share; small neighbours stay together."""
        if b - a <= self.leaf:
            return []
        inner = self.shared[a + 1 : b]
        edges = [a, *(np.flatnonzero(inner == inner.min()) + a + 1).tolist(), b]
        parts, start = [], a
        for edge, following in zip(edges[1:-1], edges[2:]):
            if following - start > self.leaf:
                parts.append((start, edge))
                start = edge
        return [*parts, (start, b)] if parts else [(i, min(i + self.leaf, b)) for i in range(a, b, self.leaf)]

    def best(self, words: np.ndarray, weights: np.ndarray, ranks: np.ndarray, k: int, least: int) -> list[tuple[int, int, int]]:
        """The k best documents of at least that score, as (-score, rank among equals, document), best first."""
        found: list[tuple[int, int, int]] = []
        waiting = [(None, 0)]
        while waiting:
            bound, node = waiting.pop()
            if bound is not None and bound < least:
                continue
            first, last = self.children[node]
            if last:
                bounds = _gains(self.most[first:last, words], self.least[first:last, None]) @ weights
                order = np.argsort(bounds, kind="stable")  # the best is taken first
                waiting += [(b, first + c) for b, c in zip(bounds[order].tolist(), order.tolist()) if b >= least]
                continue
            a, b = self.ranges[node]
            scores = self.gains[a:b, words] @ weights
            good = np.flatnonzero(scores >= least)
            if len(good):
                docs = self.order[good + a]
                found = sorted(found + list(zip((-scores[good]).tolist(), ranks[docs].tolist(), docs.tolist())))[:k]
                if len(found) == k:
                    least = max(least, -found[-1][0])
        return found


class ItemBlock:
    """Some items, their words in order of frequency, and the scores that their next results must reach."""

    def __init__(self, rows: list[dict]) -> None:
        frequency = {w: n for r in rows for w, n in zip(r["words"], r["frequencies"])}
        listed = sorted(frequency, key=lambda w: (-frequency[w], w))
        number = {w: i for i, w in enumerate(listed)}
        self.words = pa.array(listed, pa.large_string())
        self.items = [(r["item"], np.array([number[w] for w in r["words"]], np.int64), np.array(r["weights"], np.int64)) for r in rows]
        self.scores: list[list[int]] = [[] for _ in rows]


def read_blocks(files: Sequence[str], most: int) -> Iterator[ItemBlock]:
    """Stream the stored items in blocks of up to ``most`` words."""
    held, size = [], 0
    for file in files:
        with open_at_random(file) as source:
            for batch in pq.ParquetFile(source).iter_batches(batch_size=64):
                for row in batch.to_pylist():
                    if held and size + len(row["words"]) > most:
                        yield ItemBlock(held)
                        held, size = [], 0
                    held.append(row)
                    size += len(row["words"])
    if held:
        yield ItemBlock(held)


def _search(texts: pa.Array, ids: pa.Array, block: ItemBlock, n_docs: int, n_words: int, k: int) -> Iterator[tuple[int, int, int]]:
    """Item, document and score of what the texts add to the best results of a block's items."""
    words = Words(translate(texts, WORD_BYTES))
    listed = pc.fill_null(pc.index_in(words.distinct, value_set=block.words), -1).to_numpy(zero_copy_only=False)
    number = listed.astype(np.int64)[words.codes] if len(words.codes) else np.zeros(0, np.int64)
    norms = 100 - NORM_SHARE + NORM_SHARE * words.counts * n_docs // n_words
    ranks = np.empty(len(ids), np.int64)
    ranks[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))  # documents without an id come last
    rows = max(1, TABLE_CELLS // max(1, len(block.words)))
    for at in range(0, len(texts), rows):
        some = slice(words.starts[at], words.starts[min(at + rows, len(texts))])
        text_of = np.repeat(np.arange(min(rows, len(texts) - at)), words.counts[at : at + rows])
        known = number[some] >= 0
        if not known.any():
            continue
        counts = np.zeros((len(words.counts[at : at + rows]), len(block.words)), np.int32)
        np.add.at(counts, (text_of[known], number[some][known]), 1)
        filled = np.flatnonzero(counts.any(1))
        tree = DocumentTree(counts[filled], norms[at + filled])
        for (item, wanted, weights), scores in zip(block.items, block.scores):
            least = scores[-1] if len(scores) == k else 1
            best = tree.best(wanted, weights, ranks[at + filled], k, least)
            scores[:] = sorted(scores + [-s for s, _, _ in best], reverse=True)[:k]
            yield from ((item, int(at + filled[doc]), -score) for score, _, doc in best)


def _word_counts(table: DataFrame, text_col: str, key: str | None = None) -> DataFrame:
    """Distinct words with their number of rows (``held``) and uses, per ``key`` or slice of the table.

    For slices, the empty word counts the texts that have words, and all their words.
    """
    key_field = [] if key is None else [T.StructField("item", table.schema[key].dataType)]
    schema = T.StructType([*key_field, T.StructField("word", T.StringType()), T.StructField("held", T.LongType()), T.StructField("uses", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in byte_slices(whole.column(0)):
                words = Words(translate(whole.column(0)[part], WORD_BYTES))
                n = max(1, len(words.distinct))
                pairs, times = np.unique(np.repeat(np.arange(len(words.counts)), words.counts) * n + words.codes, return_counts=True)
                if key is None:
                    held = np.append(np.bincount(pairs % n, minlength=len(words.distinct)), (words.counts > 0).sum())
                    uses = np.append(np.bincount(words.codes, minlength=len(words.distinct)), words.counts.sum())
                    names = pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([""])])
                    columns = [names, pa.array(held.astype(np.int64)), pa.array(uses.astype(np.int64))]
                else:
                    named = words.distinct.take(pa.array(pairs % n)).cast(pa.string())
                    columns = [whole.column(1)[part].take(pa.array(pairs // n)), named, pa.array(np.ones(len(pairs), np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return table.select(text_col, *([] if key is None else [key])).mapInArrow(count, schema)


def search_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", k: int = RESULTS, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: the item's id, ``rank``, the document's id and ``score``.

    A score adds up, over the item's words, how rare a word is among documents times how much of the
    document it makes up; repeated words of an item count each time. Equal scores go by ascending id,
    documents without an id last. Null and wordless texts are never found and find nothing. Repeated
    documents are each ranked; rows of ``items`` with the same id and text are one item, and texts that
    differ under one id are ranked apart. Other columns are ignored.
    """
    asked = staged(items.select(items[item_col].alias("id"), items[item_text_col].alias("text")).distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    wanted = staged(_word_counts(asked, "text", key="item"), "item_words")
    # Spark sends the item words to all tasks if they are few, and shuffles both sides if not.
    sought = wanted.select("word").union(asked.sparkSession.createDataFrame([("",)], "word string")).distinct()
    found = staged(_word_counts(docs, text_col).join(sought, "word", "left_semi").groupBy("word").agg(F.sum("held").alias("held"), F.sum("uses").alias("uses")), "word_counts")
    totals = found.filter("word = ''").first()
    n_docs, n_words = (totals["held"], totals["uses"]) if totals else (0, 0)
    rarity = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("held") + 1))).cast("long")
    weighed = wanted.select("item", "word", "uses").join(found.filter("word <> ''").select("word", "held"), "word")
    entries = F.collect_list(F.struct("word", "held", (F.col("uses") * rarity).alias("weight")))
    stored = staged(weighed.groupBy("item").agg(entries.alias("e")).select("item", F.col("e.word").alias("words"), F.col("e.held").alias("frequencies"), F.col("e.weight").alias("weights")), "weighed_items")
    files = stored.inputFiles()
    schema = T.StructType([T.StructField("item", T.LongType()), T.StructField("doc", docs.schema[id_col].dataType), T.StructField("score", T.LongType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = read_blocks(files, block_words)
        held = [block for block, _ in zip(blocks, range(2))]
        for whole in batches:
            for part in byte_slices(whole.column(1)):
                ids, texts = whole.column(0)[part], whole.column(1)[part]
                # A single block stays for the whole task, with the scores reached; more are read anew.
                for block in held if len(held) < 2 else read_blocks(files, block_words):
                    rows = list(_search(texts, ids, block, n_docs, n_words, k))
                    item, doc, score = zip(*rows) if rows else ((), (), ())
                    yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), ids.take(pa.array(doc, pa.int64())), pa.array(score, pa.int64())], schema.names)

    best = top_k_per_group(docs.select(id_col, text_col).mapInArrow(search, schema), ["item"], [F.desc("score"), F.col("doc").asc_nulls_last()], k)
    return best.join(asked.select("item", "id"), "item").select(F.col("id").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
