"""Finding passages of test sets in training documents.

The training table is indexed shard by shard, a shard being a slice of an Arrow batch of documents: an
FM-index over its word sequence answers all test phrases at once by backward search and locates
their occurrences, whose spans are merged. Spark stores the phrases in blocks of bounded size, of which a
task holds one at a time; the driver only knows the files.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import LOWER_ASCII, Words, add_columns, translate
from marketlens.llm.fm_index import FMIndex
from marketlens.llm.record_files import as_uri, open_existing, open_new
from marketlens.session import run_dir

#: Words are runs of ASCII digits, letters and all characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(
    b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in LOWER_ASCII
)
WINDOW = 13
#: Words of test texts that make up a block.
BLOCK_WORDS = 2_000_000

OUTPUTS = "n_words long, spans array<struct<start:long,end:long>>, item_ids array<string>"


class Phrases:
    """The distinct windows of some test texts, and the items that hold each."""

    def __init__(self, items: list[tuple[object, str]], window: int = WINDOW) -> None:
        words = Words(translate(pa.array([t for _, t in items], pa.large_string()), WORD_BYTES))
        self.vocabulary = words.distinct
        holders: dict[tuple[int, ...], set[str]] = {}
        for (item, _), a, b in zip(items, words.starts[:-1], words.starts[1:]):
            codes = (words.codes[a:b] + 1).tolist()
            for i in range(max(1, len(codes) - window + 1) if codes else 0):
                holders.setdefault(tuple(codes[i : i + window]), set()).update([] if item is None else [str(item)])
        self.lengths = np.array([len(w) for w in holders], np.int64)
        self.table = np.zeros((len(holders), window), np.int64)
        for row, phrase in zip(self.table, holders):
            row[window - len(phrase) :] = phrase
        self.items = [sorted(x) for x in holders.values()]


class StoredPhrases:
    """The stored blocks of phrases. One is held at a time, so a single block is loaded once per task."""

    def __init__(self, files: list[str]) -> None:
        self.files = files
        self.held: tuple[str, Phrases] | None = None

    def __iter__(self) -> Iterator[Phrases]:
        for file in self.files:
            if self.held is None or self.held[0] != file:
                self.held = None
                with open_existing(file) as source:
                    self.held = file, pickle.loads(source.read())
            yield self.held[1]


def store_phrases(tests: DataFrame, id_col: str, text_col: str, window: int) -> StoredPhrases:
    """Let Spark make the phrases of all test texts and write them in blocks of about BLOCK_WORDS words."""
    folder, most = as_uri(run_dir(tests.sparkSession, "test_phrases")), BLOCK_WORDS

    def stored(held: list[tuple[object, str]]) -> pa.RecordBatch:
        file, out = open_new(folder, ".phrases")
        with out:
            pickle.dump(Phrases(held, window), out)
        return pa.RecordBatch.from_pydict({"file": [file]})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append((item, text))
                size += len(text or "") // 2 + 1
                if size >= most:
                    yield stored(held)
                    held, size = [], 0
        if held:
            yield stored(held)

    texts = tests.select(tests[id_col].cast("string").alias("item"), tests[text_col].alias("text"))
    size = texts.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) / 2 + 1)).first()[0] or 0
    # Each task fills its own blocks: no more tasks than there are blocks to fill.
    written = texts.coalesce(int(size // most) + 1).mapInArrow(write, "file string")
    return StoredPhrases([row["file"] for row in written.collect()])


def _occurrences(words: Words, text_of: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every occurrence of a phrase in a shard, and the phrase's number."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(phrases.lengths):
        return none
    known = pc.fill_null(pc.index_in(words.distinct, value_set=phrases.vocabulary), -1).to_numpy(zero_copy_only=False)
    numbers = (known.astype(np.int64) + 1)[words.codes]
    # A match holds known words only and lies in one text: index the stretches of known words that
    # are long enough for the shortest phrase.
    breaks = np.concatenate([[True], (numbers[1:] == 0) | (numbers[:-1] == 0) | (text_of[1:] != text_of[:-1])])
    begin = np.flatnonzero(breaks)
    size = np.diff(np.append(begin, len(numbers)))
    good = (numbers[begin] > 0) & (size >= phrases.lengths.min())
    begin, size = begin[good], size[good]
    if not len(begin):
        return none
    ends = np.cumsum(size + 1)
    place = np.repeat(begin - (ends - size - 1), size + 1) + np.arange(ends[-1])
    stretches = numbers[np.minimum(place, len(numbers) - 1)]
    stretches[ends - 1] = 0

    index = FMIndex(stretches, len(phrases.vocabulary))
    phrase, low, high = index.search(phrases.table, phrases.lengths)
    if not len(phrase):
        return none
    times = high - low
    rows = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
    return place[index.locate(rows)], np.repeat(phrase, times)


def search_shard(texts: pa.Array, blocks: Iterable[Phrases]) -> dict[str, object]:
    """The spans (in words, end excluded) and items found in each text of a shard."""
    words = Words(translate(texts, WORD_BYTES))
    n = len(words.codes)
    spans, items = [[] for _ in range(len(texts))], [set() for _ in range(len(texts))]
    text_of = np.repeat(np.arange(len(texts)), words.counts)
    edge = np.zeros(n + 1, np.int64)
    for phrases in blocks if n else ():
        at, phrase = _occurrences(words, text_of, phrases)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + phrases.lengths[phrase], -1)
        for text, found in np.unique(np.stack([text_of[at], phrase], 1), axis=0):
            items[text].update(phrases.items[found])
    # Merge overlapping and touching spans, never across texts.
    covered = np.cumsum(edge)[:-1] > 0
    if covered.any():
        changes = np.concatenate([[True], (covered[1:] != covered[:-1]) | covered[1:] & (text_of[1:] != text_of[:-1])])
        runs = np.flatnonzero(changes)
        for a, b in zip(runs, np.append(runs[1:], n)):
            if covered[a]:
                text = text_of[a]
                spans[text].append({"start": int(a - words.starts[text]), "end": int(b - words.starts[text])})
    return {"n_words": words.counts, "spans": spans, "item_ids": [sorted(found) for found in items]}


def find_test_passages(
    docs: DataFrame,
    tests: DataFrame,
    text_col: str = "text",
    test_id_col: str = "item_id",
    test_text_col: str = "text",
    window: int = WINDOW,
    carry: list[str] | None = None,
) -> DataFrame:
    """Add to each document ``n_words``, the word ``spans`` that also occur in test texts and the ``item_ids``.

    A test text is searched by its windows of ``window`` consecutive words, a shorter one as a whole.
    Null and wordless texts have no spans; test texts without an id are searched but not listed; an
    empty test table finds nothing. Repeated documents are each answered. Input columns with the
    new names are replaced.
    """
    stored = store_phrases(tests, test_id_col, test_text_col, window)
    return add_columns(docs, text_col, OUTPUTS, lambda texts: search_shard(texts, stored), carry)
