"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Examples and documents are vectors over all words that the examples hold; words that tell the two labels
apart weigh more. The examples lie in an inverted index. What rare words add to a cosine is summed over
their postings; for frequent words, blocks of examples know the largest weight they have, which bounds
the cosine of everything in them. Blocks that can't reach a document's best examples are skipped and the
result is still exact. The similarity-weighted votes of the nearest examples are turned into
probabilities by a logistic curve fitted on the examples themselves, each left out of its own vote.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import Words, add_columns, byte_slices, translate
from marketlens.llm.decontaminate import WORD_BYTES
from marketlens.llm.examples import class_weights, labelled_sample
from marketlens.sources.staging import staged

#: At most so many examples of each label make the model.
EXAMPLES_PER_LABEL = 3_000
#: A word's weight grows with the standard errors by which its log odds ratio between the labels exceeds
#: CHANCE; one that doesn't keeps the share LEAST_SHARE.
CHANCE, LEAST_SHARE = 2.0, 0.3
#: Words in at least this share of the examples are frequent.
FREQUENT = 1 / 32
NEIGHBOURS, BLOCK, SLICE = 10, 64, 64
#: Postings of rare words summed at a time; the documents of a slice may have many times more.
POSTINGS = 1 << 19
OUTPUTS = "score double, predicted int, evidence array<struct<example:string,label:int,similarity:double>>"


def _term_counts(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term number and count of each listed term in each text."""
    words = Words(translate(texts, WORD_BYTES))
    if not len(words.codes) or not len(terms):
        return (np.zeros(0, np.int64),) * 3
    number = pc.fill_null(pc.index_in(words.distinct, value_set=terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
    listed = number >= 0
    text_of = np.repeat(np.arange(len(texts)), words.counts)[listed]
    pairs, counts = np.unique(text_of * len(terms) + number[listed], return_counts=True)
    return pairs // len(terms), pairs % len(terms), counts


def _words_of(examples: DataFrame) -> pa.Array:
    """The distinct words of the examples."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([Words(translate(batch.column(0)[part], WORD_BYTES)).distinct.cast(pa.string())], ["term"])
        pa.default_memory_pool().release_unused()

    found = examples.select("text").mapInArrow(distinct, "term string").distinct().toArrow()
    return found.column(0).combine_chunks().cast(pa.large_string()).sort()


def _telling(labels: np.ndarray, text: np.ndarray, term: np.ndarray, n_terms: int) -> np.ndarray:
    """The factor by which each word counts more the better it tells the labels apart."""
    sizes = [(labels == k).sum() for k in (0, 1)]
    held = [np.bincount(term[labels[text] == k], minlength=n_terms) + 0.5 for k in (0, 1)]
    odds = [np.log(h / (n + 1 - h)) for h, n in zip(held, sizes)]
    return LEAST_SHARE + np.maximum(0, np.abs(odds[1] - odds[0]) / np.sqrt(1 / held[0] + 1 / held[1]) - CHANCE)


def _document_frequencies(docs: DataFrame, text_col: str, terms: pa.Array) -> tuple[int, np.ndarray]:
    """Number of documents, and of those with each term, over the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, found = 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            n += batch.num_rows
            for part in byte_slices(batch.column(0)):
                found += np.bincount(_term_counts(batch.column(0)[part], terms)[1], minlength=len(terms))
        pa.default_memory_pool().release_unused()  # the worker may idle beside other work for long
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, held)), pa.array(np.append(n, found[held]))], ["term", "n"])

    rows = docs.select(text_col).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(terms) + 1, np.int64)
    found[rows["term"].to_numpy() + 1] = rows["n"].to_numpy()
    return int(found[0]), found[1:]


class Vectors:
    """Sparse unit vectors: entries (row, term, value), sorted by row."""

    def __init__(self, n: int, row: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        norm = np.sqrt(np.bincount(row, value * value, n))
        self.n, self.row, self.term = n, row, term
        self.value = (value / np.maximum(norm, 1e-9)[row]).astype(np.float32)

    def slices(self, rows: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        for at in range(0, self.n, rows):
            part = slice(*np.searchsorted(self.row, [at, at + rows]))
            yield slice(at, min(at + rows, self.n)), self.row[part] - at, self.term[part], self.value[part]


class ExampleIndex:
    """Inverted index of example vectors in blocks, searched for the largest cosines."""

    def __init__(self, vectors: Vectors, n_terms: int) -> None:
        self.n = vectors.n
        self.blocks = -(-self.n // BLOCK)
        # Examples with the same strongest word share blocks, which makes the bounds tight.
        strongest = np.zeros(self.n, np.int64)
        rising = np.argsort(vectors.value, kind="stable")
        strongest[vectors.row[rising]] = vectors.term[rising]
        self.order = np.argsort(strongest, kind="stable")
        place = np.empty(self.n, np.int64)
        place[self.order] = np.arange(self.n)
        often = np.bincount(vectors.term, minlength=n_terms) >= max(2, FREQUENT * self.n)
        self.frequent = np.where(often, np.cumsum(often) - 1, -1)
        dense = often[vectors.term]
        self.table = np.zeros((int(often.sum()), self.blocks * BLOCK), np.float32)
        self.table[self.frequent[vectors.term[dense]], place[vectors.row[dense]]] = vectors.value[dense]
        self.bounds = self.table.reshape(len(self.table), self.blocks, BLOCK).max(2)
        rare = np.flatnonzero(~dense)[np.argsort(vectors.term[~dense], kind="stable")]
        self.starts = np.searchsorted(vectors.term[rare], np.arange(n_terms + 1))
        self.examples, self.values = place[vectors.row[rare]].astype(np.int32), vectors.value[rare]

    def _rare_parts(self, n: int, row: np.ndarray, term: np.ndarray, value: np.ndarray) -> np.ndarray:
        """What rare words add to the cosine of every query and example."""
        width = self.blocks * BLOCK
        times = self.starts[term + 1] - self.starts[term]
        ends, parts = np.cumsum(times), np.zeros(n * width)
        edges = [0, *(np.flatnonzero(np.diff(ends // POSTINGS)) + 1).tolist(), len(times)]
        for run in (slice(a, b) for a, b in zip(edges, edges[1:])):
            some = times[run]
            posting = np.repeat(self.starts[term[run]] - (np.cumsum(some) - some), some) + np.arange(some.sum())
            cell = np.repeat(row[run] * width, some) + self.examples[posting]
            parts += np.bincount(cell, np.repeat(value[run], some) * self.values[posting], n * width)
        return parts.astype(np.float32).reshape(n, width)

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and numbers of the k nearest examples of each query; -1 where there are fewer."""
        best, who = np.zeros((queries.n, k), np.float32), np.full((queries.n, k), -1)
        if self.n:
            for rows, row, term, value in queries.slices(SLICE):
                best[rows], who[rows] = self._nearest(rows.stop - rows.start, row, term, value, k)
        return best, who

    def _nearest(self, n: int, row: np.ndarray, term: np.ndarray, value: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        best, who = np.zeros((n, k), np.float32), np.full((n, k), -1)
        parts = self._rare_parts(n, row, term, value)
        wide = np.zeros((n, len(self.table)), np.float32)
        dense = self.frequent[term] >= 0
        wide[row[dense], self.frequent[term[dense]]] = value[dense]
        # Frequent words can only add to the parts, so a query's k best parts are a floor for its k best sums.
        floor = np.partition(parts, -k, axis=1)[:, -k] if parts.shape[1] >= k else np.zeros(n, np.float32)
        reachable = (wide @ self.bounds + parts.reshape(n, self.blocks, BLOCK).max(2)) * 1.00001  # above any rounding of the sums
        for number in range(self.blocks):
            some = np.flatnonzero((reachable[:, number] > best[:, -1]) & (reachable[:, number] >= floor))
            if len(some):
                block = slice(number * BLOCK, (number + 1) * BLOCK)
                found = wide[some] @ self.table[:, block] + parts[some, block]
                names = self.order[block]
                found = found[:, : len(names)]
                values = np.concatenate([best[some], found], 1)
                names = np.concatenate([who[some], np.broadcast_to(names, found.shape)], 1)
                top = np.argsort(-values, axis=1, kind="stable")[:, :k]
                best[some], who[some] = np.take_along_axis(values, top, 1), np.take_along_axis(names, top, 1)
        who[best <= 0] = -1
        return best, who


class NearestExamples:
    """The fitted model: words, their weights, the index and the curve from votes to probabilities."""

    def __init__(self, terms: pa.Array, idf: np.ndarray, ids: list[str], labels: np.ndarray, texts_terms: tuple, weights: tuple[float, float]) -> None:
        self.terms, self.ids, self.labels = terms, ids, labels
        text, term, _ = texts_terms
        self.term_weight = idf * _telling(labels, text, term, len(terms))
        self.weight = np.where(labels == 1, weights[1], weights[0])
        filled = np.bincount(text, minlength=len(ids)) > 0
        self.members = np.flatnonzero(filled)
        vectors = self.vectors(*texts_terms)
        self.index = ExampleIndex(vectors, len(terms))
        all_weight, ones = self.weight.sum(), (self.weight * labels).sum()
        self.prior = ones / (all_weight + 1)
        rest = ~filled
        self.without_terms = ((self.weight * labels)[rest].sum() + self.prior) / (self.weight[rest].sum() + 1)
        self.slope, self.shift = 1.0, 0.0
        if filled.sum() > 1:
            near, who = self.index.nearest(vectors, NEIGHBOURS + 1)
            own = who == np.arange(len(who))[:, None]
            own[~own.any(1), -1] = True
            keep = np.argsort(own, axis=1, kind="stable")[:, :NEIGHBOURS]
            votes = self._votes(np.take_along_axis(near, keep, 1), np.take_along_axis(who, keep, 1))
            self._fit_curve(votes, labels[filled], self.weight[filled])

    def vectors(self, text: np.ndarray, term: np.ndarray, count: np.ndarray) -> Vectors:
        """The vectors of the texts that have known words, in order."""
        present, row = np.unique(text, return_inverse=True)
        return Vectors(len(present), row, term, (1 + np.log(count)) * self.term_weight[term])

    def _votes(self, near: np.ndarray, who: np.ndarray) -> np.ndarray:
        """Log odds of the similarity-weighted votes; the prior has one vote."""
        member = self.members[who]
        votes = np.where(who >= 0, near * self.weight[member], 0)
        share = ((votes * self.labels[member]).sum(1) + self.prior) / (votes.sum(1) + 1)
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def _fit_curve(self, votes: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> None:
        x, weight = np.stack([votes, np.ones_like(votes)], 1), weight / weight.mean()
        at = np.array([1.0, 0.0])
        for _ in range(30):  # Newton steps; the ridge keeps the curve near the votes themselves
            p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
            gradient = x.T @ (weight * (p - labels)) + (at - [1, 0])
            at = at - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2), gradient)
        if at[0] > 0:
            self.slope, self.shift = at

    def score(self, texts: pa.Array, least: float) -> dict[str, object]:
        scores, evidence = np.full(len(texts), self.without_terms), [[] for _ in range(len(texts))]
        text, term, count = _term_counts(texts, self.terms)
        present = np.unique(text)
        near, who = self.index.nearest(self.vectors(text, term, count), NEIGHBOURS)
        scores[present] = 1 / (1 + np.exp(-(self.slope * self._votes(near, who) + self.shift)))
        for t, values, names in zip(present, near[:, :3].tolist(), who[:, :3].tolist()):
            evidence[t] = [{"example": self.ids[m := self.members[w]], "label": int(self.labels[m]), "similarity": v} for v, w in zip(values, names) if w >= 0]
        return {"score": scores, "predicted": (scores >= least).astype(np.int32), "evidence": evidence}


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> NearestExamples:
    """Choose examples among the labelled documents and index them; word weights count all of ``docs``.

    The driver and each task hold the examples' words and vectors, which EXAMPLES_PER_LABEL bounds.
    """
    examples = staged(labelled_sample(docs, labels, label_col, id_col, text_col, EXAMPLES_PER_LABEL), "examples")
    terms = _words_of(examples)
    n, frequency = _document_frequencies(docs, text_col, terms)

    def listed(texts: pa.Array) -> dict[str, object]:
        text, term, count = _term_counts(texts, terms)
        starts = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
        return {name: pa.ListArray.from_arrays(starts, pa.array(x, pa.int32())) for name, x in (("terms", term), ("counts", count))}

    rows = add_columns(examples, "text", "terms array<int>, counts array<int>", listed, carry=["id", "label"]).orderBy("id").toArrow().combine_chunks()
    texts = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows["terms"]).to_numpy())
    found = (texts, *[pc.list_flatten(rows[c]).to_numpy().astype(np.int64) for c in ("terms", "counts")])
    label = rows["label"].to_numpy().astype(np.int64)
    return NearestExamples(
        terms, np.log((n + 1) / (frequency + 1)) + 1, [str(i) for i in rows["id"].to_pylist()], label, found, class_weights(labels, label_col, label.tolist()),
    )


def score_toxicity(docs: DataFrame, model: NearestExamples, text_col: str = "text", least: float = 0.5, carry: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from ``least`` on) and ``evidence``, the three nearest examples.

    Whole texts are scored; words that no example holds can't bring a text nearer to any and don't count.
    Texts without any other word, null and empty ones included, get the share of toxic ones among such
    examples. Input columns with the new names are replaced.
    """
    return add_columns(docs, text_col, OUTPUTS, lambda texts: model.score(texts, least), carry)
