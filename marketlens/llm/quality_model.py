"""A quality classifier on word vectors made by random indexing.

Every word has a fixed random index vector. A word's meaning vector is the sum of the index vectors
of the words around it, over all occurrences in the corpus, so it takes one pass and no training. A
document is the mean of its words' vectors together with how alike neighbouring words are. A small
two-layer network turns that into a probability, whose temperature is set on examples kept aside.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import Words, add_columns
from marketlens.llm.examples import class_weights, labelled_sample
from marketlens.sources.staging import staged

#: Words share BUCKETS vectors of SIZE numbers by hash.
BUCKETS, SIZE, REACH = 1 << 14, 32, 2
#: At most so many labelled documents of each label train the network.
EXAMPLES_PER_LABEL = 10_000
HIDDEN, ROUNDS = 24, 400
#: Tokens handled at a time.
SLICE = 1 << 17
PUNCTUATION = r"([!-/:-@\[-`{-~]+)"


def index_vectors() -> np.ndarray:
    """For each bucket four random places with +1 or -1."""
    random = np.random.Generator(np.random.PCG64(11))
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    for _ in range(4):
        vectors[np.arange(BUCKETS), random.integers(0, SIZE, BUCKETS)] += random.choice([-1.0, 1.0], BUCKETS)
    return vectors


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each token and where each text's tokens start. Runs of ASCII punctuation are tokens; case counts."""
    words = Words(pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), PUNCTUATION, r" \1 "))
    buckets = np.array([zlib.crc32(w) for w in words.distinct.cast(pa.large_binary()).to_pylist()], np.int64) % BUCKETS
    return (buckets[words.codes] if len(buckets) else buckets), words.starts


def word_vectors(docs: DataFrame, text_col: str) -> np.ndarray:
    """Meaning vectors from the surroundings of every word in the whole table, centred, of length 1."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums = index_vectors(), np.zeros((BUCKETS, SIZE))
        for batch in batches:
            codes, starts = tokens(batch.column(0))
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            for at in range(0, len(codes), SLICE):
                near, here = codes[at : at + SLICE], text_of[at : at + SLICE]
                around = np.zeros((len(near), SIZE), np.float32)
                vectors = index[near]
                for k in range(1, REACH + 1):
                    same = (here[k:] == here[:-k])[:, None]
                    around[k:] += vectors[:-k] * same
                    around[:-k] += vectors[k:] * same
                order = np.argsort(near, kind="stable")
                first = np.flatnonzero(np.diff(near[order], prepend=-1))
                sums[near[order][first]] += np.add.reduceat(around[order], first, axis=0)
        used = np.flatnonzero(sums.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(sums[used, i]) for i in range(SIZE))], ["bucket", *columns])

    columns = [f"v{i}" for i in range(SIZE)]
    parts = docs.select(text_col).mapInArrow(gather, "bucket long, " + ", ".join(f"{c} double" for c in columns))
    sums = np.zeros((BUCKETS, SIZE))
    for row in parts.groupBy("bucket").agg(*[F.sum(c) for c in columns]).collect():
        sums[row[0]] = row[1:]
    scaled = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    used = sums.any(1)
    made = scaled - (scaled[used].mean(0) if used.any() else 0) + 0.5 * index_vectors()
    return (made / np.maximum(np.linalg.norm(made, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, and mean cosine of words one and two apart; zeros for an empty text."""
    codes, starts = tokens(texts)
    made = np.zeros((len(texts), SIZE + REACH))
    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    for at in range(0, len(codes), SLICE):
        # The slice before lends its last words, so that no pair of neighbours is lost.
        lead = min(at, REACH)
        mine, here = vectors[codes[at - lead : at + SLICE]], text_of[at - lead : at + SLICE]
        first = np.flatnonzero(np.diff(here[lead:], prepend=-1))
        made[here[lead:][first], :SIZE] += np.add.reduceat(mine[lead:], first, axis=0)
        for k in range(1, REACH + 1):
            alike = np.einsum("ij,ij->i", mine[k:], mine[:-k]) * (here[k:] == here[:-k])
            new = slice(max(0, lead - k), None)
            made[:, SIZE + k - 1] += np.bincount(here[k:][new], alike[new], len(texts))
    return made / np.maximum(np.diff(starts), 1)[:, None]


class QualityNetwork:
    """Input, one hidden layer, one probability; trained on weighted examples by Adam."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        self.share = float((weights * labels).sum() / max(weights.sum(), 1e-9)) if len(labels) else 0.5
        self.trained = len(set(labels.tolist())) == 2
        if not self.trained:
            return
        random = np.random.Generator(np.random.PCG64(5))
        self.mean, self.spread = inputs.mean(0), inputs.std(0) + 1e-3
        x, aside = (inputs - self.mean) / self.spread, np.arange(len(labels)) % 5 == 0
        if len(set(labels[aside].tolist())) < 2:
            aside = np.ones(len(labels), bool)
        fitted = ~aside if not aside.all() else aside
        self.layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self._train(x[fitted], labels[fitted], weights[fitted] / weights[fitted].sum())
        self.temperature = self._temperature(self._logits(x[aside]), labels[aside], weights[aside])

    def _logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh(x @ a + b) @ c + d

    def _train(self, x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        first, second = [np.zeros_like(p) for p in self.layers], [np.zeros_like(p) for p in self.layers]
        for step in range(1, ROUNDS + 1):
            a, b, c, d = self.layers
            hidden = np.tanh(x @ a + b)
            off = weights * (1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30))) - labels)
            back = np.outer(off, c) * (1 - hidden**2)
            for i, g in enumerate((x.T @ back + 1e-4 * a, back.sum(0), hidden.T @ off + 1e-4 * c, off.sum(keepdims=True))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                self.layers[i] = self.layers[i] - 0.02 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)

    @staticmethod
    def _temperature(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
        """The divisor of the logits under which examples kept aside are most likely."""
        tried = np.geomspace(0.5, 10, 60)
        loss = [(weights * np.logaddexp(0, np.where(labels == 1, -1, 1) * logits / t)).sum() for t in tried]
        return float(tried[int(np.argmin(loss))])

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        if not self.trained:
            return np.full(len(inputs), self.share)
        return 1 / (1 + np.exp(-np.clip(self._logits((inputs - self.mean) / self.spread) / self.temperature, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, QualityNetwork]:
    """Word vectors from all of ``docs`` and a network trained on a bounded sample of the labelled ones."""
    vectors = word_vectors(docs, text_col)
    examples = staged(labelled_sample(docs, labels, label_col, id_col, text_col, EXAMPLES_PER_LABEL), "examples")
    rows = add_columns(examples, "text", "inputs array<double>", lambda texts: {"inputs": list(document_vectors(texts, vectors))}, carry=["id", "label"])
    found = rows.orderBy("id").collect()
    label = np.array([r["label"] for r in found], np.int64)
    weight = np.array(class_weights(labels, label_col, label.tolist()))[label] if len(label) else np.zeros(0)
    return vectors, QualityNetwork(np.array([r["inputs"] for r in found]).reshape(len(found), SIZE + REACH), label, weight)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, QualityNetwork], text_col: str = "text", least: float = 0.3, carry: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted`` (1 from ``least`` on), from whole texts.

    Null and empty texts are scored as a text without words. If only one label is known, every score
    is its share. Input columns with the new names are replaced.
    """
    vectors, network = model

    def compute(texts: pa.Array) -> dict[str, object]:
        score = network.probability(document_vectors(texts, vectors))
        return {"score": score, "predicted": (score >= least).astype(np.int32)}

    return add_columns(docs, text_col, "score double, predicted int", compute, carry)
