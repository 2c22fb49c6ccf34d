"""Quality rules for documents: fixed base limits, then a trained classifier.

The classifier is a logistic regression over hashed word and character n-grams. It is
fitted to a bounded sample of labelled documents, its scores are turned into
probabilities on labelled rows that were held out, and every document is scored in
Arrow batches against a fixed threshold. Counts and scores cover whole texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_bytes import SpanHashes, mixed, per_document, text_slices, words
from tillroll.sources.tables import read_table

SAMPLE_ROWS = 3000
LEAST_PROBABILITY = 0.5
FEATURES = 1 << 16
CHARACTERS = 4
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
SLICE_BYTES = 2 << 20
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


@dataclass(frozen=True)
class QualityModel:
    """Weights per hashed feature; ``slope`` and ``shift`` turn a score into a probability."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -50, 50)))


class _Texts:
    """Words, hashes and counts of one slice of documents."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._data, self._offsets = data, offsets
        self._starts, self._ends, self._first = words(data, offsets)
        self._hashes = SpanHashes(data)
        self._word_hashes = self._hashes.of(self._starts, self._ends)
        self.n_words = np.diff(self._first)

    def counts(self) -> dict[str, np.ndarray]:
        data, offsets = self._data, self._offsets
        in_words = np.zeros(len(data) + 1, np.int8)
        in_words[self._starts] = 1
        in_words[self._ends] -= 1
        letters = np.cumsum(in_words[:-1], dtype=np.int8).astype(bool) & ((data & 0xC0) != 0x80)
        repeated = self._repeated_words()
        return {
            "n_words": self.n_words, "word_chars": per_document(letters, offsets),
            "n_symbols": per_document(_SYMBOLS[data], offsets), "n_dup_lines": self._repeated_lines(),
            "n_repeat_words": repeated,
            "base_failed": (self.n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * self.n_words),
        }

    def _repeated_lines(self) -> np.ndarray:
        marked = np.zeros(len(self._data) + 1, dtype=bool)
        marked[self._offsets] = True
        marked[np.flatnonzero(self._data == 0x0A) + 1] = True
        starts = np.flatnonzero(marked)
        starts, ends = starts[:-1], starts[1:] - (self._data[starts[1:] - 1] == 0x0A)
        filled = np.searchsorted(self._starts, ends) > np.searchsorted(self._starts, starts)
        starts, ends = starts[filled], ends[filled]
        document = np.searchsorted(self._offsets, starts, "right") - 1
        _, first = np.unique(mixed(self._hashes.of(starts, ends) + document.astype(np.uint64)), return_index=True)
        size = len(self._offsets) - 1
        return np.bincount(document, minlength=size) - np.bincount(document[first], minlength=size)

    def _repeated_words(self) -> np.ndarray:
        covered = np.zeros(len(self._starts) + 1, np.int64)
        count = len(self._starts) - WINDOW_WORDS + 1
        if count > 0:
            document = np.searchsorted(self._first, np.arange(len(self._starts)), "right") - 1
            at = np.flatnonzero(document[:count] == document[WINDOW_WORDS - 1:])
            window = document[at].astype(np.uint64)
            for word in range(WINDOW_WORDS):
                window = mixed(window) + self._word_hashes[at + word]
            _, which, times = np.unique(window, return_inverse=True, return_counts=True)
            again = at[times[which] > 1]
            covered[again] += 1
            covered[again + WINDOW_WORDS] -= 1
        return per_document(np.cumsum(covered[:-1]) > 0, self._first)

    def features(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Words, neighbouring word pairs and character n-grams as (feature numbers, first of each
        document). None reaches into the next document, so a verdict never depends on others."""
        pair, first_pair = _runs_inside(self._first, 2)
        gram, first_gram = _runs_inside(self._offsets, CHARACTERS)
        pairs = mixed(self._word_hashes[pair] + np.uint64(1)) + self._word_hashes[pair + 1]
        grams = self._hashes.of(gram, gram + CHARACTERS)
        return [((mixed(hashes + np.uint64(kind)) >> np.uint64(48)).astype(np.int64) % FEATURES, first)
                for kind, hashes, first in ((1, self._word_hashes, self._first), (2, pairs, first_pair), (3, grams, first_gram))]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Per document, the sum over the kinds of features of their mean weight."""
        return sum(per_document(weights[numbers].astype(np.float64), first) / np.maximum(1, np.diff(first))
                   for numbers, first in self.features())


def _runs_inside(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``size`` neighbours of one document start, and the first such place of each document."""
    starts = np.ones(first[-1], dtype=bool)
    for back in range(1, size):
        last = first[1:] - back
        starts[last[last >= first[:-1]]] = False
    return np.flatnonzero(starts), np.concatenate([[0], np.cumsum(np.maximum(0, np.diff(first) - size + 1))])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit the classifier to at most ``sample_rows`` labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 poor); rows without a quality don't count.
    The sample goes by a hash of doc_id, so it is the same in every run; of several labels for
    one document the lowest counts. None if the labelled documents are not of both kinds.
    """
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            kinds = _Texts(data, offsets).features()
            numbers, values = [], []
            for k in range(rows.num_rows):
                vector = sum(np.bincount(found[first[k]:first[k + 1]], minlength=FEATURES) / max(1, first[k + 1] - first[k])
                             for found, first in kinds)
                used = np.flatnonzero(vector)
                numbers.append(used.astype(np.int32).tobytes())
                values.append(vector[used].astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("quality"), pa.array(numbers, pa.binary()),
                                              pa.array(values, pa.binary())], names=["doc_id", "quality", "numbers", "values"])

    # The sample's size is a parameter, so the broadcast and the rows fetched are bounded; of
    # texts that share a doc_id, one counts.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id", F.col("quality").cast("int").alias("quality")).agg(F.min("text").alias("text"))
              .mapInArrow(vectors, "doc_id bigint, quality int, numbers binary, values binary").collect())
    sample.sort(key=lambda row: row["doc_id"])
    good = np.array([row["quality"] for row in sample], np.float64)
    if len(set(good.tolist())) < 2:
        return None
    return _fit([np.frombuffer(row["numbers"], np.int32) for row in sample],
                [np.frombuffer(row["values"], np.float32) for row in sample], good)


def _fit(numbers: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, steps: int = 150) -> QualityModel:
    """Gradient descent with per-feature step sizes on four fifths of the rows, both kinds
    weighing the same; the rest calibrates the scores."""
    lengths = np.array([len(own) for own in numbers])
    row, column, value = np.repeat(np.arange(len(good)), lengths), np.concatenate(numbers), np.concatenate(values)
    held_out = np.arange(len(good)) % 5 == 4
    if len(set(good[held_out].tolist())) < 2 or len(set(good[~held_out].tolist())) < 2:
        held_out = np.zeros(len(good), dtype=bool)
    weight = np.where(good > 0, 0.5 / max(1, good[~held_out].sum()), 0.5 / max(1, (1 - good[~held_out]).sum())) * ~held_out
    weights, seen = np.zeros(FEATURES), np.full(FEATURES, 1e-12)
    for _ in range(steps):
        scores = np.bincount(row, weights[column] * value, len(good))
        error = (1 / (1 + np.exp(-scores)) - good) * weight
        slope = np.bincount(column, error[row] * value, FEATURES) + 1e-7 * weights
        seen += slope ** 2
        weights -= 0.5 * slope / np.sqrt(seen)
    scores = np.bincount(row, weights[column] * value, len(good))
    used = held_out if held_out.any() else ~held_out
    slope, shift = _calibrate(scores[used], good[used])
    return QualityModel(weights.astype(np.float32), slope, shift)


def _calibrate(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Platt's method: a logistic curve through the held-out scores, towards smoothed targets."""
    positive = good.sum()
    targets = np.where(good > 0, (positive + 1) / (positive + 2), 1 / (len(good) - positive + 2))
    inputs, fitted = np.stack([scores, np.ones_like(scores)]), np.array([1.0, 0.0])
    for _ in range(50):
        expected = 1 / (1 + np.exp(-np.clip(fitted @ inputs, -50, 50)))
        curvature = (inputs * (expected * (1 - expected))) @ inputs.T + 1e-3 * np.eye(2)
        change = np.linalg.solve(curvature, inputs @ (expected - targets) + 1e-3 * (fitted - [1.0, 0.0]))
        fitted = fitted - np.clip(change, -2, 2)
    return float(fitted[0]), float(fitted[1])


def _verdicts(data: np.ndarray, offsets: np.ndarray, model: QualityModel | None,
              least_probability: float) -> dict[str, np.ndarray]:
    texts = _Texts(data, offsets)
    found = texts.counts()
    found["probability"] = (np.ones(len(offsets) - 1) if model is None else
                            model.probabilities(texts.scores(model.weights)))
    found["kept"] = ~found["base_failed"] & (found["probability"] >= least_probability)
    return found


def assess(docs: DataFrame, model: QualityModel | None, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """One row per document: its counts, whether it fails the base limits, the classifier's
    probability that it is good, and whether it is kept.

    Words are runs of characters other than ASCII white space. word_chars: characters in
    words. n_symbols: characters of ``#*$%&|<>``. n_dup_lines: lines with a word that equal
    an earlier line. n_repeat_words: words in 8-word windows that occur more than once.
    A NULL or empty text has no words and fails. Without a model only the base limits count.
    """
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            found = _verdicts(data, offsets, model, least_probability)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, found.values())], names=["doc_id", *found])

    chosen = docs.select("doc_id", "text")
    return chosen.mapInArrow(judge, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, n_words bigint, "
                             "word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
                             "base_failed boolean, probability double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel | None, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` that ``assess`` keeps, with all their columns, in one pass."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            yield rows.filter(pa.array(_verdicts(data, offsets, model, least_probability)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on all documents of a data folder, learnt from its labels."""
    docs = read_table(spark, data_dir, "documents")
    return assess(docs, train(docs, read_table(spark, data_dir, "labels")))
