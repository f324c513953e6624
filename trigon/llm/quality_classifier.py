"""Text quality scores from a factorisation machine.

The features of a text are the average of its hashed words, and the ranges into
which its structure statistics fall. The machine adds a weight for each feature
and an interaction for each pair, the dot product of the two features' short
vectors. Half of (square of the sum minus sum of the squares) gives all pair
interactions without listing pairs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.frames import documents, extended, packed
from trigon.llm.labels import SAMPLE_ROWS, held_out, labels, training_sample
from trigon.llm.words import hash_words, shingle_hashes, text_blocks

WORD_FEATURES = 1 << 12
RANGES = 16
RANK = 8
THRESHOLD = 0.3

# Characters counted together: each share of the text's length is one statistic.
CHARACTER_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b" \t", b"\n", bytes(range(128, 256)))
_CLASS_OF = np.full(256, len(CHARACTER_CLASSES))
for _number, _members in enumerate(CHARACTER_CLASSES):
    _CLASS_OF[list(_members)] = _number
STATISTICS = len(CHARACTER_CLASSES) + 4
FEATURES = WORD_FEATURES + STATISTICS * RANGES


def _range_of(share: np.ndarray) -> np.ndarray:
    """Ranges of a share between 0 and 1, finer towards 0."""
    return np.minimum((np.sqrt(np.clip(share, 0, 1)) * RANGES).astype(np.int64), RANGES - 1)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features for each text of a block."""
    n, rows = len(offsets) - 1, np.arange(len(offsets) - 1)
    row_of_byte = np.repeat(rows, np.diff(offsets))
    classes = len(CHARACTER_CLASSES) + 1
    shares = np.bincount(row_of_byte * classes + _CLASS_OF[data], minlength=n * classes).reshape(n, classes)
    shares = shares[:, :-1] / np.maximum(np.diff(offsets), 1)[:, None]
    hashes, bounds = hash_words(data, offsets, fold_case=False)
    sizes = np.diff(bounds)
    row_of_word = np.repeat(rows, sizes)
    words = np.bincount(row_of_word * WORD_FEATURES + (hashes % np.uint64(WORD_FEATURES)).astype(np.int64), minlength=n * WORD_FEATURES)
    words = words.reshape(n, WORD_FEATURES) / np.maximum(sizes, 1)[:, None]
    same = hashes[1:] == hashes[:-1]
    repeated = np.bincount(row_of_word[1:][same], minlength=n) / np.maximum(sizes, 1)
    pairs = shingle_hashes(hashes, 2)
    distinct_pairs = np.array([len(np.unique(pairs[a : max(a, b - 1)])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    extra = [
        np.log2(sizes + 1) / 20,
        np.log2(np.diff(offsets) / np.maximum(sizes, 1) + 1) / 12,
        repeated,
        1 - distinct_pairs / np.maximum(sizes - 1, 1),
    ]
    out = np.zeros((n, FEATURES), np.float32)
    out[:, :WORD_FEATURES] = words
    for i, share in enumerate([*shares.T, *extra]):
        out[rows, WORD_FEATURES + i * RANGES + _range_of(share)] = 1
    return out


class FactorisationMachine:
    """Logistic second-order factorisation machine over dense blocks of features."""

    def __init__(self, size: int, rank: int = RANK, seed: int = 1):
        self.bias = 0.0
        self.weights = np.zeros(size, np.float32)
        self.vectors = np.random.RandomState(seed).normal(0, 0.01, (size, rank)).astype(np.float32)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        pairs = ((x @ self.vectors) ** 2 - (x**2) @ (self.vectors**2)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30).astype(float)))

    def fit(self, x: np.ndarray, y: np.ndarray, passes: int = 12, batch: int = 128, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Adaptive gradient steps over shuffled batches."""
        order = np.random.RandomState(2)
        w_sum, v_sum = np.full_like(self.weights, 1e-6), np.full_like(self.vectors, 1e-6)
        for _ in range(passes):
            for rows in np.array_split(order.permutation(len(x)), max(1, len(x) // batch)):
                part = x[rows].astype(np.float32)
                error = ((self.score(part) - y[rows]) / len(rows)).astype(np.float32)
                w_slope = error @ part + decay * self.weights
                sums = part @ self.vectors
                v_slope = part.T @ (error[:, None] * sums) - self.vectors * (error @ part**2)[:, None] + decay * self.vectors
                w_sum += w_slope**2
                v_sum += v_slope**2
                self.bias -= rate * float(error.sum())
                self.weights -= rate * w_slope / np.sqrt(w_sum)
                self.vectors -= rate / 4 * v_slope / np.sqrt(v_sum)


def _fit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    x, y = [np.zeros((0, FEATURES), np.float16)], []
    for batch in batches:
        x += [features(data, offsets).astype(np.float16) for _, data, offsets in text_blocks(batch["text"])]
        y += batch["label"].to_pylist()
    machine = FactorisationMachine(FEATURES)
    if y:
        machine.fit(np.concatenate(x), np.array(y, float))
    yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(machine)]})


def fit_quality(docs: DataFrame, marks: DataFrame, rows: int = SAMPLE_ROWS // 2) -> FactorisationMachine:
    """Fits the machine on at most ``rows`` labelled documents, in one task. Without any, every score is close to one half."""
    sample = training_sample(docs, marks, "quality", rows)
    fitted = sample.coalesce(1).mapInArrow(_fit_rows, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else FactorisationMachine(FEATURES)


def _scored(machine: FactorisationMachine):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = text_blocks(batch["doc"].field("text"))
            scores = [np.zeros(0), *(machine.score(features(data, offsets)) for _, data, offsets in blocks)]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(np.concatenate(scores))], ["doc", "score"])

    return rows


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``doc`` (the input row) and ``score``, the likelihood of good quality. A null text is scored as an empty one."""
    rows = packed(docs)
    return rows.mapInArrow(_scored(machine), extended(rows, "score double"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from labels of the documents not held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, labels(spark, folder)))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc.doc_id", held_out(doc_id="doc.doc_id").alias("held_out"), "score", predicted.alias("predicted"))


def keep_good_quality(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, all columns kept."""
    scored = score_quality(docs, fit_quality(docs, marks)).where(F.col("score") >= THRESHOLD)
    return scored.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
