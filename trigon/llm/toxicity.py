"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters that look like Latin ones, and digits and signs
that stand for letters, become those letters. One Aho-Corasick automaton then
finds all lexicon terms, and all phrases in which a term is harmless, in a single
pass. The weights found are set against the length of the text.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.frames import documents, extended, packed
from trigon.llm.labels import SAMPLE_ROWS, held_out, labels, training_sample

# Cyrillic and Greek letters that look like Latin ones, in the order of the letters below them.
LOOKALIKES = "авекмнорстухіјѕԁӏαεικνορτυχ"
LOOKS_LIKE = "abekmhopctyxijsdlaeikvoptux"
# Digits and signs that are written for letters.
STAND_INS = "0134578@$"
STANDS_FOR = "oieastbas"
HARMLESS_PHRASES = ("trash can", "trash bin", "clown fish", "pathetic fallacy", "class clown fish")

TERM_CHARS = range(4, 13)
"""Lengths of the word beginnings that can become terms."""

MIN_EVIDENCE = 25.0
"""A term needs this much log-likelihood for its share of toxic documents to be no accident."""

_FOLD = {c: " " for c in range(128) if not chr(c).isalnum()}
_FOLD |= str.maketrans(LOOKALIKES + STAND_INS, LOOKS_LIKE + STANDS_FOR)


def fold(text: str) -> str:
    """Lower case, look-alikes and stand-ins as letters, other ASCII signs as spaces, a space in front."""
    return " " + text.lower().translate(_FOLD)


def learn_terms(texts: Iterable[tuple[str, int]]) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with the log of how much likelier they make them."""
    counts = (Counter(), Counter())
    totals = [0, 0]
    for text, label in texts:
        counts[label].update(set(fold(text).split()))
        totals[label] += 1
    if not all(totals):
        return {}
    begins = (Counter(), Counter())
    for label in (1, 0):
        for word, n in counts[label].items():
            for size in TERM_CHARS:
                if size > len(word) + 1:
                    break
                term = (word + " ")[:size]
                if label or term in begins[1]:
                    begins[label][term] += n
    terms: dict[str, float] = {}
    for term, n in sorted(begins[1].items(), key=lambda item: (len(item[0]), item[0])):
        weight = math.log((n + 0.5) / (begins[0][term] + 0.5) * totals[0] / totals[1])
        share = totals[1] / sum(totals)
        evidence = n * math.log(n / ((n + begins[0][term]) * share))
        if weight > 2 and evidence > MIN_EVIDENCE and not any(term[:k] in terms for k in range(TERM_CHARS[0], len(term))):
            terms[term] = weight
    return terms


class Matcher:
    """Finds the summed weight of the lexicon terms in a text."""

    def __init__(self, terms: dict[str, float], harmless: tuple[str, ...] = HARMLESS_PHRASES):
        self.automaton = ahocorasick.Automaton()
        for term, weight in terms.items():
            self.automaton.add_word(" " + term, (len(term), weight))
        for phrase in harmless:
            self.automaton.add_word(fold(phrase) + " ", (len(phrase) + 1, 0.0))
        self.automaton.make_automaton()

    def features(self, text: str) -> tuple[float, float, float]:
        """One, the logarithm of the weight found, and the same for the weight in 100 words of text."""
        folded = fold(text) + " "
        found, phrases = [], []
        for end, (size, weight) in self.automaton.iter(folded):
            (found if weight else phrases).append((end - size, end, weight))
        # How far the phrases reach that begin up to here: a term is harmless if that covers it.
        phrases.sort()
        begins, reach = [s for s, _, _ in phrases], [-1, *accumulate((e for _, e, _ in phrases), max)]
        total = sum(w for s, e, w in found if reach[bisect_right(begins, s)] < e)
        return 1.0, math.log1p(total), math.log1p(total * 100 / (folded.count(" ") or 1))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - y) + ridge * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def _fit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(t or "", l) for b in batches for t, l in zip(b["text"].to_pylist(), b["label"].to_pylist(), strict=True)]
    terms = learn_terms(rows)
    matcher = Matcher(terms)
    x = np.array([matcher.features(text) for text, _ in rows]).reshape(-1, 3)
    model = {"terms": terms, "weights": fit_logistic(x, np.array([label for _, label in rows], float)).tolist()}
    yield pa.RecordBatch.from_pydict({"model": [json.dumps(model)]})


def fit_toxicity(docs: DataFrame, marks: DataFrame, rows: int = SAMPLE_ROWS) -> dict:
    """Learns the lexicon and its calibration from at most ``rows`` labelled documents, in one task."""
    sample = training_sample(docs, marks, "toxic", rows)
    fitted = sample.coalesce(1).mapInArrow(_fit_rows, "model string").collect()
    return json.loads(fitted[0].model) if fitted else {"terms": {}, "weights": [0.0, 0.0, 0.0]}


def _scored(model: dict):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, weights = Matcher(model["terms"]), np.array(model["weights"])
        for batch in batches:
            texts = batch["doc"].field("text").to_pylist()
            x = np.array([matcher.features(text or "") for text in texts]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(1 / (1 + np.exp(-x @ weights)))], ["doc", "score"])

    return rows


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """``doc`` (the input row) and ``score``, the likelihood that it is toxic. A null text is scored as an empty one."""
    rows = packed(docs)
    return rows.mapInArrow(_scored(model), extended(rows, "score double"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from labels of the documents not held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, labels(spark, folder)))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc.doc_id", held_out(doc_id="doc.doc_id").alias("held_out"), "score", predicted.alias("predicted"))
