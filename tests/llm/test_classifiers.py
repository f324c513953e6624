"""Trained models on labelled documents that they have not seen."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from trigon.llm.labels import labels
from trigon.llm.quality_classifier import fit_quality, quality_classifier, score_quality
from trigon.llm.toxicity import Matcher, fold, score_toxicity, toxicity


def accuracy(spark, folder, scored, column):
    tested = scored.where("held_out").join(labels(spark, folder), "doc_id")
    return tested.agg(F.avg((F.col("predicted") == F.col(column)).cast("int"))).first()[0]


def test_held_out_accuracy(spark, sf_mid):
    assert accuracy(spark, sf_mid, toxicity(spark, sf_mid), "toxic") > 0.95
    assert accuracy(spark, sf_mid, quality_classifier(spark, sf_mid), "quality") > 0.9


def test_folding_and_harmless_phrases():
    assert fold("1d10t, ѕсum!") == " idiot  scum "
    matcher = Matcher({"clown": 3.0}, ("clown fish",))
    assert matcher.features("a clown fish")[1] == 0 < matcher.features("a CL0WN")[1]


def test_only_terms_inside_a_harmless_phrase_are_left_out():
    """The weight found equals that of a plain search, also in long texts full of terms and phrases."""
    terms, harmless = {"clown": 3.0, "trash": 2.5, "fish": 2.0}, ("clown fish", "trash can", "class clown fish tank")
    matcher, pick = Matcher(terms, harmless), random.Random(2)
    for n in (1, 5, 30, 300, 300):
        words = pick.choices(["clown", "fish", "trash", "can", "class", "tank", "bin"], k=n)
        text, total = f" {' '.join(words)} ", 0.0
        safe = [(m.start(), m.end()) for p in harmless for m in re.finditer(f"(?= {p} )", text) for m in [re.compile(f" {p} ").match(text, m.start())]]
        for term, weight in terms.items():
            places = [(m.start(), m.start() + len(term) + 1) for m in re.finditer(f"(?= {term})", text)]
            total += sum(weight for s, e in places if not any(a <= s and e <= b for a, b in safe))
        assert matcher.features(text.strip())[1] == pytest.approx(math.log1p(total))


def test_without_labels_every_text_still_has_a_score(spark, docs_of):
    docs = docs_of([(1, "some words"), (2, None), (3, "")])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores = [r.score for r in score_quality(docs, fit_quality(docs, none)).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)
    scored = score_toxicity(docs, {"terms": {}, "weights": [0.0, 0.0, 0.0]})
    assert [r.score for r in scored.collect()] == [0.5] * 3
