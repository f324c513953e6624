"""Ranked search, importance resampling and nearest vectors against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from trigon.llm.importance_resampling import STEP, WordAutomaton, joined_crc, resample
from trigon.llm.nearest_vectors import build_index, nearest
from trigon.llm.ranked_search import search_block, search_documents
from trigon.session import materialize

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORDS = ["oak", "Elm", "PINE", "Öl", "öl", "x9", "7", "birch", "ash", "日本", "rowan", "yew"]


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def made_up_texts(n: int) -> list[tuple[int | None, str | None]]:
    """Texts of skewed words, among them a third of copies, empty and null ones, repeated rows and a very long one."""
    draw = random.Random(3)
    rows: list[tuple[int | None, str | None]] = [(-5, None), (0, ""), (1, " ,;\n"), (2, "oak"), (2, "oak"), (3, "yew-" * 5000)]
    for i in range(10, n):
        words = [WORDS[int(len(WORDS) * draw.random() ** 2)] + draw.choice(["", "", "s", "'s"]) for _ in range(draw.randrange(40))]
        rows.append((i, draw.choice([" ", "  ", "-", "\n"]).join(words)))
    return rows + [(n + i, "Elm oak, rowan " * 9) for i in range(n // 2)]


@pytest.fixture
def items(spark):
    rows = [(1, "rowan oak"), (2, "Yew, yew & ÖL"), (3, None), (4, "nowhere"), (4, "pine"), (5, " ".join(WORDS)), (None, "ash")]
    return spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "item_id long, text string, score int, query int")


def test_search_equals_scoring_every_document(docs_of, items):
    rows = made_up_texts(150)
    found = search_documents(docs_of([*rows, (None, "ash rowan")]), items).collect()
    counted = [(i, Counter(terms(t))) for i, t in [*rows, (None, "ash rowan")]]
    documents, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    expected = []
    for item in items.collect():
        scores = []
        for i, count in counted:
            damping = 10 + 90 * count.total() * documents // total
            weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in set(terms(item.text)) & set(count)}
            score = sum(w * (10**9 * count[t] // (1000 * count[t] + 8 * damping)) for t, w in weight.items())
            if score > 0 and i is not None:
                scores.append((-score, i))
        expected += [(item.item_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_no_accumulators_once_new_documents_cannot_win():
    rare, common = (np.array([3, 5]), np.array([90, 80])), (np.arange(100), np.full(100, 7))
    held, exact = search_block([rare, common], 100, 2, 1)
    assert held.tolist() == [3, 5] and exact.tolist() == [97, 87]


def test_search_without_documents_or_queries(docs_of, items):
    assert search_documents(docs_of([]), items).isEmpty()
    assert search_documents(docs_of([(1, "oak")]), items.where("false")).isEmpty()


def test_composed_checksums_equal_those_of_the_whole_text():
    parts = [(b"a", b"b"), (b"", b"xyz"), (b"left", b"q" * (5 * STEP + 3)), ("日".encode(), b"")]
    crc = [np.array([zlib.crc32(p[i]) for p in parts], np.uint32) for i in range(2)]
    assert joined_crc(*crc, np.array([len(b) for _, b in parts])).tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_automaton_gives_every_word_its_checksum():
    automaton = WordAutomaton(known_words=4)  # some words stay unknown for ever
    for words in (["a", "bb", "a"], ["bb", "ccc", "abb"], ["d", "e", "a", "f" * 300, "abb"]):
        ends = np.cumsum([len(w) + 1 for w in words])
        found = automaton.payloads(f" {' '.join(words)} ", ends, np.array([len(w) for w in words]))
        assert found.tolist() == [zlib.crc32(w.encode()) for w in words]


def features(text: str | None) -> list[int]:
    words = terms(text)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_hashing_every_run(docs_of, items):
    rows = made_up_texts(300)
    source, target = (Counter(b for text in texts for b in features(text)) for texts in ([t for _, t in rows], [r.text for r in items.collect()]))

    def gain(bucket: int) -> int:
        return math.floor(1000 * math.log((target[bucket] + 1) * (source.total() + 10_000) / ((source[bucket] + 1) * (target.total() + 10_000))))

    expected = []
    for i, text in rows:
        draw = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features(text)))
        noise = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        expected.append([i, len(features(text)), weight, weight + noise, None])
    fit = sorted((r for r, (_, text) in zip(expected, rows, strict=True) if len(terms(text)) >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[: 5 * len(fit) // 100], 1):
        row[4] = rank
    assert len(fit) > 100
    found = resample(docs_of(rows), items).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str(tuple(r)) for r in expected)


def test_resampling_odd_tables(docs_of, items):
    assert resample(docs_of([]), items).isEmpty()
    row = resample(docs_of([(None, "oak " * 30)]), items.where("false")).first()
    assert (row.doc_id, row.n_features, row["rank"]) == (None, 87, None)


def vector_rows(n: int, dimension: int) -> list[tuple[int | None, list | None, str]]:
    """Made-up vectors away from the origin; a third are copies of one, and some can't be compared."""
    draw = np.random.RandomState(1)
    vectors = (draw.normal(size=(n, dimension)) + 0.5).astype(np.float32)
    vectors[::3] = vectors[0]
    odd = [None, [], [0.0] * dimension, [None] * dimension, [float("nan")] * dimension, [float("inf")] * dimension, [1.0] * (dimension + 1)]
    return [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(n + i, v, "x") for i, v in enumerate(odd)] + [(None, [1.0] * dimension, "x")]


def test_nearest_vectors_are_found(spark):
    rows, k = vector_rows(3000, 24), 20
    table = materialize(spark.createDataFrame(rows, "vec_id long, vector array<float>, code string"))
    found: dict[int, list] = {}
    for r in nearest(build_index(table), table.where("vec_id % 50 = 0"), k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    vectors = np.array([v for _, v, _ in rows[:3000]], float)
    assert sorted(found) == list(range(0, 3000, 50))
    right = 0
    for query, answers in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)).tolist() if i != query][:k]
        right += len({i for i, _ in answers} & set(order))
        assert len(answers) == k and answers == sorted(answers, key=lambda a: (-a[1], a[0]))
        assert all(score == scores[i] for i, score in answers)
    assert right >= 0.98 * k * len(found)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, vector array<double>")
    found = nearest(build_index(table), table, 5).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 0.5), (1, 2, 2, 0.5), (2, 1, 1, 0.5), (2, 1, 1, 0.5)]
    empty = table.where("false")
    assert nearest(build_index(empty), table).isEmpty() and nearest(build_index(table), empty).isEmpty()
