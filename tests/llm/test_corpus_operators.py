"""Every corpus operator on small made-up rows, against plain Python versions."""

from __future__ import annotations

import collections
import random
import re
import weakref

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from trigon.llm import language_model, ngram_join
from trigon.llm.components import components
from trigon.llm.decontamination import drop_contaminated, find_leaks
from trigon.llm.language_model import PartialMatching, byte_sequences, score_documents
from trigon.llm.line_dedup import drop_shared_lines, line_dedup_stage
from trigon.llm.ngram_join import keep_one_of_each, near_duplicates
from trigon.llm.packing import sum_of_squares_places
from trigon.llm.quality_rules import adaptive_thresholds, judged, text_statistics
from trigon.llm.secrets import RULES, find_secrets
from trigon.llm.substring_dedup import remove_repeated_passages
from trigon.llm.words import hash_words, text_bytes

WORDS = [a + b for a in ("ka", "lo", "mi", "Né", "tu", "ra") for b in ("so", "ten", "vi", "dor", "ß", "lum")]


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return [pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n)]


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, near copies, shared lines and passages, empty, null and repeated rows, a long text."""
    base, line, passage = prose(1, 120), "A line that many  of them share", " ".join(prose(2, 30))
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \t\n "), (4, "two words"), (5, "Two words")]
    for i in range(10, 16):
        edited = list(base)
        edited[i * 7] = "changed"
        rows.append((i, " ".join(edited)))
    rows += [(i, "\n".join([" ".join(prose(i, 25)), f"\t{line.upper() if i % 2 else line} ", passage])) for i in range(20, 26)]
    rows += [(30, " ".join(base)), (31, " ".join(base)), (31, " ".join(base)), (None, " ".join(base)), (40, " ".join(prose(9, 20_000)))]
    return [*rows, (41, " ".join(prose(5, 30) * 3))]


def test_shared_lines_stay_in_the_last_document_only(docs_of):
    rows = odd_rows()
    found = drop_shared_lines(docs_of(rows)).select("doc.doc_id", "kept_text", "n_lines", "n_dropped").collect()
    assert len(found) == len(rows)
    kept = {r.doc_id: r for r in found}
    assert [kept[i].n_dropped for i in range(20, 26)] == [2, 2, 2, 2, 2, 0]
    assert kept[20].kept_text == " ".join(prose(20, 25))
    assert kept[1].kept_text is None and kept[1].n_lines == 1
    assert sorted((r.doc_id, r.n_dropped) for r in found if r.doc_id in (30, 31)) == [(30, 1), (31, 0), (31, 0)]
    stage = line_dedup_stage(docs_of(rows))
    assert stage.columns == docs_of(rows).columns


def test_near_duplicates_equal_brute_force(docs_of):
    rows = odd_rows()
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[j : j + 4]) for j in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(rows)))
    for _ in rows:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 85 * len(one | two):
                    label[a] = label[b] = min(label[a], label[b])
    smallest = {}
    for (doc_id, _), own in zip(rows, label, strict=True):
        if doc_id is not None:
            smallest[own] = min(doc_id, smallest.get(own, doc_id))
    expected = [(i, len(s), smallest[own] if s else i) for (i, _), s, own in zip(rows, sets, label, strict=True)]
    found = near_duplicates(docs_of(rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_near_duplicate_search_stores_less_than_the_texts(spark, docs_of, monkeypatch):
    """Made-up pairs of texts that differ in one word: none can be left out early, so all are stored."""
    texts = [" ".join([*prose(i, 2000), end]) for i in range(20) for end in ("one", "two")]
    files, stored = {}, ngram_join.stored

    def noted(df, name):
        out = stored(df, name)
        files.setdefault(name, out.inputFiles())
        return out

    monkeypatch.setattr(ngram_join, "stored", noted)
    found = near_duplicates(docs_of(list(enumerate(texts))))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(40)}
    used = spark.read.format("binaryFile").load(files["possible"]).agg(F.sum("length")).first()[0]
    assert 3 * used < 2 * sum(len(t.encode()) for t in texts)


def test_pairs_without_a_third_copy_are_found(docs_of):
    rows = []
    for i in range(600):
        words = prose(1000 + i, 60 + i % 141)
        edited = list(words)
        edited[len(words) // 2] = "changed"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(edited))]
    found = near_duplicates(docs_of(rows)).select("doc_id", "component_id").collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_one_of_each_group_stays(docs_of):
    kept = keep_one_of_each(docs_of([(1, " ".join(prose(1, 50))), (2, " ".join(prose(1, 50))), (2, None), (3, ""), (4, " ".join(prose(2, 50)))]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4]


def test_components_that_share_an_id_each_keep_one(docs_of):
    texts = [" ".join(prose(i, 50)) for i in range(12)]
    rows = [(1, t) for t in texts[:6]] + [(2, t + " more") for t in texts[:6]] + [(None, t) for t in texts[6:]] + [(9, texts[11])]
    empty = [(7, ""), (7, ""), (7, None), (None, " \t")]
    kept = keep_one_of_each(docs_of(rows + empty)).select("doc_id", "text").collect()
    expected = [(1, t) for t in texts[:6]] + [(None, t) for t in texts[6:11]] + [(9, texts[11]), *empty]
    assert sorted(map(tuple, kept), key=repr) == sorted(expected, key=repr)


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id * 7 AS a", "(id + 1) * 7 AS b")
    found = components(chain.union(spark.sql("SELECT 5001L, 5002L")))
    assert {r.label for r in found.collect()} == {0, 5001} and found.count() == 203


@pytest.mark.parametrize("seed", [1, 2])
def test_packing_fills_sequences_without_overlap(seed):
    lengths = np.random.RandomState(seed).randint(1, 1025, 5000)
    sequence, offset = sum_of_squares_places(lengths, 1024)
    for number in range(0, sequence.max() + 1, 97):
        inside = np.flatnonzero(sequence == number)
        inside = inside[np.argsort(offset[inside])]
        assert offset[inside].tolist() == np.concatenate(([0], np.cumsum(lengths[inside])[:-1])).tolist()
    assert np.bincount(sequence, lengths).max() <= 1024
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 1024 + 1


def test_byte_model_is_a_distribution_and_learns(docs_of):
    text = np.frombuffer(b"banana bandana", np.uint8)
    sequences, _ = byte_sequences(text, np.array([0, 6, 14]))
    model = PartialMatching(*np.unique(sequences, return_counts=True))
    for context in (b"anana", b"xxxna", b"zzzzz"):
        nexts = np.array([int.from_bytes(context + bytes([i]), "big") for i in range(256)], np.uint64)
        assert abs((10 ** model.log10(nexts)).sum() - 1) < 1e-9
    docs = docs_of([(i, " ".join(prose(i, 80))) for i in range(40)] + [(99, None), (100, "qxz " * 40)])
    scores = {r.doc_id: r for r in score_documents(docs.select("doc_id", "text", (F.col("doc_id") >= 35).alias("held_out"))).collect()}
    assert scores[99].n_tokens == 1 and scores[36].n_tokens == 81
    assert scores[36].score / 80 > 2 * scores[100].score / 40


def test_byte_model_keeps_rare_sequences_of_a_varied_corpus(docs_of):
    """Made-up texts of random letters hold more than a million different sequences, nearly all of them once."""
    letters = np.random.RandomState(3).randint(97, 123, (160, 8000), np.uint8)
    texts = [row.tobytes().decode() for row in letters] + [letters[5, 100:900].tobytes().decode(), "é" * 50, None]
    docs = docs_of(enumerate(texts)).select("doc_id", "text", (F.col("doc_id") >= 150).alias("held_out"))
    scores = {r.doc_id: r.score for r in score_documents(docs).collect()}
    data = [np.frombuffer((t or "").encode(), np.uint8) for t in texts]
    sequences = [byte_sequences(d, np.array([0, len(d)]))[0] for d in data]
    model = PartialMatching(*np.unique(np.concatenate(sequences[:150]), return_counts=True))
    assert len(model.levels[0].sequences) > 1 << 20
    assert scores == {i: pytest.approx(model.log10(s).sum()) for i, s in enumerate(sequences)}


def test_benchmark_items_are_found_wherever_they_stand(spark, docs_of):
    items = [(i, " ".join(prose(100 + i, 15 + 5 * i))) for i in range(8)] + [(50, None), (51, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(i, " ".join(prose(i, 40 + i) + items[i][1].encode().upper().decode().split() + prose(i + 50, 33))) for i in range(8)]
    docs = docs_of([*rows, (20, None), (21, ""), (22, " ".join(prose(22, 500)))])
    for per_pass in (100, 3):
        found = find_leaks(docs, benchmark, per_pass).select("doc.doc_id", F.inline("leaks")).collect()
        assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(i, i, 40 + i) for i in range(8)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [20, 21, 22]


def best_similarity(words: list[str], item: list[str], shared: collections.Counter) -> float:
    """The largest share of an item's shingle weight in any stretch of its length."""
    own = {tuple(item[j : j + 5]) for j in range(len(item) - 4)}
    places = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
    held = [sum(1 / shared[s] for s in own & set(places[j : j + len(item) - 4])) for j in range(len(places))]
    return max(held) / sum(1 / shared[s] for s in own)


@pytest.mark.parametrize("per_pass", [1000, 20])
def test_edited_items_equal_brute_force(spark, docs_of, per_pass):
    """Made-up items, some with a beginning in common, stand in texts with words replaced, added and left out."""
    pick = random.Random(7)
    items = [(prose(500, 12) if i % 3 == 0 else []) + prose(2000 + i, 24 if i % 3 == 0 else 36) for i in range(60)]
    shared = collections.Counter(s for item in items for s in {tuple(item[j : j + 5]) for j in range(len(item) - 4)})
    texts = []
    for i in range(240):
        words = list(items[i % 60])
        for _ in range(pick.randrange(1, 4)):
            at = pick.choice([0, len(words) - 1, pick.randrange(len(words))])
            words[at : at + pick.randrange(2)] = ["changed"] * pick.randrange(2)
        texts.append(prose(i, 30) + words + prose(i + 300, 30))
    expected = {}
    for i, words in enumerate(texts):
        similarity = best_similarity(words, items[i % 60], shared)
        if similarity >= 0.8 - 1e-9:
            expected[i, i % 60] = pytest.approx(similarity)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    docs = docs_of([(i, " ".join(words)) for i, words in enumerate(texts)])
    found = find_leaks(docs, benchmark, per_pass).select("doc.doc_id", F.inline("leaks")).collect()
    assert len(expected) > 100 and {(r.doc_id, r.item_id): r.similarity for r in found} == expected


def test_text_statistics_equal_brute_force(docs_of):
    rows = [*odd_rows(), (60, "a b c a b c d\n\n# $\na b\na b")]
    by_id = {r.doc_id: r for r in text_statistics(docs_of(rows)).collect()}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        got = by_id[doc_id]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert by_id[60].n_dup_lines == 1 and by_id[60].n_symbols == 2


def test_thresholds_follow_the_group(docs_of):
    """Code uses many symbols, news none: the same text is usual in one source and not in the other."""
    pick = random.Random(4)
    marked = {i: " ".join(w + "#" * (pick.random() < 0.4) for w in prose(i, 80 + i % 60)) for i in range(400)}
    plain = {i: " ".join(prose(i, 80 + i % 60)) for i in range(400)}
    rows = [(i, marked[i]) for i in range(200)] + [(i, plain[i]) for i in range(200, 400)] + [(400, marked[250]), (401, marked[251]), (402, plain[252])]
    source = F.when(F.col("doc_id") < 200, "code").when(F.col("doc_id") <= 400, "news").when(F.col("doc_id") == 401, F.lit(None)).otherwise("rare")
    statistics = text_statistics(docs_of(rows).withColumn("source", source))
    limits = adaptive_thresholds(statistics)
    found = {r.of_source: r for r in limits.collect()}
    assert found["code"].max_symbols > found["news"].max_symbols + 1
    # Sources with one document each are judged by their language.
    assert found[None][2:] == found["rare"][2:] != found["news"][2:]
    kept = {r.doc_id: r.kept for r in judged(statistics, limits).collect()}
    assert [i for i, k in kept.items() if not k] == [400]


def test_limits_come_from_the_quartiles_of_the_group(docs_of):
    rows = [(i, " ".join(prose(i, 60 + i % 90))) for i in range(300)]
    statistics = text_statistics(docs_of([*rows, (900, "short text"), (901, "again and " * 60)]))
    lengths = [sum(map(len, t.split())) / len(t.split()) for _, t in rows]
    low, high = np.quantile(lengths, [0.25, 0.75])
    limits = adaptive_thresholds(statistics)
    assert limits.first().max_word_length == pytest.approx(high + 3 * (high - low), abs=0.02)
    failed = {r.doc_id for r in judged(statistics, limits).where("base_failed").collect()}
    assert failed == {900, 901}


def test_secrets_are_found_with_their_places(docs_of):
    # All credentials here are made up for the test.
    texts = ["é API_KEY: 'abcdefghijkl1234' x", "password=short", "AKIA" + "Z9" * 8 + " 0123456789abcdef\ntoken = 0123456789abcdef0", None, ""]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs_of(enumerate(texts))).select("doc.doc_id", "secrets").collect()}
    assert found == {0: [("assign", 2, 28)], 1: [], 2: [("access", 0, 20), ("hex", 21, 37), ("assign", 38, 63), ("hex", 46, 63)], 3: [], 4: []}


def test_secrets_equal_a_plain_search(docs_of):
    """Made-up scraps of credentials in random order, each rule searched for in the whole text."""
    pick = random.Random(11)
    scraps = ["token", "Secret", "api_key", "apikey", "passwd", "=", ":", " ", "  ", '"', "'", "\n", "é", "AKIA", "Z9Q", "0123456789abcdef"]
    scraps += ["ab12", "eyJ", ".", "gh", "ghp_", "x" * 20, "A1" * 19, "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "_", "short"]
    texts = ["".join(pick.choices(scraps, k=pick.randrange(2, 60))) for _ in range(1500)]
    texts += ["".join(texts), "\n".join(["é " + "0a" * 20] * 3000)]
    found = find_secrets(docs_of(enumerate(texts))).select("doc.doc_id", "secrets").collect()
    kinds = set()
    for doc_id, secrets in found:
        expected = [
            (m.start(), number, m.end())
            for number, rule in enumerate(RULES)
            for m in re.finditer(rule.pattern, texts[doc_id], rule.flags)
            if len(m[rule.group]) >= rule.least
        ]
        assert [tuple(s) for s in secrets] == [(RULES[n].kind, s, e) for s, n, e in sorted(expected)]
        kinds |= {s.kind for s in secrets}
    assert len(found) == len(texts) and len(kinds) >= 5


def test_repeated_passages_equal_brute_force(docs_of):
    rows = sorted(odd_rows(), key=lambda r: (r[0] is not None, r[0] or 0))
    found = remove_repeated_passages(docs_of(rows)).select("doc.doc_id", "kept_text", "n_removed").collect()
    first, expected = {}, []
    split = [(text or "").split() for _, text in rows]
    for (doc_id, _), words in zip(rows, split, strict=True):
        for j in range(len(words) - 19):
            first.setdefault(tuple(words[j : j + 20]), doc_id)
    for (doc_id, _), words in zip(rows, split, strict=True):
        keep, seen = [True] * len(words), set()
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            if first[window] != doc_id or window in seen:
                keep[j : j + 20] = [False] * 20
            seen.add(window)
        kept = [w for w, k in zip(words, keep, strict=True) if k]
        expected.append((doc_id, " ".join(kept), len(words) - len(kept)))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_empty_tables(docs_of, spark):
    docs = docs_of([]).select("doc_id", "text", "lang", "source", "n_chars")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert line_dedup_stage(docs).isEmpty() and keep_one_of_each(docs).isEmpty() and drop_contaminated(docs, benchmark).isEmpty()
    assert remove_repeated_passages(docs).isEmpty() and find_secrets(docs).isEmpty()
    assert judged(text_statistics(docs), adaptive_thresholds(text_statistics(docs))).isEmpty()
    assert score_documents(docs.select("doc_id", "text", F.lit(False).alias("held_out"))).isEmpty()


def test_language_model_counts_a_chunk_piece_by_piece(monkeypatch):
    """Neither the texts of a chunk nor its counts are held in one table."""
    monkeypatch.setattr(language_model, "OUTPUT_ROWS", 100)
    texts = [" ".join(prose(i, 50)).encode() for i in range(40)]
    pack = zstandard.ZstdCompressor().compress
    training = [i % 4 > 0 for i in range(40)]
    rows = pa.table({"chunk": pa.array([7] * 40, pa.int32()), "text": [pack(t) for t in texts], "held_out": [not t for t in training]})
    found = list(language_model._vocabulary(iter(rows.to_batches(max_chunksize=3))))
    assert max(b.num_rows for b in found) == 100
    together = pa.Table.from_batches(found).to_pylist()
    assert {r["chunk"] for r in together} == {7}
    expected = collections.Counter()
    for text, counts in zip(texts, training, strict=True):
        padded = b"\xff" * 5 + text + b"\xff"
        expected.update({int.from_bytes(padded[i : i + 6]): 0 for i in range(len(text) + 1)})
        expected.update(int.from_bytes(padded[i : i + 6]) for i in range(len(text) + 1) if counts)
    sequences = [(r["key"], r["n"]) for r in together if not r["is_token"]]
    assert len(sequences) == len(expected) and dict(sequences) == dict(expected)


def test_language_model_reads_the_answers_of_a_chunk_piece_by_piece():
    """Answers and documents come in any order, and no batch is held once its values are taken out."""
    texts = [" ".join(prose(i, 50)) for i in range(30)]
    pack = zstandard.ZstdCompressor().compress
    data, offsets = text_bytes(pa.array(texts))
    words, sequences = (np.unique(keys) for keys in (np.append(hash_words(data, offsets, fold_case=True)[0], np.uint64(1)), byte_sequences(data, offsets)[0]))
    rows = [(i, i % 4 == 0, None, pack(t.encode())) for i, t in enumerate(texts)]
    rows += [(key, True, 3.0, None) for key in words.view(np.int64).tolist()] + [(key, False, -0.5, None) for key in sequences.view(np.int64).tolist()]
    random.Random(4).shuffle(rows)
    schema = pa.schema([("key", pa.int64()), ("flag", pa.bool_()), ("value", pa.float64()), ("text", pa.binary())])
    seen, most = [], 0

    def batches():
        nonlocal most
        for at in range(0, len(rows), 50):
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[at : at + 50]), schema)], schema=schema)
            seen.append(weakref.ref(batch))
            most = max(most, sum(r() is not None for r in seen))
            yield batch

    found = pa.Table.from_batches(language_model._scored(batches(), 90, 9)).to_pylist()
    assert most <= 2
    assert sorted((r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in found) == [(i, i % 4 == 0, 51, 51, 90) for i in range(30)]
    for r in found:
        assert r["base_score"] == pytest.approx(51 * np.log10(4 / 100)) and r["score"] == pytest.approx(-0.5 * (len(texts[r["doc_id"]].encode()) + 1))


def test_language_model_packs_the_answers_to_a_chunk(spark):
    """A chunk gets one row from each part of the model, not one for each word or byte sequence."""
    rows = [(chunk, key, (key + chunk) % 3) for chunk in (4, 7) for key in range(-50, 50)] + [(4, 99, 0)]
    asked = spark.createDataFrame(rows, "chunk int, key long, n long")
    total = collections.Counter()
    for _, key, n in rows:
        total[key] += n
    for find in (language_model.word_counts, language_model.sequence_scores):
        assert sorted(r.chunk for r in find(asked).collect()) == [4, 7]
    found = [(r.chunk, k, v) for r in language_model.word_counts(asked, 20).collect() for k, v in zip(np.frombuffer(r["keys"], np.int64), np.frombuffer(r["values"]))]
    assert sorted(found) == sorted((chunk, key, total[key]) for chunk, key, _ in rows if total[key])
