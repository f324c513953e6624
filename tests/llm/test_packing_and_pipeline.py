"""Token ids against the tokenizer itself, packing end to end, and the whole corpus pipeline on made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from trigon.llm.packing import CAPACITY, END_TOKEN, pack_documents, token_pieces


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


TEXTS = [
    None, "", " ", "It's  two\twords\r\n\n", "ends<|endoftext|> here<|endoftext|>", "日本語 Ünïcödé 🙂 ½ x²", "a" * 5000, "x" + " " * 5000 + "y 　z",
    " " * 1_200_000, "\n" * 300_000 + "end", "don't 123456 ...!!! " * 400,
]


def test_ids_equal_those_of_the_tokenizer(docs_of, vocabulary):
    tokenizer = Tokenizer.from_file(f"{vocabulary}.json")
    pieces = defaultdict(list)
    for r in token_pieces(docs_of(list(enumerate(TEXTS))), vocabulary).orderBy("doc_id", "piece").collect():
        assert r.start == sum(map(len, pieces[r.doc_id])) and r.length <= CAPACITY
        pieces[r.doc_id].append(np.frombuffer(r.token_ids, "<u4"))
    for i, text in enumerate(TEXTS):
        assert np.concatenate(pieces[i]).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_TOKEN]


def test_every_piece_has_its_place(docs_of, vocabulary):
    draw = random.Random(2)
    rows = [(i, "word " * int(1500 * draw.random() ** 2)) for i in range(400)] + [(7, "word"), (None, "x")]
    places = pack_documents(docs_of(rows)).collect()
    filled = defaultdict(list)
    for r in places:
        filled[r.sequence_id].append((r.offset, r.length))
    for pieces in filled.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= CAPACITY
    tokens = sum(r.length for r in places)
    assert len(filled) <= -(-tokens // CAPACITY) + 2
    assert next(r.ids_crc32 for r in places if r.doc_id is None) == zlib.crc32(np.array([87, END_TOKEN], "<u4").tobytes())


def test_the_pipeline_packs_what_its_stages_keep(spark, docs_of, tmp_path, vocabulary):
    draw = random.Random(5)
    words = [a + b + c for a in "klmnprst" for b in "aeiou" for c in ("n", "r", "st", "lo")]

    def prose(n: int) -> str:
        return " ".join(draw.choice(words) for _ in range(n)).capitalize() + "."

    item, good = prose(40), [prose(80) for _ in range(60)]
    rows = [(i, text) for i, text in enumerate(good)] + [(100 + i, "$$$ click %% " * 30 + str(i)) for i in range(60)]
    rows += [(200, good[0]), (201, f"{prose(50)} {item} {prose(50)}"), (202, None), (203, " " * 200_000)]
    docs_of(rows).write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, int(i < 100), 0) for i, _ in rows if i < 200]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(kept & set(range(60))) >= 57  # clean documents stay
    assert not kept & set(range(100, 160)) and not {0, 200} <= kept and 201 not in kept
