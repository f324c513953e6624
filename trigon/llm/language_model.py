"""Scoring texts with a byte model: prediction by partial matching.

The model is a trie of byte contexts with counts from the training documents.
A byte is predicted from the longest context that has seen it. Each longer
context that has not costs an escape, whose likelihood grows with the number of
different bytes seen there; bytes that it has seen are then excluded further
down. As a byte's probability depends on its few predecessors only, each
different byte sequence is scored once. The trie is cut into parts by the bytes
next to the predicted one, so no task needs all of it, however large the corpus.

Beside it stands a plain word model, as a yardstick.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.frames import compressed, documents, hash_bucket, parts_for, plain, stored, text_key
from trigon.llm.labels import held_out
from trigon.llm.words import BLOCK_ROWS, hash_words, text_blocks

DEPTH = 6
"""Bytes in the longest stored sequence: a context of five and the byte after it."""

SHORT = 3
"""Counts of sequences up to this length are few, whatever the corpus, and go to every part of the trie."""

PART_SEQUENCES = 1 << 18
"""About so many sequences are scored in one part of the trie."""

CHUNK_BYTES = 32 << 20
"""Documents are scored in chunks of about so much text. The larger a chunk, the more often its words and sequences repeat in it."""

MERGED_BLOCKS = 4
"""So many blocks of text are held apart before their counts are merged. Fewer take less memory, but more time."""

OUTPUT_ROWS = 1 << 16
PACKED = "chunk int, keys binary, values binary"
"""Answers to a chunk: 64-bit keys and, in the same order, a double for each."""

END = 255
"""Marks the end of a text, and what comes before its start; UTF-8 never has this byte."""

_END_WORD = np.array([1], np.uint64)


def byte_sequences(data: np.ndarray, offsets: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text, and its end, with the ``depth - 1`` bytes before it; where each text begins in them."""
    lengths = np.diff(offsets)
    begins = np.concatenate(([0], np.cumsum(lengths + depth)))
    padded = np.full(begins[-1], END, np.uint8)
    texts = np.repeat(begins[:-1] + depth - 1 - offsets[:-1], lengths) + np.arange(len(data))
    padded[texts] = data
    sequences = np.zeros(max(0, len(padded) - depth + 1), np.uint64)
    for i in range(depth):
        sequences = (sequences << np.uint64(8)) | padded[i : i + len(sequences)]
    inside = np.ones(len(sequences), bool)
    for i in range(1, depth):  # sequences that reach into the next text
        inside[(begins[1:-1] - i)] = False
    return sequences[inside], np.concatenate(([0], np.cumsum(lengths + 1)))


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def _all_merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return _merged(*map(np.concatenate, zip(*parts, strict=True)))


class Level(NamedTuple):
    """Sequences of one length with counts; contexts with totals, distinct bytes, and the count of those bytes one level down."""

    sequences: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    lower: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys`` and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class PartialMatching:
    """A trained model; ``log10(sequences)`` scores the last byte of each sequence.

    ``short`` has the sequences of length ``SHORT`` with their counts. With it,
    the model may hold a part of the sequences: all that have the same ``SHORT``
    bytes before the last one as those it is to score.
    """

    def __init__(self, sequences: np.ndarray, counts: np.ndarray, depth: int = DEPTH, short: tuple[np.ndarray, np.ndarray] | None = None):
        self.levels: list[Level] = []
        by_length = [_merged(sequences, counts)]
        for length in range(depth - 1, 0, -1):
            longer, n = by_length[-1]
            by_length.append(short if short and length == SHORT else _merged(longer & np.uint64((1 << 8 * length) - 1), n))
        for i, (keys, n) in enumerate(by_length):
            first = np.flatnonzero(np.concatenate(([True], keys[1:] >> np.uint64(8) != keys[:-1] >> np.uint64(8)))) if len(keys) else np.zeros(0, int)
            lower = np.zeros(len(keys), np.int64)
            if i + 1 < depth:
                shorter, below = by_length[i + 1]
                lower = below[_find(shorter, keys & np.uint64((1 << 8 * (depth - i - 1)) - 1))[0]] if len(keys) else lower
            sums = [np.add.reduceat(x, first) if len(first) else np.zeros(0, np.int64) for x in (n, np.ones_like(n), lower)]
            self.levels.append(Level(keys, n, keys[first] >> np.uint64(8), *sums))
        self.depth = depth
        self.known = self._escape(self.levels[0].sequences)

    def _escape(self, wanted: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each sequence, from the longest context down."""
        out, open_ = np.zeros(len(wanted)), np.arange(len(wanted))
        seen_count, seen_distinct = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
        for i, level in enumerate(self.levels):
            keys = wanted[open_] & np.uint64((1 << 8 * (self.depth - i)) - 1)
            place, known = _find(level.contexts, keys >> np.uint64(8))
            if not len(level.contexts):
                continue
            total = np.where(known, level.totals[place] - seen_count[open_], 0)
            distinct = np.where(known, level.distinct[place] - seen_distinct[open_], 0)
            at, found = _find(level.sequences, keys)
            number = np.where(found, level.counts[at], distinct)
            useful = distinct > 0
            out[open_[useful]] += np.log10(number[useful] / (total + distinct)[useful])
            seen_count[open_] = np.where(known, level.lower[place], 0)
            seen_distinct[open_] = np.where(known, level.distinct[place], 0)
            open_ = open_[~found]
        out[open_] -= np.log10(256 - seen_distinct[open_])
        return out

    def log10(self, sequences: np.ndarray) -> np.ndarray:
        """Scores sequences; each different one is looked up once."""
        wanted, back = np.unique(sequences, return_inverse=True)
        at, found = _find(self.levels[0].sequences, wanted)
        out = self.known[at] if len(self.known) else np.zeros(len(wanted))
        out[~found] = self._escape(wanted[~found])
        return out[back]


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, bytes, offsets, token hashes with an end after each text, token offsets."""
    for row, data, offsets in text_blocks(column):
        words, bounds = hash_words(data, offsets, fold_case=True)
        yield row, data, offsets, np.insert(words, bounds[1:], _END_WORD[0]), bounds + np.arange(len(bounds))


def _counted(keys: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys with how many of them are from training documents."""
    seen, n = np.unique_counts(keys[training])
    others = np.unique_values(keys[~training])
    return _merged(np.concatenate((seen, others)), np.concatenate((n, np.zeros(len(others), np.int64))))


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different tokens and byte sequences of a chunk of documents, with their number in its training documents."""
    found: tuple[list, list] = ([], [])
    for batch in batches:
        chunk = batch["chunk"][0].as_py()
        training = ~batch["held_out"].to_numpy(zero_copy_only=False)
        for row, data, offsets, tokens, bounds in _tokens(plain(batch["text"])):
            for parts, (keys, begins) in zip(found, ((tokens, bounds), byte_sequences(data, offsets)), strict=True):
                sizes = np.diff(begins)
                parts.append(_counted(keys, np.repeat(training[row : row + len(sizes)], sizes)))
                if len(parts) > MERGED_BLOCKS:
                    parts[:] = [_all_merged(parts)]
    for is_token, parts in zip((True, False), found, strict=True):
        keys, n = _all_merged(parts)
        parts.clear()
        for at in range(0, len(keys), OUTPUT_ROWS):
            some = slice(at, at + OUTPUT_ROWS)
            rows = len(keys[some])
            columns = [np.full(rows, chunk, np.int32), np.full(rows, is_token), keys[some].view(np.int64), n[some]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["chunk", "is_token", "key", "n"])


def _packed(chunks: np.ndarray, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """One row for each chunk, its keys and values as bytes: far less to sort and to hold than a row for each key."""
    order = np.argsort(chunks, kind="stable")
    found, begins = np.unique(chunks[order], return_index=True)
    cut = [[some.tobytes() for some in np.split(x[order], begins[1:])][: len(found)] for x in (keys, values)]
    return pa.table({"chunk": pa.array(found, pa.int32()), "keys": pa.array(cut[0], pa.binary()), "values": pa.array(cut[1], pa.binary())})


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents and packed answers of one chunk as rows ``key``, ``flag``, ``value`` and ``text``."""
    for batch in batches:
        is_answer = batch["keys"].is_valid()
        docs, answers = batch.filter(pc.invert(is_answer)), batch.filter(is_answer)
        del batch
        yield pa.RecordBatch.from_pydict({"key": docs["doc_id"], "flag": docs["flag"], "value": pa.nulls(len(docs), pa.float64()), "text": docs["text"]})
        for is_token, keys, values in zip(answers["flag"], answers["keys"], answers["values"], strict=True):
            key, value = np.frombuffer(keys.as_buffer(), np.int64), np.frombuffer(values.as_buffer(), np.float64)
            flag = np.full(len(key), is_token.as_py())
            yield pa.RecordBatch.from_pydict({"key": key, "flag": flag, "value": value, "text": pa.nulls(len(key), pa.binary())})


def word_counts(asked: DataFrame, part_words: int = PART_SEQUENCES) -> DataFrame:
    """How often each word that a chunk asks for is in training documents, packed; words that are not have no answer.

    ``asked`` has the words of each chunk as ``key``, and as ``n`` their number in its training documents.
    """

    def counted(part: pa.Table) -> pa.Table:
        keys = part["key"].to_numpy()
        _, place = np.unique(keys, return_inverse=True)
        known = np.bincount(place, weights=part["n"].to_numpy())[place]
        seen = known > 0
        return _packed(part["chunk"].to_numpy()[seen], keys[seen], known[seen])

    parts = hash_bucket(parts_for(asked.count(), part_words), F.col("key"))
    return asked.select("chunk", "key", "n", parts.alias("part")).groupBy("part").applyInArrow(counted, PACKED)


def sequence_scores(asked: DataFrame, part_sequences: int = PART_SEQUENCES) -> DataFrame:
    """The byte model's log10 probability of each sequence's last byte, packed.

    ``asked`` has the sequences of each chunk as ``key``, and as ``n`` their number in training documents.
    """
    last = F.col("key").bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    table = asked.where("n > 0").groupBy(last.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    short = _merged(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy())
    before = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))

    def scored(part: pa.Table) -> pa.Table:
        keys, n = part["key"].to_numpy().view(np.uint64), part["n"].to_numpy()
        model = PartialMatching(keys[n > 0], n[n > 0], short=short)
        return _packed(part["chunk"].to_numpy(), keys, model.log10(keys))

    parts = hash_bucket(parts_for(asked.count(), part_sequences), before)
    return asked.select("chunk", "key", "n", parts.alias("part")).groupBy("part").applyInArrow(scored, PACKED)


def _sorted_answers(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order with their values, taken out of ``parts``."""
    keys, values = map(np.concatenate, zip(*parts, strict=True))
    parts.clear()
    order = np.argsort(keys)
    return keys[order], values[order]


def _scored(batches: Iterator[pa.RecordBatch], train_tokens: int, train_words: int) -> Iterator[pa.RecordBatch]:
    """Scores the documents of one chunk; rows are ``key``, ``flag``, ``value`` and ``text``.

    With a value, a row is an answer: that of a token if flagged, else that of a
    byte sequence. Without, it is a document, with its id as key, flagged if held out.
    Answers are many, so only their keys and values are kept.
    """
    docs: list[pa.RecordBatch] = []
    answers: dict[bool, list] = {True: [], False: []}
    for batch in batches:
        is_answer, flag = batch["value"].is_valid(), batch["flag"]
        docs.append(batch.select(["key", "flag", "text"]).filter(pc.invert(is_answer)))
        for is_token, parts in answers.items():
            some = batch.select(["key", "value"]).filter(pc.and_(is_answer, flag if is_token else pc.invert(flag)))
            parts.append((some["key"].to_numpy().view(np.uint64), some["value"].to_numpy()))
    keys, known = _sorted_answers(answers[True])
    sequence_keys, likely = _sorted_answers(answers[False])
    smoothing = np.log10(train_tokens + train_words + 1)
    for some in pa.Table.from_batches(docs).to_batches(max_chunksize=BLOCK_ROWS):
        parts = []
        for _, data, offsets, tokens, bounds in _tokens(plain(some["text"])):
            at, found = _find(keys, tokens)
            count = np.where(found, known[at], 0) if len(known) else np.zeros(len(tokens))
            base = np.add.reduceat(np.log10(count + 1) - smoothing, bounds[:-1])
            wanted, begins = byte_sequences(data, offsets)
            # Looked up in order, sequences are found near each other in memory.
            by_key, found_scores = np.argsort(wanted), np.empty(len(wanted))
            found_scores[by_key] = likely[np.searchsorted(sequence_keys, wanted[by_key])]
            score = np.add.reduceat(found_scores, begins[:-1])
            parts.append((np.diff(bounds), np.add.reduceat((count > 0).astype(np.int64), bounds[:-1]), base, score))
        if parts:
            n_tokens, n_known, base, score = map(np.concatenate, zip(*parts, strict=True))
            columns = {
                "doc_id": some["key"],
                "held_out": some["flag"],
                "n_tokens": pa.array(n_tokens, pa.int64()),
                "n_known": pa.array(n_known, pa.int64()),
                "train_tokens": pa.array(np.full(len(n_tokens), train_tokens), pa.int64()),
                "base_score": pa.array(base),
                "score": pa.array(score),
            }
            yield pa.RecordBatch.from_pydict(columns)


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores every text under both models, learnt from the rows with a false ``held_out``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``. A null text is an empty
    one. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (word model, add-one smoothed) and ``score`` (byte model), both as log10
    probabilities.
    """
    chunks = parts_for(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0, CHUNK_BYTES)
    texts = compressed(docs.select(hash_bucket(chunks, F.col("doc_id"), text_key()).alias("chunk"), "doc_id", "text", "held_out"))
    # A chunk asks for each of its different words and sequences once, however often they occur in it.
    asked = stored(texts.groupBy("chunk").applyInArrow(_vocabulary, "chunk int, is_token boolean, key long, n long"), "vocabulary")
    words = asked.where("is_token")
    counts = words.groupBy("key").agg(F.sum("n").alias("known")).where("known > 0")
    sizes = counts.agg(F.coalesce(F.sum("known"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    answers = word_counts(words).withColumn("flag", F.lit(True)).union(sequence_scores(asked.where("NOT is_token")).withColumn("flag", F.lit(False)))
    # Documents and answers share one table, so that a chunk can be read row by row instead of as two whole tables.
    rows = texts.withColumnRenamed("held_out", "flag").unionByName(answers, allowMissingColumns=True)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scored(_unpacked(batches), sizes.tokens, sizes.words)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("chunk").applyInArrow(scored, schema)


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one in seven, chosen by id, teaches nothing."""
    return score_documents(documents(spark, folder).select("doc_id", "text", held_out(7, 2).alias("held_out")))
