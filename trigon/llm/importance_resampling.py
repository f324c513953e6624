"""Choosing documents that resemble a target: importance resampling on hashed word runs.

Every run of one to three words counts in one of a fixed number of buckets. A
bucket's gain says how much more often the target texts use it than the corpus
does; a document's weight is the sum over its runs. Random noise on the weights
turns the highest ones into a sample drawn in proportion to importance.

A run's bucket is the CRC-32 of its bytes. An automaton of known words, each
bounded by delimiters, passes over the text once and gives out every word's
CRC-32 and length; the CRC-32 of a run is composed from those of its words, so
no run is ever put together as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigon.llm.frames import documents, stored
from trigon.llm.words import text_blocks

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
"""Documents with fewer words are never drawn."""

PERCENT = 5
SEED = 42

KNOWN_WORDS = 200_000
"""An automaton holds at most this many words; others are hashed one by one."""

_SPACE = 32
# Letters and digits stay, A-Z become a-z, all other ASCII characters become spaces.
_FOLDED = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else _SPACE for b in range(256)], np.uint8)


def _after_zero_byte(crc: np.ndarray) -> np.ndarray:
    """CRC-32 registers after one more zero byte."""
    low = crc & np.uint32(255)
    for _ in range(8):
        low = np.where(low & 1, (low >> np.uint32(1)) ^ np.uint32(0xEDB88320), low >> np.uint32(1))
    return (crc >> np.uint32(8)) ^ low


STEP = 64
"""Longest shift that is looked up in one go."""


def _shift_tables() -> np.ndarray:
    """For each number of zero bytes up to ``STEP``: what each value of each of the four bytes of a register turns into."""
    tables = np.empty((STEP + 1, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(STEP):
        tables[n + 1] = _after_zero_byte(tables[n])
    return tables


_SHIFTS = _shift_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together from two parts, given those of the parts and the bytes of the second."""
    out, left = first.copy(), second_length.copy()
    rows = np.arange(len(out))
    while len(rows):
        crc, n = out[rows], np.minimum(left[rows], STEP)
        moved = _SHIFTS[n, 0, crc & 255]
        for byte in range(1, 4):
            moved ^= _SHIFTS[n, byte, (crc >> np.uint32(8 * byte)) & 255]
        out[rows] = moved
        left[rows] -= n
        rows = rows[left[rows] > 0]
    return out ^ second


class WordAutomaton:
    """Gives out the CRC-32 and length of each word of a text; learns new words as it meets them."""

    def __init__(self, known_words: int = KNOWN_WORDS):
        self.known_words = known_words
        self.waiting: dict[str, int] = {}
        self.automaton = ahocorasick.Automaton()

    def payloads(self, text: str, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """CRC-32 of each word of ``text``, whose characters stand for bytes; ``ends`` are the places after the words."""
        out = np.zeros(len(ends), np.uint32)
        known = np.zeros(len(ends), bool)
        matches = list(self.automaton.iter(text)) if len(self.automaton) else []
        if matches:
            # Keys end with the delimiter, so the last place of a match is the one after its word.
            places, crcs = zip(*matches, strict=True)
            at = np.searchsorted(ends, np.array(places, np.int64))
            out[at] = np.array(crcs, np.uint32)
            known[at] = True
        for i in np.flatnonzero(~known).tolist():
            word = text[ends[i] - lengths[i] : ends[i]]
            crc = self.waiting.get(word)
            if crc is None:
                crc = zlib.crc32(word.encode("latin-1"))
                if len(self.automaton) + len(self.waiting) < self.known_words:
                    self.waiting[word] = crc
            out[i] = crc
        if len(self.waiting) > len(self.automaton):
            for word, crc in self.waiting.items():
                self.automaton.add_word(f" {word} ", crc)
            self.automaton.make_automaton()
            self.waiting = {}
        return out


_automaton = WordAutomaton()


def run_buckets(texts: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Blocks of texts: first row, word offsets, and for each run length the runs' first words and buckets."""
    for row, data, offsets in text_blocks(texts):
        spaced = np.insert(_FOLDED[data], offsets, _SPACE)
        inside = spaced != _SPACE
        starts, ends = np.flatnonzero(~inside[:-1] & inside[1:]) + 1, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        lengths = ends - starts
        words = _automaton.payloads(spaced.tobytes().decode("latin-1"), ends, lengths)
        last = np.repeat(bounds[1:], np.diff(bounds))
        first, crc = np.arange(len(words)), words
        runs = [(first, crc % buckets)]
        space = np.full(1, zlib.crc32(b" "), np.uint32)
        for n in range(1, LONGEST_RUN):
            longer = first + n < last[first]
            first, crc = first[longer], crc[longer]
            crc = joined_crc(crc, np.repeat(space, len(crc)), np.ones(len(crc), np.int64))
            crc = joined_crc(crc, words[first + n], lengths[first + n])
            runs.append((first, crc % buckets))
        yield row, bounds, runs


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all ``text`` values fall into each bucket. Each task sends one row for each bucket."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, runs in run_buckets(batch["text"], buckets):
                counts += sum(np.bincount(bucket, minlength=buckets) for _, bucket in runs)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(met, pa.int32()), "runs": counts[met]})

    rows = texts.select("text").mapInArrow(counted, "bucket int, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy()] = rows["runs"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more often the target uses each bucket, as integer thousandths of a natural logarithm."""
    buckets = len(corpus)
    source = (corpus + 1).astype(float) * float(target.sum() + buckets)
    return np.floor(1000 * np.log((target + 1).astype(float) * float(corpus.sum() + buckets) / source)).astype(np.int64)


def _weighed_rows(gains: np.ndarray):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = [], [], []
            for _, bounds, runs in run_buckets(batch["text"], len(gains)):
                n = np.diff(bounds)
                of_word = np.zeros(bounds[-1] + 1, np.int64)
                for first, bucket in runs:
                    of_word[first + 1] += gains[bucket]
                before = np.cumsum(of_word)
                words.append(n)
                features.append(sum(np.maximum(n - i, 0) for i in range(LONGEST_RUN)))
                weights.append(before[bounds[1:]] - before[bounds[:-1]])
            flat = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (words, features, weights)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, flat)], ["doc_id", "n_words", "n_features", "weight"])

    return rows


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Draws ``percent`` of the documents, without repeats, by their likeness to the texts of ``target``.

    Returns for every row of ``docs`` its ``doc_id``, ``n_features`` (runs of one
    to three words), ``weight``, ``score`` (weight and noise) and ``rank``: 1 for
    the highest score of those drawn, null for the others. Only documents of at
    least ``LEAST_WORDS`` words take part; equal scores go by ascending id. A null
    text has no words. A missing id counts as an empty text in the noise and
    comes last.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_weighed_rows(gains), "doc_id long, n_words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((draw.cast("double") + 0.5) / (1 << 32))))
    scored = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= LEAST_WORDS).alias("fit"))
    # Stored, as a sort over all partitions looks at its input twice.
    scored = stored(scored, "weights")
    # Sorted over all partitions, a row's number within its partition and the sizes of those before it give its rank.
    ordered = scored.orderBy(F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id"))
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "scores")
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("fit").alias("fit_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    drawn = (sizes.agg(F.sum("fit_rows")).first()[0] or 0) * percent // 100
    rank = F.col("start") + within + 1
    # One row for each partition of the sort is broadcast.
    return placed.join(F.broadcast(starts), part == F.col("part")).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("fit") & (rank <= drawn), rank).alias("rank")
    )


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the ranks of the 5 % drawn."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
