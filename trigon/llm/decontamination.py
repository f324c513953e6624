"""Finding benchmark items inside training documents.

Every run of five words, in items and texts, gets a SimHash fingerprint. Whoever
holds 80 % of an item cannot lack all of its heaviest runs, those that together
weigh more than 20 %. So only these are looked up, and one of them always stands
unchanged in the text: equal fingerprints are enough, whatever else was edited.
What is found is then compared exactly, by word shingles weighted by how few
items share them, in every stretch of the item's length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.frames import documents, extended, hash_bucket, packed, parts_for, stored
from trigon.llm.words import hash_words, shingle_hashes, text_blocks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
ROUNDING = 1e-9

ITEMS_PER_PASS = 20_000
"""So many benchmark items are sent to the tasks at once; more take further passes."""

FILTER_BITS = 20
"""Most fingerprints are ruled out by so many of their bits."""


class Windows(NamedTuple):
    """Fingerprints of the item windows of one size, sorted, with their items; ``filter`` marks the low bits that occur."""

    size: int
    fingerprints: np.ndarray
    items: np.ndarray
    filter: np.ndarray


class Item(NamedTuple):
    """A benchmark item: its length in words, shingles, where each first stands, and their weights, which add up to one."""

    item_id: int | None
    length: int
    shingles: np.ndarray
    places: np.ndarray
    weights: np.ndarray


def fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """SimHash of ``size`` words from every word on: each bit is the one that most of the words have."""
    count = max(0, len(words) - size + 1)
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    total = bits[:count].copy()
    for i in range(1, size):
        total += bits[i : i + count]
    return np.packbits(total > size // 2, axis=1).view(np.uint64).reshape(-1)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; those of different sizes differ."""
    return shingle_hashes(words, size) ^ np.uint64(size)


def _item_words(column: pa.Array) -> Iterator[np.ndarray]:
    for _, block, offsets in text_blocks(column):
        words, bounds = hash_words(block, offsets, fold_case=True)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield words[begin:end]


def _low_bits(prints: np.ndarray) -> np.ndarray:
    return prints & np.uint64((1 << FILTER_BITS) - 1)


def index_items(rows: pa.Table, shared: Mapping[int, int]) -> tuple[list[Item], list[Windows]]:
    """The items, and fingerprints of their heaviest windows by window size. Items without words are left out.

    ``shared`` tells how many items hold a shingle, where that is more than one.
    """
    items, by_size = [], {}
    for item_id, own in zip(rows["item_id"].to_pylist(), _item_words(rows["text"]), strict=True):
        if not len(own):
            continue
        size = min(len(own), SHINGLE_WORDS)
        shingles, places = np.unique(_shingles(own, size), return_index=True)
        weights = np.array([1 / shared.get(s, 1) for s in shingles.view(np.int64).tolist()])
        weights /= weights.sum()
        heaviest = np.argsort(-weights, kind="stable")
        enough = np.searchsorted(np.cumsum(weights[heaviest]), 1 - SIMILARITY + 2 * ROUNDING, "right") + 1
        prints = fingerprints(own, size)[places[heaviest[:enough]]]
        by_size.setdefault(size, []).append((prints, np.full(len(prints), len(items))))
        items.append(Item(item_id, len(own), shingles, places, weights))
    found = []
    for size, members in sorted(by_size.items()):
        prints, numbers = map(np.concatenate, zip(*members, strict=True))
        order = np.argsort(prints, kind="stable")
        known = np.zeros(1 << FILTER_BITS, bool)
        known[_low_bits(prints)] = True
        found.append(Windows(size, prints[order], numbers[order], known))
    return items, found


def _candidates(words: np.ndarray, bounds: np.ndarray, index: Windows) -> list[tuple[int, int]]:
    """Each text and item number that share a fingerprint."""
    prints = fingerprints(words, index.size)
    at = np.flatnonzero(index.filter[_low_bits(prints)])
    begin, end = (np.searchsorted(index.fingerprints, prints[at], side) for side in ("left", "right"))
    size = end - begin
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    numbers = index.items[np.repeat(begin, size) + inside]
    texts = np.repeat(np.searchsorted(bounds, at, "right") - 1, size)
    return sorted(set(zip(texts.tolist(), numbers.tolist(), strict=True)))


def best_stretch(shingles: np.ndarray, item: Item) -> tuple[int, float]:
    """First word and similarity of the stretch of the item's length that holds most of it, given a text's shingles."""
    place = np.minimum(np.searchsorted(item.shingles, shingles), len(item.shingles) - 1)
    at = np.flatnonzero(item.shingles[place] == shingles)
    if not len(at):
        return 0, 0.0
    which, width = place[at], max(1, item.length - SHINGLE_WORDS + 1)
    # A shingle counts once in a stretch: where it stands first, so after its last place before that.
    order = np.argsort(which, kind="stable")
    again = which[order[1:]] == which[order[:-1]]
    before = np.full(len(at), -1)
    before[order[1:][again]] = at[order[:-1][again]]
    begins = np.maximum(before + 1, np.maximum(at - width + 1, 0))
    weights, n = item.weights[which], len(shingles) + 1
    held = np.cumsum(np.bincount(begins, weights, n) - np.bincount(at + 1, weights, n))
    best = np.flatnonzero(held >= held.max() - ROUNDING)
    # Of equally good stretches, the one that begins where the item would.
    first = np.searchsorted(at, best[0])
    start = int(best[np.argmin(np.abs(best - (at[first] - item.places[which[first]])))])
    there = np.unique(which[(at >= start) & (at < start + width)])
    return start, min(float(item.weights[there].sum()), 1.0)


def _leaks(words: np.ndarray, bounds: np.ndarray, items: list[Item], indexes: list[Windows]) -> Iterator[tuple[int, int, int, float]]:
    """(text, item number, first word, similarity) of the items found in a block of texts."""
    for index in indexes:
        last, shingles = -1, words
        for text, number in _candidates(words, bounds, index):
            if text != last:
                last, shingles = text, _shingles(words[bounds[text] : bounds[text + 1]], index.size)
            start, similarity = best_stretch(shingles, items[number])
            if similarity >= SIMILARITY - ROUNDING:
                yield text, number, start, similarity


def _shingle_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different shingles of each item."""
    for batch in batches:
        own = [np.unique(_shingles(w, min(len(w), SHINGLE_WORDS))) for w in _item_words(batch["text"]) if len(w)]
        yield pa.RecordBatch.from_pydict({"shingle": np.concatenate([np.zeros(0, np.uint64), *own]).view(np.int64)})


def _leak_rows(items: list[Item], indexes: list[Windows]):
    leak_type = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("similarity", pa.float64())]))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[dict[int, dict]] = [{} for _ in range(batch.num_rows)]
            for row, data, offsets in text_blocks(batch["doc"].field("text")):
                words, bounds = hash_words(data, offsets, fold_case=True)
                for text, number, first, similarity in _leaks(words, bounds, items, indexes):
                    found[row + text][number] = {"item_id": items[number].item_id, "first_word": first, "similarity": similarity}
            leaks = pa.array([[own[n] for n in sorted(own)] for own in found], leak_type)
            yield pa.RecordBatch.from_arrays([*batch.columns, leaks], [*batch.schema.names, "leaks"])

    return rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``doc`` (the input row) and ``leaks``: each benchmark item in its text, with its best place and similarity.

    An item is found where at least 80 % of the weight of its five-word
    shingles stands in a stretch of its length; A-Z are folded. Null and
    empty texts hold nothing.
    """
    found = packed(docs)
    # Weights come from the whole benchmark, so that they do not depend on the passes.
    shingles = benchmark.select("text").mapInArrow(_shingle_rows, "shingle long")
    shared = stored(shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shared_shingles")
    passes = parts_for(benchmark.count(), items_per_pass)
    leaks = "leaks array<struct<item_id: long, first_word: long, similarity: double>>"
    for number in range(passes):
        part = benchmark.where(hash_bucket(passes, F.col("item_id"), F.col("text")) == number)
        held = part.select("text").mapInArrow(_shingle_rows, "shingle long").distinct()
        common = shared.join(held, "shingle").toArrow()
        counts = dict(zip(common["shingle"].to_pylist(), common["n"].to_pylist(), strict=True))
        index = index_items(part.select("item_id", "text").toArrow(), counts)
        earlier = found.withColumnRenamed("leaks", "earlier")
        found = earlier.mapInArrow(_leak_rows(*index), extended(earlier, leaks))
        if number:
            found = found.select("doc", F.concat("earlier", "leaks").alias("leaks"))
    return found


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that it holds."""
    found = find_leaks(documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc.doc_id", F.inline("leaks"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    clean = find_leaks(docs, benchmark).where(F.size("leaks") == 0)
    return clean.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
