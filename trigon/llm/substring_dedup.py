"""Removal of long word sequences that occurred earlier in the corpus.

A word goes if it lies in a run of ``size`` words, a window, that stands in an
earlier document or earlier in its own. Windows are joined by their hashes over
the whole corpus, and each is given the earliest document that holds it.
Neighbouring windows with the same earliest document form one span; its parts
may stand in different places there.

To keep the join small, only windows around repeated anchors enter it: an anchor
is the smallest hash of a short word sequence in a window, so equal windows have
equal anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.frames import compressed, documents, extended, packed, plain, stored, text_key
from trigon.llm.words import distinct, hash_words, shingle_hashes, text_blocks

SIZE = 20
ANCHOR_WORDS = 6

TEXT_PARTS = 256
"""Rows that share an id are spread over so many groups. The number goes along with every window, so one byte has to do."""

_FIRST_ID = -(1 << 63)
"""Stands for a missing doc_id, which comes before all others."""


def window_anchors(short: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive hashes."""
    out, reach = short, 1
    while reach < width:
        step = min(reach, width - reach)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        reach += step
    return out


def _texts(column: pa.Array, size: int, anchor_words: int = 0) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For every text: row, number of words, window hashes and, if asked for, window anchors and short shingles."""
    for row, data, offsets in text_blocks(column):
        words, bounds = hash_words(data, offsets, fold_case=False)
        windows = shingle_hashes(words, size)
        short = shingle_hashes(words, anchor_words) if anchor_words else windows[:0]
        anchors = window_anchors(short, size - anchor_words + 1) if anchor_words else short
        for i, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            inside = slice(begin, max(begin, end - size + 1))
            yield row + i, end - begin, windows[inside], anchors[inside], short[begin : max(begin, end - anchor_words + 1)]


def _flat(batch: pa.RecordBatch, rows: list[int], values: list[np.ndarray], counts: list[np.ndarray] | None = None) -> pa.RecordBatch:
    """One output row for each value, with the ids of the row that it came from."""
    lengths = [len(v) for v in values]
    take = pa.array(np.repeat(np.array(rows, np.int64), lengths))
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    columns = {"doc_id": batch["doc_id"].take(take), "text_part": batch["text_part"].take(take), "hash": pa.array(flat)}
    if counts is not None:
        columns["repeats"] = pa.array(np.concatenate(counts) if counts else np.zeros(0, bool))
    return pa.RecordBatch.from_pydict(columns)


def _anchor_rows(size: int, anchor_words: int):
    """Each document's distinct anchors, and whether windows apart from each other share one."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values, repeats = [], [], []
            for row, _, _, anchors, short in _texts(batch["text"], size, anchor_words):
                anchors, short = distinct(anchors), np.sort(short)
                at.append(row)
                values.append(anchors)
                repeats.append(np.searchsorted(short, anchors, "right") - np.searchsorted(short, anchors) > 1)
            yield _flat(batch, at, values, repeats)

    return rows


def _window_rows(size: int, anchor_words: int):
    """Each document's distinct windows whose anchor is among the repeated ones."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = [], []
            repeated = batch["anchors"]
            for row, _, windows, anchors, _ in _texts(plain(batch["text"]), size, anchor_words):
                known = repeated[row].values.to_numpy(zero_copy_only=False).view(np.uint64)
                at.append(row)
                values.append(distinct(windows[np.isin(anchors, known)]))
            yield _flat(batch, at, values)

    return rows


def parse_factors(windows: np.ndarray, known: np.ndarray, sources: np.ndarray, own: int, size: int) -> list[tuple[int, int, int]]:
    """The duplicate spans of one document as (first word, end, source document).

    ``windows`` are its window hashes, ``known`` the sorted ones found in earlier
    documents and ``sources`` those documents; ``own`` is the document itself,
    the source of windows that repeat within it.
    """
    source = np.zeros(len(windows), np.int64)
    duplicate = np.ones(len(windows), bool)
    duplicate[np.unique(windows, return_index=True)[1]] = False
    source[duplicate] = own
    if len(known):
        at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
        earlier = known[at] == windows
        source[earlier] = sources[at[earlier]]
        duplicate |= earlier
    starts = np.flatnonzero(duplicate)
    if not len(starts):
        return []
    # A span goes on while the next window is found in the same source.
    new = np.flatnonzero((np.diff(starts) != 1) | (np.diff(source[starts]) != 0)) + 1
    first, last = starts[np.concatenate(([0], new))], starts[np.concatenate((new - 1, [len(starts) - 1]))]
    return list(zip(first.tolist(), (last + size).tolist(), source[first].tolist(), strict=True))


def _parsed_rows(size: int, doc_names: list[str], schema_names: list[str]):
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("source", pa.int64())]))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, others = plain(batch["text"]), batch["others"]
            doc = pa.StructArray.from_arrays([texts if name == "text" else others.field(name) for name in doc_names], doc_names)
            ids = batch["id"].to_pylist()
            kept, n_words, n_removed, spans = [], [], [], []
            for row, _, windows, _, _ in _texts(texts, size):
                words = (texts[row].as_py() or "").encode().split()
                found = batch["found"][row]
                known, sources = np.zeros(0, np.uint64), np.zeros(0, np.int64)
                if found.is_valid:
                    known = found.values.field("hash").to_numpy(zero_copy_only=False).view(np.uint64)
                    order = np.argsort(known)
                    known = known[order]
                    sources = found.values.field("source").to_numpy(zero_copy_only=False)[order]
                factors = parse_factors(windows, known, sources, ids[row], size)
                keep = np.ones(len(words), bool)
                for start, end, _ in factors:
                    keep[start:end] = False
                kept.append(b" ".join(compress(words, keep.tolist()) if factors else words).decode())
                n_words.append(len(words))
                n_removed.append(len(words) - int(keep.sum()))
                spans.append([{"start": s, "end": e, "source": d} for s, e, d in factors])
            columns = [doc, pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(spans, span_type)]
            yield pa.RecordBatch.from_arrays(columns, schema_names)

    return rows


def _order_id(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(_FIRST_ID))


def _text_part(text: str) -> Column:
    """A small hash of the text. It spreads rows that share an id; what texts with the same one find is shared safely."""
    return F.pmod(text_key(text), F.lit(TEXT_PARTS)).cast("int")


def remove_repeated_passages(docs: DataFrame, size: int = SIZE, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Drops every word covered by a ``size``-word window that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or at an earlier
    place of the same one. A missing id comes first. Rows sharing an id do not
    count as earlier than each other. Null texts have no words.

    Returns ``doc`` (the input row), ``kept_text`` (kept words joined by one
    space), ``n_words``, ``n_removed`` and ``spans``: the duplicate spans with
    the earlier document of each.
    """
    texts = docs.select(_order_id().alias("doc_id"), _text_part("text").alias("text_part"), "text")
    ids = "doc_id long, text_part int, hash long"
    anchors = stored(texts.mapInArrow(_anchor_rows(size, anchor_words), ids + ", repeats boolean"), "anchors")
    places = F.sum(F.when(F.col("repeats"), 2).otherwise(1)).alias("places")
    repeated = anchors.groupBy("hash").agg(places).where("places > 1")
    of_document = (
        anchors.join(repeated.select("hash"), "hash").groupBy("doc_id", "text_part").agg(F.collect_set("hash").alias("anchors"))
    )
    around = compressed(texts).join(of_document, ["doc_id", "text_part"]).select("doc_id", "text_part", "text", "anchors")
    windows = stored(around.mapInArrow(_window_rows(size, anchor_words), ids), "windows")
    # A document has each of its windows once, so only windows counted twice can stand in two of them.
    index = windows.groupBy("hash").agg(F.min("doc_id").alias("source"), F.count("*").alias("n")).where("n > 1")
    found = (
        windows.join(index.select("hash", "source"), "hash")
        .where("source < doc_id")
        .groupBy("doc_id", "text_part")
        .agg(F.collect_set(F.struct("hash", "source")).alias("found"))
    )
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    rows = compressed(docs.select(others, "text", _order_id().alias("id"), _text_part("text").alias("part")))
    same_text = (F.col("id") == found.doc_id) & (F.col("part") == found.text_part)
    joined = rows.join(found, same_text, "left").select("others", "text", "id", "found")
    spans = "spans array<struct<start: long, end: long, source: long>>"
    schema = extended(packed(docs), f"kept_text string, n_words long, n_removed long, {spans}")
    return joined.mapInArrow(_parsed_rows(size, docs.columns, schema.names), schema)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and the SHA-256 of the kept words of every document."""
    kept = remove_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
