"""Removal of lines that many documents share.

Line hashes are range-partitioned and sorted by hash, document and position, so
that every partition is one stream in which equal lines follow each other. A
very frequent line simply covers several partitions. The stream yields the
dropped positions, which come back as one compressed bitmap per document; texts
are not part of that shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.frames import documents, extended, packed, stored, text_key, with_text
from trigon.session import materialize

SPACE = " \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3

_LINES = "high long, low long, doc_id long, text_key long, position int, n_lines int"


def _line_rows(min_chars: int):
    """One row for every line that is long enough to be dropped."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for doc_id, key, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                lines = (text or "").split("\n")
                for position, line in enumerate(lines):
                    line = line.strip(SPACE)
                    if len(line) >= min_chars:
                        digest = xxhash.xxh3_128_digest(line.encode().lower())  # bytes.lower() folds A-Z only
                        found.append((*np.frombuffer(digest, np.int64).tolist(), doc_id, key, position, len(lines)))
            columns = list(zip(*found, strict=True)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["high", "low", "doc_id", "text_key", "position", "n_lines"],
            )

    return rows


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], tuple]]:
    """The sorted rows as (line key, (doc_id, text_key, position, n_lines))."""
    for batch in batches:
        high, low, *rest = (c.to_pylist() for c in batch.columns)
        yield from zip(zip(high, low, strict=True), zip(*rest, strict=True), strict=True)


def _edge_rows(min_documents: int):
    """For the first and the last line key of a partition: its largest documents there, ``min_documents`` at most."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for key, (doc_id, *_) in _runs(batches):
            if last is None or key != last[0]:
                last = (key, [])
                first = first or last
            if doc_id not in last[1] and len(last[1]) < min_documents:
                last[1].append(doc_id)
        out = [(*key, docs) for key, docs in ([first] if first is last else [first, last]) if key] if last else []
        high, low, docs = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(docs, pa.list_(pa.int64()))],
            ["high", "low", "docs"],
        )

    return rows


def _dropped_rows(spanning: dict[tuple[int, int], tuple[int | None, bool]], min_documents: int):
    """Streams a sorted partition and yields the lines to drop.

    A key's first document is the one that keeps the line. Lines of the next
    documents wait only until ``min_documents`` are seen. ``spanning`` holds the
    answer for keys that may reach beyond the partition.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        current = keeper = latest = None
        seen, waiting = 0, []
        for key, row in _runs(batches):
            if key != current:
                current, waiting = key, []
                keeper, frequent = spanning.get(key, (row[0], False))
                latest, seen = row[0], min_documents if frequent else 1
                if key in spanning and not frequent:
                    seen = -(1 << 62)
            elif row[0] != latest:
                latest, seen = row[0], seen + 1
            if row[0] != keeper:
                waiting.append(row)
            if seen >= min_documents and waiting:
                out += waiting
                waiting = []
            if len(out) >= 50_000:
                yield _dropped_batch(out)
                out = []
        yield _dropped_batch(out)

    return rows


def _dropped_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "text_key", "position", "n_lines"]
    )


def _bitmap_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for positions, n_lines in zip(batch["positions"].to_pylist(), batch["n_lines"].to_pylist(), strict=True):
            keep = np.ones(n_lines, bool)
            keep[positions] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        columns = [batch["doc_id"], batch["text_key"], batch["n_lines"], pa.array(maps, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_lines", "keep"])


def line_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines each document keeps; documents that keep all lines have no row.

    Lines are compared without surrounding white space and with A-Z folded. A
    line of at least ``min_chars`` characters found in at least
    ``min_documents`` documents stays only in the largest ``doc_id`` holding
    it, with all its repeats there. Documents without an id count as one
    document below all others; rows that share an id are one document too.

    Returns ``doc_id``, ``text_key``, ``n_lines`` and ``keep``: a zlib-compressed
    bitmap with one bit per line, most significant bit first.
    """
    spark = docs.sparkSession
    lines = docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(_line_rows(min_chars), _LINES)
    order = ["high", "low", F.desc_nulls_last("doc_id"), "position"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored first: range partitioning samples its input, and the texts should be split once.
    ordered = materialize(stored(lines, "lines").repartitionByRange(parts, *order).sortWithinPartitions(*order))
    edges: dict[tuple[int, int], set] = {}
    # Two short rows per partition, whatever the number of lines.
    for row in ordered.mapInArrow(_edge_rows(min_documents), "high long, low long, docs array<long>").collect():
        edges.setdefault((row.high, row.low), set()).update(row.docs)
    spanning = {
        key: (max((d for d in ids if d is not None), default=None), len(ids) >= min_documents)
        for key, ids in edges.items()
    }
    dropped = ordered.mapInArrow(
        _dropped_rows(spanning, min_documents), "doc_id long, text_key long, position int, n_lines int"
    )
    positions = dropped.groupBy("doc_id", "text_key").agg(
        F.collect_set("position").alias("positions"), F.first("n_lines").alias("n_lines")
    )
    return positions.mapInArrow(_bitmap_rows, "doc_id long, text_key long, n_lines int, keep binary")


def _kept_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the kept text and line counts to rows of (doc, keep)."""
    for batch in batches:
        texts = batch["doc"].field("text").to_pylist() if batch.num_rows else []
        kept, n_lines, n_dropped = [], [], []
        for text, keep in zip(texts, batch["keep"].to_pylist(), strict=True):
            total = (text or "").count("\n") + 1
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=total)
                text = "\n".join(line for line, bit in zip(text.split("\n"), bits.tolist(), strict=True) if bit)
                n_dropped.append(total - int(bits.sum()))
            else:
                n_dropped.append(0)
            kept.append(text)
            n_lines.append(total)
        columns = [batch["doc"], pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "kept_text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every document with its kept text: ``doc`` (the input row), ``kept_text``, ``n_lines``, ``n_dropped``.

    A null text stays null and counts as one empty line.
    """
    keep = line_keep_bitmaps(docs, min_chars, min_documents).drop("n_lines")
    rows = packed(docs).select("doc", F.col("doc.doc_id").alias("id"), text_key("doc.text").alias("key"))
    joined = rows.join(keep, F.col("id").eqNullSafe(keep.doc_id) & (F.col("key") == keep.text_key), "left")
    schema = extended(joined.select("doc"), "kept_text string, n_lines long, n_dropped long")
    return joined.select("doc", "keep").mapInArrow(_kept_text, schema)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the SHA-256 of the kept text of every document."""
    kept = drop_shared_lines(documents(spark, folder).select("doc_id", "text"))
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256)
    return kept.select("doc.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def line_dedup_stage(docs: DataFrame) -> DataFrame:
    """The documents with shared lines removed, all columns kept."""
    return drop_shared_lines(docs).select(*with_text(docs, F.col("kept_text")))
