"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut. The pieces are dealt into large even
blocks and every block is packed on its own by the sum-of-squares rule, on piece
lengths alone. A block's few unfilled sequences are the only cost of packing
blocks independently.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trigon.llm.frames import documents, extended, hash_bucket, parts_for

CAPACITY = 1024
END_TOKEN = 2
BLOCK_DOCUMENTS = 16_384
"""Documents packed together in one task."""

# Splits text before byte-pair merging, as the vocabulary file expects.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same split for texts of Latin letters and ASCII signs only, where the standard library is twice as fast.
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
PLAIN_TEXT = re.compile(rf"[\n\x20-\x7e{LATIN}]*")
PLAIN_SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^\s0-9{LATIN}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 400_000
LONG_WORD = 1000
"""From this length on, a word or run of white space is left to the slower library, which takes any length."""


def byte_pair_encoder(vocabulary: str) -> Callable[[str], bytes]:
    """A function from text to its token ids as little-endian 32-bit integers.

    ``vocabulary`` is a path without its ending; ``.json`` defines the ids and
    the special tokens, ``.tiktoken`` holds the same ranks for a faster library.
    Words repeat, so the ids of the first CACHED_WORDS different ones are kept as bytes.
    """
    tokenizer = Tokenizer.from_file(f"{vocabulary}.json")
    special = {token.content: np.array([i], "<u4").tobytes() for i, token in tokenizer.get_added_tokens_decoder().items()}
    special_tokens = re.compile("|".join(map(re.escape, special)) or "(?!)")
    with open(f"{vocabulary}.tiktoken", "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    encode_word = encoding.encode_ordinary
    pack_ids = [struct.Struct(f"<{n}I").pack for n in range(32)]
    words = regex.compile(SPLIT).findall

    class Cache(dict):
        def __missing__(self, word: str) -> bytes:
            ids = encode_word(word) if len(word) < LONG_WORD else tokenizer.encode(word, add_special_tokens=False).ids
            ids = pack_ids[len(ids)](*ids) if len(ids) < len(pack_ids) else np.array(ids, "<u4").tobytes()
            if len(self) < CACHED_WORDS and len(word) < 64:
                self[word] = ids
            return ids

    cache = Cache()

    def encode_ordinary(text: str) -> bytes:
        split = PLAIN_SPLIT.findall if PLAIN_TEXT.fullmatch(text) else words
        return b"".join(map(cache.__getitem__, split(text)))

    def encode(text: str) -> bytes:
        out, end = [], 0
        for found in special_tokens.finditer(text):
            out += [encode_ordinary(text[end : found.start()]), special[found[0]]]
            end = found.end()
        return b"".join((*out, encode_ordinary(text[end:])))

    return encode


_encoders: dict[str, Callable[[str], bytes]] = {}


def _encoder(vocabulary: str) -> Callable[[str], bytes]:
    """One encoder per Python worker and vocabulary."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = byte_pair_encoder(vocabulary)
    return _encoders[vocabulary]


def _piece_rows(vocabulary: str, capacity: int, end_token: int):
    end = np.array([end_token], "<u4").tobytes()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        for batch in batches:
            ids, piece, start, tokens, size = [], [], [], [], 0
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = encode(text or "") + end
                total = len(data) // 4
                begin, number = 0, 0
                while begin < total:
                    stop = begin + ((total - begin) % capacity or capacity)
                    ids.append(doc_id)
                    piece.append(number)
                    start.append(begin)
                    tokens.append(data[4 * begin : 4 * stop])
                    begin, number = stop, number + 1
                size += len(data)
                if size > 1 << 24:
                    yield _piece_batch(ids, piece, start, tokens)
                    ids, piece, start, tokens, size = [], [], [], [], 0
            yield _piece_batch(ids, piece, start, tokens)

    return rows


def _piece_batch(ids: list, piece: list, start: list, tokens: list) -> pa.RecordBatch:
    columns = [pa.array(ids, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(tokens, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "token_ids"])


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_token: int = END_TOKEN
) -> DataFrame:
    """Tokenises whole texts, adds ``end_token`` and cuts what exceeds ``capacity``.

    Only a document's first piece may be shorter than ``capacity``. Returns
    ``doc_id``, ``piece``, ``start`` (tokens before it), ``token_ids``
    (little-endian unsigned 32-bit) and ``length``. A null text is an empty one.
    """
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _piece_rows(vocabulary, capacity, end_token), "doc_id long, piece int, start long, token_ids binary"
    )
    return pieces.withColumn("length", (F.octet_length("token_ids") / 4).cast("long"))


def sum_of_squares_places(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece.

    Pieces are placed from the longest to the shortest. Each goes into the open
    sequence where the sum over all gap sizes of (open sequences with that gap)
    squared becomes smallest, and into a new one only if none has room. Full
    sequences leave the sum.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        # An open sequence with gap g gets gap g - length: the sum changes by this much.
        change = 2 * (counts[: capacity + 1 - length] - counts[length:] + 1)
        change[0] = 1 - 2 * counts[length]
        change[counts[length:] == 0] = np.iinfo(np.int64).max
        gap = int(change.argmin()) + length
        if counts[gap]:
            number = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            number, gap, used = used, capacity, used + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > length:
            open_by_gap[gap - length].append(number)
            counts[gap - length] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, blocks: int, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    All other columns are carried along. ``blocks`` groups of pieces are packed
    independently; sequence numbers are unique across them.
    """

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = sum_of_squares_places(block["length"].to_numpy(), capacity)
        return block.assign(sequence_id=sequence * blocks + block["block"], offset=offset).drop(columns="block")

    schema = extended(pieces, "sequence_id long, offset long")
    spread = pieces.withColumn("block", hash_bucket(blocks, F.col("doc_id"), F.col("piece"), F.col("ids_crc32")))
    return spread.groupBy("block").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Places every document's pieces in sequences, with a CRC-32 of each piece's token ids.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``byte_bpe_50k.tiktoken`` on every
    machine; by default the folder named by the environment variable TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    pieces = token_pieces(docs, vocabulary).withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(pieces, parts_for(docs.count(), BLOCK_DOCUMENTS))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(documents(spark, folder))
