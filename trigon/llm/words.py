"""Vectorised hashing of words and word shingles over Arrow text columns.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. In UTF-8 those six bytes occur
only as themselves, so words are found on the raw bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Texts are hashed in blocks of about this size, to stay in the CPU caches."""

BLOCK_ROWS = 512

_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.RandomState(20).randint(1, 1 << 62, 256, np.int64).astype(np.uint64)
_BYTE_CODES[_SPACES] = 0
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_TERM_CODES = np.where([b >= 128 or chr(b).isalnum() for b in range(256)], _FOLDED_CODES, np.uint64(0))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _geometric(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_powers = [_geometric(_BASE, 2 * BLOCK_BYTES), _geometric(_BASE_INVERSE, 2 * BLOCK_BYTES)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; a text longer than usual gets its own tables."""
    if n <= len(_powers[0]):
        return _powers[0], _powers[1]
    return _geometric(_BASE, n), _geometric(_BASE_INVERSE, n)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each text begins and ends in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a text column between texts into blocks of about BLOCK_BYTES, BLOCK_ROWS at most: first row, bytes, offsets."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        end = min(end, row + BLOCK_ROWS)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word in order, and the word offsets of each text.

    With ``fold_case``, A-Z hash like a-z.
    """
    return _hash_runs(data, offsets, _FOLDED_CODES if fold_case else _BYTE_CODES)


def hash_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_words`` for terms: runs of letters and digits, where A-Z hash like a-z and every non-ASCII character is a letter."""
    return _hash_runs(data, offsets, _TERM_CODES)


def _hash_runs(data: np.ndarray, offsets: np.ndarray, byte_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes the runs of bytes whose code is not 0.

    Each run is a polynomial in its bytes; what lies between runs adds nothing,
    so one segmented sum covers all of them.
    """
    codes = byte_codes[data]
    space = codes == 0
    begins = ~space
    begins[1:] &= space[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = ~space[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    power, inverse = _power_tables(len(data))
    codes *= power[: len(data)]
    return mix(np.add.reduceat(codes, starts) * inverse[starts]), np.searchsorted(starts, offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words of one text, in order; none if it has fewer words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    out = words[:n].copy()
    for i in range(1, size):
        out *= np.uint64(_BASE)
        out += words[i : i + n]
    return mix(out)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; a shorter text is one shingle, an empty one none."""
    if 0 < len(words) < size:
        return shingle_hashes(words, len(words)) ^ np.uint64(len(words))
    return distinct(shingle_hashes(words, size))


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """``shingle_set`` of every text of a block, hashed together."""
    together = shingle_hashes(words, size)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - begin < size:
            yield shingle_set(words[begin:end], size)
        else:
            yield distinct(together[begin : end - size + 1])
