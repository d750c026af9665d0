"""Words of texts: counting them in SQL, and hashing them in Arrow batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Text handled at once by the numpy code, which needs about 40 times as much memory.
SLICE_BYTES = 1 << 20


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def document_key() -> Column:
    """A hash of ``doc_id`` and ``text`` to join by where ids may repeat or be null; a null text is empty."""
    return F.xxhash64(F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C13)


class _Places:
    """A random odd number for each place in a word, extended when a longer word turns up.

    Sums of powers of one base would give some different long words the same hash.
    """

    def __init__(self) -> None:
        self.table = np.empty(0, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            self.table = mix(_BASE + np.arange(max(1024, 2 * n), dtype=np.uint64)) | np.uint64(1)
        return self.table


_PLACES = _Places()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's start, with the end; null is empty."""
    column = column.cast(pa.large_string()) if column.null_count == 0 else column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.empty(0, np.uint8)
    return data, (offsets - offsets[0] if len(column) else np.zeros(1, np.int64))


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and the number of words of each text.

    ``fold_case`` makes A-Z equal to a-z. ``data`` and ``bounds`` are as from ``text_buffer``.
    """
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    texts = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[texts] = inside[texts]
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return np.empty(0, np.uint64), counts
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    place *= inside[starts[0] :]
    terms = values[starts[0] :] * _PLACES.upto(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(terms, starts - starts[0])), counts


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes, by its first word."""
    total, done, block, size, factor = None, 0, words, 1, int(_BASE)
    while True:
        if length & size:
            if total is None:
                total = block
            else:
                n = max(0, len(total) - size)
                total = block[:n] + np.uint64(factor) * total[size : size + n]
            done += size
        if done == length:
            return mix(total)
        block = block[: max(0, len(block) - size)] + np.uint64(factor) * block[size:]
        factor, size = factor * factor % 2**64, 2 * size


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``max_bytes`` of text and 65,536 rows each, one row at least."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    ends = np.cumsum(lengths)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = min(start + (1 << 16), max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right"))))
        yield batch.slice(start, stop - start)
        start = stop


def hashed_words(batch: pa.RecordBatch, column: str, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of a whole batch, worked out in slices."""
    found = [word_hashes(*text_buffer(part.column(column)), fold_case) for part in slices(batch, column)]
    return np.concatenate([words for words, _ in found]), np.concatenate([counts for _, counts in found])
