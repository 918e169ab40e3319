"""Texts of an Arrow batch as one flat byte array, with words, rolling hashes and minimizers over it.

Text operators work on a piece of a few megabytes at a time, so their memory is
bounded by the piece (or by one document, when that is longer).  All helpers are
plain NumPy on flat arrays; where rows meet is decided by Spark.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


def flat_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts behind one another, and the n + 1 offsets of the texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks != 1 else texts.chunk(0)
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def pieces(batches: Iterable[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts hold about ``size`` bytes, never within a row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat_bytes(batch.column(column))
        cuts = np.flatnonzero(np.diff(offsets[:-1] // size)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(int(a), int(b - a))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of word bytes within a text, and the offsets of the texts in words."""
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@functools.lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(1 << max(16, int(n).bit_length()), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


class Rolling:
    """Hashes of any stretch of a sequence of 64-bit values, from running sums modulo 2^64."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _power_table(_BASE, n), out=self.sums[1:])
        self.undo = _power_table(pow(_BASE, -1, 1 << 64), n + 1)

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.undo[start])

    def windows(self, k: int) -> np.ndarray:
        """Hash of every k consecutive values."""
        n = max(0, len(self.sums) - k)
        return mixed((self.sums[k:] - self.sums[:-k][:n]) * self.undo[:n]) if n else np.zeros(0, np.uint64)


def byte_hashes(data: np.ndarray) -> Rolling:
    return Rolling(_byte_values()[data])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return byte_hashes(data).stretch(starts, ends)


def window_starts(offsets: np.ndarray, k: int) -> np.ndarray:
    """Mask over all positions: k values from here on lie in one text."""
    n = int(offsets[-1])
    room = np.zeros(n + 1, np.int8)
    fits = np.diff(offsets) >= k
    np.add.at(room, offsets[:-1][fits], 1)
    np.add.at(room, offsets[1:][fits] - k + 1, -1)
    return np.cumsum(room, dtype=np.int8)[:n].astype(bool)


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes the position of the smallest, the leftmost of equals.

    Equal runs have their anchor at the same place, so whatever repeats shares an anchor.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:n], least[width - span : width - span + n])
    return (least[:n] & low).astype(np.int64)


def changes(values: np.ndarray) -> np.ndarray:
    """Mask of the values that differ from the one before; the first does."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Mask of the positions 0 to n - 1 inside any of the half-open spans."""
    depth = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(ends, minlength=n + 1)[: n + 1]
    return np.cumsum(depth)[:n] > 0
