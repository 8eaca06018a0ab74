"""Text columns of Arrow batches as flat numpy arrays: bounded slices, word bounds and word hashes.

Words are the runs of characters other than ASCII white space. All functions work on the UTF-8 bytes of
many texts at once, so no Python object is made for a single word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_HASH_SPAN = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))
# A random number for every byte, the same for both cases of an ASCII letter.
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[_FOLD]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text.

    Yields the rows, the bytes of their texts and the row bounds in them. Null texts are empty.
    """
    texts = batch.column(column)
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield batch.slice(first, last - first), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def other_bytes(kept: str) -> np.ndarray:
    """Which byte values part words that are made of the given ASCII characters and all others beyond ASCII."""
    table = np.arange(256) < 128
    table[list(kept.encode())] = False
    return table


def word_bounds(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row bound.

    ``between`` says of each byte value whether it parts words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word that ignores the case of ASCII letters.

    Each word is a polynomial in its bytes, cut out of running sums, so its place in the text does not matter.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _HASH_SPAN, "right")))
        low, high = starts[first], ends[last - 1]
        up, down = _powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up, out=sums[1:])
        out[first:last] = (sums[ends[first:last] - low] - sums[starts[first:last] - low]) * down[starts[first:last] - low]
        first = last
    return mix(out)


_cached = (np.empty(0, np.uint64), np.empty(0, np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the multiplier and of its inverse modulo 2^64."""
    global _cached
    if len(_cached[0]) < n:
        size = max(int(n), _HASH_SPAN)
        made = []
        for base in (_PRIME, _INVERSE):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            made.append(np.cumprod(row))
        if size > _HASH_SPAN:  # a word longer than a span: not worth keeping
            return made[0][:n], made[1][:n]
        _cached = (made[0], made[1])
    return _cached[0][:n], _cached[1][:n]


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, their rows, and the place of each run's first word.

    A row with fewer words, but at least one, gives one run of all its words.
    """
    counts = np.diff(bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words))
    full = place + size <= bounds[rows + 1]
    whole = (counts[rows] < size) & (place == bounds[rows])
    keep = np.flatnonzero(full | whole)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(keep), np.uint64)
    for k in range(size):
        part = padded[keep + k]
        if k:
            part = np.where(keep + k < bounds[rows[keep] + 1], part, np.uint64(0))
        total = mix(total) + part
    return mix(total), rows[keep], keep
