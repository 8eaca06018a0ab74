"""Range coding of token ids with mixed predictions, many blocks at a time.

Ids are cut into blocks that are coded independently of each other. Before each id two predictions are made: the id
that last followed the same id (order 1), and the one that last followed the same two (order 2). Each weighs more the
more often in a row it came true in this block. The rest of the weight is spread over all ids by their
share of the whole run (order 0). The id is coded in its part of the mixture, so an expected id costs a fraction of a bit.

All blocks of a run advance together, one id of each per step, so every operation works on an array with a number for each block.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048

SHARE_BITS = 18  # order-0 shares are counted in parts of 2 ** SHARE_BITS
TOTAL_BITS = 24  # the whole mixture
HALF = np.int64((1 << 30) - 1)
_SLOTS = 512
# Weight of a prediction, of 2 ** TOTAL_BITS, by how often in a row it came true.
_WEIGHTS = (np.array([0.12, 0.4, 0.55, 0.65, 0.72, 0.78, 0.82, 0.86]) * (1 << TOTAL_BITS)).astype(np.int64)
# The weight of order 2, and of both orders together, by 8 * streak of order 2 + streak of order 1.
_SECOND = np.repeat(_WEIGHTS, 8)
_BOTH = _SECOND + ((((1 << TOTAL_BITS) - _SECOND) * np.tile(_WEIGHTS, 8)) >> TOTAL_BITS)


def shares(counts: np.ndarray) -> np.ndarray:
    """Whole parts of 2 ** SHARE_BITS for each id, at least one each, about in proportion to the counts."""
    whole = 1 << SHARE_BITS
    if len(counts) > whole // 2:
        raise ValueError(f"{len(counts)} different ids in one run; at most {whole // 2} can be coded")
    parts = 1 + counts * (whole - len(counts)) // counts.sum()
    parts[counts.argmax()] += whole - parts.sum()
    return parts


class Mixture:
    """The predictions for the next id of every block. Ids are places in the run's sorted list of different ids.

    Both orders are kept in one array, order 2 in its first row: the id expected in each context and how often in a row it came.
    """

    def __init__(self, blocks: int, parts: np.ndarray):
        self.parts, self.below = parts, np.cumsum(parts) - parts
        self.owner = np.repeat(np.arange(len(parts), dtype=np.int64), parts)
        self.seen = np.zeros(2 * blocks * _SLOTS, np.uint32)
        self.contexts = np.arange(2 * blocks).reshape(2, blocks) * _SLOTS
        self.at, self.last = self.contexts.copy(), np.zeros(blocks, np.int64)

    def predict(self) -> None:
        self.entries = self.seen.take(self.at)
        self.guesses, self.streaks = self.entries >> 3, self.entries & 7
        streaks = (self.streaks[0] << 3) | self.streaks[1]
        self.second, self.both = _SECOND.take(streaks), _BOTH.take(streaks)
        self.room = (1 << TOTAL_BITS) - self.both

    def place(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's part of the mixture; the expected ids come first, then all by their shares."""
        self.hits = self.guesses == ids.astype(np.uint32)
        start = self.both + ((self.room * self.below.take(ids)) >> SHARE_BITS)
        size = (self.room * self.parts.take(ids)) >> SHARE_BITS
        second, first = self.hits
        start = np.where(second, 0, np.where(first, self.second, start))
        return start, np.where(second, self.second, np.where(first, self.both - self.second, size))

    def find(self, values: np.ndarray) -> np.ndarray:
        """The ids whose parts hold the values."""
        # Exact in doubles: the dividend has 42 bits at most, and a fraction is at least 2 ** -24 below the next whole number.
        share = ((((values - self.both + 1) << SHARE_BITS) - 1) / self.room).astype(np.int64)
        return np.where(values < self.both, np.where(values < self.second, *self.guesses), self.owner.take(share, mode="clip"))

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that were last placed."""
        self.seen[self.at] = np.where(self.hits, self.entries + (self.streaks < 7), ids.astype(np.uint32) << 3)
        self.at[0], self.at[1] = ids * 731 + self.last * 2903, ids
        self.at &= _SLOTS - 1
        self.at += self.contexts
        self.last = ids


def _narrow(low: np.ndarray, span: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The part of each block's range that an id takes, and the blocks whose leading 32 bits are then settled.

    A range across a border of these bits is cut there, so that no carry can reach bits already written.
    """
    unit = span >> TOTAL_BITS
    low, span = low + unit * start, unit * size
    full = np.flatnonzero(span <= HALF)
    inside = HALF + 1 - (low[full] & HALF)
    span[full] = np.minimum(span[full], inside) << 32
    return low, span, full


def encode_blocks(ids: np.ndarray, parts: np.ndarray, block: int = BLOCK_IDS) -> list[bytes]:
    """The coded blocks of a run of at least one id."""
    block = min(block, len(ids))
    count = -(-len(ids) // block)
    steps = np.concatenate([ids, np.full(count * block - len(ids), ids[-1])]).astype(np.int64).reshape(count, block).T.copy()
    model = Mixture(count, parts)
    low, span = np.zeros(count, np.int64), np.full(count, 1 << 62, np.int64) - 1
    words, size = np.zeros((count, block + 2), ">u4"), np.zeros(count, np.int64)
    for row in steps:
        model.predict()
        low, span, full = _narrow(low, span, *model.place(row))
        words[full, size[full]] = low[full] >> 30
        size[full] += 1
        low[full] = (low[full] & HALF) << 32
        model.learn(row)
    every = np.arange(count)
    words[every, size], words[every, size + 1] = low >> 30, (low & HALF) << 2
    return [row[: n + 2].tobytes() for row, n in zip(words, size)]


def decode_blocks(blocks: list[bytes], total: int, parts: np.ndarray, block: int = BLOCK_IDS) -> np.ndarray:
    """The run of ``total`` ids that ``encode_blocks`` coded with the same parts and block length."""
    block, count = min(block, total), len(blocks)
    words = np.zeros((count, max(map(len, blocks)) // 4 + 1), np.int64)
    for row, data in zip(words, blocks):
        row[: len(data) // 4] = np.frombuffer(data, ">u4")
    width, words = words.shape[1], words.ravel()
    at = np.arange(count) * width
    window = lambda at: (words[at] << 30) | (words[at + 1] >> 2)
    model = Mixture(count, parts)
    low, span, code = np.zeros(count, np.int64), np.full(count, 1 << 62, np.int64) - 1, window(at)
    out = np.empty((block, count), np.int64)
    for row in out:
        model.predict()
        value = np.minimum((code - low) // (span >> TOTAL_BITS), (1 << TOTAL_BITS) - 1)
        ids = model.find(value)
        low, span, full = _narrow(low, span, *model.place(ids))
        low[full] = (low[full] & HALF) << 32
        at[full] += 1
        code[full] = window(at[full])
        model.learn(ids)
        row[:] = ids
    return out.T.reshape(-1)[:total]


def checksums(ids: np.ndarray, block: int = BLOCK_IDS) -> list[int]:
    """The crc32 of each block of little-endian 32-bit ids."""
    return [zlib.crc32(ids[first : first + block].astype("<u4").tobytes()) for first in range(0, len(ids), block)]
