"""A compressed full-text index of word sequences that counts and finds patterns by backward search, many at a time."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order.  Zeros separate texts: each sorts before all words, by position, and ends a comparison."""
    count = len(symbols)
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols + int(breaks.sum())).astype(np.int64)
    width = 1
    while True:
        after = np.zeros(count, np.int64)
        after[:-width] = rank[width:] + 1
        after[breaks] = 0
        keys = rank * (int(after.max()) + 1) + after
        order = np.argsort(keys)
        new = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        rank[order] = new
        if new[-1] == count - 1 or width >= count // 2 + 1:
            return order
        width *= 2


class Bits:
    """Packed bits with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]]).astype(np.int32)

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word = end >> 6
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FmIndex:
    """The Burrows-Wheeler transform of ``symbols`` in a wavelet matrix.

    ``symbols`` are whole numbers from 0 on, where 0 separates texts and ends the last one.
    """

    def __init__(self, symbols: np.ndarray):
        self.order = suffix_order(symbols)
        size = int(symbols.max()) + 1
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size))])
        rest = symbols[self.order - 1]
        self.levels = []
        for bit in reversed(range(max(1, size - 1).bit_length())):
            ones = (rest >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), len(ones) - int(ones.sum())))
            rest = np.concatenate([rest[~ones], rest[ones]])
        every = np.arange(size)
        self.offset = self.starts[:-1] - self.follow(every, np.zeros(size, np.int64))

    def follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where a position of the transform lies in the last level if it is taken for one of ``symbol``."""
        for bit, ones, zeros in self.levels:
            before = ones.ones(place)
            place = np.where(symbol >> bit & 1, zeros + before, place - before)
        return place

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with ``symbol`` and go on as those from ``low`` up to ``high``."""
        found = self.follow(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        return self.offset[symbol] + found[: len(symbol)], self.offset[symbol] + found[len(symbol) :]
