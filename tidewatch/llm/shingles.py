"""Hashed word shingles of whole texts, computed for many texts at once.

Words are runs of characters other than white space, with A-Z lower-cased.  A shingle is a
sequence of ``size`` words; a text with fewer words has one shingle, all of it.  Words and
shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; a longer word is hashed whole.
PIECE = 1 << 20

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

_random = np.random.default_rng(20240229)

#: A random number for each byte; capital letters share those of small ones.
BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64)
BYTES[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]

#: Odd factors of the words of a shingle, by position.
FACTORS = _random.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each starts and ends; null counts as empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data if data is not None else b"", np.uint8), offsets.astype(np.int64)


def word_hashes(texts: pa.Array, numbers: np.ndarray = BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and the number of its text; ``numbers`` gives a random one for each byte."""
    if not len(texts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data, offsets = buffers(texts)
    at, end = int(offsets[0]), int(offsets[-1])
    hashes, places = [], []
    while at < end:
        stop = min(at + PIECE, end)
        while stop < end and IN_WORD[data[stop]]:  # a piece ends at white space
            gap = np.flatnonzero(~IN_WORD[data[stop : stop + PIECE]])
            stop = stop + int(gap[0]) if len(gap) else min(stop + PIECE, end)
        piece = data[at:stop]
        word = IN_WORD[piece]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        first = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop)] - at
        begins[first] = word[first]
        starts = np.flatnonzero(begins)
        if len(starts):
            inside = np.flatnonzero(begins[word])
            letters = numbers[piece[word]]
            lengths = np.diff(np.append(inside, len(letters)))
            position = np.arange(len(letters)) - np.repeat(inside, lengths)
            powers = np.cumprod(np.full(int(lengths.max()), STEP, np.uint64))
            hashes.append(mixed(np.add.reduceat(letters * powers[position], inside)))
            places.append(starts + at)
        at = stop
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.searchsorted(offsets, np.concatenate(places), side="right") - 1


def shingle_hashes(words: np.ndarray, text: np.ndarray, size: int = 5, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle, in order, and the number of its text.

    ``short`` adds one shingle for each text with fewer than ``size`` words.
    """
    if not len(words):
        return words, text
    total = words * FACTORS[0]
    for i in range(1, size):
        total[:-i] += np.where(text[i:] == text[:-i], words[i:] * FACTORS[i], np.uint64(0))
    whole = np.zeros(len(words), dtype=bool)
    last = max(0, len(words) - size + 1)
    whole[:last] = text[size - 1 :] == text[:last]
    if short:
        first = np.flatnonzero(np.diff(text, prepend=-1))
        whole[first] = True
    return mixed(total[whole]), text[whole]


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty without words."""
    hashes, text = shingle_hashes(*word_hashes(texts), size)
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    for start, end in zip(ends, ends[1:]):
        yield np.unique(hashes[start:end])
