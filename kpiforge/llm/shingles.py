"""Word and shingle hashes of whole texts, computed on Arrow buffers inside Spark tasks.

Words are runs of bytes other than space and the five control characters from tab to carriage
return; A to Z count as lower case. A shingle is `k` words in a row. Hashes have 64 bits and depend
on the text alone, so every task and every run gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    codes = mix((folded + np.uint64(1)) * _BASE)
    codes[_SPACE] = 0
    return codes


_CODES = _byte_codes()


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, for at least `size` places."""
    if not _powers or len(_powers[0]) < size:
        base = int(_BASE) | 1
        _powers[:] = [
            np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, np.uint64(b))]), dtype=np.uint64)
            for b in (base, pow(base, -1, 1 << 64))
        ]
    return _powers


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in a row, and each text's first position in it (plus the end).

    A null text has no words. The bytes are hashed in blocks of about a megabyte that end between
    words, so memory grows with the number of words and not with eight times the text.
    """
    end, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), end, space)
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    hashes, starts, low, last = [], [], int(ends[0]), int(ends[-1])
    while low < last:
        high = min(low + BLOCK, last)
        while high < last and not _SPACE[data[high - 1]]:  # a text ends in a space, so this stops
            gap = np.flatnonzero(_SPACE[data[high : high + BLOCK]])
            high = high + int(gap[0]) + 1 if len(gap) else min(high + BLOCK, last)
        block = data[low:high]
        edges = np.flatnonzero(np.diff(_SPACE[block], prepend=True, append=True))
        begin, end = edges[::2], edges[1::2]
        power, inverse = _power_tables(len(block))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_CODES[block] * power[: len(block)], dtype=np.uint64)])
        hashes.append(mix((sums[end] - sums[begin]) * inverse[begin]))
        starts.append(begin + low)
        low = high
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends)


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of `k` words of one text, in order; the whole text as one if it is shorter."""
    if len(words) == 0:
        return words
    width = min(k, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        total = mix(total * _BASE + words[i : len(words) - width + 1 + i])
    return total


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, bounds = word_hashes(texts)
    for low, high in zip(bounds[:-1], bounds[1:]):
        yield np.unique(shingle_hashes(words[low:high], k))
