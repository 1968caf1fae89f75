"""64-bit fingerprints of words and byte strings, computed for many texts at once.

A fingerprint is a polynomial in the bytes, each first replaced by a fixed random number, so all
windows of a buffer come from one running sum.
"""

from __future__ import annotations

import numpy as np

SEED = 20240229
BASE = 0x9E3779B97F4A7C15 | 1
BYTE_CODES = np.random.default_rng(SEED).integers(0, 1 << 64, 256, np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        def table(base: int) -> np.ndarray:
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            return np.cumprod(factors)
        _powers, _inverses = table(BASE), table(pow(BASE, -1, 1 << 64))
    return _powers[:n], _inverses[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Every output bit depends on every input bit; different inputs stay different."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def running_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial sums of all prefixes of the buffer, the empty one first."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def substrings(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte strings between ``starts`` and ``ends``."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it.

    ``at`` holds the place of each text in the buffer, and its end. Words are runs of bytes other
    than ASCII white space; none crosses from one text to the next.
    """
    inside = (data != 32) & ((data < 9) | (data > 13))
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    first = at[:-1][at[:-1] < at[1:]]
    before[first] = False
    after[first[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, at)


def word_fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                      block: int = 1 << 20) -> np.ndarray:
    """Fingerprints of the words between ``starts`` and ``ends``, about ``block`` bytes at a time.

    Running sums take many times the memory of the bytes, so long buffers are not summed as a whole.
    """
    found = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + block, "right")))
        first = starts[i]
        found[i:j] = substrings(running_sums(data[first:ends[j - 1]]), starts[i:j] - first, ends[i:j] - first)
        i = j
    return found


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of every ``length`` consecutive words of the sequence, texts not regarded."""
    n = max(len(words) - length + 1, 0)
    found = np.zeros(n, np.uint64)
    for k in range(length):
        found = found * np.uint64(BASE) + words[k:k + n]
    return mixed(found)


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of every ``length`` consecutive values."""
    reach = 1
    while 2 * reach <= length:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = length - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values
