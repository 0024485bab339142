"""Words of a text as 64-bit numbers, for operators that compare long word sequences.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return -- exactly what ``bytes.split()`` returns.
"""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_SHIFT = np.uint64(33)


def word_list(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of ``text`` as UTF-8; ``lower`` turns A-Z (only) into a-z."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = (x ^ (x >> _SHIFT)) * _MIX[0]
    x = (x ^ (x >> _SHIFT)) * _MIX[1]
    return x ^ (x >> _SHIFT)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, by start; empty if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, factor = np.zeros(n, np.uint64), np.uint64(1)
    for i in range(width):
        total += hashes[i : i + n] * factor
        factor = factor * _ODD if i < width - 1 else factor
    return scramble(total)
