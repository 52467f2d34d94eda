"""Hashes of words and of runs of words, for whole texts at once."""

from __future__ import annotations

import numpy as np
import xxhash


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of ordered pairs of hashes."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25) + b
    x = (x ^ (x >> np.uint64(28))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngram_hashes(words: list[bytes], width: int) -> np.ndarray:
    """The hash of each ``width`` consecutive words; none if there are fewer words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(0, len(words) - width + 1)
    found = hashes[:count]
    for i in range(1, width):
        found = mixed(found, hashes[i : i + count])
    return found
