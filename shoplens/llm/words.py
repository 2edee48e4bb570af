"""Words of a text as arrays of hashes, for operators that compare word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered for as many words as fit into ``limit``."""

    def __init__(self, limit: int = 500_000) -> None:
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * _FACTOR
    return values ^ (values >> np.uint64(29))


def sequence_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """One hash for each ``width`` neighbouring ``values``, by first position."""
    count = max(len(values) - width + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * _FACTOR + values[k : k + count]
    return mixed(total)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring ``values``, by first position."""
    reach, lowest = 1, values
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[: max(len(lowest) - step, 0)], lowest[step:])
        reach += step
    return lowest
