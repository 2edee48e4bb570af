"""Next-word model: bit predictions from the words before, mixed anew while each text is read.

Every frequent word has a binary code, and one more code stands for all other words. The bits
of a text's codes are predicted by how common the words are, by the last word and by the last two, as
counted over the running texts of the corpus. The predictions are combined in the logistic domain by
weights that a gate picks by which contexts are known, and that follow each text while it is read.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from shoplens.llm.words import mixed

# Words of each text that are read between two changes of its weights.
STEP = 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# By gate (last word known, last two known): weights of no context, the last word and the last two at the start of a text.
START = np.array([[1.0, 0.0, 0.0], [0.5, 0.6, 0.0], [0.9, 0.0, 0.3], [0.3, 0.4, 0.5]], np.float32)


def contexts(words: np.ndarray) -> np.ndarray:
    """Hashes of the last word and of the last two, before each of a text's ``words``."""
    last = np.concatenate([np.zeros(2, np.uint64), words])[: len(words) + 1]
    return np.stack([mixed(last[1:] + np.uint64(1)), mixed(last[1:] * _FACTOR + last[:-1] + np.uint64(2))])


@dataclass
class WordCodes:
    """Codes of the words with ``hashes`` (ascending), then the one of all others: each a run of branches in a binary tree."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    signs: np.ndarray
    odds: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, others: int) -> WordCodes:
        """Shorter codes for words with higher ``counts``; ``others`` is how often any other word occurs."""
        order = np.argsort(hashes)
        weights = [*counts[order].tolist(), max(others, 1)]
        size = len(weights)
        heap = [(weight, symbol) for symbol, weight in enumerate(weights)]
        heapq.heapify(heap)
        parent, side = np.zeros(2 * size - 1, np.int64), np.zeros(2 * size - 1, np.int8)
        odds = np.zeros(2 * size - 1, np.float32)
        for node in range(size, 2 * size - 1):
            (rare, left), (common, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[left, right]], side[right] = node, 1
            odds[right] = np.log(common / rare)
            odds[left] = -odds[right]
            heapq.heappush(heap, (rare + common, node))
        symbol = at = np.arange(size)
        branches = []
        while (inner := at < 2 * size - 2).any():
            symbol, at = symbol[inner], at[inner]
            branches.append(np.stack([symbol, at]))
            at = parent[at]
        symbol, at = np.concatenate([np.empty((2, 0), np.int64), *branches], axis=1)
        at = at[np.argsort(symbol, kind="stable")]
        lengths = np.bincount(symbol, minlength=size)
        return cls(hashes[order], np.cumsum(lengths) - lengths, lengths, mixed(parent[at].astype(np.uint64)), side[at], side[at] * np.float32(0.2) - np.float32(0.1), odds[at])

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """The place of each word's code."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at, len(self.hashes))

    def spell(self, symbols: np.ndarray, before: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """How many bits each word's code has; for every bit, its branch and its slot for each context in ``before``."""
        lengths = self.lengths[symbols]
        branch = np.repeat(self.starts[symbols] - np.cumsum(lengths) + lengths, lengths)
        branch += np.arange(len(branch))
        node, shift = self.nodes.take(branch), np.uint64(65 - int(slots).bit_length())
        return lengths, branch, [(((np.repeat(keys, lengths) ^ node) * _FACTOR) >> shift).view(np.int64) for keys in before]


def count_bits(codes: WordCodes, texts: list[np.ndarray], counts: np.ndarray, step: int = 50_000) -> None:
    """Add to ``counts`` (context, slot, bit) what followed each context in ``texts``."""
    words, before = np.concatenate(texts), np.concatenate([contexts(t) for t in texts], axis=1)
    for at in range(0, len(words), step):
        _, branch, slots = codes.spell(codes.symbols(words[at : at + step]), before[:, at : at + step], counts.shape[1])
        for table, slot in zip(counts, slots):
            np.add.at(table.reshape(-1), slot * 2 + codes.bits.take(branch), np.float32(1))


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of a 1 by ``counts`` (..., bit), in steps of a tenth; 0 where nothing is known."""
    return np.clip(np.rint(10 * np.log((counts[..., 1] + 0.3) / (counts[..., 0] + 0.3))), -120, 120).astype(np.int8)


@dataclass
class NextWords:
    """The codes and the :func:`log_odds` of their bits by context and slot."""

    codes: WordCodes
    odds: np.ndarray

    def log10(self, texts: list[np.ndarray], rate: float = 1.0) -> list[np.ndarray]:
        """For each text, log10 of the chance of every word's code, given the words before it."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        text, found = np.repeat(np.arange(len(texts)), sizes), np.zeros(sizes.sum(), np.float32)
        if len(self.codes.hashes):
            step = (np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]) // STEP
            symbols, before = self.codes.symbols(np.concatenate(texts)), np.concatenate([contexts(t) for t in texts], axis=1)
            trust = np.ones((3, len(texts)), np.float32)
            # All texts are read side by side, each with its own trust in the contexts.
            for at in np.split(np.argsort(step, kind="stable"), np.cumsum(np.bincount(step))[:-1]):
                found[at] = self._read(symbols[at], before[:, at], text[at], trust, rate)
        return np.split(found, np.cumsum(sizes)[:-1])

    def _read(self, symbols: np.ndarray, before: np.ndarray, text: np.ndarray, trust: np.ndarray, rate: float) -> np.ndarray:
        """log10 of the chance of each code; changes the ``trust`` (context, text) by what the codes were."""
        lengths, branch, slots = self.codes.spell(symbols, before, self.odds.shape[1])
        starts = np.cumsum(lengths) - lengths
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        texts, begins = text[first], starts[first]
        bits = np.diff(begins, append=len(branch))
        sign = self.codes.signs.take(branch)
        last, two = (odds.take(slot) for odds, slot in zip(self.odds, slots))
        gate = (last != 0) + np.int8(2) * (two != 0)
        # Log odds of the bit that the word has, by each context.
        inputs = [w.take(gate) * values for w, values in zip(START.T, (self.codes.odds.take(branch), last * sign, two * sign))]
        odds = sum(np.repeat(t[texts], bits) * values for t, values in zip(trust, inputs))
        against = np.exp(-np.clip(odds, -9, 9))
        missed = against / (1 + against)
        for t, values in zip(trust, inputs):
            push, size = np.add.reduceat(missed * values, begins), np.add.reduceat(values * values, begins)
            t[texts] += rate * push / (size * 0.25 + 100)
        return np.add.reduceat(np.log1p(against), starts) / -np.float32(np.log(10))
