"""Spelling model: bit predictions from several hashed contexts, mixed logistically.

A word is spelled bit by bit. For every bit, each context (the last one, two, three or five
bytes of the word) looks up how often the bit was set there. The predictions are
combined in the logistic domain by weights that a gate picks by how much evidence the
longest context has, and a last table corrects the mix where it is steadily off.
Contexts live in tables of a fixed size, so the model can be sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ORDERS = (1, 2, 3, 5)
SLOTS = 1 << 18
GATES = 8
BUCKETS = 24
END = b" "
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Spelled:
    """All bits of some words: the slot of each context, the bit itself and the word it belongs to."""

    slots: np.ndarray
    bits: np.ndarray
    word: np.ndarray


def spell(words: list[bytes]) -> Spelled:
    """Words are closed by a space, which no word has, so spellings of different words never share all bits."""
    text = np.frombuffer(END.join(words) + END, np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), lengths)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    context, contexts = np.zeros(len(text), np.uint64), []
    for back in range(1, max(ORDERS) + 1):
        earlier = np.where(inside >= back, np.concatenate([np.zeros(back, np.uint8), text])[: len(text)].astype(np.uint64) + np.uint64(1), np.uint64(0))
        context = (context + earlier) * _FACTOR
        if back in ORDERS:
            contexts.append(context ^ (context >> np.uint64(31)))
    bits = np.unpackbits(text).reshape(-1, 8)
    node, slots = np.ones(len(text), np.uint64), np.empty((len(ORDERS), len(text), 8), np.int64)
    for at in range(8):
        for k, known in enumerate(contexts):
            slots[k, :, at] = ((known + node) * _FACTOR) >> np.uint64(64 - 18)
        node = node * np.uint64(2) + bits[:, at]
    return Spelled(slots.reshape(len(ORDERS), -1), bits.ravel().astype(np.int64), np.repeat(word, 8))


def count_bits(words: list[bytes]) -> np.ndarray:
    """How often each slot of each context saw a 0 and a 1, as (context, slot, bit)."""
    spelled = spell(words)
    rows = [np.bincount(slots * 2 + spelled.bits, minlength=2 * SLOTS) for slots in spelled.slots]
    return np.array(rows, np.float32).reshape(len(ORDERS), SLOTS, 2)


@dataclass
class Evidence:
    """For each slot and bit, what a context predicts (log odds of a 1) and the gate of the longest context."""

    odds: np.ndarray
    gates: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, own: int = 0) -> Evidence:
        """``own`` is how often the word itself is part of ``counts``; it is left out for the bit that the word has."""
        left = np.maximum(counts[:, :, None, :] - own * np.eye(2, dtype=np.float32), 0)
        odds = np.log((left[..., 1] + 0.05) / (left[..., 0] + 0.05)).reshape(len(ORDERS), -1)
        gates = np.minimum(np.log2(left[-1].sum(axis=-1) + 1), GATES - 1).ravel()
        return cls(odds.astype(np.float32), gates.astype(np.int8))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


@dataclass
class Mixer:
    """Weights per gate and context, and the correction table per gate and bucket of the mix."""

    weights: np.ndarray
    seen: np.ndarray

    @classmethod
    def fresh(cls) -> Mixer:
        return cls(np.full((GATES, len(ORDERS)), 0.4), np.zeros((GATES, BUCKETS, 2)))

    def _inputs(self, evidence: Evidence, spelled: Spelled) -> tuple[np.ndarray, np.ndarray]:
        cells = spelled.slots * 2 + spelled.bits
        return np.stack([odds[at] for odds, at in zip(evidence.odds, cells)]), evidence.gates[cells[-1]].astype(np.int64)

    def _mix(self, stretched: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = np.clip(sum(w[gate] * values for w, values in zip(self.weights.T, stretched)), -11.9, 11.9)
        return _sigmoid(mixed), ((mixed + 12) * BUCKETS / 24).astype(np.int64)

    def learn(self, evidence: Evidence, words: list[bytes], rate: float = 0.3) -> None:
        """One online step on ``words``, which ``evidence`` leaves out."""
        spelled = spell(words)
        stretched, gate = self._inputs(evidence, spelled)
        chance, bucket = self._mix(stretched, gate)
        cells = (gate * BUCKETS + bucket) * 2 + spelled.bits
        self.seen += np.bincount(cells, minlength=self.seen.size).reshape(self.seen.shape)
        for k, values in enumerate(stretched):
            push = np.bincount(gate, (spelled.bits - chance) * values, GATES)
            self.weights[:, k] += rate * push / (np.bincount(gate, values**2 * 0.25, GATES) + 100)

    def log10(self, evidence: Evidence, words: list[bytes]) -> np.ndarray:
        """log10 of the probability of each word's spelling."""
        if not words:
            return np.empty(0)
        spelled = spell(words)
        stretched, gate = self._inputs(evidence, spelled)
        chance, bucket = self._mix(stretched, gate)
        zeros, ones = self.seen[gate, bucket, 0], self.seen[gate, bucket, 1]
        # The mix counts as 50 observations beside those of the correction table.
        chance = np.clip((ones + 50 * chance) / (zeros + ones + 50), 1e-6, 1 - 1e-6)
        return np.bincount(spelled.word, np.log10(np.where(spelled.bits == 1, chance, 1 - chance)), len(words))
