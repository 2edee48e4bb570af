"""A quality classifier that stays readable: a generalised additive model with pairs.

Every feature has one lookup table over its bins and a few pairs of features have a
two-dimensional one. Tables are learned by cyclic boosting: in turn, each gets a
small step along a shallow tree over its own bins. A text's score adds up the
table entries of its bins, so what moved a score can be read from the tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words",
    "word_bytes",
    "distinct_words",
    "repeated_trigrams",
    "repeated_lines",
    "line_words",
    "symbols",
    "digits",
    "capitals",
    "shouts",
    "stops",
    "short_words",
)
SYMBOLS = b"#$%&*+/<=>@[\\]^_{|}~"
DIGITS = b"0123456789"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def features(text: str | None) -> tuple[float, ...]:
    """One number per name in ``FEATURES``, over the whole text; all 0 without a word."""
    words = text.split() if text else []
    if not words:
        return (0.0,) * len(FEATURES)
    raw = text.encode("utf-8", "replace")
    n, size = len(words), len(raw)
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    trigrams = max(n - 2, 0)
    share = lambda signs: (size - len(raw.translate(None, signs))) / size
    return (
        float(np.log1p(n)),
        size / n,
        len(set(words)) / n,
        1 - len(set(zip(words, words[1:], words[2:]))) / trigrams if trigrams else 0.0,
        1 - len(set(lines)) / len(lines),
        float(np.log1p(n / len(lines))),
        share(SYMBOLS),
        share(DIGITS),
        share(CAPITALS),
        share(b"!?"),
        share(b".,;:") * size / n,
        sum(len(w) == 1 for w in words) / n,
    )


@dataclass
class AdditiveModel:
    """Bin limits, lookup tables and the constant of a fitted model."""

    limits: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: list[np.ndarray]
    constant: float
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``values``."""
        if not self.tables:
            return np.full(len(values), _sigmoid(np.array(self.constant)))
        bins = _bins(values, self.limits)
        total = self.constant + sum(table[bins[:, i]] for i, table in enumerate(self.tables))
        if self.pairs:
            wide = _bins(values, self.coarse)
            total = total + sum(table[wide[:, a], wide[:, b]] for (a, b), table in self.pairs.items())
        return _sigmoid(total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _bins(values: np.ndarray, limits: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(limit, values[:, i], side="left") for i, limit in enumerate(limits)], axis=1)


def _limits(values: np.ndarray, count: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.linspace(0, 1, count + 1)[1:-1])) for column in values.T]


def _gain(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    return g * g / (h + ridge)


def _tree_step(g: np.ndarray, h: np.ndarray, leaves: int, ridge: float) -> np.ndarray:
    """Newton step for each bin by a tree that cuts the bins into at most ``leaves`` runs."""
    cuts = [0, len(g)]
    sum_g, sum_h = np.r_[0, np.cumsum(g)], np.r_[0, np.cumsum(h)]
    for _ in range(leaves - 1):
        best, where = 1e-9, None
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                left = _gain(sum_g[at] - sum_g[a], sum_h[at] - sum_h[a], ridge)
                right = _gain(sum_g[b] - sum_g[at], sum_h[b] - sum_h[at], ridge)
                gain = left + right - _gain(sum_g[b] - sum_g[a], sum_h[b] - sum_h[a], ridge)
                if gain.max() > best:
                    best, where = gain.max(), int(at[gain.argmax()])
        if where is None:
            break
        cuts = sorted([*cuts, where])
    step = np.empty(len(g))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = (sum_g[b] - sum_g[a]) / (sum_h[b] - sum_h[a] + ridge)
    return step


def _quadrants(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and Newton step of the best tree that cuts each of two features once."""
    best, step = 0.0, np.zeros_like(g)
    for i in range(1, g.shape[0]):
        for j in range(1, g.shape[1]):
            parts = [(slice(*a), slice(*b)) for a in ((0, i), (i, None)) for b in ((0, j), (j, None))]
            gain = sum(_gain(g[p].sum(), h[p].sum(), ridge) for p in parts) - _gain(g.sum(), h.sum(), ridge)
            if gain > best:
                best, step = gain, np.zeros_like(g)
                for p in parts:
                    step[p] = g[p].sum() / (h[p].sum() + ridge)
    return best, step


def fit(
    values: np.ndarray,
    labels: np.ndarray,
    bins: int = 32,
    pair_bins: int = 6,
    pairs: int = 4,
    rounds: int = 150,
    rate: float = 0.1,
    leaves: int = 3,
    ridge: float = 5.0,
) -> AdditiveModel:
    """Fit a model to 0/1 ``labels``. Without rows, or with one class only, it scores their smoothed mean."""
    n = len(labels)
    mean = (labels.sum() + 1) / (n + 2)
    constant = float(np.log(mean / (1 - mean)))
    if n == 0 or labels.min() == labels.max():
        return AdditiveModel([], [], [], constant)
    limits, coarse = _limits(values, bins), _limits(values, pair_bins)
    own, wide = _bins(values, limits), _bins(values, coarse)
    model = AdditiveModel(limits, coarse, [np.zeros(len(x) + 1) for x in limits], constant)
    total = np.full(n, constant)
    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            p = _sigmoid(total)
            g = np.bincount(own[:, i], labels - p, len(table))
            h = np.bincount(own[:, i], p * (1 - p), len(table))
            step = rate * _tree_step(g, h, leaves, ridge)
            table += step
            total += step[own[:, i]]

    def joint(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        key, p = wide[:, a] * shape[1] + wide[:, b], _sigmoid(total)
        cells = shape[0] * shape[1]
        return np.bincount(key, labels - p, cells).reshape(shape), np.bincount(key, p * (1 - p), cells).reshape(shape)

    strength = {(a, b): _quadrants(*joint(a, b), ridge)[0] for a, b in combinations(range(values.shape[1]), 2)}
    for a, b in sorted(strength, key=strength.get, reverse=True)[:pairs]:
        model.pairs[a, b] = np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1))
    for _ in range(rounds // 5):
        for (a, b), table in model.pairs.items():
            step = rate * _quadrants(*joint(a, b), ridge)[1]
            table += step
            total += step[wide[:, a], wide[:, b]]
    return model


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_training_rows: int = 20_000,
) -> AdditiveModel:
    """Fit to the texts of at most ``max_training_rows`` labelled documents.

    The sample is the labelled ids with the smallest hash, so it doesn't depend on
    how the rows are stored. Rows with a null id or label are left out.
    """
    given = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    chosen = given.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_training_rows)
    measure = F.pandas_udf(lambda texts: pd.Series([list(features(t)) for t in texts]), "array<double>")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    # The sample has a fixed bound, so it can be sent to every task.
    rows = texts.join(F.broadcast(chosen), "_id").select("_label", measure("_text").alias("_values")).toPandas()
    values = np.array(rows["_values"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    order = np.lexsort(values.T)
    return fit(values[order], rows["_label"].to_numpy(dtype=float)[order])


def scorer(model: AdditiveModel) -> Callable[[Column], Column]:
    """A column function from a text to its score; null and empty texts are scored too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values = np.array([features(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))
        return pd.Series(model.score(values) + np.zeros(len(texts)))

    return score
