"""Whitening of embedding vectors: uncorrelated components with unit variance.

Each task adds up products of centred vectors, and one small matrix (dimensions x dimensions)
reaches Spark's driver. There a Cholesky factorisation with pivots gives its triangular factor,
and Jacobi rotations make the factor's columns orthogonal. The squared lengths of the
rotated columns are the eigenvalues and their directions the components, without ever
squaring the condition of the problem again.

Vectors are whole numbers (see :func:`fixed_point`), so sums over them are exact and do not
depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Whitening(NamedTuple):
    """``sums`` per dimension over ``n`` vectors; ``components`` are columns by falling ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus the mean; its whole part is taken off exactly."""
        whole = self.sums // self.n
        return (vectors - whole) - (self.sums - whole * self.n) / self.n

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances))


def fixed_point(vector: str, scale: int, shift: int = 0) -> Column:
    """``floor(scale * entry) + shift`` of every entry; null if the vector has a null or non-finite entry."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    whole = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(whole, F.transform(entries, lambda c: F.floor(scale * c).cast("long") + shift))


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor empty and has the most common length (the larger of two)."""
    held = rows.where(F.size(vector) > 0)
    common = held.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return held.where(F.size(vector) == (common["size"] if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _sum_of(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """Sum over all batches of the matrix that ``part`` makes of each; None for no rows.

    Tasks add up what they read, then each line of the matrix is added up in one task.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = part(_matrix(batch.column(0)))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "amounts": list(total)})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, amounts in zip(batch.column(0).to_pylist(), _matrix(batch.column(1))):
                lines[line] = lines[line] + amounts if line in lines else amounts
        yield pa.RecordBatch.from_pydict({"line": pa.array(list(lines), pa.int32()), "amounts": pa.array(list(lines.values()), pa.list_(pa.int64() if kind == "long" else pa.float64()))})

    schema = f"line int, amounts array<{kind}>"
    found = rows.select(vector).mapInArrow(partial, schema).repartition("line").mapInArrow(added, schema).collect()
    return np.array([r["amounts"] for r in sorted(found)]) if found else None


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Columns ``f`` with ``f @ f.T == scatter``, largest remaining diagonal entry first.

    With its rows in pivot order the factor is triangular. It has as many columns as the matrix has rank.
    """
    left = scatter.diagonal().copy()
    least = left.max(initial=0) * len(left) * np.finfo(float).eps
    factor = np.zeros_like(scatter)
    for k in range(len(left)):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :k]
        factor[:, k] = (scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[left == 0, k] = 0  # rows of earlier pivots
        left = np.maximum(left - factor[:, k] ** 2, 0)
        left[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor times a rotation that makes its columns orthogonal (one-sided Jacobi).

    Columns are paired like teams in a tournament, so all pairs of a turn rotate at once.
    """
    columns = factor.copy()
    count = columns.shape[1]
    order = np.arange(count + count % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(order) - 1):
            first, second = order[: len(order) // 2], order[: len(order) // 2 - 1 : -1]
            real = (first < count) & (second < count)
            p, q = first[real], second[real]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            worst = max(worst, (np.abs(ab) / np.sqrt(aa * bb)).max(initial=0))
            slope = (bb - aa) / np.where(ab == 0, 1, 2 * ab)
            tangent = np.where(ab == 0, 0, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)))
            cosine = 1 / np.hypot(1, tangent)
            columns[:, p], columns[:, q] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 1e-15 * max(count, 8):
            break
    return columns


def fit(rows: DataFrame, vector: str, most: int) -> Whitening | None:
    """The ``most`` components of largest variance over all rows; fewer if the vectors span fewer. None for no rows."""
    counted = _sum_of(rows, vector, lambda v: np.vstack([v.sum(0), np.full(v.shape[1], len(v))]), "long")
    if counted is None:
        return None
    sums, n = counted[0], int(counted[1][0])
    centred = Whitening(n, sums, np.empty(0), np.empty(0), 0.0).centred

    def products(vectors: np.ndarray) -> np.ndarray:
        own = centred(vectors)
        return own.T @ own

    covariance = _sum_of(rows, vector, products, "double") / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns**2).sum(0)
    order = np.argsort(-variances, kind="stable")[:most]
    return Whitening(n, sums, columns[:, order] / np.sqrt(variances[order]), variances[order], float(np.trace(covariance)))


def identity_error(rows: DataFrame, vector: str, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened rows differs from the identity."""

    def moments(vectors: np.ndarray) -> np.ndarray:
        own = model.apply(vectors)
        return np.vstack([own.T @ own, own.sum(0)])

    *products, sums = _sum_of(rows, vector, moments, "double") / model.n
    return float(np.abs(np.array(products) - np.outer(sums, sums) - np.eye(len(sums))).max(initial=0))


def whiten(rows: DataFrame, id_col: str, vector: str, model: Whitening) -> DataFrame:
    """One row per input row and component, numbered from 1: the whitened value and the model's facts.

    ``deviation`` is the row's sum of ``(n * entry - sum)`` squared, exact, and null where it
    does not fit a 64-bit integer. Repeated rows and null ids are kept.
    """
    id_type = rows.schema[id_col].dataType.simpleString()
    count = len(model.variances)
    explained = model.variances / model.total_variance

    def deviations(vectors: np.ndarray) -> pa.Array:
        gaps = model.n * vectors - model.sums
        too_large = (gaps.astype(float) ** 2).sum(1) > 9.2e18
        return pa.array((gaps**2).sum(1), mask=too_large)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            if len(vectors):
                row = pa.array(np.repeat(np.arange(len(vectors)), count))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(row),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(vectors))),
                        deviations(vectors).take(row),
                        pa.array(model.apply(vectors).ravel()),
                        pa.array(np.tile(explained, len(vectors))),
                    ],
                    ["id", "component", "deviation", "whitened", "explained"],
                )

    schema = f"id {id_type}, component int, deviation long, whitened double, explained double"
    return rows.select(id_col, vector).mapInArrow(values, schema)
