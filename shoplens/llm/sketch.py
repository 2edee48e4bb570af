"""Count-min sketches that tell which hashed values of a corpus may occur twice.

Every partition counts into a sketch of its own and the sketches are added up, cell by
cell, in blocks that Spark spreads over tasks. Counts stop at two. The size of the merged
bits is bounded whatever the corpus, so they can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shoplens.llm.words import mixed

BLOCK = 1 << 20
ROWS = 2
# With two rows, 256 MB of bits.
MOST_CELLS = 1 << 30


def sized_cells(values: int) -> int:
    """Cells per row for a corpus with so many values: at least eight for each, up to a bound."""
    return min(max(BLOCK, 1 << (8 * values).bit_length()), MOST_CELLS)


def _cells(values: np.ndarray, cells: int) -> list[np.ndarray]:
    """Each value's cell in every row of the sketch."""
    rows = [values, mixed(values ^ np.uint64(0x5851F42D4C957F2D))]
    return [(row % np.uint64(cells)).astype(np.int64) for row in rows]


def repeated_cells(texts: DataFrame, prepare: Callable[[], Callable[[bytes], np.ndarray]], cells: int) -> np.ndarray:
    """Per sketch row, packed bits of the cells that were counted at least twice.

    ``prepare`` runs once per partition and gives the function from a text (column
    ``text``, binary) to the values to count. A value that was counted twice always
    falls on such cells; others do so by chance.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values_of, found = prepare(), [np.empty(0, np.uint64)]
        for batch in batches:
            found += [values_of(text) for text in batch["text"] if text]
        values = np.concatenate(found)
        for row, at in enumerate(_cells(values, cells)):
            cell, n = np.unique(at, return_counts=True)
            cuts = np.searchsorted(cell, np.arange(0, cells + BLOCK, BLOCK))
            for block, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    inside = (cell[a:b] - block * BLOCK).astype("<u4")
                    yield pd.DataFrame({"row": [row], "block": [block], "seen": [inside.tobytes()], "twice": [inside[n[a:b] > 1].tobytes()]})

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for part in parts:
            for row, block, seen, twice in part.itertuples(index=False):
                total = sums.setdefault((row, block), np.zeros(BLOCK, np.uint8))
                for some in (seen, twice):
                    at = np.frombuffer(some, "<u4")
                    total[at] = np.minimum(total[at] + 1, 2)
        for (row, block), total in sums.items():
            yield pd.DataFrame({"row": [row], "block": [block], "bits": [np.packbits(total > 1, bitorder="little").tobytes()]})

    partial = texts.select("text").mapInPandas(count, "row int, block int, seen binary, twice binary")
    merged = partial.repartition("row", "block").mapInPandas(add, "row int, block int, bits binary")
    bits = np.zeros((ROWS, -(-cells // BLOCK) * BLOCK // 8), np.uint8)
    # At most MOST_CELLS bits a row, whatever the corpus.
    for found in merged.toLocalIterator():
        start = found["block"] * BLOCK // 8
        bits[found["row"], start : start + BLOCK // 8] = np.frombuffer(found["bits"], np.uint8)
    return bits


def may_repeat(values: np.ndarray, bits: np.ndarray, cells: int) -> np.ndarray:
    """Which values may have been counted twice, by the cells of :func:`repeated_cells`."""
    hit = np.ones(len(values), bool)
    for row, at in zip(bits, _cells(values, cells)):
        hit &= (row[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return hit
