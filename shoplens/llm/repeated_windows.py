"""Removing word windows that an earlier document already has.

Comparing every window of a corpus would shuffle all of them, and most occur once.
So a count-min sketch is filled first: every partition counts into a sketch of
its own, the sketches are added up, and since a cell may only count too much, a
window that falls on a cell below two occurs in one document only. The second pass
groups just the windows that may be repeated, exactly.

Neighbouring windows share most of their words. The sketch therefore counts one short
word sequence per window, the one with the smallest hash in it. Equal windows have equal
representatives, so nothing repeated is missed, and there are far fewer of them.

Each of these windows is then sent once, to the document that has it first. When the
texts are cut, a window that may be repeated and isn't among those that its document has
first must be in an earlier one. So the places of windows never leave their text, and a
window that very many documents share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.sketch import may_repeat, repeated_cells, sized_cells
from shoplens.llm.words import WordHashes, sequence_hashes, sliding_minimum


def _representatives(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window the smallest hash of a word sequence of half its width inside it."""
    part = (width + 1) // 2
    return sliding_minimum(sequence_hashes(hashes, part), width - part + 1)


def _representatives_of_texts(width: int) -> Callable[[bytes], np.ndarray]:
    known = WordHashes()
    return lambda text: np.unique(_representatives(known.of(text.split()), width))


def drop_repeated_windows(
    docs: DataFrame,
    width: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    cells: int | None = None,
) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` for every row of ``docs``.

    Removed is each word covered by a window of ``width`` words whose sequence also
    starts in a document with a smaller id; kept words are joined by one space.
    Windows are judged on the input. A null text has no words. A row without an id
    has no place in the order: it loses no words and takes none from others.
    Windows are compared by 64-bit hashes. The sketch has ``cells`` cells a row; by default
    their number follows the size of the texts.
    """
    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    named = given.where(F.col("doc_id").isNotNull())
    if cells is None:
        # A representative serves about four windows, and a word has about eight bytes with its space.
        cells = sized_cells((named.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 32)
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(named, lambda: _representatives_of_texts(width), cells))

    def candidates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the windows that may be repeated."""
        at = np.flatnonzero(may_repeat(_representatives(hashes, width), sketch.value, cells))
        return at, sequence_hashes(hashes, width)[at].view(np.int64)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            found = [np.unique(candidates(known.of((text or b"").split()))[1]) for text in batch["text"]]
            if found:
                yield pd.DataFrame({"window": np.concatenate(found), "doc_id": np.repeat(batch["doc_id"].to_numpy(), list(map(len, found)))})

    first = named.mapInPandas(windows, "window long, doc_id long").groupBy("window").agg(F.min("doc_id").alias("doc_id"))
    first = first.groupBy("doc_id").agg(F.collect_list("window").alias("first"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, named: pd.Series, first: pd.Series) -> pd.DataFrame:
        rows, known = [], WordHashes()
        for text, has_id, own in zip(texts, named, first):
            words = (text or b"").split()
            change = np.zeros(len(words) + 1, np.int64)
            if has_id:
                at, window = candidates(known.of(words))
                starts = at if own is None else at[~np.isin(window, own, kind="sort")]
                change[starts] += 1
                change[starts + width] -= 1
            covered = np.cumsum(change[:-1]) > 0
            kept = b" ".join([words[i] for i in np.flatnonzero(~covered).tolist()] if covered.any() else words)
            rows.append((len(words), int(covered.sum()), kept.decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    marked = given.join(first, "doc_id", "left")
    return marked.select("doc_id", cut("text", F.col("doc_id").isNotNull(), "first").alias("_cut")).select("doc_id", "_cut.*")
