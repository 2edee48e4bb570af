"""Finding benchmark passages in documents, reworded ones included.

1. *Decompose.* Short passages of all documents are TF-IDF vectors over the words of
   the benchmark (a word counts once per passage). Each partition adds its passages, with random signs, onto the rows of a
   small matrix; the sum of these matrices has nearly the same right singular vectors as
   the passages themselves (a randomised SVD in one pass). Benchmark passages are
   decomposed with them, so directions that only they have aren't cut off.
2. *Search.* Overlapping passages of every document are compared with all benchmark
   passages by their cosine in that space.
3. *Verify.* Around each candidate, the longest common subsequence with the whole
   item must cover most of its words, and so must the one with its answer, its last sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.snapshots import ensure_checkpoint_dir

STEP = 16
PASSAGE = 2 * STEP
SKETCH_ROWS = 512
# Least part of a benchmark passage's squared length that a candidate has.
MIN_SHARE = 0.2
# Words of a text that are compared at once; bounds the memory that a very long text needs.
AT_ONCE = 1024 * STEP
# Capitals become small letters, ASCII signs become white space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str | bytes | None) -> list[bytes]:
    raw = text.encode("utf-8", "replace") if isinstance(text, str) else text or b""
    return raw.translate(_PLAIN).split()


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one bit of an integer per element of ``a``."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


@dataclass
class Item:
    item_id: int
    words: list[bytes]
    answer: list[bytes]

    @classmethod
    def of(cls, item_id: int, text: str) -> Item:
        sentences = [w for w in map(plain_words, re.split(r"[.!?\n]+", text)) if len(w) > 2]
        words = plain_words(text)
        return cls(item_id, words, sentences[-1] if sentences else words)


def _passage_starts(item: Item) -> range:
    return range(0, max(len(item.words) - STEP, 1), PASSAGE)


def _groups(items: Iterator[Item], passages: int) -> Iterator[list[Item]]:
    """``items`` with words, in groups of at most ``passages`` passages; a longer item has a group of its own."""
    group, held = [], 0
    for item in items:
        if not item.words:
            continue
        size = len(_passage_starts(item))
        if group and held + size > passages:
            yield group
            group, held = [], 0
        group.append(item)
        held += size
    if group:
        yield group


@dataclass
class Space:
    """Latent space of one group of benchmark items; ``axes`` has each of its terms' weighted place in it.

    ``local`` turns the ids of a text's words into rows of ``axes``; other words have -1. ``shares`` says how
    much of each benchmark passage a term makes up; its last row is for other words.
    """

    local: np.ndarray
    axes: np.ndarray
    passages: np.ndarray
    shares: np.ndarray
    owners: list[int]


def _word_ids(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``(doc_id, ids)``: each text's words as 32-bit ids of ``terms``, -1 for other words."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = sent.value.get
        for batch in batches:
            ids = [np.fromiter(map(find, plain_words(text), repeat(-1)), np.int32).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids})

    return docs.mapInPandas(look_up, "doc_id string, ids binary")


def _sketch(coded: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Signed sums of all passages' term counts, the passage counts of the ``size`` terms, and the number of passages."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((SKETCH_ROWS + 2, size), np.float32)
        for batch in batches:
            cells, lines = [np.empty(0, np.int64)], 0
            for raw in batch["ids"]:
                ids = np.frombuffer(raw, np.int32)
                at = np.flatnonzero(ids >= 0)
                cells.append((at // PASSAGE + lines) * size + ids[at])
                lines += -(-len(ids) // PASSAGE)
            if lines:
                cells = np.sort(np.concatenate(cells))
                passage, term = np.divmod(cells[np.diff(cells, prepend=-1) > 0], size)
                total[SKETCH_ROWS] += np.bincount(term, minlength=size)
                total[SKETCH_ROWS + 1, 0] += lines
                # A fixed seed gives the same rows and signs when a task runs again.
                draw = np.random.default_rng(lines).integers(0, 2 * SKETCH_ROWS, lines)[passage]
                np.add.at(total, (draw >> 1, term), np.where(draw & 1, 1, -1).astype(np.float32))
        for row in np.flatnonzero(total.any(axis=1)).tolist():
            yield pd.DataFrame({"row": [row], "values": [total[row].tobytes()]})

    def merge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for part in parts:
            for row, values in part.itertuples(index=False):
                sums[row] = sums.get(row, 0) + np.frombuffer(values, np.float32).astype(np.float64)
        for row, values in sums.items():
            yield pd.DataFrame({"row": [row], "values": [values.tobytes()]})

    rows = coded.select("ids").mapInPandas(add_up, "row int, values binary").repartition("row")
    total = np.zeros((SKETCH_ROWS + 2, size))
    # As many rows as the sketch has, whatever the corpus.
    for found in rows.mapInPandas(merge, "row int, values binary").collect():
        total[found["row"]] = np.frombuffer(found["values"], np.float64)
    return total[:SKETCH_ROWS], total[SKETCH_ROWS], int(total[SKETCH_ROWS + 1, 0])


def latent_space(items: list[Item], terms: dict[bytes, int], sketch: np.ndarray, passages_with: np.ndarray, count: int, rank: int) -> Space:
    """The space of ``items``, from the columns of the corpus' sketch that belong to their words."""
    own = np.array(sorted({terms[w] for item in items for w in item.words}))
    local = np.full(len(terms) + 1, -1)
    local[own] = np.arange(len(own))
    weights = np.log((count + 1) / (passages_with[own] + 1)) + 0.01
    rows, owners = [], []
    for number, item in enumerate(items):
        for start in _passage_starts(item):
            inside = local[[terms[w] for w in item.words[start : start + PASSAGE]]]
            rows.append(np.bincount(inside, minlength=len(own)) * weights)
            owners.append(number)
    wanted = np.array(rows)
    lengths = np.linalg.norm(wanted, axis=1)
    weighted = sketch[:, own] * weights
    scale = np.linalg.norm(weighted, 2) or 1.0
    _, _, axes = np.linalg.svd(np.vstack([weighted / scale, wanted / lengths[:, None]]), full_matrices=False)
    axes = axes[:rank].T
    latent = wanted @ axes
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    shares = np.vstack([(wanted**2 / (lengths**2)[:, None]).T, np.zeros(len(rows))])
    return Space(local, (axes * weights[:, None]).astype(np.float32), latent.astype(np.float32), shares.astype(np.float32), owners)


def _candidates(ids: np.ndarray, space: Space, cosine: float) -> set[tuple[int, int]]:
    """(step, item number) of the passages of a text that are close to one of an item's."""
    found = set()
    for begin in range(0, len(ids), AT_ONCE):
        part = ids[begin : begin + AT_ONCE + STEP]
        at = np.flatnonzero(part >= 0)
        if not len(at):
            continue
        first = np.flatnonzero(np.diff(at // STEP, prepend=-1))
        steps = at[first] // STEP
        halves = np.zeros((len(part) // STEP + 2, space.axes.shape[1]), np.float32)
        halves[steps] = np.add.reduceat(space.axes[part[at]], first)
        passages = halves[:-1] + halves[1:]
        lengths = np.maximum(np.linalg.norm(passages, axis=1), 1e-6)
        step, i = np.nonzero(passages @ space.passages.T >= cosine * lengths[:, None])
        # A passage that shares only common words with the item can't cover most of it.
        inside = np.pad(part, (0, 3 * STEP), constant_values=-1)[step[:, None] * STEP + np.arange(PASSAGE)]
        near = space.shares[inside, i[:, None]].sum(axis=1) >= MIN_SHARE
        found |= {(begin // STEP + a, space.owners[b]) for a, b in zip(step[near].tolist(), i[near].tolist())}
    return found


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    cosine: float = 0.4,
    covered: float = 0.6,
    rank: int = 128,
    passages_per_group: int = 250,
    passages_per_read: int = 2500,
) -> DataFrame:
    """``(doc_id, item_id, common_share, answer_share)`` for each document that holds a benchmark item.

    The shares say how much of the item and of its answer the document has, in order; both
    reach ``covered``. Each document and item appear once. Items without an id or a word match
    nothing, nor do null and empty texts. Rows that repeat an id count as one document, and
    a row without an id can be reported with a null id. The benchmark is searched in groups of
    ``passages_per_group`` passages: with many more than ``rank``, short reworded items are missed. All
    groups together read the texts once for every ``passages_per_read`` passages, which bounds what tasks hold.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    schema = "doc_id long, item_id long, common_share double, answer_share double"
    given = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    usable = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull()).select(item_col, item_text_col).distinct()
    rows = (Item.of(*row) for row in usable.orderBy(item_col, item_text_col).toLocalIterator())
    result = spark.createDataFrame([], schema)
    for items in _groups(rows, passages_per_read):
        terms = {w: i for i, w in enumerate(sorted({w for item in items for w in item.words}))}
        # Stored, as the search needs the same ids as the sketch.
        coded = _word_ids(given, terms).checkpoint(eager=True)
        sketch = _sketch(coded, len(terms))
        groups = []
        for group in _groups(iter(items), passages_per_group):
            ids = [(item.item_id, [terms[w] for w in item.words], [terms[w] for w in item.answer]) for item in group]
            groups.append((latent_space(group, terms, *sketch, rank), ids))
        result = result.unionByName(coded.mapInPandas(_search(spark.sparkContext.broadcast(groups), cosine, covered), schema))
    return result.groupBy("doc_id", "item_id").agg(F.max("common_share").alias("common_share"), F.max("answer_share").alias("answer_share"))


def _search(sent, cosine: float, covered: float):
    def matches(ids: np.ndarray, space: Space, items: list[tuple[int, list[int], list[int]]]) -> Iterator[tuple[int, float, float]]:
        best: dict[int, tuple[float, float]] = {}
        for step, number in sorted(_candidates(space.local[ids], space, cosine)):
            (_, words, answer), at = items[number], step * STEP
            near = ids[max(at - len(words), 0) : at + PASSAGE + len(words)].tolist()
            # No common subsequence is longer than the number of the item's words that are there at all.
            if sum(map(set(near).__contains__, words)) / len(words) < covered:
                continue
            shares = common_subsequence(words, near) / len(words), common_subsequence(answer, near) / len(answer)
            if min(shares) >= covered:
                best[number] = max(best.get(number, (0.0, 0.0)), shares)
        return ((items[number][0], *shares) for number, shares in best.items())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(doc_id, np.frombuffer(raw, np.int32)) for doc_id, raw in zip(batch["doc_id"], batch["ids"])]
            found = [(doc_id, *match) for doc_id, ids in texts for group in sent.value for match in matches(ids, *group)]
            frame = pd.DataFrame(found, columns=["doc_id", "item_id", "common_share", "answer_share"])
            yield frame.astype({"doc_id": "Int64"})

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    found = benchmark_matches(docs, benchmark, id_col, text_col, **settings)
    return docs.join(found.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti").select(docs.columns)
