"""Removing long byte strings that occur more than once, with a sparse suffix array.

A suffix array finds repeats because equal strings become neighbours once all suffixes
are sorted. Sorting every suffix of a corpus isn't feasible, and isn't needed: a
repeated string of ``length`` bytes holds a *marked* position, chosen by content alone
(the smallest hash of the short strings in it), at the same place in each copy. So only
suffixes at marked positions are sorted, each with the bytes before it.

1. A sketch finds the short strings at marked positions that occur once; they need
   no sorting. Equal fragments are folded into one before they are sorted.
2. Spark samples splitters and range-partitions the suffixes by their leading bytes.
   Suffixes with equal leading bytes share a partition, so no repeat crosses a boundary.
3. Each partition sorts its suffixes, and the reversed bytes before them, by multikey
   quicksort. Two copies of a string that starts d bytes before the mark agree in
   d bytes to the left and ``length - d`` to the right, which the common prefix
   lengths of sorted neighbours tell for all suffixes at once.
4. Leading bytes that very many different fragments share would fill one partition. The
   strings in such fragments are counted by 128-bit hashes instead, over all tasks.

The sketch grows with the corpus up to a fixed size. Beyond it more fragments are sorted, which
only costs time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.sketch import may_repeat, repeated_cells, sized_cells
from shoplens.llm.words import mixed, sliding_minimum
from shoplens.sources.snapshots import ensure_checkpoint_dir

_BASE = 0x9E3779B97F4A7C15
# Positions have 24 bits in the sort key of marks; longer texts are read in overlapping parts.
_PART = 1 << 23


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(count, base, np.uint64)
        factors[:1] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


class Marks:
    """Marked positions of texts, for strings of ``length`` bytes marked by ``lead`` bytes."""

    def __init__(self, length: int, lead: int) -> None:
        self.length, self.lead = length, lead
        self.powers = _powers(1 << 16)

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Marks with the first and last start of the strings that they stand for, and their hashes."""
        found = [self._part(text, at) for at in range(0, max(len(text) - self.length + 1, 0), _PART)]
        return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)

    def _part(self, text: bytes, at: int) -> tuple[np.ndarray, ...]:
        values = np.frombuffer(text, np.uint8, min(len(text) - at, _PART + self.length - 1), at).astype(np.uint64)
        if len(values) >= len(self.powers[0]):
            self.powers = _powers(2 * len(values))
        up, down = self.powers
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((values + np.uint64(1)) * up[: len(values)], dtype=np.uint64)])
        hashes = mixed((total[self.lead :] - total[: -self.lead]) * down[: len(total) - self.lead])
        low = np.uint64((1 << 24) - 1)
        marked = (sliding_minimum((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), self.length - self.lead + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.diff(marked, prepend=-1))
        last = np.r_[first[1:], len(marked)] - 1
        return marked[first] + at, first + at, last + at, hashes[marked[first]]


def sorted_with_common_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``words`` (big-endian 8-byte words) and each row's common bytes with the row before it.

    Multikey quicksort, level by level: rows are split by one word, and only those that
    are equal so far are split by the next.
    """
    count, depth = words.shape
    order, common = np.arange(count), np.full(count, 8 * depth)
    fresh = np.zeros(count, bool)
    fresh[:1] = True
    common[:1] = 0
    for level in range(depth):
        tied = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))
        if not len(tied):
            break
        group, rows = np.cumsum(fresh)[tied], order[tied]
        keys = words[rows, level]
        moved = np.lexsort((keys, group))
        order[tied], keys = rows[moved], keys[moved]
        differ = keys[1:] ^ keys[:-1]
        new = 1 + np.flatnonzero((group[1:] == group[:-1]) & (differ != 0))
        top = np.frexp(differ[new - 1].astype(np.float64))[1]
        # Rounding up to the next power of two would name a bit too high.
        top -= (differ[new - 1] >> np.minimum(top - 1, 63).astype(np.uint64)) == 0
        common[tied[new]] = 8 * level + (64 - top) // 8
        fresh[tied[new]] = True
    return order, common


def _as_words(parts: list[bytes], width: int) -> np.ndarray:
    width = -(-width // 8) * 8
    return np.frombuffer(b"".join([p.ljust(width, b"\0") for p in parts]), ">u8").reshape(len(parts), width // 8).astype(np.uint64)


def repeated_starts(fragments: list[bytes], marks: np.ndarray, starts: np.ndarray, length: int, lead: int) -> list[np.ndarray]:
    """For each fragment, which of its first ``starts`` strings of ``length`` bytes occur in another fragment too.

    ``marks`` has the place of the mark in each fragment; only strings at the same
    distance from it are compared, which equal strings always are.
    """
    count = len(fragments)
    classes = []
    after = [f[m : m + length] for f, m in zip(fragments, marks)]
    before = [f[:m][::-1] for f, m in zip(fragments, marks)]
    for parts, width in ((after, length), (before, length - lead)):
        order, common = sorted_with_common_prefixes(_as_words(parts, max(width, 8)))
        place = np.empty(count, np.int64)
        place[order] = np.arange(count)
        classes.append((place, common))
    (right, right_common), (left, left_common) = classes
    found = [np.zeros(n, bool) for n in starts]
    for distance in range(length - lead + 1):
        rows = np.flatnonzero((marks >= distance) & (marks - distance < starts))
        if len(rows) < 2:
            continue
        same_right = np.cumsum(right_common < length - distance)[right[rows]]
        same_left = np.cumsum(left_common < distance)[left[rows]]
        _, inverse, n = np.unique(same_right * (count + 1) + same_left, return_inverse=True, return_counts=True)
        for row in rows[n[inverse] > 1].tolist():
            found[row][marks[row] - distance] = True
    return found


def _runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Bytes covered by the strings that begin at ``starts`` (ascending), as (begin, end)."""
    if not len(starts):
        return []
    cut = 1 + np.flatnonzero(np.diff(starts) > length)
    return [(int(part[0]), int(part[-1]) + length) for part in np.split(starts, cut)]


def _counted_repeats(fragments: DataFrame, length: int) -> DataFrame:
    """``(fragment, copies, runs)`` for ``fragments`` with strings of ``length`` bytes that occur more than once among them."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A fragment has a few hundred strings, so a slice of the batch is read at a time.
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                rows = [
                    (xxhash.xxh3_128_digest(text[k : k + length]), fragment, k, copies)
                    for fragment, copies, starts, text in zip(part["fragment"], part["copies"], part["starts"], part["bytes"])
                    for k in range(starts)
                ]
                yield pd.DataFrame(rows, columns=["string", "fragment", "start", "copies"])

    @F.pandas_udf("array<struct<begin:int,end:int>>")
    def runs(starts: pd.Series) -> pd.Series:
        return pd.Series([[{"begin": a, "end": b} for a, b in _runs(np.sort(some), length)] for some in starts], dtype=object)

    found = fragments.select("fragment", "copies", "starts", "bytes").mapInPandas(strings, "string binary, fragment binary, start int, copies long")
    repeated = found.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1")
    hits = found.join(repeated, "string", "left_semi").groupBy("fragment").agg(F.max("copies").alias("copies"), F.collect_list("start").alias("starts"))
    return hits.select("fragment", "copies", runs("starts").alias("runs"))


def _common_runs(places: DataFrame, repeats: DataFrame, common: list) -> tuple[DataFrame, DataFrame]:
    """Runs of the fragments in ``common``, one row per different text, and ``(text_key, start, runs)`` for all others.

    A fragment that a large part of the texts share would make a row for each of them in a join. The few of
    this kind go to where the places are read instead.
    """
    sent = places.sparkSession.sparkContext.broadcast(([row["fragment"] for row in common], [row["runs"] for row in common]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments, runs = sent.value
        fragments = pa.array(fragments, pa.binary())
        for batch in batches:
            held = batch["places"]
            known = pc.index_in(pc.struct_field(held.flatten(), "fragment"), fragments)
            at = np.flatnonzero(known.is_valid())
            starts = pc.struct_field(held.flatten(), "start").to_numpy()[at].tolist()
            found: dict[int, list[dict]] = {}
            for text, which, start in zip(pc.list_parent_indices(held).to_numpy()[at].tolist(), known.take(pa.array(at)).to_pylist(), starts):
                found.setdefault(text, []).extend({"begin": start + begin, "end": start + end} for begin, end in runs[which])
            keys = batch["text_key"].take(pa.array(list(found), pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, pa.array(list(found.values()), pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()})))], ["text_key", "runs"])

    inside = places.mapInArrow(look_up, "text_key long, runs array<struct<begin:long,end:long>>").distinct()
    names = F.broadcast(places.sparkSession.createDataFrame([(row["fragment"],) for row in common], "fragment binary"))
    each = places.select("text_key", F.inline("places")).drop("lead").join(names, "fragment", "left_anti")
    # Copies of a text have the same fragments at the same places; one of each is enough.
    return inside, each.distinct().join(repeats, "fragment").select("text_key", "start", "runs")


def marked_texts(docs: DataFrame, length: int, lead: int, text_col: str, cells: int | None, crowd: int, common: int) -> DataFrame:
    """Every row of ``docs`` as ``row`` (without its text), ``text`` (as bytes), and the ``begins`` and ``ends`` of repeats.

    Repeats may overlap, are in ascending order, and null where a text has none. At most
    ``crowd`` fragments with the same leading bytes are sorted together. Fragments with more than
    one in ``common`` of all places, which are fewer than ``common``, are kept out of joins.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    raw = F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text")
    # Rows with equal texts lose the same bytes, so texts rather than ids are followed.
    given = docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("row"), raw)
    given = given.withColumn("text_key", F.xxhash64("text", F.crc32("text")))
    if cells is None:
        # Of the positions in a string of this length, about two are marked.
        cells = sized_cells(2 * (given.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (length - lead + 2))

    def hashes() -> Callable[[bytes], np.ndarray]:
        marks = Marks(length, lead)
        return lambda text: marks.of(text)[3]

    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(given, hashes, cells))

    def fragments_of(marks: Marks, text: bytes) -> Iterator[tuple[bytes, int, int, int, int]]:
        """Digest, leading bytes' hash, begin, mark and last start of each fragment that may have a repeat."""
        mark, first, last, value = marks.of(text)
        some = may_repeat(value, sketch.value, cells)
        for m, a, b, leading in zip(mark[some].tolist(), first[some].tolist(), last[some].tolist(), value[some].view(np.int64).tolist()):
            yield xxhash.xxh3_128_digest(text[a : b + length], m - a), leading, a, m, b

    def places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Marks(length, lead)

        def packed(keys: list[int], ends: list[int], rows: list[tuple]) -> pa.RecordBatch:
            digests, leads, starts = zip(*rows)
            columns = {"fragment": pa.array(digests, pa.binary()), "lead": pa.array(leads, pa.int64()), "start": pa.array(starts, pa.int64())}
            places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns)))
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), places], ["text_key", "places"])

        for batch in batches:
            keys, ends, rows = [], [0], []
            for text_key, text in zip(batch["text_key"].to_pylist(), batch["text"]):
                rows += [found[:3] for found in fragments_of(marks, text.as_py())]
                if len(rows) > ends[-1]:
                    keys.append(text_key)
                    ends.append(len(rows))
                if len(rows) > 20_000:
                    yield packed(keys, ends, rows)
                    keys, ends, rows = [], [0], []
            if rows:
                yield packed(keys, ends, rows)

    def contents_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = Marks(length, lead)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                rows += [(digest, leading, m - a, b - a + 1, text[a : b + length]) for digest, leading, a, m, b in fragments_of(marks, text)]
                if len(rows) > 20_000:
                    yield pd.DataFrame(rows)
                    rows = []
            if rows:
                yield pd.DataFrame(rows)

    # One row per text, stored: read for crowds, for common fragments and for all others.
    places = given.select("text_key", "text").mapInArrow(places_of, "text_key long, places array<struct<fragment:binary,lead:long,start:long>>")
    places = places.checkpoint(eager=True)
    what = given.select("text").mapInPandas(contents_of, "fragment binary, lead long, mark int, starts int, bytes binary")
    # One row for each different fragment, combined before the shuffle.
    different = what.groupBy("fragment").agg(F.count("*").alias("copies"), F.first(F.struct("lead", "mark", "starts", "bytes")).alias("f"))
    different = different.select("fragment", "copies", "f.*")
    # Each of them stands for more than ``crowd`` fragments, so they are few.
    leads = places.select(F.inline("places")).select("fragment", "lead").distinct().groupBy("lead").count()
    crowded = leads.where(F.col("count") > crowd).select("lead").collect()
    crowded = F.broadcast(docs.sparkSession.createDataFrame(crowded, "lead long")) if crowded else None

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["fragment", "copies", "mark", "starts", "bytes"]), *batches])
        if not len(rows):
            return
        marks, starts = rows["mark"].to_numpy(np.int64), rows["starts"].to_numpy(np.int64)
        found = repeated_starts(rows["bytes"].tolist(), marks, starts, length, lead)
        runs = [
            [{"begin": a, "end": b} for a, b in _runs(np.arange(n) if copies > 1 else np.flatnonzero(hit), length)]
            for copies, n, hit in zip(rows["copies"], starts, found)
        ]
        yield pd.DataFrame({"fragment": rows["fragment"].to_numpy(), "copies": rows["copies"].to_numpy(), "runs": runs})

    sortable = different.join(crowded, "lead", "left_anti") if crowded is not None else different
    sortable = sortable.withColumn("leading", F.expr(f"substring(bytes, mark + 1, {lead})"))
    ranged = sortable.repartitionByRange("leading").drop("leading", "lead")
    repeats = ranged.mapInPandas(sort, "fragment binary, copies long, runs array<struct<begin:int,end:int>>").where(F.size("runs") > 0)
    if crowded is not None:
        repeats = repeats.unionByName(_counted_repeats(different.join(crowded, "lead", "left_semi"), length))
    repeats = repeats.checkpoint(eager=True)
    total = places.agg(F.sum(F.size("places"))).first()[0] or 0
    frequent = repeats.where(F.col("copies") * common > total).select("fragment", "runs").collect()
    inside, others = _common_runs(places, repeats.drop("copies"), frequent)
    shifted = F.transform("runs", lambda run: F.struct((run["begin"] + F.col("start")).alias("begin"), (run["end"] + F.col("start")).alias("end")))
    removed = (
        inside.unionByName(others.select("text_key", shifted.alias("runs")))
        .groupBy("text_key")
        .agg(F.sort_array(F.flatten(F.collect_list("runs"))).alias("runs"))
        .select("text_key", F.col("runs.begin").alias("begins"), F.col("runs.end").alias("ends"))
    )
    return given.join(removed, "text_key", "left").drop("text_key")


def _cut(text: bytes, begins: list[int] | None, ends: list[int] | None) -> tuple[int, bytes]:
    """Number of separate runs that are cut out of ``text``, and the bytes that stay."""
    kept, at, spans = [], 0, 0
    for begin, end in zip(begins, ends) if begins is not None else ():
        if begin > at or not spans:
            kept.append(text[at:begin])
            spans += 1
        at = max(at, end)
    return spans, b"".join([*kept, text[at:]])


def drop_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    lead: int = 100,
    text_col: str = "text",
    id_col: str = "doc_id",
    cells: int | None = None,
    crowd: int = 50_000,
    common: int = 10_000,
) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    Removed is each byte covered by a string of ``length`` bytes that also starts anywhere
    else in the corpus, the same text included. Strings are judged on the input and never
    cross texts. ``kept`` has the remaining bytes, ``n_spans`` counts the removed runs. A
    null text counts as empty; ids may be null or repeated.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        found = [(len(text), *_cut(text, a, b)) for text, a, b in zip(texts, begins, ends)]
        rows = [(size, size - len(kept), spans, kept) for size, spans, kept in found]
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    marked = marked_texts(docs, length, lead, text_col, cells, crowd, common)
    return marked.select(F.col("row")[id_col].alias("doc_id"), cut("text", "begins", "ends").alias("_cut")).select("doc_id", "_cut.*")


def without_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    lead: int = 100,
    text_col: str = "text",
    cells: int | None = None,
    crowd: int = 50_000,
    common: int = 10_000,
) -> DataFrame:
    """``docs`` with the same columns and rows, its texts without what :func:`drop_repeated_bytes` removes.

    A character that a cut goes through is left out. Null texts become empty.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, a, b)[1].decode("utf-8", "ignore") for t, a, b in zip(texts, begins, ends)], dtype=object)

    text = cut("text", "begins", "ends").alias(text_col)
    return marked_texts(docs, length, lead, text_col, cells, crowd, common).select(*[text if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
