"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits; near copies differ in a few of them. To
find all fingerprints within ``max_distance`` bits without comparing every pair,
the 64 bits are cut into segments. If two fingerprints differ in at most d bits
and there are s segments, some segment differs in at most ``d // s`` bits. So each
fingerprint looks up every value within that small distance of each of its
segments, and complete distances are checked on what the lookups return.

Exact copies share a fingerprint and are folded into one entry first, so a group
of copies costs one entry however large it is.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.components import components_of_links

SEED = 42
BITS = 64
# Shingles whose bits are summed at once; bounds the memory that a very long text needs.
CHUNK = 65_536


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the lower-cased (A-Z) words of ``text``; 0 if it has none.

    A text with fewer than ``shingle_words`` words has one shingle, its whole word sequence.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    stops = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    begins = (stops - lengths)[: len(words) - width + 1].tolist()
    ends = stops[width - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), CHUNK):
        part = zip(begins[at : at + CHUNK], ends[at : at + CHUNK])
        digests = b"".join([xxhash.xxh64_digest(joined[i:j], SEED) for i, j in part])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs``; null and empty texts have the fingerprint 0."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    # bytes.split() cuts at the six ASCII white-space characters only.
    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col).cast("binary")).alias("bits"))


def _segments(count: int) -> list[tuple[int, int]]:
    """(shift, width) of each segment, together covering all bits."""
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _keyed(segment: int, value: Column) -> Column:
    return F.struct(F.lit(segment).alias("segment"), value.cast("long").alias("value"))


def close_fingerprints(entries: DataFrame, max_distance: int = 4, segments: int = 3) -> DataFrame:
    """Pairs ``(bits, other)`` of different fingerprints at most ``max_distance`` bits apart, each once.

    ``entries`` holds distinct fingerprints in ``bits``. ``segments`` trades lookups
    against the size of the looked-up groups: fewer, wider segments suit larger tables.
    """
    keys, lookups = [], []
    for number, (shift, width) in enumerate(_segments(segments)):
        value = F.shiftrightunsigned("bits", shift).bitwiseAND(F.lit((1 << width) - 1))
        keys.append(_keyed(number, value))
        for size in range(max_distance // segments + 1):
            for flipped in combinations(range(width), size):
                lookups.append(_keyed(number, value.bitwiseXOR(F.lit(sum(1 << bit for bit in flipped)))))
    table = entries.select(F.col("bits").alias("other"), F.inline(F.array(*keys)))
    probes = entries.select("bits", F.inline(F.array(*lookups)))
    verified = (F.col("bits") < F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_distance)
    a, b = probes.alias("a"), table.alias("b")
    same = (F.col("a.segment") == F.col("b.segment")) & (F.col("a.value") == F.col("b.value"))
    return a.join(b, same & verified).select("bits", "other").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int = 3,
) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row of ``docs``.

    Fingerprints link at ``max_distance`` or fewer differing bits, and
    ``component_id`` is the smallest id reachable over links. Rows without an id
    keep a null id and take part in links; a component without any id has a
    null ``component_id``. Repeated rows come back as often as they came in.
    """
    # Written out once: the texts are read and hashed a single time.
    found = fingerprints(docs, id_col, text_col, shingle_words).checkpoint(eager=True)
    entries = found.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = components_of_links(close_fingerprints(entries.select("bits"), max_distance, segments), "bits", "other", "bits")
    entries = entries.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = entries.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = entries.join(smallest, "component").select("bits", "component_id")
    return found.join(labels, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with the smallest id of each near-duplicate group, all columns kept.

    Rows that repeat an id count as one document and leave one row. A row
    without an id can't stand for a group, so all such rows stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **settings)
    later = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(id_col)).distinct()
    named = docs.where(F.col(id_col).isNotNull()).join(later, id_col, "left_anti").dropDuplicates([id_col])
    return named.select(docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
