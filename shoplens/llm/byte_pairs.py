"""Byte-level BPE encoding and decoding whose work hardly grows with the length of a word.

A word's tokens form a linked list. Each merge rank has a bucket with the places where a pair
of that rank begins, and a two-level bitmap tells which buckets are in use. The lowest set bit
names the next merge, so no step searches the word. A merge leaves outdated entries behind
in the buckets; they are skipped when their turn comes. Text without spaces, such as long
lines of Chinese or of one repeated sign, is one very long word to this kind of tokenizer.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm.bpe import SPLIT

# Ranks that share one word of the bitmap's lower level.
_WIDTH = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file with one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def merge(word: bytes, ranks: dict[bytes, int], longest: int) -> list[int]:
    """Token ids of one word: the pair of lowest rank merges first, the leftmost of several.

    ``longest`` is the length of the longest token. Every single byte must have a rank.
    """
    if word in ranks:
        return [ranks[word]]
    size, find = len(word), ranks.get
    after = list(range(1, size + 2))  # where the token that begins here ends
    before = list(range(-1, size))  # where the token to the left begins
    waiting: list[int | None] = [None] * size  # rank of the pair that begins here
    buckets: dict[int, list[int]] = {}  # by rank: places in a heap, leftmost first
    upper, lower = 0, {}  # bitmap of the ranks in use: one bit for each word of the lower level

    def put(rank: int, start: int) -> None:
        nonlocal upper
        if rank in buckets:
            heappush(buckets[rank], start)
            return
        buckets[rank] = [start]
        part = rank // _WIDTH
        lower[part] = lower.get(part, 0) | 1 << rank % _WIDTH
        upper |= 1 << part

    for start in range(size - 1):
        rank = waiting[start] = find(word[start : start + 2])
        if rank is not None:
            put(rank, start)
    while upper:
        part = (upper & -upper).bit_length() - 1
        bits = lower[part]
        rank = part * _WIDTH + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        start = heappop(bucket)
        if not bucket:
            del buckets[rank]
            lower[part] = bits = bits & bits - 1
            if not bits:
                upper &= upper - 1
        if waiting[start] != rank:
            continue
        middle = after[start]
        end = after[start] = after[middle]
        waiting[middle] = None
        before[end] = start
        right = after[end]
        rank = waiting[start] = find(word[start:right]) if right <= size and right - start <= longest else None
        if rank is not None:
            put(rank, start)
        if start:
            left = before[start]
            rank = waiting[left] = find(word[left:end]) if end - left <= longest else None
            if rank is not None:
                put(rank, left)
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : after[start]]])
        start = after[start]
    return ids


class WordIds(dict):
    """Ids of words as 32-bit integers, remembered while all words together have at most ``limit`` characters."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 20_000_000) -> None:
        super().__init__()
        self.ranks, self.longest = ranks, max(map(len, ranks))
        self.limit, self.held = limit, 0

    def __missing__(self, word: str) -> bytes:
        ids = array("i", merge(word.encode(), self.ranks, self.longest)).tobytes()
        self.held += len(word)
        if self.held > self.limit:
            self.clear()
            self.held = len(word)
        self[word] = ids
        return ids


def encoder(ranks: dict[bytes, int], split: str = SPLIT) -> Callable[[str], Column]:
    """A function from a text column to its token ids (``array<int>``); null and empty texts have none.

    Matches of ``split`` are encoded separately. Strings of special tokens are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, ids_of = regex.compile(split).findall, WordIds(ranks).__getitem__
        for texts in batches:
            ids = [b"".join(map(ids_of, words(text.as_py() or ""))) for text in texts]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encode


def decoder(ranks: dict[bytes, int]) -> Callable[[str], Column]:
    """A function from a column of token ids to the bytes that they stand for; null has none."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_of = {rank: token for token, rank in ranks.items()}.__getitem__
        for lists in batches:
            lists = lists.fill_null([])
            ids, ends = lists.values.to_numpy(), lists.offsets.to_pylist()
            yield pa.array([b"".join(map(token_of, ids[a:b].tolist())) for a, b in pairwise(ends)], pa.binary())

    return decode
