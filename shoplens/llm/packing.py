"""Packing documents into few fixed-length training sequences by their length histogram.

Best-fit-decreasing packing only looks at lengths, and there are at most
``capacity`` different lengths. So the plan is made over *counts*: groups of
equally filled sequences take groups of equally long pieces. Its size depends on
``capacity`` alone, never on the number of documents. Each piece then takes the
planned slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import bpe
from shoplens.sources.snapshots import ensure_checkpoint_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, part_rank long"


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of at most ``capacity`` token ids of every document, each closed by ``end_id``.

    Only longer documents are cut, so that all pieces but the first are full. A
    null text counts as empty and has the closing id alone. ``ids_crc32``
    is the checksum of the piece's ids as little-endian 32-bit integers; ``part`` and
    ``part_rank`` number the pieces of one length within a partition.
    """
    sent = docs.sparkSession.sparkContext.broadcast(bpe.read_vocabulary(tokenizer_path))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, seen, part = bpe.load(sent.value), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = array("I", encoding.encode_ordinary(text or ""))
                ids.append(end_id)
                view = memoryview(ids.tobytes())
                stop = len(ids) % capacity or min(capacity, len(ids))
                start = piece = 0
                while start < len(ids):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(view[4 * start : 4 * stop]), part, seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})

    # As a nullable integer, an id keeps all its digits beside null ids.
    given = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return given.mapInPandas(cut, PIECES)


def plan_slots(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit-decreasing over a length histogram.

    Each row places ``sequences * each`` pieces of ``length``, from rank
    ``from_rank`` on: ``each`` neighbouring ranks share a sequence, the first of which
    is ``sequence`` and holds them from ``offset`` on.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    # By free room: runs (first sequence, number of sequences) that are filled alike.
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms: list[int] = []
    used = 0

    def put_back(room: int, first: int, number: int) -> None:
        if number and room:
            if not runs[room]:
                insort(rooms, room)
            runs[room].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = runs[room].pop()
                if not runs[room]:
                    rooms.pop(at)
            else:
                room, first, number = capacity, used, -(-left // (capacity // length))
                used += number
            each = min(room // length, left)
            taken = min(number, left // each)
            rows.append((length, rank, each, first, capacity - room))
            put_back(room - each * length, first, taken)
            put_back(room, first + taken, number - taken)
            rank, left = rank + taken * each, left - taken * each
    return pd.DataFrame(rows, columns=["length", "from_rank", "each", "sequence", "offset"])


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` of :func:`token_pieces` with their ``sequence_id`` and ``offset`` in it.

    Sequences are filled without gaps from offset 0. An empty input gives an
    empty result.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    # Ranks must not change between the count and the placement, so pieces are written out once.
    pieces = pieces.checkpoint(eager=True)
    per_part = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_rank"))
    histogram = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_slots(histogram, capacity).sort_values(["length", "from_rank"]).astype("int64")
    keys = list(zip(plan["length"], plan["from_rank"]))
    begins = {length: bisect_left(keys, (length, 0)) for length in histogram}
    ends = {length: bisect_left(keys, (length + 1, 0)) for length in histogram}
    ranks, each, sequence, offset = (plan[c].to_numpy() for c in ("from_rank", "each", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = np.zeros(len(length), np.int64)
        for value, places in length.groupby(length).indices.items():
            low, high = begins[value], ends[value]
            row[places] = low + np.searchsorted(ranks[low:high], rank.to_numpy()[places], side="right") - 1
        beyond = rank.to_numpy() - ranks[row]
        return pd.DataFrame(
            {"sequence_id": sequence[row] + beyond // each[row], "offset": offset[row] + beyond % each[row] * length.to_numpy()}
        )

    ranked = pieces.join(firsts, ["length", "part"]).withColumn("slot", slot("length", F.col("first_rank") + F.col("part_rank")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset")
