"""Exact search for similar sets without comparing all of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.numbering import numbered
from shoplens.sources.snapshots import ensure_checkpoint_dir

# Members by which sets meet, and how many members more than a similar set must share they may have for that:
# the combinations of more members would outgrow the sets.
MEETINGS = {3: 4, 2: 12}


def _spare(n: Column, percent: int) -> Column:
    """How many of ``n`` members a similar set may lack."""
    return n - F.ceil(n * percent / 100)


def _by(n: Column, percent: int) -> Column:
    """The number of members by which sets of up to ``n`` members meet."""
    return reduce(lambda rest, k: F.when(_spare(n, percent) <= MEETINGS[k], k).otherwise(rest), sorted(MEETINGS), F.lit(1))


def _meetings(sets: DataFrame, percent: int, k: int) -> DataFrame:
    """Every set once per combination of ``k`` of its leading members, for those that may meet others by ``k``."""
    largest = F.floor(F.col("n") * 100 / percent)
    meeting = sets.where((_by(F.col("n"), percent) >= k) & (_by(largest, percent) <= k))
    # Members that all sets have, so that very small ones also have enough to combine.
    padded = F.concat("shared", F.array(*[F.lit(-i) for i in range(1, k)]).cast("array<long>"))
    places = _spare(F.col("n"), percent) + k - (F.col("n") - F.size("shared"))
    leading = F.slice(padded, F.lit(1), F.greatest(places, F.lit(0)).cast("int"))
    rows = meeting.select("id", "n", "shared", F.lit(k).alias("k"), F.lit(0).cast("long").alias("key"), leading.alias("rest"))
    for _ in range(k):
        rows = rows.select("*", F.posexplode("rest").alias("at", "member")).select(
            "id", "n", "shared", "k", F.xxhash64("key", "member").alias("key"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest")
        )
    return rows.drop("rest")


def similar_sets(sets: DataFrame, id_col: str, members_col: str, percent: int = 80) -> DataFrame:
    """``(a, b)``, ``a < b``, for sets that share at least ``percent`` % of the members that either has.

    ``sets`` has unique ids and arrays without repeats; empty ones are similar to none. Each set's members are put in one
    order, rarest first. Similar sets must then have some members in common among their first few, since
    too many would differ otherwise: three for small sets, one for large ones. Sets that meet there are
    compared where they meet, so only similar ones are written.
    """
    ensure_checkpoint_dir(sets.sparkSession)
    sets = sets.select(F.col(id_col).alias("id"), F.col(members_col).alias("members"), F.size(members_col).alias("n"))
    each = sets.where("n > 0").select("id", "n", F.explode("members").alias("member"))
    # A member of one set alone is rarest and never leads to another set, but takes a place.
    often = each.groupBy("member").agg(F.count("*").alias("sets")).where("sets > 1")
    # Stored, so that joins can be split where many sets share a member.
    often = numbered(often, [F.asc("sets"), F.asc("member")], "place").select("member", "place").checkpoint(eager=True)
    shared = each.join(often, "member").groupBy("id", "n").agg(F.sort_array(F.collect_list("place")).alias("shared")).checkpoint(eager=True)
    meetings = reduce(DataFrame.union, [_meetings(shared, percent, k) for k in (1, *sorted(MEETINGS))])
    a, b = (meetings.select("k", "key", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "shared")]) for side in "ab")
    n_a, n_b = F.col("n_a"), F.col("n_b")
    close = (n_a * 100 >= n_b * percent) & (n_b * 100 >= n_a * percent) & (F.col("k") == _by(F.greatest(n_a, n_b), percent))
    both = F.size(F.array_intersect("shared_a", "shared_b"))
    met = a.join(b, ["k", "key"]).where((F.col("id_a") < F.col("id_b")) & close)
    return met.where(both * 100 >= (n_a + n_b - both) * percent).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
