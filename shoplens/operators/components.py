"""Connected components by alternating star contraction.

Links are pairs ``(high, low)``. A *large star* step points every larger
neighbour of a node to the smallest node it knows; a *small star* step points
every smaller neighbour to the smallest of them. Repeating both until nothing
changes leaves one star per component with its smallest node in the centre. The
number of passes grows with the logarithm of the longest chain, so long chains
need no limit on passes.

Only minima per node are aggregated (combined before the shuffle) and joined
back, so a node with very many links never has to fit into one task. Links are
checkpointed after each pass: plans stay flat and a lost executor repeats at most
one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.snapshots import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("_low").alias("_high"), F.col("_high").alias("_low")))
    lowest = both.groupBy("_high").agg(F.min("_low").alias("_min")).withColumn("_min", F.least("_high", "_min"))
    return (
        both.join(lowest, "_high")
        .where(F.col("_low") > F.col("_high"))
        .select(F.col("_low").alias("_high"), F.col("_min").alias("_low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("_high").agg(F.min("_low").alias("_min"))
    moved = links.join(lowest, "_high").where(F.col("_low") != F.col("_min"))
    return (
        moved.select(F.col("_low").alias("_high"), F.col("_min").alias("_low"))
        .unionByName(lowest.select("_high", F.col("_min").alias("_low")))
        .distinct()
    )


def components_of_links(links: DataFrame, left: str, right: str, node_col: str = "node") -> DataFrame:
    """``(node_col, component)`` for every node of a link; ``component`` is the smallest node reachable.

    Links with a null end, or from a node to itself, are ignored; a node that
    has no other links does not appear in the result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    current = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("_high"), F.least(left, right).alias("_low"))
        .distinct()
        .checkpoint(eager=True)
    )
    state = None
    while True:
        row = current.agg(F.count("*"), F.bit_xor(F.xxhash64("_high", "_low"))).first()
        if tuple(row) == state or row[0] == 0:
            break
        state = tuple(row)
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    centres = current.select(F.col("_low").alias(node_col), F.col("_low").alias("component")).distinct()
    return current.select(F.col("_high").alias(node_col), F.col("_low").alias("component")).unionByName(centres)


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str, token_col: str) -> DataFrame:
    """``(node_col, group_id)`` for every node; nodes that share a token belong together.

    ``edges`` holds ``(node_col, token_col)``. Every node is linked to the
    smallest node of each of its tokens, which keeps the number of links at
    the number of edges however many nodes share a token.
    """
    centre = edges.where(F.col(node_col).isNotNull()).groupBy(token_col).agg(F.min(node_col).alias("_centre"))
    links = edges.join(centre, token_col).select(node_col, "_centre")
    found = components_of_links(links, node_col, "_centre", node_col)
    return (
        nodes.select(node_col)
        .distinct()
        .join(found, node_col, "left")
        .select(node_col, F.coalesce("component", node_col).alias("group_id"))
    )
