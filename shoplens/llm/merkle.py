"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows become leaves. Each group (a source, say) has a tree of its own over its leaves in id
order, and the groups' roots are the leaves of one more tree. Every node is the SHA-256 of
up to three digests below it. The built levels are stored as node rows that name their
parent. A recursive Spark query then climbs from each leaf to the root: it keeps the
siblings that it passes and folds the presented digest with them, so a row that has been
tampered with arrives at another root.

Groups are numbered and climbed over all tasks, so one group may hold most rows.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.snapshots import ensure_checkpoint_dir

FAN_OUT = 3
# A node's number: its level in the upper bits, its place among all nodes of the level below them.
_LEVEL = 1 << 48
# Levels of the tree over the groups' roots begin here.
_UPPER = 64

# Climbs two levels per pass, by the parents that the nodes name. Digests are 32 bytes each; ``below``
# has those of a node's children and ``beside`` those of its own run, null at the root.
CLIMB_SQL = """
WITH RECURSIVE climb (row, height, parent, slot, folded, siblings, subroot) MAX RECURSION LEVEL 128 AS (
  SELECT row, 0, parent, slot, presented, CAST(NULL AS BINARY), CAST(NULL AS BINARY) FROM {leaves}
  UNION ALL
  SELECT row, height + 1, parent, slot,
         CASE WHEN beside IS NULL THEN folded
              ELSE unhex(sha2(lower(hex(concat(substring(beside, 1, 32 * place), folded, substring(beside, 32 * place + 33)))), 256)) END,
         CASE WHEN beside IS NULL THEN passed
              ELSE concat(passed, substring(beside, 1, 32 * place), substring(beside, 32 * place + 33)) END,
         subroot
  FROM (
    SELECT c.row, c.height, n.parent, n.slot, n.beside, n.place, n.subroot,
           unhex(sha2(lower(hex(concat(substring(n.below, 1, 32 * c.slot), c.folded, substring(n.below, 32 * c.slot + 33)))), 256)) AS folded,
           concat(substring(n.below, 1, 32 * c.slot), substring(n.below, 32 * c.slot + 33)) AS passed
    FROM climb c JOIN {nodes} n ON c.parent = n.node
  )
)
SELECT row, height, folded, siblings, subroot FROM climb LIMIT ALL
"""


class Manifest(NamedTuple):
    """``leaves``: one row per input row, linked to ``nodes``. ``root``: lowercase hex, None for no rows."""

    leaves: DataFrame
    nodes: DataFrame | None
    root: str | None


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 (binary) of the values as text: ``-`` for null, else byte count, ``:``, value."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _numbered(rows: DataFrame, order: list[str], ties: list[str], path: str) -> DataFrame:
    """``rows`` with consecutive numbers from 0 (``row``) in the given order, without gathering them."""
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order, *ties)
    # The upper bits of this id are the task, the lower 33 the place in it.
    placed = _stored(dealt.withColumn("_at", F.monotonically_increasing_id()), path)
    task = F.shiftright("_at", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task, so one window can hold them.
    firsts = placed.groupBy(task.alias("_task")).count().select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    joined = placed.join(F.broadcast(firsts), task == F.col("_task"))
    return joined.withColumn("row", F.col("_first") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_task", "_first")


def _with_parent(nodes: DataFrame, level: int, trees: int) -> DataFrame:
    """Adds ``parent`` (null at the root) and ``slot``, the place below it.

    ``nodes`` holds the ``place`` of each in its tree, which has ``size`` nodes on this level.
    """
    inner, upper = F.col("size") > 1, F.lit(level < _UPPER and trees > 1)
    parent = F.when(inner, (level + 1) * _LEVEL + F.col("tree") + F.floor(F.col("place") / FAN_OUT))
    parent = parent.otherwise(F.when(upper, (_UPPER + 1) * _LEVEL + F.floor(F.col("rank") / FAN_OUT)))
    slot = F.when(inner, F.col("place") % FAN_OUT).otherwise(F.col("rank") % FAN_OUT)
    return nodes.withColumns({"parent": parent.cast("long"), "slot": slot.cast("int")})


def _levels(nodes: DataFrame, level: int, size: int, trees: int, folder: str) -> list[str]:
    """Builds and stores all levels above ``nodes``, until every tree has one node; returns their paths."""
    paths = []
    while size > 1:
        size, level = -(-size // FAN_OUT), level + 1
        above = (
            nodes.where("size > 1")
            .groupBy("tree", "rank", "size", F.floor(F.col("place") / FAN_OUT).alias("_above"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("_below"))
            .select(
                "tree",
                "rank",
                F.ceil(F.col("size") / FAN_OUT).alias("size"),
                F.col("_above").alias("place"),
                F.expr("unhex(array_join(transform(_below, b -> hex(b.digest)), ''))").alias("below"),
            )
            .withColumn("digest", F.unhex(F.sha2(F.lower(F.hex("below")), 256)))
            .withColumn("node", level * _LEVEL + F.col("tree") + F.col("place"))
            .withColumn("subroot", F.when((F.col("size") == 1) & F.lit(level < _UPPER), F.col("digest")))
        )
        paths.append(f"{folder}/level-{level}")
        nodes = _stored(_with_parent(above, level, trees), paths[-1])
    return paths


def build(rows: DataFrame, order_col: str, group_col: str, digest_col: str, presented_col: str) -> Manifest:
    """The manifest over the binary digests in ``digest_col``.

    Leaves of a group ascend by ``order_col``, nulls first; equal ones by digest. Groups ascend
    bytewise, null first. ``presented_col`` holds the digests that are to be checked later.
    """
    spark = rows.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/manifest-{uuid.uuid4().hex}"
    given = rows.select(
        F.col(order_col).alias("id"), F.col(group_col).alias("group"), F.col(digest_col).alias("digest"), F.col(presented_col).alias("presented")
    )
    # Digests are computed once, before the ranges are sampled.
    numbered = _numbered(_stored(given, f"{folder}/given"), ["group", "id"], ["digest", "presented"], f"{folder}/sorted")
    trees = numbered.groupBy("group").agg(F.min("row").alias("tree"), F.count("*").alias("size"))
    trees = _stored(_numbered(trees, ["tree"], [], f"{folder}/tree-order").withColumnRenamed("row", "rank"), f"{folder}/trees")
    count, size = trees.agg(F.count("*"), F.max("size")).first()
    if not count:
        return Manifest(numbered.select("row", "id", "group", "digest", "presented"), None, None)
    leaves = numbered.join(trees.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group"))).drop("_group")
    leaves = _stored(_with_parent(leaves.withColumn("place", F.col("row") - F.col("tree")), 0, count), f"{folder}/leaves")
    paths = _levels(leaves, 0, size, count, folder)
    tops = leaves.where("size = 1").select("rank", "digest")
    if paths:
        tops = tops.unionByName(spark.read.parquet(*paths).where("size = 1").select("rank", "digest"))
    over = tops.select(F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("rank"), F.lit(count).cast("long").alias("size"), F.col("rank").alias("place"), "digest")
    upper = _levels(over, _UPPER, count, count, folder)
    root = spark.read.parquet(upper[-1]).first()["digest"] if upper else tops.first()["digest"]
    if not paths and not upper:
        return Manifest(leaves, None, bytes(root).hex())
    nodes = spark.read.parquet(*paths, *upper)
    own = nodes.select("node", "below", F.col("parent").alias("_over"), F.col("slot").alias("place"), F.col("subroot").alias("_own_subroot"))
    over = nodes.select(F.col("node").alias("_over"), F.col("below").alias("beside"), "parent", "slot", "subroot")
    linked = own.join(over, "_over", "left").withColumn("subroot", F.coalesce("_own_subroot", "subroot")).drop("_over", "_own_subroot")
    return Manifest(leaves, _stored(linked, f"{folder}/nodes"), bytes(root).hex())


def proofs(manifest: Manifest) -> DataFrame:
    """Per leaf its siblings up to the root, and the root that its presented digest leads to.

    Columns: ``id``, ``group``, ``leaf``, ``subroot`` (the group's root), ``root``, ``siblings`` (from the
    leaf's own level up, left to right), ``folded_root`` and ``verified``; digests are lowercase hex. A lone
    leaf is its own root and has no siblings. Repeated rows are leaves of their own.
    """
    spark = manifest.leaves.sparkSession

    def text(digest: str) -> Column:
        return F.lower(F.hex(digest))

    if manifest.nodes is None:
        climbed = manifest.leaves.withColumns({"folded": F.col("presented"), "subroot": F.lit(None).cast("binary"), "siblings": F.array().cast("array<string>")})
    else:
        steps = spark.sql(CLIMB_SQL, leaves=manifest.leaves, nodes=manifest.nodes)
        paths = steps.groupBy("row").agg(
            F.max_by("folded", "height").alias("folded"),
            F.max("subroot").alias("subroot"),
            F.sort_array(F.collect_list(F.when(F.length("siblings") > 0, F.struct("height", "siblings")))).alias("_passed"),
        )
        # Siblings of one pass are joined, 32 bytes each.
        each = "flatten(transform(_passed, p -> transform(sequence(0, length(p.siblings) div 32 - 1), k -> lower(hex(substring(p.siblings, 32 * k + 1, 32))))))"
        climbed = manifest.leaves.join(paths.withColumn("siblings", F.expr(each)), "row")
    return climbed.select(
        "id",
        "group",
        text("digest").alias("leaf"),
        F.coalesce(text("subroot"), text("digest")).alias("subroot"),
        F.lit(manifest.root).alias("root"),
        "siblings",
        text("folded").alias("folded_root"),
        (text("folded") == F.lit(manifest.root)).alias("verified"),
    )
