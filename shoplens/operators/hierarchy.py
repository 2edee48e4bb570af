"""Category trees stored as parent pointers.

Two families of operators:

* bounded walks (:func:`ancestor_slots`, :func:`level_columns`): a fixed number
  of self-joins that put each node beside its first few ancestors;
* unbounded walks (:func:`ancestor_paths`, :func:`subtree_membership`,
  :func:`tree_anomalies`): pointer doubling, which reaches any depth in
  ``log2(depth)`` join rounds and stops on roots, missing parents and cycles.

The category table is a small dimension, but nothing here collects it: every
step is a join, so the same code works on a tree of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ancestor_slots(categories: DataFrame, depth: int = 4) -> DataFrame:
    """Each node beside its parent, grandparent, ... up to ``depth`` slots.

    Slot ``lv{depth}`` is the node itself, ``lv{depth-1}`` its parent and so on.
    A NULL or unknown parent ends the chain: that slot and all farther slots
    are NULL. Cycles are followed as they are. Slots count steps, not levels.
    Columns per slot: ``category_id_lvN``, ``category_name_lvN``,
    ``category_level_lvN``.
    """
    nodes = categories.select("category_id", "category_name", "category_level", "parent_category_id")

    def slot(n: int) -> DataFrame:
        return nodes.select(
            F.col("category_id").alias(f"category_id_lv{n}"),
            F.col("category_name").alias(f"category_name_lv{n}"),
            F.col("category_level").alias(f"category_level_lv{n}"),
            F.col("parent_category_id").alias(f"_parent_lv{n}"),
        )

    out = slot(depth)
    for n in range(depth - 1, 0, -1):
        out = out.join(slot(n), F.col(f"_parent_lv{n + 1}") == F.col(f"category_id_lv{n}"), "left")
    columns = []
    for n in range(depth, 0, -1):
        columns += [f"category_id_lv{n}", f"category_name_lv{n}", f"category_level_lv{n}"]
    return out.select(*columns)


def level_columns(slots: DataFrame, levels: int = 4, depth: int = 4, prefix: str = "category_level_") -> DataFrame:
    """Names by declared level from the ancestor slots.

    ``category_level_N`` is the name of the farthest slot (lv1 first) whose
    declared level equals N, NULL when no slot has that level. Keeps
    ``category_id_lv{depth}`` as ``category_id``.
    """
    out = [F.col(f"category_id_lv{depth}").alias("category_id")]
    for level in range(1, levels + 1):
        candidates = [
            F.when(F.col(f"category_level_lv{n}") == level, F.col(f"category_name_lv{n}"))
            for n in range(1, depth + 1)
        ]
        out.append(F.coalesce(*candidates).alias(f"{prefix}{level}"))
    return slots.select(*out)


def category_levels(categories: DataFrame, levels: int = 4, depth: int = 4) -> DataFrame:
    """One row per category: its names by declared level 1..``levels``."""
    return level_columns(ancestor_slots(categories, depth), levels, depth)


_VISIT = T.StructType([T.StructField("dist", T.IntegerType()), T.StructField("id", T.LongType())])


def ancestor_walks(categories: DataFrame) -> DataFrame:
    """Walk every node up its parent pointers to the end, at any depth.

    Returns one row per category with:

    * ``visited``: ``array<struct<dist int, id bigint>>``, every node the walk
      visits with its step count from the start (0 for the node itself), each
      node once, sorted by ``dist``;
    * ``ends_by``: ``root`` (the last node has a NULL parent),
      ``missing_parent`` (its parent id is not a category) or ``cycle`` (its
      parent was already visited);
    * ``on_cycle``: the walk comes back to the starting node itself.

    Pointer jumping: after round r each node holds every ancestor closer than
    2**r steps and a pointer to the one exactly 2**r steps up, so a chain of
    length L takes about log2(L) rounds. A node is finished when its pointer
    runs off the tree or lands on a node it has already visited (the rest of
    the walk then only repeats). State is checkpointed between rounds so the
    plan stays flat and a lost executor recomputes one round, not the chain.
    """
    nodes = categories.select("category_id", "parent_category_id").where(F.col("category_id").isNotNull())
    ids = nodes.select(F.col("category_id").alias("_known_id"))
    state = nodes.join(ids, F.col("parent_category_id") == F.col("_known_id"), "left").select(
        F.col("category_id").alias("node"),
        F.array(F.struct(F.lit(0).alias("dist"), F.col("category_id").alias("id"))).cast(
            T.ArrayType(_VISIT)
        ).alias("visited"),
        F.col("_known_id").alias("front"),
    )
    step = 1
    while True:
        state = _cut(state.withColumn(
            "done",
            F.col("front").isNull() | F.exists("visited", lambda v: v["id"] == F.col("front")),
        ))
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        src = state.select(
            F.col("node").alias("_m"), F.col("visited").alias("_m_visited"), F.col("front").alias("_m_front")
        )
        jumped = state.join(src, (F.col("front") == F.col("_m")) & ~F.col("done"), "left")
        shifted = F.transform(
            "_m_visited", lambda v: F.struct((v["dist"] + F.lit(step)).alias("dist"), v["id"].alias("id"))
        )
        union = F.concat("visited", shifted)
        # Keep each node once, at its first visit.
        dedup = F.array_sort(
            F.transform(
                F.array_distinct(F.transform(union, lambda v: v["id"])),
                lambda i: F.struct(
                    F.array_min(F.transform(F.filter(union, lambda v: v["id"] == i), lambda v: v["dist"])).alias(
                        "dist"
                    ),
                    i.alias("id"),
                ),
            )
        )
        state = jumped.select(
            "node",
            F.when(F.col("done"), F.col("visited")).otherwise(dedup).cast(T.ArrayType(_VISIT)).alias("visited"),
            F.when(F.col("done"), F.col("front")).otherwise(F.col("_m_front")).alias("front"),
        )
        step *= 2
    last = state.select("node", "visited", F.element_at("visited", -1)["id"].alias("_last"))
    parents = nodes.select(F.col("category_id").alias("_p_id"), F.col("parent_category_id").alias("_last_parent"))
    ended = last.join(parents, F.col("_last") == F.col("_p_id"), "left").join(
        ids, F.col("_last_parent") == F.col("_known_id"), "left"
    )
    return ended.select(
        F.col("node").alias("category_id"),
        "visited",
        F.when(F.col("_last_parent").isNull(), "root")
        .when(F.col("_known_id").isNull(), "missing_parent")
        .otherwise("cycle")
        .alias("ends_by"),
        (F.col("_last_parent") == F.col("node")).alias("on_cycle"),
    )


def full_paths(categories: DataFrame, separator: str = " > ") -> DataFrame:
    """Full ancestor path of every node: names from the farthest node down to it."""
    walks = ancestor_walks(categories)
    names = categories.select(F.col("category_id").alias("_n_id"), F.col("category_name").alias("_n_name"))
    visits = walks.select("category_id", F.posexplode("visited").alias("_pos", "_v"))
    named = visits.join(names, F.col("_v")["id"] == F.col("_n_id"), "left")
    paths = named.groupBy("category_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_pos"), F.col("_n_name"))), asc=False).alias("_steps")
    )
    return walks.join(paths, "category_id").select(
        "category_id",
        F.size("visited").cast("int").alias("depth"),
        F.element_at("visited", -1)["id"].alias("top_id"),
        "ends_by",
        F.array_join(F.transform("_steps", lambda s: s["_n_name"]), separator).alias("path"),
    )


def ancestor_pairs(categories: DataFrame) -> DataFrame:
    """(category_id, ancestor_id) for every node and each node on its walk, itself included."""
    walks = ancestor_walks(categories)
    return walks.select("category_id", F.explode(F.transform("visited", lambda v: v["id"])).alias("ancestor_id"))


def tree_anomalies(categories: DataFrame, max_level: int = 4) -> DataFrame:
    """Nodes whose parent pointers or declared levels break the tree.

    ``problems`` lists, in this order: missing_parent, null_level,
    level_mismatch, cycle, too_deep. Nodes without a problem are left out.
    """
    walks = ancestor_walks(categories).select(
        F.col("category_id").alias("_w_id"), "on_cycle"
    )
    parents = categories.select(
        F.col("category_id").alias("_p_id"), F.col("category_level").alias("_p_level")
    )
    c = categories.join(parents, F.col("parent_category_id") == F.col("_p_id"), "left").join(
        walks, F.col("category_id") == F.col("_w_id"), "left"
    )
    level = F.col("category_level")
    checks = [
        ("missing_parent", F.col("parent_category_id").isNotNull() & F.col("_p_id").isNull()),
        ("null_level", level.isNull()),
        (
            "level_mismatch",
            (F.col("_p_id").isNotNull() & level.isNotNull() & F.col("_p_level").isNotNull()
             & (level != F.col("_p_level") + 1))
            | (F.col("parent_category_id").isNull() & level.isNotNull() & (level != 1)),
        ),
        ("cycle", F.col("on_cycle")),
        ("too_deep", level > max_level),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda p: p.isNotNull(),
    )
    return c.select("category_id", problems.alias("problems")).where(F.size("problems") > 0)


def _cut(df: DataFrame) -> DataFrame:
    """Cut lineage between rounds with a reliable checkpoint."""
    from shoplens.sources.snapshots import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
