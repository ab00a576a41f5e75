"""Walking the place tree: flatten it by level, or follow parent links to any depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.operators.lineage import cut_lineage


def flatten_hierarchy(nodes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """One row per node of the leaf level with id, name and code of each ancestor level.

    ``levels`` lists the node types from the leaf upwards (e.g. VILLAGE, CELL, SECTOR,
    DISTRICT, PROVINCE) and is matched exactly. A parent counts only when its id matches
    and its type is the next level; otherwise that level and every level above are null.
    Output columns per level ``l`` (lower-cased): ``l_id``, ``l``, ``l_code``. The tree is
    a fixed-size table, so every self-join is a broadcast hash join.
    """
    names = [lv.lower() for lv in levels]
    typed = nodes.select("id", "name", "code", "parent_id", "location_type")
    leaf = names[0]
    out = typed.where(F.col("location_type") == levels[0]).select(
        F.col("id").alias(f"{leaf}_id"),
        F.col("name").alias(leaf),
        F.col("code").alias(f"{leaf}_code"),
        F.col("parent_id").alias("__parent"),
    )
    for level, name in zip(levels[1:], names[1:]):
        layer = typed.where(F.col("location_type") == level).select(
            F.col("id").alias(f"{name}_id"),
            F.col("name").alias(name),
            F.col("code").alias(f"{name}_code"),
            F.col("parent_id").alias("__next"),
        )
        out = (
            out.join(layer, F.col("__parent") == F.col(f"{name}_id"), "left")
            .drop("__parent")
            .withColumnRenamed("__next", "__parent")
        )
    cols = [c for n in names for c in (f"{n}_id", n, f"{n}_code")]
    return out.select(*cols)


def follow_parents(nodes: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Ancestor chain of every node, followed through ``parent_id`` to any depth.

    Output: ``id``, ``ancestors`` (ids reached, nearest first), ``depth``, ``root_id`` (last
    id reached, the node itself at depth 0) and ``broken`` (stopped at a missing id or a
    loop). A walk stops when the parent is null, names no node, or names a node already on
    the chain (the node itself included). Each round advances every unfinished walk by one
    step with a join against the node table; rounds stop when no walk is left, and the
    state is checkpointed every ``checkpoint_every`` rounds so lineage stays short.
    """
    links = nodes.select(F.col("id").alias("__node"), F.col("parent_id").alias("__up"))
    # The place tree is fixed-size reference data, so the link table goes to every task.
    state = nodes.select(
        "id",
        F.array().cast("array<bigint>").alias("ancestors"),
        F.col("parent_id").alias("next_id"),
        F.lit(False).alias("broken"),
    )
    done = None
    rounds = 0
    while True:
        active = state.where(F.col("next_id").isNotNull())
        finished = state.where(F.col("next_id").isNull())
        done = finished if done is None else done.unionByName(finished)
        if active.isEmpty():
            break
        looped = F.array_contains(F.col("ancestors"), F.col("next_id")) | (F.col("next_id") == F.col("id"))
        stepped = active.join(links, F.col("next_id") == F.col("__node"), "left")
        stepped = stepped.select(
            "id",
            F.when(looped | F.col("__node").isNull(), F.col("ancestors"))
            .otherwise(F.concat(F.col("ancestors"), F.array(F.col("next_id"))))
            .alias("ancestors"),
            F.when(looped | F.col("__node").isNull(), F.lit(None).cast("bigint"))
            .otherwise(F.col("__up"))
            .alias("next_id"),
            (looped | F.col("__node").isNull()).alias("broken"),
        )
        state = stepped
        rounds += 1
        if rounds % checkpoint_every == 0:
            state = cut_lineage(state)
            done = cut_lineage(done)
    return done.select(
        "id",
        "ancestors",
        F.size("ancestors").cast("int").alias("depth"),
        F.coalesce(F.try_element_at(F.col("ancestors"), F.lit(-1)), F.col("id")).alias("root_id"),
        "broken",
    )

