"""Ranking rows within groups without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlens.operators.lineage import cut_lineage


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order`` order.

    ``order`` must make the order total. Rather than a window partitioned by the group
    (which puts a whole group, however large, in one task), the rows are globally sorted
    by (group, order): the range shuffle splits a hot group over several tasks. Each row's
    index within its sorted partition comes from ``monotonically_increasing_id``; a small
    table of (group, partition) counts, one row per group and partition it spans, gives the
    offset of each partition's slice of a group. The sorted data is checkpointed so both
    passes see the same partitioning. Null group values form one group.
    """
    group_cols = [F.col(g) for g in groups]
    # The range shuffle samples its input before moving it; keeping the input lets both
    # passes read it once computed. It is released once the sorted rows are checkpointed.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = kept.orderBy(*[c.asc_nulls_first() for c in group_cols], *order)
    indexed = ordered.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    indexed = cut_lineage(indexed)
    kept.unpersist()
    renamed = [f"__g{i}" for i in range(len(groups))]
    slices = indexed.groupBy(*[F.col(g).alias(r) for g, r in zip(groups, renamed)], F.col("__pid").alias("__spid")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__local").alias("__first")
    )
    w = Window.partitionBy(*renamed).orderBy("__spid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    cond = [F.col(g).eqNullSafe(F.col(r)) for g, r in zip(groups, renamed)] + [F.col("__pid") == F.col("__spid")]
    joined = indexed.join(slices, cond, "inner")
    pos = (F.col("__before") + F.col("__local") - F.col("__first") + 1).cast("int")
    return joined.select(*df.columns, pos.alias(name))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
    salt_col: str | None = None,
    salts: int = 16,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), with the rank.

    Two stages: each group is first split into ``salts`` sub-groups by a hash of
    ``salt_col`` and only each sub-group's top k survive; the final ranking then sees at
    most ``salts * k`` rows per group, so no task holds a large group.
    """
    staged = df
    if salt_col is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts))
        staged = df.withColumn("__salt", salt)
        w1 = Window.partitionBy(*groups, "__salt").orderBy(*order)
        staged = staged.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k).drop("__r1", "__salt")
    w = Window.partitionBy(*groups).orderBy(*order)
    return staged.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
