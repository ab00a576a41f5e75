"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlens.operators.lineage import cut_lineage


class SortedSlices:
    """Rows sorted by group and ``order`` over all tasks, for totals up to and including each row.

    A window over a whole group would put it into one task. Here the range shuffle splits a large
    group into slices; a total is that of the rows before within the slice plus the sums of the
    slices before, of which there is one row per group and task. ``order`` must make the order total.
    """

    def __init__(self, rows: DataFrame, groups: Sequence[str], order: Sequence[str]):
        self.groups, self.order = list(groups), list(order)
        self.rows = cut_lineage(rows.orderBy(*groups, *order).withColumn("__slice", F.spark_partition_id()))

    def add_total(self, value: Column, name: str) -> None:
        """Add the column ``name``: the sum of ``value`` over the group's rows up to this one."""
        within = Window.partitionBy(*self.groups, "__slice").orderBy(*self.order).rowsBetween(Window.unboundedPreceding, 0)
        before = Window.partitionBy(*self.groups).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
        sums = self.rows.groupBy(*self.groups, "__slice").agg(F.sum(value).alias("__sum"))
        sums = sums.select(*self.groups, "__slice", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
        total = F.sum(value).over(within)
        self.rows = self.rows.withColumn("__own", total).join(sums, [*self.groups, "__slice"]).withColumn(name, F.col("__own") + F.col("__before")).drop("__own", "__before")
