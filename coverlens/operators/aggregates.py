"""Aggregations: cross-tabs over declared value lists, null-safe sums and first-per-group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_count(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    values: Sequence[tuple[object, str]],
    fill_zero: bool = False,
) -> DataFrame:
    """Cross-tab of row counts: one row per key combination, one column per listed value.

    ``values`` pairs each pivot value with its output column name, so every listed column
    exists even when no row has that value, and unlisted values are not counted. Rows with
    a null key are dropped first, as are rows whose pivot value is not listed. A cell with
    no rows is null unless ``fill_zero``. One ``count_if`` per value runs in a single
    partial-then-final aggregation, which shuffles once (a ``pivot`` would shuffle twice).
    """
    listed = [v for v, _ in values]
    kept = df.where(F.col(column).isin(listed))
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    aggs = []
    for value, name in values:
        n = F.count_if(F.col(column) == F.lit(value))
        aggs.append((n if fill_zero else F.when(n > 0, n)).alias(name))
    return kept.groupBy(*keys).agg(*aggs)


def sum_or_zero(c: str | Column) -> Column:
    """Sum in which nulls add nothing and an all-null group gives 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def row_sum(cols: Sequence[str]) -> Column:
    """Sum across a row, treating null as 0."""
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total


def first_per_group(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Keep, per key group, the row that is smallest in ``order_cols`` (ascending, in order).

    Null keys form one group. Implemented as ``min(struct(order_cols..., rest...))`` in a
    hash aggregate: each task pre-reduces its rows before the shuffle, so a hot key never
    gathers all its rows in one task (a window with ``row_number`` would). ``order_cols``
    must make the order total so the survivor is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.min(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest])).alias("__first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col("__first")[c].alias(c) for c in [*order_cols, *rest]]).select(*df.columns)
