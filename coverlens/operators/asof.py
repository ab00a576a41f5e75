"""Joining each row with the entry that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, entries: DataFrame, key: str, at: str, since: str, first: Sequence[Column], spread: str, parts: int = 16) -> DataFrame:
    """Rows of ``rows`` with the columns of the entry of equal ``key`` that was in force at time ``at``.

    In force is the entry with the latest ``since`` not after ``at``; of entries that start at the
    same time, the one that comes first in the order ``first``. Rows without such an entry are left
    out, as are null keys and times. Each entry holds until the next one starts, so a row matches at
    most one interval. A key may have very many rows: they are spread over ``parts`` tasks by
    the column ``spread``, and its few entries are sent to each. Apart from ``key``, the two tables
    may not share column names.
    """
    starts = entries.where(F.col(key).isNotNull() & F.col(since).isNotNull())
    best = F.row_number().over(Window.partitionBy(key, since).orderBy(*first))
    starts = starts.withColumn("__best", best).where("__best = 1").drop("__best")
    until = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    held = starts.withColumn("__until", until).withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    spread_rows = rows.withColumn("__part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    found = spread_rows.join(held, [key, "__part"]).where((F.col(at) >= F.col(since)) & (F.col("__until").isNull() | (F.col(at) < F.col("__until"))))
    return found.drop("__until", "__part")
