"""Class completion kept current while corrected, new and withdrawn marks are delivered.

The version of every mark that holds is kept as streaming state, in blocks of neighbouring ids. A delivery
only touches the blocks of its own marks: the class of the old version loses one, that of the new
one gains one. So the export and earlier deliveries are never read again, and a restart goes on
after the last delivery that was finished.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coverlens import config
from coverlens.functions.columns import ratio
from coverlens.plans.completion import class_expectations
from coverlens.plans.submissions import term_ids
from coverlens.sources.files import path_exists
from coverlens.sources.tables import read_table
from coverlens.streaming.blocks import HELD, with_held
from coverlens.streaming.submissions import CLASS_SCHEMA, read_target, stream_home, write_version

# Every delivery is stored in so many files, and a micro-batch takes that many.
FILES = 8
_VERSION = "id long, class_group_id long, counts boolean, updated_at long, delivery long"
_CHANGE = "delivery long, class_group_id long, change long"
_FIELDS = ["id", "updated_at", "delivery", "class_group_id", "counts"]
# Marks with neighbouring ids share an entry of the state, as a call into Python costs as much as comparing thousands of numbers.
BLOCK = 1 << 14


def _versions(marks: DataFrame, terms: DataFrame) -> DataFrame:
    """Versions of marks, with whether each counts for the terms and when it was saved, in microseconds."""
    counts = F.col("__term").isNotNull() & F.coalesce(F.col("assessmentType").between(1, 6), F.lit(False)) & ~F.coalesce("withdrawn", F.lit(False))
    saved = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("updated_at"))
    return marks.join(terms, F.col("academicTermId") == F.col("__term"), "left").select(
        "id", F.col("classGroupId").alias("class_group_id"), counts.alias("counts"), F.coalesce(saved, F.lit(-(1 << 62))).alias("updated_at"), "delivery"
    )


def replaced_versions(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the arrived versions of a block's marks change in the counts of classes, delivery by delivery.

    The latest saved version of a mark holds; of versions saved at the same time, that of the highest delivery.
    """
    held, rows = with_held(arrived, state, _FIELDS)
    id_, updated_at, delivery = rows[:, 0], rows[:, 1], rows[:, 2]
    by_age = np.lexsort((delivery, updated_at))
    newer = (np.diff(updated_at[by_age], prepend=updated_at[by_age[0]]) != 0) | (np.diff(delivery[by_age], prepend=delivery[by_age[0]]) != 0)
    age = np.empty(len(rows), "int64")
    age[by_age] = np.cumsum(newer)
    # Per mark: the version that held, then those that arrived in the order of deliveries. One that is newer than all before it takes over.
    order = np.lexsort((age, delivery, ~held, id_))
    latest = np.cumsum(np.diff(id_[order], prepend=id_[order[0]]) != 0) * len(rows) + age[order]
    order = order[latest > np.concatenate(([-1], np.maximum.accumulate(latest)[:-1]))]
    holding, came = rows[order], ~held[order]
    replaced = holding[1:, 0] == holding[:-1, 0]
    state.update((holding[np.append(~replaced, True)].tobytes(),))
    gained = holding[came & (holding[:, 4] == 1)]
    lost = replaced & (holding[:-1, 4] == 1)
    yield pd.DataFrame({
        "delivery": np.concatenate((gained[:, 2], holding[1:][lost, 2])), "class_group_id": np.concatenate((gained[:, 3], holding[:-1][lost, 3])),
        "change": np.repeat([1, -1], [len(gained), lost.sum()]),
    })


def apply_deliveries(spark: SparkSession, home: str) -> None:
    """Take in the deliveries that have arrived under ``home`` since the last call, one per micro-batch.

    The changes of a micro-batch are stored under its number, and the counts of all classes as a new version
    of the table ``current``. A batch repeated after a stop replaces both.
    """
    target, made = os.path.join(home, "current"), []

    def handler(batch: DataFrame, number: int) -> None:
        changes = batch.groupBy("delivery", "class_group_id").agg(F.sum("change").alias("change"))
        path = os.path.join(home, "changes", f"batch={number}")
        changes.where("change <> 0").coalesce(1).write.mode("overwrite").parquet(path)
        spark_ = batch.sparkSession
        change = spark_.read.schema(_CHANGE).parquet(path).select("class_group_id", F.col("change").alias("submitted"))
        counts = read_target(spark_, target, CLASS_SCHEMA, before=number).unionByName(change)
        write_version(spark_, counts.groupBy("class_group_id").agg(F.sum("submitted").alias("submitted")), target, number, made)

    arrived = spark.readStream.schema(_VERSION).option("maxFilesPerTrigger", FILES).parquet(os.path.join(home, "arrived", "*"))
    changes = arrived.withColumn("block", F.floor(F.col("id") / BLOCK)).groupBy("block").applyInPandasWithState(replaced_versions, _CHANGE, HELD, "update", GroupStateTimeout.NoTimeout)
    query = changes.writeStream.outputMode("update").option("checkpointLocation", os.path.join(home, "checkpoint")).foreachBatch(handler)
    query.trigger(availableNow=True).start().awaitTermination()


def completion_after_changes(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM, last: int | None = None) -> DataFrame:
    """Submitted marks and completion of every class after each delivery that changed them.

    Delivery 0 is the marks export, with a row for every class; those of ``mark_changes`` follow
    one at a time, up to ``last`` if given. Deliveries taken in by an earlier call are not read
    again. Marks of unknown classes do not count.
    """
    home = stream_home(spark, base, f"deliveries-{hashlib.sha1(term.encode()).hexdigest()[:8]}", ("marks", "mark_changes"))
    terms, delivered = term_ids(spark, base, [term]), read_table(spark, base, "mark_changes")
    numbers = sorted(r[0] for r in delivered.select("delivery").distinct().collect())
    for number in [0, *numbers]:
        arrived = os.path.join(home, "arrived", f"delivery-{number:09d}")
        if (last is not None and number > last) or path_exists(spark, os.path.join(arrived, "_SUCCESS")):
            continue
        if number:
            versions = _versions(delivered.where(F.col("delivery") == number), terms)
        else:  # a mark that does not count needs no state until another version of it arrives
            export = read_table(spark, base, "marks").withColumns({"withdrawn": F.lit(False), "updated_at": F.lit(None).cast("timestamp_ntz"), "delivery": F.lit(0).cast("long")})
            versions = _versions(export, terms).where("counts")
        versions.repartition(FILES).write.mode("overwrite").parquet(arrived)
    apply_deliveries(spark, home)
    changes = spark.read.schema(_CHANGE).parquet(os.path.join(home, "changes", "batch=*")).where(F.lit(True) if last is None else F.col("delivery") <= last)
    classes = class_expectations(spark, base).select("class_group_id", "expected")
    first = classes.select(F.lit(0).cast("long").alias("delivery"), "class_group_id", F.lit(0).cast("long").alias("change"))
    rows = changes.unionByName(first).groupBy("delivery", "class_group_id").agg(F.sum("change").alias("change")).where("change <> 0 or delivery = 0")
    total = F.sum("change").over(Window.partitionBy("class_group_id").orderBy("delivery"))
    return rows.withColumn("submitted", total).join(classes, "class_group_id").select(
        "delivery", "class_group_id", "submitted", "change", "expected", ratio("submitted", "expected").alias("completion")
    )
