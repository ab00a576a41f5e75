"""Alerts on bulk uploads: many marks entered by one posting within a short time, found while marks arrive."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coverlens.sources.tables import stream_table
from coverlens.streaming.blocks import HELD, with_held
from coverlens.streaming.submissions import read_target, stream_home, write_version

_ENTRY = "operator long, at long, change long"
_FIELDS = ["id", "updated_at", "delivery", "operator", "at"]
# Marks with neighbouring ids share an entry of the state, as a call into Python costs as much as comparing thousands of numbers.
BLOCK = 1 << 14
ALERTS = "operator long, started_at timestamp_ntz, alerted_at timestamp_ntz, size long"


def entered_marks(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """When and by whom a block's marks were entered, each by its earliest version; an earlier one that comes late replaces the entry."""
    held, rows = with_held(arrived, state, _FIELDS)
    order = np.lexsort((~held, rows[:, 2], rows[:, 1], rows[:, 0]))
    order = order[np.diff(rows[order, 0], prepend=rows[order[0], 0] - 1) != 0]
    first = rows[order]
    state.update((first.tobytes(),))
    came = first[~held[order]]
    gone = rows[held & np.isin(rows[:, 0], came[:, 0])]
    changes = pd.DataFrame(np.concatenate((came, gone))[:, 3:], columns=["operator", "at"]).assign(change=np.repeat([1, -1], [len(came), len(gone)]))
    # A negative number stands for a mark without an operator, which is no entry.
    yield changes[changes["operator"] >= 0]


def find_bursts(entries: DataFrame, gap: int, least: int) -> DataFrame:
    """Runs of at least ``least`` entries of one operator with no more than ``gap`` microseconds between neighbours.

    ``entries`` has ``operator`` and ``at`` in microseconds. An operator may have any number of entries: they are
    put in order day by day. Only the first and last run of a day can go on across midnight, so only those are
    compared with each other.
    Returns ``operator``, ``started``, ``alerted`` (the time of entry number ``least``) and ``size``.
    """
    of_day = Window.partitionBy("operator", "day").orderBy("at")
    starts = lambda at, before: F.coalesce(F.col(at) - before > gap, F.lit(True)).cast("int")
    days = entries.withColumn("day", F.floor(F.col("at") / 86_400_000_000)).withColumn("starts", starts("at", F.lag("at").over(of_day)))
    placed = days.withColumn("run", F.sum("starts").over(of_day)).withColumn("place", F.row_number().over(Window.partitionBy("operator", "day", "run").orderBy("at")))
    runs = placed.groupBy("operator", "day", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.when(F.col("place") <= least, F.col("at")))).alias("times"),
    ).withColumn("runs", F.max("run").over(Window.partitionBy("operator", "day")))
    within = F.when((F.col("run") > 1) & (F.col("run") < F.col("runs")), F.struct("day", "run"))
    runs = runs.withColumn("within", within).where(F.col("within").isNull() | (F.col("n") >= least))
    in_order = Window.partitionBy("operator", "within").orderBy("day", "run")
    joined = runs.withColumn("starts", starts("first", F.lag("last").over(in_order))).withColumn("burst", F.sum("starts").over(in_order))
    before = Window.partitionBy("operator", "within", "burst").orderBy("day", "run").rowsBetween(Window.unboundedPreceding, -1)
    alerted = F.get("times", (least - 1 - F.coalesce(F.sum("n").over(before), F.lit(0))).cast("int"))
    found = joined.withColumn("alerted", alerted).groupBy("operator", "within", "burst").agg(
        F.min("first").alias("started"), F.min("alerted").alias("alerted"), F.sum("n").alias("size")
    )
    return found.where(F.col("size") >= least).select("operator", "started", "alerted", "size")


def watch_uploads(spark: SparkSession, base: str, home: str, gap_seconds: int, min_marks: int, max_files_per_trigger: int | None = None) -> None:
    """Take in all marks delivered since the last call and bring the alerts under ``home`` up to date.

    Each micro-batch stores its entries under its number and writes a new version of the
    alerts, in which only operators with new entries are looked at again.
    """
    target, made, log = os.path.join(home, "alerts"), [], os.path.join(home, "entries")
    time = lambda c: F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(c))
    moment = lambda c: F.timestamp_add("MICROSECOND", F.col(c), F.lit("1970-01-01").cast("timestamp_ntz"))

    def handler(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(os.path.join(log, f"batch={number}"))
        stored = session.read.schema(_ENTRY + ", batch long").parquet(log).where(F.col("batch") <= number)
        touched = stored.where(F.col("batch") == number).select("operator").distinct()
        net = stored.join(touched, "operator", "left_semi").groupBy("operator", "at").agg(F.sum("change").alias("n")).where("n > 0")
        entries = net.select("operator", "at", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("col")
        alerts = find_bursts(entries, gap_seconds * 1_000_000, min_marks).select("operator", moment("started").alias("started_at"), moment("alerted").alias("alerted_at"), "size")
        others = read_target(session, target, ALERTS, before=number).join(touched, "operator", "left_anti")
        write_version(session, others.unionByName(alerts), target, number, made)

    delivered = stream_table(spark, base, "mark_changes", max_files_per_trigger)
    versions = delivered.select("id", time("updated_at").alias("updated_at"), "delivery", F.coalesce("operator", F.lit(-1)).alias("operator"), time("created_at").alias("at"))
    entries = versions.withColumn("block", F.floor(F.col("id") / BLOCK)).groupBy("block").applyInPandasWithState(entered_marks, _ENTRY, HELD, "update", GroupStateTimeout.NoTimeout)
    query = entries.writeStream.outputMode("update").option("checkpointLocation", os.path.join(home, "checkpoint")).foreachBatch(handler)
    query.trigger(availableNow=True).start().awaitTermination()


def bulk_upload_alerts(spark: SparkSession, base: str, gap_seconds: int = 60, min_marks: int = 20) -> DataFrame:
    """One alert per burst of marks entered by the same posting, from all marks delivered so far.

    A burst is a run of at least ``min_marks`` marks with at most ``gap_seconds`` between one and the
    next. Marks that arrive late may lengthen a burst or join two; its alert is then replaced. Progress is
    kept in the shared folder, so a stop neither loses nor repeats an alert.
    """
    home = stream_home(spark, base, f"upload-bursts-{gap_seconds}-{min_marks}", ("mark_changes",))
    watch_uploads(spark, base, home, gap_seconds, min_marks)
    return read_target(spark, os.path.join(home, "alerts"), ALERTS)
