"""Streaming submission counts: marks arrive as files; counts are kept current per batch.

Each job reads marks with the file stream source, removes repeated mark ids with
streaming de-duplication (its state lives in the checkpoint, so an id seen in an earlier
batch never counts again, whatever its timestamp), joins the static class and place
tables, and aggregates. Every micro-batch merges its updated rows into a versioned target
folder: version ``v=<batch>`` is written in full and then marked committed, so a batch
replayed after a failure rewrites the same version and readers only see committed ones.
Restarting with the same checkpoint resumes from the last committed offsets.

``session.build_session`` sets the RocksDB state store, so de-duplication state is kept on disk.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverlens import config
from coverlens.functions.columns import ratio
from coverlens.operators.lineage import remove_own, shared_dir
from coverlens.plans.completion import class_expectations
from coverlens.plans.submissions import class_dim, term_ids
from coverlens.sources.files import file_version, qualified
from coverlens.sources.tables import stream_table, table_path


def _committed_versions(spark: SparkSession, target: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name[2:]))
    return sorted(versions)


def read_target(spark: SparkSession, target: str, schema: str, before: int | None = None) -> DataFrame:
    """The latest committed version of a streaming target, of those below ``before`` if given (empty with ``schema`` if none)."""
    versions = [v for v in _committed_versions(spark, target) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(target, f"v={versions[-1]}"))


def write_version(spark: SparkSession, rows: DataFrame, target: str, version: int, made: list[int]) -> None:
    """Commit ``rows`` as ``v=<version>``. Of the versions in ``made``, those of this run, the last two stay for readers."""
    rows.write.mode("overwrite").parquet(os.path.join(target, f"v={version}"))
    made.append(version)
    while len(made) > 2:
        remove_own(spark, os.path.join(target, f"v={made.pop(0)}"))


def merge_into_target(spark: SparkSession, updates: DataFrame, target: str, keys: Sequence[str],
                      schema: str, batch_id: int, made: list[int]) -> None:
    """Upsert ``updates`` by ``keys`` into the target's latest version and commit ``v=<batch_id>``.

    Null keys match each other. The target holds aggregated rows (one per key), so a full
    rewrite per batch stays small.
    """
    current = read_target(spark, target, schema, before=batch_id)
    cond = [current[k].eqNullSafe(updates[k]) for k in keys]
    kept = current.join(updates, cond, "left_anti")
    merged = kept.unionByName(updates.select(*current.columns))
    write_version(spark, merged, target, batch_id, made)


def _start(df: DataFrame, name: str, checkpoint: str, handler) -> StreamingQuery:
    return (
        df.writeStream.outputMode("update").queryName(name).option("checkpointLocation", checkpoint)
        .foreachBatch(handler).trigger(availableNow=True).start()
    )


DAILY_SCHEMA = "district string, day date, submissions bigint"


def start_daily_submissions(spark: SparkSession, base: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream keeping distinct marks per district and day current in ``target``."""
    marks = stream_table(spark, base, "marks", max_files_per_trigger).select("id", "classGroupId", "created_at")
    classes = class_dim(spark, base).select(F.col("class_group_id").alias("__cid"), "district")
    fresh = marks.dropDuplicates(["id"])
    counts = (
        fresh.join(classes, F.col("classGroupId") == F.col("__cid"), "left")
        .groupBy("district", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("submissions"))
    )

    made: list[int] = []

    def handler(batch: DataFrame, batch_id: int) -> None:
        merge_into_target(spark, batch, target, ["district", "day"], DAILY_SCHEMA, batch_id, made)

    return _start(counts, "daily_submissions_by_district", checkpoint, handler)


CLASS_SCHEMA = "class_group_id bigint, submitted bigint"


def start_class_completion(spark: SparkSession, base: str, target: str, checkpoint: str,
                           term: str = config.DEFAULT_TERM, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream keeping per-class distinct marks of a term (types 1..6) current in ``target``."""
    marks = stream_table(spark, base, "marks", max_files_per_trigger).select(
        "id", "classGroupId", "academicTermId", "assessmentType"
    )
    in_term = marks.join(term_ids(spark, base, [term]), F.col("academicTermId") == F.col("__term"), "left_semi").where(
        F.col("assessmentType").between(1, 6)
    )
    counts = in_term.dropDuplicates(["id"]).groupBy(F.col("classGroupId").alias("class_group_id")).agg(
        F.count(F.lit(1)).alias("submitted")
    )

    made: list[int] = []

    def handler(batch: DataFrame, batch_id: int) -> None:
        merge_into_target(spark, batch, target, ["class_group_id"], CLASS_SCHEMA, batch_id, made)

    return _start(counts, "class_completion", checkpoint, handler)


def class_completion_view(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Every class with its expected count, the streamed submitted count (0 if none) and completion."""
    counts = read_target(spark, target, CLASS_SCHEMA).withColumnRenamed("class_group_id", "__cid")
    t = class_expectations(spark, base).join(counts, F.col("class_group_id") == F.col("__cid"), "left")
    submitted = F.coalesce("submitted", F.lit(0)).cast("bigint")
    return t.select("class_group_id", "district", "expected", submitted.alias("submitted"),
                    ratio(submitted, "expected").alias("completion"))


def stream_home(spark: SparkSession, base: str, name: str, tables: Sequence[str] = ("marks",)) -> str:
    """Where a stream over ``tables`` of ``base`` keeps its progress and counts.

    A stream never reads a file of the same name twice. An export kept as one file is replaced
    as a whole, so each version of it is counted afresh in a home of its own; files added to
    a folder continue the counts of that folder.
    """
    paths = [table_path(base, table) for table in tables]
    tag = hashlib.sha1(" ".join(f"{qualified(spark, p)} {file_version(spark, p)}" for p in paths).encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "coverlens-streams", tag, name)


def streaming_submissions_by_district_day(spark: SparkSession, base: str) -> DataFrame:
    """Run the daily-count stream over all marks available now and return the current counts.

    Progress is kept in the shared checkpoint folder, so a second run resumes rather than
    recounting.
    """
    home = stream_home(spark, base, "daily_submissions_by_district")
    query = start_daily_submissions(spark, base, os.path.join(home, "target"), os.path.join(home, "checkpoint"))
    query.awaitTermination()
    return read_target(spark, os.path.join(home, "target"), DAILY_SCHEMA)


def streaming_class_completion(spark: SparkSession, base: str, term: str = config.DEFAULT_TERM) -> DataFrame:
    """Run the per-class stream over all marks available now and return class completion."""
    home = stream_home(spark, base, f"class_completion-{hashlib.sha1(term.encode()).hexdigest()[:8]}")
    query = start_class_completion(spark, base, os.path.join(home, "target"), os.path.join(home, "checkpoint"), term)
    query.awaitTermination()
    return class_completion_view(spark, base, os.path.join(home, "target"))


__all__ = [
    "start_daily_submissions", "start_class_completion", "class_completion_view", "read_target",
    "streaming_submissions_by_district_day", "streaming_class_completion",
]
