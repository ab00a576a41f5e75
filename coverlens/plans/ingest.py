"""Curating the marks export: typed, de-duplicated, validated, and merged batch by batch."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.operators.aggregates import first_per_group
from coverlens.sources import schemas
from coverlens.sources.files import csv_scan, in_pieces, output_root, path_exists
from coverlens.sources.tables import dim, read_table, table_path

MARK_COLUMNS = [f.name for f in schemas.MARKS.fields]


def checked_marks(spark: SparkSession, base: str) -> DataFrame:
    """Distinct marks (one row per id) with ``reasons``: the sorted names of the rules they fail.

    Rules: unknown_class (class not in class_group), bad_type (type null or not 1..6),
    bad_term (term null, unknown, or a period that is not a term), no_operator.
    """
    marks = read_table(spark, base, "marks").dropDuplicates(["id"])
    classes = read_table(spark, base, "class_group").select(F.col("id").alias("__cid")).distinct()
    terms = dim(spark, base, "periods").where(F.col("parent_id").isNotNull()).select(F.col("id").alias("__tid"))
    t = marks.join(classes, F.col("classGroupId") == F.col("__cid"), "left").join(
        terms, F.col("academicTermId") == F.col("__tid"), "left"
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("__cid").isNull(), F.lit("unknown_class")),
        F.when(~F.coalesce(F.col("assessmentType").between(1, 6), F.lit(False)), F.lit("bad_type")),
        F.when(F.col("__tid").isNull(), F.lit("bad_term")),
        F.when(F.col("operator").isNull(), F.lit("no_operator")),
    ))
    return t.select(*MARK_COLUMNS, F.array_sort(reasons).alias("reasons"))


def marks_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Distinct marks failing at least one validation rule, with every rule they fail."""
    return checked_marks(spark, base).where(F.size("reasons") > 0).select("id", "reasons")


def marks_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the marks export into the curated table and set invalid rows aside.

    Reads with the declared schema, keeps one row per id, writes valid rows partitioned by
    term to ``<root>/curated/marks`` and invalid ones with their reasons to
    ``<root>/curated/marks_quarantine``, and returns the curated table as written.
    """
    root = output_root(spark, base, out)
    checked = checked_marks(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    curated_path = os.path.join(root, "curated", "marks")
    quarantine_path = os.path.join(root, "curated", "marks_quarantine")
    checked.where(F.size("reasons") == 0).select(*MARK_COLUMNS).write.mode("overwrite").partitionBy(
        "academicTermId"
    ).parquet(curated_path)
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    checked.unpersist()
    return spark.read.schema(schemas.MARKS).parquet(curated_path).select(*MARK_COLUMNS)


def _committed(spark: SparkSession, target: str) -> dict[str, int]:
    """Content names of the committed batches, each with the number of the latest such batch."""
    path = os.path.join(target, "_commits")
    if not path_exists(spark, path):
        return {}
    commits = spark.read.schema("content string, batch int").parquet(path)
    return {r["content"]: r["batch"] for r in commits.groupBy("content").agg(F.max("batch").alias("batch")).collect()}


def upsert_batch(spark: SparkSession, batch: DataFrame, target: str) -> bool:
    """Merge one arriving batch of marks into the table kept at ``target``; False if it holds these rows already.

    A batch is known by a checksum of its rows. Rows that were merged before are merged again
    only if a later batch has changed one of them since, so an earlier export that returns
    after a faulty one counts as the latest. The table is log-structured: the batch is
    written to ``<target>/log/batch=<n>`` under the next number (replacing a partial attempt)
    and only then committed in ``<target>/_commits``. Readers see committed batches only and
    keep, per id, the row of the latest batch, so a commit never exposes an id twice and a
    restart redoes uncommitted batches. Each commit costs the size of its batch.
    """
    rows = batch.select(*MARK_COLUMNS).dropDuplicates(["id"])
    n, total = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*MARK_COLUMNS).cast("decimal(38,0)"))).first()
    content, done = f"{n}:{total}", _committed(spark, target)
    if content in done:
        later = upserted_marks(spark, target, after=done[content]).join(rows.select("id"), "id", "left_semi")
        if later.select(*MARK_COLUMNS).subtract(rows).isEmpty():
            return False
    number = max(done.values(), default=-1) + 1
    rows.write.mode("overwrite").parquet(os.path.join(target, "log", f"batch={number}"))
    commit = spark.range(1).select(F.lit(content).alias("content"), F.lit(number).alias("batch"))
    commit.write.mode("overwrite").parquet(os.path.join(target, "_commits", f"n={number}"))
    return True


def upsert_batches(spark: SparkSession, batches: Iterable[DataFrame], target: str) -> DataFrame:
    """Merge batches in arrival order (skipping those whose rows it holds) and return the resulting table."""
    for batch in batches:
        upsert_batch(spark, batch, target)
    return upserted_marks(spark, target)


def upserted_marks(spark: SparkSession, target: str, after: int = -1) -> DataFrame:
    """The maintained table: per id, its row from the latest committed batch, of those numbered above ``after``."""
    log = spark.read.parquet(os.path.join(target, "log"))
    commits = spark.read.parquet(os.path.join(target, "_commits")).where(F.col("batch") > after).select("batch")
    live = log.where(F.col("batch") > after).join(commits, "batch", "left_semi").withColumn("__age", -F.col("batch"))
    latest = first_per_group(live.drop("batch"), ["id"], ["__age"])
    return latest.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.MARKS.fields])


EXPORTS = ("marks", "users", "staff", "staff_registration", "entity", "class_group", "locations", "grades", "levels", "courses", "periods")
SECRETS = ("password", "ussd_pin")
EXPORT_ENCODINGS = {"entity": "ISO-8859-1"}


def csv_exports_ingest(spark: SparkSession, exports: str, out: str | None = None) -> DataFrame:
    """Load the CSV exports in ``exports`` into typed tables and account for every column loaded.

    Each ``<export>.csv`` becomes ``<root>/curated/exports/<export>.parquet``, which every report can
    read in place of the export. Password and PIN hashes are never written: ``1`` marks an account that
    has one. Returns per export and column the number of ``rows``, of ``filled`` and of distinct
    values, and the ``characters`` of text columns.
    """
    folder = os.path.join(output_root(spark, exports, out), "curated", "exports")
    tables = {}
    for name in EXPORTS:
        table = csv_scan(spark, os.path.join(exports, f"{name}.csv"), schemas.TABLES[name], EXPORT_ENCODINGS.get(name, "UTF-8"))
        flags = {c: F.when(F.col(c).isNotNull(), F.lit("1")) for c in SECRETS if c in table.columns}
        path = table_path(folder, name)
        table.withColumns(flags).write.mode("overwrite").parquet(path)
        tables[name] = in_pieces(spark.read.schema(table.schema).parquet(path).drop(*SECRETS), path)
    return _column_profile(spark, tables)


def _column_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled and distinct values and characters per column of all tables; equal values are counted before they are compared."""
    listed = [(export, c, kind == "string") for export, table in tables.items() for c, kind in table.dtypes]
    number = {(export, c): n for n, (export, c, _) in enumerate(listed)}
    columns = spark.createDataFrame([(n, *column) for n, column in enumerate(listed)], "number int, export string, column_name string, is_text boolean")
    values = []
    for export, table in tables.items():
        cells = F.array(*[F.struct(F.lit(number[export, c]).alias("column"), F.col(c).cast("string").alias("value")) for c in table.columns])
        values.append(table.select(F.explode(cells).alias("cell")).groupBy("cell.column", "cell.value").agg(F.count(F.lit(1)).alias("n")))
    counts = reduce(DataFrame.unionByName, values).groupBy("column").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.count("value").alias("distinct_values"), F.sum(F.length("value") * F.col("n")).alias("characters"),
    )
    zero = F.lit(0).cast("long")
    return columns.join(counts, F.col("number") == F.col("column"), "left").select(
        "export", "column_name", *[F.coalesce(c, zero).alias(c) for c in ("rows", "filled", "distinct_values")],
        F.when(F.col("is_text"), F.coalesce("characters", zero)).alias("characters"),
    )
